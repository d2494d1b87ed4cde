"""Load the ticket feed from landed responses, tolerating any number of corrupt records.

A pull with a corrupt page would list only some of its shows, making it look as if cinemas had dropped the rest.
The entire pull is therefore rejected, and its account falls back to the previous loaded pull.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.dates import DateSet
from showtally.functions.predicates import all_not_null
from showtally.functions.times import calendar_date
from showtally.operators.price_feed import (
    PULL_KEY,
    is_successful_first_page,
    extract_shows,
)
from showtally.operators.screenings import sum_money
from showtally.operators.tuning import broadcast_if_small
from showtally.scratch import cached
from showtally.session import run_concurrently
from showtally.sources.price_responses import MALFORMED, WRONG_TYPE, read_responses
from showtally.sources.store import ReportStore
from showtally.sources.tables import Table


def load_price_responses(spark: SparkSession, landing: str, target: str) -> None:
    """Store the shows of each valid, successful pull under ``landing``, the invalid lines, and a summary per pull.

    The three tables are updated atomically. Rows are upserted by pull, so landing an intact copy of a pull clears it
    from quarantine; other pulls are unaffected. An invalid line with no pull key is quarantined but blocks no pull.
    """
    with cached(read_responses(spark, landing)) as lines, cached(
        _summarize_pulls(lines)
    ) as pulls:
        pull_dates = DateSet(
            day
            for (day,) in pulls.select(calendar_date("pulled_at")).distinct().collect()
        )
        identified_pulls = pulls.filter(all_not_null(*PULL_KEY))
        invalid_lines = lines.filter(all_not_null("reason"))
        with ReportStore(spark, target).publishing() as txn:
            upsert = partial(_upsert_pulls, pulls=identified_pulls, days=pull_dates)
            shows = extract_shows(
                lines, identified_pulls.filter("loaded").select(*PULL_KEY)
            )
            write_quarantine = partial(
                upsert,
                txn["quarantined_responses"],
                invalid_lines,
                files=lines.select("file_path"),
            )
            run_concurrently(
                spark, [partial(upsert, txn["price_shows"], shows), write_quarantine]
            )

            shows_by_pull = (
                txn["price_shows"]
                .read_slice(pull_dates.contains("pull_date"))
                .groupBy(*PULL_KEY)
            )
            pull_totals = shows_by_pull.agg(
                F.count("*").alias("shows"), sum_money("price").alias("price_sum")
            )
            upsert(
                txn["price_pulls"],
                identified_pulls.join(pull_totals, list(PULL_KEY), "left").fillna(
                    0, ["shows", "price_sum"]
                ),
            )


def read_pulls(store: ReportStore) -> DataFrame:
    """Return all landed pulls, with ``in_use`` flagging the latest loaded pull for each account."""
    pulls = store["price_pulls"].read()
    latest_pulls = (
        pulls.filter("loaded")
        .groupBy("account_id")
        .agg(F.max("pulled_at").alias("pulled_at"))
    )
    flagged_pulls = pulls.join(
        latest_pulls.withColumn("in_use", F.lit(True)), list(PULL_KEY), "left"
    ).fillna({"in_use": False})
    return flagged_pulls.select(
        *PULL_KEY,
        "lines",
        MALFORMED,
        WRONG_TYPE,
        "loaded",
        "in_use",
        "shows",
        "price_sum"
    )


def read_active_shows(store: ReportStore) -> DataFrame:
    """Return the stored shows of the active pulls, reading only those pulls' date partitions."""
    snapshot = store.snapshot()
    active_pulls = read_pulls(snapshot).filter("in_use").select(*PULL_KEY)
    pull_dates = DateSet(
        day
        for (day,) in active_pulls.select(calendar_date("pulled_at"))
        .distinct()
        .collect()
    )
    shows = (
        snapshot["price_shows"]
        .read_slice(pull_dates.contains("pull_date"))
        .drop("pull_date")
    )
    return shows.join(broadcast_if_small(active_pulls), list(PULL_KEY), "left_semi")


def _summarize_pulls(lines: DataFrame) -> DataFrame:
    error_counts = [
        F.count_if(F.col("reason") == reason).alias(reason)
        for reason in (MALFORMED, WRONG_TYPE)
    ]
    is_loadable = (F.count_if(is_successful_first_page()) > 0) & (
        F.count("reason") == 0
    )
    return lines.groupBy(*PULL_KEY).agg(
        F.count("*").alias("lines"), *error_counts, is_loadable.alias("loaded")
    )


def _upsert_pulls(
    table: Table,
    rows: DataFrame,
    pulls: DataFrame,
    days: DateSet,
    files: DataFrame | None = None,
) -> None:
    """Rewrite the ``days`` partitions, replacing existing rows that match ``pulls`` or ``files`` with ``rows``."""
    table.create()
    scope = days.contains("pull_date")
    retained_rows = table.read_slice(scope).join(pulls, list(PULL_KEY), "left_anti")
    if files is not None:
        retained_rows = retained_rows.join(files.distinct(), "file_path", "left_anti")
    new_rows = rows.withColumn("pull_date", calendar_date("pulled_at")).select(
        table.schema.names
    )
    table.replace_slice(retained_rows.unionByName(new_rows), scope)
