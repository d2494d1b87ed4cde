"""Helpers for replaying the feed's most recent days through a job."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from showtally.jobs import replica
from showtally.jobs.presale import OBSERVATION_KEY
from showtally.jobs.shares import DATE_SNAPSHOT_KEY
from showtally.operators.exports import Feed, with_fetch_date
from showtally.operators.presale import advance_sales
from showtally.operators.screenings import is_active, sum_by_title
from showtally.operators.shares import compute_area_shares
from showtally.scratch import new_scratch_path
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore


def open_store(spark: SparkSession, target: str | None) -> ReportStore:
    """Open the report store at ``target``, defaulting to an empty one in the shared scratch directory."""
    return ReportStore(spark, target or new_scratch_path(spark, "reports"))


def open_replay(
    spark: SparkSession, data_dir: str, target: str | None
) -> tuple[Inputs, Feed, ReportStore]:
    """Return the raw input tables, the screenings feed with its columns validated, and the target store."""
    inputs = Inputs(spark, data_dir).check("screenings")
    return inputs, inputs.feed, open_store(spark, target)


def get_last_two_days(feed: Feed) -> list[date]:
    """Return yesterday and today, or only today if the feed started today."""
    return [*filter(None, [feed.yesterday]), feed.today]


def open_source_and_replica(store: ReportStore) -> tuple[ReportStore, ReportStore]:
    """Open a source store and a replica store in subdirectories of ``store``."""
    return ReportStore(store.spark, f"{store.folder}/source"), ReportStore(
        store.spark, f"{store.folder}/replica"
    )


def store_cinema_shares(store: ReportStore, rows: DataFrame, inputs: Inputs) -> None:
    """Overwrite only the cinema-level share table, from screenings that have a business date."""
    shares = _compute_cinema_shares(rows.filter(is_active()), DATE_SNAPSHOT_KEY, inputs)
    store[replica.SHARES_TABLE].as_arranged().overwrite(with_fetch_date(shares))


def store_cinema_presale(
    store: ReportStore, exports: DataFrame, inputs: Inputs
) -> None:
    """Overwrite only the cinema-level presale table, from one export per day."""
    presales = advance_sales(exports, inputs["presale_calendar"])
    store[replica.PRESALE_TABLE].as_arranged().overwrite(
        _compute_cinema_shares(presales, OBSERVATION_KEY, inputs)
    )


def _compute_cinema_shares(
    rows: DataFrame, date_columns: Sequence[str], inputs: Inputs
) -> DataFrame:
    cinema_totals = sum_by_title(rows, inputs.aliases, [*date_columns, "pos_cinema"])
    return compute_area_shares(
        cinema_totals, inputs.venues, "cinema", date_columns, arranged=True
    )
