"""Validate pulls of the paginated ticket-price feed and extract their shows."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.functions.times import calendar_date, parse_timestamp
from showtally.operators.tuning import broadcast_if_small, evaluate_once

HORIZON_DAYS = 14
SUCCESS = 1

PULL_KEY = ("account_id", "pulled_at")
SHOW_KEY = ("cinema_code", "hall_name", "movie_id", "show_ts")

# Conservative size estimate for one pull key.
_BYTES_PER_PULL = 64


def is_successful_page() -> Column:
    """Return a predicate matching pages with a success status."""
    return F.col("status").eqNullSafe(SUCCESS)


def is_successful_first_page() -> Column:
    """Return a predicate matching successful first pages. Without one, none of a pull's pages is used."""
    return (F.col("page_no") == 0) & is_successful_page()


def good_pulls(pages: DataFrame) -> DataFrame:
    """Return the distinct pulls whose first page succeeded."""
    return pages.filter(is_successful_first_page()).select(*PULL_KEY).distinct()


def get_last_pull_date(pages: DataFrame) -> date | None:
    """Return the calendar date of the latest pull regardless of status, or ``None`` if there are no pages."""
    return pages.agg(F.max(calendar_date("pulled_at"))).first()[0]


def get_latest_successful_pulls(pages: DataFrame) -> DataFrame:
    """Return the latest successful pull for each account."""
    return (
        pages.filter(is_successful_first_page())
        .groupBy("account_id")
        .agg(F.max("pulled_at").alias("pulled_at"))
    )


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode successful pages into one row per show. ``show_ts`` is null if the showtime is invalid."""
    shows = pages.filter(is_successful_page()).select(
        *PULL_KEY, "page_no", F.explode("data").alias("show")
    )
    return (
        shows.filter(all_not_null("show"))
        .select(*PULL_KEY, "page_no", "show.*")
        .withColumn("show_ts", evaluate_once(parse_timestamp(F.col("showtime"))))
    )


def extract_shows(
    pages: DataFrame, pulls: DataFrame, at_most: int | None = None
) -> DataFrame:
    """Return the shows from the given pulls. Other pages are filtered out before exploding.

    ``at_most`` is an optional upper bound on the number of pulls. It avoids recomputing them to measure their size.
    """
    pull_keys = broadcast_if_small(pulls, at_most and at_most * _BYTES_PER_PULL)
    return flatten_pages(pages.join(pull_keys, list(PULL_KEY), "left_semi"))


def get_listed_shows(pages: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return the distinct shows within the horizon from each account's latest successful pull.

    Each show includes its ``show_date`` and latest ``pulled_at``.
    """
    shows = in_horizon(
        extract_shows(pages, get_latest_successful_pulls(pages)), horizon_days
    )
    dedup_cols = [
        name for name in shows.columns if name not in (*PULL_KEY, "page_no", "showtime")
    ]
    return shows.groupBy(*dedup_cols).agg(F.max("pulled_at").alias("pulled_at"))


def in_horizon(shows: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Add ``show_date`` and keep the shows from 0 to ``horizon_days`` days after their pull date."""
    dated_shows = shows.withColumn("show_date", calendar_date("show_ts"))
    return dated_shows.filter(
        F.datediff("show_date", calendar_date("pulled_at")).between(0, horizon_days)
    )


def compute_pull_health(pages: DataFrame) -> DataFrame:
    """Compute each pull's ``good`` and ``in_use`` flags and its received, missing, failed and duplicate page counts."""
    page_stats = pages.groupBy(*PULL_KEY, "page_no").agg(
        F.count("*").alias("responses"),
        F.count_if(is_successful_page()).alias("successes"),
        F.max(F.when(is_successful_first_page(), F.col("totalpage"))).alias(
            "totalpage"
        ),
    )
    page_no = F.col("page_no")
    is_received = F.col("successes") > 0
    first_pages = page_stats.filter(page_no == 0).select(
        *PULL_KEY, "totalpage", is_received.alias("good")
    )
    pull_stats = (
        page_stats.drop("totalpage")
        .join(first_pages, list(PULL_KEY), "left")
        .groupBy(*PULL_KEY, F.coalesce("good", F.lit(False)).alias("good"), "totalpage")
        .agg(
            F.count_if(is_received & (page_no >= 1)).alias("pages_received"),
            F.count_if(is_received & page_no.between(1, F.col("totalpage"))).alias(
                "awaited"
            ),
            F.sum(F.col("responses") - F.col("successes")).alias("failed_pages"),
            F.sum(F.col("responses") - 1).alias("repeated_pages"),
        )
    )
    latest_success_at = F.max(F.when(F.col("good"), F.col("pulled_at"))).over(
        Window.partitionBy("account_id")
    )
    expected_pages = F.when(F.col("totalpage") < 0, 0).otherwise(F.col("totalpage"))
    return pull_stats.select(
        *PULL_KEY,
        "good",
        "totalpage",
        "pages_received",
        (expected_pages - F.col("awaited")).alias("pages_missing"),
        "failed_pages",
        "repeated_pages",
        F.col("pulled_at").eqNullSafe(latest_success_at).alias("in_use"),
    )


def deduplicate_shows_per_pull(shows: DataFrame) -> DataFrame:
    """Deduplicate shows within each pull, keeping the lowest price and highest sales. Drop rows with a null show key."""
    return (
        shows.filter(all_not_null(*SHOW_KEY))
        .groupBy(*PULL_KEY, *SHOW_KEY)
        .agg(F.min("price").alias("price"), F.max("sold_count").alias("sold_count"))
    )


def detect_price_changes(shows: DataFrame) -> DataFrame:
    """Return a row for each pull in which a show's price differs from its previous price for the same account."""
    show_window = Window.partitionBy("account_id", *SHOW_KEY).orderBy("pulled_at")
    lagged_df = deduplicate_shows_per_pull(shows.filter(all_not_null("price"))).select(
        "account_id",
        *SHOW_KEY,
        "pulled_at",
        F.lag("pulled_at").over(show_window).alias("previous_pulled_at"),
        F.lag("price").over(show_window).alias("old_price"),
        F.col("price").alias("new_price"),
    )
    return lagged_df.filter(F.col("old_price") != F.col("new_price"))


def build_board_entries(shows: DataFrame) -> DataFrame:
    """Build one price board entry per pull and show."""
    timestamp_cols = dict.fromkeys(["first_seen", "last_seen"], F.col("pulled_at"))
    return deduplicate_shows_per_pull(shows).withColumns(
        {**timestamp_cols, "show_date": calendar_date("show_ts")}
    )


def merge_board(entries: DataFrame) -> DataFrame:
    """Merge entries into one per show with its latest price and sales. The merge is idempotent and order-independent."""
    key_cols = [*SHOW_KEY, "show_date"]
    first_seen = F.min("first_seen").alias("first_seen")
    per_timestamp_df = entries.groupBy(*key_cols, "last_seen").agg(
        F.min("price").alias("price"),
        F.max("sold_count").alias("sold_count"),
        first_seen,
    )
    latest_values = [
        F.max_by(name, "last_seen").alias(name)
        for name in ("price", "sold_count", "last_seen")
    ]
    return per_timestamp_df.groupBy(*key_cols).agg(*latest_values, first_seen)
