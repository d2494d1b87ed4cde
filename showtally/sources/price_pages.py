"""Readers for ticket-price feed responses landed as JSON Lines."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators.price_feed import PULL_KEY, good_pulls, extract_shows
from showtally.schemas import PRICE_PAGES, SHOW
from showtally.sources.report_files import read_json


def read_price_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per landed page, failing on any line that does not match the declared schema."""
    return read_json(spark, folder, PRICE_PAGES)


def read_price_shows(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per show from the successful pages of every valid pull, without deduplicating."""
    pages = read_price_pages(spark, folder)
    show_ts_index = SHOW.names.index("showtime") + 1
    return extract_shows(pages, good_pulls(pages)).select(
        *PULL_KEY,
        "page_no",
        *SHOW.names[:show_ts_index],
        "show_ts",
        *SHOW.names[show_ts_index:]
    )
