"""Ticket price queries for own and rival cinemas."""

from datetime import date, time, timedelta

from pyspark.sql import DataFrame, SparkSession

from showtally.jobs.prices import bucket_shows, read_bucketed_comparison, refresh_prices
from showtally.operators import competitors, price_feed, prices
from showtally.plans.replay import open_store
from showtally.sources.inputs import Inputs

EVENING_HOURS = (time(18), time(21))


def _load_sets_and_shows(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    comparison_sets = competitors.build_comparison_sets(
        inputs.venues, inputs["competitors"], inputs["venue_groups"]
    )
    return comparison_sets, price_feed.get_listed_shows(inputs["price_pages"])


def competitor_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each operating cinema to its comparison set: itself and its competitors."""
    inputs = Inputs(spark, data_dir)
    return competitors.build_competitor_map(
        inputs.venues, inputs["competitors"], inputs["venue_groups"]
    )


def price_comparison(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh and return the table of all listed shows at each operating cinema and its competitors."""
    inputs = Inputs(spark, data_dir).check("price_pages")
    store = open_store(spark, target)
    refresh_prices(inputs["price_pages"], inputs, store.folder)
    return store["price_comparison"].read().drop("pulled_at", "fetch_date")


def bucketed_price_comparison(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the price comparison with a shuffle-free join of identically bucketed shows and competitor edges."""
    inputs = Inputs(spark, data_dir).check("price_pages")
    store = open_store(spark, target)
    bucket_shows(inputs["price_pages"], inputs, store.folder)
    return read_bucketed_comparison(store).drop("pulled_at")


def price_freshness(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the age of each cinema's own and rival prices a day after the last pull, if that day's pulls fail."""
    inputs = Inputs(spark, data_dir).check("price_pages")
    store = open_store(spark, target)
    pages = inputs["price_pages"]
    today = price_feed.get_last_pull_date(pages)
    tomorrow = today and today + timedelta(1)
    rejected_pages = pages.join(
        price_feed.good_pulls(pages), list(price_feed.PULL_KEY), "left_anti"
    )
    refresh_prices(pages, inputs, store.folder, today)
    refresh_prices(rejected_pages, inputs, store.folder, tomorrow)
    return prices.compute_price_freshness(store["price_comparison"].read(), tomorrow)


def search_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each operating cinema's first page of rival evening shows on the day after the last pull."""
    inputs = Inputs(spark, data_dir)
    comparison_sets, shows = _load_sets_and_shows(inputs)
    # With no pulls there are no shows, so any fallback date returns the same empty page.
    tomorrow = (
        price_feed.get_last_pull_date(inputs["price_pages"]) or date(1970, 1, 1)
    ) + timedelta(1)
    edges = comparison_sets.withColumnRenamed("cinema_code", "compete_cinema_code")
    begin, end = EVENING_HOURS
    return prices.search_prices(
        edges,
        prices.select_comparison_columns(shows),
        show_date=tomorrow,
        begin=begin,
        end=end,
        relation=competitors.RIVAL,
    )


def list_priced_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the titles available in each cinema's price search, per date."""
    return prices.list_priced_films(*_load_sets_and_shows(Inputs(spark, data_dir)))


def rival_price_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price gap between each cinema and its rivals, per film and date."""
    return prices.compute_rival_price_gap(
        *_load_sets_and_shows(Inputs(spark, data_dir))
    )


def undercut_shows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find own shows for which a rival offers a cheaper equivalent show within an hour."""
    return prices.undercut_shows(*_load_sets_and_shows(Inputs(spark, data_dir)))


def rival_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cinema's share of the combined ticket sales of itself and its rivals."""
    return prices.compute_rival_market_share(
        *_load_sets_and_shows(Inputs(spark, data_dir))
    )


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect every change in a show's price between valid pulls."""
    pages = Inputs(spark, data_dir)["price_pages"]
    return price_feed.detect_price_changes(
        price_feed.extract_shows(pages, price_feed.good_pulls(pages))
    )


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate lower, median and upper ticket price quantiles per film and date across the market."""
    return prices.compute_price_quantiles(
        price_feed.get_listed_shows(Inputs(spark, data_dir)["price_pages"])
    )


def validate_price_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the health of each ticket feed pull and flag the pulls that the reports use."""
    return price_feed.compute_pull_health(Inputs(spark, data_dir)["price_pages"])
