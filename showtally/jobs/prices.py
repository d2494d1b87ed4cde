"""Refresh the price comparison of shows at each cinema and its competitors."""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.times import calendar_date
from showtally.jobs.price_responses import load_price_responses, read_active_shows
from showtally.operators import lanes
from showtally.operators.competitors import build_competitor_map
from showtally.operators.price_feed import (
    in_horizon,
    get_last_pull_date,
    is_successful_first_page,
    get_latest_successful_pulls,
    extract_shows,
)
from showtally.operators.prices import select_comparison_columns, price_comparison
from showtally.schemas import PRICE_PAGES, require_columns
from showtally.scratch import cached
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore

logger = logging.getLogger(__name__)

_LOOKUP_TABLES = ("venues", "competitors", "venue_groups")


def refresh_prices(
    pages: DataFrame, inputs: Inputs, target: str, load_date: date | None = None
) -> bool:
    """Overwrite the price comparison from the pages and return whether it was written.

    Rows are stamped with ``load_date``, which defaults to the date of the latest pull. If every pull failed, the
    existing prices and their dates are preserved, since stale prices are more useful than none.
    """
    shows, has_successful_pull, last_pull_date = _get_active_shows(pages)
    return _write_comparison(
        shows if has_successful_pull else None,
        load_date or last_pull_date,
        inputs.check(*_LOOKUP_TABLES),
        target,
    )


def refresh_landed_prices(
    landing: str, inputs: Inputs, target: str, load_date: date | None = None
) -> bool:
    """Load landed responses, quarantining corrupt ones, then refresh from the active pulls like ``refresh_prices``."""
    load_price_responses(inputs.check(*_LOOKUP_TABLES).spark, landing, target)
    store = ReportStore(inputs.spark, target).snapshot()
    pulls = store["price_pulls"].read()
    shows = None if pulls.filter("loaded").isEmpty() else read_active_shows(store)
    return _write_comparison(
        shows, load_date or get_last_pull_date(pulls), inputs, target
    )


def bucket_shows(
    pages: DataFrame,
    inputs: Inputs,
    target: str,
    buckets: int | None = None,
    rows_per_salt: int = lanes.ROWS_PER_SALT,
) -> bool:
    """Write the shows and competitor edges as co-bucketed tables if any pull succeeded, and return whether one did.

    The materialized comparison repeats a competitor's shows for every cinema that tracks it. These two tables store
    each show once, and ``read_bucketed_comparison`` joins them on demand without a shuffle.
    """
    active_shows, has_successful_pull, _ = _get_active_shows(pages)
    edges = _build_competitor_edges(inputs.check(*_LOOKUP_TABLES))
    store = ReportStore(inputs.spark, target)
    if has_successful_pull or "bucketed_shows" not in store:
        with cached(
            select_comparison_columns(in_horizon(active_shows))
        ) as shows, store.publishing() as txn:
            txn["bucketed_shows"].with_buckets(buckets).overwrite(
                lanes.salt_shows(shows, edges, rows_per_salt)
            )
            _write_bucketed_edges(edges, txn)
    return has_successful_pull


def bucket_edges(inputs: Inputs, target: str) -> None:
    """Rebuild the bucketed edges after the cinema or competitor lookups change, without rewriting the shows."""
    with ReportStore(inputs.spark, target).publishing() as txn:
        _write_bucketed_edges(
            _build_competitor_edges(inputs.check(*_LOOKUP_TABLES)), txn
        )


def read_bucketed_comparison(store: ReportStore) -> DataFrame:
    """Return the price comparison as a bucketed join of the tables written by ``bucket_shows``."""
    snapshot = store.snapshot()
    return lanes.join_salted(
        snapshot["bucketed_edges"].read(), snapshot["bucketed_shows"].read()
    )


def _get_active_shows(pages: DataFrame) -> tuple[DataFrame, bool, date | None]:
    """Return the active pulls' shows, whether any pull succeeded, and the date of the latest pull of any status."""
    require_columns(pages, PRICE_PAGES, "price_pages")
    success_count, last_pull_date = pages.agg(
        F.count_if(is_successful_first_page()), F.max(calendar_date("pulled_at"))
    ).first()
    return (
        extract_shows(pages, get_latest_successful_pulls(pages), at_most=success_count),
        success_count > 0,
        last_pull_date,
    )


def _build_competitor_edges(inputs: Inputs) -> DataFrame:
    return build_competitor_map(
        inputs.venues, inputs["competitors"], inputs["venue_groups"]
    )


def _write_bucketed_edges(edges: DataFrame, store: ReportStore) -> None:
    shows_table = store["bucketed_shows"]
    store["bucketed_edges"].with_buckets(shows_table.stored_buckets()).overwrite(
        lanes.replicate_edges_by_salt(edges, shows_table.read())
    )


def _write_comparison(
    shows: DataFrame | None, load_date: date | None, inputs: Inputs, target: str
) -> bool:
    comparison_table = ReportStore(inputs.spark, target)["price_comparison"]
    if shows is None:
        logger.warning(
            "No pull of the ticket feed succeeded; the price comparison is left as it was."
        )
        comparison_table.create()
        return False
    distinct_shows = select_comparison_columns(in_horizon(shows))
    with cached(_build_competitor_edges(inputs), at_once=False) as edges, cached(
        distinct_shows, at_once=False
    ) as cached_shows:
        comparison_table.overwrite(
            price_comparison(edges, cached_shows).withColumn(
                "fetch_date", F.lit(load_date)
            )
        )
    return True
