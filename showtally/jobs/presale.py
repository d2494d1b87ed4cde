"""Maintain the four presale history tables and the calendar of dates they track."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.dates import DateRange, Dates
from showtally.functions.predicates import all_not_null
from showtally.jobs.ordering import check_and_record_export, record_loaded_export
from showtally.operators.exports import identify_export
from showtally.operators.presale import (
    PRESALE_DATES,
    advance_sales,
    build_calendar_pairs,
)
from showtally.operators.screenings import sum_by_title
from showtally.operators.shares import compute_all_level_shares
from showtally.operators.tuning import estimate_partition_count
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore, get_level_table_names

JOB = "presale"
TABLES = tuple(get_level_table_names("presale_share"))

_LOOKUP_TABLES = ("venues", "title_aliases", "presale_calendar")

# Each fetch date has one export, so grouping by fetched_at carries the column through without changing the grain.
OBSERVATION_KEY = (*PRESALE_DATES, "fetched_at")


def get_effective_calendar(inputs: Inputs, target: str) -> DataFrame:
    """Return the union of the manually maintained date pairs and those stored by ``extend_calendar``."""
    calendar_table = ReportStore(inputs.spark, target)["presale_calendar"]
    calendar_table.create()
    return inputs["presale_calendar"].unionByName(calendar_table.read())


def load_presale(
    exports: DataFrame, fetch_dates: Dates, inputs: Inputs, store: ReportStore
) -> None:
    """Overwrite the given fetch dates with the advance sales in ``exports``, which must hold one export per day."""
    inputs.check(*_LOOKUP_TABLES)
    sales = advance_sales(
        exports, get_effective_calendar(inputs, store.folder), fetch_dates
    )
    title_totals = sum_by_title(sales, inputs.aliases, [*OBSERVATION_KEY, "pos_cinema"])
    shares = compute_all_level_shares(
        title_totals, inputs.venues, OBSERVATION_KEY, estimate_partition_count(exports)
    )
    store.replace_levels(
        "presale_share", shares, fetch_dates.contains("fetch_date"), arranged=True
    )


def refresh_presale(
    export: DataFrame, inputs: Inputs, target: str, force: bool = False
) -> None:
    """Load the export as its day's observation. Skip it if a later one was loaded that day, unless ``force`` is set."""
    export_id = identify_export(export)
    store = ReportStore(inputs.spark, target)
    inputs.check(*_LOOKUP_TABLES)
    if check_and_record_export(store, JOB, export_id, force, per_day=True):
        load_presale(export, DateRange.single(export_id.snapshot_date), inputs, store)


def close_presale_day(day: date, inputs: Inputs, target: str) -> None:
    """Restate one day's observation from its final export."""
    feed = inputs.check("screenings", *_LOOKUP_TABLES).feed
    store = ReportStore(inputs.spark, target)
    record_loaded_export(store, JOB, feed.day(day).final)
    load_presale(feed.final_export(day), DateRange.single(day), inputs, store)


def rebuild_presale(inputs: Inputs, target: str) -> None:
    """Rebuild the history from each day's final export. Dates before the start of the feed are preserved."""
    feed = inputs.check("screenings", *_LOOKUP_TABLES).feed
    store = ReportStore(inputs.spark, target)
    for day in feed.days:
        record_loaded_export(store, JOB, day.final)
    load_presale(feed.final_exports(), feed.covered, inputs, store)


def extend_calendar(
    start: date, inputs: Inputs, target: str, days: int = 7, lead: int = 2
) -> DataFrame:
    """Merge the manual calendar and the date pairs for ``days`` fetch dates from ``start`` into the stored calendar.

    Returns the stored calendar, with ``added`` flagging the pairs that are not in the manual calendar.
    """
    manual_pairs = inputs.check("presale_calendar")["presale_calendar"].filter(
        all_not_null(*PRESALE_DATES)
    )
    calendar_table = ReportStore(inputs.spark, target)["presale_calendar"]
    calendar_table.append_missing(
        manual_pairs.unionByName(
            build_calendar_pairs(inputs.spark, start, days, lead)
        ).distinct(),
        PRESALE_DATES,
    )
    flagged_pairs = manual_pairs.distinct().withColumn("added", F.lit(False))
    return (
        calendar_table.read()
        .join(flagged_pairs, list(PRESALE_DATES), "left")
        .fillna({"added": True})
    )
