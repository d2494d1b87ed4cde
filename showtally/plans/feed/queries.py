"""Status and data quality queries for the point-of-sale feed and the manually maintained reference tables."""

from pyspark.sql import DataFrame, SparkSession

from showtally.jobs.feed_files import load_feed_files
from showtally.jobs.history import merge_into_history, read_history, rebuild_history
from showtally.jobs.refresh_log import read_refresh_log, record_refresh
from showtally.operators import arrivals, changes, exports
from showtally.operators.exports import EXPORT_KEY, Export
from showtally.operators.screenings import is_active
from showtally.operators.shares import HORIZON_DAYS
from showtally.operators.venues import find_venue_problems
from showtally.plans.replay import open_replay, open_store
from showtally.sources import feed_files
from showtally.sources.inputs import Inputs


def current_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business date's screenings from the latest export for that date, regardless of status."""
    screening_columns = [
        "pos_cinema",
        "hall",
        "film_raw",
        "session_ts",
        "session_status",
        "people",
        "seats",
        "bo",
    ]
    return (
        Inputs(spark, data_dir)
        .feed.current_view()
        .select("op_date", *EXPORT_KEY, *screening_columns)
    )


def list_show_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's date coverage: the calendar dates on which it has active screenings."""
    return exports.list_show_dates(
        Inputs(spark, data_dir)["screenings"].filter(is_active()), HORIZON_DAYS
    )


def refresh_log(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Record every export in the refresh log and return the log, with the most recently loaded export flagged."""
    _, feed, store = open_replay(spark, data_dir, target)
    record_refresh(feed.rows, store.folder)
    return read_refresh_log(spark, store.folder)


def latest_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export that finished loading last. Reports use its timestamp to show data freshness."""
    return arrivals.get_last_load(
        arrivals.build_log_entries(Inputs(spark, data_dir)["screenings"])
    )


def schedule_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the day-over-day changes to each cinema's schedule."""
    inputs = Inputs(spark, data_dir)
    return changes.schedule_changes(inputs.feed, inputs.aliases)


def restatement_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the differences between each cinema's provisional and final daily figures."""
    return changes.compute_restatement_deltas(Inputs(spark, data_dir).feed)


def withdrawn_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return screenings removed, cancelled or replaced after tickets were sold, with refunds and the detection date."""
    inputs = Inputs(spark, data_dir)
    return changes.find_withdrawn_sales(inputs.feed, inputs.aliases)


def screening_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Rebuild the screening state history from earlier exports, merge in the latest export and return the result."""
    _, feed, store = open_replay(spark, data_dir, target)
    latest_export = Export(feed.today, feed.day(feed.today).final_at)
    rebuild_history(feed.rows.filter(~exports.is_export(latest_export)), store.folder)
    merge_into_history(feed.export(latest_export), store.folder)
    return read_history(spark, store.folder)


def read_screening_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the raw daily files and return the typed screenings. Invalid lines are quarantined."""
    store = open_store(spark, target)
    load_feed_files(spark, Inputs(spark, data_dir).path("feed_lines"), store.folder)
    return store["loaded_screenings"].read()


def quarantined_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw lines that a load rejects, with the reason, so they can be sent back to their source hubs."""
    return feed_files.get_rejected_lines(
        feed_files.parse_lines(Inputs(spark, data_dir)["feed_lines"])
    )


def validate_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each landed file can be loaded, with its line counts by error type."""
    return feed_files.summarize_file_health(
        feed_files.parse_lines(Inputs(spark, data_dir)["feed_lines"])
    )


def validate_venues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the venue list entries that need manual correction."""
    return find_venue_problems(Inputs(spark, data_dir)["venues"])
