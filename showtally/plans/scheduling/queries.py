"""Schedule queries: screening statuses, missing films, watchlist compliance and audits."""

from pyspark.sql import DataFrame, SparkSession

from showtally.dates import DateRange
from showtally.jobs.audits import refresh_feature_audit
from showtally.jobs.coverage import refresh_status, report_top_film_gaps
from showtally.jobs.watchlist import close_watchlist_day, refresh_watchlist
from showtally.operators import audits, coverage, halls, serving, watchlist
from showtally.operators.price_feed import HORIZON_DAYS as PRICE_HORIZON_DAYS
from showtally.operators.price_feed import get_listed_shows
from showtally.operators.venues import (
    LEVELS,
    drop_suspended,
    in_level,
    filter_operating_venues,
)
from showtally.plans.replay import get_last_two_days, open_replay
from showtally.sources.inputs import Inputs
from showtally.sources.store import get_report_columns
from showtally.views import (
    get_upcoming_screenings,
    get_current_screenings,
    get_current_watchlisted,
)


def status_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh and return the counts of screenings on sale and not yet on sale, using the latest export."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    refresh_status(feed.newest_export(), inputs, store.folder)
    return store["status_refresh"].read()


def unscheduled_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films missing from an operating cinema's schedule that are scheduled elsewhere on the same date."""
    inputs = Inputs(spark, data_dir)
    counts = coverage.count_statuses_by_film(
        get_upcoming_screenings(inputs, 0, coverage.HORIZON_DAYS), inputs.aliases
    )
    return coverage.unscheduled_films(
        counts, inputs.venues, inputs.feed.span(0, coverage.HORIZON_DAYS).days()
    )


def top_scheduled_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most scheduled films, on sale or not, at each city's operating cinemas per upcoming date."""
    inputs = Inputs(spark, data_dir)
    upcoming = get_upcoming_screenings(inputs, 0, coverage.HORIZON_DAYS)
    summary = coverage.build_status_summary(
        upcoming, inputs.venues, inputs.aliases
    ).filter(in_level("city"))
    return serving.top_films(summary, ["op_date", *LEVELS["city"]], "status_total")


def top_film_gaps(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store and return today's alert on where a top-three film is not on sale for tomorrow or the day after."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    report_top_film_gaps(feed.today, inputs, store.folder)
    return store["top_film_gaps"].read()


def watchlist_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the watchlist counts after refreshing from yesterday's final export, then the latest one."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    for day in get_last_two_days(feed):
        refresh_watchlist(feed.final_export(day), inputs, store.folder)
    return store["watchlist_counts"].read()


def watchlist_day_close(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Combine both watchlist tables per cinema after yesterday's provisional load and day-close job."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    refresh_watchlist(feed.first_export(feed.yesterday), inputs, store.folder)
    close_watchlist_day(feed.yesterday, inputs, store.folder)
    return watchlist.build_watchlist_compliance(
        store["watchlist_counts"].read(), store["watchlist_off_hours"].read()
    )


def watchlist_off_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all past and upcoming watchlisted screenings outside allowed hours."""
    inputs = Inputs(spark, data_dir)
    off_hours = watchlist.watchlist_off_hours(
        get_current_watchlisted(inputs), inputs.venues
    )
    return off_hours.select(get_report_columns("watchlist_off_hours"))


def watchlist_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watchlisted screenings within allowed hours by cinema, calendar date and status."""
    inputs = Inputs(spark, data_dir)
    counts = watchlist.watchlist_counts(get_current_watchlisted(inputs), inputs.venues)
    return counts.select(get_report_columns("watchlist_counts"))


def watchlist_range_totals(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange | None = None,
    area: serving.Area | None = None,
) -> DataFrame:
    """Count each cinema's watchlisted screenings in allowed hours over ``dates`` (default: last 7 business dates)."""
    inputs = Inputs(spark, data_dir)
    dates = dates or inputs.feed.span(-6, 0)
    watchlisted = watchlist.filter_watchlisted(
        inputs.feed.current_view(dates), inputs.aliases, inputs["watchlist"]
    )
    return serving.sum_watchlist_range(
        watchlist.watchlist_counts(watchlisted, inputs.venues), dates, area
    )


def feature_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh and return the audit of on-sale screenings with missing or extra format and language features."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    refresh_feature_audit(feed.newest_export(), inputs, store.folder)
    return store["feature_audit"].read().select(get_report_columns("feature_audit"))


def feature_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each type of format and language violation in the latest export, by cinema and title."""
    return audits.count_feature_violations(Inputs(spark, data_dir).feed.newest_export())


def cinema_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise schedule violations for today and the next two days per operating, non-suspended cinema."""
    inputs = Inputs(spark, data_dir)
    active_venues = drop_suspended(
        filter_operating_venues(inputs.venues), inputs["suspended_venues"]
    )
    return audits.build_cinema_scorecard(
        get_upcoming_screenings(inputs, 0, 2),
        active_venues,
        inputs.aliases,
        inputs["watchlist"],
    )


def unlisted_screenings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find on-sale screenings missing from the ticket feed, on the business dates that the feed fully covers."""
    inputs = Inputs(spark, data_dir)
    upcoming = get_upcoming_screenings(inputs, 1, PRICE_HORIZON_DAYS - 1)
    return audits.find_unlisted_screenings(
        upcoming, inputs.venues, inputs.aliases, get_listed_shows(inputs["price_pages"])
    )


def hall_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each hall's daily screening, double-booked and idle time, and count shows in unsupported formats."""
    inputs = Inputs(spark, data_dir)
    lookup_tables = inputs["film_runtimes"], inputs["hall_formats"]
    return halls.hall_utilisation(
        get_current_screenings(inputs), inputs.aliases, *lookup_tables
    )
