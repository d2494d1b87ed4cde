"""Compliance reporting for watchlisted films, which may be shown only during allowed hours."""

from collections.abc import Sequence
from datetime import time
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.functions.times import format_time_of_day, starts_between
from showtally.operators.screenings import (
    STATUS_COUNT_COLUMNS,
    count_statuses,
    is_active,
    total,
    with_film,
)
from showtally.operators.venues import GEO_COLUMNS, enrich_venue


class TimeWindow(NamedTuple):
    """A range of start times from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: time
    end: time

    def allow(self, timestamp_column: str = "session_ts") -> Column:
        """Return a predicate for screenings that start within this window."""
        return starts_between(timestamp_column, self.start, self.end)


ALLOWED_HOURS = TimeWindow(time(7), time(23))


def flag_watchlisted(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Add a boolean ``watchlisted`` column indicating whether the row's film is on the watchlist."""
    watchlist_flags = watchlist.select(
        "film", F.lit(True).alias("watchlisted")
    ).distinct()
    return df.join(watchlist_flags, "film", "left").select(
        *df.columns, all_not_null("watchlisted").alias("watchlisted")
    )


def filter_watchlisted(
    screenings: DataFrame, aliases: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return the active screenings of watchlisted films, with the ``film`` column added."""
    return with_film(screenings.filter(is_active()), aliases).join(
        watchlist, "film", "left_semi"
    )


def watchlist_counts(
    watchlisted: DataFrame,
    venues: DataFrame,
    allowed_hours: TimeWindow = ALLOWED_HOURS,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Count watchlisted screenings within allowed hours by status, per ``op_date`` and feed cinema."""
    compliant = watchlisted.filter(all_not_null("pos_cinema") & allowed_hours.allow())
    return enrich_venue(
        count_statuses(compliant, ["op_date", "pos_cinema", *also_by]), venues
    )


def watchlist_off_hours(
    watchlisted: DataFrame, venues: DataFrame, allowed_hours: TimeWindow = ALLOWED_HOURS
) -> DataFrame:
    """Return the watchlisted screenings outside allowed hours, with the feed's raw occupancy string."""
    return enrich_venue(watchlisted.filter(~allowed_hours.allow()), venues).withColumns(
        {
            "session_time": format_time_of_day("session_ts"),
            "occupancy": F.col("feed_occupancy"),
        }
    )


def build_watchlist_compliance(counts: DataFrame, off_hours: DataFrame) -> DataFrame:
    """Combine both watchlist reports into status counts and an ``off_hours`` count per date and cinema."""
    group_columns = ["op_date", "pos_cinema", *GEO_COLUMNS]
    violations = off_hours.filter(all_not_null("pos_cinema")).select(
        *group_columns, F.lit(1).alias("off_hours")
    )
    combined = counts.select(*group_columns, *STATUS_COUNT_COLUMNS).unionByName(
        violations, allowMissingColumns=True
    )
    return combined.groupBy(*group_columns).agg(
        *[total(name).alias(name) for name in (*STATUS_COUNT_COLUMNS, "off_hours")]
    )
