"""Select exports from the point-of-sale feed's snapshot history.

An export is a full snapshot of its day and all later days, not a change log. Summing exports would count a
screening many times, and merging them row by row would retain cancelled screenings. Every report therefore
selects whole exports first and only then filters by status.
"""

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from functools import cached_property
from threading import Lock
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from showtally.dates import ALL_DATES, DateRange
from showtally.errors import InputError, MissingExportError
from showtally.functions.times import (
    BUSINESS_DAY_START_HOUR,
    business_date,
    calendar_date,
    day_start,
    timestamp_literal,
)
from showtally.operators.paging import number_rows
from showtally.schemas import DATE, LOCAL_TIME, SCREENINGS, columns, require_columns

EXPORT_KEY = ("snapshot_date", "fetched_at")


class Export(NamedTuple):
    """The key of an export. An export sorts after those it supersedes."""

    snapshot_date: date
    fetched_at: datetime


class ExportDay(NamedTuple):
    """A snapshot date with its first and final export times and the adjacent snapshot dates."""

    snapshot_date: date
    first_at: datetime
    final_at: datetime
    previous_date: date | None
    next_date: date | None

    @property
    def final(self) -> Export:
        """The day's final export."""
        return Export(self.snapshot_date, self.final_at)

    @property
    def supplies(self) -> DateRange:
        """The date range for which this day's final export is authoritative."""
        return DateRange(
            self.snapshot_date, self.next_date and self.next_date - timedelta(1)
        )


_EXPORT_DAY_SCHEMA = columns(
    snapshot_date=DATE,
    first_at=LOCAL_TIME,
    final_at=LOCAL_TIME,
    previous_date=DATE,
    next_date=DATE,
)


class _ExportCalendar:
    """A cache of export days, loaded lazily from newest to oldest and only as far back as requested."""

    def __init__(self, rows: DataFrame, partitions: Sequence[date]):
        self._rows = rows
        self._unread = sorted(partitions) or [date.min]
        self._spans: list[Row] = []
        self._fetching = Lock()

    def since(self, start_date: date) -> list[ExportDay]:
        """Return the export days going back at least to the latest one on or before ``start_date``.

        The oldest entry returned has no ``previous_date``.
        """
        with self._fetching:
            while self._unread and not (
                self._spans and self._spans[0].snapshot_date <= start_date
            ):
                self._fetch(max(bisect_right(self._unread, start_date) - 1, 0))
            dates = [None, *(span.snapshot_date for span in self._spans), None]
            return [
                ExportDay(*span, dates[index], dates[index + 2])
                for index, span in enumerate(self._spans)
            ]

    def _fetch(self, start_index: int) -> None:
        date_range = (
            ALL_DATES
            if self._unread == [date.min]
            else DateRange(self._unread[start_index], self._unread[-1])
        )
        grouped = self._rows.filter(date_range.contains("snapshot_date")).groupBy(
            "snapshot_date"
        )
        self._spans[:0] = sorted(
            grouped.agg(F.min("fetched_at"), F.max("fetched_at")).collect()
        )
        del self._unread[start_index:]


class Feed:
    """The export history and its calendar of snapshot dates.

    The calendar has one entry per day regardless of the number of cinemas, so it is collected once and turned
    into literals and a broadcast lookup. Exports are then selected in the scan stage, without a shuffle. If the
    partition dates are provided, queries for recent days do not read files from earlier partitions.
    """

    def __init__(self, rows: DataFrame, partitions: Sequence[date] = ()):
        self.rows = rows
        self._days = _ExportCalendar(rows, partitions)

    def with_rows(self, rows: DataFrame) -> "Feed":
        """Return a feed that reuses this calendar for other rows of the same exports, e.g. a subset or aggregate."""
        feed = Feed(rows)
        feed._days = self._days
        return feed

    @cached_property
    def days(self) -> list[ExportDay]:
        """The days with an export, oldest first."""
        return self._days.since(date.min)

    def supplier(self, day: date) -> date | None:
        """Return the latest snapshot date on or before ``day``, or ``None`` if there is none."""
        return max(
            (
                entry.snapshot_date
                for entry in self._days.since(day)
                if entry.snapshot_date <= day
            ),
            default=None,
        )

    @property
    def today(self) -> date | None:
        """The latest snapshot date, or ``None`` if the feed is empty."""
        return self.supplier(date.max)

    @property
    def yesterday(self) -> date | None:
        """The latest snapshot date before ``today``, or ``None`` if there is none."""
        return self.today and self.supplier(self.today - timedelta(1))

    @property
    def closed_dates(self) -> list[date]:
        """The snapshot dates before ``today``. Their figures are final."""
        return [day.snapshot_date for day in self.days[:-1]]

    @property
    def covered(self) -> DateRange:
        """The date range covered by the feed, from its first export onwards."""
        return DateRange(self.days[0].snapshot_date if self.days else date.max)

    def from_today(self, days: int | None) -> date | None:
        """Return ``today`` plus ``days``, or ``None`` if ``days`` is ``None`` or the feed is empty."""
        return (
            None if days is None or self.today is None else self.today + timedelta(days)
        )

    def span(self, first: int | None = None, last: int | None = None) -> DateRange:
        """Return a date range whose bounds are given as day offsets from ``today``."""
        return DateRange(self.from_today(first), self.from_today(last))

    def day(self, snapshot_date: date | None) -> ExportDay:
        """Return the calendar entry for ``snapshot_date``, or raise ``MissingExportError`` if it has no export."""
        for day in self._days.since(snapshot_date or date.max):
            if day.snapshot_date == snapshot_date:
                return day
        raise MissingExportError(
            f"There is no export for {snapshot_date or 'the day needed'}."
        )

    def first_export(self, snapshot_date: date) -> DataFrame:
        """Return the rows of the first export on ``snapshot_date``."""
        return self.export(Export(snapshot_date, self.day(snapshot_date).first_at))

    def final_export(self, snapshot_date: date) -> DataFrame:
        """Return the rows of the final export on ``snapshot_date``."""
        return self.export(self.day(snapshot_date).final)

    def newest_export(self) -> DataFrame:
        """Return the rows of the latest export."""
        return self.final_export(self.today) if self.today else self.rows

    def export(self, export: Export) -> DataFrame:
        """Return the rows of the given export."""
        return self.rows.filter(is_export(export))

    def _calendar(self, days: Sequence[ExportDay]) -> DataFrame:
        """Build a lookup table of export days. At a few dozen bytes per day, it is always safe to broadcast."""
        arrow_table = pa.table(
            {name: [getattr(day, name) for day in days] for name in ExportDay._fields}
        )
        return F.broadcast(
            self.rows.sparkSession.createDataFrame(arrow_table, _EXPORT_DAY_SCHEMA)
        )

    def with_calendar(self) -> DataFrame:
        """Return all rows joined with their ``ExportDay`` fields."""
        return self.rows.join(self._calendar(self.days), "snapshot_date")

    def first_exports(self) -> DataFrame:
        """Return the rows of each day's first export."""
        return self.with_calendar().filter(in_first_export()).select(self.rows.columns)

    def final_exports(self) -> DataFrame:
        """Return the rows of each day's final export."""
        return (
            self.with_calendar()
            .filter(_final_export_filter(self.days) & in_final_export())
            .select(self.rows.columns)
        )

    def current_view(
        self, dates: DateRange = ALL_DATES, start_hour: int = BUSINESS_DAY_START_HOUR
    ) -> DataFrame:
        """Return each ``op_date``'s rows from the latest export with a snapshot date on or before it.

        There is no fallback to older exports, even for a cinema or date missing from the selected export. Only
        the snapshot dates needed for the requested range are read.
        """
        days = self._days.since(dates.first or date.min)
        snapshot_range = DateRange(
            dates.first and self.supplier(dates.first), dates.last
        )
        validity_df = self._calendar(days).select(
            "snapshot_date",
            F.col("final_at").alias("fetched_at"),
            day_start(F.col("snapshot_date"), start_hour).alias("since"),
            day_start(F.col("next_date"), start_hour).alias("until"),
        )
        session_ts = F.col("session_ts")
        current_df = (
            self.rows.filter(
                snapshot_range.contains("snapshot_date") & _final_export_filter(days)
            )
            .join(validity_df, list(EXPORT_KEY))
            .filter(
                (session_ts >= F.col("since"))
                & (F.col("until").isNull() | (session_ts < F.col("until")))
            )
        )
        return filter_by_op_date(
            current_df.select(self.rows.columns), dates, start_hour
        )

    def closed_rows(self) -> DataFrame:
        """Return the actuals: each closed business date's rows from that date's final export."""
        return self.current_view(self.span(last=-1)).filter(
            F.col("op_date") == F.col("snapshot_date")
        )


def _final_export_filter(days: Sequence[ExportDay]) -> Column:
    """Build an IN filter on the final export timestamps so the scan can skip files of superseded exports."""
    timestamps = ", ".join(f"TIMESTAMP_NTZ '{day.final_at}'" for day in days)
    return F.expr(f"fetched_at IN ({timestamps})") if days else F.lit(False)


def in_first_export() -> Column:
    """Return a predicate matching rows of ``Feed.with_calendar`` in their day's first export."""
    return F.col("fetched_at") == F.col("first_at")


def in_final_export() -> Column:
    """Return a predicate matching rows of ``Feed.with_calendar`` in their day's final export."""
    return F.col("fetched_at") == F.col("final_at")


def is_export(export: Export) -> Column:
    """Return a predicate matching rows of the given export."""
    matches_date = F.col("snapshot_date") == export.snapshot_date
    return matches_date & (F.col("fetched_at") == timestamp_literal(export.fetched_at))


def identify_export(rows: DataFrame) -> Export:
    """Return the export key, raising ``InputError`` unless the rows are exactly one export with all required columns."""
    return Export(*summarize_export(rows)[:2])


def summarize_export(rows: DataFrame, *aggregates: Column) -> Row:
    """Validate a single export and return its key, ``row_count`` and any extra aggregates in one pass."""
    require_columns(rows, SCREENINGS, "export")
    summaries = (
        rows.groupBy(*EXPORT_KEY)
        .agg(F.count("*").alias("row_count"), *aggregates)
        .take(2)
    )
    if not summaries:
        raise MissingExportError("The export has no rows.")
    if len(summaries) > 1 or None in summaries[0][:2]:
        raise InputError(
            f"Expected the rows of one dated export, but found {summaries}."
        )
    return summaries[0]


def number_exports(rows: DataFrame) -> DataFrame:
    """Return the distinct exports with a 1-based ``export_no`` in chronological order."""
    return number_rows(rows.select(*EXPORT_KEY).distinct(), EXPORT_KEY, "export_no")


def filter_by_op_date(
    rows: DataFrame,
    dates: DateRange = ALL_DATES,
    start_hour: int = BUSINESS_DAY_START_HOUR,
) -> DataFrame:
    """Keep the rows whose business date is in ``dates`` and add that date as ``op_date``."""
    filtered_df = rows.filter(dates.covers("session_ts", start_hour))
    return filtered_df.withColumn("op_date", business_date("session_ts", start_hour))


def with_fetch_date(rows: DataFrame) -> DataFrame:
    """Add ``fetch_date``, the calendar date on which each row's export was fetched."""
    return rows.withColumn("fetch_date", calendar_date("fetched_at"))


def list_show_dates(rows: DataFrame, horizon_days: int) -> DataFrame:
    """Return each export's distinct calendar show dates with their ``position`` and an ``in_horizon`` flag."""
    show_dates = (
        rows.filter(F.col("session_ts").isNotNull())
        .select(*EXPORT_KEY, calendar_date("session_ts").alias("show_date"))
        .distinct()
    )
    return show_dates.withColumns(
        {
            "position": F.row_number().over(
                Window.partitionBy(*EXPORT_KEY).orderBy("show_date")
            ),
            "in_horizon": F.datediff("show_date", "snapshot_date").between(
                0, horizon_days
            ),
        }
    )
