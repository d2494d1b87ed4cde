"""Date ranges and date sets, used to filter rows and to select the date partitions a job overwrites."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

from showtally.functions.times import day_start


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from ``first`` to ``last``. A bound of ``None`` leaves that end open."""

    first: date | None = None
    last: date | None = None

    @classmethod
    def single(cls, day: date) -> Self:
        """Return a range containing only ``day``."""
        return cls(day, day)

    @classmethod
    def horizon(cls, day: date, days: int) -> Self:
        """Return a range covering ``day`` and the following ``days`` days."""
        return cls(day, day + timedelta(days))

    def days(self) -> list[date]:
        """Return every date in the range, or an empty list if the range is open-ended."""
        if self.first is None or self.last is None:
            return []
        return [
            self.first + timedelta(offset)
            for offset in range((self.last - self.first).days + 1)
        ]

    def contains(self, column: str) -> Column:
        """Build a range predicate from simple comparisons, which Spark can use for file pruning."""
        predicate = F.lit(True)
        if self.first is not None:
            predicate &= F.col(column) >= self.first
        if self.last is not None:
            predicate &= F.col(column) <= self.last
        return predicate

    def covers(self, timestamp_col: str, start_hour: int) -> Column:
        """Build a predicate for timestamps in the range, with each day starting at ``start_hour``.

        The timestamp is compared directly with the bounds, so no date is derived per row.
        """
        predicate = F.col(timestamp_col).isNotNull()
        if self.first is not None:
            predicate &= F.col(timestamp_col) >= day_start(
                F.lit(self.first), start_hour
            )
        if self.last is not None:
            predicate &= F.col(timestamp_col) < day_start(
                F.date_add(F.lit(self.last), 1), start_hour
            )
        return predicate


class DateSet(frozenset[date | None]):
    """A set of individual dates. A ``None`` member matches rows with a null date."""

    @property
    def first(self) -> date | None:
        """The earliest date, or ``None`` if there are no dates."""
        return min(self - {None}, default=None)

    @property
    def last(self) -> date | None:
        """The latest date, or ``None`` if there are no dates."""
        return max(self - {None}, default=None)

    def contains(self, column: str) -> Column:
        """Build a membership predicate that Spark can use for file pruning."""
        predicate = F.col(column).isin(sorted(self - {None}))
        return predicate | F.col(column).isNull() if None in self else predicate


Dates = DateRange | DateSet

ALL_DATES = DateRange()
