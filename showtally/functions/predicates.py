"""Helpers for building and combining filter predicates."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty iterable evaluates to true."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, pairwise, so the expression tree stays shallow even with thousands of them."""
    operands = list(conditions) or [F.lit(False)]
    while len(operands) > 1:
        operands = [
            reduce(operator.or_, operands[start : start + 2])
            for start in range(0, len(operands), 2)
        ]
    return operands[0]


def all_not_null(*columns: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this is pushed down to the file scan."""
    return all_of(F.col(column).isNotNull() for column in columns)


def matches_filters(**filters: object) -> Column:
    """Return true where each column equals its filter value. Filters set to ``None`` are ignored."""
    return all_of(
        F.col(column) == value for column, value in filters.items() if value is not None
    )
