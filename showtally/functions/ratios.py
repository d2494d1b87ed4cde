"""Division and rounding rules used by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _to_double(value: str | Column) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("double")


def safe_divide(
    numerator: str | Column, denominator: str | Column, on_zero: float | None = 0.0
) -> Column:
    """Divide in double precision, returning ``on_zero`` where the denominator is zero."""
    denominator = _to_double(denominator)
    return F.when(denominator == 0, on_zero).otherwise(
        _to_double(numerator) / denominator
    )


def round_two_decimals(value: Column) -> Column:
    """Round to two decimal places in double precision, using half-even rounding.

    Spark's built-in rounding converts to decimal and rounds 23/40 to 0.58, whereas the reports show 0.57.
    """
    return F.rint(value * 100) / 100


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the ratio rounded to two decimal places, or 0 if the denominator is zero."""
    return round_two_decimals(safe_divide(numerator, denominator))


def percent(numerator: str | Column, denominator: str | Column) -> Column:
    """Return the percentage rounded to two decimal places, or 0 if the denominator is zero."""
    return round_two_decimals(safe_divide(numerator, denominator) * 100)
