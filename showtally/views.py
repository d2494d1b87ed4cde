"""Base views over the raw tables, shared by jobs and queries."""

from pyspark.sql import DataFrame

from showtally.dates import ALL_DATES, DateRange
from showtally.functions.times import MIDNIGHT
from showtally.operators import shares
from showtally.operators.exports import filter_by_op_date
from showtally.operators.screenings import is_active, sum_by_title
from showtally.operators.watchlist import filter_watchlisted
from showtally.sources.inputs import Inputs


def get_current_screenings(inputs: Inputs, dates: DateRange = ALL_DATES) -> DataFrame:
    """Return the current view's active screenings within ``dates``, capped at the horizon."""
    end_date = min(
        filter(None, [dates.last, inputs.feed.from_today(shares.HORIZON_DAYS)]),
        default=None,
    )
    return inputs.feed.current_view(DateRange(dates.first, end_date)).filter(
        is_active()
    )


def get_past_screenings(inputs: Inputs) -> DataFrame:
    """Return the current view's active screenings before today."""
    return inputs.feed.current_view(inputs.feed.span(last=-1)).filter(is_active())


def get_upcoming_screenings(
    inputs: Inputs, start_offset: int, end_offset: int
) -> DataFrame:
    """Return the latest export's active screenings from ``start_offset`` to ``end_offset`` days after today."""
    return filter_by_op_date(
        inputs.feed.newest_export(), inputs.feed.span(start_offset, end_offset)
    ).filter(is_active())


def aggregate_current_screenings(
    inputs: Inputs, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Aggregate the ``MEASURES`` of the current screenings by date, feed cinema and title."""
    return sum_by_title(
        get_current_screenings(inputs, dates), inputs.aliases, ["op_date", "pos_cinema"]
    )


def get_current_detail(inputs: Inputs) -> DataFrame:
    """Return the current screenings enriched with venue, film, ticket price and occupancy."""
    return shares.screening_detail(
        get_current_screenings(inputs), inputs.venues, inputs.aliases
    )


def get_current_watchlisted(inputs: Inputs) -> DataFrame:
    """Return the current view's active, watchlisted screenings by calendar date, with no horizon limit."""
    return filter_watchlisted(
        inputs.feed.current_view(start_hour=MIDNIGHT),
        inputs.aliases,
        inputs["watchlist"],
    )
