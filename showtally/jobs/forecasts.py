"""Publish the next-day box-office forecasts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import functions as F

from showtally.models.box_office import forecast_next_day
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore


def publish_forecasts(fetch_dates: Sequence[date], inputs: Inputs, target: str) -> None:
    """Forecast the day after each fetch date, replacing any forecasts stored for those fetch dates."""
    forecasts = forecast_next_day(
        inputs.check("screenings", "title_aliases").feed, inputs.aliases, fetch_dates
    )
    table = ReportStore(inputs.spark, target)["next_day_forecasts"]
    table.replace_slice(forecasts, F.col("fetch_date").isin(list(fetch_dates)))
