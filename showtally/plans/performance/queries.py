"""Performance queries for films, cinemas and stored forecasts."""

from pyspark.sql import DataFrame, SparkSession

from showtally.operators import forecasts, performance
from showtally.operators.screenings import is_active, sum_by_film, sum_by_title
from showtally.operators.shares import sum_by_area
from showtally.sources.inputs import Inputs
from showtally.views import (
    get_upcoming_screenings,
    aggregate_current_screenings,
    get_past_screenings,
)


def weekly_film_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly box-office ranking of films in each city."""
    inputs = Inputs(spark, data_dir)
    return performance.compute_weekly_film_share(
        get_past_screenings(inputs), inputs.venues, inputs.aliases
    )


def overscheduled_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more days in which a cinema overscheduled a film relative to its revenue."""
    inputs = Inputs(spark, data_dir)
    daily_totals = sum_by_film(
        get_past_screenings(inputs), inputs.aliases, ["op_date", "pos_cinema"]
    )
    return performance.find_overscheduled_streaks(daily_totals)


def cinema_vs_city_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance between each cinema's film mix and its city's, per date."""
    inputs = Inputs(spark, data_dir)
    return performance.compute_city_mix_distance(
        sum_by_area(aggregate_current_screenings(inputs), inputs.venues, "cinema")
    )


def format_hour_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute occupancy by city, format and hour, separately for weekdays and weekends."""
    inputs = Inputs(spark, data_dir)
    return performance.compute_format_hour_performance(
        get_past_screenings(inputs), inputs.venues
    )


def approx_film_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cinemas and screenings ever booked for each film."""
    inputs = Inputs(spark, data_dir)
    return performance.estimate_film_reach(
        inputs["screenings"].filter(is_active()), inputs.aliases
    )


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the error of stored next-day forecasts against each cinema's actual box office on closed dates."""
    inputs = Inputs(spark, data_dir)
    actuals = sum_by_title(
        inputs.feed.closed_rows().filter(is_active()),
        inputs.aliases,
        ["op_date", "pos_cinema"],
    )
    return forecasts.compute_forecast_accuracy(
        inputs["forecasts"], actuals, inputs.venues, inputs.feed.closed_dates
    )


def screen_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate tomorrow's screenings to films in proportion to forecast revenue."""
    inputs = Inputs(spark, data_dir)
    predictions = forecasts.next_day_forecasts(
        inputs["forecasts"], inputs.feed.span(1, 1).days()
    )
    scheduled = sum_by_title(
        get_upcoming_screenings(inputs, 1, 1), inputs.aliases, ["pos_cinema"]
    )
    return forecasts.allocate_screenings(predictions, scheduled, inputs.venues)
