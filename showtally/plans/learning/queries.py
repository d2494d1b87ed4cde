"""Queries for models trained on closed business days and their recommendations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.jobs.forecasts import publish_forecasts
from showtally.models import (
    demand,
    empty_shows,
    markets,
    peers,
    recommendations,
    segments,
    timetable,
)
from showtally.operators.competitors import get_rival_pairs
from showtally.operators.exports import Feed
from showtally.operators.forecasts import next_day_forecasts
from showtally.operators.screenings import is_open, sum_by_film, with_film
from showtally.plans.replay import open_replay
from showtally.sources.inputs import Inputs
from showtally.views import get_upcoming_screenings, get_past_screenings


def _get_prediction_dates(feed: Feed) -> list[date]:
    """Return the last fetch date whose next day has closed (so its predictions can be evaluated) and today."""
    return [feed.from_today(-2), feed.today]


def similar_cinemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each cinema's five nearest neighbours in the chain by distribution of attendance across films."""
    inputs = Inputs(spark, data_dir)
    attended_screenings = get_past_screenings(inputs).filter(
        all_not_null("pos_cinema") & (F.col("people") > 0)
    )
    attendance = sum_by_film(attended_screenings, inputs.aliases, ["pos_cinema"])
    return peers.find_nearest_cinemas(attendance.withColumnRenamed("people", "weight"))


def competition_markets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group own and rival cinemas into markets, the connected components of the competitor graph."""
    inputs = Inputs(spark, data_dir)
    return markets.find_competition_markets(
        get_rival_pairs(inputs["competitors"], inputs["venue_groups"])
    )


def demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure where a film's attendance is above or below what the film and cinema effects predict."""
    inputs = Inputs(spark, data_dir)
    return demand.demand_factors(
        sum_by_film(get_past_screenings(inputs), inputs.aliases, ["pos_cinema"])
    )


def cinema_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each cinema's attendance by daypart and assign it to one of four segments."""
    return segments.cinema_segments(get_past_screenings(Inputs(spark, data_dir)))


def forecast_next_day(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Publish and return box-office forecasts for tomorrow, plus a point-in-time backtest for yesterday."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    publish_forecasts(_get_prediction_dates(feed), inputs, store.folder)
    return store["next_day_forecasts"].read()


def empty_show_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk of selling fewer than five tickets for tomorrow's screenings, and backtest on yesterday's."""
    feed = Inputs(spark, data_dir).feed
    return empty_shows.empty_show_risk(feed, _get_prediction_dates(feed))


def recommend_missing_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top three of the coming week's films for each operating cinema to add to its schedule."""
    inputs = Inputs(spark, data_dir)
    reported_screenings = get_past_screenings(inputs).filter(
        is_open() & all_not_null("bo", "seats")
    )
    sales = sum_by_film(reported_screenings, inputs.aliases, ["pos_cinema"])
    scheduled = with_film(get_upcoming_screenings(inputs, 1, 7), inputs.aliases)
    return recommendations.recommend_missing_films(sales, scheduled, inputs.venues)


def plan_hall_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan tomorrow's timetable, returning the recommended film and its estimated value for each slot."""
    inputs = Inputs(spark, data_dir)
    slot_values = timetable.estimate_slot_values(
        get_upcoming_screenings(inputs, 1, 1),
        get_past_screenings(inputs).filter(is_open()),
        next_day_forecasts(inputs["forecasts"], inputs.feed.span(1, 1).days()),
        inputs.venues,
        inputs.aliases,
        inputs["watchlist"],
    )
    return timetable.plan_timetable(slot_values)
