"""Query, evaluate and apply stored box-office forecasts from an external model."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import matches_filters, all_not_null
from showtally.functions.ratios import safe_divide
from showtally.operators.paging import PAGE_SIZE, paginate
from showtally.operators.screenings import sum_money, total
from showtally.operators.venues import GEO_COLUMNS, enrich_venue


def forecast_lookup(
    forecasts: DataFrame,
    fetch_date: date | None = None,
    predict_date: date | None = None,
    per: Sequence[str] = (),
    page: int = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of forecasts, largest share first, for each date pair and value of the ``per`` columns.

    An omitted date filter matches all dates. Forecast reruns are returned as separate rows.
    """
    date_filters = {"fetch_date": fetch_date, "predict_date": predict_date}
    group_cols = [*date_filters, *per]
    filtered_df = forecasts.filter(
        all_not_null(*group_cols) & matches_filters(**date_filters)
    )
    output_df = filtered_df.select(
        *date_filters,
        "forecast_id",
        *GEO_COLUMNS,
        "film",
        "predict_bo",
        "predict_bo_percent"
    )
    order = [
        F.nanvl("predict_bo_percent", F.lit(None)).desc_nulls_last(),
        F.asc("forecast_id"),
    ]
    return paginate(output_df, order, page, size, group_cols)


def next_day_forecasts(
    forecasts: DataFrame, predict_dates: Collection[date]
) -> DataFrame:
    """Return the latest day-ahead ``predict_bo`` for each requested date, cinema and film."""
    day_ahead_df = forecasts.filter(
        all_not_null("cinema", "film")
        & F.col("predict_date").isin(list(predict_dates))
        & (F.datediff("predict_date", "fetch_date") == 1)
    )
    latest_prediction = F.max_by("predict_bo", "forecast_id").alias("predict_bo")
    return day_ahead_df.groupBy("predict_date", "cinema", "film").agg(latest_prediction)


def compute_forecast_accuracy(
    forecasts: DataFrame,
    actuals: DataFrame,
    venues: DataFrame,
    closed_dates: Collection[date],
) -> DataFrame:
    """Compute the next-day forecast error for each closed date and cinema with at least one forecast.

    ``actuals`` holds ``bo`` per ``op_date``, ``pos_cinema`` and film. A film missing from either side counts
    as 0 there, so both films without a forecast and withdrawn films add to the error.
    """
    predicted_df = next_day_forecasts(
        forecasts.filter(all_not_null("predict_bo")), closed_dates
    )
    actual_df = enrich_venue(actuals, venues, ["cinema"]).filter(
        all_not_null("cinema", "film")
    )
    film_totals = (
        predicted_df.unionByName(
            actual_df.select(
                F.col("op_date").alias("predict_date"), "cinema", "film", "bo"
            ),
            allowMissingColumns=True,
        )
        .groupBy("predict_date", "cinema", "film")
        .agg(
            F.count("predict_bo").alias("forecasts"),
            sum_money("predict_bo").alias("predicted"),
            sum_money("bo").alias("actual"),
        )
    )
    return (
        film_totals.groupBy("predict_date", "cinema")
        .agg(
            F.sum("forecasts").alias("forecasts"),
            F.count("*").alias("films"),
            sum_money("predicted").alias("predict_bo"),
            sum_money("actual").alias("actual_bo"),
            sum_money(F.abs(F.col("predicted") - F.col("actual"))).alias("abs_error"),
        )
        .filter(F.col("forecasts") > 0)
        .drop("forecasts")
        .withColumn(
            "error_ratio",
            F.when(F.col("actual_bo") > 0, safe_divide("abs_error", "actual_bo")),
        )
    )


def allocate_screenings(
    forecasts: DataFrame, schedule: DataFrame, venues: DataFrame
) -> DataFrame:
    """Allocate each cinema's screenings for one day in proportion to forecast revenue (largest remainder method).

    ``forecasts`` is that day's ``next_day_forecasts``; ``schedule`` holds its ``session`` counts per
    ``pos_cinema`` and film. Quotas are computed in whole cents, so the proposed sessions sum exactly to ``slots``.
    """
    sessions_df = (
        enrich_venue(schedule, venues, ["cinema"])
        .filter(all_not_null("cinema"))
        .select("cinema", "film", "session")
    )
    cinema_window = Window.partitionBy("cinema")
    eligible_films = (
        forecasts.unionByName(sessions_df, allowMissingColumns=True)
        .groupBy("cinema", "film")
        .agg(
            F.max("predict_bo").alias("predict_bo"),
            total("session").alias("scheduled_sessions"),
        )
        .withColumn("slots", F.sum("scheduled_sessions").over(cinema_window))
        .filter((F.col("predict_bo") > 0) & (F.col("slots") > 0))
    )
    cents = (F.col("predict_bo") * 100).cast("decimal(18,0)")
    quotas = eligible_films.withColumns(
        {"claim": cents * F.col("slots"), "pot": F.sum(cents).over(cinema_window)}
    ).withColumns(
        {"whole": F.expr("claim div pot"), "remainder": F.col("claim") % F.col("pot")}
    )
    remaining_slots = F.col("slots") - F.sum("whole").over(cinema_window)
    gets_extra_slot = (
        F.row_number().over(cinema_window.orderBy(F.desc("remainder"), "film"))
        <= remaining_slots
    )
    proposed_sessions = (F.col("whole") + gets_extra_slot.cast("long")).alias(
        "proposed_sessions"
    )
    return quotas.select(
        "cinema", "film", "predict_bo", "slots", "scheduled_sessions", proposed_sessions
    )
