"""Forecast next-day box office per cinema and film from advance sales.

The forecast is a linear combination of current sales and the revenue expected at the per-seat rate of
similar screenings, with coefficients that vary with lead time. Cancellations and duplicate rows cause
large outliers, so the model minimizes absolute error using iteratively reweighted least squares (IRLS).
"""

from collections.abc import Sequence
from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.functions.ratios import safe_divide
from showtally.functions.times import day_start
from showtally.models.day_ahead import (
    assemble_features,
    days_until,
    linear_score,
    predict_as_of,
    get_day_ahead_rows,
)
from showtally.operators.exports import EXPORT_KEY, Feed
from showtally.operators.screenings import (
    is_active,
    is_open,
    sum_by_film,
    total,
    with_film,
)
from showtally.scratch import materialize

# Weight of the prior, in seats, when smoothing a sales rate towards the broader average.
_PRIOR_SEATS = 200

# Errors below roughly the price of one ticket all get the same IRLS weight.
_SMALL_ERROR_THRESHOLD = 40.0
_FIT_ITERATIONS = 3


def forecast_next_day(
    feed: Feed, aliases: DataFrame, fetch_dates: Sequence[date]
) -> DataFrame:
    """Return next-day ``predict_bo`` per fetch date, cinema and film, with its percentage of the cinema total."""
    forecasts = predict_as_of(
        _build_examples(feed, aliases), feed, fetch_dates, _fit_predictor
    )
    forecasts = forecasts.withColumn("predict_bo", F.greatest("prediction", F.lit(0.0)))
    cinema_total = F.sum("predict_bo").over(
        Window.partitionBy("fetch_date", "pos_cinema")
    )
    return forecasts.select(
        "fetch_date",
        "pos_cinema",
        "film",
        F.col("op_date").alias("predict_date"),
        "predict_bo",
        (safe_divide("predict_bo", cinema_total) * 100).alias("predict_bo_percent"),
    )


def _build_examples(feed: Feed, aliases: DataFrame) -> DataFrame:
    """Build one example per export, cinema and film, with features computed from that export only."""

    def non_negative_sum(column: str, condition: Column) -> Column:
        return F.greatest(
            total(F.when(condition, F.col(column))).cast("double"), F.lit(0.0)
        )

    def smoothed_rate(sold: Column, seats: Column, prior_rate: Column) -> Column:
        return (sold + _PRIOR_SEATS * prior_rate) / (seats + _PRIOR_SEATS)

    screenings = with_film(
        get_day_ahead_rows(feed).filter(is_active() & all_not_null("film_raw")), aliases
    )
    sales = screenings.groupBy(*EXPORT_KEY, "op_date", "pos_cinema", "film").agg(
        non_negative_sum("bo", F.lit(True)).alias("sold"),
        non_negative_sum("seats", is_open() & all_not_null("bo")).alias("on_sale"),
        non_negative_sum("seats", is_open() & ~all_not_null("bo")).alias("unreported"),
        non_negative_sum("seats", ~is_open()).alias("unopened"),
    )
    sales = materialize(sales, "advance-sales")

    export_window = Window.partitionBy(*EXPORT_KEY)
    chain_rate = safe_divide(
        F.sum(F.sum("sold")).over(export_window),
        F.sum(F.sum("on_sale")).over(export_window),
    )
    film_rates = sales.groupBy(*EXPORT_KEY, "film").agg(
        smoothed_rate(F.sum("sold"), F.sum("on_sale"), chain_rate).alias("film_pace")
    )
    actuals = sum_by_film(
        feed.closed_rows().filter(is_active()), aliases, ["op_date", "pos_cinema"]
    )

    cinema_window = Window.partitionBy(*EXPORT_KEY, "pos_cinema")
    prior = _PRIOR_SEATS * F.avg("film_pace").over(cinema_window)
    cinema_factor = safe_divide(
        F.sum("sold").over(cinema_window) + prior,
        F.sum(F.col("film_pace") * F.col("on_sale")).over(cinema_window) + prior,
    )
    # A cinema missing from the closing export gets a null label: its sales are unknown, not zero.
    label = F.when(
        F.count("bo").over(cinema_window) > 0, F.coalesce("bo", F.lit(0)).cast("double")
    )
    cinema_film_rate = smoothed_rate(
        F.col("sold"), F.col("on_sale"), F.col("usual_pace")
    )
    return (
        sales.join(film_rates, [*EXPORT_KEY, "film"])
        .join(actuals, ["op_date", "pos_cinema", "film"], "left")
        .withColumns({"usual_pace": F.col("film_pace") * cinema_factor, "label": label})
        .select(
            *EXPORT_KEY,
            "op_date",
            "pos_cinema",
            "film",
            "label",
            "sold",
            (F.col("usual_pace") * F.col("on_sale")).alias("usually_sold"),
            (cinema_film_rate * F.col("unopened")).alias("unopened"),
            (cinema_film_rate * F.col("unreported")).alias("unreported"),
            days_until(day_start(F.col("op_date"))).alias("wait"),
        )
    )


def _fit_predictor(training: DataFrame) -> Column:
    """Fit the model and return its prediction column, or current sales extrapolated to all seats if it cannot be fit."""
    has_signal = (F.max("label") > F.min("label")) & (F.max("sold") > 0)
    min_lead_time, max_lead_time, can_fit = training.agg(
        F.min("wait"), F.max("wait"), has_signal
    ).first()
    if not can_fit:
        return F.col("sold") + F.col("unopened") + F.col("unreported")

    # Clamp lead time to the training range, since sales growth outside it is unknown.
    lead_time = (
        F.least(F.greatest("wait", F.lit(min_lead_time)), F.lit(max_lead_time))
        - min_lead_time
    )
    base_terms = [F.col(name) for name in ("sold", "usually_sold", "unopened")]
    terms = [
        *base_terms,
        *(term * lead_time for term in base_terms),
        F.col("unreported"),
    ]

    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, regParam=1e-3, solver="normal"
    )
    error = F.col("sold")
    for _ in range(_FIT_ITERATIONS):
        weight = (1 / F.greatest(error, F.lit(_SMALL_ERROR_THRESHOLD))).alias("weight")
        forecast = linear_score(
            regression.fit(training.select(assemble_features(terms), "label", weight)),
            terms,
        )
        error = F.abs(F.col("label") - forecast)
    return forecast
