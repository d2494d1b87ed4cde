"""Shared helpers for day-ahead models: lead times, feature assembly and point-in-time training."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import reduce

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.functions.times import epoch_hour
from showtally.operators.exports import Export, Feed, filter_by_op_date, is_export
from showtally.scratch import materialize


def get_day_ahead_rows(feed: Feed) -> DataFrame:
    """Return each export's rows for the business date after its snapshot date.

    Intraday exports are included so that models can learn how much lower sales are earlier in the day.
    """
    return filter_by_op_date(feed.rows).filter(
        all_not_null("pos_cinema") & (F.datediff("op_date", "snapshot_date") == 1)
    )


def days_until(timestamp: Column) -> Column:
    """Return the number of days from the export's ``fetched_at`` to ``timestamp``, at hourly resolution."""
    return (epoch_hour(timestamp) - epoch_hour(F.col("fetched_at"))) / 24


def assemble_features(terms: Sequence[Column]) -> Column:
    """Assemble the terms into the ``features`` vector that Spark ML estimators expect."""
    return array_to_vector(F.array(*terms).cast("array<double>")).alias("features")


def linear_score(
    model: LinearRegressionModel | LogisticRegressionModel, terms: Sequence[Column]
) -> Column:
    """Return a fitted model's linear predictor as a column expression, so that executors do not need the model."""
    return sum(
        (
            term * float(weight)
            for term, weight in zip(terms, model.coefficients, strict=True)
        ),
        model.intercept,
    )


def predict_as_of(
    examples: DataFrame,
    feed: Feed,
    fetch_dates: Sequence[date],
    fit_predictor: Callable[[DataFrame], Column],
) -> DataFrame:
    """Return the examples from each fetch date's final export with a ``prediction``, skipping dates with no export.

    ``fit_predictor`` takes training examples and returns a prediction column. It receives only examples with a
    ``label`` whose business date closed before the fetch date, so backtests are free of data leakage.
    """
    materialized = materialize(examples, "examples")
    predictions = [materialized.limit(0).withColumn("prediction", F.lit(0.0))]
    for day in feed.days:
        if day.snapshot_date in fetch_dates:
            training = materialized.filter(
                all_not_null("label") & (F.col("op_date") < day.snapshot_date)
            )
            to_score = materialized.filter(
                is_export(Export(day.snapshot_date, day.final_at))
            )
            predictions.append(
                to_score.withColumn("prediction", fit_predictor(training))
            )
    return reduce(DataFrame.unionByName, predictions).withColumnRenamed(
        "snapshot_date", "fetch_date"
    )
