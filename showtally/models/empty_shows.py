"""Predict the risk that a next-day screening stays nearly empty, using logistic regression."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.models.day_ahead import (
    assemble_features,
    days_until,
    linear_score,
    predict_as_of,
    get_day_ahead_rows,
)
from showtally.operators.exports import EXPORT_KEY, Feed
from showtally.operators.screenings import SLOT_KEY, is_open, total
from showtally.scratch import materialize

# A screening that sells fewer tickets than this is not worth running.
MIN_TICKETS = 5


def empty_show_risk(
    feed: Feed, fetch_dates: Sequence[date], min_tickets: int = MIN_TICKETS
) -> DataFrame:
    """Return ``presold`` tickets and ``risk`` for every next-day slot on sale as of each fetch date."""
    on_sale = is_open() & all_not_null(*SLOT_KEY)
    slots = (
        get_day_ahead_rows(feed)
        .filter(on_sale)
        .groupBy(*EXPORT_KEY, "op_date", *SLOT_KEY)
        .agg(
            total("people").alias("presold"),
            (F.count("people") == 0).alias("unreported"),
            F.max("seats").alias("seats"),
        )
    )
    is_nearly_empty = (total("people") < min_tickets).cast("double")
    labels = (
        feed.closed_rows()
        .filter(on_sale)
        .groupBy(*SLOT_KEY)
        .agg(is_nearly_empty.alias("label"))
    )
    examples = slots.join(labels, list(SLOT_KEY), "left")
    scored = predict_as_of(
        examples, feed, fetch_dates, partial(_fit_predictor, min_tickets=min_tickets)
    )
    return scored.select(
        "fetch_date", *SLOT_KEY, "presold", F.col("prediction").alias("risk")
    )


def _fit_predictor(training: DataFrame, min_tickets: int) -> Column:
    """Fit the model and return its risk column, or the unsold fraction of ``min_tickets`` if either class is missing."""
    presold = F.greatest("presold", F.lit(0))
    shortfall = F.greatest(1 - presold / min_tickets, F.lit(0.0))
    terms = {
        "shortfall": shortfall,
        "log_presold": F.log1p(F.least(presold, F.lit(2 * min_tickets))),
        "no_figure": F.col("unreported").cast("double"),
        "days_to_go": days_until(F.col("session_ts")),
        "hall_size": F.rint(2 * F.log2(F.greatest("seats", F.lit(1)))),
    }
    # All features have low cardinality, so train on count-weighted combinations instead of individual screenings.
    feature_counts = materialize(
        training.withColumns(terms).groupBy(*terms, "label").count(), "risk-cells"
    )
    if feature_counts.select("label").distinct().count() < 2:
        return shortfall
    features = assemble_features([F.col(name) for name in terms])
    model = LogisticRegression(weightCol="count", regParam=1e-4).fit(
        feature_counts.select(features, "label", "count")
    )
    return 1 / (1 + F.exp(-linear_score(model, list(terms.values()))))
