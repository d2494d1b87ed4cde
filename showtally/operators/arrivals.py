"""Export load log and per-cinema tracking of missing and late deliveries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.functions.times import calendar_date, minutes
from showtally.operators.exports import EXPORT_KEY, number_exports

LOG_KEY = ("snapshot_date", "update_time")

# A cinema's delivery is late if any of its rows land more than this many minutes after the export time.
LATE_AFTER_MINUTES = 60

_DELIVERY_KEY = ("pos_cinema", *EXPORT_KEY)


def build_log_entries(
    screenings: DataFrame, row_count: Column | None = None
) -> DataFrame:
    """Return one log entry per export with its export time, latest landing time and row count.

    For pre-aggregated input, pass ``row_count`` as the aggregate expression that yields the original row count.
    """
    row_count_expr = F.count("*") if row_count is None else row_count
    return (
        screenings.groupBy("snapshot_date", F.col("fetched_at").alias("update_time"))
        .agg(F.max("landed_at").alias("loaded_at"), row_count_expr.alias("row_count"))
        .withColumn("fetch_date", calendar_date("loaded_at"))
    )


def get_last_load(load_log: DataFrame) -> DataFrame:
    """Return the most recently loaded log entry. Its ``update_time`` is the export time shown in reports."""
    return load_log.orderBy("loaded_at", *LOG_KEY, "row_count", ascending=False).limit(
        1
    )


def deliveries(screenings: DataFrame) -> DataFrame:
    """Return one row per cinema and export, flagged ``late`` if any of its rows arrived late."""
    is_late = F.max("landed_at") > F.col("fetched_at") + minutes(LATE_AFTER_MINUTES)
    return screenings.groupBy(*_DELIVERY_KEY).agg(is_late.alias("late"))


def update_delivery_counts(
    delivery_counts: DataFrame, new_deliveries: DataFrame, prior_deliveries: DataFrame
) -> DataFrame:
    """Merge ``new_deliveries`` into each cinema's running counts and its ``first`` and ``last`` export.

    An export may span several batches, so ``prior_deliveries`` is checked to avoid counting it as seen or late twice.
    """
    prior_status = prior_deliveries.groupBy(*_DELIVERY_KEY).agg(
        F.bool_or("late").alias("was_late")
    )
    increments = (
        new_deliveries.filter(all_not_null("pos_cinema"))
        .join(prior_status, list(_DELIVERY_KEY), "left")
        .select(
            "pos_cinema",
            F.isnull("was_late").cast("long").alias("exports_seen"),
            (F.col("late") & ~F.col("was_late").eqNullSafe(True))
            .cast("long")
            .alias("late_exports"),
            *[F.struct(*EXPORT_KEY).alias(bound) for bound in ("first", "last")],
        )
    )
    count_aggs = [F.sum(name).alias(name) for name in ("exports_seen", "late_exports")]
    bound_aggs = [F.min("first").alias("first"), F.max("last").alias("last")]
    return (
        delivery_counts.unionByName(increments)
        .groupBy("pos_cinema")
        .agg(*count_aggs, *bound_aggs)
    )


def feed_coverage(delivery_counts: DataFrame, exports: DataFrame) -> DataFrame:
    """Return each cinema's counts of seen, missed and late exports.

    Missed exports are counted from the cinema's first export. ``silent`` means it is absent from the latest one.
    """
    numbered_exports = number_exports(exports)
    latest_export_no = numbered_exports.count()

    def get_export_numbers(bound: str) -> DataFrame:
        return numbered_exports.select(
            F.struct(*EXPORT_KEY).alias(bound), F.col("export_no").alias(f"{bound}_no")
        )

    return (
        delivery_counts.join(get_export_numbers("first"), "first")
        .join(get_export_numbers("last"), "last")
        .select(
            "pos_cinema",
            "exports_seen",
            (latest_export_no - F.col("first_no") + 1 - F.col("exports_seen")).alias(
                "exports_missed"
            ),
            "late_exports",
            F.col("last.fetched_at").alias("last_fetched_at"),
            (F.col("last_no") < latest_export_no).alias("silent"),
        )
    )
