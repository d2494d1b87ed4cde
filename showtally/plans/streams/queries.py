"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``target`` resumes from its checkpoint and ingests only new files.
"""

from collections.abc import Callable
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.operators.presale import PRESALE_DATES
from showtally.operators.screenings import MEASURES, STATUS_COLUMNS, sum_money, total
from showtally.operators.venues import GEO_COLUMNS, LEVELS
from showtally.plans.replay import open_store
from showtally.sources.store import ReportStore
from showtally.streaming import day_close, monitors, prices, snapshots
from showtally.streaming.runner import Stream


def _run_stream_to_completion(
    job: Callable[..., StreamingQuery],
    spark: SparkSession,
    data_dir: str,
    target: str | None,
    **options,
) -> Stream:
    store_dir = open_store(spark, target).folder
    context = Stream(
        spark, data_dir, store_dir, f"{store_dir}/checkpoints/{job.__name__}"
    )
    job(context, **options).awaitTermination()
    return context


def _read_stored_report(context: Stream, report_name: str) -> DataFrame:
    table = ReportStore(context.spark, context.target)[report_name]
    table.create()
    return table.read()


def stream_share_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the share stream and return the cinema share table, with each date's source export timestamp."""
    shares_df = _read_stored_report(
        _run_stream_to_completion(snapshots.follow_shares, spark, data_dir, target),
        "film_share_cinema",
    )
    return shares_df.select("op_date", *GEO_COLUMNS, "film", *MEASURES, "fetched_at")


def stream_presale_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the presale stream and return the city presale table, with each day's source export timestamp."""
    presale_df = _read_stored_report(
        _run_stream_to_completion(snapshots.follow_presale, spark, data_dir, target),
        "presale_share_city",
    )
    return presale_df.select(
        *PRESALE_DATES, *LEVELS["city"], "film", *MEASURES, "fetched_at"
    )


def stream_status_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the live counts of screenings on sale and not yet on sale."""
    return _read_stored_report(
        _run_stream_to_completion(snapshots.follow_status, spark, data_dir, target),
        "live_status",
    ).drop(*GEO_COLUMNS)


def stream_report_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the report stream and aggregate each of its five reports by date, area and film."""
    context = _run_stream_to_completion(
        snapshots.follow_reports, spark, data_dir, target
    )
    status_flags = {
        name: (F.col("session_status") == status).cast("long")
        for status, name in STATUS_COLUMNS.items()
    }
    reports = {
        "detail": _read_stored_report(context, "screening_detail").withColumns(
            status_flags
        ),
        "status": _read_stored_report(context, "status_refresh"),
        "unscheduled": _read_stored_report(context, "unscheduled_films"),
        "watchlist": _read_stored_report(context, "watchlist_counts"),
        "off_hours": _read_stored_report(context, "watchlist_off_hours").withColumns(
            status_flags
        ),
    }
    labelled_dfs = [
        df.drop("occupancy").withColumn("report", F.lit(label))
        for label, df in reports.items()
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), labelled_dfs
    )
    sum_exprs = [total(name).alias(name) for name in (*status_flags, "people")]
    grouped = union_df.groupBy("report", "op_date", *GEO_COLUMNS, "film")
    return grouped.agg(
        F.count("*").alias("row_count"), *sum_exprs, sum_money("bo").alias("bo")
    )


def stream_day_close(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    deadline: timedelta = day_close.CLOSE_DEADLINE,
) -> DataFrame:
    """Return the closing export timestamp, screening totals and late row count per closed day and POS cinema."""
    context = _run_stream_to_completion(
        day_close.follow_day_close, spark, data_dir, target, deadline=deadline
    )
    closed_days_df = _read_stored_report(context, "closed_days")
    group_keys = ["snapshot_date", "pos_cinema"]
    exports_df = closed_days_df.select("snapshot_date", "fetched_at").distinct()
    detail_df = _read_stored_report(context, "screening_detail").withColumnRenamed(
        "op_date", "snapshot_date"
    )
    dfs = [
        closed_days_df.select(*group_keys),
        detail_df.join(exports_df, "snapshot_date", "left_semi").select(
            *group_keys, F.lit(1).alias("session"), "people", "bo"
        ),
        _read_stored_report(context, "late_screenings").select(
            *group_keys, F.lit(1).alias("late_rows")
        ),
    ]
    agg_exprs = [total("session"), total("people"), sum_money("bo"), total("late_rows")]
    metric_columns = ["session", "people", "bo", "late_rows"]
    union_df = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    totals_df = (
        union_df.groupBy(*group_keys).agg(*agg_exprs).toDF(*group_keys, *metric_columns)
    )
    return totals_df.join(exports_df, "snapshot_date", "left").select(
        *group_keys, "fetched_at", *metric_columns
    )


def stream_business_day_totals(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the running totals per export, city and business day."""
    return _read_stored_report(
        _run_stream_to_completion(monitors.follow_day_totals, spark, data_dir, target),
        "business_day_totals",
    )


def stream_watchlist_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return one alert per watchlisted screening outside allowed hours."""
    return _read_stored_report(
        _run_stream_to_completion(
            monitors.follow_watchlist_alerts, spark, data_dir, target
        ),
        "watchlist_alerts",
    )


def stream_feed_coverage(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return missed and late export statistics for each cinema."""
    return _read_stored_report(
        _run_stream_to_completion(
            monitors.follow_feed_coverage, spark, data_dir, target
        ),
        "feed_coverage",
    )


def stream_price_board(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the latest price and sales for every show ever listed in the ticket feed."""
    return _read_stored_report(
        _run_stream_to_completion(prices.follow_price_board, spark, data_dir, target),
        "price_board",
    ).drop("show_date")
