"""Advance sales: the calendar of tracked show dates and their day-over-day sales trends."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.dates import ALL_DATES, DateRange, Dates
from showtally.functions.predicates import any_of, all_not_null
from showtally.functions.ratios import safe_divide
from showtally.functions.times import BUSINESS_DAY_START_HOUR, business_date
from showtally.operators.screenings import is_open, sum_money
from showtally.schemas import MONEY_SUM

# The date on which sales were observed, and the business date of the screenings.
PRESALE_DATES = ("fetch_date", "presale_date")

TREND_METRICS = (
    "session_percent",
    "people_percent",
    "seats_percent",
    "bo_percent",
    "arrange_film_effect",
    "arrange_film_benefit",
    "people_per_session",
    "occupancy",
    "avg_price",
)

# Every row is tested against every range, so adjacent fetch dates are merged to stay within this limit.
_MAX_PUSHDOWN_RANGES = 8


def build_calendar_pairs(
    spark: SparkSession, start_date: date, days: int = 7, lead_days: int = 2
) -> DataFrame:
    """Pair each of ``days`` fetch dates from ``start_date`` with the show dates 0 to ``lead_days`` days after it."""
    fetch_dates = spark.range(days).select(
        F.date_add(F.lit(start_date), F.col("id").cast("int")).alias("fetch_date")
    )
    return fetch_dates.withColumn(
        "presale_date",
        F.explode(F.sequence("fetch_date", F.date_add("fetch_date", lead_days))),
    )


def filter_tracked_dates(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep the rows whose ``PRESALE_DATES`` are in the calendar. Duplicate calendar entries do not duplicate rows."""
    return df.join(calendar.select(*PRESALE_DATES), list(PRESALE_DATES), "left_semi")


def advance_sales(
    exports: DataFrame, calendar: DataFrame, fetch_dates: Dates = ALL_DATES
) -> DataFrame:
    """Return the screenings on sale for tracked dates, with their ``PRESALE_DATES``. Pass one export per fetch date."""
    date_pairs = calendar.filter(
        fetch_dates.contains("fetch_date") & all_not_null(*PRESALE_DATES)
    )
    open_screenings = exports.filter(
        is_open() & _calendar_pushdown_filter(date_pairs)
    ).withColumns(
        {
            "fetch_date": F.col("snapshot_date"),
            "presale_date": business_date("session_ts"),
        }
    )
    return filter_tracked_dates(open_screenings, date_pairs)


def _calendar_pushdown_filter(date_pairs: DataFrame) -> Column:
    """Build a filter from literal calendar bounds so the scan can skip untracked days and far-future screenings."""
    daily_bounds = sorted(
        date_pairs.groupBy("fetch_date")
        .agg(F.min("presale_date"), F.max("presale_date"))
        .collect()
    )
    chunk_size = len(daily_bounds) // _MAX_PUSHDOWN_RANGES + 1
    predicates = []
    for start in range(0, len(daily_bounds), chunk_size):
        fetch_dates, min_dates, max_dates = zip(
            *daily_bounds[start : start + chunk_size]
        )
        in_show_range = DateRange(min(min_dates), max(max_dates)).covers(
            "session_ts", BUSINESS_DAY_START_HOUR
        )
        predicates.append(
            DateRange(fetch_dates[0], fetch_dates[-1]).contains("snapshot_date")
            & in_show_range
        )
    return any_of(predicates)


def _align_to_fetch_dates(
    history: DataFrame, area_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return one row per chart and film, with the chart's ``fetch_dates`` and a ``points`` map of metrics by date.

    A chart is keyed by area and show date. Both collections hold at most one entry per tracked day.
    """
    if unknown_metrics := set(metrics) - set(TREND_METRICS):
        raise ValueError(
            f"Cannot chart {sorted(unknown_metrics)}; choose from {TREND_METRICS}."
        )
    chart_key = [*area_cols, "presale_date"]
    fetch_dates = F.sort_array(
        F.collect_set("fetch_date").over(Window.partitionBy(*chart_key))
    )
    points = F.map_from_entries(
        F.collect_list(F.struct("fetch_date", F.struct(*metrics)))
    )
    return (
        history.withColumn("fetch_dates", fetch_dates)
        .groupBy(*chart_key, "film", "fetch_dates")
        .agg(points.alias("points"))
    )


def presale_trend(
    history: DataFrame, area_cols: Sequence[str], metric: str
) -> DataFrame:
    """Return one metric per film and fetch date, zero-filled with ``observed`` false where the film was not on sale.

    ``history`` is a presale share table. Fetch dates with no data at all for an area and show date are not
    filled in.
    """
    chart_key = [*area_cols, "presale_date"]
    exploded_df = _align_to_fetch_dates(history, area_cols, [metric]).withColumn(
        "fetch_date", F.explode("fetch_dates")
    )
    point = F.try_element_at("points", F.col("fetch_date"))
    return exploded_df.select(
        *chart_key,
        "film",
        "fetch_date",
        F.when(point.isNull(), 0.0).otherwise(point[metric]).alias(metric),
        point.isNotNull().alias("observed"),
    )


def build_presale_series(
    history: DataFrame, area_cols: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Return the ``presale_trend`` values as one array per metric, aligned with the chart's ``fetch_dates``."""
    zero_point = F.struct(*[F.lit(0.0).alias(metric) for metric in metrics])
    filled_points = F.transform(
        "fetch_dates",
        lambda day: F.coalesce(F.try_element_at("points", day), zero_point),
    )
    return (
        _align_to_fetch_dates(history, area_cols, metrics)
        .withColumn("points", filled_points)
        .select(
            *area_cols,
            "presale_date",
            "film",
            "fetch_dates",
            *[f"points.{metric}" for metric in metrics],
        )
    )


def compute_presale_pickup(history: DataFrame, area_cols: Sequence[str]) -> DataFrame:
    """Compute the change in tickets and revenue since a film's previous observation for the same area and show date."""
    series_key = [*area_cols, "film", "presale_date"]
    series_window = Window.partitionBy(*series_key).orderBy("fetch_date")
    return history.filter(all_not_null("film")).select(
        *series_key,
        "fetch_date",
        "people",
        "bo",
        F.lag("fetch_date").over(series_window).alias("previous_date"),
        (F.col("people") - F.lag("people").over(series_window)).alias("people_pickup"),
        (F.col("bo") - F.lag("bo").over(series_window))
        .cast(MONEY_SUM)
        .alias("bo_pickup"),
    )


def compute_presale_conversion(
    presales: DataFrame, actuals: DataFrame, closed_dates: Collection[date]
) -> DataFrame:
    """Compute the fraction of final revenue sold in advance, per cinema, film and lead time.

    Both inputs hold ``bo`` per ``pos_cinema`` and ``film``: ``presales`` by ``PRESALE_DATES`` and
    ``actuals`` by ``op_date``. A film that was later withdrawn has a final revenue of 0.
    """
    advance_df = presales.filter(
        all_not_null("pos_cinema")
        & F.col("presale_date").isin(list(closed_dates))
        & (F.col("fetch_date") < F.col("presale_date"))
    )
    final_df = actuals.select(
        "pos_cinema",
        "film",
        F.col("op_date").alias("presale_date"),
        F.col("bo").alias("final"),
    )
    return (
        advance_df.join(final_df, ["pos_cinema", "film", "presale_date"], "left")
        .groupBy(
            "pos_cinema",
            "film",
            F.datediff("presale_date", "fetch_date").alias("lead_days"),
        )
        .agg(
            F.count("*").alias("dates"),
            sum_money("bo").alias("presold_bo"),
            sum_money("final").alias("final_bo"),
        )
        .withColumn(
            "presold_ratio", safe_divide("presold_bo", "final_bo", on_zero=None)
        )
    )
