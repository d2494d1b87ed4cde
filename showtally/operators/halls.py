"""Daily hall utilisation, based on film runtimes and the formats each hall supports."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.functions.times import minutes
from showtally.functions.titles import DEFAULT_FORMAT, extract_title_format
from showtally.operators.screenings import SLOT_KEY, total, with_film
from showtally.operators.tuning import estimate_partition_count

# Fallback for films with no recorded runtime.
DEFAULT_DURATION_MINUTES = 120

_HALL_KEY = ["pos_cinema", "hall"]
_HALL_DAY_KEY = ["op_date", *_HALL_KEY]


def hall_utilisation(
    screenings: DataFrame,
    aliases: DataFrame,
    runtimes: DataFrame,
    hall_formats: DataFrame,
) -> DataFrame:
    """Compute show counts, busy, overlap and idle time, and format mismatches per hall and business date.

    ``wrong_format`` is null for halls with no recorded formats. A sweep line avoids a self-join of shows: start
    and end events are summed per timestamp, and their running total gives the number of concurrent shows.
    All these steps reuse a single shuffle by hall.
    """
    num_partitions = estimate_partition_count(screenings)
    shows = (
        screenings.filter(all_not_null(*SLOT_KEY))
        .select("op_date", *SLOT_KEY, "film_raw")
        .repartition(num_partitions, *_HALL_KEY)
        .distinct()
    )
    shows_with_runtime = with_film(shows, aliases).join(
        runtimes.filter(F.col("minutes") > 0), "film", "left"
    )
    exploded_formats = hall_formats.select(
        *_HALL_KEY, F.explode_outer("formats").alias("format")
    )
    supported_formats = (
        exploded_formats.repartition(num_partitions, *_HALL_KEY)
        .groupBy(*_HALL_KEY)
        .agg(F.collect_set("format").alias("formats"))
    )

    is_unsupported = ~F.array_contains(
        "formats", F.coalesce(extract_title_format("film_raw"), F.lit(DEFAULT_FORMAT))
    )
    end_ts = F.col("session_ts") + minutes(1) * F.coalesce(
        "minutes", F.lit(DEFAULT_DURATION_MINUTES)
    )
    events = F.stack(
        F.lit(2),
        "session_ts",
        F.lit(1),
        is_unsupported.cast("int"),
        end_ts,
        F.lit(-1),
        F.lit(None).cast("int"),
    )
    event_totals = (
        shows_with_runtime.join(supported_formats, _HALL_KEY, "left")
        .select(*_HALL_DAY_KEY, events.alias("moment", "change", "wrong"))
        .groupBy(*_HALL_DAY_KEY, "moment")
        .agg(
            F.count_if(F.col("change") > 0).alias("shows"),
            *[F.sum(name).alias(name) for name in ("change", "wrong")]
        )
    )
    hall_day_window = Window.partitionBy(*_HALL_DAY_KEY).orderBy("moment")
    duration = F.lead("moment").over(hall_day_window) - F.col("moment")
    intervals = event_totals.withColumns(
        {
            "running": F.sum("change").over(hall_day_window),
            "seconds": duration.cast("long"),
        }
    )

    def sum_seconds_if(condition: Column) -> Column:
        return total(F.when(condition, F.col("seconds")))

    return intervals.groupBy(*_HALL_DAY_KEY).agg(
        F.sum("shows").alias("shows"),
        F.min("moment").alias("first_start"),
        F.max("moment").alias("last_end"),
        sum_seconds_if(F.col("running") >= 1).alias("busy_seconds"),
        sum_seconds_if(F.col("running") >= 2).alias("overlap_seconds"),
        sum_seconds_if(F.col("running") == 0).alias("idle_seconds"),
        F.sum("wrong").alias("wrong_format"),
    )
