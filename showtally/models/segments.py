"""Segment cinemas by k-means clustering of their admissions by time of day."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.operators.screenings import total
from showtally.scratch import materialize

# Start hour of each daypart. Night wraps past midnight until morning starts.
DAYPARTS = {"morning": 6, "afternoon": 12, "evening": 18, "night": 22}

NUM_SEGMENTS = 4

# A poor initialization can leave a cluster empty, in which case k-means restarts with a new seed.
_NUM_RESTARTS = 20


def daypart(timestamp_col: str) -> Column:
    """Return the daypart that a timestamp falls in."""
    latest_first = [
        F.when(F.hour(timestamp_col) >= start, name)
        for name, start in reversed(DAYPARTS.items())
    ]
    return F.coalesce(*latest_first, F.lit("night"))


def build_daypart_profiles(screenings: DataFrame) -> DataFrame:
    """Return each cinema's fraction of admissions per daypart."""
    attended = screenings.filter(
        all_not_null("pos_cinema") & (F.col("people") > 0)
    ).withColumn("part", daypart("session_ts"))
    daypart_admissions = {
        name: total(F.when(F.col("part") == name, F.col("people"))) for name in DAYPARTS
    }
    fractions = [
        (admissions / F.sum("people")).alias(name)
        for name, admissions in daypart_admissions.items()
    ]
    return attended.groupBy("pos_cinema").agg(*fractions)


def cinema_segments(
    screenings: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Return each cinema's daypart profile and ``segment``, numbered from earliest to latest average attendance."""
    profiles = materialize(build_daypart_profiles(screenings), "dayparts")
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    points = VectorAssembler(inputCols=list(DAYPARTS), outputCol="features").transform(
        profiles
    )
    expected_clusters = (
        profiles.select(*DAYPARTS).distinct().limit(num_segments).count()
    )
    for attempt in range(_NUM_RESTARTS):
        model = KMeans(
            k=num_segments,
            seed=seed + attempt,
            initSteps=num_segments,
            maxIter=300,
            tol=1e-5,
        ).fit(points)
        if sum(size > 0 for size in model.summary.clusterSizes) >= expected_clusters:
            break
    else:
        raise RuntimeError(
            f"{_NUM_RESTARTS} starts all left one of {expected_clusters} segments empty."
        )

    mean_hours = [
        centroid @ list(DAYPARTS.values()) for centroid in model.clusterCenters()
    ]
    cluster_order = sorted(range(len(mean_hours)), key=mean_hours.__getitem__)
    segment = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    return model.transform(points).select(
        *profiles.columns, segment.cast("int").alias("segment")
    )
