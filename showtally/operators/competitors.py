"""Competitor relationships between cinemas."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.operators.venues import filter_operating_venues

OWN = "own"
RIVAL = "rival"

EDGE_COLUMNS = (
    "own_code",
    "own_name",
    "compete_cinema_code",
    "compete_cinema_name",
    "compete_relation",
    "city",
    "film_center",
)


def expand_venue_groups(competitors: DataFrame, groups: DataFrame) -> DataFrame:
    """Expand each venue group into its member cinemas, which inherit the group's competitors."""
    valid_competitors = competitors.filter(
        all_not_null("own_code", "compete_cinema_code")
    )
    return valid_competitors.join(
        groups, F.col("own_code") == F.col("group_code"), "left"
    ).select(
        F.coalesce("member_code", "own_code").alias("own_code"),
        F.coalesce("member_name", "own_name").alias("own_name"),
        "compete_cinema_code",
        "compete_cinema_name",
    )


def _get_own_cinemas(venues: DataFrame) -> DataFrame:
    return (
        filter_operating_venues(venues)
        .filter(all_not_null("cinema_code"))
        .withColumnRenamed("cinema_code", "own_code")
    )


def build_competitor_map(
    venues: DataFrame, competitors: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return an ``own`` self-edge and one ``rival`` edge per competitor for each operating cinema, with cinema names.

    ``city`` and ``film_center`` always come from the ``own_code`` cinema.
    """
    cinemas = _get_own_cinemas(venues)
    self_edges = cinemas.withColumns(
        {
            "own_name": F.col("cinema"),
            "compete_cinema_code": F.col("own_code"),
            "compete_cinema_name": F.col("cinema"),
            "compete_relation": F.lit(OWN),
        }
    )
    locations = cinemas.select("own_code", "city", "film_center").distinct()
    expanded_competitors = expand_venue_groups(competitors, groups).distinct()
    rival_edges = expanded_competitors.join(locations, "own_code").withColumn(
        "compete_relation", F.lit(RIVAL)
    )
    return (
        self_edges.select(*EDGE_COLUMNS)
        .unionByName(rival_edges.select(*EDGE_COLUMNS))
        .distinct()
    )


def get_rival_pairs(competitors: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the distinct (``own_code``, ``cinema_code``) competitor pairs, excluding self-pairs."""
    expanded_competitors = expand_venue_groups(competitors, groups)
    pairs = expanded_competitors.select(
        "own_code", F.col("compete_cinema_code").alias("cinema_code")
    )
    return pairs.filter(F.col("own_code") != F.col("cinema_code")).distinct()


def build_comparison_sets(
    venues: DataFrame, competitors: DataFrame, groups: DataFrame
) -> DataFrame:
    """Pair each operating ``own_code`` with its own ``cinema_code`` and that of each rival, without duplicates."""
    own_codes = _get_own_cinemas(venues).select("own_code")
    self_pairs = own_codes.distinct().withColumns(
        {"cinema_code": F.col("own_code"), "compete_relation": F.lit(OWN)}
    )
    rival_pairs = get_rival_pairs(competitors, groups).join(
        own_codes, "own_code", "left_semi"
    )
    return self_pairs.unionByName(
        rival_pairs.withColumn("compete_relation", F.lit(RIVAL))
    )
