"""Operators for the manually maintained venue list and its area hierarchy.

The list grows with the chain, so joins to it have no broadcast hint: Spark broadcasts it while its measured
size allows, and otherwise falls back to a shuffle join with skew handling.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.errors import InputError
from showtally.functions.predicates import matches_filters, all_not_null
from showtally.operators.tuning import prepare_for_skew_join
from showtally.schemas import VENUES, require_columns

logger = logging.getLogger(__name__)

GEO_COLUMNS = ("film_center", "city", "cinema")

# Maps each hierarchy level, from coarsest to finest, to the columns that identify an area at that level.
LEVELS = {
    "total": GEO_COLUMNS[:0],
    "center": GEO_COLUMNS[:1],
    "city": GEO_COLUMNS[:2],
    "cinema": GEO_COLUMNS,
}


def in_level(level: str) -> Column:
    """Return a predicate for rows with a non-null area name at ``level``. A null parent is treated as its own group."""
    return all_not_null(*LEVELS[level][-1:])


def get_current_venues(entries: DataFrame) -> DataFrame:
    """Deduplicate entries by feed name, keeping the highest ``venue_id``. Entries with a null feed name are all kept."""
    fallback_key = F.when(F.col("pos_cinema").isNull(), F.col("venue_id")).alias(
        "_unnamed"
    )
    latest_values = [
        F.max_by(name, "venue_id").alias(name)
        for name in entries.columns
        if name != "pos_cinema"
    ]
    return (
        entries.groupBy("pos_cinema", fallback_key)
        .agg(*latest_values)
        .select(entries.columns)
    )


def filter_operating_venues(venues: DataFrame) -> DataFrame:
    """Return the venues that are in operation."""
    return venues.filter(F.col("op_status") == 1)


def drop_suspended(venues: DataFrame, suspended: DataFrame) -> DataFrame:
    """Exclude venues that are temporarily closed."""
    return venues.join(
        prepare_for_skew_join(suspended.select("cinema").distinct()),
        "cinema",
        "left_anti",
    )


def enrich_venue(
    df: DataFrame, venues: DataFrame, columns: Sequence[str] = GEO_COLUMNS
) -> DataFrame:
    """Left join venue columns on the feed name, ``pos_cinema``. Unmatched rows get nulls."""
    return df.join(venues.select("pos_cinema", *columns), "pos_cinema", "left").select(
        *df.columns, *columns
    )


def list_child_areas(
    venues: DataFrame, parent_level: str | None = None, parent: str | None = None
) -> DataFrame:
    """Return drill-down lists: each centre's cities, regardless of status, and each city's operating cinemas."""
    parent_child_pairs = venues.selectExpr(
        "stack(2, 'center', film_center, city, 'city', city, IF(op_status = 1, cinema, NULL))"
        " AS (parent_level, parent, child)"
    )
    return parent_child_pairs.filter(
        all_not_null("parent", "child")
        & matches_filters(parent_level=parent_level, parent=parent)
    ).distinct()


def find_venue_problems(entries: DataFrame) -> DataFrame:
    """Find duplicate keys that would cause join fan-out or split an area, each with its occurrence count ``n``."""
    venues = get_current_venues(entries)
    keys_by_problem = {
        "repeated_pos_cinema": entries.select("pos_cinema"),
        "shared_code": venues.select("cinema_code"),
        "cinema_in_several_cities": venues.select("cinema", "city")
        .distinct()
        .select("cinema"),
        "city_in_several_centers": venues.select("city", "film_center")
        .distinct()
        .select("city"),
    }
    labelled_keys = [
        keys.toDF("name").withColumn("problem", F.lit(problem))
        for problem, keys in keys_by_problem.items()
    ]
    non_null_keys = reduce(DataFrame.union, labelled_keys).filter(all_not_null("name"))
    key_counts = non_null_keys.groupBy("problem", "name").agg(F.count("*").alias("n"))
    return key_counts.filter(F.col("n") > 1)


def check_venue_list(entries: DataFrame) -> None:
    """Raise ``InputError`` for missing columns or a null or duplicate ``venue_id``; warn if the list is empty."""
    require_columns(entries, VENUES, "venues")
    id_checks = entries.groupBy("venue_id").agg(
        (F.isnull("venue_id") | (F.count("*") > 1)).alias("ambiguous")
    )
    first_row = id_checks.orderBy(F.desc("ambiguous")).first()
    if first_row and first_row.ambiguous:
        raise InputError(
            f"venues: some entries have a missing or repeated venue_id, such as {first_row.venue_id}."
        )
    if not first_row:
        logger.warning(
            "The venue list is empty, so screenings count only towards the chain's totals."
        )
