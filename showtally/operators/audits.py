"""Data quality checks on the screenings entered by cinemas."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.functions.ratios import percent
from showtally.functions.times import format_time_of_day, minutes
from showtally.functions.titles import (
    FORMATS,
    LANGUAGES,
    count_features,
    split_features,
    extract_title_format,
)
from showtally.operators.screenings import SLOT_KEY, is_active, is_open, with_film
from showtally.operators.tuning import prepare_for_skew_join
from showtally.operators.venues import enrich_venue, filter_operating_venues
from showtally.operators.watchlist import ALLOWED_HOURS, flag_watchlisted

# One projection format and one language.
EXPECTED_FEATURES = 2

# Two screenings in the same hall conflict if they start less than this many minutes apart.
TURNAROUND_MINUTES = 60


def feature_audit(
    screenings: DataFrame,
    venues: DataFrame,
    formats: Mapping[str, str] = FORMATS,
    languages: Collection[str] = LANGUAGES,
) -> DataFrame:
    """Return on-sale screenings with an unexpected ``feature_count``, reported under their raw title."""
    invalid_screenings = (
        screenings.filter(is_open())
        .withColumn(
            "feature_count",
            count_features("film_feature", "film_raw", formats, languages),
        )
        .filter(F.col("feature_count") != EXPECTED_FEATURES)
    )
    return enrich_venue(
        invalid_screenings, filter_operating_venues(venues)
    ).withColumns(
        {
            "film": F.col("film_raw"),
            "session_time": format_time_of_day("session_ts"),
            "occupancy": percent("people", "seats"),
        }
    )


def count_feature_violations(
    screenings: DataFrame,
    formats: Mapping[str, str] = FORMATS,
    languages: Collection[str] = LANGUAGES,
) -> DataFrame:
    """Count on-sale screenings with invalid features per cinema, raw title and violation type (``fault``).

    A plain feature count misses a 3D title entered as 2D, or two languages with no format. This check
    validates formats and languages separately, so the cinema knows what to correct.
    """

    def match_features(allowed_values: Collection[str]) -> Column:
        features = split_features(F.coalesce("film_feature", F.lit("")))
        return F.array_intersect(
            features, F.lit(list(allowed_values)).cast("array<string>")
        )

    screening_counts = (
        screenings.filter(is_open())
        .groupBy("pos_cinema", "film_raw", "film_feature")
        .count()
    )
    single_formats = ",".join(formats.values()).split(",")
    parsed = screening_counts.withColumns(
        {
            "formats": match_features(single_formats),
            "languages": match_features(languages),
        }
    )
    title_formats = F.split(extract_title_format("film_raw", formats), ",")
    rules = {
        "no_format": F.size("formats") == 0,
        "several_formats": F.size("formats") > 1,
        "format_contradicts_title": F.array_size(
            F.array_except("formats", title_formats)
        )
        > 0,
        "no_language": F.size("languages") == 0,
        "several_languages": F.size("languages") > 1,
    }
    violation = F.explode(
        F.array_compact(
            F.array(*[F.when(condition, name) for name, condition in rules.items()])
        )
    )
    by_violation = parsed.withColumn("fault", violation).groupBy(
        "pos_cinema", "film_raw", "fault"
    )
    return by_violation.agg(F.sum("count").alias("session"))


def build_cinema_scorecard(
    screenings: DataFrame, venues: DataFrame, aliases: DataFrame, watchlist: DataFrame
) -> DataFrame:
    """Return one row per input venue with counts of scheduling violations among its active screenings.

    Screenings are aggregated by slot before the window that detects hall conflicts, so the window partition
    size depends on the length of the period rather than the row count.
    """
    metrics = {
        "session": F.lit(True),
        "not_on_sale": ~is_open(),
        "off_hours": F.col("watchlisted") & ~ALLOWED_HOURS.allow(),
        "oversold": F.col("people") > F.col("seats"),
    }
    flagged = flag_watchlisted(
        with_film(screenings.filter(is_active()), aliases), watchlist
    )
    slot_counts = flagged.groupBy(*SLOT_KEY).agg(
        *[F.count_if(condition).alias(name) for name, condition in metrics.items()]
    )
    previous_start = F.lag("session_ts").over(
        Window.partitionBy("pos_cinema", "hall").orderBy("session_ts")
    )
    has_conflict = all_not_null("hall") & (
        F.col("session_ts") < previous_start + minutes(TURNAROUND_MINUTES)
    )
    scores = (
        slot_counts.withColumn("clash", has_conflict)
        .groupBy("pos_cinema")
        .agg(
            *[F.sum(name).alias(name) for name in metrics],
            F.count_if("clash").alias("hall_clashes")
        )
    )
    cinemas = venues.filter(all_not_null("pos_cinema")).select(
        "pos_cinema", "cinema", "city"
    )
    return cinemas.join(scores, "pos_cinema", "left").fillna(0)


def find_unlisted_screenings(
    screenings: DataFrame, venues: DataFrame, aliases: DataFrame, shows: DataFrame
) -> DataFrame:
    """Return on-sale screenings at operating cinemas with no ticket feed show for the same hall and start time.

    ``cinema_in_feed`` distinguishes a missing show from a cinema that the feed does not cover at all.
    """
    on_sale = (
        with_film(screenings.filter(is_open() & all_not_null(*SLOT_KEY)), aliases)
        .select(*SLOT_KEY, "film")
        .distinct()
    )
    enriched = enrich_venue(
        on_sale, filter_operating_venues(venues), ["cinema_code"]
    ).filter(all_not_null("cinema_code"))
    feed_slots = shows.select(
        "cinema_code",
        F.col("hall_name").alias("hall"),
        F.col("show_ts").alias("session_ts"),
    )
    feed_cinemas = shows.select("cinema_code", F.lit(True).alias("covered")).distinct()
    return (
        enriched.join(feed_slots.distinct(), feed_slots.columns, "left_anti")
        .join(prepare_for_skew_join(feed_cinemas), "cinema_code", "left")
        .select(
            *SLOT_KEY,
            "film",
            "cinema_code",
            all_not_null("covered").alias("cinema_in_feed")
        )
    )
