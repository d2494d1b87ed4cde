"""An inverted index of film titles that maps each date and one- or two-character n-gram (``piece``) to its films.

A title can contain a keyword only if it contains the keyword's first n-gram, so a search reads that n-gram's entries
and then checks their full titles. Every film is also indexed under the empty string, so an empty keyword matches it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_not_null
from showtally.operators.screenings import is_active, with_film

NGRAM_LENGTH = 2


def build_index_entries(screenings: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the distinct ``op_date``, lowercase n-gram (``piece``) and ``film`` of active screenings with a title."""
    titles = (
        screenings.filter(is_active() & all_not_null("film_raw"))
        .select("op_date", "film_raw")
        .distinct()
    )
    films = with_film(titles, aliases).select("op_date", "film").distinct()
    # The lookahead captures an n-gram at every code point without consuming it, so the n-grams overlap.
    patterns = [
        F.lit(f"(?s)(?=(.{{{length}}})).") for length in range(1, NGRAM_LENGTH + 1)
    ]
    ngrams = F.concat(
        F.lit([""]),
        *[F.regexp_extract_all(F.lower("film"), pattern) for pattern in patterns],
    )
    return films.select(
        "op_date", F.explode(F.array_distinct(ngrams)).alias("piece"), "film"
    )


def search_index(index: DataFrame, keyword: str) -> DataFrame:
    """Return each ``op_date`` and ``film`` whose title contains the keyword as a case-insensitive literal substring.

    The filter is pushed down to the scan, and no shuffle is needed.
    """
    lower_keyword = F.lower(F.lit(keyword))
    candidates = index.filter(
        F.col("piece") == F.left(lower_keyword, F.lit(NGRAM_LENGTH))
    )
    return candidates.filter(F.lower("film").contains(lower_keyword)).select(
        "op_date", "film"
    )


def summarize_index(index: DataFrame) -> DataFrame:
    """Return the number of ``dates`` and the first and last date for each non-empty n-gram and film."""
    date_bounds = F.min("op_date").alias("first_date"), F.max("op_date").alias(
        "last_date"
    )
    return (
        index.filter(F.col("piece") != "")
        .groupBy("piece", "film")
        .agg(F.count("*").alias("dates"), *date_bounds)
    )
