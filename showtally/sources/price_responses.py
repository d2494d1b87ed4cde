"""Parsing and validation of landed ticket-feed responses, which may be truncated or corrupt.

A corrupt line cannot identify its pull, so each pull has its own partition folder: ``account_id=7/pulled_at=TIME``,
with the time formatted as ``2024-03-11 09:00:00`` and colons escaped as ``%3A``. Files hold one JSON response per line.
"""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructField, StructType

from showtally.functions.predicates import all_of
from showtally.operators.price_feed import PULL_KEY
from showtally.schemas import PRICE_PAGES, TEXT

MALFORMED, WRONG_TYPE = "malformed", "wrong_type"

_CORRUPT_RECORD_COLUMN = "_unfit"


def read_responses(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read every line under a folder into the price page columns, plus ``file_path`` and a ``reason`` if invalid.

    A line is ``malformed`` unless it is exactly one JSON value, and ``wrong_type`` unless every declared field is
    null, absent or of its declared type; extra fields are allowed. An invalid line keeps its raw text in ``line``,
    and all its page fields except the pull key are null. The pull key comes from the partition path, falling back
    to the line's own values, where parseable, for files outside partition folders.
    """
    lines_df = spark.read.options(recursiveFileLookup=True, lineSep="\n").text(
        landing_dir
    )
    schema = StructType([*PRICE_PAGES, StructField(_CORRUPT_RECORD_COLUMN, TEXT)])
    # Spark's parsers stop after the first value, so wrap the line in an array with a sentinel to detect trailing text.
    wrapped_json = F.try_parse_json(
        F.concat(F.lit("["), "value", F.lit(f',"{_CORRUPT_RECORD_COLUMN}"]'))
    )
    parsed_df = lines_df.select(
        F.col("_metadata.file_path").alias("file_path"),
        "value",
        F.from_json(
            "value", schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
        ).alias("page"),
        wrapped_json.alias("json"),
    )
    is_json = F.try_variant_get("json", "$[1]", "string").eqNullSafe(
        _CORRUPT_RECORD_COLUMN
    )
    has_valid_types = ~_may_have_type_mismatch("value") | _matches_type(
        F.try_variant_get("json", "$[0]", "variant"), PRICE_PAGES
    )
    matches_schema = F.isnull(F.col("page")[_CORRUPT_RECORD_COLUMN]) & has_valid_types
    validated_df = parsed_df.withColumn(
        "reason", F.when(~is_json, MALFORMED).when(~matches_schema, WRONG_TYPE)
    )

    is_valid = F.isnull("reason")
    fields = {name: F.when(is_valid, F.col("page")[name]) for name in PRICE_PAGES.names}
    fields |= {
        name: F.coalesce(_extract_partition_value(name), F.col("page")[name])
        for name in PULL_KEY
    }
    raw_line = F.when(~is_valid, F.col("value")).alias("line")
    return validated_df.select(
        *[value.alias(name) for name, value in fields.items()],
        "file_path",
        raw_line,
        "reason",
    )


def _extract_partition_value(name: str) -> Column:
    """Extract a partition value from the file path, which is escaped twice: as a folder name and then as a URI."""
    escaped = F.regexp_extract("file_path", f".*/{name}=([^/]*)/", 1)
    return F.try_url_decode(F.try_url_decode(escaped)).try_cast(
        PRICE_PAGES[name].dataType
    )


def _iter_leaf_fields(name: str, data_type: DataType) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_numeric)`` for every leaf field at any depth."""
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _iter_leaf_fields(field.name, field.dataType)
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_fields(name, data_type.elementType)
    else:
        yield name, isinstance(data_type, NumericType)


def _may_have_type_mismatch(line_column: str) -> Column:
    """Flag lines that need the full type check, so most lines skip a variant lookup for every field of every show.

    False only for JSON that ``_matches_type`` would accept. True whenever a declared field name is followed by a
    value of another type, or a Unicode escape could encode part of a field name.
    """
    fields = list(_iter_leaf_fields("", PRICE_PAGES))
    numeric_names, string_names = (
        "|".join(name for name, is_numeric in fields if is_numeric == expected)
        for expected in (True, False)
    )
    mismatch_pattern = (
        rf'"(?:(?:{numeric_names})"\s*+:\s*+"|(?:{string_names})"\s*+:\s*+[^"n])'
    )
    return F.col(line_column).contains(r"\u00") | F.col(line_column).rlike(
        mismatch_pattern
    )


def _matches_type(value: Column, data_type: DataType) -> Column:
    """Check that a JSON value is null or of the declared type. The typed reader alone coerces between 7 and "7"."""
    if isinstance(data_type, StructType):
        return all_of(
            _matches_type(
                F.try_variant_get(value, f"$.{f.name}", "variant"), f.dataType
            )
            for f in data_type
        )
    if isinstance(data_type, ArrayType):
        elements = value.try_cast("array<variant>")
        return F.coalesce(
            F.forall(
                elements, lambda element: _matches_type(element, data_type.elementType)
            ),
            F.lit(True),
        )
    actual_type = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    return (
        actual_type != "STRING"
        if isinstance(data_type, NumericType)
        else actual_type.isin("STRING", "VOID")
    )
