"""Report exports that round-trip losslessly: CSV for end users and JSON Lines for report clients.

An export fails if the target folder exists, unless a different Spark save mode is given.
"""

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from showtally.operators.paging import Order

# Escape quotes by doubling them, as spreadsheets expect, and preserve whitespace.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_JSON_OPTIONS = {
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def export_csv(
    report_df: DataFrame,
    folder: str,
    labels: Mapping[str, str],
    order: Order,
    split_by: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write the labelled columns as sorted UTF-8 CSV, with the labels as the header of every file.

    With ``split_by``, the output is partitioned by that column. A large report is range-partitioned into several
    files whose names follow the sort order. Null is written as an empty field and an empty string as ``""``.
    """
    partition_columns = [split_by] if split_by else []
    labelled_columns = [F.col(name).alias(label) for name, label in labels.items()]
    sorted_df = report_df.orderBy(*partition_columns, *order, *labels).select(
        *labelled_columns, *partition_columns
    )
    writer = sorted_df.write.partitionBy(partition_columns).options(
        **_CSV_OPTIONS, partitionOverwriteMode="static"
    )
    writer.mode(mode).csv(folder)


def read_csv(
    spark: SparkSession, folder: str, labels: Mapping[str, str], schema: StructType
) -> DataFrame:
    """Read the output of ``export_csv``, restoring the column names and types of ``schema``."""
    csv_schema = StructType(
        [StructField(label, schema[name].dataType) for name, label in labels.items()]
    )
    # The reader converts any string equal to nullValue to null, so use a sentinel that will not occur in the data.
    reader = spark.read.options(
        **_CSV_OPTIONS,
        nullValue=uuid.uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        recursiveFileLookup=True,
        mode="FAILFAST",
    )
    return reader.schema(csv_schema).csv(folder).toDF(*labels).select(schema.names)


def export_json(report_df: DataFrame, folder: str, mode: str = "errorifexists") -> None:
    """Write one UTF-8 JSON object per line, with ISO dates, plain numbers and explicit nulls."""
    report_df.write.options(**_JSON_OPTIONS, ignoreNullFields=False).mode(mode).json(
        folder
    )


def read_json(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read JSON Lines with a declared schema, failing on any line that does not match it."""
    return (
        spark.read.schema(schema)
        .options(lineSep=_JSON_OPTIONS["lineSep"], mode="FAILFAST")
        .json(folder)
    )
