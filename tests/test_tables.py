"""Tests for partitioned tables, CSV and JSON report exports, and JDBC reads and writes."""

import csv
import json
import shutil
import uuid
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showtally.dates import DateRange
from showtally.errors import LoadError
from showtally.schemas import DATE, LONG, MONEY_SUM, TEXT, columns
from showtally.sources.database import Database
from showtally.sources.report_files import export_csv, export_json, read_csv, read_json
from showtally.sources.tables import Table
from tests.support import day, money, rows, settings

SCHEMA = columns(op_date=DATE, film=TEXT, session=LONG, bo=MONEY_SUM)
LABELS = {"film": "影片", "session": "场次", "bo": "票房", "op_date": "票房日期"}

# Synthetic titles that text formats often fail to round-trip.
EDGE_CASE_STRINGS = [
    "",
    None,
    " a ",
    "a,b",
    '"',
    '""',
    "a\nb",
    "a\r\nb",
    "\r",
    "\\",
    '\\"',
    "\\N",
    "null",
    "#a",
    "𠮷",
]
EDGE_CASE_STRINGS.append("长" * 40_000)


def create_df(spark, *records):
    row_dicts = [dict(zip(SCHEMA.names, record, strict=False)) for record in records]
    return spark.createDataFrame(
        pa.table({name: [row.get(name) for row in row_dicts] for name in SCHEMA.names}),
        SCHEMA,
    )


@pytest.fixture
def table(spark, tmp_path) -> Table:
    seeded_table = Table(spark, str(tmp_path / "table"), SCHEMA, "op_date")
    seeded_table.overwrite(
        create_df(
            spark, *[(op_date, "old") for op_date in (None, day(1), day(2), day(3))]
        )
    )
    return seeded_table


@pytest.fixture
def awkward(spark):
    amount = money("12345678901234567890123456.01")
    return create_df(
        spark,
        *[
            (day(1 + i % 2), film, i, amount)
            for i, film in enumerate(EDGE_CASE_STRINGS)
        ],
    )


def test_replace_slice_replaces_only_matching_partitions(spark, table):
    for _ in range(2):
        table.replace_slice(
            create_df(spark, (day(1), "stray"), (day(3), "new")),
            DateRange(day(2)).contains("op_date"),
        )
        assert rows(table.read(), "op_date", "film") == [
            (None, "old"),
            (day(1), "old"),
            (day(3), "new"),
        ]


def test_clear_removes_null_partition(table):
    table.clear(F.col("op_date").isNull() | (F.col("op_date") > day(1)))
    assert rows(table.read(), "op_date") == [(day(1),)]


def test_overwrite_ignores_session_partition_overwrite_mode(spark, table):
    with settings(spark, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}):
        table.overwrite(create_df(spark, (day(9), "new")))
    assert rows(table.read(), "film") == [("new",)]


def test_failed_write_leaves_slice_unchanged(spark, table):
    failing_df = (
        create_df(spark, (day(1), "new"))
        .repartition(1)
        .withColumn("film", F.raise_error("broken"))
    )
    with pytest.raises(Exception, match="broken"):
        table.replace_slice(failing_df, F.lit(True))
    assert rows(table.read(), "film") == [("old",)] * 4


def test_append_missing_skips_existing_keys(spark, table):
    table.append_missing(
        create_df(spark, (None, "new"), (day(3), "new"), (day(4), "new")), ["op_date"]
    )
    assert rows(table.read().filter("film = 'new'"), "op_date") == [(day(4),)]


def test_append_does_not_commit_task_output_from_killed_job(spark, table):
    orphaned_task_dir = Path(
        table.path, "_temporary/0/task_202401010000_0001_m_000000", f"op_date={day(9)}"
    )
    shutil.copytree(Path(table.path, f"op_date={day(1)}"), orphaned_task_dir)
    table.append(create_df(spark, (day(9), "new")))
    assert rows(table.read().filter(F.col("op_date") == day(9)), "film") == [("new",)]


def test_csv_round_trips(spark, awkward, tmp_path):
    export_csv(awkward, str(tmp_path / "csv"), LABELS, ["session"], split_by="op_date")
    assert rows(read_csv(spark, str(tmp_path / "csv"), LABELS, SCHEMA)) == rows(awkward)


def test_csv_files_include_header_and_preserve_sort_order(spark, tmp_path):
    report_df = create_df(
        spark, *[(day(1 + i % 2), "a", i * 37 % 200) for i in range(200)]
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        export_csv(
            report_df,
            str(tmp_path / "csv"),
            LABELS,
            [F.desc("session")],
            split_by="op_date",
        )
    paths = sorted(Path(tmp_path, "csv", f"op_date={day(1)}").glob("*.csv"))
    parsed_files = [
        list(csv.reader(path.read_text("utf-8").splitlines())) for path in paths
    ]
    assert len(parsed_files) > 1
    assert all(records[0] == list(LABELS.values()) for records in parsed_files)
    assert [
        int(record[1]) for records in parsed_files for record in records[1:]
    ] == list(range(198, -1, -2))


def test_json_round_trips_and_parses_without_spark(spark, awkward, tmp_path):
    export_json(awkward, str(tmp_path / "json"))
    assert rows(read_json(spark, str(tmp_path / "json"), SCHEMA)) == rows(awkward)
    text = "".join(
        path.read_text("utf-8") for path in (tmp_path / "json").glob("*.json")
    )
    records = [json.loads(line, parse_float=money) for line in text.splitlines()]
    assert "𠮷" in text
    assert (
        dict(
            op_date="2024-01-02",
            film=None,
            session=1,
            bo=money("12345678901234567890123456.01"),
        )
        in records
    )


@pytest.fixture
def database(spark) -> Database:
    return Database(
        spark, f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", connections=2
    )


def test_task_retry_duplicates_cause_reload_on_overwrite_and_error_on_append(
    spark, database
):
    original_write = Database._write
    duplicate_flags = iter([True, False, True])

    def write_with_simulated_retry(self, df, table, *args):
        original_write(self, df, table, *args)
        if next(duplicate_flags):
            original_write(self, df, table, "append")

    with patch.object(Database, "_write", write_with_simulated_retry):
        database.overwrite(create_df(spark, (day(1), "once")), "report")
        assert rows(database.read("report"), "film") == [("once",)]
        with pytest.raises(LoadError):
            database.append(create_df(spark, (day(2), "twice")), "report")


def test_database_supports_overwrite_append_and_date_range_reads(
    spark, database, awkward
):
    database.overwrite(
        create_df(spark, (day(1), "stale")), "report", "bo DECIMAL(28,2)"
    )
    database.overwrite(awkward, "report")
    database.append(create_df(spark, (day(3), "later")), "report")
    assert rows(
        database.read_dates("report", "op_date", DateRange(day(1), day(2)))
    ) == rows(awkward)
    assert rows(
        database.read_dates("report", "op_date", DateRange(day(3))), "film"
    ) == [("later",)]
    assert database.read("report").count() == len(EDGE_CASE_STRINGS) + 1
