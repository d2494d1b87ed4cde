"""Tests for detecting and repairing out-of-sync replica dates across folder and database backends."""

import uuid
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from showtally.cli import main
from showtally.dates import ALL_DATES
from showtally.errors import LoadError, MissingTableError
from showtally.jobs.replica import (
    PRESALE_TABLE,
    SHARES_TABLE,
    close_replica_day,
    repair_replica,
)
from showtally.sources.database import Database, DateSlice
from showtally.sources.sites import open_backend
from showtally.sources.store import ReportStore
from tests.support import (
    Stopped,
    at,
    day,
    money,
    paths_opened,
    create_report_df,
    rows,
    stop_at,
    list_stored_files,
)

COLUMN_NAMES = "op_date city cinema bo fetched_at"


def share(day_number, city="A", cinema="X", bo="1.00") -> tuple:
    # The export timestamp falls in a daylight saving gap in the test time zone.
    return day_number and day(day_number), city, cinema, money(bo), at(70, "02:30")


SOURCE_ROWS = [
    share(1),
    share(2),
    share(3),
    share(4),
    share(4, "B"),
    share(5, None),
    share(6),
    share(7, None),
    share(8),
]

# Injected corruption: an extra cent, two duplicate rows, a cent moved between rows, an empty string instead of null,
# a missing date, a value in the wrong column, and two dates absent from the source.
CORRUPTED_ROWS = [
    share(1),
    share(2, bo="1.01"),
    *[share(3)] * 3,
    share(4, bo="0.99"),
    share(4, "B", bo="1.01"),
    share(5, ""),
]
CORRUPTED_ROWS += [share(7, "X", None), share(8), share(9), share(None)]


def create_site_location(
    spark, base_dir: Path, kind: str, records: list[tuple] | None
) -> str:
    name = uuid.uuid4().hex
    location = (
        str(base_dir / name)
        if kind == "folder"
        else f"jdbc:derby:memory:test_{name};create=true"
    )
    if records is not None:
        shares_df = create_report_df(
            ReportStore(spark, str(base_dir))[SHARES_TABLE], COLUMN_NAMES, *records
        )
        with_ids_df = shares_df.withColumn("id", F.day("op_date"))
        open_backend(spark, location).replace(
            [DateSlice(SHARES_TABLE, with_ids_df, "op_date", ALL_DATES)]
        )
    return location


@pytest.mark.parametrize(
    ("of", "to"),
    [("folder", "folder"), ("folder", "database"), ("database", "database")],
)
def test_repair_counts_and_fixes_all_mismatches_idempotently(spark, tmp_path, of, to):
    source = create_site_location(spark, tmp_path, of, SOURCE_ROWS)
    replica = create_site_location(spark, tmp_path, to, CORRUPTED_ROWS)
    assert rows(
        repair_replica(spark, source, replica, [SHARES_TABLE]).drop("report")
    ) == [
        (None, 0, 1, True),
        (day(1), 0, 0, False),
        (day(2), 1, 1, True),
        (day(3), 0, 2, True),
        (day(4), 2, 2, True),
        (day(5), 1, 1, True),
        (day(6), 1, 0, True),
        (day(7), 1, 1, True),
        (day(8), 0, 0, False),
        (day(9), 0, 1, True),
    ]
    replica_backend = open_backend(spark, replica)
    assert (
        rows(replica_backend.read(SHARES_TABLE), *COLUMN_NAMES.split()) == SOURCE_ROWS
    )
    with patch.object(
        type(replica_backend),
        "replace",
        side_effect=AssertionError("nothing should be written"),
    ):
        assert (
            rows(repair_replica(spark, source, replica, [SHARES_TABLE]), "repaired")
            == [(False,)] * 8
        )


def test_repair_is_atomic_and_skips_matching_partitions(spark, tmp_path):
    source, replica = (
        ReportStore(spark, create_site_location(spark, tmp_path, "folder", records))
        for records in (SOURCE_ROWS, CORRUPTED_ROWS)
    )
    source[PRESALE_TABLE].overwrite(
        create_report_df(source[PRESALE_TABLE], "fetch_date film", (day(1), "Moon"))
    )
    files_before = list_stored_files(replica[SHARES_TABLE])
    with stop_at("replace_slice", PRESALE_TABLE), pytest.raises(Stopped):
        repair_replica(spark, source.folder, replica.folder)
    assert list_stored_files(replica[SHARES_TABLE]) == files_before

    main(["repair-replica", replica.folder, "--target", source.folder])
    unchanged_files = files_before & list_stored_files(replica[SHARES_TABLE])
    assert {Path(file).parent.name for file in unchanged_files} == {
        f"op_date={day(1)}",
        f"op_date={day(8)}",
    }
    assert rows(replica[PRESALE_TABLE].read(), "film") == [("Moon",)]


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_missing_source_table_does_not_truncate_replica(spark, tmp_path, kind):
    replica = create_site_location(spark, tmp_path, "folder", SOURCE_ROWS)
    with pytest.raises(MissingTableError):
        repair_replica(
            spark,
            create_site_location(spark, tmp_path, kind, None),
            replica,
            [SHARES_TABLE],
        )
    assert open_backend(spark, replica).read(SHARES_TABLE).count() == len(SOURCE_ROWS)


def test_repair_raises_on_decimal_precision_loss(spark, tmp_path):
    source = create_site_location(spark, tmp_path, "folder", [share(1, bo="1.25")])
    replica = Database(spark, create_site_location(spark, tmp_path, "database", None))
    replica.overwrite(
        ReportStore(spark, source)[SHARES_TABLE].no_rows(),
        SHARES_TABLE,
        "bo DECIMAL(20,0)",
    )
    with pytest.raises(LoadError, match="2024-01-01"):
        repair_replica(spark, source, replica, [SHARES_TABLE])


def test_single_date_copy_lists_only_its_partition(spark, tmp_path):
    source, replica = (
        create_site_location(spark, tmp_path, "folder", records)
        for records in (SOURCE_ROWS, CORRUPTED_ROWS)
    )
    with paths_opened(str(tmp_path)) as opened_paths:
        close_replica_day(spark, source, replica, day(2))
    assert [Path(path).name for path in opened_paths] == [f"op_date={day(2)}"]
