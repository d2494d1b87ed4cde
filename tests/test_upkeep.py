"""Tests for commit reverts, partition compaction and incremental replica sync based on the commit log."""

import shutil
import uuid
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from showtally.cli import main
from showtally.dates import ALL_DATES, DateSet
from showtally.errors import ConflictError, InputError, MissingTableError
from showtally.jobs.replica import SHARES_TABLE, sync_replica
from showtally.jobs.upkeep import get_changed_dates, compact_reports, revert_commit
from showtally.sources.sites import open_backend
from showtally.sources.store import ReportStore
from tests.support import (
    Stopped,
    day,
    jobs_run,
    paths_opened,
    create_report_df,
    rows,
    list_stored_files,
)


@pytest.fixture
def store(spark, tmp_path) -> ReportStore:
    seeded_store = ReportStore(spark, str(tmp_path / "reports"))
    publish(seeded_store, {1: "Old", 2: "Old", 3: "Old"})
    return seeded_store


def publish(store: ReportStore, film_by_day: dict[int | None, str | None]) -> None:
    """Replace each given day's partition with a single film, or clear it if the film is None."""
    records = [
        (day_num and day(day_num), film) for day_num, film in film_by_day.items()
    ]
    updates_df = create_report_df(
        store[SHARES_TABLE], "op_date film", *[row for row in records if row[1]]
    )
    store[SHARES_TABLE].replace_slice(
        updates_df, DateSet(op_date for op_date, _ in records).contains("op_date")
    )


def films(spark, location: str) -> dict[int | None, str]:
    return {
        date and date.day: film
        for date, film in rows(
            open_backend(spark, location).read(SHARES_TABLE), "op_date", "film"
        )
    }


def test_revert_runs_no_spark_jobs_and_preserves_later_commits_and_audit_log(
    spark, store
):
    with store.publishing() as txn:
        publish(txn, {2: "Bad", 3: None, 4: "Bad", None: "Bad"})
        txn["refresh_audit"].append(
            create_report_df(txn["refresh_audit"], "snapshot_date run", (day(2), 1))
        )
    publish(store, {1: "Closed"})
    with jobs_run(spark) as jobs:
        main(["revert", "2", "--target", store.folder])
    assert jobs == [] and films(spark, store.folder) == {
        1: "Closed",
        2: "Old",
        3: "Old",
    }
    assert rows(store["refresh_audit"].read(), "run") == [(1,)]
    revert_commit(store, 4)
    assert films(spark, store.folder) == {None: "Bad", 1: "Closed", 2: "Bad", 4: "Bad"}


def test_revert_fails_on_conflicting_later_commit_or_deleted_directory(spark, store):
    publish(store, {2: "Bad", 3: None})
    publish(store, {3: "Later"})
    with pytest.raises(ConflictError):
        revert_commit(store, 2)
    publish(store, {1: "Bad"})
    for directory in store.unused_folders(commits_kept=1):
        shutil.rmtree(directory)
    for commit in (0, 4, 5):
        with pytest.raises(InputError, match="no longer"):
            revert_commit(store, commit)
    assert films(spark, store.folder) == {1: "Bad", 2: "Bad", 3: "Later"}


def test_changes_command_lists_dates_changed_by_recent_commits(store, capsys):
    publish(store, {2: "New", 3: None})
    main(["changes", "--target", store.folder])
    assert capsys.readouterr().out.splitlines() == [
        f"1 {SHARES_TABLE}: 3 from {day(1)} to {day(3)}",
        f"2 {SHARES_TABLE}: 2 from {day(2)} to {day(3)}",
    ]
    with pytest.raises(InputError, match="by date"):
        get_changed_dates(store, "late_screenings", 1, 2)


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(store):
    audit_table = store["refresh_audit"]
    merges_table = store["history_merges"]
    runs = [(None, 1), (None, 2), (day(1), 3), (day(2), 4), (day(2), 4), (day(2), 5)]
    for run in runs:
        audit_table.append(create_report_df(audit_table, "snapshot_date run", run))
    for merge_no in (1, 2):
        merges_table.append(create_report_df(merges_table, "merge_no", (merge_no,)))
    before_df = audit_table.read()
    audit_files = list_stored_files(audit_table)
    share_files = list_stored_files(store[SHARES_TABLE])
    main(["compact", "--target", store.folder])
    compact_reports(store)
    assert (
        store.commits.numbers()[-1] == 10
        and list_stored_files(store[SHARES_TABLE]) == share_files
    )
    assert [
        len(store.commits.holdings()[table.name])
        for table in (audit_table, merges_table)
    ] == [3, 1]
    assert (
        rows(audit_table.read(), "snapshot_date", "run")
        == rows(before_df, "snapshot_date", "run")
        == runs
    )
    assert rows(merges_table.read(), "merge_no") == [(1,), (2,)]
    assert [
        Path(file).parent.name for file in audit_files & list_stored_files(audit_table)
    ] == [f"snapshot_date={day(1)}"]


def test_quarantine_writes_conflict_only_on_same_date_and_reruns_do_not_commit(store):
    def quarantine_line(target_store: ReportStore, day_num: int) -> None:
        lines_df = create_report_df(
            target_store["quarantined_lines"],
            "snapshot_date line_no",
            (day(day_num), day_num),
        )
        target_store["quarantined_lines"].append_missing(
            lines_df, ["line_no"], among=F.col("snapshot_date") == day(day_num)
        )

    with store.publishing() as txn:
        quarantine_line(txn, 1)
        quarantine_line(store, 2)
    quarantine_line(store, 2)
    with pytest.raises(ConflictError), store.publishing() as txn:
        quarantine_line(txn, 3)
        quarantine_line(store, 3)
    assert rows(store["quarantined_lines"].read(), "line_no") == [(1,), (2,), (3,)]
    assert store.commits.numbers() == [1, 2, 3, 4]


@pytest.mark.parametrize("kind", ["folder", "database"])
def test_sync_reads_only_changed_partitions(spark, store, tmp_path, kind):
    replica = (
        str(tmp_path / "copy")
        if kind == "folder"
        else f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    )
    assert sync_replica(spark, store.folder, replica, [SHARES_TABLE]) == {
        SHARES_TABLE: ALL_DATES
    }
    publish(store, {2: "New", None: "Undated"})
    publish(store, {3: None})
    with paths_opened(store.folder) as read_paths:
        assert sync_replica(spark, store.folder, replica, [SHARES_TABLE]) == {
            SHARES_TABLE: {None, day(2), day(3)}
        }
    assert len(read_paths) == 2 and films(spark, replica) == {
        None: "Undated",
        1: "Old",
        2: "New",
    }
    with jobs_run(spark) as jobs:
        assert sync_replica(spark, store.folder, replica, [SHARES_TABLE]) == {}
    assert jobs == []


def test_interrupted_sync_recovers_after_copied_commit_is_reverted(
    spark, store, tmp_path
):
    replica = str(tmp_path / "copy")
    sync_replica(spark, store.folder, replica, [SHARES_TABLE])
    publish(store, {2: "Bad"})
    with patch(
        "showtally.jobs.replica.leave_marker", side_effect=Stopped
    ), pytest.raises(Stopped):
        sync_replica(spark, store.folder, replica, [SHARES_TABLE])
    revert_commit(store, 2)
    assert sync_replica(spark, store.folder, replica, [SHARES_TABLE]) == {
        SHARES_TABLE: {day(2)}
    }
    assert films(spark, replica) == {1: "Old", 2: "Old", 3: "Old"}


def test_sync_falls_back_to_full_copy_after_commit_expiry_and_rejects_empty_source(
    spark, store, tmp_path
):
    replica = str(tmp_path / "copy")
    sync_replica(spark, store.folder, replica, [SHARES_TABLE])
    publish(store, {1: None})
    shutil.rmtree(min(Path(store.commits.folder).iterdir()))
    assert sync_replica(spark, store.folder, replica, [SHARES_TABLE]) == {
        SHARES_TABLE: ALL_DATES
    }
    with pytest.raises(MissingTableError):
        sync_replica(spark, str(tmp_path / "empty"), replica, [SHARES_TABLE])
    assert films(spark, replica) == {2: "Old", 3: "Old"}
