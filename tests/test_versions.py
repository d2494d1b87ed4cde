"""Tests for versioned tables: snapshot isolation, atomic commits and write conflict detection."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from showtally.cli import main
from showtally.dates import DateRange, DateSet
from showtally.errors import ConflictError, InputError, MissingTableError
from showtally.jobs.audit_trail import WriteMetrics
from showtally.jobs.shares import TABLES, close_share_day, load_shares, refresh_shares
from showtally.operators.serving import Area
from showtally.plans.serving.queries import serve_user_pages
from showtally.plans.shares.queries import share_refresh
from showtally.plans.streams.queries import stream_report_refresh
from showtally.reader import ReportReader, ReportRequest
from showtally.sources.folders import try_create_folder_atomically
from showtally.sources.store import ReportStore
from tests.support import (
    Stopped,
    at,
    day,
    export,
    jobs_run,
    paths_opened,
    create_report_df,
    rows,
    count_scanned_rows,
    make_screening,
    stop_at,
    list_stored_files,
    make_venue,
)

OLD_ROWS = [(day(1), "Old"), (day(2), "Old"), (day(3), "Old")]
NEW_ROWS = [(day(1), "Old"), (day(2), "New")]


@pytest.fixture
def chain(chain):
    return chain.land(
        screenings=[
            *export(
                1,
                "12:00",
                *[
                    make_screening(film="Old", start=at(day_num, "20:00"))
                    for day_num in (1, 2, 3)
                ],
            ),
            *export(2, "12:00", make_screening(film="New", start=at(2, "20:00"))),
        ],
        venues=[make_venue("P1", "Alpha")],
        # Synthetic test user.
        user_grants=[dict(grant_id=1, username="root", user_auth_role="admin")],
    )


def refresh(chain, day_num: int) -> None:
    inputs = chain.inputs
    refresh_shares(inputs.feed.final_export(day(day_num)), inputs, chain.target)


def films(store: ReportStore) -> list:
    return [rows(store[name].read(), "op_date", "film") for name in TABLES]


def test_readers_have_snapshot_isolation_and_failed_refresh_is_not_visible(chain):
    refresh(chain, 1)
    before_df = chain.store["screening_detail"].read()
    old_snapshot = chain.store.snapshot()
    reader = ReportReader(chain.inputs, chain.target, "root")
    files_before = list_stored_files(chain.store["film_share_city"])
    with stop_at("replace_slice", "film_share_city"), pytest.raises(Stopped):
        refresh(chain, 2)
    assert films(chain.store) == [OLD_ROWS] * 5

    refresh(chain, 2)
    assert films(chain.store) == [NEW_ROWS] * 5 and chain.store.commits.numbers() == [
        1,
        2,
    ]
    assert (
        films(old_snapshot) == films(chain.store.snapshot(commit=1)) == [OLD_ROWS] * 5
    )
    assert (
        rows(before_df, "op_date", "film")
        == rows(reader.rows(ReportRequest("film_share_total")), "op_date", "film")
        == OLD_ROWS
    )
    unchanged_files = files_before & list_stored_files(chain.store["film_share_city"])
    assert [Path(file).parent.name for file in unchanged_files] == [f"op_date={day(1)}"]


def test_report_stream_commits_batch_atomically_across_tables(chain):
    with stop_at("overwrite", "unscheduled_films"), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        chain.run(stream_report_refresh, target=chain.target)
    assert chain.store.commits.numbers() == []
    chain.run(stream_report_refresh, target=chain.target)
    assert (
        chain.store.commits.numbers() == [1]
        and len(chain.store.commits.holdings()) == 6
    )
    assert rows(chain.store["screening_detail"].read(), "op_date", "film") == NEW_ROWS


def test_date_filter_prunes_partitions_before_listing_files(chain):
    chain.store["film_share_total"].overwrite(
        create_report_df(chain.store["film_share_total"], "op_date film", *OLD_ROWS)
    )
    with paths_opened(chain.target) as read_paths:
        result_df = ReportReader(chain.inputs, chain.target, "root").rows(
            ReportRequest("film_share_total", DateRange(day(3)))
        )
    assert [Path(path).name for path in read_paths] == [
        f"op_date={day(3)}"
    ] and result_df.count() == 1


@pytest.mark.parametrize("audited", [False, True])
def test_city_filter_scans_small_fraction_of_partition(chain, audited):
    area_exprs = (
        "concat('South', id % 2) AS film_center",
        "concat('City', 10 + id % 20) AS city",
        "string(id) AS cinema",
    )
    unsorted_df = chain.spark.range(400_000).selectExpr(
        f"date_add(DATE '{day(1)}', int(id div 400000)) AS op_date", *area_exprs
    )
    with chain.store.publishing(WriteMetrics().watch if audited else None) as txn:
        table = txn["screening_detail"]
        table.overwrite(
            unsorted_df.coalesce(1).unionByName(
                table.no_rows(), allowMissingColumns=True
            )
        )
    request = ReportRequest(
        "screening_detail", DateRange.single(day(1)), Area("city", "City17")
    )
    result_df = (
        ReportReader(chain.inputs, chain.target, "root").rows(request).select("cinema")
    )
    assert (
        len(result_df.collect()) == 20_000
        and 20_000 <= count_scanned_rows(result_df) <= 60_000
    )


def test_serving_pages_does_not_modify_store(chain):
    table = chain.store["film_share_cinema"]
    table.overwrite(
        create_report_df(
            table,
            "op_date film session",
            (day(-100), "Backfilled", 1),
            (day(2), "Stored", 7),
        )
    )
    pages_df = chain.run(serve_user_pages, target=chain.target)
    assert rows(pages_df, "position", "film", "session") == [
        (0, None, 7),
        (1, "Stored", 7),
    ]
    assert rows(table.read(), "film") == [
        ("Backfilled",),
        ("Stored",),
    ] and chain.store.commits.numbers() == [1]


def test_uncommitted_writes_are_isolated_and_snapshots_are_read_only(chain):
    with chain.store.publishing() as txn:
        with txn.publishing() as nested_txn:
            nested_txn["live_status"].overwrite(
                create_report_df(
                    nested_txn["live_status"], "op_date film", (None, "Undated")
                )
            )
        assert rows(txn["live_status"].read(), "op_date", "film") == [(None, "Undated")]
        with pytest.raises(MissingTableError):
            chain.store["live_status"].read()
    with pytest.raises(TypeError, match="snapshot"):
        chain.store.snapshot()["live_status"].clear(F.lit(True))
    chain.store["live_status"].clear(F.isnull("op_date"))
    assert chain.store["live_status"].read().isEmpty()


def test_concurrent_writes_conflict_only_on_same_table(chain):
    commits = chain.store.commits
    with ThreadPoolExecutor(12) as pool:
        list(pool.map(lambda i: commits.change({}, {f"table{i}": [str(i)]}), range(12)))
    assert commits.holdings() == {f"table{i}": [str(i)] for i in range(12)}

    table = chain.store["live_status"]
    with pytest.raises(
        ConflictError, match="live_status"
    ), chain.store.publishing() as txn:
        txn["live_status"].overwrite(
            create_report_df(table, "op_date film", (day(1), "Slow"))
        )
        table.overwrite(create_report_df(table, "op_date film", (day(1), "Fast")))
    assert rows(table.read(), "film") == [("Fast",)]


def test_previous_day_close_does_not_conflict_with_current_day_refresh(chain):
    refresh(chain, 1)
    inputs = chain.land(
        screenings=export(
            1, "05:30", make_screening(film="Final", start=at(1, "20:00"))
        )
    ).inputs
    with chain.store.publishing() as txn:
        load_shares(
            inputs.feed.newest_export(), inputs.feed.day(day(2)).final, inputs, txn
        )
        close_share_day(day(1), inputs, chain.target)
    assert (
        films(chain.store.snapshot(commit=2))
        == [[(day(1), "Final"), *OLD_ROWS[1:]]] * 5
    )
    assert films(chain.store) == [[(day(1), "Final"), (day(2), "New")]] * 5


@pytest.mark.parametrize(
    "rival_day, rival_films", [(2, ["Fast"]), (3, []), (9, ["Fast"])]
)
def test_concurrent_partition_change_within_write_scope_raises_conflict(
    chain, rival_day, rival_films
):
    table = chain.store["film_share_total"]
    table.overwrite(create_report_df(table, "op_date film", *OLD_ROWS))
    concurrent_rows = [(day(rival_day), film) for film in rival_films]
    with pytest.raises(
        ConflictError, match=table.name
    ), chain.store.publishing() as txn:
        txn["live_status"].create()
        txn.replace_slices(
            {table.name: create_report_df(table, "op_date film", *NEW_ROWS)},
            F.col("op_date") > day(1),
        )
        txn[table.name].clear(F.col("op_date") == day(1))
        table.replace_slice(
            create_report_df(table, "op_date film", *concurrent_rows),
            F.col("op_date") == day(rival_day),
        )
    unchanged_rows = [row for row in OLD_ROWS if row[0] != day(rival_day)]
    assert rows(table.read(), "op_date", "film") == sorted(
        unchanged_rows + concurrent_rows
    )
    assert "live_status" not in chain.store


@pytest.mark.parametrize("in_one_draft", [False, True])
def test_concurrent_writes_to_different_partitions_succeed(chain, in_one_draft):
    dates = [None, *map(day, range(1, 6))]
    with (
        chain.store.publishing() if in_one_draft else nullcontext(chain.store)
    ) as store:
        table = store["live_status"]
        table.overwrite(create_report_df(table, "op_date film", *OLD_ROWS))
        updates_df = create_report_df(
            table, "op_date film", *[(op_date, "New") for op_date in dates]
        )
        with ThreadPoolExecutor(len(dates)) as pool:
            list(
                pool.map(
                    lambda op_date: table.replace_slice(
                        updates_df, DateSet([op_date]).contains("op_date")
                    ),
                    dates,
                )
            )
    assert rows(chain.store["live_status"].read(), "op_date", "film") == [
        (op_date, "New") for op_date in dates
    ]


def test_concurrent_audit_appends_to_different_dates_cannot_reuse_run_number(chain):
    audit_table = chain.store["refresh_audit"]
    with pytest.raises(ConflictError), chain.store.publishing() as txn:
        txn[audit_table.name].append(
            create_report_df(audit_table, "snapshot_date run", (day(1), 1))
        )
        audit_table.append(
            create_report_df(audit_table, "snapshot_date run", (day(2), 1))
        )
    assert rows(audit_table.read(), "snapshot_date", "run") == [(day(2), 1)]


def test_atomic_create_does_not_overwrite_existing_directory(spark, tmp_path):
    assert [
        try_create_folder_atomically(spark, f"{tmp_path}/1", "note", text)
        for text in ("first", "second")
    ] == [True, False]
    assert (tmp_path / "1" / "note").read_text() == "first"


def test_unused_folders_excludes_paths_referenced_by_retained_commits(chain, capsys):
    table = chain.store["film_share_total"]
    table.overwrite(create_report_df(table, "op_date film", *OLD_ROWS))
    table.replace_slice(
        create_report_df(table, "op_date film", *NEW_ROWS), F.col("op_date") > day(1)
    )
    assert chain.store.unused_folders(commits_kept=2) == []
    main(["unused", "--target", chain.target, "--keep", "1"])
    unused_dirs = capsys.readouterr().out.split()
    assert [Path(directory).name for directory in unused_dirs] == [
        f"op_date={day(2)}",
        f"op_date={day(3)}",
    ]
    assert not any(
        directory in file
        for directory in unused_dirs
        for file in list_stored_files(table)
    )


def test_store_remains_usable_after_old_commits_are_deleted(chain):
    table = chain.store["film_share_total"]
    for records in (OLD_ROWS, NEW_ROWS):
        table.overwrite(create_report_df(table, "op_date film", *records))
    shutil.rmtree(min(Path(chain.store.commits.folder).iterdir()))
    table.clear(F.col("op_date") == day(1))
    assert (
        chain.store.commits.numbers() == [2, 3]
        and rows(table.read(), "op_date", "film") == NEW_ROWS[1:]
    )
    with pytest.raises(InputError, match="no commit 1"):
        chain.store.snapshot(commit=1)


def test_two_refreshes_stay_within_spark_job_limit(chain):
    with jobs_run(chain.spark) as jobs:
        chain.run(share_refresh)
    assert len(jobs) <= 40
