"""Tests for the streaming day close: deadlines, late data, state eviction, batching and restarts."""

import os
from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from showtally.jobs import presale, shares
from showtally.jobs.routines import close_day
from showtally.plans.statements import load_statement
from showtally.plans.streams.queries import stream_day_close
from showtally.sources.store import ReportStore
from showtally.streaming.day_close import WATERMARK_POLICY_KEY, follow_day_close
from showtally.streaming.runner import Stream
from tests.messy import generate_messy_tables
from tests.support import (
    Stopped,
    assert_same_table,
    at,
    day,
    export,
    rows,
    make_screening,
    settings,
    run_duckdb_sql,
    make_venue,
)

CLOSED_TABLES = [
    *shares.TABLES,
    *presale.TABLES,
    "watchlist_counts",
    "watchlist_off_hours",
    "title_index",
]


def land_and_run_stream(chain, *screenings: dict, **options) -> int:
    """Land the rows, run a new streaming query to completion and return the number of rows left in state."""
    stream = Stream(
        chain.spark,
        chain.land(screenings=list(screenings)).folder,
        chain.target,
        f"{chain.target}/progress",
    )
    query = follow_day_close(stream, **options)
    query.awaitTermination()
    return query.lastProgress.stateOperators[0].numRowsTotal


def test_day_closes_once_after_deadline_and_matches_batch_job(chain, tmp_path):
    chain.land(
        venues=[make_venue("P1", "Alpha")],
        watchlist=[{"film": "Moon"}],
        presale_calendar=[dict(fetch_date=day(1), presale_date=day(2))],
    )
    start_times = [
        at(1, "02:00"),
        at(1, "20:00"),
        at(1, "20:00"),
        at(2, "05:00"),
        at(2, "20:00"),
    ]
    night_rows = [
        make_screening(start=start, status=status)
        for start in start_times
        for status in ("open", "planned", "cancelled")
    ]
    row_at_deadline = make_screening(
        "P2", start=at(1, "21:00"), landed_at=at(2, "08:00")
    )
    noon_export = export(1, "12:00", make_screening("P3", "Noon", at(1, "20:00")))
    assert (
        land_and_run_stream(
            chain, *noon_export, *export(1, "05:30", *night_rows, row_at_deadline)
        )
        > 0
    )
    assert "screening_detail" not in chain.store
    batch_store = ReportStore(chain.spark, str(tmp_path / "batch"))
    close_day(day(1), chain.inputs, batch_store.folder)

    late_row = make_screening(
        "P4",
        "Late",
        at(1, "20:00"),
        landed_at=at(2, "08:00:00.000001"),
        film_feature="kept",
    )
    assert land_and_run_stream(chain, *export(1, "05:59", late_row)) == 0
    for name in CLOSED_TABLES:
        assert (
            rows(chain.store[name].read()) == rows(batch_store[name].read()) != []
        ), name

    commits = chain.store.commits.numbers()
    assert land_and_run_stream(chain, *export(1, "05:30", late_row, late_row)) == 0
    for refresh in (shares.refresh_shares, presale.refresh_presale):
        refresh(chain.inputs.feed.newest_export(), chain.inputs, chain.target)
    assert chain.store.commits.numbers() == commits
    assert (
        rows(chain.store["late_screenings"].read(), "film_raw", "film_feature")
        == [("Late", "kept")] * 3
    )
    assert rows(chain.store["closed_days"].read()) == [
        (day(1), name, at(2, "05:30")) for name in ("P1", "P2", "P3")
    ]


def test_deadline_is_configurable_and_day_with_only_late_rows_has_no_closing_export(
    chain,
):
    chain.land(
        screenings=export(1, "05:30", make_screening(None, start=at(1, "20:00")))
    )
    chain.land(
        screenings=[
            *export(2, "12:00", make_screening(start=at(2, "20:00"))),
            *export(3, "06:00", make_screening()),
        ]
    )
    assert rows(chain.run(stream_day_close, deadline=timedelta(hours=2))) == [
        (day(1), None, None, 0, 0, 0, 1),
        (day(2), "P1", at(2, "12:00"), 1, 10, 300, 0),
    ]


def test_watermark_delay_includes_out_of_order_files_in_close(chain):
    watermark_options = {"disorder": timedelta(hours=3)}
    land_and_run_stream(
        chain,
        *export(1, "12:00", make_screening(start=at(1, "20:00"))),
        *export(2, "09:00", make_screening()),
        **watermark_options,
    )
    out_of_order_export = export(
        1, "05:30", make_screening(film="Night", start=at(1, "20:00"))
    )
    land_and_run_stream(
        chain,
        *out_of_order_export,
        *export(2, "11:00", make_screening()),
        **watermark_options,
    )
    assert rows(chain.store["screening_detail"].read(), "film") == [("Night",)]


def test_out_of_order_rows_are_included_in_close_or_quarantined(chain):
    def make_night_export(day_number: int, film: str) -> list[dict]:
        return export(
            day_number,
            "05:30",
            make_screening(film=film, start=at(day_number, "20:00")),
        )

    exports = [
        make_night_export(2, "First"),
        export(3, "09:00", make_screening()),
        make_night_export(2, "Barely"),
        make_night_export(2, "Overtaken"),
    ]
    for export_rows in exports:
        chain.land(screenings=export_rows)
    sorted_files = sorted(
        Path(chain.folder, "screenings.parquet").iterdir(),
        key=lambda file: int(file.stem.split("-")[1]),
    )
    for mtime, file in enumerate(sorted_files):
        os.utime(file, (mtime, mtime))
    source_options = {"maxFilesPerTrigger": 1}
    stream = Stream(
        chain.spark,
        chain.folder,
        chain.target,
        f"{chain.target}/progress",
        options=source_options,
    )
    follow_day_close(stream).awaitTermination()
    assert rows(chain.store["overtaken_screenings"].read(), "film_raw") == [
        ("Overtaken",)
    ]

    assert (
        land_and_run_stream(
            chain,
            *make_night_export(2, "After a restart") * 2,
            *make_night_export(1, "Unseen day"),
            *make_night_export(3, "Still open"),
        )
        == 2
    )
    quarantined_films = [
        film for (film,) in rows(chain.store["overtaken_screenings"].read(), "film_raw")
    ]
    assert quarantined_films == [
        "After a restart",
        "After a restart",
        "Overtaken",
        "Unseen day",
    ]
    assert rows(chain.store["screening_detail"].read(), "film") == [
        ("Barely",),
        ("First",),
    ]
    assert chain.store["late_screenings"].read().isEmpty()


def test_batch_boundaries_and_replays_do_not_change_result(chain):
    tables = generate_messy_tables(seed=2)
    original_start = Stream.start
    screenings = sorted(tables.pop("screenings"), key=lambda row: row["landed_at"])
    # The second file ends partway through the late rows, so the two failed batches cover late data and a day close.
    first_late_index = next(
        i
        for i, row in enumerate(screenings)
        if (row["landed_at"].date() - row["snapshot_date"]).days > 1
    )
    split_points = (1111, first_late_index + 100)
    batches_to_fail = {2, 3}

    def start_with_failures(stream, stream_df, on_batch):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id in batches_to_fail:
                batches_to_fail.remove(batch_id)
                raise Stopped

        return original_start(stream, stream_df, write_then_fail)

    chain.land(**tables, screenings=screenings[: split_points[0]]).run(
        stream_day_close, target=chain.target
    )
    chain.land(screenings=screenings[split_points[0] : split_points[1]])
    while batches_to_fail:
        with patch.object(Stream, "start", start_with_failures), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            chain.run(stream_day_close, target=chain.target)
    result_df = chain.land(screenings=screenings[split_points[1] :]).run(
        stream_day_close, target=chain.target
    )
    assert_same_table(
        result_df.toArrow(),
        run_duckdb_sql(load_statement(stream_day_close), chain.folder),
    )


def test_rejects_max_watermark_policy(chain):
    with settings(chain.spark, {WATERMARK_POLICY_KEY: "max"}), pytest.raises(
        ValueError, match="close early"
    ):
        land_and_run_stream(chain)


def test_state_has_one_entry_per_export_regardless_of_row_count(chain):
    screenings = [
        make_screening(f"P{i}", start=at(1, "20:00"), people=i) for i in range(50)
    ]
    assert land_and_run_stream(chain, *export(1, "12:00", *screenings)) == 1
