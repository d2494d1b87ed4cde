"""Tests for ingesting daily CSV feed files. Malformed lines are synthetic."""

from datetime import date
from pathlib import Path

import pytest

from showtally.dates import ALL_DATES, DateRange
from showtally.jobs.feed_files import backfill_shares, load_feed_files
from showtally.sources.feed_files import HEADER_TO_COLUMN, read_feed_lines
from showtally.sources.inputs import Inputs
from showtally.sources.price_pages import read_price_shows
from showtally.streaming.ingest import start_feed_ingestion
from showtally.streaming.monitors import follow_feed_coverage
from showtally.streaming.runner import Stream
from tests.support import Stopped, money, rows, settings, stop_at

HEADER = ",".join(HEADER_TO_COLUMN)


def august_date(day_number: int) -> date:
    return date(2020, 8, day_number)


def line(film: str, day_number: int) -> str:
    return f"P1,H1,{film},{august_date(day_number)} 20:00:00,开启,10,100,300.5,10%,国语,2020-08-06 05:20:00,是"


def land(folder: Path, day_number: int, *lines: str, header: str = HEADER) -> None:
    folder.mkdir(parents=True, exist_ok=True)
    text = "\r\n".join([header, *lines]) + "\r\n"
    (folder / f"SessionRevenue_202008{day_number:02d}.csv").write_bytes(
        text.encode("utf-8-sig")
    )


def test_line_numbers_are_sequential_across_file_splits(spark, tmp_path):
    lines = [line(f"Film{i}", 5) if i % 7 else "" for i in range(300)]
    land(tmp_path / "a feed" / "东+区 1%", 5, *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = rows(
            read_feed_lines(spark, str(tmp_path / "a feed")),
            "line_no",
            "file_path",
            "line",
        )
    path = "东+区 1%/SessionRevenue_20200805.csv"
    assert actual == [
        (line_no, path, text) for line_no, text in enumerate([HEADER, *lines], 1)
    ]


def test_reload_commits_atomically_with_quarantine_and_preserves_reader_snapshots(
    chain, tmp_path
):
    land(tmp_path / "feed/hub", 5, line("Old", 5), "cut off")
    load_feed_files(chain.spark, str(tmp_path / "feed"), chain.target)
    loaded_table = chain.store["loaded_screenings"]
    quarantine_table = chain.store["quarantined_lines"]
    snapshots = loaded_table.read(), quarantine_table.read()
    land(tmp_path / "feed/hub", 5, line("New", 5))
    with stop_at("overwrite", "quarantined_files"), pytest.raises(Stopped):
        load_feed_files(chain.spark, str(tmp_path / "feed"), chain.target)
    assert (
        rows(loaded_table.read(), "film_raw") == [("Old",)]
        and quarantine_table.read().count() == 1
    )
    load_feed_files(chain.spark, str(tmp_path / "feed"), chain.target)
    assert (
        rows(loaded_table.read(), "film_raw") == [("New",)]
        and quarantine_table.read().count() == 0
    )
    assert rows(snapshots[0], "film_raw") == [("Old",)] and rows(
        snapshots[1], "line"
    ) == [("cut off",)]


def test_every_line_is_loaded_or_quarantined_with_reason(chain, tmp_path):
    valid_line = line('"Wait, ""no"""', 5)
    land(
        tmp_path / "feed/hub",
        5,
        valid_line,
        valid_line + ",",
        valid_line.replace("20:00", "25:00"),
        valid_line.replace("300.5", "3e2"),
    )
    land(tmp_path / "feed/hub", 6, valid_line, header=HEADER.replace("票房", "人数"))
    land(tmp_path / "feed/hub", 32, valid_line)
    load_feed_files(chain.spark, str(tmp_path / "feed"), chain.target)
    assert rows(
        chain.store["loaded_screenings"].read(),
        "line_no",
        "film_raw",
        "session_status",
        "bo",
    ) == [(2, 'Wait, "no"', "open", money("300.50"))]
    assert rows(
        chain.store["quarantined_lines"].read(), "snapshot_date", "line_no", "reason"
    ) == [
        (None, 2, "not_daily_file"),
        (august_date(5), 3, "wrong_width"),
        (august_date(5), 4, "bad_time"),
        (august_date(5), 5, "bad_number"),
        (august_date(6), 2, "bad_header"),
    ]


def test_backfill_uses_one_file_per_date_and_overwrites_only_loaded_dates(
    chain, tmp_path
):
    def read_shares() -> list[tuple]:
        return rows(
            chain.store["film_share_total"].read().selectExpr("day(op_date)", "film")
        )

    land(tmp_path / "first/hub/reexport", 4, line("Archived", 4), line("Ahead", 5))
    land(tmp_path / "first/hub", 4, line("Stale", 4))
    land(tmp_path / "first/hub", 5, line("Own", 5), line("Ahead", 6))
    land(
        tmp_path / "first/hub",
        6,
        *[line("Today", day_number) for day_number in (5, 6, 8, 27, 28)],
    )
    backfill_shares(str(tmp_path / "first"), ALL_DATES, chain.inputs, chain.target)
    assert read_shares() == [
        (4, "Archived"),
        (5, "Own"),
        (6, "Today"),
        (8, "Today"),
        (27, "Today"),
    ]

    land(tmp_path / "second/hub/reexport", 4, line("Unwanted", 4))
    land(tmp_path / "second/hub", 5, line("Unreadable", 5), header="影院")
    land(tmp_path / "second/hub", 6, line("Again", 6))
    backfill_shares(
        str(tmp_path / "second"),
        DateRange(august_date(5), august_date(9)),
        chain.inputs,
        chain.target,
    )
    assert read_shares() == [(4, "Archived"), (5, "Own"), (6, "Again"), (27, "Today")]
    assert rows(chain.store["quarantined_files"].read(), "snapshot_date", "reason") == [
        (august_date(4), "misplaced_file"),
        (august_date(5), "bad_header"),
    ]


def test_single_day_backfill_prunes_other_files_and_writes_screening_detail(
    chain, tmp_path
):
    for day_number in (5, 6, 7):
        land(
            tmp_path / "feed/hub",
            day_number,
            line("Moon", day_number),
            line("Moon", day_number),
            line("", day_number),
        )
    # Write invalid checksums so that any attempt to read these files fails.
    for day_number in (5, 7):
        (
            tmp_path / f"feed/hub/.SessionRevenue_2020080{day_number}.csv.crc"
        ).write_bytes(b"crc\0\0\0\2\0" + bytes(8))
    backfill_shares(
        str(tmp_path / "feed"),
        DateRange.single(august_date(6)),
        chain.inputs,
        chain.target,
    )
    assert rows(chain.store["film_share_total"].read(), "op_date", "session") == [
        (august_date(6), 2)
    ]
    assert rows(chain.store["screening_detail"].read(), "film") == [
        (None,),
        ("Moon",),
        ("Moon",),
    ]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_feed_lines(chain.spark, str(tmp_path / "feed"))


def test_landing_files_are_ingested_exactly_once_and_feed_downstream_streams(
    chain, tmp_path
):
    def make_stream_context(checkpoint: str) -> Stream:
        return Stream(
            chain.spark,
            str(tmp_path / "tables"),
            chain.target,
            str(tmp_path / checkpoint),
        )

    landing_dir = tmp_path / "landing"
    land(landing_dir / "0900/hub", 5, line("Morning", 5), "cut off")
    start_feed_ingestion(
        make_stream_context("progress"), str(landing_dir)
    ).awaitTermination()
    land(landing_dir / "1500/hub", 5, line("Afternoon", 5).replace("05:20", "05:40"))
    for checkpoint in ("progress", "lost progress"):
        start_feed_ingestion(
            make_stream_context(checkpoint), str(landing_dir)
        ).awaitTermination()

    screenings_df = Inputs(chain.spark, str(tmp_path / "tables")).check("screenings")[
        "screenings"
    ]
    assert rows(screenings_df.dropna(), "film_raw", "snapshot_date") == [
        ("Afternoon", august_date(5)),
        ("Morning", august_date(5)),
    ]
    assert rows(chain.store["quarantined_lines"].read(), "line") == [("cut off",)]
    follow_feed_coverage(make_stream_context("coverage")).awaitTermination()
    assert rows(chain.store["feed_coverage"].read(), "pos_cinema", "exports_seen") == [
        ("P1", 2)
    ]


def test_read_price_shows_preserves_codes_and_decimal_precision_and_skips_failed_pulls(
    spark, tmp_path
):
    shows_json = '[{"cinema_code": "007", "showtime": "2024-03-10 02:30:00", "price": 9999999999999999.99}, null]'
    pages = [
        f'{{"account_id": {account_id}, "pulled_at": "2024-03-10T08:00:00", "page_no": {page_no},'
        f' "status": {status}, "data": {shows_json}}}'
        for account_id, page_no, status in [(1, 0, 1), (1, 1, 0), (2, 0, 0), (2, 1, 1)]
    ]
    (tmp_path / "pages.json").write_text("\n".join(pages))
    (row,) = read_price_shows(spark, str(tmp_path)).collect()
    assert (row.account_id, row.cinema_code, row.price) == (
        1,
        "007",
        money("9999999999999999.99"),
    )
    assert str(row.show_ts) == row.showtime

    (tmp_path / "cut.json").write_text(pages[0][:60])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        read_price_shows(spark, str(tmp_path)).collect()
