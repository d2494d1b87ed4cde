"""Streaming results match batch results regardless of arrival order, and streams recover from mid-batch failures."""

import random
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from showtally.jobs.coverage import refresh_status
from showtally.jobs.presale import refresh_presale
from showtally.jobs.refresh_log import read_refresh_log
from showtally.jobs.shares import refresh_shares
from showtally.jobs.watchlist import refresh_watchlist
from showtally.operators.tuning import BROADCAST_SETTING
from showtally.operators.venues import LEVELS
from showtally.plans.catalog import discover_queries
from showtally.plans.statements import load_statement
from showtally.plans.streams import queries as streams
from showtally.sources.store import ReportStore
from showtally.sources.versions import VersionedTable
from showtally.streaming import monitors
from showtally.streaming.runner import Stream
from tests.messy import generate_messy_tables
from tests.support import (
    Chain,
    Stopped,
    assert_same_table,
    at,
    day,
    export,
    page,
    rows,
    make_screening,
    settings,
    show,
    corrupt_parquet_files,
    run_duckdb_sql,
    make_venue,
)

STREAMING_QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if query.__module__ == streams.__name__
}

# The day-close stream requires rows in arrival order, so its failure recovery is tested separately.
del STREAMING_QUERIES["stream_day_close"]


def split_into_three_batches(
    records: list[dict], timestamp_col: str
) -> list[list[dict]]:
    """Assign each export or pull to a random batch, scattering a few of its rows across all three batches."""
    rng = random.Random(7)
    batch_by_ts = {
        ts: rng.randrange(3)
        for ts in sorted({record[timestamp_col] for record in records})
    }
    batches = [[], [], []]
    for record in records:
        is_scattered = record[timestamp_col].day % 2 and rng.random() < 0.3
        batches[
            rng.randrange(3) if is_scattered else batch_by_ts[record[timestamp_col]]
        ].append(record)
    return batches


def run_through_deliveries(query, chain: Chain) -> None:
    tables = generate_messy_tables(seed=2)
    screenings = split_into_three_batches(tables.pop("screenings"), "fetched_at")
    pages = split_into_three_batches(tables.pop("price_pages"), "pulled_at")
    chain.land(**tables, screenings=screenings[0], price_pages=pages[0]).run(
        query, target=chain.target
    )
    with pytest.raises(StreamingQueryException, match="Stopped"):
        chain.land(screenings=screenings[1], price_pages=pages[1]).run(
            query, target=chain.target
        )
    result_df = chain.land(screenings=screenings[2], price_pages=pages[2]).run(
        query, target=chain.target
    )
    assert_same_table(
        result_df.toArrow(), run_duckdb_sql(load_statement(query), chain.folder)
    )


@pytest.fixture(scope="module")
def interrupted_runs(spark, tmp_path_factory):
    """Run all streams concurrently, failing each once after its second batch is written but before it is committed."""
    original_start = Stream.start
    failed_checkpoints = set()

    def start_with_injected_failure(stream, source, on_batch):
        def write_then_fail_once(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            if batch_id == 1 and stream.checkpoint not in failed_checkpoints:
                failed_checkpoints.add(stream.checkpoint)
                raise Stopped

        return original_start(stream, source, write_then_fail_once)

    with patch.object(
        Stream, "start", start_with_injected_failure
    ), ThreadPoolExecutor() as pool:
        return {
            name: pool.submit(
                run_through_deliveries,
                query,
                Chain(spark, tmp_path_factory.mktemp(name)),
            )
            for name, query in STREAMING_QUERIES.items()
        }


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_result_is_independent_of_order_batching_and_replay(interrupted_runs, name):
    interrupted_runs[name].result()


def test_stale_export_rewrites_nothing_and_newer_empty_export_clears_its_dates(chain):
    def ingest(*records: dict) -> list[tuple]:
        result_df = chain.land(screenings=list(records)).run(
            streams.stream_share_refresh, target=chain.target
        )
        return rows(result_df, "op_date", "film")

    chain.land(venues=[make_venue("P1", "Alpha")])
    final_export = export(
        1,
        "05:30",
        *[
            make_screening(film="Final", start=at(day_num, "20:00"))
            for day_num in (1, 2)
        ],
    )
    assert ingest(*final_export) == [(day(1), "Final"), (day(2), "Final")]

    files_before = set(Path(chain.target).glob("film_share_*/**/*.parquet"))
    ingest(*export(1, "12:00", make_screening(film="Noon", start=at(1, "20:00"))))
    assert (
        set(Path(chain.target).glob("film_share_*/**/*.parquet"))
        == files_before
        != set()
    )

    ingest(
        final_export[0],
        *export(2, "09:00", make_screening(start=at(2, "20:00"), status="cancelled")),
    )
    assert rows(chain.store.read_levels("film_share"), "op_date", "session") == [
        (day(1), 2)
    ] * len(LEVELS)
    assert rows(
        read_refresh_log(chain.spark, chain.target), "update_time", "row_count"
    ) == [
        (at(1, "12:00"), 1),
        (at(2, "05:30"), 3),
        (at(2, "09:00"), 1),
    ]


def test_pages_are_buffered_until_first_response_of_pull_arrives(chain):
    chain.land(price_pages=[page(at(1, "08:00"), 1, [show("C1", at(2, "20:00"))])])
    assert chain.run(streams.stream_price_board, target=chain.target).isEmpty()
    chain.land(price_pages=[page(at(1, "08:00"), 0, [])])
    assert rows(
        chain.run(streams.stream_price_board, target=chain.target),
        "cinema_code",
        "price",
    ) == [("C1", 30)]


def test_price_board_recovers_from_partial_write_without_data_loss(chain):
    def clear_slice_then_fail(table: VersionedTable, _df, scope) -> None:
        original_replace_slice(table, table.read().limit(0), scope)
        raise Stopped

    original_replace_slice = VersionedTable.replace_slice
    chain.land(
        price_pages=[
            page(
                at(1, "08:00"), 0, [show(code, at(2, "20:00")) for code in ("C1", "C2")]
            )
        ]
    )
    chain.run(streams.stream_price_board, target=chain.target)
    chain.land(
        price_pages=[page(at(1, "09:00"), 0, [show("C1", at(2, "20:00"), price=35)])]
    )
    with patch.object(
        VersionedTable, "replace_slice", clear_slice_then_fail
    ), pytest.raises(StreamingQueryException):
        chain.run(streams.stream_price_board, target=chain.target)
    assert chain.store["price_board"].read().isEmpty()

    board_df = chain.run(streams.stream_price_board, target=chain.target)
    assert rows(board_df, "cinema_code", "price", "first_seen") == [
        ("C1", 35, at(1, "08:00")),
        ("C2", 30, at(1, "08:00")),
    ]


def test_day_totals_match_reference_when_venues_exceed_broadcast_threshold(
    spark, messy, tmp_path
):
    stream = Stream(
        spark, messy.folder, str(tmp_path / "reports"), str(tmp_path / "checkpoint")
    )
    with settings(spark, {BROADCAST_SETTING: "100"}):
        monitors.follow_day_totals(stream).awaitTermination()
    expected = run_duckdb_sql(
        load_statement(streams.stream_business_day_totals), messy.folder
    )
    assert_same_table(
        ReportStore(spark, stream.target)["business_day_totals"].read().toArrow(),
        expected,
    )


def test_later_batch_does_not_scan_buffered_shows_or_partitions_of_old_pulls(chain):
    rejected_page, valid_page = (
        page(at(1, "08:00"), i, [show("C1", at(1, "20:00"))], account=i) for i in (1, 0)
    )
    chain.land(price_pages=[rejected_page, valid_page]).run(
        streams.stream_price_board, target=chain.target
    )
    corrupt_parquet_files(
        chain.target,
        "checkpoints/*/ledgers/waiting",
        "checkpoints/*/ledgers/good_pulls",
        "price_board",
    )
    chain.land(price_pages=[page(at(2, "08:00"), 0, [show("C2", at(2, "20:00"))])])
    chain.run(streams.stream_price_board, target=chain.target)
    assert rows(
        chain.store["price_board"].read().filter(f"show_date = '{day(2)}'"),
        "cinema_code",
    ) == [("C2",)]


def test_later_batch_does_not_scan_totals_of_other_days(chain):
    chain.land(screenings=export(1, "12:00", make_screening(start=at(1, "20:00"))))
    chain.run(streams.stream_business_day_totals, target=chain.target)
    corrupt_parquet_files(chain.target, "checkpoints/*/ledgers", "business_day_totals")
    chain.land(
        screenings=export(
            2,
            "12:00",
            make_screening(start=at(3, "05:59:59")),
            make_screening(start=at(2, "06:00")),
        )
    )
    totals_df = chain.run(
        streams.stream_business_day_totals, target=chain.target
    ).filter(f"snapshot_date = '{day(2)}'")
    assert rows(totals_df) == [
        (day(2), at(2, "12:00"), None, at(2, "06:00"), at(3, "06:00"), 2, 20, 200, 600)
    ]


def test_export_after_long_gap_backfills_later_dates_from_previous_export(chain):
    chain.land(
        screenings=export(
            1,
            "12:00",
            *[make_screening(start=at(day_num, "20:00")) for day_num in (22, 23, 30)],
        )
    )
    chain.run(streams.stream_report_refresh, target=chain.target)
    assert rows(chain.store["screening_detail"].read(), "op_date") == [(day(22),)]
    chain.land(screenings=export(30, "12:00", make_screening(start=at(31, "20:00"))))
    chain.run(streams.stream_report_refresh, target=chain.target)
    assert rows(chain.store["screening_detail"].read(), "op_date") == [
        (day(22),),
        (day(23),),
        (day(31),),
    ]


@pytest.mark.parametrize(
    ("stream", "jobs"),
    [
        (streams.stream_share_refresh, {refresh_shares: "film_share_total"}),
        (streams.stream_presale_history, {refresh_presale: "presale_share_total"}),
        (
            streams.stream_report_refresh,
            {
                refresh_shares: "screening_detail",
                refresh_status: "status_refresh",
                refresh_watchlist: "watchlist_off_hours",
            },
        ),
    ],
)
def test_stale_export_overwrites_stream_output_only_when_forced(chain, stream, jobs):
    older, newer = (
        make_screening(film=film, start=at(1, "23:30")) for film in ("Older", "Newer")
    )
    inputs = chain.land(
        screenings=export(1, "09:00", older) + export(1, "15:00", newer),
        watchlist=[{"film": "Older"}, {"film": "Newer"}],
        presale_calendar=[dict(fetch_date=day(1), presale_date=day(1))],
    ).inputs
    chain.run(stream, target=chain.target)
    for job, table_name in jobs.items():
        for force, film in ((False, "Newer"), (True, "Older")):
            job(inputs.feed.first_export(day(1)), inputs, chain.target, force=force)
            assert rows(chain.store[table_name].read(), "film") == [(film,)]
