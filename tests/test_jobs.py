"""Test the batch jobs' overwrite semantics, input validation and recovery from interruption."""

import csv
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from showtally.errors import InputError, MissingExportError, MissingTableError
from showtally.jobs import history, replica
from showtally.jobs.audits import refresh_feature_audit
from showtally.jobs.coverage import (
    GAP_EXPORT_FOLDER,
    GAP_LABELS,
    refresh_status,
    report_top_film_gaps,
)
from showtally.jobs.presale import close_presale_day, extend_calendar, refresh_presale
from showtally.jobs.prices import refresh_prices
from showtally.jobs.refresh_log import read_refresh_log, record_refresh
from showtally.jobs.shares import close_share_day, rebuild_detail, refresh_shares
from showtally.jobs.watchlist import close_watchlist_day, refresh_watchlist
from showtally.operators.shares import METRICS
from showtally.operators.venues import GEO_COLUMNS, LEVELS
from showtally.plans.shares.queries import film_share_levels
from showtally.sources.store import ReportStore
from tests.support import (
    Stopped,
    at,
    day,
    export,
    page,
    create_report_df,
    rival,
    rows,
    make_screening,
    show,
    stop_at,
    make_venue,
)

SHARE_TABLES = [*(f"film_share_{level}" for level in LEVELS), "screening_detail"]


@pytest.fixture
def chain(chain):
    """Land a noon and a final export for day 1, and a day 2 export that drops all day 3 screenings."""
    return chain.land(
        screenings=[
            *export(
                1,
                "12:00",
                *[
                    make_screening(film="Noon", start=at(day_num, "20:00"))
                    for day_num in (1, 2, 3)
                ],
            ),
            *export(
                1,
                "05:30",
                *[
                    make_screening(film="Night", start=at(day_num, "23:30"))
                    for day_num in (1, 2, 3)
                ],
            ),
            *export(
                2,
                "09:00",
                *[
                    make_screening(film="Next", start=at(day_num, "20:00"))
                    for day_num in (1, 2, 4, 24)
                ],
            ),
        ],
        venues=[
            make_venue("P1", "Alpha", code="C1"),
            make_venue("P2", "Beta", center="North"),
        ],
        watchlist=[{"film": "Noon"}, {"film": "Night"}],
        presale_calendar=[{"fetch_date": day(1), "presale_date": day(2)}],
    )


def test_refresh_overwrites_from_snapshot_date_and_clears_stale_dates(chain):
    inputs = chain.inputs
    for day_num in (1, 2, 2):
        refresh_shares(inputs.feed.final_export(day(day_num)), inputs, chain.target)
    for table_name in SHARE_TABLES:
        stored_rows = rows(chain.store[table_name].read(), "op_date", "film")
        assert stored_rows == [(day(1), "Night"), (day(2), "Next"), (day(4), "Next")]
    columns = ["level", "op_date", *GEO_COLUMNS, "film", *METRICS]
    assert rows(chain.store.read_levels("film_share"), *columns) == rows(
        chain.run(film_share_levels), *columns
    )
    assert chain.store["refresh_log"].read().count() == 2


def test_interrupted_refresh_is_not_logged_and_can_be_retried(chain):
    inputs = chain.inputs
    refresh_shares(inputs.feed.final_export(day(1)), inputs, chain.target)
    with stop_at("replace_slice", "film_share_city"), pytest.raises(Stopped):
        refresh_shares(inputs.feed.newest_export(), inputs, chain.target)
    assert rows(chain.store["refresh_log"].read(), "snapshot_date") == [(day(1),)]

    refresh_shares(inputs.feed.newest_export(), inputs, chain.target)
    assert rows(chain.store["film_share_city"].read(), "op_date") == [
        (day(1),),
        (day(2),),
        (day(4),),
    ]


def test_close_share_day_leaves_other_dates_unchanged(chain):
    inputs = chain.inputs
    refresh_shares(inputs.feed.first_export(day(1)), inputs, chain.target)
    for _ in range(2):
        close_share_day(day(1), inputs, chain.target)
    for table_name in SHARE_TABLES:
        assert rows(
            chain.store[table_name].read(), "op_date", "film", "fetch_date"
        ) == [
            (day(1), "Night", day(2)),
            (day(2), "Noon", day(1)),
            (day(3), "Noon", day(1)),
        ]


def test_rebuild_preserves_backfilled_dates_before_feed_start(chain):
    detail_table = chain.store["screening_detail"]
    detail_table.overwrite(
        create_report_df(
            detail_table, "op_date film", (day(-100), "Backfilled"), (day(3), "Stale")
        )
    )
    rebuild_detail(chain.inputs, chain.target)
    assert rows(detail_table.read(), "film") == [
        ("Backfilled",),
        ("Next",),
        ("Next",),
        ("Night",),
    ]


def test_watchlist_tables_drop_rows_missing_from_later_export(chain):
    inputs = chain.inputs
    refresh_watchlist(inputs.feed.first_export(day(1)), inputs, chain.target)
    close_watchlist_day(day(1), inputs, chain.target)
    assert rows(chain.store["watchlist_counts"].read(), "op_date") == [
        (day(2),),
        (day(3),),
    ]

    refresh_watchlist(inputs.feed.newest_export(), inputs, chain.target)
    assert chain.store["watchlist_counts"].read().isEmpty()
    assert rows(
        chain.store["watchlist_off_hours"].read(), "op_date", "session_time"
    ) == [(day(1), "23:30:00")]


def test_refresh_status_fully_overwrites_tables(chain):
    inputs = chain.inputs
    for day_num in (1, 2):
        refresh_status(inputs.feed.final_export(day(day_num)), inputs, chain.target)
    assert rows(chain.store["status_refresh"].read(), "op_date", "cinema") == [
        (day(2), "Alpha"),
        (day(4), "Alpha"),
    ]
    assert rows(chain.store["unscheduled_films"].read(), "op_date", "cinema") == [
        (day(2), "Beta"),
        (day(4), "Beta"),
    ]


@pytest.mark.parametrize(
    "job",
    [
        refresh_shares,
        refresh_presale,
        refresh_status,
        refresh_watchlist,
        refresh_feature_audit,
    ],
)
def test_missing_export_column_fails_before_writing(chain, job):
    inputs = chain.inputs
    with pytest.raises(
        InputError, match="session_status should be string but is missing"
    ):
        job(inputs["screenings"].drop("session_status"), inputs, chain.target)
    assert not Path(chain.target).exists()


@pytest.mark.parametrize(
    "job",
    [close_share_day, close_presale_day, close_watchlist_day, report_top_film_gaps],
)
def test_missing_export_fails_before_writing(chain, job):
    with pytest.raises(MissingExportError):
        job(day(9), chain.inputs, chain.target)
    assert not Path(chain.target).exists()


def test_duplicate_venue_id_fails_before_writing(chain):
    inputs = chain.land(venues=[make_venue("P1", "Twice") | {"venue_id": 0}] * 2).inputs
    with pytest.raises(InputError, match="venue_id"):
        refresh_shares(inputs.feed.newest_export(), inputs, chain.target)
    assert not Path(chain.target).exists()


def test_column_missing_from_parquet_raises_instead_of_reading_as_null(chain):
    for path in Path(chain.inputs.path("watchlist")).glob("*.parquet"):
        pq.write_table(pa.table({"title": ["Noon"]}), path)
    with pytest.raises(InputError, match="watchlist: film"):
        chain.inputs.check("watchlist")


def test_extend_calendar_adds_unique_date_pairs_used_by_presale_refresh(chain):
    inputs = chain.inputs
    extend_calendar(day(1), inputs, chain.target, days=1, lead=1)
    assert rows(extend_calendar(day(1), inputs, chain.target, days=2, lead=1)) == [
        (day(1), day(1), True),
        (day(1), day(2), False),
        (day(2), day(2), True),
        (day(2), day(3), True),
    ]
    refresh_presale(inputs.feed.newest_export(), inputs, chain.target)
    assert rows(
        chain.store["presale_share_total"].read(), "fetch_date", "presale_date"
    ) == [(day(2), day(2))]


def test_late_arriving_export_is_flagged_as_last_load(chain):
    chain.land(screenings=export(1, "08:00", make_screening(landed_at=at(5, "08:00"))))
    for _ in range(2):
        record_refresh(chain.inputs["screenings"], chain.target)
    assert chain.store["refresh_log"].read().count() == 4
    assert rows(
        read_refresh_log(chain.spark, chain.target).filter("is_last_load"),
        "update_time",
    ) == [(at(1, "08:00"),)]


def test_feature_audit_accepts_custom_formats_and_languages(chain):
    screening = make_screening(
        film="Moon（70mm）", start=at(3, "20:00"), film_feature="wide|Welsh"
    )
    inputs = chain.land(
        screenings=export(
            3, "09:00", screening, screening | {"film_feature": "数字2D|国语"}
        )
    ).inputs
    refresh_feature_audit(
        inputs.feed.newest_export(), inputs, chain.target, {"70mm": "wide"}, ["Welsh"]
    )
    assert rows(
        chain.store["feature_audit"].read(), "film_feature", "feature_count"
    ) == [("数字2D|国语", 0)]


def test_gap_report_includes_extra_dates_and_exports_sorted_csv(chain):
    chain.land(
        venues=[make_venue("P3", "Aster"), make_venue("P4", "Shut")],
        suspended_venues=[{"cinema": "Shut"}],
    )
    report_top_film_gaps(
        day(2), chain.inputs, chain.target, top=1, extra_dates=[day(24), day(4)]
    )
    (path,) = Path(chain.target, GAP_EXPORT_FOLDER).glob("*.csv")
    assert list(csv.reader(path.read_text("utf-8").splitlines())) == [
        list(GAP_LABELS.values()),
        ["Beta", "CityA", "North", "Next", "2024-01-04"],
        ["Beta", "CityA", "North", "Next", "2024-01-24"],
        ["Aster", "CityA", "South", "Next", "2024-01-04"],
        ["Aster", "CityA", "South", "Next", "2024-01-24"],
    ]


def test_refresh_prices_preserves_existing_rows_when_all_pulls_are_rejected(chain):
    shows = [show("R1", at(2, "20:00"))]
    rejected_pages = [
        page(at(2, "09:00"), 0, None, status=0),
        page(at(2, "09:00"), 1, [show("R1", at(2, "21:00"))]),
    ]
    inputs = chain.land(
        competitors=[rival("C1", "R1")],
        price_pages=[page(at(2, "08:00"), 0, shows), *rejected_pages],
    ).inputs
    assert refresh_prices(inputs["price_pages"], inputs, chain.target)
    assert not refresh_prices(
        inputs["price_pages"].filter(F.hour("pulled_at") == 9), inputs, chain.target
    )
    stored_df = chain.store["price_comparison"].read()
    assert rows(stored_df, "compete_relation", "show_time") == [
        ("own", None),
        ("rival", "20:00:00"),
    ]


def test_replica_drops_rows_missing_from_source_and_excludes_id_column(spark, tmp_path):
    source, target = (
        ReportStore(spark, str(tmp_path / name)) for name in ("source", "copy")
    )

    def write_shares(store: ReportStore, film: str, days: list[int]) -> None:
        shares_df = spark.createDataFrame(
            pa.table({"op_date": [day(day_num) for day_num in days], "id": days})
        )
        version_path = f"{store[replica.SHARES_TABLE].path}/write=by_hand"
        shares_df.withColumn("film", F.lit(film)).write.partitionBy("op_date").parquet(
            version_path
        )
        store.commits.change(
            {},
            {
                replica.SHARES_TABLE: [
                    f"write=by_hand/op_date={day(day_num)}" for day_num in days
                ]
            },
        )

    write_shares(target, "old", [1, 2, 3])
    with pytest.raises(MissingTableError):
        replica.close_replica_day(spark, source.folder, target.folder, day(1))
    write_shares(source, "new", [1, 2])
    source[replica.PRESALE_TABLE].create()
    replica.refresh_replica(spark, source.folder, target.folder, day(2))
    assert rows(target[replica.SHARES_TABLE].read(), "op_date", "film") == [
        (day(1), "old"),
        (day(2), "new"),
    ]
    assert (
        "id"
        not in spark.read.parquet(
            *target[replica.SHARES_TABLE].folders(F.col("op_date") == day(2))
        ).columns
    )


def test_history_merge_is_atomic_and_opens_new_version_for_reappearing_state(chain):
    stable, intermittent = (
        make_screening(cinema="P9", film=film, start=at(9, "20:00"))
        for film in ("Lasts", "Flickers")
    )
    for day_num, screenings in {
        5: [stable, intermittent],
        6: [stable],
        7: [stable, intermittent],
    }.items():
        chain.land(screenings=export(day_num, "09:00", *screenings))
    feed = chain.inputs.feed

    def read_history_rows() -> list[tuple]:
        return rows(
            history.read_history(chain.spark, chain.target),
            "film_raw",
            "valid_from",
            "valid_to",
            "exports",
        )

    history.merge_into_history(feed.final_export(day(5)), chain.target)
    initial_rows = read_history_rows()
    snapshot_df = history.read_history(chain.spark, chain.target)
    with stop_at("append", "history_merges"), pytest.raises(Stopped):
        history.merge_into_history(feed.final_export(day(6)), chain.target)
    assert read_history_rows() == initial_rows

    for day_num in (6, 7, 7, 6):
        history.merge_into_history(feed.final_export(day(day_num)), chain.target)
    assert read_history_rows() == [
        ("Flickers", at(5, "09:00"), at(6, "09:00"), 1),
        ("Flickers", at(7, "09:00"), None, 1),
        ("Lasts", at(5, "09:00"), None, 3),
    ]
    assert chain.store["screening_history"].read().count() == 3
    assert (
        rows(snapshot_df, "film_raw", "valid_from", "valid_to", "exports")
        == initial_rows
    )
    assert chain.store.commits.numbers() == [1, 2, 3]
    with pytest.raises(InputError, match="older"):
        history.merge_into_history(feed.final_export(day(1)), chain.target)


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (refresh_shares, "film_share_total"),
        (refresh_presale, "presale_share_total"),
        (refresh_status, "status_refresh"),
        (refresh_watchlist, "watchlist_off_hours"),
        (refresh_feature_audit, "feature_audit"),
    ],
)
def test_older_export_overwrites_newer_only_when_forced(chain, job, report):
    def read_films() -> set[str]:
        return {film for (film,) in rows(chain.store[report].read(), "film")}

    inputs = chain.inputs
    for export_df in (
        inputs.feed.final_export(day(1)),
        inputs.feed.first_export(day(1)),
    ):
        job(export_df, inputs, chain.target)
    assert read_films() == {"Night"}
    job(inputs.feed.first_export(day(1)), inputs, chain.target, force=True)
    assert "Night" not in read_films()
