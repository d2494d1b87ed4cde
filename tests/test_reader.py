"""End-to-end tests of a daily CLI run and per-user access to its reports."""

import csv
import uuid
from concurrent.futures import ThreadPoolExecutor
from datetime import time
from itertools import product

import pytest
from pyspark.errors import AnalysisException

from showtally.cli import main
from showtally.dates import DateRange
from showtally.operators.prices import search_prices
from showtally.operators.serving import Area
from showtally.reader import ReportReader, ReportRequest
from showtally.sources.database import Database
from tests.support import (
    Chain,
    at,
    day,
    export,
    money,
    page,
    rival,
    rows,
    make_screening,
    show,
    make_venue,
)

TODAY = DateRange.single(day(2))
SHOWS = list(
    product(
        ["C1", "R1"], ["Moon", "Star"], ["17:59:59", "18:00:00", "21:00:00", "21:00:01"]
    )
)


def run_cli(chain: Chain, *args: str) -> None:
    main([*args, "--source", chain.folder, "--target", chain.target])


@pytest.fixture(scope="module")
def chain(spark, tmp_path_factory) -> Chain:
    schedule = [
        ("P1", "Moon"),
        ("P1", "Moon"),
        ("P1", "100% Star"),
        ("P2", "Moon"),
        *[("P3", "Tide")] * 4,
    ]
    today_screenings = [
        make_screening(cinema, film, at(2, "20:00")) for cinema, film in schedule
    ]
    # Synthetic test users.
    grants = [
        ("root", "admin", None),
        ("ann", "city", "CityA"),
        ("bob", "cinema", "Alpha"),
        ("bob", "admin", None),
    ]
    base_dir = tmp_path_factory.mktemp("reader")
    chain = Chain(spark, base_dir).land(
        screenings=export(
            1, "12:00", make_screening("P1", "Moon", at(1, "20:00"), "planned")
        ),
        venues=[
            make_venue("P1", "Alpha", code="C1"),
            make_venue("P2", "Beta", code="C2"),
            make_venue("P3", "CityA", "CityB", "North"),
        ],
        watchlist=[{"film": "Moon"}],
        competitors=[rival("C1", "R1"), rival("C2", "R1")],
        price_pages=[
            page(
                at(2, "08:00"),
                0,
                [
                    show(code, at(2, show_time), movie=film)
                    for code, film, show_time in SHOWS
                ],
            )
        ],
        user_grants=[
            dict(
                grant_id=grant_id,
                username=name,
                user_auth_role=role,
                user_auth_area=area,
            )
            for grant_id, (name, role, area) in enumerate(grants)
        ],
        forecasts=[
            dict(
                forecast_id=share,
                city=city,
                predict_bo_percent=share,
                fetch_date=day(1),
                predict_date=day(2),
            )
            for city, share in [("CityA", 10), ("CityA", 60), ("CityB", 90)]
        ],
    )
    run_cli(chain, "calendar")
    chain.land(
        screenings=[
            *export(
                1, "05:30", make_screening(start=at(1, "20:00")), today_screenings[0]
            ),
            *export(2, "09:00", *today_screenings),
        ]
    )
    run_cli(chain, "close-day", "--replica", str(base_dir / "replica"))
    run_cli(chain, "refresh", "--replica", str(base_dir / "replica"))
    run_cli(chain, "prices")
    return chain


def reader(chain: Chain, username: str) -> ReportReader:
    return ReportReader(chain.inputs, chain.target, username)


@pytest.mark.parametrize(
    ("username", "visible"), [("root", 4), ("ann", 3), ("bob", 2), ("stranger", 0)]
)
def test_access_filter_applies_before_count_and_pagination(chain, username, visible):
    first_page = reader(chain, username).page(
        ReportRequest("film_share_cinema", TODAY), size=1
    )
    assert rows(first_page, "total") == ([(visible,)] if visible else [])


def test_report_above_user_access_level_is_empty(chain):
    assert reader(chain, "ann").rows(ReportRequest("film_share_center")).isEmpty()


def test_filters_apply_to_rows_and_total_count(chain):
    request = ReportRequest(
        "screening_detail", DateRange(day(1), day(2)), Area("center", "South"), "Moon"
    )
    assert rows(
        reader(chain, "root").page(request, size=2),
        "position",
        "total",
        "cinema",
        "op_date",
    ) == [
        (1, 4, "Beta", day(2)),
        (2, 4, "Alpha", day(1)),
    ]


def test_page_sorts_by_report_columns_only(chain):
    admin = reader(chain, "root")
    request = ReportRequest("film_share_total", TODAY)
    assert rows(admin.page(request, size=1), "film") == [("Tide",)]
    assert rows(admin.page(request, size=1, order=["bo"]), "film", "bo") == [
        ("100%Star", money(300))
    ]
    with pytest.raises(ValueError, match="Cannot sort"):
        admin.page(request, order=["1; DROP TABLE x"])


def test_top_films_aggregates_within_requested_area(chain):
    for report in ("film_share_cinema", "status_refresh"):
        top_films_df = reader(chain, "root").top_films(
            ReportRequest(report, TODAY, Area("city", "CityA"))
        )
        assert rows(top_films_df) == [
            (day(2), 1, "Moon", 3),
            (day(2), 2, "100%Star", 1),
        ]


@pytest.mark.parametrize(
    ("keyword", "films"),
    [("mOO", ["Moon"]), ("%", ["100%Star"]), ("_", []), ("Tide", [])],
)
def test_film_search_is_literal_case_insensitive_and_scoped_to_user(
    chain, keyword, films
):
    matches_df = reader(chain, "ann").search_films(
        ReportRequest("film_share_cinema"), keyword
    )
    assert [film for (film,) in rows(matches_df)] == films


def test_child_areas_totals_and_forecasts_are_scoped_to_user(chain):
    ann = reader(chain, "ann")
    assert rows(ann.child_areas(Area("city", "CityA"))) == [("Alpha",), ("Beta",)]
    assert rows(ann.child_areas(Area("center", "North"))) == []
    totals_df = ann.watchlist_totals(DateRange(day(1), day(2)))
    assert rows(totals_df, "cinema", "status_total") == [("Alpha", 3), ("Beta", 1)]
    assert rows(ann.forecasts(day(1), day(2)), "position", "predict_bo_percent") == [
        (1, 60),
        (2, 10),
    ]
    assert ann.update_time() == at(2, "09:00")


def test_presale_trend_zero_fills_dates_before_first_observation(chain):
    admin = reader(chain, "root")
    trend_df = admin.presale_trend(day(2), "session_percent", Area("cinema", "Alpha"))
    assert rows(trend_df, "film", "fetch_date", "session_percent", "observed") == [
        ("100%Star", day(1), 0, False),
        ("100%Star", day(2), 33.33, True),
        ("Moon", day(1), 100, True),
        ("Moon", day(2), 66.67, True),
    ]
    with pytest.raises(ValueError, match="Cannot chart"):
        admin.presale_trend(day(2), "bo")


def test_cinema_user_sees_prices_for_own_comparison_set_only(chain):
    bob = reader(chain, "bob")
    assert rows(
        bob.prices("C1", day(2), relation="rival", page=2, size=3),
        "position",
        "total",
        "show_time",
    ) == [
        (4, 8, "18:00:00"),
        (5, 8, "21:00:00"),
        (6, 8, "21:00:00"),
    ]
    assert rows(bob.priced_films("C1", day(2))) == [("Moon",), ("Star",)]
    assert rows(bob.priced_films("C2", day(2))) == []


def test_every_combination_of_price_filters(chain):
    prices_df = chain.store["price_comparison"].read()
    cases = list(
        product([None, "Moon"], [None, time(18)], [None, time(21)], [None, "rival"])
    )
    with ThreadPoolExecutor() as pool:
        pages = list(
            pool.map(
                lambda case: search_prices(
                    prices_df, prices_df, "C1", day(2), *case
                ).collect(),
                cases,
            )
        )
    for page_rows, (film, start, end, relation) in zip(pages, cases, strict=True):
        assert sorted(
            (row.compete_cinema_code, row.movie_name, row.show_time)
            for row in page_rows
        ) == [
            (code, title, show_time)
            for code, title, show_time in SHOWS
            if film in (None, title) and (not relation or code == "R1")
            if (start or time.min) <= time.fromisoformat(show_time) <= (end or time.max)
        ]


def test_export_writes_only_visible_rows_with_column_labels(chain, tmp_path):
    bob = reader(chain, "bob")
    request = ReportRequest("film_share_cinema", TODAY)
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        bob.export(request, str(tmp_path))
    bob.export(request, str(tmp_path / "new"), {"film": "影片", "session": "场次"})
    (path,) = tmp_path.glob("new/*.csv")
    assert list(csv.reader(path.read_text("utf-8").splitlines())) == [
        ["影片", "场次"],
        ["Moon", "2"],
        ["100%Star", "1"],
    ]


def test_cli_publishes_report_to_database(chain):
    url = f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true"
    main(["publish", "status_refresh", "--target", chain.target, "--url", url])
    assert rows(Database(chain.spark, url).read("status_refresh")) == rows(
        chain.store["status_refresh"].read()
    )


def test_cli_writes_query_output_and_reports_invalid_input(chain, tmp_path, capsys):
    main(
        [
            "query",
            "list_child_areas",
            "--source",
            chain.folder,
            "--output",
            str(tmp_path / "areas"),
        ]
    )
    assert chain.spark.read.parquet(str(tmp_path / "areas")).count() == 5
    with pytest.raises(SystemExit, match="1"):
        run_cli(chain, "close-day", "--day", "2023-05-05")
    assert "no export for 2023-05-05" in capsys.readouterr().err


def test_totals_row_sums_current_page_only(chain):
    reader = ReportReader(chain.inputs, chain.target, "ann")
    pages = [
        reader.page(
            ReportRequest("film_share_cinema", TODAY),
            page_number,
            size=2,
            totals_row=True,
        )
        for page_number in (1, 3)
    ]
    assert rows(pages[0], "position", "total", "session", "occupancy") == [
        (0, 3, 3, None),
        (1, 3, 2, 10),
        (2, 3, 1, 10),
    ]
    assert rows(pages[1], "position", "total", "session") == [(0, 3, 0)]
