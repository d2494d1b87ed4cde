"""Check each report against hand-calculated results for nine screenings and four cinemas."""

import pytest

from showtally.operators.screenings import STATUS_COUNT_COLUMNS
from showtally.operators.shares import METRICS
from showtally.plans.scheduling import queries as scheduling
from showtally.plans.shares import queries as shares
from tests.support import Chain, at, day, export, rows, make_screening, make_venue

JAN_3_FILTER = "op_date = DATE '2024-01-03'"


@pytest.fixture(scope="module")
def example(spark, tmp_path_factory) -> Chain:
    screenings = [
        ("P1", "Red Sun（数字）", at(3, "06:00"), "open", 10, 100, 300, "数字2D|国语"),
        (
            "P1",
            "Red Sun（数字3D）",
            at(3, "07:00"),
            "open",
            30,
            100,
            1200,
            "数字2D|国语",
        ),
        ("P1", "Moon (IMAX)", at(3, "20:00"), "planned", 0, 200, 0, "IMAX2D|英语"),
        (
            "P2",
            "RedSun（CINITY）",
            at(3, "23:00"),
            "open",
            20,
            50,
            900,
            "CINITY3D|国语|英语",
        ),
        ("P2", "RedSun", at(4, "05:59:59"), "approved", 0, 0, 0, None),
        ("P4", "Moon（数字）", at(3, "15:00"), "open", 15, 50, 450, "国语"),
        ("PX", "Star（数字）", at(3, "18:00"), "open", 25, 100, 1150, "CINITY2D|国语"),
        ("P1", "Moon", at(3, "10:00"), "cancelled", 5, 100, 150, "数字2D|国语"),
        ("P1", "Moon（数字）", at(4, "06:00"), "open", 0, 100, 0, "国语|英语"),
    ]
    return Chain(spark, tmp_path_factory.mktemp("example")).land(
        screenings=export(
            3,
            "12:00",
            *[make_screening(*row[:-1], film_feature=row[-1]) for row in screenings]
        ),
        venues=[
            make_venue("P1", "Alpha"),
            make_venue("P2", "Beta"),
            make_venue("P3", "Gamma", "CityB", "North"),
            make_venue("P4", "Delta", "CityB", "North", status=0),
        ],
        watchlist=[{"film": "RedSun"}],
    )


def test_chain_shares_include_unmapped_cinema(example):
    assert rows(
        example.run(shares.film_share_total).filter(JAN_3_FILTER), "film", *METRICS
    ) == [
        (
            "Moon",
            2,
            28.57,
            15,
            15,
            250,
            41.67,
            450,
            11.25,
            0.39,
            0.36,
            0.27,
            6,
            7.5,
            30,
        ),
        (
            "RedSun",
            4,
            57.14,
            60,
            60,
            250,
            41.67,
            2400,
            60,
            1.05,
            1.44,
            1.44,
            24,
            15,
            40,
        ),
        (
            "Star",
            1,
            14.29,
            25,
            25,
            100,
            16.67,
            1150,
            28.75,
            2.01,
            1.5,
            1.72,
            25,
            25,
            46,
        ),
    ]


def test_cinema_shares_include_closed_cinema_and_exclude_unmapped_cinema(example):
    assert rows(
        example.run(shares.film_share_cinema).filter(JAN_3_FILTER),
        "cinema",
        "film",
        *METRICS
    ) == [
        ("Alpha", "Moon", 1, 33.33, 0, 0, 200, 50, 0, 0, 0, 0, 0, 0, 0, 0),
        (
            "Alpha",
            "RedSun",
            2,
            66.67,
            40,
            100,
            200,
            50,
            1500,
            100,
            1.5,
            2,
            2,
            20,
            20,
            37.5,
        ),
        ("Beta", "RedSun", 2, 100, 20, 100, 50, 100, 900, 100, 1, 1, 1, 40, 10, 45),
        ("Delta", "Moon", 1, 100, 15, 100, 50, 100, 450, 100, 1, 1, 1, 30, 15, 30),
    ]


def test_reconciliation_reports_unmapped_cinema_at_every_level(example):
    assert rows(
        example.run(shares.reconcile_unmapped), "level", "pos_cinema", "reason", "bo"
    ) == [(level, "PX", "no_venue", 1150) for level in ("center", "cinema", "city")]


def test_status_counts_resolve_names_only_for_operating_cinemas(example):
    assert rows(
        example.run(scheduling.status_refresh).filter(JAN_3_FILTER),
        "cinema",
        "film",
        *STATUS_COUNT_COLUMNS
    ) == [
        (None, "Moon", 1, 0, 0, 1),
        (None, "Star", 1, 0, 0, 1),
        ("Alpha", "Moon", 0, 1, 0, 1),
        ("Alpha", "RedSun", 2, 0, 0, 2),
        ("Beta", "RedSun", 1, 0, 1, 2),
    ]


def test_unscheduled_films_lists_each_film_once_for_cinema_without_screenings(example):
    assert rows(
        example.run(scheduling.unscheduled_films).filter(JAN_3_FILTER), "cinema", "film"
    ) == [
        ("Alpha", "Star"),
        ("Beta", "Moon"),
        ("Beta", "Star"),
        ("Gamma", "Moon"),
        ("Gamma", "RedSun"),
        ("Gamma", "Star"),
    ]


def test_watchlisted_screenings_are_counted_or_listed_as_off_hours_by_calendar_date(
    example,
):
    assert rows(
        example.run(scheduling.watchlist_counts),
        "cinema",
        "op_date",
        *STATUS_COUNT_COLUMNS
    ) == [("Alpha", day(3), 1, 0, 0, 1)]
    assert rows(
        example.run(scheduling.watchlist_off_hours), "op_date", "session_time"
    ) == [
        (day(3), "06:00:00"),
        (day(3), "23:00:00"),
        (day(4), "05:59:59"),
    ]


def test_feature_validation_detects_violations_missed_by_count_audit(example):
    assert rows(
        example.run(scheduling.feature_faults).filter("pos_cinema = 'P1'"),
        "film_raw",
        "fault",
    ) == [
        ("Moon（数字）", "no_format"),
        ("Moon（数字）", "several_languages"),
        ("Red Sun（数字3D）", "format_contradicts_title"),
    ]


def test_feature_audit_flags_too_many_and_too_few_features(example):
    assert rows(
        example.run(scheduling.feature_audit), "film", "cinema", "feature_count"
    ) == [
        ("Moon（数字）", None, 1),
        ("RedSun（CINITY）", "Beta", 3),
        ("Star（数字）", None, 1),
    ]
