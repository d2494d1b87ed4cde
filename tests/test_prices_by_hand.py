"""Test the price queries on small synthetic inputs with hand-computed results."""

import pytest

from showtally.plans.prices import queries
from showtally.plans.scheduling.queries import unlisted_screenings
from tests.support import (
    at,
    day,
    export,
    page,
    rival,
    rows,
    make_screening,
    show,
    make_venue,
)

PULLED_AT = at(1, "08:00")


@pytest.fixture
def chain(chain):
    """Set up operating cinema C1 with rivals R1 (listed twice) and R2 (via its group), and closed cinema C2."""
    return chain.land(
        venues=[
            make_venue("P1", "Alpha", code="C1"),
            make_venue("P2", "Shut", code="C2", status=0),
        ],
        competitors=[
            rival("C1", "R1"),
            rival("C1", "R1", "again"),
            rival("G", "R2"),
            rival("C1", "C1"),
            rival("C2", "R1"),
        ],
        venue_groups=[dict(group_code="G", member_code="C1", member_name="Alpha")],
    )


def land_price_shows(chain, *shows: dict):
    return chain.land(
        price_pages=[page(PULLED_AT, page_num, list(shows)) for page_num in (0, 1)]
    )


def test_list_priced_films_returns_raw_titles_up_to_14_days_ahead(chain):
    listings = [
        ("C1", 1, "Moon"),
        ("R1", 1, "Moon"),
        ("R2", 15, "moon "),
        ("R2", 16, "Late"),
        ("X", 1, "Far"),
        ("R1", 2, None),
    ]
    land_price_shows(
        chain,
        *[
            show(code, at(day_num, "00:30"), movie=title)
            for code, day_num, title in listings
        ],
    )
    assert rows(chain.run(queries.list_priced_films)) == [
        ("C1", day(1), "Moon"),
        ("C1", day(15), "moon "),
    ]


def test_price_gap_averages_over_shows_and_requires_own_and_rival_prices(chain):
    prices = [
        ("C1", 30),
        ("C1", 60),
        ("C1", 0),
        ("R1", 20),
        ("R1", 25),
        ("R2", 45),
        ("R2", None),
    ]
    shows = [
        show(code, at(2, f"1{hour}:00"), price)
        for hour, (code, price) in enumerate(prices)
    ]
    land_price_shows(
        chain,
        *shows,
        show("C1", at(2, "10:00"), movie="Ours"),
        show("R1", at(3, "10:00")),
    )
    assert rows(chain.run(queries.rival_price_gap)) == [
        ("C1", day(2), "Moon", 2, 3, 45, 30, 20, 1.5)
    ]


def test_undercut_shows_uses_inclusive_one_hour_window_across_midnight(chain):
    land_price_shows(
        chain,
        show("C1", at(2, "23:30"), 40),
        show("C1", at(2, "23:30"), 50, hall_name="H2"),
        show("R2", at(2, "22:30"), 30),
        show("R1", at(3, "00:30"), 30),
        show("R1", at(2, "23:00"), 35),
        show("R1", at(2, "22:29:59"), 1),
        show("R1", at(3, "00:30:01"), 1),
        show("R2", at(2, "23:30"), 40),
        show("R2", at(2, "23:30"), 1, version="3D"),
        show("R2", at(2, "23:45"), 0),
    )
    assert rows(chain.run(queries.undercut_shows)) == [
        ("C1", "Moon", "2D", at(2, "23:30"), 40, 3, 30, "R1")
    ]


def test_market_share_rank_counts_only_rivals_with_strictly_higher_sales(chain):
    sales = [("C1", 2, 10), ("R1", 2, 10), ("R2", 2, 20), ("R1", 3, None)]
    land_price_shows(
        chain,
        *[
            show(code, at(day_num, "20:00"), sold_count=sold)
            for code, day_num, sold in sales
        ],
    )
    assert rows(chain.run(queries.rival_market_share)) == [
        ("C1", day(2), 3, 10, 40, 100, 300, 0.25, 2),
        ("C1", day(3), 1, 0, 0, 0, 100, 0, 1),
    ]


def test_price_changes_skip_rejected_pulls_and_null_prices(chain):
    def make_pull(time_of_day: str, *prices, **page_kwargs) -> dict:
        return page(
            at(1, time_of_day),
            0,
            [show("R1", at(2, "20:00"), price) for price in prices],
            **page_kwargs,
        )

    pulls = [
        make_pull("08:00", 30),
        make_pull("09:00", 30, 45),
        make_pull("10:00", None),
        make_pull("11:00", 5, status=0),
        make_pull("12:00", 35),
    ]
    chain.land(price_pages=[*pulls, make_pull("13:00", 99, account=2)])
    expected = (
        1,
        "R1",
        "H1",
        "Moon",
        at(2, "20:00"),
        at(1, "12:00"),
        at(1, "09:00"),
        30,
        35,
    )
    assert rows(chain.run(queries.price_changes)) == [expected]


def test_validate_price_pulls_counts_received_missing_failed_and_duplicate_pages(chain):
    responses = [(0, 1), (1, 1), (1, 1), (2, None), (7, 1)]
    pages = [
        page(at(1, "09:00"), page_num, [], status, total=3)
        for page_num, status in responses
    ]
    chain.land(
        price_pages=[
            page(PULLED_AT, 0, []),
            *pages,
            page(at(1, "10:00"), 0, None, 0),
            page(at(1, "10:00"), 1, []),
        ]
    )
    assert [row[2:] for row in rows(chain.run(queries.validate_price_pulls))] == [
        (True, 1, 0, 1, 0, 0, False),
        (True, 3, 2, 2, 1, 1, True),
        (False, None, 1, None, 1, 0, False),
    ]


def test_prices_go_stale_when_latest_pull_for_account_is_rejected(chain):
    own_shows = [show("C1", at(3, time_of_day)) for time_of_day in ("18:00", "20:00")]
    land_price_shows(chain, show("R2", at(3, "20:00")))
    chain.land(
        price_pages=[
            page(at(3, "08:00"), 0, None, status=0),
            page(at(3, "07:00"), 0, own_shows, account=2),
        ]
    )
    assert [row[1:] for row in rows(chain.run(queries.price_freshness))] == [
        ("C1", "own", day(3), 2, at(3, "07:00"), 1),
        ("C1", "rival", day(3), 2, at(3, "07:00"), 1),
        ("R1", "rival", day(3), 0, None, None),
        ("R2", "rival", day(3), 1, PULLED_AT, 3),
    ]


def test_unlisted_screenings_matches_on_hall_and_time_regardless_of_title(chain):
    start_times = [
        at(2, "05:59"),
        at(2, "18:00"),
        at(2, "20:00"),
        at(2, "20:00"),
        at(15, "05:59"),
        at(15, "06:00"),
    ]
    other_screenings = [
        make_screening(pos_cinema, start=at(2, "20:00")) for pos_cinema in ("P2", "P3")
    ]
    planned = make_screening(start=at(3, "20:00"), status="planned")
    land_price_shows(
        chain,
        show("C1", at(2, "18:00"), movie="Other"),
        show("C1", at(2, "20:00"), hall_name="H2"),
    ).land(
        venues=[make_venue("P3", "Gamma", code="C3")],
        screenings=export(
            1,
            "12:00",
            *[make_screening(start=start) for start in start_times],
            *other_screenings,
            planned,
        ),
    )
    assert rows(
        chain.run(unlisted_screenings), "cinema_code", "session_ts", "cinema_in_feed"
    ) == [
        ("C1", at(2, "20:00"), True),
        ("C1", at(15, "05:59"), True),
        ("C3", at(2, "20:00"), False),
    ]
