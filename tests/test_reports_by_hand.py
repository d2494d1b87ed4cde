"""Tests of presale, scheduling, serving and performance queries on synthetic screenings with hand-computed results."""

import pytest

from showtally.plans.performance import queries as performance
from showtally.plans.presale import queries as presale
from showtally.plans.scheduling import queries as scheduling
from showtally.plans.serving import queries as serving
from showtally.schemas import RAW_TABLES
from tests.support import at, day, export, money, rows, make_screening, make_venue


@pytest.fixture
def chain(chain):
    return chain.land(
        venues=[
            make_venue("P1", "Alpha"),
            make_venue("P2", "Beta"),
            make_venue("P3", "Gamma", "CityB"),
        ]
    )


def evening(
    day_number: int, film: str | None = "Moon", cinema: str = "P1", **overrides
) -> dict:
    return make_screening(cinema, film, at(day_number, "20:00"), **overrides)


def closed(*screenings: dict) -> list[dict]:
    """Return a day 1 export of the screenings, plus a day 20 export that puts them all in the past."""
    return export(1, "12:00", *screenings) + export(20, "12:00", evening(20))


def forecasts(fetch_day: int, *entries: tuple) -> list[dict]:
    dates = dict(fetch_date=day(fetch_day), predict_date=day(fetch_day + 1))
    return [
        dict(
            forecast_id=100 * fetch_day + i,
            cinema=cinema,
            film=film,
            predict_bo=money(bo),
            **dates
        )
        for i, (cinema, film, bo) in enumerate(entries)
    ]


@pytest.fixture
def presold(chain):
    """Load day 4 presales tracked on days 1 to 3. Star is off sale on day 2 and is eventually withdrawn."""
    exports = [
        *export(1, "09:00", evening(4, "Early")),
        *export(
            1,
            "12:00",
            evening(4, people=23, seats=4000, bo=100),
            evening(4, "Star", people=4, bo=90),
        ),
        *export(
            2,
            "12:00",
            evening(4, people=0, bo=None),
            evening(4, "Star", status="planned"),
            evening(5),
        ),
        *export(
            3, "12:00", *[evening(4, "Star", people=people, bo=20) for people in (1, 2)]
        ),
        *export(4, "12:00", evening(4, bo=400, status="approved")),
        *export(5, "12:00", evening(5)),
    ]
    return chain.land(
        screenings=exports,
        presale_calendar=[
            dict(fetch_date=day(fetch_day), presale_date=day(4))
            for fetch_day in (1, 2, 3, 3)
        ],
    )


def test_trend_series_align_dates_and_round_as_doubles(presold):
    fetch_dates = [day(1), day(2), day(3)]
    assert [row[3:] for row in rows(presold.run(presale.presale_trend_series))] == [
        ("Moon", fetch_dates, [0.57, 0, 0], [23, 0, 0], [4.35, 0, 0]),
        ("Star", fetch_dates, [4, 0, 1.5], [4, 0, 1.5], [22.5, 0, 13.33]),
    ]


def test_pickup_uses_previous_observation_per_film(presold):
    assert rows(
        presold.run(presale.presale_pickup),
        "film",
        "fetch_date",
        "previous_date",
        "people_pickup",
        "bo_pickup",
    ) == [
        ("Moon", day(1), None, None, None),
        ("Moon", day(2), day(1), -23, -100),
        ("Star", day(1), None, None, None),
        ("Star", day(3), day(1), -1, -50),
    ]


def test_conversion_ratio_is_null_for_withdrawn_film(presold):
    assert rows(presold.run(presale.presale_conversion)) == [
        ("P1", "Moon", 2, 1, 0, 400, 0),
        ("P1", "Moon", 3, 1, 100, 400, 0.25),
        ("P1", "Star", 1, 1, 40, 0, None),
        ("P1", "Star", 3, 1, 90, 0, None),
    ]


def test_top_scheduled_films_sums_statuses_and_breaks_ties_by_title(chain):
    top_film_screenings = [
        evening(16, "Z", status="planned"),
        evening(16, "Z", "P2", status="approved"),
    ]
    ignored = [
        evening(16, "K", status="cancelled"),
        evening(16, "K", "unknown"),
        evening(17),
    ]
    chain.land(
        screenings=export(
            1,
            "12:00",
            *[evening(16, film) for film in "ABCDEFGHIJK"],
            *top_film_screenings,
            *ignored
        )
    )
    actual = rows(
        chain.run(scheduling.top_scheduled_films), "film_rank", "film", "status_total"
    )
    assert actual == [
        (1, "Z", 2),
        *((rank, film, 1) for rank, film in enumerate("ABCDEFGHI", 2)),
    ]


def test_scorecard_counts_each_violation_type(chain):
    screenings = [
        *[
            make_screening(start=at(1, start_time))
            for start_time in ("10:00", "10:00", "11:00", "11:59:59", "23:00")
        ],
        make_screening(film="Star", start=at(4, "05:59"), status="planned", people=101),
        make_screening(start=at(1, "10:30"), people=100, hall=None),
        make_screening(start=at(4, "06:00")),
    ]
    chain.land(
        screenings=export(1, "12:00", *screenings),
        watchlist=[{"film": "Moon"}],
        suspended_venues=[{"cinema": "Gamma"}],
    )
    assert rows(chain.run(scheduling.cinema_scorecard)) == [
        ("P1", "Alpha", "CityA", 7, 1, 1, 1, 1),
        ("P2", "Beta", "CityA", 0, 0, 0, 0, 0),
    ]


def test_feature_audit_includes_screening_with_null_start_time(chain):
    chain.land(
        screenings=export(
            1,
            "12:00",
            make_screening(film_feature="国语"),
            make_screening(film_feature="数字2D|国语"),
        )
    )
    assert rows(
        chain.run(scheduling.feature_audit), "op_date", "session_time", "feature_count"
    ) == [(None, None, 1)]


def test_hall_utilisation_computes_busy_overlap_and_idle_time(chain):
    schedule = [
        ("10:00", "Moon"),
        ("10:00", "Moon"),
        ("11:00", "Moon（数字3D）"),
        ("12:30", None),
        ("23:30", "Star"),
    ]
    chain.land(
        screenings=export(
            1,
            "12:00",
            *[
                make_screening(film=film, start=at(1, start_time))
                for start_time, film in schedule
            ],
            evening(1, hall="H2")
        ),
        film_runtimes=[dict(film="Moon", minutes=90), dict(film="Star", minutes=0)],
        hall_formats=[
            dict(pos_cinema="P1", hall="H1", formats=formats)
            for formats in (None, ["数字2D", None])
        ],
    )
    assert [row[2:] for row in rows(chain.run(scheduling.hall_utilisation))] == [
        ("H1", 4, at(1, "10:00"), at(2, "01:30"), 390 * 60, 30 * 60, 540 * 60, 1),
        ("H2", 1, at(1, "20:00"), at(1, "21:30"), 90 * 60, 0, 0, None),
    ]


def test_totals_row_sums_only_included_rows(chain):
    included = [evening(1), evening(1, people=None), evening(1, cinema="P3", seats=0)]
    chain.land(
        screenings=export(
            1,
            "12:00",
            *included,
            evening(1, None),
            evening(1, cinema="unknown"),
            evening(23)
        )
    )
    assert [row[1:] for row in rows(chain.run(serving.shares_with_totals))] == [
        (False, "South", "CityA", "Moon", 2, 10, 200, 600, 5),
        (False, "South", "CityB", "Moon", 1, 10, 0, 300, 0),
        (True, None, None, None, 3, 20, 200, 900, None),
    ]


def test_area_order_uses_first_occurrence_of_duplicate_city(chain):
    schedule = [
        ("Star", "P1"),
        ("Star", "P2"),
        ("Tide", "P1"),
        ("Moon", "P1"),
        ("Zoo", "P3"),
        ("Moon", "P4"),
    ]
    chain.land(
        screenings=export(1, "12:00", *[evening(1, *entry) for entry in schedule]),
        venues=[make_venue("P4", "Delta", "CityC")],
    )
    ordered_df = chain.run(
        serving.order_by_area_list, cities=["Nowhere", "CityB", "CityA", "CityB"]
    )
    assert rows(ordered_df, "position", "film", "session") == [
        (1, "Zoo", 1),
        (2, "Star", 2),
        (3, "Moon", 1),
        (4, "Tide", 1),
    ]


def test_pages_and_totals_are_computed_per_user(chain):
    # Synthetic test users.
    grants = [
        ("ann", "admin", None),
        ("bob", "city", "CityA"),
        ("cy", "cinema", "Gamma"),
        ("cy", "admin", None),
        ("di", "city", None),
    ]
    schedule = [
        ("Moon", "P3"),
        ("Moon", "P3"),
        ("Moon", "P1"),
        ("Star", "P1"),
        ("Moon", "P2"),
    ]
    chain.land(
        screenings=export(
            1, "12:00", *[evening(1, *entry) for entry in schedule], evening(2)
        ),
        user_grants=[
            dict(zip(RAW_TABLES["user_grants"].names, (grant_id, *grant)))
            for grant_id, grant in enumerate(grants)
        ],
    )
    pages_df = chain.run(serving.serve_user_pages, page=2, size=2)
    assert rows(
        pages_df, "username", "position", "total", "cinema", "film", "session", "bo"
    ) == [
        ("ann", 0, 4, None, None, 2, 600),
        ("ann", 3, 4, "Alpha", "Star", 1, 300),
        ("ann", 4, 4, "Beta", "Moon", 1, 300),
        ("bob", 0, 3, None, None, 1, 300),
        ("bob", 3, 3, "Beta", "Moon", 1, 300),
        ("cy", 0, 1, None, None, 0, 0),
        ("di", 0, 0, None, None, 0, 0),
    ]


def test_operating_week_ends_on_monday_morning(chain):
    sunday_night = make_screening(start=at(8, "05:59"), bo=100)
    chain.land(
        screenings=closed(
            sunday_night,
            evening(7, "Star"),
            evening(8, bo=50),
            evening(14, "Star", bo=50),
            evening(15, bo=0),
        )
    )
    assert rows(
        chain.run(performance.weekly_film_share),
        "week_start",
        "bo_rank",
        "film",
        "bo_percent",
        "running_bo",
    ) == [
        (day(1), 1, "Star", 75, 300),
        (day(1), 2, "Moon", 25, 100),
        (day(8), 1, "Moon", 50, 150),
        (day(8), 2, "Star", 50, 350),
        (day(15), 1, "Moon", 0, 150),
    ]


def test_overscheduled_streak_ends_on_missing_day_or_equal_share(chain):
    bo_by_day = {1: 1, 2: 1, 4: 1, 5: None, 6: "299.99", 7: 300, 8: 1, 9: 1}
    other_screenings = [evening(day_number, "Star") for day_number in range(1, 10)]
    chain.land(
        screenings=closed(
            *other_screenings,
            *[evening(day_number, bo=bo) for day_number, bo in bo_by_day.items()]
        )
    )
    assert rows(chain.run(performance.overscheduled_streaks)) == [
        ("P1", "Moon", day(4), day(6), 3, 3, money("300.99"))
    ]


def test_mix_distance_includes_films_missing_from_cinema(chain):
    schedule = [
        ("Moon", "P1"),
        ("Moon", "P2"),
        ("Star", "P2"),
        ("Star", "P2"),
        (None, "P1"),
        ("Tide", "P3"),
    ]
    chain.land(
        screenings=export(1, "12:00", *[evening(1, *entry) for entry in schedule])
    )
    assert [row[3:] for row in rows(chain.run(performance.cinema_vs_city_mix))] == [
        ("Alpha", 1, 1, 1, 0.5),
        ("Beta", 3, 2, 0, pytest.approx(1 / 6)),
        ("Gamma", 1, 1, 0, 0),
    ]


def test_screening_after_midnight_uses_weekend_flag_of_previous_day(chain):
    friday_night = make_screening(
        film="Moon（数字3D）", start=at(6, "01:00"), people=0, seats=0
    )
    sunday_night = [
        make_screening(film=film, start=at(8, "01:30"), people=people)
        for film, people in [(None, None), ("Moon", 8)]
    ]
    chain.land(screenings=closed(friday_night, *sunday_night))
    assert [
        row[2:] for row in rows(chain.run(performance.format_hour_performance))
    ] == [
        ("other", True, 1, 2, 8, 200, 600, 4, 75, 0),
        ("数字3D", False, 1, 1, 0, 0, 300, 0, 0, 1),
    ]


def test_forecast_accuracy_uses_latest_rerun_and_includes_unmatched_films(chain):
    forecast_rows = forecasts(
        0,
        ("Alpha", "Moon", 999),
        ("Alpha", "Moon", 250),
        ("Alpha", "Moon", None),
        ("Alpha", "Tide", 50),
        ("Beta", "Moon", 7),
    )
    chain.land(
        screenings=closed(evening(1), evening(1, "Star", bo=100)),
        forecasts=forecast_rows + forecasts(1, ("Alpha", "Moon", 1)),
    )
    assert rows(chain.run(performance.forecast_accuracy)) == [
        (day(1), "Alpha", 3, 300, 400, 200, 0.5),
        (day(1), "Beta", 1, 7, 0, 7, None),
    ]


def test_allocation_breaks_remainder_ties_by_title(chain):
    predictions = [
        ("Alpha", "Tide", 400),
        ("Alpha", "Moon", 100),
        ("Alpha", "Star", 100),
        ("Alpha", "Zoo", 900),
        ("Alpha", "Zoo", 0),
    ]
    chain.land(
        screenings=export(
            1,
            "12:00",
            *[evening(2, film) for film in ("Star", "Star", None, "Zoo")],
            evening(3)
        ),
        forecasts=forecasts(1, *predictions, ("Beta", "Moon", 5)),
    )
    assert rows(
        chain.run(performance.screen_allocation),
        "film",
        "slots",
        "scheduled_sessions",
        "proposed_sessions",
    ) == [
        ("Moon", 4, 0, 1),
        ("Star", 4, 2, 1),
        ("Tide", 4, 0, 2),
    ]
