"""Tests that the planned timetable satisfies its constraints and maximizes net revenue."""

import random
from collections import Counter
from itertools import permutations

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.models.timetable import CHANGE_COST, plan_timetable
from showtally.plans.learning.queries import plan_hall_schedule
from tests.support import (
    at,
    run_reference_query,
    export,
    rows,
    make_screening,
    to_pandas,
)


def slot(
    cinema: str,
    hour: int,
    film: str,
    appeal: float,
    potential: float,
    sold: float = 0.0,
    **overrides,
) -> dict:
    slot_fields = dict(
        pos_cinema=cinema,
        hall="H1",
        session_ts=at(1, f"{hour:02d}:00"),
        format="2D",
        in_hours=7 <= hour < 23,
    )
    metrics = dict(appeal=float(appeal), potential=float(potential), sold=sold)
    flags = dict(watchlisted=film.startswith("Listed"), top_film=film.endswith("Top"))
    return slot_fields | metrics | flags | dict(film=film) | overrides


def run_planner(spark, slots: list[dict], **options) -> pd.DataFrame:
    table = pa.Table.from_pylist(slots)
    slots_df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return to_pandas(plan_timetable(slots_df, **options)).sort_values(
        ["pos_cinema", "session_ts"]
    )


def score_assignment(slots: list[dict], films: tuple[dict, ...]) -> tuple[int, float]:
    """Return the negated cancellation count and the net revenue from assigning ``films[i]`` to ``slots[i]``."""
    cancellations, revenue = 0, 0.0
    for slot_row, film in zip(slots, films, strict=True):
        is_cancelled = film["watchlisted"] and not slot_row["in_hours"]
        cancellations += is_cancelled
        revenue += 0 if is_cancelled else film["appeal"] * slot_row["potential"]
        revenue -= (
            slot_row["sold"] + CHANGE_COST
            if is_cancelled or film["film"] != slot_row["film"]
            else 0
        )
    return -cancellations, revenue


def test_plan_matches_brute_force_optimum(spark):
    rng = random.Random(9)
    appeals = {"Moon": 0.5, "Star": 1.0, "Tide": 2.5, "Listed": 1.7}
    slots_by_cinema = {
        f"P{i}": [
            slot(
                f"P{i}",
                hour,
                *rng.choice(list(appeals.items())),
                rng.uniform(0, 500),
                rng.choice([0.0, 150.0]),
            )
            for hour in rng.sample([1, 6, 10, 13, 16, 19, 23], rng.randint(1, 6))
        ]
        for i in range(80)
    }
    plan_pdf = run_planner(
        spark, [slot_row for slots in slots_by_cinema.values() for slot_row in slots]
    )
    assert set(plan_pdf.action) == {"keep", "change", "cancel"}
    for cinema, cinema_pdf in plan_pdf.groupby("pos_cinema"):
        net_revenue = (
            cinema_pdf.planned_bo
            - cinema_pdf.refund_bo
            - CHANGE_COST * (cinema_pdf.action != "keep")
        ).sum()
        best_score = max(
            score_assignment(slots_by_cinema[cinema], films)
            for films in permutations(slots_by_cinema[cinema])
        )
        assert (-(cinema_pdf.action == "cancel").sum(), net_revenue) == pytest.approx(
            best_score
        )


def test_top_film_is_cancelled_last_and_formats_are_not_mixed(spark):
    slots = [
        slot("P1", 10, "Moon", 0.1, 900, format="IMAX"),
        slot("P1", 19, "Listed", 3, 100),
        slot("P1", 23, "ListedTop", 1, 100),
    ]
    assert run_planner(spark, slots).planned_film.tolist() == [
        "Moon",
        "ListedTop",
        None,
    ]


def test_large_pool_has_no_cancellations_when_eligible_slots_exist(spark):
    film_by_hour = {23: "Listed", 15: "Moon"}
    plan_pdf = run_planner(
        spark,
        [
            slot("P1", hour, film, 1, 100, hall=str(hall))
            for hour, film in film_by_hour.items()
            for hall in range(60)
        ],
    )
    assert plan_pdf.planned_film.tolist() == ["Listed"] * 60 + ["Moon"] * 60


def test_large_pool_assigns_highest_appeal_films_to_highest_potential_slots(spark):
    rng = random.Random(10)
    slots = [
        slot("P1", 12, f"F{hall % 30}", hall % 30, rng.uniform(0, 500), hall=str(hall))
        for hall in range(6000)
    ]
    plan_pdf = run_planner(spark, slots, change_cost=0)
    appeals, potentials = (
        sorted(slot_row[name] for slot_row in slots) for name in ("appeal", "potential")
    )
    assert sorted(plan_pdf.planned_film) == sorted(
        slot_row["film"] for slot_row in slots
    )
    assert plan_pdf.planned_bo.sum() == pytest.approx(
        sum(map(float.__mul__, appeals, potentials)), rel=1e-12
    )


def test_double_booked_slot_has_one_row_and_refund_amount_per_film(chain):
    film_sales = [
        ("Moon", 100),
        ("Moon", 150),
        ("Star", 200),
        ("Tide", 30),
        ("Tide", 40),
        (None, 5),
    ]
    chain.land(
        screenings=export(
            1,
            "12:00",
            *[
                make_screening(film=film, start=at(2, "20:00"), bo=bo)
                for film, bo in film_sales
            ],
        )
    )
    assert rows(
        chain.run(plan_hall_schedule),
        "film",
        "planned_film",
        "action",
        "reason",
        "refund_bo",
    ) == [
        (None, None, "cancel", "double_booked", 5),
        ("Moon", "Moon", "keep", None, 0),
        ("Star", None, "cancel", "double_booked", 200),
        ("Tide", None, "cancel", "double_booked", 70),
    ]


@pytest.mark.parametrize("tables", ["sample", "messy"])
def test_next_day_plan_respects_slots_formats_and_watchlist_hours(
    spark, samples, messy, tables
):
    data_dir = str(samples / "sf0.01") if tables == "sample" else messy.folder
    plan_pdf = to_pandas(plan_hall_schedule(spark, data_dir))
    predicate = "is_newest AND active AND op_date = today + 1"
    slots_pdf = run_reference_query(
        f"SELECT DISTINCT pos_cinema, hall, session_ts FROM screening WHERE {predicate}",
        data_dir,
    ).dropna()
    scheduled_pdf = run_reference_query(
        f"SELECT DISTINCT pos_cinema, hall, session_ts, film FROM screening WHERE {predicate}",
        data_dir,
    )
    assert (
        len(plan_pdf)
        == len(scheduled_pdf.merge(slots_pdf))
        == len(plan_pdf.merge(scheduled_pdf))
    )
    plan_pdf = plan_pdf[plan_pdf.reason != "double_booked"].copy()
    assert len(plan_pdf) == len(slots_pdf) == len(plan_pdf.merge(slots_pdf)) > 0
    assert (plan_pdf[plan_pdf.film.isna()].action == "keep").all()

    watchlist = run_reference_query(
        "SELECT film FROM watchlist", data_dir
    ).film.dropna()
    plan_pdf["off_hours"] = ~plan_pdf.session_ts.dt.hour.between(7, 22)
    assert not (plan_pdf.planned_film.isin(watchlist) & plan_pdf.off_hours).any()
    for _, pool_pdf in plan_pdf.groupby(["pos_cinema", "format"], dropna=False):
        assert Counter(pool_pdf.planned_film.dropna()) <= Counter(pool_pdf.film)
        if not (pool_pdf.film.isin(watchlist) & pool_pdf.off_hours).any():
            assert Counter(pool_pdf.planned_film) == Counter(pool_pdf.film)
            assert (
                pool_pdf.planned_bo - pool_pdf.refund_bo
            ).sum() >= pool_pdf.current_bo.sum() - 1e-6
