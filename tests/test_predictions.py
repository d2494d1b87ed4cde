"""Evaluate forecasts, risk scores and recommendations on held-out data."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showtally.models.box_office import forecast_next_day
from showtally.models.empty_shows import empty_show_risk
from showtally.models.recommendations import estimate_revenue
from showtally.operators.exports import Feed
from showtally.plans.learning import queries as learning
from tests.support import (
    at,
    day,
    run_reference_query,
    export,
    rows,
    make_screening,
    to_pandas,
    make_venue,
)

PRIOR_DAY_SNAPSHOT_FILTER = (
    "is_final AND snapshot_date IN (today - 2, today) AND op_date = snapshot_date + 1"
)


@pytest.fixture
def folder(samples) -> str:
    return str(samples / "sf0.01")


def test_forecast_beats_screening_share_and_presale_baselines(spark, folder):
    reference_sql = f"""SELECT snapshot_date AS fetch_date, op_date AS predict_date, pos_cinema, film,
                       op_date < today AS closed, count(*) AS session,
                       coalesce(sum(bo), 0)::DOUBLE AS sold, coalesce(max(actual), 0) AS actual
                FROM screening
                LEFT JOIN (SELECT op_date, pos_cinema, film, sum(bo)::DOUBLE AS actual FROM outcome GROUP BY ALL)
                    USING (op_date, pos_cinema, film)
                WHERE {PRIOR_DAY_SNAPSHOT_FILTER} AND active AND pos_cinema IS NOT NULL AND film IS NOT NULL GROUP BY ALL"""
    joined = to_pandas(learning.forecast_next_day(spark, folder)).merge(
        run_reference_query(reference_sql, folder), "outer", validate="1:1"
    )
    assert joined.notna().all(axis=None) and (joined.predict_bo >= 0).all()

    scored = (
        joined[joined.closed]
        .groupby("pos_cinema")
        .filter(lambda group: group.actual.sum() > 0)
    )
    measures = ["predict_bo", "session", "actual"]
    share = (
        100 * scored[measures] / scored.groupby("pos_cinema")[measures].transform("sum")
    ).fillna(0)
    assert np.allclose(scored.predict_bo_percent, share.predict_bo)
    assert (share.predict_bo - share.actual).abs().mean() <= 0.7 * (
        share.session - share.actual
    ).abs().mean()
    assert (scored.predict_bo - scored.actual).abs().mean() <= 0.8 * (
        scored.sold - scored.actual
    ).abs().mean()


def test_empty_show_risk_beats_constant_baseline(spark, folder):
    reference_sql = f"""SELECT snapshot_date AS fetch_date, pos_cinema, hall, session_ts,
                       coalesce(sum(people), 0)::BIGINT AS presold, max(stayed_empty) AS stayed_empty
                FROM screening
                LEFT JOIN (
                    SELECT pos_cinema, hall, session_ts, (coalesce(sum(people), 0) < 5)::DOUBLE AS stayed_empty
                    FROM outcome WHERE session_status = 'open' GROUP BY ALL
                ) USING (pos_cinema, hall, session_ts)
                WHERE {PRIOR_DAY_SNAPSHOT_FILTER} AND session_status = 'open' AND pos_cinema || hall IS NOT NULL
                GROUP BY ALL"""
    predictions = to_pandas(learning.empty_show_risk(spark, folder))
    expected = run_reference_query(reference_sql, folder)
    joined = predictions.merge(expected, validate="1:1")
    assert (
        len(joined) == len(predictions) == len(expected)
        and joined.risk.between(0, 1).all()
    )
    scored = joined.dropna()
    assert (
        (scored.risk - scored.stayed_empty) ** 2
    ).mean() <= 0.7 * scored.stayed_empty.var(ddof=0)


@pytest.mark.parametrize("model", ["box_office", "risk"])
def test_later_exports_do_not_leak_into_backtest(messy, model):
    inputs = messy.inputs
    fetch_date = inputs.feed.from_today(-3)

    def predict(feed: Feed) -> pd.DataFrame:
        if model == "risk":
            return pd.DataFrame(rows(empty_show_risk(feed, [fetch_date])))
        return pd.DataFrame(rows(forecast_next_day(feed, inputs.aliases, [fetch_date])))

    as_of_predictions = predict(
        Feed(inputs["screenings"].where(F.col("snapshot_date") <= fetch_date))
    )
    assert len(as_of_predictions) > 10 and as_of_predictions.notna().all(axis=None)
    pd.testing.assert_frame_equal(predict(inputs.feed), as_of_predictions, rtol=1e-4)


def test_predictions_fall_back_to_presales_without_history(chain):
    next_day_screenings = [
        make_screening(start=at(2, "20:00")),
        make_screening(film="Star", start=at(2, "10:00"), people=0, bo=0),
    ]
    chain.land(screenings=export(1, "12:00", *next_day_screenings))
    for _ in range(2):
        assert rows(chain.run(learning.forecast_next_day, target=chain.target)) == [
            (day(1), "P1", "Moon", day(2), 300, 100),
            (day(1), "P1", "Star", day(2), 0, 0),
        ]
    assert rows(chain.run(learning.empty_show_risk), "presold", "risk") == [
        (0, 1),
        (10, 0),
    ]


def test_peer_lift_reduces_holdout_error_over_cinema_and_film_factors_alone(
    spark, folder
):
    sales_sql = """SELECT pos_cinema, film, count(*) AS session, sum(seats)::BIGINT AS seats, sum(bo)::DOUBLE AS bo
               FROM past WHERE session_status = 'open' AND seats > 0 AND bo >= 0 AND pos_cinema || film IS NOT NULL
               GROUP BY ALL ORDER BY ALL"""
    sales = run_reference_query(sales_sql, folder)
    holdout = sales.sample(frac=0.1, random_state=1)
    train = sales.drop(holdout.index)
    scored = holdout.merge(
        to_pandas(
            estimate_revenue(
                spark.createDataFrame(pa.table(train.reset_index(drop=True)))
            )
        )
    )
    assert len(scored) >= 0.9 * len(holdout)

    def sum_abs_error(bo_per_screening: pd.Series) -> float:
        return (bo_per_screening * scored.session - scored.bo).abs().sum()

    film_totals = train.groupby("film").sum()
    popularity_baseline = scored.film.map(film_totals.bo / film_totals.session)
    assert (
        sum_abs_error(scored.expected_bo)
        < sum_abs_error(scored.expected_bo / scored.peer_lift)
        < sum_abs_error(popularity_baseline)
    )


def test_operating_cinemas_are_recommended_films_scheduled_only_elsewhere(
    spark, folder
):
    actual = to_pandas(learning.recommend_missing_films(spark, folder)).sort_values(
        ["pos_cinema", "film_rank"]
    )
    upcoming_clause = (
        "FROM screening WHERE is_newest AND active AND op_date - today BETWEEN 1 AND 7"
    )
    for column in ("pos_cinema", "cinema"):
        scheduled = run_reference_query(
            f"SELECT DISTINCT {column}, film {upcoming_clause} AND {column} IS NOT NULL",
            folder,
        )
        assert actual.merge(scheduled).empty
    assert actual.film.isin(
        run_reference_query(f"SELECT film {upcoming_clause}", folder).film
    ).all()
    operating_venues = run_reference_query(
        "SELECT pos_cinema FROM venue WHERE op_status = 1", folder
    )
    assert set(actual.pos_cinema.dropna()) == set(operating_venues.pos_cinema.dropna())
    for _, recommendations in actual.groupby("pos_cinema"):
        assert recommendations.film_rank.tolist() == [1, 2, 3]
        assert (
            recommendations.dropna(subset="expected_bo")
            .groupby("basis")
            .expected_bo.is_monotonic_decreasing.all()
        )


def test_recommendations_merge_cinema_aliases_and_use_chain_top_films_for_cold_start(
    chain,
):
    past_screenings = [
        make_screening("P3", film, at(1, "20:00"), bo=bo)
        for film, bo in [("Moon", 2100), ("Star", 4200), ("Tide", 210)]
    ]
    bookings = [
        ("P1", "Moon"),
        ("P2", "Star"),
        *[("P3", film) for film in ("Moon", "Star", "Tide", "New")],
    ]
    chain.land(
        venues=[
            make_venue("P1", "Alpha"),
            make_venue("P2", "Alpha"),
            make_venue("P3", "Beta"),
            make_venue("P4", None),
            make_venue("P5", "Shut", status=0),
        ],
        screenings=export(1, "05:30", *past_screenings)
        + export(
            2,
            "12:00",
            *[make_screening(*booking, at(3, "20:00")) for booking in bookings],
        ),
    )
    assert rows(
        chain.run(learning.recommend_missing_films),
        "pos_cinema",
        "film_rank",
        "film",
        "basis",
        "expected_bo",
    ) == [
        *[
            (pos_cinema, *recommendation)
            for pos_cinema in ("P1", "P2")
            for recommendation in [
                (1, "Tide", "chain", 10),
                (2, "New", "bookings", None),
            ]
        ],
        ("P4", 1, "Star", "chain", 200),
        ("P4", 2, "Moon", "chain", 100),
        ("P4", 3, "Tide", "chain", 10),
    ]
