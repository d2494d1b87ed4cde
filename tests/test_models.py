"""Test approximate and iterative algorithms against exact brute-force results."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from showtally.models.demand import demand_factors
from showtally.models.markets import find_competition_markets
from showtally.models.peers import find_nearest_cinemas
from showtally.models.segments import DAYPARTS
from showtally.plans.learning import queries as learning
from showtally.plans.performance.queries import approx_film_reach
from showtally.plans.prices.queries import approx_price_quantiles
from tests.support import (
    at,
    run_reference_query,
    export,
    money,
    page,
    rows,
    make_screening,
    show,
    to_pandas,
)


@pytest.fixture(params=["sample", "messy"])
def folder(request, samples, messy) -> str:
    return str(samples / "sf0.01") if request.param == "sample" else messy.folder


def assert_peers_near_optimal(actual: pd.DataFrame, weights: pd.DataFrame) -> None:
    profiles = weights.pivot(
        index="pos_cinema", columns="film", values="weight"
    ).fillna(0)
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)
    cinema_idx, peer_idx = (
        profiles.index.get_indexer(actual[column]) for column in ("pos_cinema", "peer")
    )
    assert np.allclose(
        actual.similarity, similarities[cinema_idx, peer_idx], rtol=0, atol=1e-9
    )
    assert not actual.duplicated(["pos_cinema", "peer"]).any()
    ranked = actual.sort_values(
        ["pos_cinema", "similarity", "peer"], ascending=[True, False, True]
    )
    assert ranked.peer_rank.tolist() == [1, 2, 3, 4, 5] * len(profiles)
    assert actual.similarity.mean() >= 0.98 * np.sort(similarities)[:, -5:].mean()


def test_peer_similarity_is_close_to_exact_nearest_neighbors(spark, folder):
    weights_sql = """SELECT pos_cinema, film, sum(people)::DOUBLE AS weight FROM past
                   WHERE people > 0 AND pos_cinema IS NOT NULL AND film IS NOT NULL GROUP BY ALL"""
    assert_peers_near_optimal(
        to_pandas(learning.similar_cinemas(spark, folder)),
        run_reference_query(weights_sql, folder),
    )


def test_peer_search_handles_many_identical_profiles_across_blocks(spark):
    profiles = np.random.default_rng(5).gamma(2, 1 / np.arange(1, 31), size=(3000, 30))
    profiles[:1000] = profiles[0]
    weights = (
        pd.DataFrame(profiles)
        .stack()
        .rename_axis(["pos_cinema", "film"])
        .reset_index(name="weight")
    )
    weights = weights.astype({"pos_cinema": str, "film": str})
    peers_df = find_nearest_cinemas(
        spark.createDataFrame(pa.Table.from_pandas(weights)), block_size=64
    )
    assert_peers_near_optimal(to_pandas(peers_df), weights)


def test_peer_search_handles_region_specific_films(spark):
    rng = np.random.default_rng(5)
    cinemas, film_offsets = np.divmod(np.arange(3000 * 8), 8)
    films = rng.integers(60, size=3000)[cinemas] * 4 + film_offsets
    weights = pd.DataFrame({"pos_cinema": cinemas, "film": films}).astype(str)
    weights["weight"] = rng.gamma(2, size=len(weights))
    assert_peers_near_optimal(
        to_pandas(
            find_nearest_cinemas(spark.createDataFrame(pa.Table.from_pandas(weights)))
        ),
        weights,
    )


def test_peer_search_stays_accurate_on_50k_sparse_profiles(spark):
    rng = np.random.default_rng(6)
    profiles = rng.gamma(2, size=(50_000, 100)) * (rng.random((50_000, 100)) < 0.12)
    profiles = profiles[profiles.any(axis=1)]
    cinemas, films = np.nonzero(profiles)
    weights = pa.table(
        {
            "pos_cinema": cinemas.astype(str),
            "film": films.astype(str),
            "weight": profiles[cinemas, films],
        }
    )
    actual = to_pandas(find_nearest_cinemas(spark.createDataFrame(weights))).astype(
        {"pos_cinema": int}
    )
    unit_vectors = profiles / np.linalg.norm(profiles, axis=1, keepdims=True)
    exact_similarities = np.sort(
        np.partition(unit_vectors[:600] @ unit_vectors.T, -6)[:, -6:]
    )[:, :-1]
    assert len(actual) == 5 * len(profiles)
    assert (
        actual[actual.pos_cinema < 600].similarity.mean()
        >= 0.98 * exact_similarities.mean()
    )


@pytest.mark.parametrize("cinemas", [["a"], ["a", "b", "c"]])
def test_peer_search_on_small_input_returns_all_other_cinemas_despite_zero_similarity(
    spark, cinemas
):
    weights_df = spark.createDataFrame(
        pa.table({"pos_cinema": cinemas, "film": cinemas, "weight": [1] * len(cinemas)})
    )
    expected = [
        (cinema, peer, 0.0) for cinema in cinemas for peer in cinemas if cinema != peer
    ]
    assert (
        rows(find_nearest_cinemas(weights_df), "pos_cinema", "peer", "similarity")
        == expected
    )


def reference_markets(edges: list[tuple[str, str]]) -> list[tuple]:
    components = {code: {code} for edge in edges for code in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    own_codes = {code for code, _ in edges}
    return sorted(
        (code, min(codes), len(codes), len(codes & own_codes))
        for code, codes in components.items()
    )


def test_markets_merge_long_path_and_large_star_components_across_tasks(spark):
    codes = [str(number) for number in random.Random(4).sample(range(10**6), 1400)]
    path_edges = list(zip(codes[:700], codes[1:701], strict=True))
    star_edges = [(code, codes[701]) for code in codes[702:1200]]
    edges = (
        path_edges + star_edges + list(zip(codes[1200::2], codes[1201::2], strict=True))
    )
    edges_df = spark.createDataFrame(
        pa.table(list(zip(*edges, strict=True)), names=["own_code", "cinema_code"])
    )
    assert rows(
        find_competition_markets(edges_df, links_per_task=100)
    ) == reference_markets(edges)


def assert_two_factor_fit_matches_margins(fitted: pd.DataFrame) -> None:
    for dimension in ("pos_cinema", "film"):
        totals = fitted.groupby(dimension)[["people", "expected_people"]].sum()
        assert np.allclose(totals.expected_people, totals.people, rtol=1e-9, atol=0)
    design = pd.get_dummies(fitted[["pos_cinema", "film"]]).to_numpy(float)
    log_occupancy = np.log(fitted.expected_people / fitted.seats)
    assert np.allclose(
        design @ np.linalg.lstsq(design, log_occupancy)[0],
        log_occupancy,
        rtol=0,
        atol=1e-9,
    )
    assert np.allclose(fitted.performance * fitted.expected_people, fitted.people)


def test_expected_admissions_match_cinema_and_film_totals(spark, folder):
    admissions_sql = """SELECT pos_cinema, film, sum(people)::BIGINT AS people, sum(seats)::BIGINT AS seats FROM past
               WHERE pos_cinema IS NOT NULL AND film IS NOT NULL GROUP BY ALL"""
    expected = run_reference_query(admissions_sql, folder).query(
        "people > 0 and seats > 0"
    )
    fitted = to_pandas(learning.demand_factors(spark, folder))
    assert sorted(fitted[expected.columns].values.tolist()) == sorted(
        expected.values.tolist()
    )
    assert_two_factor_fit_matches_margins(fitted)


def test_demand_factors_converge_quickly_for_regions_linked_by_one_screening(spark):
    rng = random.Random(6)
    records = [
        (
            f"{region}{cinema}",
            f"{region}{film}",
            rng.randint(500, 900) * demand_scale,
            50_000,
        )
        for region, demand_scale in [("east", 1), ("west", 20)]
        for cinema in range(4)
        for film in range(3)
    ]
    records.append(("east0", "west0", 30, 100))
    table = pa.table(
        list(zip(*records, strict=True)), ["pos_cinema", "film", "people", "seats"]
    )
    assert_two_factor_fit_matches_margins(
        to_pandas(demand_factors(spark.createDataFrame(table), max_sweeps=40))
    )


def test_segments_are_compact_and_assign_cinemas_to_nearest_centroid(spark, folder):
    actual = to_pandas(learning.cinema_segments(spark, folder)).sort_values(
        "pos_cinema"
    )
    admissions = run_reference_query(
        "SELECT pos_cinema, hour(session_ts) AS hour, people FROM past WHERE people > 0",
        folder,
    )
    daypart = pd.cut((admissions.hour - 6) % 24, [0, 6, 12, 16, 24], right=False)
    profiles = pd.crosstab(
        admissions.pos_cinema,
        daypart,
        admissions.people,
        aggfunc="sum",
        normalize="index",
    ).to_numpy()
    assert np.allclose(actual[list(DAYPARTS)], profiles)

    centroids = actual.groupby("segment")[list(DAYPARTS)].mean()
    squared_distances = ((profiles[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == actual.segment).mean() >= 0.99
    assert (
        squared_distances.min(axis=1).sum()
        <= 0.5 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def test_four_distinct_profiles_yield_four_segments_despite_skew(chain):
    start_times = ["19:00"] * 200 + ["09:00", "13:00", "23:00"]
    past_export = export(
        1,
        "05:30",
        *[
            make_screening(f"P{index}", start=at(1, start))
            for index, start in enumerate(start_times)
        ],
    )
    chain.land(screenings=past_export + export(2, "09:00", make_screening()))
    segment_sizes_df = chain.run(learning.cinema_segments).groupBy("segment").count()
    assert rows(segment_sizes_df) == [(0, 1), (1, 1), (2, 200), (3, 1)]


def assert_quantiles_within_one_percent(spark, folder) -> None:
    estimates = {
        (row.movie_name, row.show_date): row
        for row in approx_price_quantiles(spark, folder).collect()
    }
    shows = run_reference_query(
        "SELECT movie_name, show_date, price FROM listed_show WHERE price > 0", folder
    )
    groups = dict(list(shows.groupby(["movie_name", "show_date"]).price))
    assert estimates.keys() == groups.keys()
    for key, prices in groups.items():
        assert estimates[key].shows == len(prices)
        for estimate, quantile in zip(
            estimates[key][-3:], (0.1, 0.5, 0.9), strict=True
        ):
            assert (prices == estimate).any()
            assert (
                (prices < estimate).mean() - 0.01
                <= quantile
                <= (prices <= estimate).mean() + 0.01
            )


def test_price_quantiles_are_observed_prices_within_rank_tolerance(spark, folder):
    assert_quantiles_within_one_percent(spark, folder)


def test_price_quantiles_stay_accurate_beyond_sketch_capacity(chain):
    cents = random.Random(8).sample(range(1, 10**7), 20_000)
    for page_num in range(4):
        shows = [
            show("C1", at(2, "20:00"), price / 100) for price in cents[page_num::4]
        ]
        chain.land(price_pages=[page(at(1, "08:00"), page_num, shows)])
    assert_quantiles_within_one_percent(chain.spark, chain.folder)


def test_reach_is_estimated_within_five_percent(spark, folder):
    exact_sql = """SELECT film, date_trunc('week', op_date)::DATE AS week_start, count(*) AS row_count,
                      count(DISTINCT pos_cinema) AS cinemas, count(DISTINCT (pos_cinema, hall, session_ts)) AS bookings
               FROM screening WHERE active AND concat(pos_cinema || hall || session_ts || film) <> ''
               GROUP BY GROUPING SETS ((film, week_start), (film))"""
    actual = to_pandas(approx_film_reach(spark, folder))
    joined = actual.merge(
        run_reference_query(exact_sql, folder),
        "outer",
        ["film", "week_start"],
        suffixes=("", "_true"),
    )
    assert joined.row_count.equals(joined.row_count_true)
    for column in ("cinemas", "bookings"):
        assert (
            (joined[column] - joined[f"{column}_true"]).abs()
            <= np.maximum(2, 0.05 * joined[f"{column}_true"])
        ).all()


def test_price_quantiles_preserve_17_digit_precision(chain):
    large_price = money("999999999999999.99")
    chain.land(
        price_pages=[page(at(1, "08:00"), 0, [show("C1", at(1, "20:00"), large_price)])]
    )
    assert rows(chain.run(approx_price_quantiles), "p10", "p50", "p90") == [
        (large_price, large_price, large_price)
    ]


def test_price_quantiles_distinguish_decimals_that_are_equal_as_doubles(chain):
    prices = [money(f"999999999999999.{cents}") for cents in range(97, 100)]
    chain.land(
        price_pages=[
            page(
                at(1, "08:00"),
                0,
                [show("C1", at(1, "20:00"), price) for price in prices],
            )
        ]
    )
    assert rows(chain.run(approx_price_quantiles), "p10", "p50", "p90") == [
        tuple(prices)
    ]
