"""Check that each query with a reference SQL statement returns the same rows, columns and types as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from showtally.plans.catalog import discover_queries
from showtally.plans.statements import get_statement_path
from tests.support import assert_as_stated

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if get_statement_path(query).exists()
}

# These queries are approximate, ML-based or composed of other queries, and have dedicated tests.
QUERIES_TESTED_ELSEWHERE = {
    "approx_film_reach",
    "approx_price_quantiles",
    "cinema_segments",
    "daily_cycle",
    "demand_factors",
    "empty_show_risk",
    "forecast_next_day",
    "plan_hall_schedule",
    "recommend_missing_films",
    "similar_cinemas",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, samples, messy):
    """Run the selected comparisons concurrently, since each uses only one core."""
    dataset_dirs = {"sample": samples / "sf0.001", "messy": messy.folder}
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_as_stated
    ]
    cases = [(params["name"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (name, dataset): pool.submit(
            assert_as_stated, QUERIES_WITH_SQL[name], spark, dataset_dirs[dataset]
        )
        for name, dataset in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "messy"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_as_stated(comparisons, name, tables):
    result = comparisons[name, tables].result()
    assert (
        result.num_rows > 0 or tables == "sample"
    ), "the messy tables should give every query something to find"
