"""Cluster scalability tests: scan pruning, skew handling and shared storage for intermediate data."""

import re
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from showtally.dates import DateRange
from showtally.jobs.history import rebuild_history
from showtally.jobs.shares import refresh_shares
from showtally.models import recommendations
from showtally.operators import coverage, tuning
from showtally.operators.paging import paginate
from showtally.operators.tuning import BROADCAST_SETTING, broadcast_if_small
from showtally.plans.catalog import discover_queries
from showtally.plans.replay import store_cinema_presale
from showtally.plans.statements import load_statement
from showtally.schemas import SCREENINGS
from showtally.scratch import (
    ADAPTIVE_CACHE_KEY,
    CHECKPOINT_DIR_KEY,
    materialize,
    get_shared_dir,
)
from showtally.sources.tables import Table
from tests.support import (
    assert_same_table,
    at,
    day,
    export,
    paths_opened,
    get_physical_plan,
    plans_written,
    create_report_df,
    rows,
    make_screening,
    settings,
    corrupt_parquet_files,
    run_duckdb_sql,
    list_stored_files,
    make_venue,
)

# Make small tables behave like large ones: disable auto-broadcast and have AQE split any skewed partition.
LARGE_SCALE_SETTINGS = {
    BROADCAST_SETTING: "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_latest_export_report_pushes_down_date_and_prunes_columns(messy):
    with settings(messy.spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(messy.run(discover_queries()["top_scheduled_films"]))
    (scan,) = [line for line in plan.splitlines() if "screenings.parquet" in line]
    assert f"EqualTo(snapshot_date,{messy.inputs.feed.today})" in scan
    assert "film_feature" not in scan and "seats" not in scan


@pytest.mark.parametrize(
    "name", ["film_share_levels", "report_page", "schedule_changes", "presale_trend"]
)
def test_screenings_are_scanned_once(messy, name):
    with settings(messy.spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        result_df = messy.run(discover_queries()[name])
        result_df.collect()
        assert (
            get_physical_plan(result_df)
            .partition("Initial Plan")[0]
            .count("screenings.parquet")
            == 1
        )


def test_presale_trend_adds_no_shuffle_to_share_plan(messy):
    shares_plan = get_physical_plan(
        messy.run(discover_queries()["presale_share_cinema"])
    )
    trend_plan = get_physical_plan(messy.run(discover_queries()["presale_trend"]))
    assert trend_plan.count("Exchange hashpartitioning") == shares_plan.count(
        "Exchange hashpartitioning"
    )


def get_screenings_pushed_filters(df) -> str:
    with settings(df.sparkSession, {"spark.sql.maxMetadataStringLength": "20000"}):
        scan = next(
            line
            for line in get_physical_plan(df).splitlines()
            if "screenings.parquet" in line
        )
    return scan.partition("PushedFilters")[2]


def test_single_date_page_pushes_down_both_date_bounds(messy):
    report_date = messy.inputs.feed.yesterday
    pushed_filters = get_screenings_pushed_filters(
        messy.run(
            discover_queries()["report_page"], dates=DateRange.single(report_date)
        )
    )
    assert f"GreaterThanOrEqual(snapshot_date,{report_date})" in pushed_filters
    assert f"LessThanOrEqual(snapshot_date,{report_date})" in pushed_filters
    assert f"GreaterThanOrEqual(session_ts,{report_date}T06:00)" in pushed_filters


def test_presale_pushes_down_final_export_and_tracked_date_filters(chain):
    chain.land(
        screenings=export(1, "12:00", make_screening())
        + export(1, "05:30", make_screening())
        + export(2, "12:00", make_screening()),
        presale_calendar=[
            dict(fetch_date=day(1), presale_date=day(day_number))
            for day_number in (2, 3)
        ],
    )
    pushed_filters = get_screenings_pushed_filters(
        chain.run(discover_queries()["presale_trend"])
    )
    assert f"In(fetched_at, [{day(2)}T05:30,{day(2)}T12:00])" in pushed_filters
    assert f"GreaterThanOrEqual(session_ts,{day(2)}T06:00)" in pushed_filters
    assert f"LessThan(session_ts,{day(4)}T06:00)" in pushed_filters


@pytest.mark.parametrize(
    "name", ["report_page", "forecast_lookup", "search_prices", "serve_user_pages"]
)
def test_pagination_applies_limit_before_shuffle(messy, name):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_physical_plan(messy.run(discover_queries()[name])),
    )


def test_ungrouped_pagination_takes_top_n_per_task(spark):
    assert "TakeOrderedAndProject(limit=60" in get_physical_plan(
        paginate(spark.range(999), [F.desc("id")], page=2)
    )


def test_refresh_skips_earlier_raw_and_report_partitions(chain):
    def append_export(day_number: int) -> None:
        records = export(
            day_number, "12:00", make_screening(start=at(day_number, "20:00"))
        )
        raw_table.append(
            chain.spark.createDataFrame(
                pa.Table.from_pylist(records, to_arrow_schema(SCREENINGS)), SCREENINGS
            )
        )

    raw_table = Table(
        chain.spark, chain.inputs.path("screenings"), SCREENINGS, "snapshot_date"
    )
    append_export(1)
    refresh_shares(chain.inputs.feed.newest_export(), chain.inputs, chain.target)
    corrupt_parquet_files(chain.folder, "screenings.parquet/snapshot_date=*")
    append_export(2)
    Path(raw_table.path, f"snapshot_date={day(3)}").mkdir()
    with paths_opened(chain.target) as opened_paths:
        refresh_shares(chain.inputs.feed.newest_export(), chain.inputs, chain.target)
    assert rows(chain.store["film_share_total"].read(), "op_date") == [
        (day(1),),
        (day(2),),
    ]
    (new_partition,) = chain.store["screening_detail"].folders(
        F.col("op_date") == day(2)
    )
    assert set(opened_paths) == {chain.store["refresh_log"].path, new_partition}


def test_skew_join_splits_hot_cinema_when_venues_are_not_broadcast(chain):
    chain.land(
        venues=[make_venue("P1", "Alpha")],
        title_aliases=[dict(variant="Mon", film="Moon")],
    )
    for batch in range(4):
        skewed_screenings = [
            make_screening(start=at(1, "20:00"), people=500 * batch + i)
            for i in range(500)
        ]
        chain.land(screenings=export(1, "12:00", *skewed_screenings))
    with settings(chain.spark, LARGE_SCALE_SETTINGS):
        detail_df = chain.run(discover_queries()["screening_detail"])
        assert [row.cinema for row in detail_df.collect()] == ["Alpha"] * 2000
        assert "SortMergeJoin(skew=true) [pos_cinema" in get_physical_plan(detail_df)


@pytest.mark.parametrize(
    ("bound", "strategy"),
    [("10KB", "BroadcastHashJoin"), ("10", "SortMergeJoin(skew=true)")],
)
def test_broadcast_if_small_falls_back_to_skew_join_above_threshold(
    spark, bound, strategy
):
    facts_df = spark.range(3000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(20))
    )
    summary_df = facts_df.groupBy("key").count()
    with settings(spark, LARGE_SCALE_SETTINGS | {BROADCAST_SETTING: bound}):
        joined_df = facts_df.join(broadcast_if_small(summary_df), "key")
        assert len(joined_df.collect()) == 3000
        assert strategy in get_physical_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    ["detail_range_report", "unscheduled_films", "undercut_shows", "search_prices"],
)
def test_results_are_independent_of_partitioning(messy, name):
    query = discover_queries()[name]
    with settings(
        messy.spark, LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "13"}
    ):
        assert_same_table(
            messy.run(query).toArrow(),
            run_duckdb_sql(load_statement(query), messy.folder),
        )


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_DIR_KEY) in path for path in files)


def test_cluster_does_not_fall_back_to_local_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    cluster_session = SimpleNamespace(
        conf={"spark.master": "yarn"}, sparkContext=context
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_shared_dir(cluster_session)


def assert_task_count_scales_with_input(build_df, chain, monkeypatch) -> None:
    """Assert that explicit repartition counts, which AQE does not coalesce, scale with input file size."""
    input_bytes = sum(
        file.stat().st_size for file in Path(chain.inputs.path("screenings")).iterdir()
    )
    for min_tasks in (70, 140):
        monkeypatch.setattr(
            tuning, "FILE_BYTES_PER_TASK", input_bytes / min_tasks, raising=False
        )
        partition_counts = re.findall(
            r"(\d+)\), REPARTITION_BY_NUM", get_physical_plan(build_df())
        )
        assert partition_counts and all(
            min_tasks <= int(count) <= 200 for count in partition_counts
        )


def test_hall_utilisation_task_count_scales_with_input(messy, monkeypatch):
    assert_task_count_scales_with_input(
        lambda: messy.run(discover_queries()["hall_utilisation"]), messy, monkeypatch
    )


def test_recommendations_prune_dominated_films_before_pairing_with_cinemas(chain):
    past_screenings = [
        make_screening("P0", f"F{i}", at(1, "20:00"), bo=100 * i) for i in range(1, 30)
    ]
    upcoming_screenings = [
        make_screening(f"P{i}", f"F{i}", at(3, "20:00")) for i in range(1, 30)
    ]
    chain.land(
        venues=[make_venue("P29", "Alpha")],
        screenings=export(1, "05:30", *past_screenings)
        + export(2, "12:00", *upcoming_screenings),
    )
    with patch.object(
        recommendations, "missing_pairs", wraps=recommendations.missing_pairs
    ) as missing_pairs_spy:
        recommendations_df = chain.run(discover_queries()["recommend_missing_films"])
    assert rows(recommendations_df, "film_rank", "film") == [
        (1, "F28"),
        (2, "F27"),
        (3, "F26"),
    ]
    assert missing_pairs_spy.call_args.args[1].count() == 4


def test_large_share_partition_is_split_without_recommended_settings(chain):
    table = chain.store["presale_share_cinema"]
    shares_df = create_report_df(
        table, "fetch_date cinema", *[(day(1), f"C{i}") for i in range(2000)]
    )
    levels_df = materialize(shares_df.repartition(4), "shares").withColumn(
        "level", F.lit("cinema")
    )
    with settings(chain.spark, LARGE_SCALE_SETTINGS | {ADAPTIVE_CACHE_KEY: "false"}):
        chain.store.replace_levels(
            "presale_share", levels_df, F.col("fetch_date") == day(1)
        )
        assert chain.spark.conf.get(ADAPTIVE_CACHE_KEY) == "false"
    assert len(list_stored_files(table)) > 1 and table.read().count() == 2000


def assert_no_fetch_date_skew(query_name: str, chain, monkeypatch) -> None:
    """Assert that a fetch date with large input files is spread across tasks, even if Spark estimates it as small."""
    monkeypatch.setattr(tuning, "FILE_BYTES_PER_TASK", 200)
    screenings = [
        make_screening(f"P{i}", start=at(3, "20:00"), people=i) for i in range(400)
    ]
    chain.land(
        screenings=export(1, "12:00", *screenings[:300])
        + export(1, "05:30", *screenings)
        + export(2, "12:00", *screenings),
        venues=[make_venue(f"P{i}", f"C{i}") for i in range(400)],
        presale_calendar=[
            dict(fetch_date=day(day_number), presale_date=day(3))
            for day_number in (1, 2)
        ],
    )
    query = discover_queries()[query_name]
    assert_same_table(
        chain.run(query, target=chain.target).toArrow(),
        run_duckdb_sql(load_statement(query), chain.folder),
    )
    files_df = (
        chain.store["presale_share_cinema"]
        .read()
        .select(F.input_file_name().alias("file"))
    )
    rows_per_file = [count for _, count in files_df.groupBy("file").count().collect()]
    assert sum(rows_per_file) == 800 and max(rows_per_file) <= 40


def test_presale_stream_avoids_fetch_date_skew(chain, monkeypatch):
    assert_no_fetch_date_skew("stream_presale_history", chain, monkeypatch)


def test_presale_day_close_avoids_fetch_date_skew(chain, monkeypatch):
    assert_no_fetch_date_skew("presale_day_close", chain, monkeypatch)


def test_cinema_shares_are_not_shuffled_after_computing_metrics(messy, chain):
    with plans_written("presale_share_cinema") as plans:
        store_cinema_presale(
            chain.store, messy.inputs.feed.final_exports(), messy.inputs
        )
    after_metrics, window_node, _ = plans[0].partition("Window")
    assert window_node and "Exchange" not in after_metrics


def test_presale_trend_task_count_scales_with_input(messy, monkeypatch):
    assert_task_count_scales_with_input(
        lambda: messy.run(discover_queries()["presale_trend"]), messy, monkeypatch
    )


def test_schedule_changes_task_count_scales_with_input(messy, monkeypatch):
    assert_task_count_scales_with_input(
        lambda: messy.run(discover_queries()["schedule_changes"]), messy, monkeypatch
    )


def test_report_stream_writes_ingested_rows_without_shuffle(chain):
    chain.land(screenings=export(1, "12:00", make_screening(start=at(1, "20:00"))))
    with plans_written("ledgers") as plans:
        reports_df = chain.run(discover_queries()["stream_report_refresh"])
    assert len(plans) == 1 and "Exchange hashpartitioning" not in plans[0]
    assert rows(reports_df, "report", "row_count") == [("detail", 1), ("status", 1)]


def test_unscheduled_films_are_written_per_shard(chain, monkeypatch):
    monkeypatch.setattr(coverage, "PAIRS_PER_SHARD", 100, raising=False)
    screenings = [make_screening(f"P{i}", f"F{i}", at(1, "20:00")) for i in range(20)]
    chain.land(
        screenings=export(1, "12:00", *screenings),
        venues=[make_venue(f"P{i}", f"C{i}") for i in range(20)],
    )
    with plans_written("unscheduled_films") as plans:
        chain.run(discover_queries()["status_refresh"], target=chain.target)
    table = chain.store["unscheduled_films"]
    assert "REBALANCE" not in plans[0] and 1 < len(list_stored_files(table)) <= 5
    assert table.read().count() == table.read().distinct().count() == 20 * 19


def test_history_rebuild_uses_single_shuffle_without_preaggregation(messy, chain):
    with plans_written("screening_history") as plans:
        rebuild_history(messy.inputs["screenings"], chain.target)
    _, before_shuffle = plans[0].split("Exchange hashpartitioning")
    assert "Aggregate" not in before_shuffle
