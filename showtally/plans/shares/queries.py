"""Film share and screening detail queries, and replays of the jobs that load and replicate them."""

from contextlib import AbstractContextManager, nullcontext, suppress
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.dates import ALL_DATES, DateRange, DateSet
from showtally.functions.predicates import all_not_null
from showtally.jobs import replica
from showtally.jobs.audit_trail import AUDIT_TABLE, refresh_with_audit
from showtally.jobs.cycle import run_cycle
from showtally.jobs.feed_files import backfill_shares
from showtally.jobs.shares import (
    DATE_SNAPSHOT_KEY,
    TABLES,
    close_share_day,
    load_shares,
    refresh_shares,
)
from showtally.jobs.upkeep import revert_commit
from showtally.operators import shares
from showtally.operators.exports import filter_by_op_date
from showtally.operators.screenings import (
    MEASURES,
    sum_money,
    sum_by_title,
    sum_measures,
    total,
)
from showtally.operators.venues import GEO_COLUMNS, LEVELS
from showtally.plans.replay import (
    get_last_two_days,
    open_replay,
    open_source_and_replica,
    open_store,
    store_cinema_presale,
    store_cinema_shares,
)
from showtally.session import run_concurrently
from showtally.sources.inputs import Inputs
from showtally.sources.store import get_report_columns
from showtally.sources.versions import WriteObserver
from showtally.views import (
    get_current_detail,
    get_current_screenings,
    aggregate_current_screenings,
)

_LEVEL_SUM_COLUMNS = ("level", *GEO_COLUMNS, "op_date", "film", *MEASURES)


def _compute_area_shares(spark: SparkSession, data_dir: str, level: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    return shares.compute_area_shares(
        aggregate_current_screenings(inputs), inputs.venues, level
    )


def film_share_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's chain-wide share per business date, and whether its revenue justifies its screenings."""
    inputs = Inputs(spark, data_dir)
    return shares.compute_chain_shares(
        sum_by_title(get_current_screenings(inputs), inputs.aliases, ["op_date"])
    )


def film_share_center(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's share per scheduling centre and business date."""
    return _compute_area_shares(spark, data_dir, "center")


def film_share_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's share per city cluster and business date."""
    return _compute_area_shares(spark, data_dir, "city")


def film_share_cinema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each film's share per cinema and business date."""
    return _compute_area_shares(spark, data_dir, "cinema")


def film_share_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute film shares at chain, centre, city and cinema level in a single pass over the feed."""
    inputs = Inputs(spark, data_dir)
    return shares.compute_all_level_shares(
        aggregate_current_screenings(inputs), inputs.venues
    )


def screening_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per screening included in the shares, with ticket price and occupancy."""
    return get_current_detail(Inputs(spark, data_dir)).select(
        get_report_columns("screening_detail")
    )


def reconcile_unmapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each level's totals with the chain total by reporting the feed cinemas not mapped to any area."""
    inputs = Inputs(spark, data_dir)
    cinema_totals = sum_measures(
        get_current_screenings(inputs).filter(all_not_null("film_raw")),
        ["op_date", "pos_cinema"],
    )
    return shares.compute_unmapped_measures(cinema_totals, inputs.venues)


def share_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the share tables after intraday refreshes from yesterday's final export, then the latest one."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    for day in get_last_two_days(feed):
        refresh_shares(feed.final_export(day), inputs, store.folder)
    return store.read_levels("film_share").select(*_LEVEL_SUM_COLUMNS, "fetch_date")


class _SimulatedInterrupt(Exception):
    """Raised to simulate a job being killed."""


def _interrupt_after(max_writes: int) -> WriteObserver:
    """Return a write observer that allows ``max_writes`` table writes to a draft and raises on any further write."""
    write_counter = count(1)

    def on_write(_report: str, df: DataFrame) -> AbstractContextManager[DataFrame]:
        if next(write_counter) > max_writes:
            raise _SimulatedInterrupt
        return nullcontext(df)

    return on_write


def publish_report_versions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return per-date totals of the five share tables from three snapshots, all read after the last refresh.

    ``early`` is opened after loading yesterday's final export. ``stopped`` is opened after loading today's first
    export and interrupting the refresh from the latest export after two table writes. ``final`` is opened after
    rerunning that refresh.
    """
    inputs, feed, store = open_replay(spark, data_dir, target)
    readers = {}
    latest_export = feed.day(feed.today).final
    if feed.yesterday:
        refresh_shares(feed.final_export(feed.yesterday), inputs, store.folder)
        readers["early"] = store.snapshot()
    refresh_shares(feed.first_export(feed.today), inputs, store.folder)
    with suppress(_SimulatedInterrupt), store.publishing(_interrupt_after(2)) as draft:
        load_shares(feed.export(latest_export), latest_export, inputs, draft)
    readers["stopped"] = store.snapshot()
    refresh_shares(feed.export(latest_export), inputs, store.folder)
    readers["final"] = store.snapshot()

    snapshot_dfs = [
        reader[table]
        .read()
        .selectExpr(
            f"'{name}' AS reader",
            f"'{report}' AS report",
            *DATE_SNAPSHOT_KEY,
            "people",
            "bo",
        )
        for name, reader in readers.items()
        for report, table in zip([*LEVELS, "detail"], TABLES, strict=True)
    ]
    grouped = reduce(DataFrame.union, snapshot_dfs).groupBy(
        "reader", "report", *DATE_SNAPSHOT_KEY
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        total("people").alias("people"),
        sum_money("bo").alias("bo"),
    )


def revert_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share tables after reverting today's second refresh, preserving the later day close of yesterday."""
    inputs, feed, store = open_replay(spark, data_dir, None)
    refresh_shares(feed.first_export(feed.today), inputs, store.folder)
    refresh_shares(feed.final_export(feed.today), inputs, store.folder)
    commit_to_revert = store.commits.numbers()[-1]
    if feed.yesterday:
        close_share_day(feed.yesterday, inputs, store.folder)
    revert_commit(store, commit_to_revert)
    return store.read_levels("film_share").select(*_LEVEL_SUM_COLUMNS, "fetched_at")


def refresh_audit(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the audit log of three runs: yesterday's final export, the latest, and today's first arriving late."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    exports_by_run = {
        2: feed.final_export(feed.today),
        3: feed.first_export(feed.today),
    }
    if feed.yesterday:
        exports_by_run[1] = feed.final_export(feed.yesterday)
    for run_id in sorted(exports_by_run):
        refresh_with_audit(exports_by_run[run_id], inputs, store.folder, run_id)
    return store[AUDIT_TABLE].read()


def share_day_close(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the share tables after a provisional load of yesterday's first export and that day's day-close job."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    refresh_shares(
        feed.first_export(feed.yesterday),
        inputs,
        store.folder,
        fetch_date=feed.yesterday,
    )
    close_share_day(feed.yesterday, inputs, store.folder)
    return store.read_levels("film_share").select(*_LEVEL_SUM_COLUMNS, "fetch_date")


def share_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the share tables after backfilling every date covered by the raw daily files."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    backfill_shares(inputs.path("feed_lines"), ALL_DATES, inputs, store.folder)
    return store.read_levels("film_share").select(*_LEVEL_SUM_COLUMNS)


def detail_backfill(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the screening detail written by the share backfill, which reconciles with the share tables."""
    inputs = Inputs(spark, data_dir)
    store = open_store(spark, target)
    backfill_shares(inputs.path("feed_lines"), ALL_DATES, inputs, store.folder)
    return (
        store["screening_detail"].read().select(get_report_columns("screening_detail"))
    )


def replica_refresh(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed a replica from yesterday's first export, copy today's slices into it and return its contents."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    source_store, replica_store = open_source_and_replica(store)
    stale_export = feed.first_export(feed.yesterday)
    stale_dates = DateRange.horizon(feed.yesterday, shares.HORIZON_DAYS)
    run_concurrently(
        spark,
        [
            partial(
                store_cinema_shares,
                source_store,
                get_current_screenings(inputs),
                inputs,
            ),
            partial(store_cinema_presale, source_store, feed.final_exports(), inputs),
            partial(
                store_cinema_shares,
                replica_store,
                filter_by_op_date(stale_export, stale_dates),
                inputs,
            ),
            partial(store_cinema_presale, replica_store, stale_export, inputs),
        ],
    )
    replica.refresh_replica(
        spark, source_store.folder, replica_store.folder, feed.today
    )

    def read_replica(label: str, table_name: str, date_column: str) -> DataFrame:
        leading_columns = [
            F.lit(label).alias("report"),
            "fetch_date",
            F.col(date_column).alias("show_date"),
        ]
        return (
            replica_store[table_name]
            .read()
            .select(*leading_columns, *GEO_COLUMNS, "film", *MEASURES)
        )

    return read_replica("share", replica.SHARES_TABLE, "op_date").union(
        read_replica("presale", replica.PRESALE_TABLE, "presale_date")
    )


def replica_day_close(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed a replica with provisional daily shares, copy in yesterday's closed shares and return its contents."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    source_store, replica_store = open_source_and_replica(store)
    provisional = filter_by_op_date(feed.first_exports()).filter(
        F.col("op_date") == F.col("snapshot_date")
    )
    run_concurrently(
        spark,
        [
            partial(
                store_cinema_shares,
                source_store,
                get_current_screenings(inputs),
                inputs,
            ),
            partial(store_cinema_shares, replica_store, provisional, inputs),
        ],
    )
    replica.close_replica_day(
        spark,
        source_store.folder,
        replica_store.folder,
        feed.day(feed.yesterday).snapshot_date,
    )
    return (
        replica_store[replica.SHARES_TABLE]
        .read()
        .select("op_date", *GEO_COLUMNS, "film", *MEASURES, "fetch_date")
    )


def replica_sync(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return a replica synced after each of two refreshes, with ``copied`` flagging the dates in the last sync."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    source_store, replica_store = open_source_and_replica(store)
    for day in get_last_two_days(feed):
        refresh_shares(feed.final_export(day), inputs, source_store.folder)
        synced_dates = replica.sync_replica(
            spark, source_store.folder, replica_store.folder, [replica.SHARES_TABLE]
        )
    is_copied = (
        synced_dates.get(replica.SHARES_TABLE, DateSet())
        .contains("op_date")
        .alias("copied")
    )
    return (
        replica_store[replica.SHARES_TABLE]
        .read()
        .select("op_date", *GEO_COLUMNS, "film", *MEASURES, "fetched_at", is_copied)
    )


def daily_cycle(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run the daily cycle through the box-office stage, resume it, and return the size of every report."""
    store_dir = open_store(spark, target).folder
    run_cycle(spark, data_dir, store_dir, stop_after="box_office")
    return run_cycle(spark, data_dir, store_dir)
