"""Build all reports from the raw tables in a single resumable run."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.jobs.audits import refresh_feature_audit
from showtally.jobs.coverage import get_gap_dates, publish_gaps, refresh_status
from showtally.jobs.presale import rebuild_presale
from showtally.jobs.prices import refresh_prices
from showtally.jobs.shares import rebuild_detail, rebuild_shares
from showtally.jobs.title_index import rebuild_title_index
from showtally.jobs.watchlist import rebuild_watchlist
from showtally.operators.shares import HORIZON_DAYS
from showtally.session import run_concurrently
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore, get_level_table_names

logger = logging.getLogger(__name__)

CYCLE_INPUTS = (
    "screenings",
    "venues",
    "title_aliases",
    "presale_calendar",
    "watchlist",
    "suspended_venues",
    "price_pages",
    "competitors",
    "venue_groups",
)


class Job(NamedTuple):
    """A step of the cycle and the reports recorded for it in the run log."""

    name: str
    reports: Sequence[str]
    run: Callable[[Inputs, str], object]


def _run_detail_job(inputs: Inputs, target: str) -> None:
    rebuild_detail(inputs, target)
    rebuild_title_index(inputs.feed, inputs, target, HORIZON_DAYS)


def _run_status_job(inputs: Inputs, target: str) -> None:
    refresh_status(inputs.feed.newest_export(), inputs, target)


def _run_audit_job(inputs: Inputs, target: str) -> None:
    refresh_feature_audit(inputs.feed.newest_export(), inputs, target)


def _run_prices_job(inputs: Inputs, target: str) -> None:
    refresh_prices(inputs["price_pages"], inputs, target)


def _run_gaps_job(inputs: Inputs, target: str) -> None:
    counts_df = ReportStore(inputs.spark, target)["status_refresh"].read()
    publish_gaps(counts_df, get_gap_dates(inputs.feed.today), inputs, target)


# Stages run sequentially, and jobs within a stage run concurrently. The most time-sensitive reports run
# first. The alert runs last because it depends on the stored status counts.
STAGES = {
    "box_office": [
        Job("shares", get_level_table_names("film_share"), rebuild_shares),
        Job("detail", ["screening_detail"], _run_detail_job),
    ],
    "operations": [
        Job("presale", get_level_table_names("presale_share"), rebuild_presale),
        Job("status", ["status_refresh", "unscheduled_films"], _run_status_job),
        Job("watchlist", ["watchlist_off_hours"], rebuild_watchlist),
        Job("audit", ["feature_audit"], _run_audit_job),
        Job("prices", ["price_comparison"], _run_prices_job),
    ],
    "alerts": [Job("gaps", ["top_film_gaps"], _run_gaps_job)],
}


def run_cycle(
    spark: SparkSession,
    source: str,
    target: str,
    run_id: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the jobs not yet completed in this run, and return the ``row_count`` of each stored report.

    A job is recorded in the run log only after all its reports are written, so a restart reruns any interrupted
    job. ``run_id`` defaults to an id derived from the latest export; pass a different one to rebuild from the
    same export. ``stop_after`` names the last of the ``STAGES`` to run.
    """
    if stop_after is not None and stop_after not in STAGES:
        raise ValueError(
            f"There is no stage {stop_after!r}; choose from {list(STAGES)}."
        )
    inputs = Inputs(spark, source).check(*CYCLE_INPUTS)
    today = inputs.feed.day(inputs.feed.today)
    run_log = _RunLog(
        ReportStore(spark, target),
        run_id or f"{today.snapshot_date} as of {today.final_at}",
    )
    finished_jobs = run_log.finished_jobs()

    def run_job(job: Job) -> None:
        job.run(inputs, target)
        run_log.record(job)
        logger.info("Finished %s.", job.name)

    for stage, jobs in STAGES.items():
        run_concurrently(
            spark,
            [partial(run_job, job) for job in jobs if job.name not in finished_jobs],
        )
        if stage == stop_after:
            break
    return run_log.entries().select("report", "row_count")


class _RunLog:
    """Tracks the completed jobs of a single run."""

    def __init__(self, store: ReportStore, run_id: str):
        self._store = store
        self._run_id = run_id
        self._appending = Lock()
        store["run_log"].create()

    def entries(self) -> DataFrame:
        return self._store["run_log"].read().filter(F.col("run_id") == self._run_id)

    def finished_jobs(self) -> set[str]:
        return {entry.job for entry in self.entries().select("job").collect()}

    def record(self, job: Job) -> None:
        count_dfs = [
            self._store[report]
            .read()
            .agg(F.lit(report).alias("report"), F.count("*").alias("row_count"))
            for report in job.reports
        ]
        entries_df = reduce(DataFrame.union, count_dfs).withColumns(
            {"run_id": F.lit(self._run_id), "job": F.lit(job.name)}
        )
        # Coalesce the job's few entries into a single file so they become visible atomically.
        with self._appending:
            self._store["run_log"].append(entries_df.coalesce(1))
