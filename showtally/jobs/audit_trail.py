"""Intraday refresh of shares and presales, with an audit log of what each run wrote to each table.

Metrics are observed during the write, so auditing needs no extra scan. Audit entries are committed
atomically with the tables they describe.
"""

from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from showtally.dates import DateRange
from showtally.errors import InputError
from showtally.jobs import presale, shares
from showtally.jobs.ordering import check_and_record_export
from showtally.jobs.refresh_log import record_summary
from showtally.operators.exports import EXPORT_KEY, Export, summarize_export
from showtally.operators.screenings import sum_money, total
from showtally.session import run_concurrently
from showtally.sources.inputs import Inputs
from showtally.sources.store import REPORTS, ReportStore

AUDIT_TABLE = "refresh_audit"
WRITTEN, SKIPPED = "written", "skipped"

_SKIPPED_METRICS = {
    "outcome": SKIPPED,
    "rows_written": 0,
    "people_written": 0,
    "bo_written": 0,
}


class WriteMetrics:
    """Collects the row count, admissions and revenue written to each table in a transaction."""

    def __init__(self):
        self.figures: dict[str, dict] = {}

    @contextmanager
    def watch(self, report: str, df: DataFrame) -> Iterator[DataFrame]:
        """Observe a write. Metrics are collected in its final stage, where retried tasks are counted only once."""
        observation = Observation()
        sum_exprs = total("people").alias("people_written"), sum_money("bo").alias(
            "bo_written"
        )
        yield df.observe(observation, F.count("*").alias("rows_written"), *sum_exprs)
        self.figures[report] = {"outcome": WRITTEN, **observation.get}


def refresh_with_audit(
    export: DataFrame,
    inputs: Inputs,
    target: str,
    run: int | None = None,
    force: bool = False,
) -> int:
    """Atomically refresh the five share tables and four presale tables, audit each, and return the run number.

    ``run`` defaults to the next run number. A run already in the audit log is complete and is not repeated. An export
    older than one already loaded is skipped, and audited as skipped, unless ``force`` is set.
    """
    summary = summarize_export(export, F.max("landed_at").alias("landed_at"))
    export_id = Export(summary.snapshot_date, summary.fetched_at)
    store = ReportStore(inputs.spark, target)
    inputs.check("venues", "title_aliases", "presale_calendar")
    with store.publishing() as txn:
        audit_table = txn[AUDIT_TABLE]
        audit_table.create()
        if run is None:
            run, entries = (
                audit_table.read().agg(F.max("run")).first()[0] or 0
            ) + 1, []
        else:
            entries = [
                entry.asDict()
                for entry in audit_table.read().where(F.col("run") == run).collect()
            ]
        if not entries:
            entries = _run_audited_load(run, export, export_id, inputs, txn, force)
            arrow_table = pa.Table.from_pylist(
                entries, to_arrow_schema(REPORTS[AUDIT_TABLE].schema)
            )
            audit_table.append(
                inputs.spark.createDataFrame(arrow_table, audit_table.schema)
            )
        elif Export(*map(entries[0].get, EXPORT_KEY)) != export_id:
            raise InputError(
                f"Run {run} has loaded another export; give this one a number of its own."
            )
    if any(entry["outcome"] == WRITTEN for entry in entries):
        record_summary(inputs.spark, summary, target)
    return run


def _run_audited_load(
    run: int,
    export: DataFrame,
    export_id: Export,
    inputs: Inputs,
    store: ReportStore,
    force: bool,
) -> list[dict]:
    """Run the loads for which the export passes the staleness check, and return one audit entry per table."""
    metrics = WriteMetrics()
    if check_and_record_export(store, shares.JOB, export_id, force):
        with store.publishing(metrics.watch) as txn:
            load_tasks = [lambda: shares.load_shares(export, export_id, inputs, txn)]
            if check_and_record_export(
                store, presale.JOB, export_id, force, per_day=True
            ):
                snapshot_range = DateRange.single(export_id.snapshot_date)
                load_tasks.append(
                    lambda: presale.load_presale(export, snapshot_range, inputs, txn)
                )
            run_concurrently(inputs.spark, load_tasks)
    return [
        {
            "run": run,
            "report": report,
            **export_id._asdict(),
            **metrics.figures.get(report, _SKIPPED_METRICS),
        }
        for report in (*shares.TABLES, *presale.TABLES)
    ]
