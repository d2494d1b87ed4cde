"""Tests for the intraday audit trail, with hand-computed expected values."""

import pytest

from showtally.errors import InputError
from showtally.jobs.audit_trail import AUDIT_TABLE, WriteMetrics, refresh_with_audit
from tests.support import (
    Stopped,
    at,
    day,
    export,
    jobs_run,
    money,
    create_report_df,
    rows,
    make_screening,
    stop_at,
    make_venue,
)


def test_written_interrupted_and_skipped_runs_log_one_entry_per_table(chain):
    evening = at(2, "20:00")
    screenings = [make_screening(start=evening)] * 2 + [
        make_screening("unknown", start=evening, bo="0.01")
    ]
    screenings += [
        make_screening(film=None, start=evening, people=None, status="planned")
    ]
    cancelled = make_screening(start=at(1, "20:00"), status="cancelled")
    inputs = chain.land(
        screenings=export(1, "12:00", cancelled) + export(2, "12:00", *screenings),
        venues=[make_venue("P1", "Alpha", city=None)],
        presale_calendar=[dict(fetch_date=day(2), presale_date=day(2))],
    ).inputs
    cancelled_df, full_df = (
        inputs.feed.final_export(day(day_number)) for day_number in (1, 2)
    )

    def get_audit_entries(run: int) -> dict[str, tuple]:
        audit_rows = rows(
            chain.store[AUDIT_TABLE]
            .read()
            .filter(f"run = {run}")
            .drop("run", "snapshot_date", "fetched_at")
        )
        assert len(audit_rows) == 9
        return {report: tuple(metrics) for report, *metrics in audit_rows}

    assert refresh_with_audit(cancelled_df, inputs, chain.target) == 1
    with stop_at("append", AUDIT_TABLE), pytest.raises(Stopped):
        refresh_with_audit(full_df, inputs, chain.target)
    assert (
        chain.store["screening_detail"].read().isEmpty()
        and chain.store[AUDIT_TABLE].read().count() == 9
    )
    assert [
        refresh_with_audit(full_df, inputs, chain.target, run) for run in (None, 2)
    ] == [2, 2]
    assert refresh_with_audit(cancelled_df, inputs, chain.target) == 3
    with pytest.raises(InputError, match="another export"):
        refresh_with_audit(full_df, inputs, chain.target, run=1)

    assert set(get_audit_entries(1).values()) == {("written", 0, 0, 0)} and set(
        get_audit_entries(3).values()
    ) == {("skipped", 0, 0, 0)}
    totals_by_level = {
        "total": (1, 30, money("600.01")),
        "center": (1, 20, 600),
        "city": (0, 0, 0),
        "cinema": (1, 20, 600),
    }
    assert get_audit_entries(2) == {
        "screening_detail": ("written", 4, 30, money("900.01"))
    } | {
        f"{family}_share_{level}": ("written", *totals)
        for family in ("film", "presale")
        for level, totals in totals_by_level.items()
    }
    assert (
        chain.store.commits.numbers() == [1, 2, 3]
        and chain.store["refresh_log"].read().count() == 2
    )


def test_write_metrics_trigger_no_extra_spark_jobs(chain):
    metrics, job_counts = WriteMetrics(), []
    report_df = create_report_df(
        chain.store["film_share_total"], "op_date people bo", (day(1), 2, money(3))
    )
    for observer in (None, metrics.watch):
        with jobs_run(chain.spark) as job_ids, chain.store.publishing(observer) as txn:
            txn["film_share_total"].overwrite(report_df)
        job_counts.append(len(job_ids))
    assert (
        job_counts[0] == job_counts[1]
        and metrics.figures["film_share_total"]["bo_written"] == 3
    )
