"""Orchestrate the intraday refresh and daily close jobs."""

from datetime import date
from functools import partial

from showtally.jobs.audit_trail import refresh_with_audit
from showtally.jobs.audits import refresh_feature_audit
from showtally.jobs.coverage import refresh_status
from showtally.jobs.presale import close_presale_day
from showtally.jobs.shares import close_share_day
from showtally.jobs.title_index import close_title_day, refresh_title_index
from showtally.jobs.watchlist import close_watchlist_day, refresh_watchlist
from showtally.session import run_concurrently
from showtally.sources.inputs import Inputs

_REQUIRED_INPUTS = (
    "screenings",
    "venues",
    "title_aliases",
    "presale_calendar",
    "watchlist",
)


def refresh_reports(inputs: Inputs, target: str, force: bool = False) -> None:
    """Run every intraday job on the latest export. With ``force``, load it even if a newer one was already loaded."""
    export = inputs.check(*_REQUIRED_INPUTS).feed.newest_export()
    jobs = (
        refresh_with_audit,
        refresh_status,
        refresh_watchlist,
        refresh_feature_audit,
        refresh_title_index,
    )
    run_concurrently(
        inputs.spark,
        [partial(job, export, inputs, target, force=force) for job in jobs],
    )


def close_day(day: date, inputs: Inputs, target: str) -> None:
    """Run every morning job that restates a day from its final export."""
    close_date = inputs.check(*_REQUIRED_INPUTS).feed.day(day).snapshot_date
    jobs = (close_share_day, close_presale_day, close_watchlist_day, close_title_day)
    run_concurrently(
        inputs.spark, [partial(job, close_date, inputs, target) for job in jobs]
    )
