"""Restate the stored film shares after corrections to the venue or title alias lookup tables."""

import hashlib
import re
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showtally.jobs.ordering import record_loaded_export
from showtally.jobs.shares import JOB, build_current_shares
from showtally.operators.differences import compute_checksums, diff_measures
from showtally.operators.exports import with_fetch_date
from showtally.operators.screenings import MEASURES
from showtally.operators.title_index import build_index_entries
from showtally.operators.venues import GEO_COLUMNS
from showtally.scratch import cached
from showtally.session import run_concurrently
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore
from showtally.views import get_current_detail, get_current_screenings

_LOOKUP_TABLES = ("venues", "title_aliases")
_SHARE_KEY = ("level", *GEO_COLUMNS, "op_date", "film")


def restate_history(inputs: Inputs, target: str, name: str | None = None) -> DataFrame:
    """Rebuild the four share tables using the current lookup tables, and return the stored diff.

    The screening detail and title index are also rebuilt if they exist. Everything is committed atomically with the
    diff, so an interrupted run leaves the old figures as the baseline for the next one. The diff is stored under
    ``name``, which defaults to a content hash of the lookup tables; a run with no changes leaves it untouched. Dates
    before the feed's first export cannot be restated and are preserved.
    """
    feed = inputs.check("screenings", *_LOOKUP_TABLES).feed
    store = ReportStore(inputs.spark, target)
    name = name or _compute_lookup_version(inputs)
    if not re.fullmatch(r"[\w.-]+", name):
        raise ValueError(
            f"The name of a restatement may hold only letters, digits, dots and dashes, not {name!r}."
        )
    date_scope = feed.covered.contains("op_date")
    restatement_scope = F.col("restatement") == name
    dependent_reports = {
        "screening_detail": with_fetch_date(get_current_detail(inputs)),
        "title_index": build_index_entries(
            get_current_screenings(inputs), inputs.aliases
        ),
    }
    with store.publishing() as txn:
        previous_shares = txn.read_levels("film_share").filter(date_scope)
        record_loaded_export(store, JOB, feed.day(feed.today).final)
        reports_to_rebuild = {
            report: rows for report, rows in dependent_reports.items() if report in txn
        }
        write_shares = partial(
            txn.replace_levels,
            "film_share",
            build_current_shares(inputs),
            date_scope,
            arranged=True,
        )
        run_concurrently(
            inputs.spark,
            [write_shares, partial(txn.replace_slices, reports_to_rebuild, date_scope)],
        )
        txn["share_changes"].create()
        with cached(
            diff_measures(
                previous_shares,
                txn.read_levels("film_share").filter(date_scope),
                _SHARE_KEY,
                MEASURES,
            )
        ) as changes:
            if not changes.isEmpty():
                txn["share_changes"].replace_slice(
                    changes.withColumn("restatement", F.lit(name)), restatement_scope
                )
    return store["share_changes"].read_slice(restatement_scope).drop("restatement")


def _compute_lookup_version(inputs: Inputs) -> str:
    checksums = [
        compute_checksums(inputs[name].withColumn("list", F.lit(name)), "list")
        for name in _LOOKUP_TABLES
    ]
    sorted_checksums = sorted(map(tuple, DataFrame.union(*checksums).collect()))
    return f"lists-{hashlib.sha256(repr(sorted_checksums).encode()).hexdigest()[:16]}"
