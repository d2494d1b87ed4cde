"""Prevent a late-arriving export from overwriting data loaded from a newer one.

A job writes a marker for each export before changing any data, so even an interrupted load blocks older
exports. Reloading the same export is always allowed.
"""

import logging
from datetime import date, datetime

from showtally.operators.exports import Export
from showtally.sources.folders import leave_marker, list_names
from showtally.sources.store import ReportStore

logger = logging.getLogger(__name__)

_FILENAME_TIME_FORMAT = "%Y%m%dT%H%M%S.%f"


def record_loaded_export(store: ReportStore, job: str, export: Export) -> None:
    """Write a marker recording that the job is loading this export."""
    leave_marker(
        store.spark,
        f"{_export_markers_path(store, job)}/{export.snapshot_date}/{export.fetched_at:{_FILENAME_TIME_FORMAT}}",
    )


def check_and_record_export(
    store: ReportStore,
    job: str,
    export: Export,
    force: bool = False,
    per_day: bool = False,
) -> bool:
    """Return whether the job may load the export, and record it if so. A superseded export requires ``force``.

    With ``per_day``, only newer exports with the same snapshot date supersede it.
    """
    markers_path = _export_markers_path(store, job)
    days = (
        [str(export.snapshot_date)]
        if per_day
        else list_names(store.spark, markers_path)[-1:]
    )
    recorded_exports = [
        Export(date.fromisoformat(day), datetime.strptime(name, _FILENAME_TIME_FORMAT))
        for day in days
        for name in list_names(store.spark, f"{markers_path}/{day}")
    ]
    if not force and max(recorded_exports, default=export) > export:
        logger.warning(
            "Skipping the export of %s: the %s job has loaded a newer one.",
            export.fetched_at,
            job,
        )
        return False
    record_loaded_export(store, job, export)
    return True


def _export_markers_path(store: ReportStore, job: str) -> str:
    return f"{store.folder}/loaded_exports/{job}"
