"""Table maintenance for published reports: list changes, revert commits and compact appended data."""

from collections.abc import Iterator
from datetime import date
from functools import partial
from itertools import pairwise
from typing import NamedTuple

from showtally.dates import DateSet
from showtally.errors import InputError
from showtally.jobs.audit_trail import AUDIT_TABLE
from showtally.schemas import DATE
from showtally.session import run_concurrently
from showtally.sources.folders import is_folder
from showtally.sources.store import REPORTS, ReportStore
from showtally.sources.versions import Manifest, VersionedTable


class Change(NamedTuple):
    """The partitions a commit wrote or deleted in a report. ``None`` is the null partition or an unpartitioned report."""

    commit: int
    report: str
    partitions: set[str | None]


def list_changes(
    store: ReportStore, after_commit: int, last_commit: int
) -> Iterator[Change]:
    """Yield the changes in commits ``(after_commit, last_commit]``, oldest first, without reading any report data."""
    for commit, (old_manifest, new_manifest) in enumerate(
        pairwise(_iter_commit_states(store, after_commit, last_commit)),
        after_commit + 1,
    ):
        for report, folders in sorted(new_manifest.items()):
            if changed_folders := set(folders).symmetric_difference(
                old_manifest.get(report, [])
            ):
                yield Change(
                    commit,
                    report,
                    set(map(store[report].partition_of, changed_folders)),
                )


def get_changed_dates(
    store: ReportStore, report: str, after_commit: int, last_commit: int
) -> DateSet:
    """Return the report's dates changed by commits ``(after_commit, last_commit]``, even if later reverted."""
    table = store[report]
    if not (
        isinstance(table, VersionedTable)
        and table.partition
        and table.schema[table.partition].dataType == DATE
    ):
        raise InputError(f"{report} is not published by date.")
    report_changes = (
        change
        for change in list_changes(store, after_commit, last_commit)
        if change.report == report
    )
    return DateSet(
        value and date.fromisoformat(value)
        for change in report_changes
        for value in change.partitions
    )


def revert_commit(store: ReportStore, commit: int) -> None:
    """Revert a commit, such as the load of a truncated export, by republishing the folders it replaced.

    This is a metadata-only operation. Later changes to other dates are preserved; a later change to the same dates
    raises ``ConflictError``. Audit entries are kept, and the reverted export still blocks older ones from loading.
    """
    old_manifest, new_manifest = _iter_commit_states(store, commit - 1, commit)
    restored_folders, write_scopes = {}, {}
    for _, report, partitions in list_changes(store, commit - 1, commit):
        if report == AUDIT_TABLE:
            continue
        table, restored_folders[report] = store[report], old_manifest.get(report, [])
        write_scopes[report] = [partial(table.holding, partitions)]
        if REPORTS[report].bucketed and not restored_folders[report]:
            raise InputError(f"{report} has no version before commit {commit}.")
        for folder in table.holding(partitions, restored_folders[report]):
            if not is_folder(store.spark, f"{table.path}/{folder}"):
                raise InputError(
                    f"Commit {commit} cannot be taken back, since {report}/{folder} is no longer kept."
                )
    store.commits.change(new_manifest, restored_folders, write_scopes)


def compact_reports(store: ReportStore) -> None:
    """Compact the folders created by appends in a single commit, to keep manifests and file listings small."""
    reports = list(store.commits.holdings())
    with store.publishing() as txn:
        run_concurrently(store.spark, [txn[report].compact for report in reports])


def _iter_commit_states(
    store: ReportStore, first_commit: int, last_commit: int
) -> Iterator[Manifest]:
    """Iterate over the manifests of an inclusive range of commits. Commit 0 represents the empty store."""
    commit_numbers = range(first_commit, last_commit + 1)
    if missing_commits := set(commit_numbers) - {0, *store.commits.numbers()}:
        raise InputError(
            f"{store.folder} has no commit {max(missing_commits)}, or no longer keeps it."
        )
    return map(store.commits.holdings, commit_numbers)
