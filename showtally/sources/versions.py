"""Versioned tables with snapshot isolation and atomic multi-table commits.

Data files are immutable. Each write goes to a new version folder under its table, and a numbered *commit* then
records a manifest of the partition folders that make up each table. Readers can keep using the folders of the commit
they loaded, and uncommitted writes are invisible. Writers conflict only if they modify the same date partitions.
"""

import json
import logging
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock
from typing import Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession

from showtally.errors import ConflictError, MissingTableError
from showtally.sources.folders import (
    try_create_folder_atomically,
    list_names,
    list_partitions,
    parse_partition_value,
    read_text,
)
from showtally.sources.tables import Table

logger = logging.getLogger(__name__)

# Maps each table name to its data folders, relative to the table's root.
Manifest = dict[str, list[str]]

# Filters a table's folders to the partitions in which a concurrent change would conflict with a write.
ConflictScope = Callable[[list[str]], list[str]]

# Maps each table name to the conflict scopes of its writes. Unlisted tables default to whole-table scope.
ConflictScopes = Mapping[str, Sequence[ConflictScope]]

# Takes the table name and rows, and returns a context manager that wraps the write and yields the rows to write.
WriteObserver = Callable[[str, DataFrame], AbstractContextManager[DataFrame]]

_COMMIT_FILE = "folders.json"


def unwatched(_name: str, rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Pass the rows through unchanged, as a no-op ``WriteObserver``."""
    return nullcontext(rows)


def _whole_table_scope(folders: list[str]) -> list[str]:
    return folders


def _rebase_changes(
    current: Manifest, base: Manifest, changes: Manifest, claims: ConflictScopes
) -> Manifest:
    """Merge ``changes`` with concurrent changes since ``base``. Raise ``ConflictError`` if those overlap ``claims``."""
    rebased = {}
    for name, folders in changes.items():
        concurrent_changes = sorted(
            set(base.get(name, [])) ^ set(current.get(name, []))
        )
        if any(
            conflict_scope(concurrent_changes)
            for conflict_scope in claims.get(name, [_whole_table_scope])
        ):
            raise ConflictError(
                f"Another writer has changed the same part of {name}. Nothing was published."
            )
        rebased[name] = sorted(set(folders).symmetric_difference(concurrent_changes))
    return rebased


class VersionCatalog(Protocol):
    """The interface through which versioned tables read the manifest and record changes."""

    watch: WriteObserver

    def holdings(self) -> Manifest: ...

    def change(
        self, base: Manifest, changes: Manifest, claims: ConflictScopes
    ) -> None: ...


@dataclass(frozen=True)
class CommitLog:
    """A folder of numbered commits. Reads use the latest commit, and every change creates a new one."""

    spark: SparkSession
    folder: str
    watch: WriteObserver = unwatched

    def numbers(self) -> list[int]:
        """Return all commit numbers, oldest first."""
        return [
            int(name) for name in list_names(self.spark, self.folder) if name.isdigit()
        ]

    def holdings(self, commit_number: int | None = None) -> Manifest:
        """Return the manifest of a commit, by default the latest. It is empty before the first commit."""
        commit_number = (
            max(self.numbers(), default=0) if commit_number is None else commit_number
        )
        return (
            json.loads(
                read_text(self.spark, f"{self._path(commit_number)}/{_COMMIT_FILE}")
            )
            if commit_number
            else {}
        )

    def change(
        self, base: Manifest, changes: Manifest, claims: ConflictScopes | None = None
    ) -> None:
        """Commit new folder lists for some tables, given the ``base`` manifest that the writer started from.

        Uses optimistic concurrency: writers of different tables or dates may race for a commit number, and the loser
        retries with the next. A concurrent change within ``claims`` raises ``ConflictError``, so that the other
        writer's data is neither overwritten nor mixed with this write.
        """
        while changes:
            latest_number = max(self.numbers(), default=0)
            current = self.holdings(latest_number)
            new_manifest = current | _rebase_changes(
                current, base, changes, claims or {}
            )
            if try_create_folder_atomically(
                self.spark,
                self._path(latest_number + 1),
                _COMMIT_FILE,
                json.dumps(new_manifest),
            ):
                logger.info(
                    "Published %s as commit %d.",
                    ", ".join(sorted(changes)),
                    latest_number + 1,
                )
                return

    def _path(self, commit_number: int) -> str:
        return f"{self.folder}/{commit_number:010d}"


@dataclass(frozen=True)
class Snapshot:
    """A read-only view of the tables as of one commit."""

    fixed: Manifest

    def holdings(self) -> Manifest:
        """Return the snapshot's manifest."""
        return self.fixed

    def change(self, *_) -> None:
        """Raise ``TypeError``, because snapshots are read-only."""
        raise TypeError("A snapshot cannot be written to.")

    watch = change


class Transaction:
    """Staged changes that are visible only to their writer until they are committed together."""

    def __init__(self, parent: VersionCatalog, observer: WriteObserver):
        self.watch = observer
        self._parent = parent
        self._before = parent.holdings()
        self._changed: Manifest = {}
        self._claims: dict[str, list[ConflictScope]] = {}
        self._changing = Lock()

    def holdings(self) -> Manifest:
        """Return the manifest from the start of the transaction, with the staged changes applied."""
        with self._changing:
            return self._before | self._changed

    def change(self, base: Manifest, changes: Manifest, claims: ConflictScopes) -> None:
        """Stage new folder lists for some tables. Concurrent writes are rebased in the same way as commits."""
        with self._changing:
            self._changed |= _rebase_changes(
                self._before | self._changed, base, changes, claims
            )
            for name in changes:
                self._claims.setdefault(name, []).extend(
                    claims.get(name, [_whole_table_scope])
                )

    def publish(self) -> None:
        """Commit all staged changes to the parent catalog atomically."""
        self._parent.change(self._before, self._changed, self._claims)


@dataclass(frozen=True, kw_only=True)
class VersionedTable(Table):
    """A table whose data folders are listed under its ``name`` in the ``versions`` catalog.

    A write touches only the affected partitions, in one pass. A partition left empty is dropped from the manifest.
    """

    name: str
    versions: VersionCatalog

    def exists(self) -> bool:
        """Return whether the table has been published, even if it is empty."""
        return self.name in self.versions.holdings()

    def read(self) -> DataFrame:
        """Read the current version of the table. Later commits do not affect the result."""
        return self._read_folders(self._held())

    def folders(self, scope: Column) -> list[str]:
        """Return the published partition folders in ``scope`` from the manifest, without listing the table's files."""
        return self._among(self._held(), scope)

    def create(self) -> None:
        """Publish an empty table if it does not exist."""
        base = self.versions.holdings()
        if self.name not in base:
            self.versions.change(base, {self.name: []}, claims={self.name: []})

    def append(self, rows: DataFrame) -> None:
        """Append rows. The conflict scope is the whole table, as they may depend on any stored row (e.g. run numbers)."""
        self._change(rows, _whole_table_scope, replaces=False)

    def append_missing(
        self, rows: DataFrame, key: Sequence[str], among: Column | None = None
    ) -> None:
        """Append the rows whose key is not already in the table. ``among`` limits the scan and the conflict scope."""
        conflict_scope = (
            _whole_table_scope if among is None else partial(self._among, scope=among)
        )
        with self._drafted() as table:
            table._change(
                table._missing(rows, key, among), conflict_scope, replaces=False
            )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table."""
        self._change(rows, _whole_table_scope)

    def replace_slice(self, rows: DataFrame, scope: Column) -> None:
        """Overwrite the partitions in ``scope`` with the matching rows, leaving other partitions unchanged."""
        self._change(rows.filter(scope), lambda folders: self._among(folders, scope))

    def compact(self) -> None:
        """Rewrite each partition that spans several folders into a single folder, without changing its rows."""
        with self._drafted() as table:
            current_folders = table._held()
            fragmented_partitions = {
                value
                for value, folder_count in Counter(
                    map(self.partition_of, current_folders)
                ).items()
                if folder_count > 1
            }
            if fragmented_partitions:
                table._change(
                    table._read_folders(
                        self.holding(fragmented_partitions, current_folders)
                    ),
                    partial(self.holding, fragmented_partitions),
                )

    def partition_of(self, folder: str) -> str | None:
        """Return a folder's partition value as a string, or ``None`` for an unpartitioned table."""
        return parse_partition_value(folder) if self.partition else None

    def holding(
        self, partitions: Collection[str | None], folders: list[str]
    ) -> list[str]:
        """Return the folders that belong to any of the given partitions."""
        return [folder for folder in folders if self.partition_of(folder) in partitions]

    @contextmanager
    def _drafted(self) -> Iterator[Self]:
        """Yield the table in its own transaction, for a read-modify-write operation."""
        transaction = Transaction(self.versions, self.versions.watch)
        yield replace(self, versions=transaction)
        transaction.publish()

    def _change(
        self, rows: DataFrame, conflict_scope: ConflictScope, replaces: bool = True
    ) -> None:
        base = self.versions.holdings()
        version_path = f"{self.path}/write=w{uuid.uuid4().hex[:20]}"
        current_folders = base.get(self.name, [])
        retained_folders = (
            set(current_folders).difference(conflict_scope(current_folders))
            if replaces
            else current_folders
        )
        with self.versions.watch(self.name, self._laid_out(rows)) as observed_df:
            new_folders = [
                folder.removeprefix(f"{self.path}/")
                for folder in self._write(observed_df, version_path)
            ]
        if replaces or new_folders or self.name not in base:
            self.versions.change(
                base,
                {self.name: sorted([*retained_folders, *new_folders])},
                {self.name: [conflict_scope]},
            )

    def _write(self, rows: DataFrame, version_path: str) -> Collection[str]:
        """Write the rows to a new version folder and return the resulting data folders."""
        self._writer(rows).parquet(version_path)
        return (
            list_partitions(self.spark, version_path, self.partition)
            if self.partition
            else [version_path]
        )

    def _held(self) -> list[str]:
        folders = self.versions.holdings().get(self.name)
        if folders is None:
            raise MissingTableError(f"{self.path} has never been published.")
        return [f"{self.path}/{folder}" for folder in folders]

    def _among(self, folders: list[str], scope: Column) -> list[str]:
        return self._in_scope(
            {folder: parse_partition_value(folder) for folder in folders}, scope
        )
