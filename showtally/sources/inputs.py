"""Access to a cinema chain's raw tables, stored as ``NAME.parquet`` in one folder."""

from datetime import date
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from showtally.operators.exports import Feed
from showtally.operators.venues import check_venue_list, get_current_venues
from showtally.schemas import FEEDS, RAW_TABLES, require_columns
from showtally.scratch import materialize
from showtally.sources.database import Database
from showtally.sources.folders import list_partitions


class Inputs:
    """Lazily loads each raw table with its declared schema.

    A table's file listing is fixed on first access, so all reports in a run see the same data. Create a new
    instance to pick up newer files. With ``reference_db``, the manually maintained reference tables are read by name
    from that database; each is materialized once in the shared folder, also for consistency within a run.
    """

    def __init__(
        self, spark: SparkSession, folder: str, reference_db: Database | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._lists = reference_db
        self._opened: dict[str, DataFrame] = {}
        self._given: set[str] = set()
        self._checked: set[str] = set()

    def path(self, name: str) -> str:
        """Return the path of a raw table, which may be a single file or a folder of files."""
        return f"{self.folder}/{name}.parquet"

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def with_tables(self, **overrides: DataFrame) -> "Inputs":
        """Return a copy with some tables overridden, for example to try out a corrected reference table."""
        new_inputs = Inputs(self.spark, self.folder, self._lists)
        new_inputs._given = {*self._given, *overrides}
        new_inputs._opened = self._opened | overrides
        new_inputs._checked = self._checked - set(overrides)
        return new_inputs

    def _in_files(self, name: str) -> bool:
        return name not in self._given and (self._lists is None or name in FEEDS)

    def _open(self, name: str) -> DataFrame:
        if self._in_files(name):
            return self.spark.read.schema(RAW_TABLES[name]).parquet(self.path(name))
        reference_df = self._lists.read(name)
        require_columns(reference_df, RAW_TABLES[name], name)
        return materialize(reference_df.select(RAW_TABLES[name].names), name)

    def check(self, *names: str) -> Self:
        """Validate the tables and raise ``InputError`` on failure. A missing column would otherwise read as null."""
        for name in set(names) - self._checked:
            source_df = (
                self.spark.read.parquet(self.path(name))
                if self._in_files(name)
                else self[name]
            )
            require_columns(source_df, RAW_TABLES[name], name)
            if name == "venues":
                check_venue_list(self[name])
            self._checked.add(name)
        return self

    @cached_property
    def feed(self) -> Feed:
        """The combined point-of-sale exports."""
        screenings = self["screenings"]
        partitions = list_partitions(
            self.spark, self.path("screenings"), "snapshot_date"
        )
        return Feed(
            screenings,
            [date.fromisoformat(value) for value in partitions.values() if value],
        )

    @cached_property
    def venues(self) -> DataFrame:
        """The current venue records, excluding superseded entries."""
        return get_current_venues(self["venues"])

    @property
    def aliases(self) -> DataFrame:
        """The lookup table from cleaned titles to their canonical spellings."""
        return self["title_aliases"]
