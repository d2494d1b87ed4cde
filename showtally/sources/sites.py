"""Parquet and relational database backends for date-partitioned reports, with a common interface."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.dates import ALL_DATES, Dates
from showtally.errors import InputError, MissingTableError
from showtally.session import run_concurrently
from showtally.sources.database import Database, DateSlice
from showtally.sources.store import REPORTS, ReportStore

# A folder path, a JDBC URL, or a Database with additional options.
Location = str | Database


@dataclass(frozen=True)
class ParquetBackend:
    """Backend for reports in a Parquet report store."""

    store: ReportStore

    def has(self, report: str) -> bool:
        """Return whether the report exists in the store."""
        return report in self.store

    def read(self, report: str, dates: Dates = ALL_DATES) -> DataFrame:
        """Read the rows for the given dates without listing files in other partitions."""
        table = self.store[report]
        return table.read_slice(dates.contains(table.partition))

    def replace(self, slices: Sequence[DateSlice]) -> None:
        """Replace the given date slices of one or more reports atomically."""
        with self.store.publishing() as staged_store:
            writes = [
                partial(
                    staged_store[name].replace_slice, df, dates.contains(date_column)
                )
                for name, df, date_column, dates in slices
            ]
            run_concurrently(staged_store.spark, writes)


@dataclass(frozen=True)
class DatabaseBackend:
    """Backend with one database table per report, named after it. Tables may have extra columns, such as IDs."""

    database: Database

    def has(self, report: str) -> bool:
        """Return whether the report's table exists."""
        return self.database.has(report)

    def read(self, report: str, dates: Dates = ALL_DATES) -> DataFrame:
        """Read the rows for the given dates, projected and cast to the report's schema."""
        if not self.has(report):
            raise MissingTableError(f"The database has no table {report}.")
        spec = REPORTS[report]
        df = self.database.read_dates(report, spec.partition, dates)
        if missing_columns := set(spec.schema.names) - {
            name.lower() for name in df.columns
        }:
            raise InputError(f"{report} lacks the columns {sorted(missing_columns)}.")
        return df.select(
            *[F.col(field.name).cast(field.dataType) for field in spec.schema]
        )

    def replace(self, slices: Sequence[DateSlice]) -> None:
        """Replace the given date slices of one or more reports in a single transaction."""
        self.database.replace_slices(*slices)


ReportBackend = ParquetBackend | DatabaseBackend


def open_backend(
    spark: SparkSession, location: Location, frozen: bool = False
) -> ReportBackend:
    """Return the backend for a location. With ``frozen``, a folder is read as a snapshot that ignores later commits."""
    if isinstance(location, Database):
        return DatabaseBackend(location)
    if str(location).startswith("jdbc:"):
        return DatabaseBackend(Database(spark, location))
    store = ReportStore(spark, location)
    return ParquetBackend(store.snapshot() if frozen else store)
