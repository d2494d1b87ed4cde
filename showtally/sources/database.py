"""Read and write relational database tables over JDBC.

Each task writes its rows in one transaction. If an executor is lost after committing but before reporting success,
Spark retries the task and duplicates its rows, so every load ends with a row count check.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import timedelta
from typing import NamedTuple

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from showtally.dates import DateRange, Dates
from showtally.errors import LoadError
from showtally.scratch import cached

_MAX_ATTEMPTS = 3


class DateSlice(NamedTuple):
    """Replacement rows for the part of ``table`` where ``column`` is in ``dates``."""

    table: str
    rows: DataFrame
    column: str
    dates: Dates


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from all executors.

    ``properties`` holds additional JDBC options, such as credentials. ``connections`` limits how many tasks
    connect to the database concurrently.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def read(self, table: str) -> DataFrame:
        """Read a small table, such as a reference table. Filters and projections are pushed down to the database."""
        return self.spark.read.format("jdbc").options(**self._options(table)).load()

    def read_dates(self, table: str, column: str, dates: Dates) -> DataFrame:
        """Read the rows for the given dates in parallel, partitioned by the date column."""
        options = self._options(table)
        min_date = dates.first
        max_date = dates.last
        if not (min_date and max_date):
            quoted_column = self._quote(column)
            min_date, max_date = self.read(
                f"(SELECT MIN({quoted_column}) AS lo, MAX({quoted_column}) AS hi FROM {table}) held"
            ).first()
        if min_date and max_date:
            options |= {
                "partitionColumn": column,
                "lowerBound": min_date,
                "upperBound": max_date + timedelta(1),
            }
        return (
            self.spark.read.format("jdbc")
            .options(**options)
            .load()
            .filter(dates.contains(column))
        )

    def overwrite(
        self, df: DataFrame, table: str, column_types: str | None = None
    ) -> None:
        """Cache the DataFrame, then truncate and reload the table, preserving its indexes and grants.

        A missing table is created with ``column_types``, given in ``CREATE TABLE`` syntax.
        """
        with cached(df) as cached_df:
            for _ in range(_MAX_ATTEMPTS):
                self._write(cached_df, table, "overwrite", column_types)
                if self._count(table) == cached_df.count():
                    return
        raise LoadError(
            f"{table} did not hold the expected number of rows after {_MAX_ATTEMPTS} loads."
        )

    def append(self, df: DataFrame, table: str) -> None:
        """Append rows to an existing table. After a failure, reload it starting with ``overwrite``."""
        with cached(df) as cached_df:
            expected_count = self._count(table) + cached_df.count()
            self._write(cached_df, table, "append")
        if self._count(table) != expected_count:
            raise LoadError(
                f"{table} should hold {expected_count} rows after the append; overwrite it to repair it."
            )

    def replace_slices(self, *slices: DateSlice) -> None:
        """Atomically replace only the given dates across several tables. Dates with no new rows are cleared.

        Tasks load the rows into one staging table per target table. A single transaction then deletes the old rows
        and inserts the staged ones, so readers never see a partial update and an interrupted job can be rerun.
        Missing tables are created.
        """
        statements = []
        for table, df, column, dates in slices:
            self.overwrite(df.filter(dates.contains(column)), f"{table}_staged")
            self._write(df.limit(0), table, "ignore")
            column_list = ", ".join(map(self._quote, df.columns))
            statements += [
                f"DELETE FROM {table} WHERE {_build_date_predicate(self._quote(column), dates)}",
                f"INSERT INTO {table} ({column_list}) SELECT {column_list} FROM {table}_staged",
            ]
        with self._transaction() as connection:
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        with self._transaction() as connection:
            return self._jdbc.JdbcUtils.tableExists(
                connection, self._jvm_options(table)
            )

    @property
    def _jdbc(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.execution.datasources.jdbc

    @property
    def _dialect(self) -> JavaObject:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _quote(self, column: str) -> str:
        return self._dialect.quoteIdentifier(column)

    def _jvm_options(self, table: str) -> JavaObject:
        options = {key: str(value) for key, value in self._options(table).items()}
        return self._jdbc.JdbcOptionsInWrite(
            self.spark._jvm.PythonUtils.toScalaMap(options)
        )

    @contextmanager
    def _transaction(self) -> Iterator[JavaObject]:
        """Yield a connection from Spark's connection factory. Uncommitted changes are rolled back on exit."""
        connection = self._dialect.createConnectionFactory(
            self._jvm_options("any")
        ).apply(-1)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()

    def _count(self, table: str) -> int:
        return self.read(f"(SELECT COUNT(*) AS n FROM {table}) counted").first()[0]

    def _options(self, table: str) -> dict[str, object]:
        batch_options = {"batchsize": 10_000, "fetchsize": 10_000}
        connection_options = {
            "url": self.url,
            "dbtable": table,
            "numPartitions": self.connections,
        }
        return {
            **connection_options,
            **batch_options,
            "preferTimestampNTZ": True,
            **self.properties,
        }

    def _write(
        self, df: DataFrame, table: str, mode: str, column_types: str | None = None
    ) -> None:
        writer = df.write.format("jdbc").options(**self._options(table), truncate=True)
        if column_types:
            writer = writer.option("createTableColumnTypes", column_types)
        writer.mode(mode).save()


def _build_date_predicate(column: str, dates: Dates) -> str:
    """Build a SQL predicate that matches rows where ``column`` is in ``dates``."""
    if isinstance(dates, DateRange):
        conditions = [
            f"{column} {op} {{d '{bound}'}}"
            for op, bound in ((">=", dates.first), ("<=", dates.last))
            if bound
        ]
        return " AND ".join(conditions) or "1 = 1"
    date_literals = ", ".join(f"{{d '{day}'}}" for day in sorted(dates - {None}))
    in_predicate = f"{column} IN ({date_literals})" if date_literals else "1 = 0"
    return f"{in_predicate} OR {column} IS NULL" if None in dates else in_predicate
