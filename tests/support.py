"""Synthetic cinema chain data builders and result comparison helpers for tests."""

import math
import re
from collections import Counter
from contextlib import contextmanager
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path
from unittest.mock import patch

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from showtally.plans.statements import load_statement, with_definitions
from showtally.schemas import RAW_TABLES
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore
from showtally.sources.tables import Table
from showtally.sources.versions import VersionedTable

_id_counter = count(1)


def day(day_number: int) -> date:
    """Return the date for a day number, where day 1 is Monday, 2024-01-01."""
    return date(2023, 12, 31) + timedelta(day_number)


def at(day_number: int, time_str: str) -> datetime:
    return datetime.fromisoformat(f"{day(day_number)} {time_str}")


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount))


def make_screening(
    cinema="P1",
    film="Moon",
    start=None,
    status="open",
    people=10,
    seats=100,
    bo=300,
    **overrides,
) -> dict:
    row = dict(
        pos_cinema=cinema,
        hall="H1",
        film_raw=film,
        session_ts=start,
        session_status=status,
    )
    return row | dict(people=people, seats=seats, bo=money(bo)) | overrides


def export(day_number: int, time_str: str, *screenings: dict) -> list[dict]:
    """Build the export rows for a snapshot date. A fetch time before 06:00 falls on the next calendar day."""
    fetched_at = at(day_number + (time_str < "06:00"), time_str)
    metadata = dict(
        snapshot_date=day(day_number),
        fetched_at=fetched_at,
        landed_at=fetched_at + timedelta(minutes=4),
    )
    return [metadata | row for row in screenings]


def make_venue(
    pos_cinema, cinema, city="CityA", center="South", status=1, code=None
) -> dict:
    names = dict(pos_cinema=pos_cinema, cinema=cinema, city=city, film_center=center)
    return dict(venue_id=next(_id_counter), cinema_code=code, op_status=status, **names)


def show(code, start, price=30, movie="Moon", **overrides) -> dict:
    listing = dict(
        cinema_code=code,
        movie_id=movie,
        movie_name=movie,
        showtime=start and str(start),
    )
    return (
        listing
        | dict(
            price=money(price), sold_count=5, hall_name="H1", seats=100, version="2D"
        )
        | overrides
    )


def page(pulled_at, page_no, shows, status=1, account=1, total=1) -> dict:
    return dict(
        account_id=account,
        pulled_at=pulled_at,
        page_no=page_no,
        status=status,
        totalpage=total,
        data=shows,
    )


def rival(own_code, code, name=None) -> dict:
    return dict(
        own_code=own_code,
        compete_cinema_code=code,
        compete_cinema_name=name or code,
        own_name=own_code,
    )


class Chain:
    """Test environment with a directory of initially empty raw tables and a report store."""

    def __init__(self, spark: SparkSession, base_dir: Path):
        self.spark = spark
        self.folder = str(base_dir / "raw")
        self.target = str(base_dir / "reports")
        self.store = ReportStore(spark, self.target)
        self.land(**{name: [] for name in RAW_TABLES})

    def land(self, **tables: list[dict]) -> "Chain":
        """Append one Parquet file to each of the given raw tables."""
        for name, records in tables.items():
            table_dir = Path(self.folder, f"{name}.parquet")
            table_dir.mkdir(parents=True, exist_ok=True)
            table = pa.Table.from_pylist(records, to_arrow_schema(RAW_TABLES[name]))
            pq.write_table(table, table_dir / f"part-{next(_id_counter)}.parquet")
        return self

    @property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.folder)

    def run(self, query, **kwargs) -> DataFrame:
        return query(self.spark, self.folder, **kwargs)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, optionally selecting only the given columns."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def corrupt_parquet_files(base_dir, *folders: str) -> None:
    """Overwrite the Parquet files under the given folders with invalid bytes so that any read of them fails."""
    for folder in folders:
        files = [
            path
            for path in Path(base_dir).glob(f"{folder}/**/*.parquet")
            if path.is_file()
        ]
        assert files, f"nothing is stored under {folder}"
        for path in files:
            path.write_bytes(b"spoiled on purpose")


class Stopped(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(method_name: str, report_name: str):
    """Inject a failure by raising ``Stopped`` when the given method is called on the report's table."""

    def patch_method(table_cls: type[Table]):
        original = getattr(table_cls, method_name)

        def fail_or_delegate(table: Table, *args):
            if table.path.endswith(f"/{report_name}"):
                raise Stopped
            return original(table, *args)

        return patch.object(table_cls, method_name, fail_or_delegate)

    with patch_method(Table), patch_method(VersionedTable):
        yield


def create_report_df(table: Table, column_names: str, *records: tuple) -> DataFrame:
    """Create a DataFrame with the table's schema, populating the given columns and leaving the rest null."""
    row_dicts = [
        dict(zip(column_names.split(), record, strict=True)) for record in records
    ]
    return table.spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(table.schema)), table.schema
    )


def list_stored_files(table: Table) -> set[str]:
    """Return the table's current data files, asserting that there is at least one."""
    files = set(table.read().inputFiles())
    assert files
    return files


@contextmanager
def paths_opened(base_dir: str):
    """Yield a list that is filled on exit with every path under ``base_dir`` passed to Spark's Parquet reader."""
    paths = []
    with patch.object(
        DataFrameReader, "parquet", autospec=True, side_effect=DataFrameReader.parquet
    ) as mock_read:
        yield paths
    paths += [
        path
        for call in mock_read.call_args_list
        for path in call.args[1:]
        if path.startswith(base_dir)
    ]


@contextmanager
def plans_written(folder: str):
    """Yield a list that captures the physical plan of every Parquet write under a directory named ``folder``."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, path: str, *args):
        if folder in path.split("/"):
            plans.append(get_physical_plan(writer._df))
        return original_write(writer, path, *args)

    with patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


@contextmanager
def jobs_run(spark: SparkSession):
    """Yield a list that is filled on exit with the IDs of the Spark jobs started inside the block."""
    scheduler = spark.sparkContext._jsc.sc().dagScheduler()
    job_ids = []
    first_job_id = scheduler.numTotalJobs()
    yield job_ids
    job_ids += range(first_job_id, scheduler.numTotalJobs())


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def run_reference_query(select_sql: str, folder) -> pd.DataFrame:
    """Run a query in DuckDB with the shared SQL definitions available."""
    return run_duckdb_sql(with_definitions(select_sql), folder).to_pandas()


def run_duckdb_sql(statement: str, folder) -> pa.Table:
    """Run SQL in DuckDB against the raw tables in a folder."""
    with duckdb.connect() as conn:
        for name in RAW_TABLES:
            path = Path(folder, f"{name}.parquet")
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        return pa.table(conn.sql(statement))


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing a small floating-point tolerance."""
    assert _layout(actual) == _layout(expected)
    actual_rows = Counter(_to_tuples(actual))
    expected_rows = Counter(_to_tuples(expected))
    extra, missing = (
        sorted(diff.elements(), key=_approx_sort_key)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra) == len(missing), f"extra: {extra[:3]}, missing: {missing[:3]}"
    for actual_row, expected_row in zip(extra, missing, strict=True):
        assert all(
            map(_is_approx_equal, actual_row, expected_row)
        ), f"{actual_row} should be {expected_row}"


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan. After ``collect``, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


def count_scanned_rows(df: DataFrame) -> int:
    """Return the number of rows ``collect`` read from files. Assumes a plan with one scan and no shuffle."""
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def assert_as_stated(query, spark: SparkSession, folder) -> pa.Table:
    """Assert that the query result matches its reference SQL and its plan has no operators that scale poorly."""
    result_df = query(spark, str(folder))
    actual = result_df.toArrow()
    assert_same_table(actual, run_duckdb_sql(load_statement(query), folder))
    assert not re.findall(
        "CartesianProduct|NestedLoopJoin|EvalPython|Exchange SinglePartition",
        get_physical_plan(result_df),
    )
    return actual


def _layout(table: pa.Table) -> str:
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _to_tuples(table: pa.Table):
    def to_hashable_values(column: pa.ChunkedArray) -> list:
        values = column.to_pylist()
        return (
            [tuple(value) for value in values]
            if pa.types.is_list(column.type)
            else values
        )

    return zip(*map(to_hashable_values, table.columns), strict=True)


def _approx_sort_key(row: tuple) -> tuple:
    exact_values = [repr(value) for value in row if not isinstance(value, float)]
    return exact_values, [value for value in row if isinstance(value, float)]


def _is_approx_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-12, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
