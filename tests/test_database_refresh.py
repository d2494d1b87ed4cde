"""Tests for serving database refreshes: overwrite scope and state after a failure."""

import uuid
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError

from showtally.dates import ALL_DATES, DateRange
from showtally.sources.database import Database, DateSlice
from tests.support import at, day, export, rows


@pytest.fixture
def database(spark) -> Database:
    return Database(
        spark, f"jdbc:derby:memory:test_{uuid.uuid4().hex};create=true", connections=2
    )


def test_replace_slices_is_atomic_across_tables(spark, database):
    old_df, new_df = (
        spark.sql(f"SELECT DATE '{day(1)}' AS op_date, {value} AS n")
        for value in (1, 2)
    )
    database.replace_slices(
        DateSlice("one", old_df, "op_date", ALL_DATES),
        DateSlice("other", old_df, "op_date", ALL_DATES),
    )
    invalid_slice = DateSlice(
        "other",
        new_df.withColumnRenamed("n", "unknown"),
        "op_date",
        DateRange.single(day(1)),
    )
    with pytest.raises(Py4JJavaError), patch.object(Database, "overwrite"):
        database.replace_slices(
            DateSlice("one", new_df, "op_date", DateRange(day(1))), invalid_slice
        )
    assert rows(database.read("one")) == rows(database.read("other")) == [(day(1), 1)]
