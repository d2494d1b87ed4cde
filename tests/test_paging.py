"""Test pagination and row numbering against a plain Python sort."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showtally.operators.paging import ascending, cut_into_pages, number_rows, paginate
from tests.support import get_physical_plan, rows, settings


def nulls_last(row: tuple) -> list:
    return [(value is None, value) for value in row]


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Return shuffled rows with many ties and nulls, a third of which are duplicates of a single row."""
    rng = random.Random(3)
    data = [
        (rng.choice([1, 2, 3, None]), rng.choice([*"abcdefgh", None]))
        for _ in range(400)
    ] + [(2, "d")] * 200
    return rng.sample(data, len(data))


@pytest.fixture(scope="module")
def report(spark, records):
    sessions, films = zip(*records, strict=True)
    return spark.createDataFrame(
        pa.table({"session": sessions, "film": films})
    ).repartition(8)


def test_pages_have_no_overlaps_or_gaps_with_tied_sort_keys(report, records):
    pages = [
        rows(paginate(report, ascending("session"), page, size=250))
        for page in (1, 2, 3, 4)
    ]
    expected = [
        (position, 600, *row)
        for position, row in enumerate(sorted(records, key=nulls_last), 1)
    ]
    assert [len(page) for page in pages] == [250, 250, 100, 0]
    assert [row for page in pages for row in page] == expected


def test_groups_are_paginated_and_counted_independently(report, records):
    actual = rows(
        paginate(report, [], page=2, size=3, groups=["session"]).filter(
            "session IS NULL"
        )
    )
    group_rows = sorted((row for row in records if row[0] is None), key=nulls_last)
    assert actual == [
        (None, position, len(group_rows), group_rows[position - 1][1])
        for position in (4, 5, 6)
    ]


@pytest.mark.parametrize("groups", [[], ["half"]])
def test_deep_pagination_avoids_window_operator(spark, groups):
    numbers_df = spark.range(6000).selectExpr("id", "nullif(id DIV 3000, 0) AS half")
    page_df = paginate(numbers_df, ascending("id"), page=1000, size=2, groups=groups)
    id_ranges = [(0, 3000), (3000, 3000)] if groups else [(0, 6000)]
    expected = [
        (first_id + position - 1, position, total)
        for first_id, total in id_ranges
        for position in (1999, 2000)
    ]
    assert rows(
        page_df, "id", "position", "total"
    ) == expected and "Window" not in get_physical_plan(page_df)


@pytest.mark.parametrize(("page", "size"), [(0, 30), (1, 0)])
def test_paginate_rejects_zero_page_or_size(report, page, size):
    with pytest.raises(ValueError):
        paginate(report, [], page, size)


def test_row_numbers_span_range_partitions_without_skew_from_duplicates(
    spark, report, records
):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = cut_into_pages(report, ascending("session", "film"), size=7)
    expected = [
        (index + 1, index // 7 + 1, *row)
        for index, row in enumerate(sorted(records, key=nulls_last))
    ]
    assert rows(numbered_df) == expected
    rows_per_file_df = (
        numbered_df.withColumn("file", F.input_file_name()).groupBy("file").count()
    )
    assert max(row_count for (row_count,) in rows(rows_per_file_df, "count")) < 150


def test_number_rows_handles_empty_input(report):
    assert number_rows(report.limit(0), ["film"]).collect() == []
