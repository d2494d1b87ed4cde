"""Tests for cursor pagination, checked against a plain Python sort and offset pagination."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from showtally.dates import DateRange
from showtally.errors import InputError
from showtally.operators.cursors import (
    Cursor,
    page_after,
    page_before,
    fetch_pages_after,
)
from showtally.operators.paging import paginate, sort_keys
from showtally.operators.serving import Area
from showtally.reader import ReportReader, ReportRequest
from showtally.schemas import DOUBLE, LOCAL_TIME, LONG, MONEY, TEXT, columns
from showtally.scratch import get_shared_dir
from tests.support import at, day, money, create_report_df, rows

SCHEMA = columns(
    city=TEXT, session=LONG, film=TEXT, bo=MONEY, share=DOUBLE, made=LOCAL_TIME
)
SORT_ORDER = ["-session", "film"]

# This local time does not exist in the test time zone because of the DST transition.
DST_GAP_TIMESTAMP = at(70, "02:30")


def table(spark, records: list[tuple]):
    return spark.createDataFrame(
        pa.table(dict(zip(SCHEMA.names, zip(*records)))), SCHEMA
    ).repartition(4)


def sort_records(records: list[tuple]) -> list[tuple]:
    def sort_key(record: tuple) -> list:
        city, session, film, *rest = record
        return [
            (value is None, value)
            for value in (session and -session, film, city, *rest)
        ]

    return sorted(records, key=sort_key)


@pytest.fixture(scope="module")
def records() -> list[tuple]:
    """Generate records with many ties and nulls, a third of which are duplicates of a single row."""
    rng = random.Random(5)
    choices = (
        ["A", None],
        [1, 20, None],
        ["", "𠮷", "～", None],
        [money("0.10"), None],
        [0.1 + 0.2, 1e-30],
        [DST_GAP_TIMESTAMP],
    )
    return [tuple(map(rng.choice, choices)) for _ in range(120)] + [
        ("A", 1, None, None, 1e-30, DST_GAP_TIMESTAMP)
    ] * 60


def test_cursor_pagination_matches_offset_pagination_and_writes_no_files(
    spark, records
):
    report_df = table(spark, records)
    scratch_paths = set(Path(get_shared_dir(spark)).rglob("*"))
    pages = [page_after(report_df, SORT_ORDER, size=23)]
    while pages[-1].has_more:
        pages.append(
            page_after(
                report_df, SORT_ORDER, Cursor.parse(pages[-1].cursor.token()), size=23
            )
        )
    assert [len(page.rows) for page in pages] == [23] * 7 + [19]
    assert [tuple(row) for page in pages for row in page.rows] == sort_records(records)
    assert [
        row[2:] for row in rows(paginate(report_df, sort_keys(SORT_ORDER), 3, 23))
    ] == list(map(tuple, pages[2].rows))
    assert page_after(report_df, SORT_ORDER, pages[-1].cursor) == (
        [],
        pages[-1].cursor,
        False,
    )
    assert set(Path(get_shared_dir(spark)).rglob("*")) == scratch_paths


def test_backward_pagination_returns_each_row_once_and_is_reversible_at_any_page(
    spark, records
):
    report_df = table(spark, records)
    pages = [page_before(report_df, SORT_ORDER, size=23)]
    while pages[-1].has_more:
        pages.append(
            page_before(
                report_df, SORT_ORDER, Cursor.parse(pages[-1].cursor.token()), size=23
            )
        )
    assert [len(page.rows) for page in pages] == [23] * 7 + [19]
    assert [
        tuple(row) for page in reversed(pages) for row in page.rows
    ] == sort_records(records)
    assert page_before(report_df, SORT_ORDER, pages[-1].cursor) == (
        [],
        pages[-1].cursor,
        False,
    )
    for page in pages:
        forward_page = page_after(report_df, SORT_ORDER, page.cursor, len(page.rows))
        assert forward_page.rows == page.rows
        assert (
            page_before(report_df, SORT_ORDER, forward_page.cursor, len(page.rows))
            == page
        )


def test_page_before_resumes_after_refresh_deletes_cursor_row_or_changes_duplicates(
    chain,
):
    # Synthetic test user.
    chain.land(
        user_grants=[
            dict(
                grant_id=1,
                username="ann",
                user_auth_role="city",
                user_auth_area="CityA",
            )
        ]
    )
    detail_table = chain.store["screening_detail"]

    def refresh_and_fetch_previous(
        halls: str, cursor: Cursor | None
    ) -> tuple[str, Cursor]:
        detail_rows = [(day(1), "CityA", hall) for hall in halls] + [
            (day(1), "CityB", "z")
        ]
        detail_table.overwrite(
            create_report_df(detail_table, "op_date city hall", *detail_rows)
        )
        page = ReportReader(chain.inputs, chain.target, "ann").page_before(
            ReportRequest(detail_table.name), cursor, size=3
        )
        return "".join(row.hall for row in page.rows), page.cursor

    returned_halls, cursor = refresh_and_fetch_previous("abbbcd", None)
    assert (returned_halls, cursor.seen) == ("bcd", 2)
    assert [
        refresh_and_fetch_previous(halls, cursor)[0]
        for halls in ("aabbbbc", "aabc", "ac", "")
    ] == ["abb", "aab", "a", ""]


def test_fetch_pages_after_advances_multiple_cursors(spark, records):
    records_by_city = {
        city: sort_records([record for record in records if record[0] == city])
        for city in ("A", None)
    }
    start_rows_df = table(
        spark,
        [
            records_by_city["A"][0],
            records_by_city[None][0],
            ("Nowhere", *records_by_city["A"][0][1:]),
        ],
    )
    cursors_df = start_rows_df.select(
        "city", F.struct("*").alias("last"), F.lit(1).alias("seen")
    )
    for offset in (1, 41, 81):
        pages_df = fetch_pages_after(
            table(spark, records), cursors_df, ["city"], SORT_ORDER, size=40
        )
        cursors_df = spark.createDataFrame(pages_df.toArrow(), pages_df.schema)
        actual = {
            client.city: list(map(tuple, client.page))
            for client in cursors_df.collect()
        }
        assert actual == {
            "Nowhere": [],
            **{
                city: city_records[offset : offset + 40]
                for city, city_records in records_by_city.items()
            },
        }


def test_page_after_resumes_after_refresh_deletes_cursor_row_or_adds_duplicates(chain):
    # Synthetic test user.
    chain.land(
        user_grants=[
            dict(
                grant_id=1,
                username="ann",
                user_auth_role="city",
                user_auth_area="CityA",
            )
        ]
    )
    detail_table = chain.store["screening_detail"]
    request = ReportRequest(
        "screening_detail", DateRange.single(day(1)), Area("cinema", "Alpha"), "Moon"
    )
    excluded_rows = [
        (day(2), "CityA", "Alpha", "Moon"),
        (day(1), "CityB", "Alpha", "Moon"),
        (day(1), "CityA", "Alpha", "Sun"),
    ]

    def refresh_and_fetch_next(halls: str, cursor: Cursor | None) -> tuple[str, Cursor]:
        detail_rows = [(day(1), "CityA", "Alpha", "Moon", hall) for hall in halls] + [
            (*row, "c") for row in excluded_rows
        ]
        detail_table.overwrite(
            create_report_df(
                detail_table, "op_date city cinema film hall", *detail_rows
            )
        )
        page = ReportReader(chain.inputs, chain.target, "ann").page_after(
            request, cursor, size=3
        )
        return "".join(row.hall for row in page.rows), page.cursor

    returned_halls, cursor = refresh_and_fetch_next("abbbcd", None)
    assert (returned_halls, cursor.seen) == ("abb", 2)
    assert refresh_and_fetch_next("aaaabbbbdef", cursor)[0] == "bbd"
    assert refresh_and_fetch_next("ade", cursor)[0] == "de"


def test_timestamp_only_refresh_does_not_repeat_rows(chain):
    # Synthetic test user.
    chain.land(user_grants=[dict(grant_id=1, username="root", user_auth_role="admin")])
    detail_table = chain.store["screening_detail"]
    cursor = None
    returned_halls = []
    for day_number in (1, 2):
        detail_rows = [
            (day(1), hall, day(day_number), at(day_number, "12:00")) for hall in "abc"
        ]
        detail_table.overwrite(
            create_report_df(
                detail_table, "op_date hall fetch_date fetched_at", *detail_rows
            )
        )
        page_rows, cursor, _ = ReportReader(
            chain.inputs, chain.target, "root"
        ).page_after(ReportRequest(detail_table.name), cursor, 2)
        returned_halls += [row.hall for row in page_rows]
    assert returned_halls == list("abc")


def test_rejects_mismatched_sort_order_and_malformed_cursors(spark, records):
    report_df = table(spark, records)
    with pytest.raises(InputError, match="another order"):
        page_after(report_df, ["film"], page_after(report_df, SORT_ORDER).cursor)
    for token in ("", "not a cursor", "W10=", "NQ=="):
        with pytest.raises(InputError, match="Not a cursor"):
            Cursor.parse(token)
    cursor = page_after(report_df, SORT_ORDER).cursor
    for fetch_page, invalid_session in ((page_after, "many"), (page_before, [])):
        tampered_cursor = cursor._replace(values=(invalid_session, *cursor.values[1:]))
        with pytest.raises(InputError, match="do not fit"):
            fetch_page(report_df, SORT_ORDER, Cursor.parse(tampered_cursor.token()))
    with pytest.raises(ValueError, match="Cannot sort"):
        page_after(report_df, ["unknown"])
