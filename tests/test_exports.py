"""Tests for selecting among overlapping export snapshots."""

import pytest

from showtally.dates import DateRange
from showtally.errors import InputError, MissingExportError
from showtally.operators.exports import Export, identify_export
from tests.support import at, day, export, rows, make_screening


def programme(film: str, *days: int) -> list[dict]:
    return [
        make_screening(film=film, start=at(day_number, "20:00")) for day_number in days
    ]


@pytest.fixture
def feed(chain):
    return chain.land(
        screenings=[
            *export(1, "12:00", *programme("noon", 1, 2, 3)),
            *export(1, "05:30", *programme("night", 0, 1, 2, 3, 4, 5)),
            *export(
                3, "09:00", *programme("newest", 2, 3, 5), make_screening(start=None)
            ),
        ]
    ).inputs.feed


def test_current_view_uses_only_latest_export_as_of_each_date(feed):
    assert rows(feed.current_view(), "op_date", "film_raw") == [
        (day(1), "night"),
        (day(2), "night"),
        (day(3), "newest"),
        (day(5), "newest"),
    ]


def test_range_start_without_export_falls_back_to_earlier_export(feed):
    assert rows(feed.current_view(DateRange(day(2), day(3))), "film_raw") == [
        ("newest",),
        ("night",),
    ]


def test_yesterday_is_previous_available_snapshot_date(feed):
    assert (feed.yesterday, feed.today) == (day(1), day(3))
    assert rows(feed.closed_rows(), "op_date", "film_raw") == [(day(1), "night")]
    with pytest.raises(MissingExportError):
        feed.final_export(day(2))


def test_identify_export_requires_exactly_one_valid_export(feed):
    assert identify_export(feed.first_export(day(1))) == Export(day(1), at(1, "12:00"))
    with pytest.raises(InputError, match="one dated export"):
        identify_export(feed.rows)
    with pytest.raises(MissingExportError):
        identify_export(feed.rows.limit(0))
    with pytest.raises(InputError, match="bo should be decimal"):
        identify_export(feed.newest_export().withColumn("bo", feed.rows.hall))
