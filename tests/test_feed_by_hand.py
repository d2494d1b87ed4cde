"""Tests for the export, title and list queries, with hand-computed results. Malformed lines are synthetic."""

from showtally.plans.feed import queries
from showtally.sources.feed_files import HEADER_TO_COLUMN
from tests.support import at, day, export, rows, make_screening, make_venue


def test_withdrawn_sales_detect_removals_cancellations_and_replacements_but_ignore_title_variants(
    chain,
):
    def make_booking(
        hall: str, film: str | None = "Moon", cinema: str = "P1", **overrides
    ) -> dict:
        return make_screening(cinema, film, at(2, "20:00"), hall=hall, **overrides)

    halls = [
        "removed",
        "removed",
        "cancelled",
        "replaced",
        "respelled",
        "aliased",
        "replanned",
    ]
    before = [
        *map(make_booking, halls),
        make_booking("unsold", people=0),
        make_booking("silent", cinema="P2"),
        make_booking("untitled", None),
    ]
    after = [
        make_booking("cancelled", status="cancelled"),
        make_booking("replaced", "Star"),
        make_booking("respelled", " Mo on（数字3D）"),
        make_booking("aliased", "Mon"),
        make_booking("replanned", status="planned"),
        make_booking("untitled", None),
    ]
    chain.land(
        screenings=export(1, "05:30", *before, make_screening(start=at(2, "05:59")))
        + export(2, "12:00", *after),
        title_aliases=[dict(variant="Mon", film="Moon")],
    )
    assert rows(
        chain.run(queries.withdrawn_sales),
        "snapshot_date",
        "hall",
        "film",
        "reason",
        "people",
        "bo",
    ) == [
        (day(2), "cancelled", "Moon", "cancelled", 10, 300),
        (day(2), "removed", "Moon", "removed", 20, 600),
        (day(2), "replaced", "Moon", "replaced", 10, 300),
    ]


def test_film_change_counts_as_one_dropped_and_one_added_booking(chain):
    early_start = at(3, "06:00")
    late_start = at(3, "20:00")
    before = [
        make_screening(start=at(3, "05:59")),
        make_screening(start=early_start),
        make_screening(start=late_start),
        make_screening("P2", start=late_start),
    ]
    after = [
        *[make_screening(start=early_start, status="planned")] * 2,
        make_screening(film="Star", start=late_start),
    ]
    chain.land(
        screenings=export(1, "12:00", *before)
        + export(3, "09:00", make_screening("P3", start=late_start))
        + export(3, "12:00", *after)
    )
    assert rows(chain.run(queries.schedule_changes)) == [
        (day(3), "P1", day(1), 1, 1, 1),
        (day(3), "P2", day(1), 0, 1, 0),
    ]


def test_restatement_deltas_compare_first_and_final_export_of_day(chain):
    start = at(1, "20:00")
    first_export = export(
        1,
        "09:00",
        make_screening(start=start, people=None, bo=None),
        make_screening("P2", start=start),
    )
    final_export = export(
        1,
        "05:30",
        *[make_screening(start=start)] * 2,
        make_screening(start=at(2, "20:00"))
    )
    midday_export = export(1, "12:00", make_screening("P3", start=start))
    next_day_export = export(2, "09:00", make_screening(start=at(2, "20:00")))
    assert rows(
        chain.land(
            screenings=first_export + midday_export + final_export + next_day_export
        ).run(queries.restatement_deltas)
    ) == [
        (day(1), "P1", 1, 2, 0, 600, 20, 600),
        (day(1), "P2", 1, 0, 300, 0, -10, -300),
    ]


def test_show_dates_use_calendar_days_and_three_week_horizon(chain):
    start_times = [
        at(1, "23:00"),
        at(2, "00:30"),
        at(2, "20:00"),
        at(23, "23:59"),
        at(24, "00:00"),
        None,
    ]
    cancelled = make_screening(start=at(5, "20:00"), status="cancelled")
    chain.land(
        screenings=export(
            2,
            "12:00",
            *[make_screening(start=start) for start in start_times],
            cancelled
        )
    )
    assert rows(
        chain.run(queries.list_show_dates), "show_date", "position", "in_horizon"
    ) == [
        (day(1), 1, False),
        (day(2), 2, True),
        (day(23), 3, True),
        (day(24), 4, False),
    ]


def test_invalid_line_is_counted_under_first_failed_check(chain):
    header = ",".join(HEADER_TO_COLUMN)
    valid_line = "P1,H1,Moon,2020-08-05 20:00:00,开启,,100,300.5,,,2020-08-06 05:20:00,"
    invalid_lines = [
        "",
        valid_line.replace("Moon", 'M"'),
        valid_line.replace("20:00", "24:00").replace("100", "x"),
        valid_line.replace("300.5", ".5"),
    ]
    files = {
        "a/SessionRevenue_20200805.csv": [header, valid_line],
        "b/SessionRevenue_20200805.csv": [header, *invalid_lines, valid_line],
        "c/SessionRevenue_20200230.csv": [header, valid_line],
        "d/SessionRevenue_20200805.csv": [header + ",影院", valid_line],
        "e/SessionRevenue_20200805.csv": [header],
    }
    lines = [
        dict(file_path=path, line_no=line_no, line=line)
        for path in files
        for line_no, line in enumerate(files[path], 1)
    ]
    assert [
        row[1:]
        for row in rows(chain.land(feed_lines=lines).run(queries.validate_feed_files))
    ] == [
        (True, True, 1, 0, 0, 0, 1, True),
        (True, True, 5, 2, 1, 1, 1, False),
        (False, True, 1, 0, 0, 0, 1, False),
        (True, False, 1, 0, 0, 0, 0, False),
        (True, True, 0, 0, 0, 0, 0, False),
    ]


def test_venue_validation_ignores_superseded_records_and_counts_null_as_parent(chain):
    superseded_venue = make_venue("P1", "Beta", "Old", "North", code="C2")
    current_venues = [
        make_venue("P1", "Alpha", code="C1"),
        make_venue("P2", "Alpha", None, code="C1"),
        make_venue("P3", "Beta", center=None, code="C2"),
    ]
    assert rows(
        chain.land(venues=[superseded_venue, *current_venues]).run(
            queries.validate_venues
        )
    ) == [
        ("cinema_in_several_cities", "Alpha", 2),
        ("city_in_several_centers", "CityA", 2),
        ("repeated_pos_cinema", "P1", 2),
        ("shared_code", "C1", 2),
    ]
