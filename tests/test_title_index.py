"""Tests for the title index, using a plain substring search as the reference."""

from pathlib import Path

from showtally.dates import ALL_DATES, DateRange
from showtally.jobs.title_index import refresh_title_index
from showtally.operators.title_index import summarize_index
from showtally.reader import ReportReader
from tests.support import (
    at,
    day,
    export,
    paths_opened,
    get_physical_plan,
    rows,
    make_screening,
    settings,
)

FILMS = [
    "Tide",
    "TIDE",
    "Tidal",
    "100%_x",
    "陶雀归来",
    "𠮷",
    "Éa",
    "Ｔi",
    "abab",
    "a.\\b",
    "İ",
    "",
]
KEYWORDS = [
    "",
    "t",
    "tiD",
    "TIDES",
    "%",
    "_",
    "0%_",
    "雀",
    "陶雀归",
    "𠮷",
    "é",
    "e",
    "ｔ",
    "baba",
    "bab",
    ".\\",
    "İ",
    " ",
]

# Synthetic test user.
ADMIN_GRANTS = [dict(grant_id=1, username="root", user_auth_role="admin")]


def test_search_returns_substring_matches_and_reads_one_index_partition(chain):
    screenings = [
        make_screening(film=f"{film}（数字）", start=at(1, "20:00"))
        for film in FILMS * 2
    ]
    screenings += [
        make_screening(film="Tidy", start=at(2, "20:00")),
        make_screening(film=None, start=at(1, "20:00")),
    ]
    screenings += [
        make_screening(film="Tidings", start=at(1, "20:00"), status="cancelled")
    ]
    inputs = chain.land(
        screenings=export(1, "12:00", *screenings), user_grants=ADMIN_GRANTS
    ).inputs
    refresh_title_index(inputs.feed.newest_export(), inputs, chain.target)
    reader = ReportReader(inputs, chain.target, "root")
    with paths_opened(chain.target) as read_paths:
        matches = {
            keyword: rows(reader.find_titles(DateRange.single(day(1)), keyword), "film")
            for keyword in KEYWORDS
        }
    assert matches == {
        keyword: sorted((film,) for film in FILMS if keyword.lower() in film.lower())
        for keyword in KEYWORDS
    }
    assert {(Path(path).parents[1].name, Path(path).name) for path in read_paths} == {
        ("title_index", f"op_date={day(1)}")
    }

    with settings(chain.spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_physical_plan(reader.find_titles(ALL_DATES, "TIDY"))
    assert "EqualTo(piece,ti)" in plan and "Exchange" not in plan
    assert (
        ReportReader(inputs, chain.target, "stranger")
        .find_titles(ALL_DATES, "t")
        .isEmpty()
    )


def test_refresh_replaces_export_date_onward_and_is_idempotent(chain):
    older = [
        make_screening(film=film, start=at(day_num, "20:00"))
        for film, day_num in [("aa", 1), ("aa", 2), ("b", 3)]
    ]
    newer = [
        make_screening(film="aa", start=at(day_num, "20:00")) for day_num in (23, 24)
    ]
    inputs = chain.land(
        screenings=export(1, "12:00", *older) + export(2, "12:00", *newer)
    ).inputs
    for day_num in (1, 2, 2, 1):
        refresh_title_index(
            inputs.feed.final_export(day(day_num)), inputs, chain.target
        )
    summary_df = summarize_index(chain.store["title_index"].read())
    assert rows(summary_df) == [
        (ngram, "aa", 2, day(1), day(23)) for ngram in ("a", "aa")
    ]
