"""Tests for restating stored shares after reference data corrections, with hand-computed results."""

import pytest

from showtally.errors import MissingTableError
from showtally.jobs.restatement import restate_history
from showtally.jobs.shares import rebuild_detail, rebuild_shares
from showtally.operators.shares import METRICS
from showtally.operators.venues import GEO_COLUMNS
from showtally.plans.shares.queries import film_share_levels
from tests.support import (
    Stopped,
    at,
    day,
    export,
    create_report_df,
    rows,
    make_screening,
    stop_at,
    make_venue,
)


def test_restatement_reports_same_changes_after_failure_and_rerun(chain):
    screenings = [
        make_screening(film="Moon", start=at(1, "20:00")),
        make_screening(film="Mon", start=at(1, "21:00"), people=None),
    ]
    chain.land(
        screenings=export(1, "12:00", *screenings),
        venues=[make_venue("P1", None, "CityA", None)],
    )
    rebuild_shares(chain.inputs, chain.target)
    rebuild_detail(chain.inputs, chain.target)
    total_table = chain.store["film_share_total"]
    total_table.append(
        create_report_df(total_table, "op_date film", (day(-100), "Backfilled"))
    )

    corrected = chain.land(
        venues=[make_venue("P1", None, "CityB", None)],
        title_aliases=[dict(variant="Mon", film="Moon")],
    )
    with stop_at("replace_slice", "share_changes"), pytest.raises(Stopped):
        restate_history(corrected.inputs, chain.target)
    for _ in range(2):
        assert rows(
            restate_history(corrected.inputs, chain.target).drop(
                "film_center", "cinema", "op_date"
            )
        ) == [
            ("city", "CityA", "Mon", "removed", -1, 0, -100, -300),
            ("city", "CityA", "Moon", "removed", -1, -10, -100, -300),
            ("city", "CityB", "Moon", "added", 2, 10, 200, 600),
            ("total", None, "Mon", "removed", -1, 0, -100, -300),
            ("total", None, "Moon", "changed", 1, 0, 100, 300),
        ]
    columns = ["level", "op_date", *GEO_COLUMNS, "film", *METRICS]
    stored_df = chain.store.read_levels("film_share")
    assert rows(stored_df.filter("film != 'Backfilled'"), *columns) == rows(
        chain.run(film_share_levels), *columns
    )
    assert stored_df.filter("film = 'Backfilled'").count() == 1
    assert (
        rows(chain.store["screening_detail"].read(), "city", "film")
        == [("CityB", "Moon")] * 2
    )


def test_restatement_raises_when_share_tables_are_missing(chain):
    with pytest.raises(MissingTableError):
        restate_history(
            chain.land(screenings=export(1, "12:00", make_screening())).inputs,
            chain.target,
            name="first",
        )
