"""Test point-in-time URL filtering against explicit cases and per-capture log replay. All data is synthetic."""

import random
import re
from datetime import UTC, datetime, timedelta

from pyspark.sql import functions as F

from showtally.llm.url_filters import (
    ACTIONS,
    SCOPES,
    filter_captures,
    build_validity_intervals,
)
from showtally.llm.url_forms import with_url_parts
from tests.llm.corpus import create_partitioned_df
from tests.support import get_physical_plan, rows, settings
from tests.test_scale import LARGE_SCALE_SETTINGS

ENTRIES_SCHEMA = "list_name string, scope string, pattern string, action string, effective_at timestamp"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp"


def epoch_day_to_timestamp(day: float | None) -> datetime | None:
    return None if day is None else datetime(1970, 1, 1, tzinfo=UTC) + timedelta(day)


def collect_filter_results(
    spark, entries: list[tuple], captures: list[tuple]
) -> list[tuple]:
    entries_df = create_partitioned_df(
        spark,
        [(*entry[:4], epoch_day_to_timestamp(entry[4])) for entry in entries],
        ENTRIES_SCHEMA,
    )
    captures_df = create_partitioned_df(
        spark,
        [
            (page_id, url, epoch_day_to_timestamp(day))
            for page_id, (url, day) in enumerate(captures)
        ],
        CAPTURES_SCHEMA,
    )
    return [
        row[1:]
        for row in rows(
            filter_captures(captures_df, entries_df), "page_id", "blocked", "rule"
        )
    ]


def test_validity_intervals_end_at_next_entry(spark):
    change_log = [
        ("block", 1),
        ("block", 1),
        ("allow", 1),
        ("remove", 5),
        ("allow", 100),
        ("block", 400),
        ("purge", 500),
    ]
    entries_df = create_partitioned_df(
        spark,
        [
            (None, "host", "A.example.", action, epoch_day_to_timestamp(day))
            for action, day in change_log
        ],
        ENTRIES_SCHEMA,
    )
    epoch_day_cols = [
        F.unix_seconds(name) / 86_400 for name in ("valid_from", "valid_to")
    ]
    assert rows(
        build_validity_intervals(entries_df).select(*epoch_day_cols, "rule", "action")
    ) == [
        (1, 5, "host:a.example", "block"),
        (100, 400, "host:a.example", "allow"),
        (400, None, "host:a.example", "block"),
    ]


def test_validity_interval_includes_start_and_excludes_end(spark):
    entries = [
        ("l", "host", "a.example", "block", 10),
        ("l", "host", "a.example", "remove", 90),
    ]
    captures = [
        ("http://a.example/", day) for day in (9.9999, 10, 50, 89.9999, 90, None)
    ]
    assert [
        blocked for blocked, _ in collect_filter_results(spark, entries, captures)
    ] == [False, True, True, True, False, False]


def test_normalized_urls_match_on_whole_host_labels_and_path_segments(spark):
    entries = [
        ("l", "domain", "bad.example", "block", 0),
        ("l", "path", "https://www.bad.example/help/", "allow", 0),
        ("l", "url", "www.bad.example/help/a?x=1", "block", 0),
        ("l", "host", "[::1]", "block", 0),
        *[
            ("l", None, "ok.example", "block", 0),
            ("l", "host", None, "block", 0),
            ("l", "host", "ok.example", "block", None),
        ],
    ]
    expected = {
        " HTTPS://user:pw@Shop.BAD.example.:8080/x#top": (True, "domain:bad.example"),
        "http://notbad.example/bad.example": (False, None),
        "http://bad.example@ok.example/": (False, None),
        "http://www.bad.example/help": (False, "path:www.bad.example/help"),
        "http://www.bad.example/helper": (True, "domain:bad.example"),
        "http://www.bad.example/help/a?x=1#y": (True, "url:www.bad.example/help/a?x=1"),
        "http://www.bad.example/help"
        + "/deep" * 50_000: (False, "path:www.bad.example/help"),
        "http://[::1]:80/": (True, "host:[::1]"),
        "a." * 50_000 + "bad.example": (True, "domain:bad.example"),
        "": (False, None),
        None: (False, None),
    }
    assert collect_filter_results(
        spark, entries, [(url, 1) for url in expected]
    ) == list(expected.values())


def test_percent_encoding_and_dot_segments_do_not_bypass_rules(spark):
    entries = [
        ("l", "path", "a.example/%7Eann/shop", "block", 0),
        ("l", "url", "a.example/a+b%2Fé%", "block", 0),
    ]
    shop_blocked = (True, "path:a.example/~ann/shop")
    unmatched = (False, None)
    expected = {
        "/~ann/shop": shop_blocked,
        "/%7eann/%73h%6Fp/x": shop_blocked,
        "/../../~ann/./x/y/../%2E%2e/shop/.": shop_blocked,
        "/~ann/shop/.hidden": shop_blocked,
        "/~ann/shop/..": unmatched,
        "/~ann%2Fshop": unmatched,
        "/~ann/%2573hop": unmatched,
        "/a+b%2Fé%": (True, "url:a.example/a+b%2Fé%"),
        "/a b%2Fé%": unmatched,
    }
    assert collect_filter_results(
        spark, entries, [(f"http://a.example{path}", 1) for path in expected]
    ) == list(expected.values())


def test_host_and_percent_encoding_variants_do_not_bypass_rules(spark):
    patterns = [
        ("domain", "bad.example"),
        ("domain", "bücher.example"),
        ("host", "xn--fiqs8s.example"),
    ]
    patterns += [
        ("path", "a.example/caf%C3%A9"),
        ("url", "a.example/%e9%2f a?q=%F0%A0%AE%B7%26"),
    ]
    domain_blocked = (True, "domain:bad.example")
    path_blocked = (True, "path:a.example/café")
    expected = {
        f"http://{'long' * 100}.bad.example/": domain_blocked,
        "http://b%61d%2Eexample/": domain_blocked,
        "http://bad.example\\x": domain_blocked,
        "http:\\\\bad.example\\@ok.example/": domain_blocked,
        "http://ba\td。example/": domain_blocked,
        "http://www.XN--bcher-kva.example/": (True, "domain:bücher.example"),
        "http://B%C3%9Ccher.example/": (True, "domain:bücher.example"),
        "http://中国.example/": (True, "host:中国.example"),
        "http://a.example/caf%c3%a9": path_blocked,
        "http://a.example\\café\\menu": path_blocked,
        "http://a.example/%E9%2F%20a?q=𠮷%26": (True, "url:a.example/%E9%2F a?q=𠮷%26"),
        "http://a.example/%E8%2F%20a?q=𠮷%26": (False, None),
        "http://a.example/%E9%2F%20a?q=𠮷&": (False, None),
    }
    entries = [("l", scope, pattern, "block", 0) for scope, pattern in patterns]
    assert collect_filter_results(
        spark, entries, [(url, 1) for url in expected]
    ) == list(expected.values())


def test_punycode_decoding_matches_python_and_preserves_invalid_labels(spark):
    rng = random.Random(2)
    words = [
        "".join(rng.choices("ab1-éßдя中国𠮷", k=rng.randint(0, 9))) + "ü"
        for _ in range(200)
    ]
    expected = {
        f"xn--{word.encode('punycode').decode()}.example": f"{word}.example"
        for word in words
    }
    expected |= {
        label: label
        for label in (
            "xn--",
            "xn--a-9",
            f"xn--{'9' * 58}a",
            "xn--ib9b",
            "xn--é",
            "axn--kva",
        )
    }
    parsed_df = with_url_parts(
        create_partitioned_df(
            spark, [(url, url) for url in expected], "written string, url string"
        )
    )
    assert dict(rows(parsed_df, "written", "host")) == expected


def test_filter_results_match_log_replay_with_skewed_hosts(spark):
    rng = random.Random(1)
    hosts = ["a.example"] * 3 + ["m.a.example", "x.m.a.example", "b.example", "c.test"]
    paths = ["", "/p", "/p/q", "/r"]
    entries = []
    for _ in range(200):
        scope = rng.choice(SCOPES)
        pattern = rng.choice(hosts) + (
            rng.choice(paths) if scope in ("path", "url") else ""
        )
        entries.append(
            (
                rng.choice("xy"),
                scope,
                pattern,
                rng.choice([*ACTIONS, "remove"]),
                rng.randrange(-60, 300, 10),
            )
        )
    captures = [
        (rng.choice(hosts), rng.choice(paths), rng.randrange(-70, 320))
        for _ in range(900)
    ]

    def replay_log(host: str, path: str, day: int) -> tuple:
        sorted_entries = sorted(
            entries, key=lambda entry: (entry[4], ACTIONS.index(entry[3]))
        )
        latest_actions = {
            entry[:3]: entry[3] for entry in sorted_entries if entry[4] <= day
        }
        matchers = {
            "domain": lambda pattern: f".{host}".endswith(f".{pattern}"),
            "host": lambda pattern: host == pattern,
            "path": lambda pattern: f"{host}{path}/".startswith(f"{pattern}/"),
            "url": lambda pattern: host + path == pattern,
        }
        matching_rules = [
            (len(pattern), SCOPES.index(scope), action == "block", f"{scope}:{pattern}")
            for (_, scope, pattern), action in latest_actions.items()
            if action != "remove" and matchers[scope](pattern)
        ]
        return max(matching_rules)[2:] if matching_rules else (False, None)

    with settings(spark, LARGE_SCALE_SETTINGS):
        actual = collect_filter_results(
            spark,
            entries,
            [(f"http://{host}{path}", day) for host, path, day in captures],
        )
    assert actual == [replay_log(*capture) for capture in captures]


def test_hot_host_uses_skew_join_without_python_udfs(spark):
    url_col = F.concat(F.lit("http://hot.example/"), "id").alias("url")
    captures_df = spark.range(4000, numPartitions=8).select(
        url_col, F.timestamp_seconds("id").alias("fetched_at")
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        result_df = filter_captures(
            captures_df,
            create_partitioned_df(
                spark,
                [("l", "host", "hot.example", "block", epoch_day_to_timestamp(0))],
                ENTRIES_SCHEMA,
            ),
        )
        assert [row.blocked for row in result_df.collect()] == [True] * 4000
    assert "SortMergeJoin(skew=true) [rule" in get_physical_plan(result_df)
    assert not re.findall(
        "Python|Arrow|Pandas|NestedLoop|Cartesian", get_physical_plan(result_df)
    )


def test_handles_duplicate_captures_column_collisions_and_empty_input(spark):
    entries_df = create_partitioned_df(
        spark,
        [("l", "host", "a.example", "block", epoch_day_to_timestamp(0), 1)],
        f"{ENTRIES_SCHEMA}, rule int",
    )
    captures_df = create_partitioned_df(
        spark,
        [(None, "a.example", epoch_day_to_timestamp(1), "stale", "mine")] * 2,
        f"{CAPTURES_SCHEMA}, Blocked string, path string",
    )
    assert (
        rows(filter_captures(captures_df, entries_df), "page_id", "blocked", "path")
        == [(None, True, "mine")] * 2
    )
    assert (
        rows(filter_captures(captures_df, entries_df.limit(0)), "blocked")
        == [(False,)] * 2
    )
    assert rows(filter_captures(captures_df.limit(0), entries_df)) == []
