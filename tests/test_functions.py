"""Test column expressions against Python reference implementations and hand-computed results."""

import csv
import io
import unicodedata
from datetime import datetime, time

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from showtally.functions.csv_text import field_value, split_fields
from showtally.functions.ratios import percent, safe_ratio
from showtally.functions.times import (
    business_date,
    format_time_of_day,
    parse_timestamp,
    starts_between,
)
from showtally.functions.titles import (
    LANGUAGES,
    clean_title,
    count_features,
    extract_title_format,
)
from tests.support import at, day


def evaluate(spark, expression, **columns) -> list:
    return [
        value
        for (value,) in spark.createDataFrame(pa.table(columns))
        .select(expression)
        .collect()
    ]


def evaluate_on_timestamps(spark, expression, *timestamps: datetime) -> list:
    text_df = spark.createDataFrame(
        pa.table({"text": [str(timestamp) for timestamp in timestamps]})
    )
    return [
        value
        for (value,) in text_df.select(parse_timestamp(F.col("text")).alias("t"))
        .select(expression)
        .collect()
    ]


def reference_clean_title(title: str) -> str:
    cleaned_chars, position = [], 0
    while position < len(title):
        char = title[position]
        closing_offset = (
            title[position:].split("\n")[0].find({"（": "）", "(": ")"}.get(char, "\n"))
        )
        if closing_offset > 0:
            position += closing_offset
        elif not ("\t" <= char <= "\r" or unicodedata.category(char).startswith("Z")):
            cleaned_chars.append(char)
        position += 1
    return "".join(cleaned_chars)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    titles=st.lists(
        st.text("aB𠮷（）() \t\r\n\x85\xa0\u2028\u3000\u200b", max_size=12),
        min_size=40,
        max_size=80,
    )
)
def test_clean_title_removes_tags_and_whitespace(spark, titles):
    assert evaluate(spark, clean_title("title"), title=titles) == [
        reference_clean_title(title) for title in titles
    ]


def test_clean_title_does_not_match_nested_or_mixed_width_brackets(spark):
    titles = ["A(a(b)c)", "A（x)", "（数字）", None]
    assert evaluate(spark, clean_title("title"), title=titles) == [
        "Ac)",
        "A（x)",
        "",
        None,
    ]


def test_extract_title_format_uses_only_first_full_width_tag(spark):
    titles = ["A（数字IMAX）（点映）", "A（点映）（数字）", "A(数字)", "A", None]
    assert evaluate(spark, extract_title_format("title"), title=titles) == [
        "IMAX2D",
        None,
        None,
        None,
        None,
    ]


def test_count_features_does_not_validate_against_title(spark):
    cases = {
        ("A（数字3D）", "数字2D|国语"): 2,
        ("A（数字）", "国语|英语"): 2,
        ("A（CINITY）", "\u3000CINITY3D | 英语 "): 2,
        ("A（数字）", "CINITY2D|国语"): 1,
        ("A（数字）", "国语|国语|"): 3,
        ("A（数字）", None): 0,
        ("A", None): 1,
    }
    titles, features = zip(*cases, strict=True)
    assert evaluate(spark, count_features("f", "t"), t=titles, f=features) == list(
        cases.values()
    )
    assert len(set(LANGUAGES)) == 32


def test_ratios_match_numpy_exactly(spark):
    dividends, divisors = (
        grid.ravel() for grid in np.meshgrid(np.arange(200), np.arange(1, 201))
    )
    quotients = dividends / divisors
    assert (
        evaluate(spark, safe_ratio("a", "b"), a=dividends, b=divisors)
        == np.around(quotients, 2).tolist()
    )
    assert (
        evaluate(spark, percent("a", "b"), a=dividends, b=divisors)
        == np.around(quotients * 100, 2).tolist()
    )


def test_safe_ratio_returns_zero_for_zero_divisor_and_null_for_null_operand(spark):
    assert evaluate(
        spark, safe_ratio("a", "b"), a=[5, None, None, 5], b=[0, 0, 5, None]
    ) == [0, 0, None, None]


def test_business_date_rolls_over_at_6am(spark):
    assert evaluate_on_timestamps(
        spark, business_date("t"), at(4, "05:59:59"), at(4, "06:00")
    ) == [day(3), day(4)]


def test_starts_between_includes_start_and_excludes_end(spark):
    timestamps = [
        at(1, time_of_day) for time_of_day in ("06:59:59", "07:00", "22:59:59", "23:00")
    ]
    assert evaluate_on_timestamps(
        spark, starts_between("t", time(7), time(23)), *timestamps
    ) == [False, True, True, False]


def test_timestamp_in_dst_gap_is_preserved(spark):
    assert evaluate_on_timestamps(
        spark, format_time_of_day("t"), datetime(2024, 3, 10, 2, 30)
    ) == ["02:30:00"]


def test_parse_timestamp_returns_null_for_invalid_values_and_formats(spark):
    texts = [
        "2023-02-29 10:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 10:00:60",
        "2024-01-01T10:00:00",
        "2024-01-01",
    ]
    assert evaluate(spark, parse_timestamp(F.col("t")), t=texts) == [None] * len(texts)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(
    records=st.lists(
        st.lists(st.text('a影 ,"\\', max_size=5), min_size=2, max_size=4),
        min_size=20,
        max_size=40,
    )
)
def test_csv_fields_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    fields = F.transform(split_fields(F.col("line")), field_value)
    expected = [[field or None for field in record] for record in records]
    assert evaluate(spark, fields, line=buffer.getvalue().splitlines()) == expected


def test_split_fields_rejects_malformed_quotes_and_accepts_large_fields(spark):
    lines = ['a"b,c', '"a"b,c', '"a,b', ' "a",b', '"' + 'x""' * 100_000 + '",b']
    assert evaluate(spark, F.array_size(split_fields(F.col("line"))), line=lines) == [
        None,
        None,
        None,
        None,
        2,
    ]
