"""Normalize URLs to a canonical form following browser parsing rules, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.operators.tuning import evaluate_once

# Captures host, path and query, skipping any scheme, userinfo, port and fragment. Backslashes are treated as slashes.
_URL_PATTERN = (
    r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*+:)?[/\\]{2,}+)?+(?:[^/\\?#]*@)?+"
    r"(\[[^\]/\\?#]*+\]|[^/\\?#:]*+)[^/\\?#]*+([^?#]*+)([^#]*+)"
)

# Percent-escapes that are safe to decode: printable ASCII other than delimiters, and well-formed UTF-8.
_CONTINUATION_BYTE_PATTERN = "%[89AB][0-9A-F]"
_REDUNDANT_ESCAPE_PATTERN = "|".join(
    [
        "%(?:2[02DE]|3[0-9CE]|4[1-9A-F]|5[0-9AEF]|6[0-9A-F]|7[0-9A-E])",
        f"%(?:C[2-9A-F]|D[0-9A-F]|E0%[AB][0-9A-F]|ED%[89][0-9A-F]){_CONTINUATION_BYTE_PATTERN}",
        f"%(?:E[1-9A-CEF]|F0%[9AB][0-9A-F]|F[1-3]{_CONTINUATION_BYTE_PATTERN}|F4%8[0-9A-F]){_CONTINUATION_BYTE_PATTERN}{_CONTINUATION_BYTE_PATTERN}",
    ]
)

# Ideographic, full-width and half-width full stops, which also act as host label separators.
_UNICODE_DOTS = "。．｡"

# Punycode digits (ordered by value) and parameters, from RFC 3492.
_PUNYCODE_DIGITS = "abcdefghijklmnopqrstuvwxyz0123456789"
_BASE = 36
_T_MIN = 1
_T_MAX = 26
_SKEW = 38
_DAMP = 700
_FIRST_BIAS = 72
_FIRST_POINT = 128

# Matches an RFC 5890 internationalized label, capturing its basic (ASCII) code points, if any, and its encoded digits.
_PUNYCODE_LABEL_PATTERN = r"^(?=.{5,63}$)xn--(?:([a-z0-9-]+)-)?([a-z0-9]+)$"


def with_url_parts(df: DataFrame) -> DataFrame:
    """Replace ``url`` with normalized ``host``, ``path`` and ``query`` columns. ``host`` is null if it is missing."""
    url = F.trim(F.translate("url", "\t\r\n", ""))
    host, path, query = (
        F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3)
    )
    parts = {
        "host": host,
        "path": F.replace(path, F.lit("\\"), F.lit("/")),
        "query": F.rtrim(query, F.lit("?")),
    }
    unescaped_df = (
        df.withColumns(parts)
        .drop("url")
        .withColumns({name: _normalize_escapes(F.col(name)) for name in parts})
    )
    host = F.rtrim(
        F.translate(F.lower("host"), _UNICODE_DOTS, "." * len(_UNICODE_DOTS)),
        F.lit("."),
    )
    decoded_host = F.array_join(
        F.transform(F.split("host", r"\."), _decode_punycode_label), "."
    )
    canonical_host = F.when(F.col("host").contains("xn--"), decoded_host).when(
        F.col("host") != "", F.col("host")
    )
    normalized_df = unescaped_df.withColumns(
        {"host": host, "path": F.rtrim(_remove_dot_segments(F.col("path")), F.lit("/"))}
    )
    return normalized_df.withColumn("host", evaluate_once(canonical_host))


def _normalize_escapes(text: Column) -> Column:
    """Decode redundant percent-escapes and uppercase the rest."""
    # Percent signs outside redundant escapes are doubled and then encoded as %25, so that url_decode preserves them.
    marked = F.regexp_replace(text, f"(?i)({_REDUNDANT_ESCAPE_PATTERN})|(%)", "$1$2$2")
    decoded = F.url_decode(
        F.replace(
            F.replace(marked, F.lit("%%"), F.lit("%25")), F.lit("+"), F.lit("%2B")
        )
    )
    parts = F.split(decoded, "(?i)(?=%[0-9A-F]{2})|(?<=%[0-9A-F]{2})")
    uppercased = F.transform(
        parts,
        lambda part: F.when(part.rlike("(?i)^%[0-9A-F]{2}"), F.upper(part)).otherwise(
            part
        ),
    )
    return F.when(text.contains("%"), F.array_join(uppercased, "")).otherwise(text)


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` path segments without going above the root."""

    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.left(
            acc, F.length(acc) - F.length(F.substring_index(acc, "/", -1)) - 1
        )
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat_ws("/", acc, segment))
        )

    segments = F.split(F.substr(path, F.lit(2)), "/")
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def _decode_punycode_label(label: Column) -> Column:
    """Decode a Punycode label to Unicode, returning any other label unchanged.

    The digits encode variable-length integers (deltas), each giving a code point and its insertion position. Deltas
    are accumulated as doubles, which are exact for every valid label and cannot overflow on an invalid one.
    """

    def make_state(
        text: Column, code_point: Column | int, start: Column | int, bias: Column | int
    ) -> Column:
        fields = dict(
            point=code_point, start=start, bias=bias, delta=0, weight=1, rank=_BASE
        )
        return F.struct(
            text.alias("text"),
            *[F.lit(value).cast("double").alias(key) for key, value in fields.items()],
        )

    def consume_digit(acc: Column, character: Column) -> Column:
        digit = F.instr(F.lit(_PUNYCODE_DIGITS), character) - 1
        num_points = F.length(acc["text"]) + 1
        delta = acc["delta"] + digit * acc["weight"]
        weight = acc["weight"]
        rank = acc["rank"]
        threshold = F.least(
            F.greatest(rank - acc["bias"], F.lit(_T_MIN)), F.lit(_T_MAX)
        )
        partial_state = acc.withField("delta", delta).withField(
            "weight", weight * (_BASE - threshold)
        )

        offset = acc["start"] + delta
        code_point = acc["point"] + F.floor(offset / num_points)
        position = (offset % num_points).cast("int")
        text = F.overlay(acc["text"], _code_point_to_char(code_point), position + 1, 0)
        bias = _adapt_bias(
            F.floor(delta / F.when(acc["start"] == 0, _DAMP).otherwise(2)).cast(
                "double"
            ),
            num_points,
        )
        completed_state = make_state(text, code_point, position + 1, bias)
        return F.when(digit < threshold, completed_state).otherwise(
            partial_state.withField("rank", rank + _BASE)
        )

    basic_chars, digits = (
        F.regexp_extract(label, _PUNYCODE_LABEL_PATTERN, group) for group in (1, 2)
    )
    initial_state = make_state(basic_chars, _FIRST_POINT, 0, _FIRST_BIAS)
    decoded = F.aggregate(
        F.split(digits, ""),
        initial_state,
        consume_digit,
        lambda acc: F.when(acc["weight"] == 1, acc["text"]),
    )
    return F.coalesce(F.when(digits != "", decoded), label)


def _adapt_bias(damped_delta: Column, num_points: Column) -> Column:
    """Compute the bias for the next delta. The RFC 3492 loop is unrolled: 32-bit values need at most five divisions."""
    delta = damped_delta + F.floor(damped_delta / num_points)
    divisor = _BASE - _T_MIN
    divisions = sum(
        (delta >= (divisor * _T_MAX // 2 + 1) * divisor**exponent).cast("int")
        for exponent in range(5)
    )
    scaled_delta = F.floor(delta / F.pow(F.lit(divisor), divisions)).cast("double")
    return _BASE * divisions + F.floor(
        (divisor + 1) * scaled_delta / (scaled_delta + _SKEW)
    )


def _code_point_to_char(code_point: Column) -> Column:
    """Convert a Unicode code point to a character, or null if it is out of range or a surrogate."""
    encoded = F.unhex(
        F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code_point.try_cast("long")), 8, "0"))
    )
    return F.when(
        (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF),
        F.decode(encoded, "UTF-32"),
    )
