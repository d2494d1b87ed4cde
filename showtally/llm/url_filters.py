"""Point-in-time URL filtering against the list entries in effect at fetch time, using only built-in Spark functions.

A list is a changelog with columns ``list_name``, ``scope``, ``pattern``, ``action`` and ``effective_at``. The scope is
``domain`` (a host and its subdomains), ``host``, ``path`` (a URL prefix, matched on whole segments) or ``url``.
A ``block`` or ``allow`` action applies until the list's next entry for that pattern, which may be ``remove``.

Entries are converted to validity intervals. Each capture is expanded to its few candidate patterns, and an as-of join
on pattern and period finds the interval containing its fetch time. Bucketing by period avoids comparing a pattern's
entire history with all of its captures. Intervals are broadcast only if their measured size fits; otherwise both sides
use a plain shuffle so that Spark's skew join handling can split a hot host across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.llm.url_forms import with_url_parts
from showtally.operators.tuning import fits_broadcast, prepare_for_skew_join
from showtally.scratch import materialize

# In ascending precedence, for breaking ties between equally specific entries or same-time entries in one list.
SCOPES = ("domain", "host", "path", "url")
ACTIONS = ("remove", "allow", "block")

PERIOD_DAYS = 30

VERDICT_COLUMNS = ("host", "blocked", "list_name", "rule", "valid_from", "valid_to")


def build_validity_intervals(
    entries: DataFrame, period_days: int = PERIOD_DAYS
) -> DataFrame:
    """Return the ``[valid_from, valid_to)`` intervals during which each list's ``rule`` had a given ``action``.

    A null ``valid_to`` means the interval is open-ended. A rule is a scope plus a normalized pattern. Entries with an
    unknown or null scope or action, a null timestamp or no host are dropped; a null list name is treated as its own
    list. Entries with the same list, rule and timestamp are deduplicated, keeping the action that is last in ``ACTIONS``.
    """
    valid_df = entries.filter(
        F.col("scope").isin(*SCOPES) & F.col("action").isin(*ACTIONS)
    )
    parsed_df = with_url_parts(
        valid_df.select(
            "list_name",
            "scope",
            "action",
            F.col("pattern").alias("url"),
            "effective_at",
        )
    )
    scope = F.col("scope")
    rule_suffix = (
        F.when(scope == "path", F.col("path"))
        .when(scope == "url", F.concat("path", "query"))
        .otherwise("")
    )
    rules_df = parsed_df.select(
        "list_name",
        F.concat(scope, F.lit(":"), "host", rule_suffix).alias("rule"),
        F.col("effective_at").cast("timestamp").alias("valid_from"),
        "action",
    ).dropna(subset=["rule", "valid_from"])
    changes_df = rules_df.groupBy("list_name", "rule", "valid_from").agg(
        F.max_by("action", _precedence("action", ACTIONS)).alias("action")
    )

    # Look for the next change within the period first, so that no window partition holds a rule's entire history.
    keyed_df = changes_df.withColumns(
        {
            "entry": F.struct("list_name", "rule"),
            "period": _period_index("valid_from", period_days),
        }
    )
    first_change_df = keyed_df.groupBy("entry", "period").agg(
        F.min("valid_from").alias("first")
    )
    next_period_df = first_change_df.withColumn(
        "later", F.lead("first").over(Window.partitionBy("entry").orderBy("period"))
    )
    next_in_period = F.lead("valid_from").over(
        Window.partitionBy("entry", "period").orderBy("valid_from")
    )
    intervals_df = keyed_df.join(next_period_df, ["entry", "period"]).withColumn(
        "valid_to", F.coalesce(next_in_period, "later")
    )
    return intervals_df.filter(F.col("action") != "remove").select(
        "list_name", "rule", "action", "valid_from", "valid_to"
    )


def filter_captures(
    captures: DataFrame,
    entries: DataFrame,
    url_col: str = "url",
    time_col: str = "fetched_at",
    period_days: int = PERIOD_DAYS,
) -> DataFrame:
    """Return all captures with ``VERDICT_COLUMNS`` added or replaced, showing whether each is ``blocked`` and why.

    The most specific rule in effect at fetch time applies: the longest pattern, then the later scope in ``SCOPES``,
    then ``block`` over ``allow``, then the greatest list name. Entries and captures are both normalized, so matching
    ignores differences in scheme, userinfo, port, fragment, host case, Punycode, trailing dots and slashes,
    backslashes, dot segments and percent-encoding.

    Captures with no matching rule, a null timestamp or no host are not blocked and have a null rule. There is no
    length limit on hosts or paths. Duplicate captures all get the same verdict, and either input may be
    empty.
    """
    intervals_df = materialize(
        build_validity_intervals(entries, period_days), "intervals"
    )
    max_depths = intervals_df.agg(
        _max_separator_count("domain", r"\."), _max_separator_count("path", "/")
    ).first()
    fetch_time = F.col(time_col).cast("timestamp")
    parsed_df = with_url_parts(
        captures.select(
            F.struct("*").alias("row"),
            F.col(url_col).alias("url"),
            fetch_time.alias("time"),
        )
    )

    join_keys = ["host", "path", "query", "time"]
    candidates_df = (
        parsed_df.select(*join_keys).dropna(subset=["host", "time"]).distinct()
    )
    candidates_df = candidates_df.withColumns(
        {
            "period": _period_index("time", period_days),
            "rule": F.explode(_candidate_rules(*max_depths)),
        }
    )
    is_active = (F.col("valid_from") <= F.col("time")) & F.coalesce(
        F.col("time") < F.col("valid_to"), F.lit(True)
    )
    matches_df = candidates_df.join(
        _explode_by_period(intervals_df, parsed_df, period_days), ["rule", "period"]
    ).filter(is_active)

    scope = F.substring_index("rule", ":", 1)
    specificity = F.struct(
        F.length("rule") - F.length(scope),
        _precedence(scope, SCOPES),
        _precedence("action", ACTIONS),
        "list_name",
    )
    best_match = F.max_by(F.struct("action", *VERDICT_COLUMNS[2:]), specificity).alias(
        "deciding"
    )
    verdicts_df = parsed_df.join(
        prepare_for_skew_join(matches_df.groupBy(*join_keys).agg(best_match)),
        join_keys,
        "left",
    )
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in captures.columns
        if name.lower() not in VERDICT_COLUMNS
    ]
    is_blocked = F.col("deciding.action").eqNullSafe("block").alias("blocked")
    return verdicts_df.select(
        *passthrough_cols,
        "host",
        is_blocked,
        *(f"deciding.{name}" for name in VERDICT_COLUMNS[2:]),
    )


def _precedence(value: Column | str, ascending_order: tuple[str, ...]) -> Column:
    return F.array_position(
        F.lit(list(ascending_order)), F.col(value) if isinstance(value, str) else value
    )


def _period_index(time_col: str, days: int) -> Column:
    return F.floor(F.unix_seconds(time_col) / (days * 86_400))


def _max_separator_count(scope: str, separator: str) -> Column:
    counts = F.when(
        F.col("rule").startswith(f"{scope}:"), F.regexp_count("rule", F.lit(separator))
    )
    return F.coalesce(F.max(counts), F.lit(0))


def _candidate_rules(max_dots: int, max_slashes: int) -> Column:
    """Return all rules that could match a URL, up to the maximum depth of any listed domain or path."""
    host, path = F.col("host"), F.col("path")
    label_counts = F.sequence(
        F.lit(1), F.least(F.regexp_count(host, F.lit(r"\.")), F.lit(max_dots)) + 1
    )
    segment_counts = F.sequence(
        F.lit(1), F.least(F.regexp_count(path, F.lit("/")), F.lit(max_slashes)) + 1
    )

    def substring_index(text: Column, separator: str, count: Column) -> Column:
        return F.call_function("substring_index", text, F.lit(separator), count)

    return F.concat(
        F.transform(
            label_counts,
            lambda count: F.concat(
                F.lit("domain:"), substring_index(host, ".", -count)
            ),
        ),
        F.transform(
            segment_counts,
            lambda count: F.concat(
                F.lit("path:"), host, substring_index(path, "/", count)
            ),
        ),
        F.array(
            F.concat(F.lit("host:"), host), F.concat(F.lit("url:"), host, path, "query")
        ),
    )


def _explode_by_period(
    intervals_df: DataFrame, captures_df: DataFrame, days: int
) -> DataFrame:
    """Explode each interval into one row per overlapping period, skipping periods with no captures."""
    capture_periods = captures_df.agg(
        F.collect_set(_period_index("time", days))
    ).first()[0]
    first = _period_index("valid_from", days)
    last = _period_index("valid_to", days)
    periods = F.lit(capture_periods).cast("array<long>")
    overlapping = F.filter(
        periods,
        lambda period: (period >= first) & F.coalesce(period <= last, F.lit(True)),
    )
    exploded_df = intervals_df.withColumn("period", F.explode(overlapping))
    # Pick the join strategy explicitly: Spark would estimate the size from the stored intervals, before the explode.
    return (
        F.broadcast(exploded_df)
        if fits_broadcast(exploded_df)
        else exploded_df.hint("merge")
    )
