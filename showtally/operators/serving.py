"""Serving operators for reports: filtering, search, totals, custom ordering and row-level access filters."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from showtally.dates import ALL_DATES, DateRange
from showtally.functions.predicates import any_of, matches_filters, all_not_null
from showtally.operators.paging import (
    PAGE_SIZE,
    Order,
    ascending,
    count_matches,
    paginate,
    top_n_per_group,
)
from showtally.operators.screenings import (
    MEASURES,
    STATUS_COUNT_COLUMNS,
    combine_statuses,
    sum_money,
    total,
)
from showtally.operators.tuning import prepare_for_skew_join
from showtally.operators.venues import GEO_COLUMNS, LEVELS
from showtally.schemas import MONEY_SUM

ADMIN = "admin"

# Roles restricted to a single area. Each role name is also the column that it filters on.
AREA_ROLES = ("city", "cinema")

FILM_LIST_SIZE = 10

_SCOPE_KEY = ["role", "area"]


@dataclass(frozen=True)
class Grant:
    """A user's role and, for area-scoped roles, the area name."""

    role: str | None
    area: str | None


@dataclass(frozen=True)
class Area:
    """A centre, city or cinema, identified by name."""

    level: str
    name: str

    def __post_init__(self):
        if not LEVELS.get(self.level):
            raise ValueError(
                f"An area is a center, city or cinema, not a {self.level!r}."
            )

    def contains(self) -> Column:
        """Return a predicate for the report rows in this area."""
        return F.col(LEVELS[self.level][-1]) == self.name


def filter_report(
    report: DataFrame,
    date_range: DateRange = ALL_DATES,
    area: Area | None = None,
    film: str | None = None,
    date_column: str = "op_date",
) -> DataFrame:
    """Filter a report by date range, area and film. Omitted filters match all rows."""
    filtered = report.filter(
        date_range.contains(date_column) & matches_filters(film=film)
    )
    return filtered if area is None else filtered.filter(area.contains())


def sum_watchlist_range(
    counts: DataFrame, date_range: DateRange, area: Area | None = None
) -> DataFrame:
    """Sum daily status counts over a date range, returning one row per cinema."""
    return combine_statuses(filter_report(counts, date_range, area), GEO_COLUMNS)


def rank_films(
    film_measures: DataFrame,
    groups: Sequence[str],
    measure: str = "session",
    limit: int = FILM_LIST_SIZE,
) -> DataFrame:
    """Return the top films per group, given one row per group and film. Ties are broken by ascending title."""
    ranked = top_n_per_group(
        film_measures.filter(all_not_null("film")),
        groups,
        [F.desc(measure), "film"],
        limit,
        "film_rank",
    )
    return ranked.select(*groups, "film_rank", "film", measure)


def top_films(
    report: DataFrame,
    groups: Sequence[str] = ("op_date",),
    measure: str = "session",
    limit: int = FILM_LIST_SIZE,
) -> DataFrame:
    """Return the top films per group of any report, ranked by the sum of ``measure``."""
    return rank_films(
        report.groupBy(*groups, "film").agg(total(measure).alias(measure)),
        groups,
        measure,
        limit,
    )


def search_films(
    report: DataFrame, keywords: Sequence[str], groups: Sequence[str] = ()
) -> DataFrame:
    """Return the films per group that match each ``keyword``, using a case-insensitive literal substring match."""

    def title_contains(keyword: Column) -> Column:
        return F.lower("film").contains(F.lower(keyword))

    matches = (
        report.filter(any_of(title_contains(F.lit(keyword)) for keyword in keywords))
        .select(*groups, "film")
        .distinct()
    )
    exploded_keywords = F.explode(
        F.lit(list(dict.fromkeys(keywords))).cast("array<string>")
    )
    return matches.select(exploded_keywords.alias("keyword"), *groups, "film").filter(
        title_contains(F.col("keyword"))
    )


def with_totals(
    report: DataFrame, groups: Sequence[str], additive_columns: Sequence[str]
) -> DataFrame:
    """Append a row per group, flagged ``is_total``, that sums the additive columns and leaves the others null."""
    aggregates = [
        total(name).cast(_sum_type(report, name)).alias(name)
        for name in additive_columns
    ]
    totals = (
        report.groupBy(*groups).agg(*aggregates).withColumn("is_total", F.lit(True))
    )
    other_columns = [name for name in report.columns if name not in groups]
    return report.select(
        *groups, F.lit(False).alias("is_total"), *other_columns
    ).unionByName(totals, allowMissingColumns=True)


def _sum_type(report: DataFrame, column: str) -> str:
    dtype = dict(report.dtypes)[column]
    if dtype.startswith("decimal"):
        return MONEY_SUM.simpleString()
    return "double" if dtype in ("float", "double") else "long"


def order_by_area_list(
    report: DataFrame,
    level: str,
    area_names: Sequence[str],
    groups: Sequence[str] = ("op_date",),
) -> DataFrame:
    """Number each group's rows in ``area_names`` order, then by descending screening count. Drop unlisted areas.

    A group has one row per listed area and film, so the window size is bounded by the list, not the data volume.
    """
    *parent_columns, area_column = LEVELS[level]
    area_position = F.array_position(
        F.lit(list(area_names)).cast("array<string>"), F.col(area_column)
    )
    window = Window.partitionBy(*groups).orderBy(
        area_position, F.desc("session"), *ascending("film", *parent_columns)
    )
    other_columns = [name for name in report.columns if name not in groups]
    filtered = report.filter(F.col(area_column).isin(list(area_names)))
    return filtered.select(
        *groups,
        F.row_number().over(window).cast("long").alias("position"),
        *other_columns,
    )


def get_effective_grants(grants: DataFrame) -> DataFrame:
    """Return each user's role and area, keeping the lowest ``grant_id`` when a user has several grants."""
    first_grants = top_n_per_group(
        grants.filter(all_not_null("username")), ["username"], ["grant_id"], 1, "entry"
    )
    return first_grants.select("username", "user_auth_role", "user_auth_area")


def get_user_grant(grants: DataFrame, username: str) -> Grant:
    """Look up a user's grant. An unknown user gets a grant with no role."""
    row = get_effective_grants(grants.filter(F.col("username") == username)).first()
    return Grant(row.user_auth_role, row.user_auth_area) if row else Grant(None, None)


def filter_by_grant(report: DataFrame, grant: Grant) -> DataFrame:
    """Filter a report to the rows that a grant gives access to. Apply this before counting or paginating.

    Administrators get all rows, and city or cinema users get their own area. Any other role gets no rows, as
    does an area user if the report lacks their area column. This filter is not a security boundary: anyone
    with access to the Spark session can read the underlying files.
    """
    if grant.role == ADMIN:
        return report
    if grant.role in AREA_ROLES and grant.role in report.columns:
        return report.filter(F.col(grant.role) == grant.area)
    return report.filter(F.lit(False))


def compute_visible_totals(report: DataFrame, grants: DataFrame) -> DataFrame:
    """Compute each user's row count, screenings and revenue over the rows that ``filter_by_grant`` allows.

    The report is pre-aggregated per access scope, so users are never joined to individual report rows.
    """
    scope_totals = (
        _explode_scopes(report)
        .groupBy(*_SCOPE_KEY)
        .agg(
            F.count("*").alias("visible_rows"),
            total("session").alias("session"),
            sum_money("bo").alias("bo"),
        )
    )
    users = get_effective_grants(grants)
    user_totals = _with_scope(users).join(
        prepare_for_skew_join(scope_totals), _SCOPE_KEY, "left"
    )
    return user_totals.select(*users.columns, "visible_rows", "session", "bo").fillna(0)


def build_user_pages(
    report: DataFrame,
    grants: DataFrame,
    order: Order,
    page: int = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page per user of the rows that ``filter_by_grant`` allows, including the page's totals row.

    Each page is computed once per access scope and then joined to all users with that scope.
    """
    scope_pages = page_with_totals(
        _explode_scopes(report), order, page, size, _SCOPE_KEY
    )
    users = _with_scope(get_effective_grants(grants)).select("username", *_SCOPE_KEY)
    user_pages = users.join(scope_pages, _SCOPE_KEY, "left").drop(*_SCOPE_KEY)
    return user_pages.fillna(0, ["position", "total", *get_additive_columns(report)])


def get_additive_columns(report: DataFrame) -> list[str]:
    """Return the report columns that can be summed, which excludes ratios."""
    return [
        name
        for name in report.columns
        if name in (*MEASURES, *STATUS_COUNT_COLUMNS, "sold_count")
    ]


def page_with_totals(
    rows: DataFrame,
    order: Order,
    page: int = 1,
    size: int = PAGE_SIZE,
    groups: Sequence[str] = (),
) -> DataFrame:
    """Paginate the rows and add a totals row at ``position`` 0 that sums the additive columns of that page only.

    An out-of-range page contains only the totals row, with the match count in ``total`` and zero sums.
    """
    match_counts = count_matches(rows, groups)
    additive_columns = get_additive_columns(rows)
    page_rows = paginate(rows, order, page, size, groups, match_counts)
    aggregates = [
        total(name).cast(_sum_type(rows, name)).alias(name) for name in additive_columns
    ]
    all_groups = page_rows.unionByName(match_counts, allowMissingColumns=True).groupBy(
        *groups, "total"
    )
    page_totals = all_groups.agg(*aggregates, F.lit(0).alias("position"))
    return page_rows.unionByName(page_totals, allowMissingColumns=True)


def _explode_scopes(report: DataFrame) -> DataFrame:
    """Explode each report row into one row per access scope (role and area) that can view it."""
    scopes = {
        ADMIN: F.lit(""),
        **{role: F.col(role) for role in AREA_ROLES if role in report.columns},
    }
    scope_structs = [
        F.struct(F.lit(role).alias("role"), area.alias("area"))
        for role, area in scopes.items()
    ]
    return report.select(F.inline(F.array(*scope_structs)), "*").filter(
        all_not_null("area")
    )


def _with_scope(users: DataFrame) -> DataFrame:
    role = F.col("user_auth_role")
    return users.withColumns(
        {
            "role": role,
            "area": F.when(role == ADMIN, "").otherwise(F.col("user_auth_area")),
        }
    )
