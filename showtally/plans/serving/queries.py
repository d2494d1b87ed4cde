"""Serving queries: paginated reports, lookups and exports."""

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.dates import ALL_DATES, DateRange
from showtally.functions.predicates import matches_filters, all_not_null
from showtally.functions.ratios import percent
from showtally.jobs.shares import DATE_SNAPSHOT_KEY
from showtally.jobs.title_index import rebuild_title_index, refresh_title_index
from showtally.operators import forecasts, serving, shares, venues
from showtally.operators.exports import (
    Feed,
    filter_by_op_date,
    is_export,
    with_fetch_date,
)
from showtally.operators.paging import (
    PAGE_SIZE,
    ascending,
    count_matches,
    cut_into_pages,
    paginate,
)
from showtally.operators.screenings import MEASURES, is_active, sum_by_title
from showtally.operators.serving import Area
from showtally.operators.title_index import summarize_index
from showtally.operators.venues import GEO_COLUMNS, LEVELS
from showtally.plans.replay import open_replay
from showtally.scratch import is_local_mode, new_scratch_path
from showtally.sources import report_files
from showtally.sources.database import Database
from showtally.sources.inputs import Inputs
from showtally.sources.store import REPORTS, get_report_columns
from showtally.views import (
    get_current_detail,
    get_current_screenings,
    aggregate_current_screenings,
)

# Default arguments for search_films and order_by_area_list.
DEFAULT_KEYWORDS = ("TiDe", "陶雀", "%", "_")
DEFAULT_CITY_ORDER = (
    "栖梧同城",
    "澄屿同城",
    "栖梧同城",
    "无此同城",
    "砚浦同城",
    "岚渚同城",
)

# Column headers for the exported cinema share report.
SHARE_LABELS = {
    "cinema": "影城",
    "city": "同城",
    "film_center": "排片中心",
    "film": "影片",
    "session": "场次",
    "people": "人次",
    "seats": "总座位数",
    "bo": "票房",
    "op_date": "票房日期",
}

DATABASE_SETTING = "spark.showtally.database.url"
CITY_TABLE = "film_share_city"
CITY_TABLE_TYPES = (
    "op_date DATE, film_center STRING, city STRING, film STRING,"
    " session BIGINT, people BIGINT, seats BIGINT, bo DECIMAL(28,2)"
)


def _build_report(
    inputs: Inputs, level: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    return shares.sum_by_area(
        aggregate_current_screenings(inputs, dates), inputs.venues, level
    ).filter(all_not_null("film"))


def report_page(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange = ALL_DATES,
    area: Area | None = None,
    film: str | None = None,
    page: int = 2,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of the cinema share report per date and scheduling centre, with the total match count."""
    report = _build_report(Inputs(spark, data_dir), "cinema", dates)
    group_columns = ["op_date", "film_center"]
    matches = serving.filter_report(report, area=area, film=film).filter(
        all_not_null("film_center")
    )
    sort_keys = REPORTS["film_share_cinema"].sort_keys()
    return paginate(
        matches,
        sort_keys,
        page,
        size,
        group_columns,
        count_matches(matches, group_columns, share_work=True),
    )


def serve_user_pages(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    username: str | None = None,
    day: date | None = None,
    area: Area | None = None,
    film: str | None = None,
    page: int = 1,
    size: int = PAGE_SIZE,
) -> DataFrame:
    """Return one page of the stored cinema share report per user, with totals (default: today's first page).

    The report is built only if it is missing from the store. An existing report is never modified.
    """
    inputs, feed, store = open_replay(spark, data_dir, target)
    table = store["film_share_cinema"]
    if "film_share_cinema" not in store:
        cinema_totals = sum_by_title(
            get_current_screenings(inputs),
            inputs.aliases,
            [*DATE_SNAPSHOT_KEY, "pos_cinema"],
        )
        table.overwrite(
            with_fetch_date(
                shares.compute_area_shares(
                    cinema_totals, inputs.venues, "cinema", DATE_SNAPSHOT_KEY
                )
            )
        )
    report = table.read_slice(DateRange.single(day or feed.today).contains("op_date"))
    matches = serving.filter_report(report, area=area, film=film)
    grants = inputs["user_grants"].filter(matches_filters(username=username))
    sort_keys = REPORTS["film_share_cinema"].sort_keys()
    return serving.build_user_pages(
        matches.select(*GEO_COLUMNS, "film", *MEASURES),
        grants,
        [*sort_keys, *ascending("city")],
        page,
        size,
    )


def detail_range_report(
    spark: SparkSession,
    data_dir: str,
    dates: DateRange | None = None,
    area: Area | None = None,
) -> DataFrame:
    """Return paginated screening detail for ``dates`` (default: last 7 days), with rows numbered in hall order."""
    inputs = Inputs(spark, data_dir)
    screenings = inputs.feed.current_view(dates or inputs.feed.span(-6, 0)).filter(
        is_active()
    )
    detail = serving.filter_report(
        shares.screening_detail(screenings, inputs.venues, inputs.aliases), area=area
    )
    report = detail.select(
        *GEO_COLUMNS, "hall", "session_time", "op_date", "film", "people", "bo"
    )
    return cut_into_pages(report, REPORTS["screening_detail"].sort_keys())


def top_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten films by screening count per date and area, at every hierarchy level."""
    inputs = Inputs(spark, data_dir)
    return serving.rank_films(
        shares.rollup_hierarchy(aggregate_current_screenings(inputs), inputs.venues),
        ["op_date", "level", *GEO_COLUMNS],
    )


def search_films(
    spark: SparkSession, data_dir: str, keywords: Sequence[str] = DEFAULT_KEYWORDS
) -> DataFrame:
    """Find scheduled films whose title contains a keyword, per city and date."""
    inputs = Inputs(spark, data_dir)
    enriched = venues.enrich_venue(
        aggregate_current_screenings(inputs), inputs.venues, ["city"]
    )
    return serving.search_films(
        enriched.filter(all_not_null("city")), keywords, ["op_date", "city"]
    )


def title_index(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Summarise the title search index after a rebuild from earlier exports and an update from the latest one."""
    inputs, feed, store = open_replay(spark, data_dir, target)
    latest_export = feed.day(feed.today).final
    rebuild_title_index(
        Feed(feed.rows.filter(~is_export(latest_export))), inputs, store.folder
    )
    refresh_title_index(feed.export(latest_export), inputs, store.folder)
    return summarize_index(store["title_index"].read())


def forecast_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of stored forecasts per city and date pair, sorted by share descending."""
    return forecasts.forecast_lookup(Inputs(spark, data_dir)["forecasts"], per=["city"])


def scope_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals over the cinema share report rows that each user has access to."""
    inputs = Inputs(spark, data_dir)
    return serving.compute_visible_totals(
        _build_report(inputs, "cinema"), inputs["user_grants"]
    )


def shares_with_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city report with a total row per date. Occupancy is a ratio, so it is not totalled."""
    report = _build_report(Inputs(spark, data_dir), "city").withColumn(
        "occupancy", percent("people", "seats")
    )
    return serving.with_totals(report, ["op_date"], MEASURES)


def order_by_area_list(
    spark: SparkSession, data_dir: str, cities: Sequence[str] = DEFAULT_CITY_ORDER
) -> DataFrame:
    """Return the city report filtered to ``cities``, in the order given."""
    report = _build_report(Inputs(spark, data_dir), "city").select(
        "op_date", *LEVELS["city"], "film", "session"
    )
    return serving.order_by_area_list(report, "city", cities)


def list_child_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the child areas of each centre and city for drill-down."""
    return venues.list_child_areas(Inputs(spark, data_dir).venues)


def export_report_csv(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the cinema report as CSV, partitioned by date with the most screened films first, and read it back."""
    report = _build_report(Inputs(spark, data_dir), "cinema")
    output_dir = target or new_scratch_path(spark, "csv")
    sort_keys = REPORTS["film_share_cinema"].sort_keys()
    report_files.export_csv(
        report, output_dir, SHARE_LABELS, sort_keys, split_by="op_date"
    )
    return report_files.read_csv(spark, output_dir, SHARE_LABELS, report.schema)


def export_report_json(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the screening detail as JSON Lines for report clients, and read it back."""
    export_columns = get_report_columns(
        "screening_detail", without=["pos_cinema", "avg_price", "occupancy"]
    )
    detail = get_current_detail(Inputs(spark, data_dir)).select(export_columns)
    output_dir = target or new_scratch_path(spark, "json")
    report_files.export_json(detail, output_dir)
    return report_files.read_json(spark, output_dir, detail.schema)


def _get_database_url(spark: SparkSession) -> str:
    if url := spark.conf.get(DATABASE_SETTING, None):
        return url
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {DATABASE_SETTING} to the JDBC URL of a database that all executors can reach."
        )
    return f"jdbc:derby:memory:reports_{uuid.uuid4().hex};create=true"


def publish_to_database(
    spark: SparkSession, data_dir: str, url: str | None = None
) -> DataFrame:
    """Load yesterday's and today's city reports into the serving database and read back the coming week.

    Today's load overwrites the table with today's rows, then appends the later dates. If neither ``url`` nor
    the session config is set, a local session uses an embedded database visible only to its own process.
    """
    inputs = Inputs(spark, data_dir).check("screenings", "venues", "title_aliases")
    feed = inputs.feed
    database = Database(spark, url or _get_database_url(spark))

    def build_city_report(day: date) -> DataFrame:
        screenings = filter_by_op_date(
            feed.final_export(day), DateRange.horizon(day, shares.HORIZON_DAYS)
        ).filter(is_active())
        cinema_totals = sum_by_title(
            screenings, inputs.aliases, ["op_date", "pos_cinema"]
        )
        return shares.sum_by_area(cinema_totals, inputs.venues, "city").filter(
            all_not_null("film")
        )

    if feed.yesterday:
        database.overwrite(
            build_city_report(feed.yesterday), CITY_TABLE, CITY_TABLE_TYPES
        )
    latest_report = build_city_report(feed.today)
    database.overwrite(
        latest_report.filter(F.col("op_date") == feed.today),
        CITY_TABLE,
        CITY_TABLE_TYPES,
    )
    database.append(latest_report.filter(F.col("op_date") > feed.today), CITY_TABLE)
    return database.read_dates(CITY_TABLE, "op_date", feed.span(0, 6))
