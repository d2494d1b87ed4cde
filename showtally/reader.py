"""Read API for reporting front ends, serving stored reports with per-user access control."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from showtally.dates import ALL_DATES, DateRange
from showtally.functions.predicates import matches_filters
from showtally.operators import serving
from showtally.operators.arrivals import get_last_load
from showtally.operators.cursors import Cursor, Page, page_after, page_before
from showtally.operators.forecasts import forecast_lookup
from showtally.operators.paging import PAGE_SIZE, paginate
from showtally.operators.presale import presale_trend
from showtally.operators.prices import search_prices
from showtally.operators.serving import Area
from showtally.operators.title_index import search_index
from showtally.operators.venues import LEVELS, list_child_areas
from showtally.sources.inputs import Inputs
from showtally.sources.report_files import export_csv
from showtally.sources.store import REPORTS, AUDIT_COLUMNS, ReportStore

# Candidate names for a report's show date column; each report uses one of them.
_SHOW_DATE_COLUMNS = ("op_date", "presale_date", "show_date", "predict_date")


@dataclass(frozen=True)
class ReportRequest:
    """A report name and optional filters. An omitted filter matches all rows."""

    report: str
    dates: DateRange = ALL_DATES
    area: Area | None = None
    film: str | None = None


class ReportReader:
    """Serves one user's requests. Row-level security is applied first, so counts and lists leak no restricted data.

    A reader is pinned to the snapshot published when it was opened, or to an earlier ``commit``, and is unaffected
    by concurrent refreshes. Open a new reader to see newer data.
    """

    def __init__(
        self, inputs: Inputs, target: str, username: str, commit: int | None = None
    ):
        self._inputs = inputs
        self._store = ReportStore(inputs.spark, target).snapshot(commit)
        self._grant = serving.get_user_grant(inputs["user_grants"], username)

    def _visible(self, df: DataFrame) -> DataFrame:
        if self._grant.role == "cinema" and "own_code" in df.columns:
            # Join on the cinema code, because cinema names are spelled inconsistently in the price comparison.
            allowed_codes_df = self._visible(self._inputs.venues).selectExpr(
                "cinema_code AS own_code"
            )
            return df.join(allowed_codes_df, "own_code", "left_semi")
        return serving.filter_by_grant(df, self._grant)

    def _comparison(self, cinema_code: str, show_date: date) -> DataFrame:
        return self.rows(
            ReportRequest("price_comparison", DateRange.single(show_date))
        ).filter(matches_filters(own_code=cinema_code))

    def _for_cursors(
        self, request: ReportRequest, order: Sequence[str] | None
    ) -> tuple[DataFrame, Sequence[str]]:
        report = REPORTS[request.report]
        df = self.rows(request).drop(
            *(name for name in AUDIT_COLUMNS if name != report.partition)
        )
        return df, report.order if order is None else order

    def rows(self, request: ReportRequest) -> DataFrame:
        """Return all matching rows visible to the user, pruning partitions if the report is partitioned by show date."""
        table = self._store[request.report]
        date_column = next(
            (name for name in _SHOW_DATE_COLUMNS if name in table.schema.names),
            "snapshot_date",
        )
        report_df = (
            table.read_slice(request.dates.contains(date_column))
            if date_column == table.partition
            else table.read()
        )
        return serving.filter_report(
            self._visible(report_df),
            request.dates,
            request.area,
            request.film,
            date_column,
        )

    def page(
        self,
        request: ReportRequest,
        page: int = 1,
        size: int = PAGE_SIZE,
        order: Sequence[str] | None = None,
        totals_row: bool = False,
    ) -> DataFrame:
        """Return one page with the ``total`` match count, in the default order or an ``order`` like ``["-bo", "film"]``.

        ``totals_row`` adds a row at ``position`` 0 with the page totals.
        """
        paginate_fn = serving.page_with_totals if totals_row else paginate
        return paginate_fn(
            self.rows(request), REPORTS[request.report].sort_keys(order), page, size
        )

    def page_after(
        self,
        request: ReportRequest,
        cursor: Cursor | None = None,
        size: int = PAGE_SIZE,
        order: Sequence[str] | None = None,
    ) -> Page:
        """Return the page after a cursor (or the first page) and the next cursor. Cost is independent of page depth.

        Cursors remain valid for later readers, so a client can resume after a refresh. Audit columns are dropped
        for this reason: they change on every refresh and would make every row look new.
        """
        return page_after(*self._for_cursors(request, order), cursor, size)

    def page_before(
        self,
        request: ReportRequest,
        cursor: Cursor | None = None,
        size: int = PAGE_SIZE,
        order: Sequence[str] | None = None,
    ) -> Page:
        """Return the page before a cursor (or the last page) and the cursor for paging further back."""
        return page_before(*self._for_cursors(request, order), cursor, size)

    def export(
        self,
        request: ReportRequest,
        folder: str,
        labels: Mapping[str, str] | None = None,
    ) -> None:
        """Write all matching rows to a new directory as sorted CSV, with ``labels`` or the column names as headers."""
        df = self.rows(request)
        export_csv(
            df,
            folder,
            labels or {name: name for name in df.columns},
            REPORTS[request.report].sort_keys(),
        )

    def top_films(self, request: ReportRequest) -> DataFrame:
        """Return the top ten films by screening count for each date of a share or status report."""
        df = self.rows(request)
        date_columns = (
            ["op_date"] if "op_date" in df.columns else ["fetch_date", "presale_date"]
        )
        return serving.top_films(
            df, date_columns, "session" if "session" in df.columns else "status_total"
        )

    def search_films(self, request: ReportRequest, keyword: str) -> DataFrame:
        """Return the films in the requested rows whose title contains the keyword."""
        return serving.search_films(self.rows(request), [keyword]).select("film")

    def find_titles(self, dates: DateRange, keyword: str) -> DataFrame:
        """Return each date's films, chain-wide, whose title contains the keyword. Reads only the title index."""
        return search_index(
            self._visible(
                self._store["title_index"].read_slice(dates.contains("op_date"))
            ),
            keyword,
        )

    def child_areas(self, area: Area) -> DataFrame:
        """Return the cities of a film center, or the operating cinemas of a city."""
        return list_child_areas(
            self._visible(self._inputs.venues), area.level, area.name
        ).select("child")

    def watchlist_totals(self, dates: DateRange, area: Area | None = None) -> DataFrame:
        """Return per-cinema totals of watchlisted screenings within allowed hours over a date range."""
        return serving.sum_watchlist_range(
            self.rows(ReportRequest("watchlist_counts")), dates, area
        )

    def presale_trend(
        self, show_date: date, metric: str, area: Area | None = None
    ) -> DataFrame:
        """Return each film's trend in a metric leading up to a show date, for an area or the whole chain."""
        level = area.level if area else "total"
        history_df = self.rows(
            ReportRequest(f"presale_share_{level}", DateRange.single(show_date), area)
        )
        return presale_trend(history_df, LEVELS[level], metric)

    def priced_films(self, cinema_code: str, show_date: date) -> DataFrame:
        """Return the distinct titles on sale at a cinema or its competitors on a date."""
        return (
            self._comparison(cinema_code, show_date)
            .select("movie_name")
            .dropna()
            .distinct()
        )

    def prices(self, cinema_code: str, show_date: date, **filters) -> DataFrame:
        """Return a page of shows at a cinema and its competitors. ``filters`` are passed to ``search_prices``."""
        comparison_df = self._comparison(cinema_code, show_date)
        return search_prices(
            comparison_df, comparison_df, cinema_code, show_date, **filters
        )

    def forecasts(
        self,
        fetch_date: date,
        predict_date: date,
        area: Area | None = None,
        page: int = 1,
        size: int = PAGE_SIZE,
    ) -> DataFrame:
        """Return a page of the external forecasts made on ``fetch_date`` for ``predict_date``."""
        visible_df = serving.filter_report(
            self._visible(self._inputs["forecasts"]), area=area
        )
        return forecast_lookup(
            visible_df, fetch_date, predict_date, page=page, size=size
        )

    def update_time(self) -> datetime | None:
        """Return the latest load's export timestamp. It is not pinned to the snapshot, so it signals when to reopen."""
        last_load = get_last_load(self._store["refresh_log"].read()).first()
        return last_load and last_load.update_time
