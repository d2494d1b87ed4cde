"""Reports in which a newer export replaces an older one: shares, presale history, detail, statuses and watchlist.

An export may span several batches and arrive out of order, so each batch first adds its exports to a state table
of known exports. Superseded rows can never be used again and are dropped; the rest are written to a batch log,
keyed by export. Only dates whose source export received new rows are then rebuilt. Like a batch job, a stream
first records these exports in the store, so that an older export cannot overwrite them.
"""

from collections.abc import Callable, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from showtally.dates import DateRange
from showtally.functions.predicates import any_of
from showtally.functions.times import MIDNIGHT, day_start
from showtally.jobs.coverage import JOB as STATUS_JOB
from showtally.jobs.coverage import load_status
from showtally.jobs.ordering import record_loaded_export
from showtally.jobs.presale import JOB as PRESALE_JOB
from showtally.jobs.presale import OBSERVATION_KEY, get_effective_calendar
from showtally.jobs.shares import JOB as SHARE_JOB
from showtally.jobs.shares import DATE_SNAPSHOT_KEY
from showtally.jobs.title_index import JOB as TITLE_JOB
from showtally.jobs.watchlist import JOB as WATCHLIST_JOB
from showtally.jobs.watchlist import replace_watchlist
from showtally.operators import coverage, shares
from showtally.operators.arrivals import LOG_KEY, build_log_entries
from showtally.operators.exports import (
    EXPORT_KEY,
    ExportDay,
    Feed,
    filter_by_op_date,
    in_final_export,
    with_fetch_date,
)
from showtally.operators.presale import advance_sales
from showtally.operators.screenings import combine_statuses, is_active, sum_by_title
from showtally.operators.title_index import build_index_entries
from showtally.operators.tuning import estimate_partition_count
from showtally.operators.venues import enrich_venue, filter_operating_venues
from showtally.schemas import DATE, LOCAL_TIME, LONG, SCREENINGS, TEXT, columns
from showtally.session import run_concurrently
from showtally.sources.store import MEASURE_TYPES, STATUS_TYPES, ReportStore
from showtally.streaming.runner import BatchLog, Stream

_EXPORT_KEY_FIELDS = dict(snapshot_date=DATE, fetched_at=LOCAL_TIME)
_CINEMA_FILM_FIELDS = dict(pos_cinema=TEXT, film=TEXT)
_UNUSED_COLUMNS = ("hall", "feed_occupancy", "film_feature", "is_latest")


class _MicroBatch(NamedTuple):
    """A micro-batch and its export metadata.

    ``feed`` holds its rows and the calendar of all known ``exports``; ``changed`` lists days whose final export is in it.
    """

    number: int
    feed: Feed
    changed: list[ExportDay]
    exports: DataFrame

    def recall(self, batch_log: BatchLog, days: Sequence[ExportDay]) -> Feed:
        """Read the logged rows for ``days`` as a feed that uses the calendar of all known exports."""
        return self.feed.with_rows(batch_log.read([day.snapshot_date for day in days]))

    @property
    def adds_to_newest(self) -> bool:
        return any(day.next_date is None for day in self.changed)


def _start_export_stream(
    stream: Stream,
    update_fn: Callable[[_MicroBatch], None],
    jobs: Sequence[str] = (),
    unused_cols: Sequence[str] = _UNUSED_COLUMNS,
) -> StreamingQuery:
    """Start a stream that calls ``update_fn`` on each batch. ``jobs`` are the batch jobs that write the same tables."""
    store = ReportStore(stream.spark, stream.target)
    exports_state = stream.carried(
        "exports",
        columns(
            **_EXPORT_KEY_FIELDS, landed_at=LOCAL_TIME, row_count=LONG, last_batch=LONG
        ),
    )
    agg_exprs = [
        F.max("landed_at").alias("landed_at"),
        F.sum("row_count").alias("row_count"),
    ]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def merge_exports(state_df: DataFrame) -> DataFrame:
            combined_df = state_df.union(
                batch_df.select(*EXPORT_KEY, "landed_at", F.lit(1), F.lit(batch_id))
            )
            return combined_df.groupBy(*EXPORT_KEY).agg(
                *agg_exprs, F.max("last_batch").alias("last_batch")
            )

        exports_df = exports_state.update(batch_id, merge_exports)
        latest_batch_exports = {
            day.final
            for day in Feed(exports_df.filter(F.col("last_batch") == batch_id)).days
        }
        feed = Feed(exports_df).with_rows(batch_df)
        changed_days = [day for day in feed.days if day.final in latest_batch_exports]
        for job, day in product(jobs, changed_days):
            record_loaded_export(store, job, day.final)
        update_fn(_MicroBatch(batch_id, feed, changed_days, exports_df))

    return stream.start(stream.read("screenings").drop(*unused_cols), process_batch)


def _is_covered_by(days: Sequence[ExportDay]) -> Column:
    return any_of(day.supplies.contains("op_date") for day in days)


def follow_shares(stream: Stream) -> StreamingQuery:
    """Keep the four film-share tables in sync with the current view, and log incoming exports."""
    batch_log = stream.ledger(
        "sums",
        columns(
            **_EXPORT_KEY_FIELDS, op_date=DATE, **_CINEMA_FILM_FIELDS, **MEASURE_TYPES
        ),
    )
    store = ReportStore(stream.spark, stream.target)
    in_horizon = F.datediff("op_date", "snapshot_date") <= shares.HORIZON_DAYS
    before_next_snapshot = F.col("next_date").isNull() | (
        F.col("op_date") < F.col("next_date")
    )

    def update_shares(batch: _MicroBatch) -> None:
        if batch.changed:
            inputs = stream.inputs()
            active_df = batch.feed.current_view().filter(is_active() & in_horizon)
            batch_log.record(
                sum_by_title(
                    active_df, inputs.aliases, [*EXPORT_KEY, "op_date", "pos_cinema"]
                ),
                batch.number,
            )
            current_df = (
                batch.recall(batch_log, batch.changed)
                .with_calendar()
                .filter(in_final_export() & before_next_snapshot)
            )
            shares_df = shares.compute_all_level_shares(
                current_df,
                inputs.venues,
                DATE_SNAPSHOT_KEY,
                estimate_partition_count(current_df),
            )
            store.replace_levels(
                "film_share",
                with_fetch_date(shares_df),
                _is_covered_by(batch.changed),
                arranged=True,
            )
        log_entries_df = build_log_entries(batch.exports, row_count=F.sum("row_count"))
        store["refresh_log"].append_missing(log_entries_df, [*LOG_KEY, "row_count"])

    return _start_export_stream(stream, update_shares, [SHARE_JOB])


def follow_presale(stream: Stream) -> StreamingQuery:
    """Keep the four presale tables in sync with each day's latest export."""
    schema = columns(
        **_EXPORT_KEY_FIELDS,
        fetch_date=DATE,
        presale_date=DATE,
        **_CINEMA_FILM_FIELDS,
        **MEASURE_TYPES
    )
    batch_log = stream.ledger("sums", schema)
    store = ReportStore(stream.spark, stream.target)

    def update_presale(batch: _MicroBatch) -> None:
        if not batch.changed:
            return
        inputs = stream.inputs()
        days = [day.snapshot_date for day in batch.changed]
        calendar = get_effective_calendar(inputs, stream.target)
        sales_df = advance_sales(
            batch.feed.final_exports(), calendar, DateRange(days[0], days[-1])
        )
        batch_log.record(
            sum_by_title(
                sales_df,
                inputs.aliases,
                ["snapshot_date", *OBSERVATION_KEY, "pos_cinema"],
            ),
            batch.number,
        )
        sums_df = batch.recall(batch_log, batch.changed).final_exports()
        shares_df = shares.compute_all_level_shares(
            sums_df, inputs.venues, OBSERVATION_KEY, estimate_partition_count(sums_df)
        )
        store.replace_levels(
            "presale_share", shares_df, F.col("fetch_date").isin(days), arranged=True
        )

    return _start_export_stream(stream, update_presale, [PRESALE_JOB])


def follow_status(stream: Stream) -> StreamingQuery:
    """Keep the live status table in sync with the latest export, enriched with the areas of operating cinemas."""
    batch_log = stream.ledger(
        "counts",
        columns(
            **_EXPORT_KEY_FIELDS, op_date=DATE, **_CINEMA_FILM_FIELDS, **STATUS_TYPES
        ),
    )
    table = ReportStore(stream.spark, stream.target)["live_status"]

    def update_status(batch: _MicroBatch) -> None:
        if not batch.adds_to_newest:
            return
        inputs = stream.inputs()
        screenings_df = filter_by_op_date(
            batch.feed.newest_export(),
            DateRange.horizon(batch.feed.today, coverage.HORIZON_DAYS),
        )
        batch_log.record(
            coverage.count_statuses_by_film(screenings_df, inputs.aliases, EXPORT_KEY),
            batch.number,
        )
        counts_df = combine_statuses(
            batch.recall(batch_log, batch.changed[-1:]).newest_export(),
            coverage.STATUS_KEY,
        )
        table.overwrite(enrich_venue(counts_df, filter_operating_venues(inputs.venues)))

    return _start_export_stream(stream, update_status)


def follow_reports(stream: Stream) -> StreamingQuery:
    """Maintain the detail, title index, status count, unscheduled film and both watchlist tables like the batch jobs.

    Each batch is published to all six tables atomically.
    """
    unused_cols = ("film_feature", "is_latest")
    batch_log = stream.ledger(
        "screenings",
        StructType([field for field in SCREENINGS if field.name not in unused_cols]),
    )
    store = ReportStore(stream.spark, stream.target)
    # Match screenings for which an export can still be the source, by calendar date or by business date.
    session_ts = F.col("session_ts")
    window_end = day_start(F.col("next_date"))
    in_export_window = (session_ts >= day_start(F.col("snapshot_date"), MIDNIGHT)) & (
        window_end.isNull() | (session_ts < window_end)
    )

    def update_reports(batch: _MicroBatch) -> None:
        if not batch.changed:
            return
        inputs, feed = stream.inputs(), batch.feed
        usable_df = feed.with_calendar().filter(
            in_final_export() & is_active() & in_export_window
        )
        # No shuffle needed: each task still holds whole input splits and writes one file per day in them.
        batch_log.record(usable_df, batch.number, arranged=True)
        # After a long gap in the feed, the horizon advances over dates that only the export before the gap covers.
        changed_dates = {day.snapshot_date for day in batch.changed}
        preceding_days = [day for day in feed.days if day.next_date in changed_dates]
        days = [
            *batch.changed,
            *(
                day
                for day in preceding_days
                if len(day.supplies.days()) > shares.HORIZON_DAYS
            ),
        ]
        stored_feed = batch.recall(batch_log, days)
        date_filter = _is_covered_by(days)
        business_day_df = with_fetch_date(
            stored_feed.current_view(feed.span(last=shares.HORIZON_DAYS))
        )
        calendar_day_df = with_fetch_date(stored_feed.current_view(start_hour=MIDNIGHT))
        detail_df = shares.screening_detail(
            business_day_df, inputs.venues, inputs.aliases
        )
        with store.publishing() as draft:
            writes = [
                partial(
                    draft["screening_detail"].replace_slice, detail_df, date_filter
                ),
                partial(
                    draft["title_index"].replace_slice,
                    build_index_entries(business_day_df, inputs.aliases),
                    date_filter,
                ),
                partial(replace_watchlist, calendar_day_df, date_filter, inputs, draft),
            ]
            if batch.adds_to_newest:
                writes.append(
                    partial(
                        load_status,
                        stored_feed.newest_export(),
                        batch.changed[-1].final,
                        inputs,
                        draft,
                    )
                )
            run_concurrently(stream.spark, writes)

    return _start_export_stream(
        stream,
        update_reports,
        [SHARE_JOB, STATUS_JOB, TITLE_JOB, WATCHLIST_JOB],
        unused_cols,
    )
