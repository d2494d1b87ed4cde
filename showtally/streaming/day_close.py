"""Close each business day once, after its deadline, using the rows that arrived on time.

On-time rows are buffered in Parquet files under the checkpoint, and a streaming aggregation holds one state entry per
pending export. The watermark tracks arrival time. When it reaches a day, Spark runs a batch to evict that day's state,
even without new data. That batch triggers the day's close and drops its rows from the buffer.
Late rows go to a side output table. So do *overtaken* rows, which arrived on time but whose file was discovered only
after their day's close had been triggered.

The event time of an export is its snapshot date, not its arrival time. The stream is therefore read twice, with
separate watermarks: one on the pending days, and one on the latest day whose deadline has passed. Spark uses the
minimum of the two, which is always the second.
"""

from datetime import date, datetime, timedelta
from functools import partial
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from showtally.dates import DateSet
from showtally.functions.predicates import all_not_null
from showtally.functions.times import MIDNIGHT, business_date, calendar_date
from showtally.jobs import presale, shares, title_index, watchlist
from showtally.jobs.ordering import record_loaded_export
from showtally.operators.exports import EXPORT_KEY, Export, Feed, filter_by_op_date
from showtally.operators.screenings import is_active, is_open
from showtally.operators.title_index import build_index_entries
from showtally.schemas import BOOLEAN, DATE, SCREENINGS, columns
from showtally.scratch import cached
from showtally.session import run_concurrently
from showtally.sources.inputs import Inputs
from showtally.sources.store import ReportStore
from showtally.sources.tables import Table
from showtally.streaming.runner import BatchLog, Stream

# Allowed lateness for a day's rows, measured from the end of the calendar day.
CLOSE_DEADLINE = timedelta(hours=8)

WATERMARK_POLICY_KEY = "spark.sql.streaming.multipleWatermarkPolicy"

# Screening columns needed to close a day. Rows the reports don't use only need to show that their cinema delivered.
_PAYLOAD_COLUMNS = (
    "hall",
    "film_raw",
    "session_ts",
    "session_status",
    "people",
    "seats",
    "bo",
    "feed_occupancy",
)
_DELIVERY_KEY = (*EXPORT_KEY, "pos_cinema")

_LANDED_SCHEMA = StructType([*SCREENINGS, *columns(late=BOOLEAN, passed=DATE)])
_PENDING_SCHEMA = StructType(
    [SCREENINGS[name] for name in (*_DELIVERY_KEY, *_PAYLOAD_COLUMNS)]
)

# The latest day in each close phase. A day whose deadline has ``passed`` in batch N is ``handed_over`` for closing in
# batch N+1, which still accepts its rows, and is ``shut`` to new rows from batch N+2.
_CLOSE_PROGRESS_SCHEMA = columns(passed=DATE, handed_over=DATE, shut=DATE)


def follow_day_close(
    stream: Stream,
    deadline: timedelta = CLOSE_DEADLINE,
    disorder: timedelta = timedelta(0),
) -> StreamingQuery:
    """Close days in the share, detail, presale, watchlist and title tables, routing late rows to a side output.

    A row is late if it arrives after its day's deadline. A day closes once any row arrives after that deadline, using
    its latest export with an on-time row, and ``closed_days`` then lists the cinemas that delivered. A day with only
    late rows has no such export, so its stored data is left unchanged.

    Files must appear in ``landed_at`` order, within a tolerance of ``disorder``, which also delays every close.
    On-time rows that appear beyond that tolerance go to ``overtaken_screenings`` and, like late rows, affect no report.
    """
    if stream.spark.conf.get(WATERMARK_POLICY_KEY) != "min":
        raise ValueError(
            f"Days would close early unless {WATERMARK_POLICY_KEY} is min."
        )
    store = ReportStore(stream.spark, stream.target)
    late_log = _create_side_output(store["late_screenings"])
    overtaken_log = _create_side_output(store["overtaken_screenings"])
    progress_state = stream.carried("phases", _CLOSE_PROGRESS_SCHEMA)
    landed_state = stream.carried("landed", _LANDED_SCHEMA)
    pending_state = stream.carried("waiting", _PENDING_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Materialize the batch once, so each step reads only the columns and days it needs from the files.
        landed_df = landed_state.update(
            batch_id, lambda _: batch_df.filter(all_not_null("late"))
        )
        _, due_through, closed_through = progress_state.update(
            batch_id, partial(_advance_close_progress, landed_df)
        ).first()
        late_log.record(landed_df.filter("late"), batch_id)
        overtaken_log.record(
            landed_df.filter(~F.col("late") & _is_on_or_before(closed_through)),
            batch_id,
        )

        def filter_accepted(df: DataFrame) -> DataFrame:
            return df.filter(~F.col("late") & ~_is_on_or_before(closed_through)).select(
                _PENDING_SCHEMA.names
            )

        buffered_df = pending_state.before(batch_id).union(
            filter_accepted(landed_state.before(batch_id))
        )
        is_due = _is_on_or_before(due_through)
        _close_days(
            buffered_df.union(filter_accepted(landed_df)).filter(is_due),
            stream.inputs(),
            store,
        )
        pending_state.update(
            batch_id, lambda _: _compact_pending_rows(buffered_df.filter(~is_due))
        )

    store["closed_days"].create()
    return stream.start(
        _union_due_and_landing_events(stream.read("screenings"), deadline, disorder),
        process_batch,
    )


def _create_side_output(table: Table) -> BatchLog:
    """Create a side output table whose writes are idempotent when a batch is replayed."""
    table.create()
    return BatchLog(table.spark, table.path, table.schema, table.partition)


def _advance_close_progress(rows: DataFrame, before: DataFrame) -> DataFrame:
    """Compute this batch's ``_CLOSE_PROGRESS_SCHEMA`` row from its rows and the previous batch's progress."""
    shifted_df = before.selectExpr(
        "passed", "passed AS handed_over", "handed_over AS shut"
    )
    candidates_df = shifted_df.unionByName(
        rows.select("passed"), allowMissingColumns=True
    )
    return candidates_df.agg(
        *[F.max(name).alias(name) for name in _CLOSE_PROGRESS_SCHEMA.names]
    )


def _is_on_or_before(day: date | None) -> Column:
    """Match rows with a snapshot date on or before ``day``, or no rows if ``day`` is None."""
    return F.col("snapshot_date") <= day if day else F.lit(False)


def _compact_pending_rows(rows: DataFrame) -> DataFrame:
    """Keep the rows a close may need from each day's latest export, plus one key-only row per delivery."""
    snapshot_date = F.col("snapshot_date")
    is_same_day = (business_date("session_ts") == snapshot_date) | (
        calendar_date("session_ts") == snapshot_date
    )
    usable_df = (
        Feed(rows).final_exports().filter(is_open() | (is_active() & is_same_day))
    )
    return usable_df.unionByName(
        rows.select(*_DELIVERY_KEY).distinct(), allowMissingColumns=True
    )


def _last_elapsed_day(delay: timedelta) -> Column:
    """Return the latest day that ended more than ``delay`` before the row's ``landed_at``."""
    return (F.col("landed_at") - F.lit(timedelta(days=1, microseconds=1) + delay)).cast(
        "date"
    )


def _to_event_time(day: Column) -> Column:
    """Convert a date to a timestamp for watermarking, independent of the session time zone."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def _union_due_and_landing_events(
    source_df: DataFrame, deadline: timedelta, disorder: timedelta
) -> DataFrame:
    """Emit every row on arrival, plus one row per export with on-time rows once its day is due to close.

    Arriving rows get a ``late`` flag and ``passed``, the latest day whose deadline had passed on arrival.
    """
    snapshot_date = F.col("snapshot_date")
    last_expired_day = _last_elapsed_day(deadline + disorder)
    # Referencing the event-time column prevents filter pushdown below the watermark, which must see all rows.
    is_late = F.coalesce(
        F.when(F.col("due").isNotNull(), _last_elapsed_day(deadline) >= snapshot_date),
        F.lit(False),
    )
    arrival_time_df = source_df.withColumn(
        "due", _to_event_time(last_expired_day)
    ).withWatermark("due", "0 seconds")
    event_time_df = source_df.withColumn(
        "due", _to_event_time(F.greatest(snapshot_date, last_expired_day))
    ).withWatermark("due", "0 seconds")

    pending_df = event_time_df.filter(~is_late).groupBy("due", *EXPORT_KEY).count()
    flagged_df = arrival_time_df.withColumns(
        {"late": is_late, "passed": last_expired_day}
    )
    return pending_df.drop("due").unionByName(
        flagged_df.drop("due"), allowMissingColumns=True
    )


def _close_days(due_df: DataFrame, inputs: Inputs, store: ReportStore) -> None:
    """Atomically publish all tables for the due days. Closed days are skipped, so a replayed batch is a no-op."""
    due_days = DateSet(day.snapshot_date for day in Feed(due_df).days)
    if not due_days:
        return
    closed_df = (
        store["closed_days"]
        .read_slice(due_days.contains("snapshot_date"))
        .select("snapshot_date")
        .distinct()
    )
    days_to_close = DateSet(due_days.difference(day for (day,) in closed_df.collect()))
    if not days_to_close:
        return

    feed = Feed(due_df.filter(days_to_close.contains("snapshot_date")))
    inputs.check("venues", "title_aliases", "presale_calendar", "watchlist")
    # Record the maximum export timestamp, so intraday jobs load no more exports for the day unless forced.
    for job, day in product(
        (shares.JOB, presale.JOB, watchlist.JOB, title_index.JOB), days_to_close
    ):
        record_loaded_export(store, job, Export(day, datetime.max))
    final_df = feed.final_exports()
    date_filter = days_to_close.contains("op_date")
    is_same_day = F.col("op_date") == F.col("snapshot_date")
    next_day = F.date_add("op_date", 1)
    business_day_df = filter_by_op_date(final_df).filter(is_same_day)
    calendar_day_df = (
        filter_by_op_date(final_df, start_hour=MIDNIGHT)
        .filter(is_same_day)
        .withColumn("fetch_date", next_day)
    )
    deliveries_df = feed.with_calendar().select(
        "snapshot_date", "pos_cinema", F.col("final_at").alias("fetched_at")
    )
    with store.publishing() as draft:
        run_concurrently(
            inputs.spark,
            [
                partial(
                    shares.replace_dates,
                    business_day_df,
                    next_day,
                    date_filter,
                    inputs,
                    draft,
                ),
                partial(presale.load_presale, final_df, days_to_close, inputs, draft),
                partial(
                    watchlist.replace_watchlist,
                    calendar_day_df,
                    date_filter,
                    inputs,
                    draft,
                ),
                partial(
                    draft["title_index"].replace_slice,
                    build_index_entries(business_day_df, inputs.aliases),
                    date_filter,
                ),
                partial(draft["closed_days"].append, deliveries_df.distinct()),
            ],
        )
