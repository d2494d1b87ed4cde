"""Streaming monitors for the point-of-sale feed: running totals, watchlist alerts and missing cinemas."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from showtally.dates import DateRange
from showtally.functions.predicates import all_not_null
from showtally.functions.times import business_date, calendar_date, day_start
from showtally.operators import arrivals
from showtally.operators.exports import EXPORT_KEY
from showtally.operators.screenings import (
    SLOT_KEY,
    combine_measures,
    is_active,
    sum_measures,
)
from showtally.operators.venues import enrich_venue
from showtally.operators.watchlist import ALLOWED_HOURS, TimeWindow, filter_watchlisted
from showtally.schemas import BOOLEAN, DATE, LOCAL_TIME, LONG, TEXT, columns
from showtally.scratch import cached
from showtally.sources.store import MEASURE_TYPES, ReportStore
from showtally.streaming.runner import Stream

_DAY_KEY_FIELDS = dict(
    snapshot_date=DATE, fetched_at=LOCAL_TIME, city=TEXT, op_date=DATE
)


def _collect_snapshot_dates(df: DataFrame) -> list[date]:
    return [day for (day,) in df.select("snapshot_date").distinct().collect()]


def follow_day_totals(stream: Stream) -> StreamingQuery:
    """Maintain running totals of active screenings per export, city and business day.

    Each batch is pre-aggregated by cinema before the venue join, reducing a busy cinema to one row per day. The
    partial sums go to a batch log, and only the snapshot dates in the batch are re-aggregated.
    """
    batch_log = stream.ledger("day_sums", columns(**_DAY_KEY_FIELDS, **MEASURE_TYPES))
    table = ReportStore(stream.spark, stream.target)["business_day_totals"]
    day_bounds = {
        "day_start": day_start(F.col("op_date")),
        "day_end": day_start(F.date_add("op_date", 1)),
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        cinema_sums_df = sum_measures(batch_df, [*EXPORT_KEY, "op_date", "pos_cinema"])
        with cached(
            combine_measures(
                enrich_venue(cinema_sums_df, stream.inputs().venues, ["city"]),
                _DAY_KEY_FIELDS,
            )
        ) as city_sums_df:
            batch_log.record(city_sums_df, batch_id)
            snapshot_dates = _collect_snapshot_dates(city_sums_df)
        totals_df = combine_measures(
            batch_log.read(snapshot_dates), _DAY_KEY_FIELDS
        ).withColumns(day_bounds)
        table.replace_slice(totals_df, F.col("snapshot_date").isin(snapshot_dates))

    active_df = stream.read("screenings").filter(
        is_active() & all_not_null("session_ts")
    )
    required_cols = [
        *EXPORT_KEY,
        business_date("session_ts").alias("op_date"),
        "pos_cinema",
        "people",
        "seats",
        "bo",
    ]
    return stream.start(active_df.select(*required_cols), process_batch)


def follow_watchlist_alerts(
    stream: Stream, hours: TimeWindow = ALLOWED_HOURS
) -> StreamingQuery:
    """Append one alert for each watchlisted screening outside allowed hours, when it is first seen.

    Alerts are deduplicated against the alerts table itself, so no state accumulates on the executors.
    Each batch reads only the alerts in its own date range.
    """
    alert_key = [*SLOT_KEY, "film"]
    alerts_table = ReportStore(stream.spark, stream.target)["watchlist_alerts"]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        inputs = stream.inputs()
        violations_df = (
            filter_watchlisted(batch_df, inputs.aliases, inputs["watchlist"])
            .select(*alert_key)
            .distinct()
        )
        enriched_df = enrich_venue(violations_df, inputs.venues, ["cinema", "city"])
        with cached(
            enriched_df.withColumn("op_date", calendar_date("session_ts"))
        ) as alerts_df:
            date_range = DateRange(
                *alerts_df.agg(F.min("op_date"), F.max("op_date")).first()
            )
            alerts_table.append_missing(
                alerts_df, alert_key, among=date_range.contains("op_date")
            )

    off_hours_df = stream.read("screenings").filter(is_active() & ~hours.allow())
    return stream.start(
        off_hours_df.select(*SLOT_KEY, "film_raw", "session_status"), process_batch
    )


def follow_feed_coverage(stream: Stream) -> StreamingQuery:
    """Maintain the feed coverage table, which tracks missing and late exports per cinema.

    Each batch is compared only with previous deliveries for the same snapshot dates, and new deliveries are added
    to running counts per cinema.
    """
    export_fields = dict(snapshot_date=DATE, fetched_at=LOCAL_TIME)
    delivery_log = stream.ledger(
        "deliveries", columns(pos_cinema=TEXT, **export_fields, late=BOOLEAN)
    )
    exports_state = stream.carried("exports", columns(**export_fields))
    count_fields = dict(exports_seen=LONG, late_exports=LONG)
    counts_state = stream.carried(
        "tallies",
        columns(
            pos_cinema=TEXT,
            **count_fields,
            first=exports_state.schema,
            last=exports_state.schema
        ),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(arrivals.deliveries(batch_df)) as deliveries_df:
            delivery_log.record(deliveries_df, batch_id)
            previous_df = delivery_log.read(
                _collect_snapshot_dates(deliveries_df)
            ).filter(F.col("batch") < batch_id)
            exports_df = exports_state.update(
                batch_id,
                lambda state_df: state_df.union(
                    deliveries_df.select(*EXPORT_KEY)
                ).distinct(),
            )
            counts_df = counts_state.update(
                batch_id,
                lambda state_df: arrivals.update_delivery_counts(
                    state_df, deliveries_df, previous_df
                ),
            )
        coverage_df = arrivals.feed_coverage(counts_df, exports_df)
        ReportStore(stream.spark, stream.target)["feed_coverage"].overwrite(coverage_df)

    return stream.start(
        stream.read("screenings").select("pos_cinema", *EXPORT_KEY, "landed_at"),
        process_batch,
    )
