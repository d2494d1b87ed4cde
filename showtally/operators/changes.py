"""Change detection and state history across exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from showtally.functions.predicates import all_of, all_not_null
from showtally.functions.times import business_date, timestamp_literal
from showtally.operators.exports import (
    EXPORT_KEY,
    Export,
    Feed,
    filter_by_op_date,
    in_final_export,
    in_first_export,
    number_exports,
)
from showtally.operators.screenings import (
    SLOT_KEY,
    is_active,
    sum_money,
    total,
    with_film,
)
from showtally.operators.tuning import prepare_for_skew_join, estimate_partition_count
from showtally.schemas import MONEY_SUM

STATE_COLUMNS = (*SLOT_KEY, "film_raw", "session_status")

_HALL_KEY = ("pos_cinema", "hall")


def schedule_changes(feed: Feed, aliases: DataFrame) -> DataFrame:
    """Count the bookings each cinema added, dropped and kept between consecutive final exports.

    Only dates covered by both exports are compared. Each row is stacked into the comparisons with the previous
    and the next day, which needs a single scan and no self-join. Bookings rarely repeat within a file, so
    map-side aggregation would gain little and rows are grouped only after the shuffle.
    """
    booking_key = [*SLOT_KEY, "film"]
    final_rows = feed.with_calendar().filter(
        in_final_export() & is_active() & all_not_null(*SLOT_KEY, "film_raw")
    )
    comparison_sides = F.expr(
        "stack(2, previous_date, snapshot_date, true, snapshot_date, next_date, false)"
        " AS (previous_date, snapshot_date, is_later)"
    )
    bookings = (
        with_film(final_rows, aliases)
        .select(*booking_key, comparison_sides)
        .filter(
            all_not_null("previous_date")
            & (business_date("session_ts") >= F.col("snapshot_date"))
        )
        .repartition(estimate_partition_count(feed.rows), "snapshot_date", *_HALL_KEY)
        .groupBy("snapshot_date", "previous_date", *booking_key)
        .agg(
            F.bool_or(~F.col("is_later")).alias("before"),
            F.bool_or("is_later").alias("after"),
        )
    )
    return bookings.groupBy("snapshot_date", "pos_cinema", "previous_date").agg(
        F.count_if(~F.col("before")).alias("added"),
        F.count_if(~F.col("after")).alias("dropped"),
        F.count_if(F.col("before") & F.col("after")).alias("kept"),
    )


def compute_restatement_deltas(feed: Feed) -> DataFrame:
    """Compare each cinema's daily totals between that day's first and final export, skipping single-export days."""
    is_first = in_first_export()
    is_final = in_final_export()
    same_day_rows = feed.with_calendar().filter(
        (is_first != is_final)
        & is_active()
        & all_not_null("pos_cinema")
        & (business_date("session_ts") == F.col("snapshot_date"))
    )

    def compute_delta(measure: str) -> Column:
        return total(F.when(is_final, F.col(measure))) - total(
            F.when(is_first, F.col(measure))
        )

    return same_day_rows.groupBy(
        F.col("snapshot_date").alias("op_date"), "pos_cinema"
    ).agg(
        F.count_if(is_first).alias("session_first"),
        F.count_if(is_final).alias("session_final"),
        sum_money(F.when(is_first, F.col("bo"))).alias("bo_first"),
        sum_money(F.when(is_final, F.col("bo"))).alias("bo_final"),
        compute_delta("people").alias("people_change"),
        compute_delta("bo").cast(MONEY_SUM).alias("bo_change"),
    )


def find_withdrawn_sales(feed: Feed, aliases: DataFrame) -> DataFrame:
    """Return bookings that had ticket sales in a day's final export but are not active in the next one.

    Those tickets have to be refunded. The ``reason`` is ``replaced`` if another film is active in the slot,
    ``cancelled`` if the film is still listed there with another status, and otherwise ``removed``. Films are matched
    null-safely on the normalized title, so a spelling change is not a withdrawal. Only dates covered by both exports
    are compared, and cinemas that are entirely absent from the later export are excluded.
    """
    snapshot_slot_key = ["snapshot_date", *SLOT_KEY]
    final_rows = with_film(
        filter_by_op_date(
            feed.with_calendar().filter(in_final_export() & all_not_null(*SLOT_KEY))
        ),
        aliases,
    )
    final_rows = final_rows.withColumn("booking", F.struct("film"))
    prior_sales = (
        final_rows.filter(is_active() & (F.col("op_date") >= F.col("next_date")))
        .groupBy(F.col("next_date").alias("snapshot_date"), *SLOT_KEY, "booking")
        .agg(total("people").alias("people"), sum_money("bo").alias("bo"))
        .filter(F.col("people") > 0)
    )
    bookings = final_rows.groupBy(*snapshot_slot_key, "booking").agg(
        (F.count_if(is_active()) > 0).alias("still_on")
    )
    occupied_slots = (
        bookings.filter("still_on")
        .select(*snapshot_slot_key, F.lit(True).alias("taken"))
        .distinct()
    )
    reporting_cinemas = (
        feed.final_exports().select("snapshot_date", "pos_cinema").distinct()
    )
    reason = (
        F.when(F.col("taken"), "replaced")
        .when(all_not_null("still_on"), "cancelled")
        .otherwise("removed")
    )
    return (
        prior_sales.join(bookings, [*snapshot_slot_key, "booking"], "left")
        .filter(~F.col("still_on").eqNullSafe(True))
        .join(occupied_slots, snapshot_slot_key, "left")
        .join(
            prepare_for_skew_join(reporting_cinemas),
            reporting_cinemas.columns,
            "left_semi",
        )
        .select(
            *snapshot_slot_key, "booking.film", reason.alias("reason"), "people", "bo"
        )
    )


def build_state_history(screenings: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per screening state and run of consecutive exports containing it.

    ``valid_to`` is the time of the first export after the run, or null for an open record. Only export numbers are
    collected per state, which takes a single shuffle regardless of duplicate rows. Aggregation happens after the
    shuffle, where partitions are small enough to sort in memory.
    """
    exports = number_exports(screenings)
    state_exports = (
        screenings.filter(all_not_null(*SLOT_KEY))
        .join(exports, list(EXPORT_KEY))
        .select(*STATE_COLUMNS, "export_no")
        .repartition(estimate_partition_count(screenings), *_HALL_KEY)
        .groupBy(*STATE_COLUMNS)
        .agg(F.sort_array(F.collect_set("export_no")).alias("seen"))
    )
    next_export_nos = F.transform("seen", lambda export_no: export_no + 1)
    run_bounds = F.arrays_zip(
        F.array_except("seen", next_export_nos).alias("first_no"),
        F.array_except(next_export_nos, "seen").alias("after_no"),
    )

    def get_export_times(number_col: str, time_col: str) -> DataFrame:
        return exports.select(
            F.col("export_no").alias(number_col), F.col("fetched_at").alias(time_col)
        )

    return (
        state_exports.select(*STATE_COLUMNS, F.inline(run_bounds))
        .join(get_export_times("first_no", "valid_from"), "first_no")
        .join(get_export_times("after_no", "valid_to"), "after_no", "left")
        .select(
            *STATE_COLUMNS,
            "valid_from",
            "valid_to",
            (F.col("after_no") - F.col("first_no")).alias("exports"),
        )
    )


def merge_states(
    open_records: DataFrame, screenings: DataFrame, export: Export
) -> DataFrame:
    """Merge one export into the open history records: extend or close each, and open records for new states."""
    old = open_records.alias("old")
    new = (
        screenings.filter(all_not_null(*SLOT_KEY))
        .select(*STATE_COLUMNS)
        .distinct()
        .alias("new")
    )
    same_state = all_of(
        F.col(f"old.{name}").eqNullSafe(F.col(f"new.{name}")) for name in STATE_COLUMNS
    )
    in_export = all_not_null("new.pos_cinema")
    export_ts = timestamp_literal(export.fetched_at)
    return old.join(new, same_state, "full").select(
        *[
            F.coalesce(f"old.{name}", f"new.{name}").alias(name)
            for name in STATE_COLUMNS
        ],
        F.coalesce("valid_from", export_ts).alias("valid_from"),
        F.when(~in_export, export_ts).alias("valid_to"),
        (F.coalesce("exports", F.lit(0)) + in_export.cast("long")).alias("exports"),
    )
