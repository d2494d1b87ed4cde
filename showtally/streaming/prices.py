"""Maintain the latest price per show from a stream of ticket feed pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from showtally.functions.times import epoch_hour
from showtally.operators.price_feed import (
    PULL_KEY,
    build_board_entries,
    flatten_pages,
    merge_board,
    is_successful_first_page,
    is_successful_page,
)
from showtally.schemas import LOCAL_TIME, LONG, columns
from showtally.scratch import cached
from showtally.sources.store import ReportStore
from showtally.sources.tables import Table
from showtally.streaming.runner import Stream


def follow_price_board(stream: Stream) -> StreamingQuery:
    """Upsert each batch into the price board, rewriting only the show dates that have updates.

    A page may arrive before the successful first page that validates its pull. Its shows are buffered in a batch
    log until then. The logs are partitioned by pull hour and a batch reads only the partitions for its own pages,
    so old and rejected pulls add no cost. Merged dates are staged before they replace those on the board, so a
    batch that is interrupted during the replacement does not merge with a partially written board on retry.
    """
    board = ReportStore(stream.spark, stream.target)["price_board"]
    staging = Table(stream.spark, f"{stream.checkpoint}/staged", board.schema)
    staging_marker = Table(
        stream.spark, f"{stream.checkpoint}/staged_batch", columns(batch=LONG)
    )
    valid_pulls_log = stream.ledger(
        "good_pulls",
        columns(account_id=LONG, pulled_at=LOCAL_TIME, pull_hour=LONG),
        "pull_hour",
    )
    pending_log = stream.ledger(
        "waiting", StructType([*valid_pulls_log.schema, *board.schema]), "pull_hour"
    )

    def stage_batch(pages_df: DataFrame, batch_id: int) -> None:
        with cached(
            _with_pull_hour(
                pages_df.groupBy(*PULL_KEY).agg(
                    F.bool_or(is_successful_first_page()).alias("good")
                )
            )
        ) as pulls_df:
            confirmed_df = pulls_df.filter("good")
            valid_pulls_log.record(confirmed_df, batch_id)
            valid_pulls_df = valid_pulls_log.read(
                _collect_distinct_values(pulls_df, "pull_hour")
            )
            with cached(
                _with_pull_hour(build_board_entries(flatten_pages(pages_df)))
            ) as entries_df:
                pending_log.record(
                    entries_df.join(valid_pulls_df, list(PULL_KEY), "left_anti"),
                    batch_id,
                )
                released_df = pending_log.read(
                    _collect_distinct_values(confirmed_df, "pull_hour")
                ).join(confirmed_df, list(PULL_KEY), "left_semi")
                updates_df = entries_df.join(
                    valid_pulls_df, list(PULL_KEY), "left_semi"
                ).unionByName(released_df.drop("batch"))
                existing_df = board.read_slice(
                    F.col("show_date").isin(
                        _collect_distinct_values(updates_df, "show_date")
                    )
                )
                staging.overwrite(
                    merge_board(
                        existing_df.unionByName(updates_df.select(board.schema.names))
                    )
                )
        staging_marker.overwrite(
            stream.spark.range(batch_id, batch_id + 1, numPartitions=1).toDF("batch")
        )

    def process_batch(pages_df: DataFrame, batch_id: int) -> None:
        if batch_id not in _collect_distinct_values(staging_marker.read(), "batch"):
            stage_batch(pages_df, batch_id)
        board.replace_slice(
            staging.read(),
            F.col("show_date").isin(
                _collect_distinct_values(staging.read(), "show_date")
            ),
        )

    board.create()
    staging_marker.create()
    return stream.start(
        stream.read("price_pages").filter(is_successful_page()), process_batch
    )


def _with_pull_hour(df: DataFrame) -> DataFrame:
    return df.withColumn("pull_hour", epoch_hour(F.col("pulled_at")))


def _collect_distinct_values(df: DataFrame, column: str) -> list:
    """Collect the distinct values of a low-cardinality column, such as a date or an hour."""
    return [value for (value,) in df.select(column).distinct().collect()]
