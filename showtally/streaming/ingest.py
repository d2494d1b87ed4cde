"""Streaming ingestion of CSV exports into the raw screenings table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from showtally.dates import DateRange
from showtally.functions.predicates import all_not_null
from showtally.schemas import FEED_LINES, SCREENINGS
from showtally.scratch import cached
from showtally.sources import feed_files
from showtally.sources.store import ReportStore
from showtally.sources.tables import Table
from showtally.streaming.runner import Stream

_LINE_KEY = ("file_path", "line_no")
_SCREENINGS_WITH_LINEAGE = StructType(
    [*SCREENINGS, *(FEED_LINES[name] for name in _LINE_KEY)]
)


def start_feed_ingestion(stream: Stream, landing_dir: str) -> StreamingQuery:
    """Append valid lines from new files under ``landing_dir`` to the screenings table and quarantine the rest.

    The feed reuses one file name all day, so each export must land in its own directory. Writes are append-only
    and skip lines that are already stored, which lets other streams use the screenings table as a source.
    """
    screenings = Table(
        stream.spark,
        stream.inputs().path("screenings"),
        _SCREENINGS_WITH_LINEAGE,
        "snapshot_date",
    )
    quarantine = ReportStore(stream.spark, stream.target)["quarantined_lines"]

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(
            feed_files.parse_lines(feed_files.add_line_numbers(batch_df))
        ) as parsed_df:
            date_range = DateRange(
                *parsed_df.agg(F.min("snapshot_date"), F.max("snapshot_date")).first()
            )
            date_filter = date_range.contains("snapshot_date") | ~all_not_null(
                "snapshot_date"
            )
            screenings.append_missing(
                feed_files.good_lines(parsed_df), _LINE_KEY, among=date_filter
            )
            quarantine.append_missing(
                feed_files.get_rejected_lines(parsed_df), _LINE_KEY, among=date_filter
            )

    lines_df = stream.spark.readStream.options(
        recursiveFileLookup=True, **stream.options
    ).text(landing_dir)
    return stream.start(
        feed_files.add_file_metadata(lines_df, landing_dir), process_batch
    )
