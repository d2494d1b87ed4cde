"""Read and validate the daily point-of-sale CSV exports delivered by the hubs.

Files are loaded as a table of numbered lines, so a large file is parsed in parallel and every rejected
line can be traced to its file and line number.
"""

import posixpath
import re
from datetime import date
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from showtally.dates import ALL_DATES, DateRange
from showtally.functions.csv_text import field_value, split_fields
from showtally.functions.predicates import all_of, all_not_null
from showtally.functions.times import parse_timestamp
from showtally.operators.tuning import broadcast_if_small, evaluate_once
from showtally.schemas import FEED_LINES, LOCAL_TIME, SCREENING_FIELDS, require_columns
from showtally.scratch import materialize

# Maps the feed's CSV headers to column names.
HEADER_TO_COLUMN = {
    "影院": "pos_cinema",
    "影厅": "hall",
    "影片": "film_raw",
    "场次时间": "session_ts",
    "场次状态": "session_status",
    "人数": "people",
    "总座位数": "seats",
    "票房": "bo",
    "上座率": "feed_occupancy",
    "场次特征": "film_feature",
    "数据获取时间": "fetched_at",
    "是否最新": "is_latest",
}

# Normalizes the feed's active statuses; any other status passes through unchanged.
STATUS_MAPPING = {"开启": "open", "已计划": "planned", "已批准": "approved"}

# Daily file name pattern. Files dated before ARCHIVE_CUTOFF_DATE belong in their hub's archive folder.
DAILY_FILE_PATTERN = r"(?:\A|/)SessionRevenue_(?!0000)(\d{4})(\d\d)(\d\d)\.csv\z"
ARCHIVE_FOLDER = "reexport"
ARCHIVE_CUTOFF_DATE = date(2020, 8, 5)

# Validation errors for lines in a file with a valid header, in the order they are checked.
LINE_ERROR_CODES = ("wrong_width", "bad_time", "bad_number")

_BOM_PATTERN = r"\A\x{FEFF}"
_TIMESTAMP_COLUMNS = ("session_ts", "fetched_at")
_INTEGER_PATTERN = r"\A-?\d{1,15}\z"
_NUMERIC_PATTERNS = {
    "people": _INTEGER_PATTERN,
    "seats": _INTEGER_PATTERN,
    "bo": r"\A-?\d{1,15}(?:\.\d\d?)?\z",
}


def read_feed_lines(
    spark: SparkSession, location: str, dates: DateRange = ALL_DATES
) -> DataFrame:
    """Read a feed as numbered lines, from a ``.parquet`` table or a folder with one subfolder per hub.

    ``dates`` filters on the date in the file name; when reading a folder, non-matching files are never opened.
    """
    if not _is_parquet_table(location):
        text_df = spark.read.text(location, recursiveFileLookup=True).filter(
            _file_name_matches_dates("_metadata.file_name", dates)
        )
        return add_line_numbers(add_file_metadata(text_df, location))
    lines_df = spark.read.parquet(location)
    require_columns(lines_df, FEED_LINES, "feed_lines")
    return lines_df.select(FEED_LINES.names).filter(
        _file_name_matches_dates("file_path", dates)
    )


def list_files(spark: SparkSession, location: str) -> DataFrame:
    """Return one row per feed file, with ``snapshot_date`` set for daily files. File contents are not read."""
    if _is_parquet_table(location):
        paths_df = read_feed_lines(spark, location).select("file_path").distinct()
    else:
        paths_df = spark.read.load(
            location, "binaryFile", recursiveFileLookup=True
        ).select(_relative_file_path(location))
    return paths_df.withColumn("snapshot_date", evaluate_once(parse_file_date()))


def _is_parquet_table(location: str) -> bool:
    return location.rstrip("/").endswith(".parquet")


def _file_name_matches_dates(path_column: str, dates: DateRange) -> Column:
    if dates == ALL_DATES:
        return F.lit(True)
    lower_bound, upper_bound = (
        str(day).replace("-", "")
        for day in (dates.first or date.min, dates.last or date.max)
    )
    return F.regexp_extract(path_column, r"_(\d{8})[^/]*\z", 1).between(
        lower_bound, upper_bound
    )


def _relative_file_path(folder: str) -> Column:
    root = re.sub(r"\A(?:\.{0,2}/)+", "", posixpath.normpath(urlparse(folder).path))
    decoded_path = F.url_decode(
        F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B"))
    )
    return F.regexp_replace(decoded_path, rf"\A.*?/\Q{root}\E/", "").alias("file_path")


def add_file_metadata(text_df: DataFrame, folder: str) -> DataFrame:
    """Return each text line with its file path relative to ``folder``, ``block`` offset and file modification time."""
    return text_df.select(
        _relative_file_path(folder),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("_metadata.file_modification_time").cast(LOCAL_TIME).alias("landed_at"),
        F.col("value").alias("line"),
    )


def add_line_numbers(df: DataFrame) -> DataFrame:
    """Add ``line_no`` to lines still in scan order: the position in the block plus the line count of earlier blocks."""
    lines_df = materialize(
        df.withColumn("scan_no", F.monotonically_increasing_id()), "feed-lines"
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("block")
    offsets_df = (
        lines_df.groupBy("file_path", "block")
        .agg(F.count("*").alias("lines"), F.max("scan_no").alias("last_scan_no"))
        .select(
            "file_path",
            "block",
            (F.sum("lines").over(cumulative_window) - F.col("last_scan_no")).alias(
                "shift"
            ),
        )
    )
    return lines_df.join(broadcast_if_small(offsets_df), ["file_path", "block"]).select(
        "file_path",
        (F.col("scan_no") + F.col("shift")).alias("line_no"),
        "line",
        "landed_at",
    )


def parse_file_date(path_column: str = "file_path") -> Column:
    """Parse the date from a daily file's name; return null for any other file."""
    return F.concat_ws(
        "-",
        *[
            F.regexp_extract(path_column, DAILY_FILE_PATTERN, group)
            for group in (1, 2, 3)
        ],
    ).try_cast("date")


def is_in_expected_folder(archived_before: date = ARCHIVE_CUTOFF_DATE) -> Column:
    """Check that a daily file is in the expected folder for its ``snapshot_date``. Copies elsewhere are stale."""
    path = F.col("file_path")
    in_archive = path.rlike(rf"\A[^/]+/{ARCHIVE_FOLDER}/[^/]+\z")
    in_hub_root = path.rlike(r"\A[^/]+/[^/]+\z")
    return F.when(F.col("snapshot_date") < archived_before, in_archive).otherwise(
        in_hub_root
    )


def _parse_headers(lines_df: DataFrame) -> DataFrame:
    """Return the date, field count (``width``) and known column ``positions`` of each file with a valid header."""
    line_without_bom = F.regexp_replace("line", _BOM_PATTERN, "")
    headers_df = lines_df.filter(F.col("line_no") == 1).select(
        "file_path",
        evaluate_once(F.transform(split_fields(line_without_bom), field_value)).alias(
            "names"
        ),
    )
    known_headers = F.filter("names", lambda name: name.isin(*HEADER_TO_COLUMN))
    return headers_df.filter(
        F.sort_array(known_headers) == F.lit(sorted(HEADER_TO_COLUMN))
    ).select(
        "file_path",
        parse_file_date().alias("snapshot_date"),
        F.size("names").alias("width"),
        F.array(
            *[
                F.array_position("names", header).cast("int")
                for header in HEADER_TO_COLUMN
            ]
        ).alias("positions"),
    )


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Parse each line into typed screening columns, adding ``snapshot_date`` and validation error codes.

    ``file_fault`` is ``not_daily_file``, ``bad_header`` or null. ``line_fault`` is one of ``LINE_ERROR_CODES`` or
    null, and is meaningful only after line 1 and where ``good_header`` is true.
    """
    split_df = lines_df.join(
        broadcast_if_small(_parse_headers(lines_df)), "file_path", "left"
    ).withColumn("fields", evaluate_once(split_fields(F.col("line"))))
    extracted_df = split_df.withColumns(
        {
            name: field_value(F.try_element_at("fields", F.col("positions")[index]))
            for index, name in enumerate(HEADER_TO_COLUMN.values())
        }
    )
    status = F.col("session_status")
    typed_df = extracted_df.withColumns(
        {
            **{name: parse_timestamp(F.col(name)) for name in _TIMESTAMP_COLUMNS},
            **{
                name: F.col(name).try_cast(SCREENING_FIELDS[name])
                for name in _NUMERIC_PATTERNS
            },
            "session_status": F.coalesce(
                *[
                    F.when(status == raw, normalized)
                    for raw, normalized in STATUS_MAPPING.items()
                ],
                status,
            ),
            "plain_numbers": all_of(
                F.col(name).isNull() | F.col(name).rlike(pattern)
                for name, pattern in _NUMERIC_PATTERNS.items()
            ),
            "snapshot_date": F.coalesce("snapshot_date", parse_file_date()),
            "good_header": all_not_null("width"),
        }
    )
    checks = (
        F.array_size("fields").eqNullSafe(F.col("width")),
        all_not_null(*_TIMESTAMP_COLUMNS),
        F.col("plain_numbers"),
    )
    line_error = F.coalesce(
        *[
            F.when(~check, code)
            for code, check in zip(LINE_ERROR_CODES, checks, strict=True)
        ]
    )
    file_error = F.when(~all_not_null("snapshot_date"), "not_daily_file").when(
        ~F.col("good_header"), "bad_header"
    )
    return typed_df.select(
        *lines_df.columns,
        "snapshot_date",
        *SCREENING_FIELDS,
        "good_header",
        file_error.alias("file_fault"),
        line_error.alias("line_fault"),
    )


def good_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the screening records: data lines of daily files that pass validation."""
    is_valid = (
        (F.col("line_no") > 1)
        & F.col("file_fault").isNull()
        & F.col("line_fault").isNull()
    )
    return parsed_df.filter(is_valid).drop(
        "line", "good_header", "file_fault", "line_fault"
    )


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the data lines that fail validation, with their raw text and rejection ``reason``."""
    with_reason_df = parsed_df.select(
        *FEED_LINES.names,
        "snapshot_date",
        F.coalesce("file_fault", "line_fault").alias("reason"),
    )
    return with_reason_df.filter((F.col("line_no") > 1) & all_not_null("reason"))


def get_rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files that fail file-level validation, with their rejection ``reason``."""
    rejected_df = parsed_df.filter(all_not_null("file_fault"))
    return rejected_df.select(
        "file_path", "snapshot_date", F.col("file_fault").alias("reason")
    ).distinct()


def summarize_file_health(parsed_df: DataFrame) -> DataFrame:
    """Return one row per file with its name and header validity and its line counts by error code."""
    is_data_line = F.col("line_no") > 1
    is_checked = is_data_line & F.col("good_header")
    file_stats_df = parsed_df.groupBy(
        "file_path", all_not_null("snapshot_date").alias("daily_file"), "good_header"
    ).agg(
        F.count_if(is_data_line).alias("data_lines"),
        *[
            F.count_if(is_checked & (F.col("line_fault") == code)).alias(code)
            for code in LINE_ERROR_CODES
        ],
        F.count_if(is_checked & F.col("line_fault").isNull()).alias("good_lines"),
    )
    all_lines_valid = (F.col("good_lines") > 0) & (
        F.col("good_lines") == F.col("data_lines")
    )
    return file_stats_df.withColumn("clean", F.col("daily_file") & all_lines_valid)
