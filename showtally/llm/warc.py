"""A validating streaming reader and a deduplicating writer for WARC 1.1 archives with one gzip member per record.

Each task streams one archive at a time. It decompresses each member in bounded chunks, frames the record by its
``Content-Length`` and verifies the block and payload digests, so it holds at most one record and one batch in memory.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from showtally.llm.files import create_output_folder, open_file, publishing
from showtally.operators.tuning import prepare_for_skew_join
from showtally.scratch import materialize

MIN_REVISIT_BYTES = 100

RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to_id": pa.string(),
        "page_id": pa.int64(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
        "fault": pa.string(),
    }
)

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNKNOWN_DATE = "1970-01-01T00:00:00Z"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WINDOW = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 14
_INFLATE_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    time_col: str | None = None,
) -> int:
    """Write one WARC record per page to ``folder``, which must be empty, and return the record count.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response
    and its duplicates as revisits. Smaller payloads, rows tied for the smallest id and rows with a null id are always
    responses. A null payload is written as empty, a null URL as ``about:blank`` and a missing timestamp as the Unix
    epoch. Other columns are ignored, and empty input produces no archives. Each task writes one archive, which becomes
    visible only once it is complete.
    """
    uri = create_output_folder(pages.sparkSession, folder)
    captures_df = pages.select(
        F.col(id_col).cast("long").alias("page_id"),
        F.col(url_col).alias("url"),
        (F.col(time_col) if time_col else F.lit(None)).cast("timestamp").alias("time"),
        F.coalesce(F.col(payload_col).cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.unhex(F.sha2("payload", 256)))
    by_digest = captures_df.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    originals_df = by_digest.agg(
        F.min("page_id").alias("original"), F.count("*").alias("copies")
    ).where("copies > 1")
    utc_time = F.convert_timezone(
        F.current_timezone(), F.lit("UTC"), F.col("time").cast("timestamp_ntz")
    )
    records_df = captures_df.join(
        materialize(originals_df.drop("copies"), "originals"), "digest", "left"
    ).select(
        "page_id",
        "url",
        F.date_format(utc_time, "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        "payload",
        "digest",
        "original",
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        record_count = 0
        with publishing(
            uri, f"part-{TaskContext.get().partitionId():08d}.warc.gz"
        ) as sink:
            for batch in chain([first_batch], batches):
                for page in zip(*(column.to_pylist() for column in batch.columns)):
                    sink.write(zlib.compress(_format_record(*page), wbits=_GZIP_WINDOW))
                record_count += len(batch)
        yield pa.record_batch({"records": [record_count]})

    return (
        records_df.mapInArrow(write_partition, "records long")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def read_warc(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files under ``folder`` into a DataFrame with ``RECORD_SCHEMA``.

    ``payload`` is the block without HTTP headers, and ``payload_digest`` is the declared digest in lowercase hex.
    A corrupt record raises an error. If ``strict`` is false, it instead becomes a row with the error in ``fault``, and
    reading resumes at the next gzip member. A folder with no archives returns no rows.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for uri in chain.from_iterable(
            batch["file_path"].to_pylist() for batch in batches
        ):
            with open_file(uri) as source:
                for record in read_records(source):
                    if strict and record.get("fault"):
                        raise ValueError(
                            f"{uri} is damaged at byte {record['offset']}: {record['fault']}."
                        )
                    buffer.append(record | {"file": uri})
                    buffered_bytes += len(record.get("payload", b"")) + 1024
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    # Spark only lists the archives and assigns them to partitions by size; file contents are not read here.
    archives_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    return archives_df.select("_metadata.file_path").mapInArrow(
        read_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def build_capture_index(records: DataFrame) -> DataFrame:
    """Return response and revisit records with ``payload_bytes`` and, for revisits, the page id in ``refers_to``.

    Revisits get both values from the response matching their referenced record id and digest, or null if none matches.
    """
    captures_df = records.where(F.col("record_type").isin("response", "revisit"))
    metadata_df = materialize(
        captures_df.withColumn("own_bytes", F.length("payload").cast("long")).drop(
            "payload"
        ),
        "captures",
    )
    is_response = F.col("record_type") == "response"
    grouped_responses = metadata_df.where(is_response).groupBy(
        F.col("record_id").alias("refers_to_id"), "payload_digest"
    )
    originals_df = grouped_responses.agg(
        F.min("page_id").alias("refers_to"), F.min("own_bytes").alias("payload_bytes")
    )
    resolved_df = metadata_df.join(
        prepare_for_skew_join(originals_df), ["refers_to_id", "payload_digest"], "left"
    )
    payload_bytes = F.when(is_response, F.col("own_bytes")).otherwise(
        F.col("payload_bytes")
    )
    return resolved_df.withColumn("payload_bytes", payload_bytes).drop("own_bytes")


def read_records(source: BinaryIO) -> Iterator[dict]:
    """Yield the records of a seekable archive in order. Corrupt records have an error message in ``fault``."""
    reader = _GzipMemberReader(source)
    while reader.advance():
        try:
            yield {"offset": reader.offset} | _record_to_row(
                *_parse_member(reader.inflate())
            )
        except (zlib.error, _FramingError) as error:
            yield {"offset": reader.offset, "fault": str(error)}
            reader.resynchronise()


class _FramingError(Exception):
    """Raised when a gzip member does not contain exactly one WARC record."""


class _GzipMemberReader:
    """A cursor over the gzip members of a file."""

    def __init__(self, source: BinaryIO):
        self._source = source
        self._unread = b""
        self.offset = 0

    def advance(self) -> bool:
        """Start the next member at the current position. Return ``False`` at end of file."""
        self._unread = self._unread or self._source.read(_READ_BYTES)
        self.offset = self._source.tell() - len(self._unread)
        return bool(self._unread)

    def inflate(self) -> Iterator[bytes]:
        """Yield the current member's decompressed content in chunks of bounded size."""
        decompressor = zlib.decompressobj(_GZIP_WINDOW)
        while not decompressor.eof:
            compressed = self._unread or self._source.read(_READ_BYTES)
            chunk = decompressor.decompress(compressed, _INFLATE_BYTES)
            if not (compressed or chunk or decompressor.eof):
                raise _FramingError("the file ends inside the record")
            self._unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            yield chunk

    def resynchronise(self) -> None:
        """Seek to the first gzip header after the start of a corrupt member."""
        self._source.seek(self.offset + 1)
        window = b""
        while _GZIP_MAGIC not in window and (chunk := self._source.read(_READ_BYTES)):
            window = window[1 - len(_GZIP_MAGIC) :] + chunk
        self._unread = b"".join(window.partition(_GZIP_MAGIC)[1:])


def _parse_member(chunks: Iterator[bytes]) -> tuple[dict[str, str], bytes]:
    """Parse a gzip member's single record into its header fields, keyed by lowercase name, and its content block."""
    content = bytearray()
    fields = None
    content_length = 0
    for chunk in chunks:
        content += chunk
        if fields is None and (header_end := content.find(_BLANK_LINE)) >= 0:
            fields = _parse_header(content[:header_end].decode(errors="replace"))
            content_length = int(fields["content-length"])
            del content[: header_end + len(_BLANK_LINE)]
        if len(content) > content_length + _INFLATE_BYTES:
            break
    if fields is None:
        raise _FramingError("the header does not end")
    if content[content_length:] != _BLANK_LINE:
        raise _FramingError("the block does not end at its Content-Length")
    return fields, bytes(content[:content_length])


def _parse_header(header: str) -> dict[str, str]:
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header).split("\r\n")
    fields = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in lines)
    }
    if not version.startswith("WARC/") or not re.fullmatch(
        r"[0-9]{1,18}", fields.get("content-length", "")
    ):
        raise _FramingError("the header lacks a WARC version or a Content-Length")
    return fields


def _record_to_row(fields: dict[str, str], block: bytes) -> dict:
    """Verify a record's digests and convert it to a row.

    A revisit's payload digest is not verified because it describes a payload stored in another record.
    """
    http_headers, payload = None, block
    if fields.get("content-type", "").lower().startswith("application/http"):
        raw_headers, *body = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
        http_headers = raw_headers.decode("latin-1")
        payload = b"".join(body)
    block_digest, payload_digest = (
        _parse_digest(fields.get(f"warc-{part}-digest"))
        for part in ("block", "payload")
    )
    error_message = None
    if not _digest_matches(block_digest, block):
        error_message = "the block digest does not match"
    elif fields.get("warc-type") != "revisit" and not _digest_matches(
        payload_digest, payload
    ):
        error_message = "the payload digest does not match"
    id_match = re.fullmatch(r"-?[0-9]{1,19}", fields.get("page-id", ""))
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
        "page_id": (
            int(id_match[0])
            if id_match and -(1 << 63) <= int(id_match[0]) < 1 << 63
            else None
        ),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "http_headers": http_headers,
        "payload": payload,
        "payload_digest": payload_digest and payload_digest[1].hex(),
        "fault": error_message,
    }


def _parse_digest(digest_header: str | None) -> tuple[str, bytes] | None:
    """Parse a hex or Base32 digest into ``(algorithm, value)``. Invalid digests get an empty value that never matches."""
    if digest_header is None:
        return None
    label, _, value = digest_header.partition(":")
    algorithm = label.lower().replace("sha-", "sha")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except (ValueError, TypeError):
        return algorithm, b""


def _digest_matches(expected: tuple[str, bytes] | None, content: bytes) -> bool:
    return (
        expected is None
        or bool(expected[1])
        and hashlib.new(expected[0], content).digest() == expected[1]
    )


def _make_record_id(page_id: int | None, digest: bytes) -> str:
    """Return a deterministic record id, so revisits can derive their response's id and task retries are idempotent."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}.{digest.hex()}').urn}>"


def _format_record(
    page_id: int | None,
    url: str | None,
    date: str | None,
    payload: bytes,
    digest: bytes,
    original_id: int | None,
) -> bytes:
    is_revisit = None not in (page_id, original_id) and page_id != original_id
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    block = http_headers + _BLANK_LINE + (b"" if is_revisit else payload)
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _make_record_id(page_id, digest),
        "WARC-Date": date or _UNKNOWN_DATE,
        "WARC-Target-URI": re.sub(
            r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
        ),
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _make_record_id(original_id, digest) if is_revisit else None,
        "WARC-Payload-Digest": f"sha256:{digest.hex()}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
