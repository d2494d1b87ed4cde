"""Test WARC round trips and reading third-party and corrupt files. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from showtally.llm.warc import build_capture_index, read_records, read_warc, write_warc
from tests.llm.corpus import create_partitioned_df
from tests.support import rows

PAGES_SCHEMA = "page_id long, url string, html string"


def build_warc_record(
    block: bytes, length: int | None = None, digest_of: bytes | None = None
) -> bytes:
    """Build a gzipped record as third-party tools do: WARC 1.0, a Base32 SHA-1 digest and a folded header line."""
    digest = base64.b32encode(
        hashlib.sha1(block if digest_of is None else digest_of).digest()
    )
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI:\r\n  http://example.org/\r\n"
    length_header = b"\r\nContent-Length: %d\r\n\r\n" % (
        len(block) if length is None else length
    )
    return gzip.compress(
        header
        + b"WARC-Block-Digest: sha1:"
        + digest
        + length_header
        + block
        + b"\r\n\r\n",
        mtime=0,
    )


def test_round_trip_deduplicates_payloads_and_preserves_all_pages(spark, tmp_path):
    warc_like_payload = "é\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" * 9
    large_payload = random.Random(1).randbytes(1_500_000).hex()
    payloads = [
        "x" * 99,
        "x" * 99,
        "é" * 50,
        "é" * 50,
        None,
        "",
        large_payload,
        large_payload,
        "\n\nstarts blank",
        *[warc_like_payload] * 30,
    ]
    pages = [
        (50 - i, f"http://example.org/{i}", html) for i, html in enumerate(payloads)
    ]
    assert write_warc(
        create_partitioned_df(spark, pages, PAGES_SCHEMA), tmp_path
    ) == len(pages)

    expected_index, expected_payloads = [], []
    for page_id, url, html in sorted(pages):
        data = (html or "").encode()
        first_id = min(
            other_id for other_id, _, other_html in pages if other_html == html
        )
        refers_to = first_id if len(data) >= 100 and first_id != page_id else None
        record_type = "response" if refers_to is None else "revisit"
        expected_index.append(
            (
                page_id,
                url,
                len(data),
                hashlib.sha256(data).hexdigest(),
                record_type,
                refers_to,
            )
        )
        expected_payloads.append((page_id, data if refers_to is None else b""))
    records_df = read_warc(spark, str(tmp_path))
    index_df = build_capture_index(records_df)
    assert (
        rows(
            index_df,
            "page_id",
            "url",
            "payload_bytes",
            "payload_digest",
            "record_type",
            "refers_to",
        )
        == expected_index
    )
    assert rows(records_df, "page_id", "payload") == expected_payloads
    for uri, offset in rows(index_df, "file", "offset")[::7]:
        bytes_from_offset = (tmp_path / uri.rpartition("/")[2]).read_bytes()[offset:]
        assert gzip.decompress(bytes_from_offset).startswith(b"WARC/1.1\r\n")


def test_handles_nulls_duplicate_rows_header_injection_and_column_collisions(
    spark, tmp_path
):
    body = "b" * 100
    noon = datetime(2024, 3, 10, 12, tzinfo=UTC)
    pages = [
        (1, None, body, None, 0),
        (1, None, body, None, 0),
        (None, "u", body, None, 0),
        (2, "a b\r\nX: y", body, noon, 0),
    ]
    write_warc(
        create_partitioned_df(
            spark, pages, f"{PAGES_SCHEMA}, seen timestamp, digest int"
        ),
        tmp_path / "a b",
        time_col="seen",
    )
    assert rows(
        build_capture_index(read_warc(spark, str(tmp_path))),
        "page_id",
        "url",
        "date",
        "refers_to",
    ) == [
        (None, "u", "1970-01-01T00:00:00Z", None),
        *[(1, "about:blank", "1970-01-01T00:00:00Z", None)] * 2,
        (2, "a%20b%0D%0AX:%20y", "2024-03-10T12:00:00Z", 1),
    ]


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(create_partitioned_df(spark, [], PAGES_SCHEMA), tmp_path) == 0
    assert rows(build_capture_index(read_warc(spark, str(tmp_path)))) == []


@pytest.mark.parametrize(
    ("damaged", "fault"),
    [
        (build_warc_record(b"body", length=3), "Content-Length"),
        (build_warc_record(b"body", length=9), "Content-Length"),
        (build_warc_record(bytes(9_000_000), length=1), "Content-Length"),
        (build_warc_record(b"body", digest_of=b"other"), "block digest"),
        (gzip.compress(b"HTTP/1.1 200 OK\r\n\r\n", mtime=0), "WARC version"),
        (gzip.compress(b"WARC/1.1", mtime=0), "does not end"),
        (build_warc_record(b"body")[:-8] + bytes(8), "data check"),
        (b"no gzip at all" * 3000, "header check"),
    ],
    ids=["short", "long", "bomb", "digest", "version", "header", "checksum", "garbage"],
)
def test_reader_reports_corrupt_record_and_continues(damaged, fault):
    valid_record = build_warc_record(b"good")
    first, corrupt, last = read_records(
        io.BytesIO(valid_record + damaged + valid_record)
    )
    assert (first["url"], first["payload"], first["fault"]) == (
        "http://example.org/",
        b"good",
        None,
    )
    assert corrupt["offset"] == len(valid_record) and fault in corrupt["fault"]
    assert last == first | {"offset": len(valid_record + damaged)}


def test_detects_payload_digest_mismatch():
    block = b"HTTP/1.1 200 OK\r\n\r\naltered"
    header = f"WARC/1.1\r\nContent-Type: application/http\r\nWARC-Payload-Digest: sha256:{'0' * 64}"
    raw_record = (
        f"{header}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )
    assert [
        record["fault"]
        for record in read_records(io.BytesIO(gzip.compress(raw_record)))
    ] == ["the payload digest does not match"]


def test_truncated_archive_raises_only_in_strict_mode(spark, tmp_path):
    (tmp_path / "cut.warc.gz").write_bytes(
        build_warc_record(b"good") + build_warc_record(b"lost")[:-20]
    )
    with pytest.raises(PythonException, match="ends inside the record"):
        read_warc(spark, str(tmp_path)).collect()
    assert rows(read_warc(spark, str(tmp_path), strict=False), "payload", "fault") == [
        (None, "the file ends inside the record"),
        (b"good", None),
    ]
