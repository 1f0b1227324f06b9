"""All pages and archives in this module are synthetic. Some archives are deliberately corrupt."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PySparkException

from nightmart.llm import warc
from nightmart.llm.queries import archive_round_trip
from nightmart.llm.warc_format import serialize_record, read_records, format_sha1_digest
from tests.comparison import sorted_rows
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def record(block: bytes, **headers: str) -> bytes:
    return serialize_record({"WARC-Type": "resource", **headers}, block, 6)


def replace_in_gzip_member(member: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(member).replace(old, new))


def read(archive: bytes) -> list:
    return list(read_records(io.BytesIO(archive), 1 << 24))


def test_records_are_framed_by_length_and_not_by_content():
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n\r\n",
        record(b"inner"),
        random.Random(1).randbytes(300_000),
    ]
    members = [record(block) for block in blocks]
    archive = b"".join(members)
    records = read(archive)
    assert [(rec.payload, rec.error) for rec in records] == [
        (block, None) for block in blocks
    ]
    assert [archive[rec.offset :][: rec.length] for rec in records] == members


def test_parses_records_from_other_writers():
    digest = hashlib.sha256(b"body").hexdigest().encode()
    (parsed,) = read(
        gzip.compress(
            b"WARC/1.0\r\nwarc-type:response\r\nNote: two\r\n lines\r\nCONTENT-LENGTH: 23\r\n"
            b"Content-Type: application/http\r\n"
            b"WARC-Payload-Digest: SHA-256:" + digest + b"\r\n\r\n"
            b"HTTP/1.1 200 OK\r\n\r\nbody\r\n\r\n"
        )
    )
    assert (parsed.http_headers, parsed.payload, parsed.error) == (
        b"HTTP/1.1 200 OK",
        b"body",
        None,
    )
    assert parsed.headers["note"] == "two lines"


CHUNKED_HEAD = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\nServer: x\r\n\r\n"
CHUNKED_BODY = b"2;note=x\r\nbo\r\nA\r\ndy\r\n0\r\n\r\n!\r\n0\r\nTrailer: x\r\n\r\n"
DECODED_BODY = b"body\r\n0\r\n\r\n!"


def response(block: bytes, digest_input: bytes) -> bytes:
    headers = {
        "Content-Type": "application/http",
        "WARC-Payload-Digest": format_sha1_digest(digest_input),
    }
    return record(block, **headers)


@pytest.mark.parametrize(
    "block, digested, payload",
    [
        pytest.param(
            CHUNKED_HEAD + CHUNKED_BODY,
            DECODED_BODY,
            DECODED_BODY,
            id="digest of the joined chunks",
        ),
        pytest.param(
            CHUNKED_HEAD + CHUNKED_BODY,
            CHUNKED_BODY,
            DECODED_BODY,
            id="digest of the body as sent",
        ),
        pytest.param(
            CHUNKED_HEAD + DECODED_BODY,
            DECODED_BODY,
            DECODED_BODY,
            id="joined by the crawler",
        ),
        pytest.param(
            CHUNKED_HEAD + CHUNKED_BODY[:20],
            CHUNKED_BODY[:20],
            CHUNKED_BODY[:20],
            id="cut short",
        ),
        pytest.param(
            b"HTTP/1.1 200 OK\r\n\r\n" + CHUNKED_BODY,
            CHUNKED_BODY,
            CHUNKED_BODY,
            id="not chunked",
        ),
        pytest.param(
            b"HTTP/1.0 200 OK\nServer: x\n\n" + DECODED_BODY,
            DECODED_BODY,
            DECODED_BODY,
            id="line feeds",
        ),
        pytest.param(b"HTTP/1.1 304 Not Modified", b"", b"", id="no body"),
    ],
)
def test_extracts_http_payload_and_validates_digest(block, digested, payload):
    valid, mismatched = read(response(block, digested) + response(block, b"other"))
    assert (valid.payload, valid.error) == (payload, None)
    assert "payload digest" in mismatched.error


@pytest.mark.parametrize(
    "damaged, error",
    [
        (replace_in_gzip_member(record(b"body"), b"body", b"bodY"), "block digest"),
        (
            record(b"body", **{"WARC-Payload-Digest": format_sha1_digest(b"other")}),
            "payload digest",
        ),
        (
            replace_in_gzip_member(record(b"body"), b"Length: 4", b"Length: 3"),
            "doesn't match",
        ),
        (
            replace_in_gzip_member(record(b"body"), b"Length: 4", b"Length: 5"),
            "doesn't match",
        ),
        (
            replace_in_gzip_member(
                record(b"body"), b"Length: 4", b"Length: 99999999999"
            ),
            "too large",
        ),
        (gzip.compress(2 * gzip.decompress(record(b"body"))), "doesn't match"),
        (record(b"body")[:-6] + b"\xff" * 6, "incorrect"),
        (gzip.compress(b"WARC/1.1 without an end"), "doesn't end"),
        (gzip.compress(b"plain text"), "no WARC record"),
        (b"junk \x1f\x8b\x08 junk" * 3000, "header check"),
    ],
    ids=range(10),
)
def test_reports_corrupt_record_and_continues_reading(damaged, error):
    first, middle, last = read(record(b"first") + damaged + record(b"last"))
    assert (first.payload, last.payload, last.error) == (b"first", b"last", None)
    assert error in middle.error and middle.length == len(damaged)


def test_reads_complete_records_from_truncated_file():
    first, truncated = read(record(b"first") + record(b"second")[:-3])
    assert first.payload == b"first" and "ends within" in truncated.error


def test_round_trip_stores_duplicate_payloads_as_revisits(spark, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = generate_text(1, 300_000)
    rows = [
        (1, large, 9),
        (9, large, None),
        (9, large, None),
        (None, large, 9),
        (5, large, 9),
    ]
    rows += [
        (2, small, None),
        (3, small, None),
        (4, None, None),
        (6, "", None),
        (7, huge, None),
    ]
    urls = [
        "http://a.example/ü x\r\nWARC-Type: forged",
        None,
        "http://a.example/?q=1#top",
    ] * 4
    pages_df = spark.createDataFrame(
        [(n, url, html) for (n, html, _), url in zip(rows, urls)], PAGE_SCHEMA
    )
    with_conflicting_columns(pages_df).write.parquet(f"{tmp_path}/pages.parquet")
    expected = [
        (
            n,
            len(data),
            hashlib.sha1(data).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for n, html, refers_to in rows
        for data in [(html or "").encode()]
    ]
    actual = sorted_rows(archive_round_trip(spark, tmp_path))
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("streamed", [True, False])
def test_corrupt_record_returns_error_row_or_raises_in_strict_mode(
    spark, tmp_path, monkeypatch, streamed
):
    monkeypatch.setattr(warc, "_arrow_reaches", lambda _: streamed)
    (tmp_path / "100% odd name.warc.gz").write_bytes(b"junk" + record(b"body"))
    result = warc.read_archives(spark, str(tmp_path)).selectExpr(
        "payload", "error IS NULL"
    )
    assert sorted_rows(result) == [(b"body", True), (None, False)]
    with pytest.raises(PySparkException, match="at 0"):
        warc.read_archives(spark, str(tmp_path), strict=True).count()


def test_empty_input_writes_no_records_and_overwrite_is_rejected(spark, tmp_path):
    pages_df = spark.createDataFrame([], PAGE_SCHEMA)
    assert warc.write_archives(pages_df, f"{tmp_path}/new").count() == 0
    assert warc.read_archives(spark, f"{tmp_path}/new").count() == 0
    with pytest.raises(FileExistsError):
        warc.write_archives(pages_df, str(tmp_path))
