"""Read and write web archive (WARC) files.

Spark lists the files and distributes them across tasks. A task streams each of its files in a
single pass (see `warc_format`), so memory usage is independent of archive size.
"""

import io
import itertools
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightmart.files import Folder
from nightmart.llm.warc_format import (
    Record,
    serialize_record,
    parse_digest,
    read_records,
    format_sha1_digest,
)
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import make_unique_column_name
from nightmart.workspace import materialize

PAGE_ID_HEADER = "Page-ID"

_RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, url string,"
    " headers map<string, string>, http_headers binary, payload binary, payload_digest string,"
    " error string"
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 4 << 20


def read_archives(
    spark: SparkSession,
    path: str,
    strict: bool = False,
    max_block_bytes: int = 1 << 30,
    pattern: str = "*.warc.gz",
) -> DataFrame:
    """Read the archives at ``path`` into one row per record, verifying digests.

    ``file``, ``offset`` and ``length`` locate a record's gzip member. ``payload`` is the de-chunked
    body of an HTTP record, or the whole block otherwise; content encodings such as gzip are not
    decoded. ``payload_digest`` is the declared digest in hexadecimal.

    A corrupt record produces a row with an ``error`` and reading continues; with ``strict`` it
    fails the job. A folder with no archives returns an empty DataFrame.

    Files are streamed through Arrow. If Arrow can't access the file system, Spark loads each file
    in full, which limits files to 2 GB.
    """
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for archive in _iter_rows(batches):
            with _open(archive) as file:
                for record in read_records(file, max_block_bytes):
                    if strict and record.error:
                        raise ValueError(
                            f"{archive['path']} at {record.offset}: {record.error}"
                        )
                    rows.append(_record_to_row(archive["path"], record))
                    batch_bytes += record.length + len(record.payload or b"")
                    if batch_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, batch_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.load(
        path, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    columns = (
        ["path"] if _arrow_reaches(Folder(spark, path).path) else ["path", "content"]
    )
    return files.select(*columns).mapInArrow(read_partition, schema)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    level: int = 4,
) -> DataFrame:
    """Write one record per page to an empty folder; return each ``file`` and its ``records`` count.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored. Identical payloads
    of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a
    response and the others as revisits of it. Rows tied for the largest id are all responses, and
    null ids sort lowest. Null HTML becomes an empty payload, a null URL becomes ``about:blank``,
    and empty input writes no files.

    Each task writes one archive to a temporary file and renames it on completion, so a retried task
    overwrites its earlier attempt. Only digests are grouped, and payloads aren't shuffled as long
    as the set of duplicate digests is small enough to broadcast.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.names():
        raise FileExistsError(f"{output_folder.path} is not empty")
    output_path = output_folder.path
    fs, root = _resolve_file_system(output_path)
    fs.create_dir(root)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (_serialize_page(page, date, level) for page in _iter_rows(batches))
        if (first := next(members, None)) is None:
            return
        fs, root = _resolve_file_system(output_path)
        file_name = f"pages-{TaskContext.get().partitionId():06d}.warc.gz"
        temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            for count, member in enumerate(itertools.chain([first], members), start=1):
                file.write(member)
        fs.move(temp_path, f"{root}/{file_name}")
        yield pa.record_batch(
            {"file": [f"{output_path}/{file_name}"], "records": [count]}
        )

    captures = _with_originals(pages, min_revisit_bytes)
    return materialize(
        captures.mapInArrow(write_partition, "file string, records long")
    )


def resolve_revisits(records: DataFrame, columns: list[str]) -> DataFrame:
    """Add an ``original`` struct holding ``columns`` of the record that each revisit refers to.

    ``records`` needs ``record_type``, ``record_id`` and ``headers``, and is scanned more than once.
    """
    records, join_key = records.drop("original"), make_unique_column_name(
        "target", records
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.where(is_revisit).withColumn(
        join_key, col("headers")["warc-refers-to"]
    )
    originals = (
        records.where(~is_revisit)
        .select(col("record_id").alias(join_key), struct(*columns).alias("original"))
        .dropDuplicates([join_key])
    )
    resolved = lookup_join(revisits, originals, [join_key]).drop(join_key)
    return records.where(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page's ``capture``, ``payload`` and, for revisits, the ``original`` capture."""
    payload = coalesce(col("html").cast("binary"), lit(b""))
    capture = struct("page_id", coalesce("url", lit("about:blank")).alias("url"))
    captures = pages.select(
        capture.alias("capture"),
        payload.alias("payload"),
        unhex(sha2(payload, 256)).alias("content"),
    )
    originals = materialize(
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("capture").alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
    )
    original = when(_is_earlier(col("capture"), col("original")), col("original"))
    return lookup_join(captures, originals, ["content"]).select(
        "capture", "payload", original.alias("original")
    )


def _is_earlier(capture: Column, latest: Column) -> Column:
    return ~capture["page_id"].eqNullSafe(latest["page_id"])


def _serialize_page(page: dict, date: str, level: int) -> bytes:
    capture = page["capture"]
    payload = page["payload"]
    original = page["original"]
    digest = format_sha1_digest(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        b"Content-Length: %d\r\n\r\n" % len(payload)
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(capture, date, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(capture["url"], _URL_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: capture["page_id"],
    }
    if not original:
        return serialize_record(headers, http_headers + payload, level)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, date, digest),
        "WARC-Refers-To-Target-URI": quote(original["url"], _URL_PUNCTUATION),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(headers | revisit_headers, http_headers, level)


def _make_record_id(capture: dict, date: str, digest: str) -> str:
    """Build a deterministic record id, so a revisit can be written independently of its original."""
    name = f"{capture['url']} {capture['page_id']} {date} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def _record_to_row(path: str, record: Record) -> dict:
    digest = parse_digest(record.headers.get("warc-payload-digest", ""))
    return record._asdict() | {
        "file": path,
        "record_type": record.headers.get("warc-type"),
        "record_id": record.headers.get("warc-record-id"),
        "url": record.headers.get("warc-target-uri"),
        "payload_digest": digest[1].hex() if digest else None,
    }


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), 256):
            yield from batch.slice(offset, 256).to_pylist()


def _open(archive: dict) -> BinaryIO:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    fs, path = _resolve_file_system(archive["path"])
    return io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES)


def _resolve_file_system(hadoop_path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop path string, which is not URL-encoded, to an Arrow file system and path."""
    scheme, _, rest = hadoop_path.partition(":")
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, '/:@')}"
    )


def _arrow_reaches(hadoop_path: str) -> bool:
    try:
        _resolve_file_system(hadoop_path)
    except (OSError, pa.ArrowException):
        return False
    return True
