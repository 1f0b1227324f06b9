"""Parse and serialize WARC 1.1 records, each stored in its own gzip member."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

_GZIP_WBITS = 31
_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/"
_BLANK_LINE = b"\r\n\r\n"
_CHUNK_BYTES = 1 << 14
_MAX_HEADER_BYTES = 1 << 24
_DIGESTS = ("md5", "sha1", "sha256", "sha512")
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n|\Z")
_CHUNKED = re.compile(rb"(?im)^transfer-encoding:[^\n]*\bchunked[ \t]*\r?$")
_CHUNK_SIZE = re.compile(rb"(?:\A|\r?\n)([0-9A-Fa-f]{1,15})[ \t]*(?:;[^\n]*)?\r?\n")


class Record(NamedTuple):
    """A WARC record and its byte range in the file. Header names are lowercase."""

    offset: int
    length: int
    headers: dict[str, str]
    http_headers: bytes | None
    payload: bytes | None
    error: str | None


class _CorruptRecordError(Exception):
    """Raised when a gzip member doesn't contain exactly one well-formed record."""


def format_sha1_digest(content: bytes) -> str:
    """Return the SHA-1 digest in the ``sha1:<base32>`` format common in WARC headers."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def parse_digest(header_value: str) -> tuple[str, bytes] | None:
    """Parse a base32 or hex digest into its algorithm and bytes.

    Returns None for an unsupported algorithm. A malformed value is returned as empty bytes.
    """
    algorithm, _, value = header_value.partition(":")
    algorithm = algorithm.lower().replace("-", "")
    if algorithm not in _DIGESTS:
        return None
    digits = value.rstrip("=")
    try:
        if len(digits) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(digits)
        return algorithm, base64.b32decode(
            digits + "=" * (-len(digits) % 8), casefold=True
        )
    except ValueError:
        return algorithm, b""


def serialize_record(headers: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Serialize a record as one gzip member.

    Headers set to None are omitted; the content length and block digest are added.
    """
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(block),
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header_bytes = "\r\n".join(("WARC/1.1", *lines)).encode()
    return zlib.compress(
        b"".join((header_bytes, _BLANK_LINE, block, _BLANK_LINE)), level, _GZIP_WBITS
    )


def read_records(file: BinaryIO, max_block_bytes: int) -> Iterator[Record]:
    """Stream all records from a file, keeping one in memory at a time.

    A record with a digest mismatch is yielded in full, with ``error`` set. An unreadable byte range
    is yielded as an empty record with an ``error``, and reading resumes at the next valid member.
    """
    size = file.seek(0, io.SEEK_END)
    offset = file.seek(0)
    while offset < size:
        try:
            headers, block = _GzipMemberReader(file).record(max_block_bytes)
        except (_CorruptRecordError, zlib.error) as error:
            end = _find_next_record(file, offset + 1)
            yield Record(offset, end - offset, {}, None, None, str(error))
        else:
            end = file.tell()
            yield Record(offset, end - offset, headers, *_parse_block(headers, block))
        offset = file.seek(end)


class _GzipMemberReader:
    """Lazily decompresses the gzip member at the file's current position."""

    def __init__(self, file: BinaryIO):
        self._file = file
        self._inflater = zlib.decompressobj(_GZIP_WBITS)
        self._inflated = bytearray()

    def starts_like_a_record(self) -> bool:
        return self._inflate_to(len(_WARC_MAGIC)) and self._inflated.startswith(
            _WARC_MAGIC
        )

    def record(self, max_block_bytes: int) -> tuple[dict[str, str], bytes]:
        """Read the headers and block, leaving the file positioned at the end of the member."""
        if not self.starts_like_a_record():
            raise _CorruptRecordError("no WARC record")
        while (header_end := self._inflated.find(_BLANK_LINE)) < 0:
            if self._inflater.eof or len(self._inflated) > _MAX_HEADER_BYTES:
                raise _CorruptRecordError("the header doesn't end")
            self._inflate_to(2 * len(self._inflated) + 1024)
        headers = _parse_headers(self._inflated[:header_end].decode(errors="replace"))

        length = headers.get("content-length", "")
        if not (
            length.isdecimal() and len(length) < 20 and int(length) <= max_block_bytes
        ):
            raise _CorruptRecordError("the content length is missing or too large")
        start = header_end + len(_BLANK_LINE)
        end = start + int(length)
        self._inflate_to(end + len(_BLANK_LINE) + 1)
        if self._inflated[end:] != _BLANK_LINE:
            raise _CorruptRecordError("the content length doesn't match the record")
        self._file.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        return headers, bytes(memoryview(self._inflated)[start:end])

    def _inflate_to(self, size: int) -> bool:
        """Decompress until ``size`` bytes are buffered. Return False if the member ends first."""
        while len(self._inflated) < size and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._file.read(_CHUNK_BYTES)
            if not compressed:
                raise _CorruptRecordError("the file ends within a record")
            self._inflated += self._inflater.decompress(
                compressed, size - len(self._inflated)
            )
        return len(self._inflated) >= size


def _parse_headers(header_text: str) -> dict[str, str]:
    """Parse WARC headers, unfolding continuation lines and joining repeated headers with commas."""
    headers: dict[str, str] = {}
    for line in (
        header_text.replace("\r\n ", " ").replace("\r\n\t", " ").split("\r\n")[1:]
    ):
        name, _, value = line.partition(":")
        name = name.strip().lower()
        value = value.strip(" \t")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return headers


def _parse_block(
    headers: dict[str, str], block: bytes
) -> tuple[bytes | None, bytes, str | None]:
    """Return a block's HTTP headers, payload and digest mismatch error, if any.

    The standard computes the digest of a chunked body after de-chunking, but many crawlers hash
    the raw body instead. Either is accepted.
    """
    http_headers = None
    raw_body = block
    payload = block
    if headers.get("content-type", "").lower().startswith("application/http"):
        header_end, body_start = _HTTP_HEADER_END.search(block).span()
        http_headers = block[:header_end]
        raw_body = block[body_start:]
        payload = (
            _decode_chunked_body(raw_body)
            if _CHUNKED.search(http_headers)
            else raw_body
        )
    digest_inputs = {"block": [block]}
    is_partial = "warc-truncated" in headers or "warc-segment-number" in headers
    if headers.get("warc-type") != "revisit" and not is_partial:
        digest_inputs["payload"] = [payload, raw_body]
    for part, variants in digest_inputs.items():
        expected = parse_digest(headers.get(f"warc-{part}-digest", ""))
        if expected and all(
            hashlib.new(expected[0], data).digest() != expected[1] for data in variants
        ):
            return http_headers, payload, f"the {part} digest is wrong"
    return http_headers, payload, None


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding. A truncated or already decoded body is returned as is."""
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        if not (size := int(size_match[1], 16)):
            return b"".join(chunks)
        position = size_match.end() + size
        chunks.append(body[size_match.end() : position])
    return body


def _find_next_record(file: BinaryIO, offset: int) -> int:
    """Return the offset of the next gzip member that starts with the WARC magic bytes, or of EOF."""
    while True:
        file.seek(offset)
        chunk = file.read(_CHUNK_BYTES)
        if len(chunk) < len(_GZIP_MAGIC):
            return offset + len(chunk)
        magic_index = chunk.find(_GZIP_MAGIC)
        if magic_index < 0:
            offset += len(chunk) - len(_GZIP_MAGIC) + 1
            continue
        file.seek(offset + magic_index)
        try:
            if _GzipMemberReader(file).starts_like_a_record():
                return offset + magic_index
        except (_CorruptRecordError, zlib.error):
            pass
        offset += magic_index + 1
