"""Executor-side helpers for ragged arrays, stored as flat values plus row start offsets."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

ArrowColumn = pa.Array | pa.ChunkedArray
RaggedArray = tuple[np.ndarray, np.ndarray]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def take_rows(
    values: np.ndarray, offsets: np.ndarray, row_indices: np.ndarray
) -> RaggedArray:
    """Select rows by index, in the order given."""
    lengths = np.diff(offsets)[row_indices]
    return values[ranges(offsets[row_indices], lengths)], lengths_to_offsets(lengths)


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def iter_row_ranges(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield row ranges of at most ``max_values`` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


def iter_column_slices(column: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Split a string or binary column into slices of up to ``max_bytes``, keeping rows whole."""
    lengths = pc.binary_length(column).fill_null(0).to_numpy()
    return (
        slice(start, end)
        for start, end in iter_row_ranges(lengths_to_offsets(lengths), max_bytes)
    )


def combine_chunks(column: ArrowColumn) -> pa.Array:
    """Return the column as a single contiguous array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each row into one binary value, which Spark transfers as opaque bytes."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32())
    buffers = [
        None,
        byte_offsets.buffers()[1],
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_rows(column: ArrowColumn, dtype: np.dtype | type = np.uint8) -> RaggedArray:
    """Unpack the output of `pack_rows`. Strings become UTF-8 bytes and nulls become empty rows."""
    filled = combine_chunks(column).cast(pa.large_binary()).fill_null(b"")
    if not len(filled):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = filled.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(filled) + 1, 8 * filled.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def compress_values(column: pa.Array) -> pa.Array:
    """Compress each binary value with Zstandard, which shrinks text more than the shuffle codec."""
    compress = zstandard.ZstdCompressor(level=1).compress
    return pa.array(map(compress, column.to_pylist()), pa.binary())


def decompress_values(column: ArrowColumn) -> pa.Array:
    """Decompress the output of `compress_values`, preserving nulls."""
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [value and decompress(value) for value in column.to_pylist()], pa.binary()
    )


def flatten(column: ArrowColumn) -> RaggedArray:
    """Return the flat values and row offsets of a column of numeric lists."""
    lists = combine_chunks(column)
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts. ``codes`` indexes into ``distinct``."""

    codes: np.ndarray
    offsets: np.ndarray
    distinct: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )


def split_words(texts: ArrowColumn) -> TokenizedTexts:
    """Split texts on ASCII whitespace. A null text has no words."""
    trimmed = pc.ascii_trim_whitespace(combine_chunks(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    offsets = lengths_to_offsets(word_lists.value_lengths().fill_null(0).to_numpy())
    return TokenizedTexts(encoded.indices.to_numpy(), offsets, encoded.dictionary)
