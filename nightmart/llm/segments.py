"""Split texts into segments: runs of adjacent windows that share the same anchor.

A window is a fixed number of consecutive bytes, and its anchor (minimizer) is its half-length
substring with the lowest hash. Equal windows have equal anchors, and adjacent windows usually do.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from nightmart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_rows,
    ranges,
    find_run_offsets,
    unpack_rows,
)

# Text is hashed and indexed in blocks of this many bytes, small enough to fit in the CPU cache.
BLOCK_BYTES = 1 << 16
# Cap the windows per segment so that an anchor's segments fit in one indexable block.
_MAX_WINDOWS = 256


class Shard(NamedTuple):
    """A shard's rows in deterministic order, with their texts concatenated into one buffer."""

    rows: pa.Table
    text: np.ndarray
    offsets: np.ndarray

    @staticmethod
    def of(documents: pa.Table) -> "Shard":
        rows = documents.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        return Shard(rows, *unpack_rows(rows["text"]))

    def row_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, positions, "right") - 1

    def doc_ids(self) -> np.ndarray:
        """Return the non-null document ids. Rows with a null id sort last."""
        return self.rows["doc_id"].drop_null().to_numpy().astype(np.int64)


class Segments(NamedTuple):
    """Runs of windows in a shard's text, each with a hash used as its partition key."""

    starts: np.ndarray
    windows: np.ndarray
    keys: np.ndarray

    def take(self, selection: np.ndarray) -> "Segments":
        return Segments(*(field[selection] for field in self))

    def bytes_in(self, text: np.ndarray, window_size: int) -> pa.Array:
        lengths = self.windows + window_size - 1
        return pack_rows(
            text[ranges(self.starts, lengths)], lengths_to_offsets(lengths)
        )


def build_segments(shard: Shard, window_size: int) -> Segments:
    """Group adjacent windows into segments by anchor, skipping documents with a null id."""
    doc_offsets = shard.offsets[: len(shard.doc_ids()) + 1]
    anchor_bytes = window_size // 8 * 4
    last_window = doc_offsets[-1] - window_size
    # Windows between the two split points at a document's end cross into the next and are dropped.
    is_split = np.zeros(max(0, last_window + 1), bool)
    split_points = np.concatenate((doc_offsets, doc_offsets - window_size + 1))
    is_split[split_points[(split_points >= 0) & (split_points <= last_window)]] = True

    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.int64)]
    for block_start in range(0, last_window + 1, BLOCK_BYTES):
        block = shard.text[
            block_start : min(
                block_start + BLOCK_BYTES + window_size - 1, doc_offsets[-1]
            )
        ]
        anchor_positions = _find_anchor_positions(block, window_size, anchor_bytes)
        is_start = is_split[block_start : block_start + BLOCK_BYTES] | (
            np.diff(anchor_positions, prepend=-1) != 0
        )
        local_starts = np.flatnonzero(is_start)
        starts.append(block_start + local_starts)
        anchors.append(block_start + anchor_positions[local_starts])
    starts = np.concatenate(starts)
    keys = hash_substrings(shard.text, np.concatenate(anchors), anchor_bytes)

    # Merge runs of equal keys: in periodic text the anchor moves each period but keeps its value.
    run_offsets = find_run_offsets(keys, np.cumsum(is_split[starts]))
    run_start = np.repeat(starts[run_offsets[:-1]], np.diff(run_offsets))
    first_indices = find_run_offsets(run_start, (starts - run_start) // _MAX_WINDOWS)[
        :-1
    ]
    starts = starts[first_indices]
    keys = keys[first_indices]
    segments = Segments(starts, np.diff(starts, append=last_window + 1), keys)
    return segments.take(
        starts + window_size <= shard.offsets[shard.row_at(starts) + 1]
    )


def _find_anchor_positions(
    text: np.ndarray, window_size: int, anchor_bytes: int
) -> np.ndarray:
    """Return the position of each window's leftmost lowest-hash substring of ``anchor_bytes``."""
    words = np.ndarray(len(text) - 3, "<u4", text, strides=1).copy()
    n_substrings = len(text) - anchor_bytes + 1
    hashes = np.zeros(n_substrings, np.uint32)
    for offset in range(0, anchor_bytes, 4):
        hashes += words[offset : offset + n_substrings]
        hashes *= np.uint32(0x9E3779B1)
    rolling_min = hashes.astype(np.int64) << 31 | np.arange(n_substrings)
    n_covered = 1
    n_candidates = window_size - anchor_bytes + 1
    while n_covered < n_candidates:
        step = min(n_covered, n_candidates - n_covered)
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        n_covered += step
    return rolling_min & 0x7FFFFFFF


def hash_substrings(text: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of the ``length`` bytes at each start offset."""
    words = np.ndarray(max(0, len(text) - 7), "<u8", text, strides=1)
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(hashes + words[starts + min(offset, length - 8)])
    return hashes
