"""Byte-pair encoding and decoding by forced-boundary splitting.

If two adjacent bytes never occur together in a vocabulary token, no merge can join them, so the
text can be split there. The resulting fragments are short and repeat often. Each distinct fragment
is encoded once, in batches of thousands, and the results are concatenated. The ids match those of
the ``tokenizers`` library without special tokens added, truncation or padding.

Ids are stored as binary values of little-endian unsigned 32-bit integers, the format that training
loaders read. Neither direction shuffles, and a task processes a few megabytes of text at a time.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from nightmart.llm.arrays import (
    RaggedArray,
    iter_column_slices,
    lengths_to_offsets,
    pack_rows,
    take_rows,
    unpack_rows,
)
from nightmart.llm.vocabulary import NO_MERGE, Vocabulary

TOKEN_ID = np.dtype("<u4")
SLICE_BYTES = 2 << 20

# Vectorized merging is quadratic in fragment length, so longer fragments use a heap.
_MAX_VECTORIZED_LENGTH = 64


def encode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add the token ids of each full text as ``output_col``, replacing it if it exists.

    A null or empty text has no ids. Rows are encoded independently, so duplicates are preserved,
    other columns pass through and an empty input gives an empty result.
    """

    @arrow_udf("binary")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_column_slices(texts, SLICE_BYTES):
                yield pack_rows(*encode_texts(texts[row_slice], vocabulary))

    return documents.withColumn(output_col, encode_batches(text_col))


def decode(
    documents: DataFrame,
    vocabulary: Vocabulary,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Add the text decoded from each row's ids as ``output_col``, replacing it if it exists.

    A tokenizer with a byte-level decoder returns the original text; one without a decoder returns
    space-separated tokens. Added tokens are output verbatim, out-of-vocabulary ids are skipped,
    and null ids decode to an empty string.
    """

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for packed in batches:
            for row_slice in iter_column_slices(packed, SLICE_BYTES):
                yield decode_ids(*unpack_rows(packed[row_slice], TOKEN_ID), vocabulary)

    return documents.withColumn(output_col, decode_batches(ids_col))


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> RaggedArray:
    """Encode a batch of texts, returning the flat token ids and each text's start offset."""
    chunks = vocabulary.chunks(texts)
    symbols, word_offsets, word_to_chunk = vocabulary.symbols(chunks.distinct)
    boundaries = find_fragment_boundaries(symbols, word_offsets, vocabulary)
    fragments = pack_rows(symbols, boundaries).dictionary_encode()
    fragment_ids = _merge_fragments(
        *unpack_rows(fragments.dictionary, symbols.dtype), vocabulary
    )

    fragment_to_chunk = np.repeat(
        word_to_chunk, np.diff(np.searchsorted(boundaries, word_offsets))
    )
    ordered_fragments = fragments.indices.to_numpy()[
        np.argsort(fragment_to_chunk, kind="stable")
    ]
    ids, offsets = take_rows(*fragment_ids, ordered_fragments)
    chunk_offsets = offsets[
        lengths_to_offsets(
            np.bincount(fragment_to_chunk, minlength=len(chunks.distinct))
        )
    ]
    ids, offsets = take_rows(ids, chunk_offsets, chunks.codes)
    return ids, offsets[chunks.offsets]


def decode_ids(
    ids: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> pa.Array:
    """Decode each row of token ids to text."""
    is_known = ids < vocabulary.size
    if not is_known.all():
        ids = ids[is_known]
        offsets = lengths_to_offsets(is_known)[offsets]
    tokens = pa.ListArray.from_arrays(offsets, vocabulary.spellings.take(ids))
    if not vocabulary.decodes_bytes:
        return pc.binary_join(tokens, b" ").view(pa.string())
    joined = pc.binary_join(tokens, b"").to_pylist()
    return pa.array([raw.decode(errors="replace") for raw in joined], pa.string())


def find_fragment_boundaries(
    symbols: np.ndarray, word_offsets: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Return the offsets no token can span: word boundaries and symbol pairs found in no token."""
    is_boundary = np.ones(len(symbols) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.occurs_inside_token[symbols[:-1], symbols[1:]]
    is_boundary[word_offsets] = True
    return np.flatnonzero(is_boundary)


def _merge_fragments(
    symbols: np.ndarray, offsets: np.ndarray, vocabulary: Vocabulary
) -> RaggedArray:
    """Encode fragments independently, writing each one's ids at the start of its symbol range."""
    ids = vocabulary.symbol_ids[symbols]
    starts, lengths = offsets[:-1], np.diff(offsets)
    is_long = lengths > _MAX_VECTORIZED_LENGTH
    merged = _merge_vectorized(ids, starts[~is_long], lengths[~is_long], vocabulary)
    if is_long.any():
        ranks = vocabulary.rank_table()
        merged_ids = vocabulary.merged_ids.tolist()
        for start, length in zip(starts[is_long], lengths[is_long]):
            tokens = _merge_with_heap(
                ids[start : start + length].tolist(), ranks, merged_ids
            )
            merged[start : start + len(tokens)] = tokens
    is_token = merged >= 0
    return merged[is_token].astype(TOKEN_ID), lengths_to_offsets(is_token)[offsets]


def _merge_vectorized(
    ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray, vocabulary: Vocabulary
) -> np.ndarray:
    """Apply each fragment's lowest-rank merge, batching fragments by width, widest first.

    After a merge, a fragment joins the batch of fragments that started one token shorter. Rows are
    padded with a sentinel id that never merges, so that every pair has two neighbours.
    """
    merged = np.full(len(ids), -1, np.int32)
    max_width = int(lengths.max(initial=0))
    active_starts = np.empty(0, np.int64)
    tokens = np.empty((0, max_width + 2), np.int32)
    ranks = np.empty((0, max_width + 1), np.int32)
    for width in range(max_width, 0, -1):
        new_starts = starts[lengths == width]
        padded = np.full((len(new_starts), width + 2), vocabulary.size, np.int32)
        padded[:, 1:-1] = ids[new_starts[:, None] + np.arange(width)]
        active_starts = np.concatenate((active_starts, new_starts))
        tokens = np.concatenate((tokens, padded))
        ranks = np.concatenate((ranks, vocabulary.ranks(padded[:, :-1], padded[:, 1:])))

        merge_pos = ranks.argmin(axis=1)
        best_ranks = ranks[np.arange(len(merge_pos)), merge_pos]
        is_done = best_ranks == NO_MERGE
        merged[active_starts[is_done, None] + np.arange(width)] = tokens[is_done, 1:-1]
        pending = np.flatnonzero(~is_done)
        active_starts = active_starts[pending]
        merge_pos = merge_pos[pending]
        best_ranks = best_ranks[pending]
        tokens = tokens.take(pending, axis=0)
        ranks = ranks.take(pending, axis=0)

        rows = np.arange(len(merge_pos))
        new_ids = vocabulary.merged_ids[best_ranks]
        ranks[rows, merge_pos - 1] = vocabulary.ranks(
            tokens[rows, merge_pos - 1], new_ids
        )
        ranks[rows, merge_pos + 1] = vocabulary.ranks(
            new_ids, tokens[rows, merge_pos + 2]
        )
        tokens[rows, merge_pos + 1] = new_ids
        tokens = np.delete(tokens, rows * (width + 2) + merge_pos).reshape(
            -1, width + 1
        )
        ranks = np.delete(ranks, rows * (width + 1) + merge_pos).reshape(-1, width)
    return merged


def _merge_with_heap(
    ids: list[int], ranks: dict[int, int], merged_ids: list[int]
) -> list[int]:
    """Encode one fragment of any length using a linked list and a heap of candidate merges."""
    size = len(ids)
    prev_pos = list(range(-1, size))
    next_pos = list(range(1, size + 1))

    def get_pair_rank(left: int) -> int | None:
        if left < 0 or ids[left] < 0 or next_pos[left] == size:
            return None
        return ranks.get(ids[left] << 32 | ids[next_pos[left]])

    heap = [
        rank * size + left
        for left in range(size)
        if (rank := get_pair_rank(left)) is not None
    ]
    heapq.heapify(heap)
    while heap:
        rank, left = divmod(heapq.heappop(heap), size)
        if get_pair_rank(left) != rank:
            continue
        right = next_pos[left]
        ids[left], ids[right] = merged_ids[rank], -1
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for changed_pos in (prev_pos[left], left):
            if (rank := get_pair_rank(changed_pos)) is not None:
                heapq.heappush(heap, rank * size + changed_pos)
    return [token for token in ids if token >= 0]
