"""Pack tokenised documents into training sequences of several context sizes.

The method follows Yao et al., "Hierarchical Balance Packing" (2025). Each document is assigned to
the smallest tier it fits in. Tiers are packed longest first, filling leftover space from shorter
tiers, and each tier's sequences are grouped into training steps of similar attention cost.

No shuffle is needed: each input partition is packed independently, in pools with a bounded token
count. A pool holds thousands of documents, so leftover space can nearly always be filled exactly.
"""

import bisect
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from nightmart.llm.arrays import (
    iter_column_slices,
    lengths_to_offsets,
    pack_rows,
    ranges,
)
from nightmart.llm.bpe import SLICE_BYTES, encode_texts
from nightmart.llm.vocabulary import Vocabulary

_PIECE_SCHEMA = (
    "start long, length long, doc_tokens long, sequence_id long, offset long, context_size long,"
    " step_id long, device long, token_ids binary"
)


class Piece(NamedTuple):
    """A contiguous span of a document's tokens. ``document`` is an index into the pool."""

    length: int
    document: int
    start: int


class PackedSequence(NamedTuple):
    """A fully packed context window with its assigned training step and device."""

    pieces: list[Piece]
    size: int
    step: int
    device: int


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    end_id: int,
    tiers: Sequence[int] = (256, 1024, 4096),
    devices: int = 8,
    pool_tokens: int = 3 << 20,
) -> DataFrame:
    """Return one row per document piece, with its ``token_ids`` and position in a sequence.

    Each document is encoded and terminated with ``end_id``. ``start`` and ``length`` locate a piece
    within the document's ``doc_tokens`` tokens, and ``offset`` locates it in ``sequence_id``. Every
    sequence fills its ``context_size`` exactly, without padding: a pool's remainder below the
    smallest tier goes into windows of half that size, a quarter, and so on. All sequences in a
    ``step_id`` have the same size, and each ``device`` gets as many tokens as the longest tier
    holds; only the last steps of a pool can be incomplete. Ids are unique but not consecutive.

    Null or empty text encodes to just ``end_id``, and text longer than the longest tier is split.
    Every row is a document, including duplicates and rows with a null ``doc_id``. Other columns are
    ignored, and empty input gives an empty result. Partitions are sorted first so that task retries
    are deterministic.
    """
    if not tiers or any(size < 1 or size & (size - 1) for size in tiers):
        raise ValueError("Every tier must be a power of two")

    def pack_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_id = TaskContext.get().partitionId() << 32
        for doc_ids, token_ids, lengths in _iter_encoded_pools(
            batches, vocabulary, end_id, pool_tokens
        ):
            sequences = plan_sequences(lengths.tolist(), tiers, devices)
            yield _build_piece_batch(sequences, base_id, doc_ids, token_ids, lengths)
            base_id += len(sequences)

    sorted_df = documents.select("doc_id", "text").sortWithinPartitions(
        "doc_id", "text"
    )
    schema = StructType(
        [sorted_df.schema["doc_id"], *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    return sorted_df.mapInArrow(pack_partition, schema)


def plan_sequences(
    lengths: list[int], tiers: Sequence[int], devices: int
) -> list[PackedSequence]:
    """Assign every token to exactly one fully packed sequence, given the document lengths."""
    queues = _TierQueues(sorted(set(tiers)))
    max_size = queues.sizes[-1]
    for doc_index, length in enumerate(lengths):
        for start in range(0, length, max_size):
            queues.route(Piece(min(max_size, length - start), doc_index, start))

    remainder_sizes = [
        queues.sizes[0] >> shift for shift in range(1, queues.sizes[0].bit_length())
    ]
    sequences: list[PackedSequence] = []
    for size in [*reversed(queues.sizes), *remainder_sizes]:
        batch_size = devices * max_size // size
        windows = []
        # Once a tier's own documents are packed, complete its last step from the shorter tiers.
        while queues.tokens >= size and (
            queues.has_from(size) or len(windows) % batch_size
        ):
            windows.append(queues.fill(size))
        first_step = sequences[-1].step + 1 if sequences else 0
        sequences += _balance_steps(windows, size, batch_size, devices, first_step)
    return sequences


class _TierQueues:
    """Per-tier queues of pieces waiting to be packed, each sorted by length."""

    def __init__(self, sizes: list[int]):
        self.sizes = sizes
        self.tokens = 0
        self._queues: list[list[Piece]] = [[] for _ in sizes]

    def route(self, piece: Piece) -> None:
        bisect.insort(self._queues[bisect.bisect_left(self.sizes, piece.length)], piece)
        self.tokens += piece.length

    def has_from(self, size: int) -> bool:
        """Return whether any tier of at least ``size`` has queued pieces."""
        return any(self._queues[bisect.bisect_left(self.sizes, size) :])

    def fill(self, size: int) -> list[Piece]:
        """Dequeue pieces totalling exactly ``size`` tokens, splitting one only if none fits."""
        window, remaining = [], size
        while remaining:
            window.append(
                self._take_longest(remaining) or self._cut_shortest(remaining)
            )
            remaining -= window[-1].length
        return window

    def _take_longest(self, max_length: int) -> Piece | None:
        for queue in reversed(self._queues):
            if num_fitting := bisect.bisect_left(queue, (max_length + 1,)):
                return self._take(queue, num_fitting - 1)
        return None

    def _cut_shortest(self, split_at: int) -> Piece:
        length, doc_index, start = self._take(next(filter(None, self._queues)), 0)
        self.route(Piece(length - split_at, doc_index, start + split_at))
        return Piece(split_at, doc_index, start)

    def _take(self, queue: list[Piece], index: int) -> Piece:
        self.tokens -= queue[index].length
        return queue.pop(index)


def _balance_steps(
    windows: list[list[Piece]],
    size: int,
    batch_size: int,
    devices: int,
    first_step: int,
) -> Iterator[PackedSequence]:
    """Group windows into steps by attention cost and assign them to devices in snake order."""
    by_cost = sorted(
        windows, key=lambda window: -sum(piece.length**2 for piece in window)
    )
    for index, window in enumerate(by_cost):
        step, index_in_step = divmod(index, batch_size)
        round_index, slot = divmod(index_in_step, devices)
        device = devices - 1 - slot if round_index % 2 else slot
        yield PackedSequence(window, size, first_step + step, device)


def _iter_encoded_pools(
    batches: Iterable[pa.RecordBatch],
    vocabulary: Vocabulary,
    end_id: int,
    pool_tokens: int,
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Encode and buffer documents, flushing at ``pool_tokens`` tokens and at the end of input."""
    buffer = []

    def flush() -> tuple[pa.Array, np.ndarray, np.ndarray]:
        doc_ids, token_ids, lengths = zip(*buffer)
        buffer.clear()
        return (
            pa.concat_arrays(doc_ids),
            np.concatenate(token_ids),
            np.concatenate(lengths),
        )

    for batch in batches:
        for row_slice in iter_column_slices(
            batch["text"], min(SLICE_BYTES, pool_tokens)
        ):
            token_ids, offsets = encode_texts(batch["text"][row_slice], vocabulary)
            terminated_ids = np.insert(token_ids, offsets[1:], end_id)
            buffer.append(
                (batch["doc_id"][row_slice], terminated_ids, np.diff(offsets) + 1)
            )
            if sum(len(token_ids) for _, token_ids, _ in buffer) >= pool_tokens:
                yield flush()
    if buffer:
        yield flush()


def _build_piece_batch(
    sequences: list[PackedSequence],
    base_id: int,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    doc_lengths: np.ndarray,
) -> pa.RecordBatch:
    rows = [
        (*piece, seq_index, sequence.size, sequence.step, sequence.device)
        for seq_index, sequence in enumerate(sequences)
        for piece in sequence.pieces
    ]
    length, doc_index, start, seq_index, size, step, device = np.array(rows, np.int64).T
    piece_offsets = lengths_to_offsets(length)
    packed_ids = token_ids[
        ranges(lengths_to_offsets(doc_lengths)[doc_index] + start, length)
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "start": start,
            "length": length,
            "doc_tokens": doc_lengths[doc_index],
            "sequence_id": base_id + seq_index,
            "offset": piece_offsets[:-1]
            - piece_offsets[np.searchsorted(seq_index, seq_index)],
            "context_size": size,
            "step_id": base_id + step,
            "device": device,
            "token_ids": pack_rows(packed_ids, piece_offsets),
        }
    )
