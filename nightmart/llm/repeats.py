"""Remove passages that occur in an earlier document, using suffix-array deduplication.

A window is any ``min_bytes`` consecutive bytes of a text. Equal windows are found as intervals of
a Burrows-Wheeler transform (see `burrows_wheeler`). A full corpus is too large to transform in one
task, so it is partitioned into many small blocks that keep equal windows together:

1. Group windows into `segments` by anchor. Equal windows always have the same anchor.
2. Count anchors across the corpus. Segments whose anchor occurs in no other document can't match.
3. Deduplicate the remaining segments within each shard and partition them by anchor. If an anchor
   is too frequent for one block (a hot key), partition its windows by their own hashes instead.
4. Transform and search each block, then send the spans to remove back to their source shards.

Hashes are only used for partitioning, so collisions affect performance but not correctness.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightmart.llm.arrays import (
    iter_row_ranges,
    compress_values,
    decompress_values,
    lengths_to_offsets,
    pack_rows,
    ranges,
    find_run_offsets,
    unpack_rows,
)
from nightmart.llm.burrows_wheeler import min_label_per_window
from nightmart.llm.expressions import quoted_col
from nightmart.llm.segments import (
    BLOCK_BYTES,
    Segments,
    Shard,
    hash_substrings,
    build_segments,
)
from nightmart.llm.shards import (
    SHARD_BYTES,
    DistributedKeyCounter,
    Routes,
    assign_shards,
    map_shards_with_responses,
)

_NO_DOCUMENT = np.iinfo(np.int64).max

# A message holds either a batch of segments for a bucket or resolved spans that pass through it.
_MESSAGE_SCHEMA = (
    "bucket long, heads binary, strings binary, to_shard long, spans binary"
)
_HEADER_DTYPE = np.dtype(
    [
        ("key", "u8"),
        ("doc_id", "i8"),
        ("shard", "i4"),
        ("start", "i4"),
        ("length", "i2"),
    ]
)


class _Parcel(NamedTuple):
    """A batch of segments to shuffle, with each segment's source metadata and bytes."""

    heads: np.ndarray
    strings: pa.Array

    @staticmethod
    def of(shard: Shard, segments: Segments, window_size: int) -> "_Parcel":
        headers = np.empty(len(segments.keys), _HEADER_DTYPE)
        headers["key"], headers["shard"] = segments.keys, shard.rows["shard"][0].as_py()
        headers["doc_id"] = shard.doc_ids()[shard.row_at(segments.starts)]
        headers["start"], headers["length"] = (
            segments.starts,
            segments.windows + window_size - 1,
        )
        return _Parcel(headers, segments.bytes_in(shard.text, window_size))

    @staticmethod
    def read(messages: pa.Table) -> "_Parcel":
        headers, _ = unpack_rows(decompress_values(messages["heads"]), _HEADER_DTYPE)
        text, _ = unpack_rows(decompress_values(messages["strings"]))
        return _Parcel(headers, pack_rows(text, lengths_to_offsets(headers["length"])))

    def without_copies(self) -> tuple["_Parcel", np.ndarray]:
        """Return the segments with the lowest ``doc_id`` per string, and duplicates' headers."""
        codes, _, min_doc_ids = _deduplicate_strings(self.strings, self.heads["doc_id"])
        is_duplicate = min_doc_ids[codes] < self.heads["doc_id"]
        return (
            _Parcel(self.heads[~is_duplicate], self.strings.filter(~is_duplicate)),
            self.heads[is_duplicate],
        )

    def mail(self, buckets: np.ndarray, duplicate_headers: np.ndarray) -> pa.Table:
        """Serialize to one message per target bucket, plus one per shard with known duplicates."""
        order = np.argsort(buckets, kind="stable")
        offsets, (text, text_offsets) = find_run_offsets(buckets[order]), unpack_rows(
            self.strings.take(order)
        )
        batch_columns = {
            "bucket": buckets[order[offsets[:-1]]].astype(np.int64),
            "heads": compress_values(
                pack_rows(
                    self.heads[order].view(np.uint8), offsets * _HEADER_DTYPE.itemsize
                )
            ),
            "strings": compress_values(pack_rows(text, text_offsets[offsets])),
        }
        spans = _group_spans_by_shard(duplicate_headers)
        tables = [
            pa.table(batch_columns),
            spans.append_column("bucket", spans["to_shard"]),
        ]
        return pa.concat_tables(tables, promote_options="default")


def remove_repeats(
    documents: DataFrame,
    min_bytes: int = 50,
    whole_characters: bool = True,
    shard_bytes: int = SHARD_BYTES,
    hot_key_threshold: int = 2048,
    output: str = "removed_spans",
) -> DataFrame:
    """Remove every byte covered by a window that also occurs in a document with a lower ``doc_id``.

    Returns every row, with the remaining text in ``text`` and the merged removed spans in the
    ``output`` column, as UTF-8 byte offsets into the input. With ``whole_characters``, spans expand
    to character boundaries; otherwise removal is byte-exact and ``text`` is binary. Anchors that
    occur more than ``hot_key_threshold`` times (``common_anchor`` in the validation error) are
    spread over many blocks to limit skew, which does not affect the result.

    Windows are matched against the original input and never cross documents. Null text stays null,
    and texts of any length are searched in full. Rows with the same id, such as duplicate rows, are
    not deduplicated against each other, and rows with a null id are excluded from matching. Other
    columns pass through, but an existing ``output`` column is replaced. Empty input produces empty
    output.
    """
    if not 16 <= min_bytes <= 512 or hot_key_threshold > 2048:
        raise ValueError("min_bytes must be 16 to 512, and common_anchor at most 2048")
    input_cols = documents.drop(output).columns
    passthrough_cols = [name for name in input_cols if name not in ("doc_id", "text")]
    aliases = {name: f"other_{index}" for index, name in enumerate(passthrough_cols)}
    rows = documents.select(
        "doc_id",
        "text",
        *(quoted_col(name).alias(alias) for name, alias in aliases.items()),
    )
    output_fields = StructType.fromDDL(
        f"text {'string' if whole_characters else 'binary'},"
        " removed_spans array<struct<start: long, end: long>>"
    )
    schema = StructType([*rows.drop("text").schema, *output_fields])
    arrow_schema = to_arrow_schema(schema)
    shards, routes = assign_shards(rows, shard_bytes)
    counter = DistributedKeyCounter(routes)

    def extract_keys(documents: pa.Table) -> np.ndarray:
        return build_segments(Shard.of(documents), min_bytes).keys

    def emit_segments(documents: pa.Table, responses: pa.Table) -> pa.Table:
        shard = Shard.of(documents)
        segments = build_segments(shard, min_bytes)
        anchor_counts = counter.read_answers(segments.keys, responses)
        return _route_segments(
            shard, segments, anchor_counts, min_bytes, hot_key_threshold, routes
        )

    def deduplicate_and_forward(messages: pa.Table) -> pa.Table:
        batch, duplicate_headers = _Parcel.read(messages).without_copies()
        forwarded = batch.mail(routes.bucket_of(batch.heads["key"]), duplicate_headers)
        return pa.concat_tables(
            [forwarded, _filter_passthrough_messages(messages).cast(forwarded.schema)]
        )

    def find_duplicate_spans(messages: pa.Table) -> pa.Table:
        spans = _group_spans_by_shard(_search_bucket(_Parcel.read(messages), min_bytes))
        resolved_spans = _filter_passthrough_messages(messages).select(
            spans.column_names
        )
        return pa.concat_tables([spans, resolved_spans.cast(spans.schema)])

    def apply_removals(documents: pa.Table, responses: pa.Table) -> pa.Table:
        spans = unpack_rows(responses["spans"], np.int32)[0].reshape(-1, 2)
        # Timestamps arrive in the session time zone, but must be returned to Spark in UTC.
        return _remove_spans(Shard.of(documents), spans, whole_characters).cast(
            arrow_schema
        )

    messages = map_shards_with_responses(
        shards,
        counter.answers(counter.tally(shards, extract_keys)),
        emit_segments,
        _MESSAGE_SCHEMA,
    )
    if routes.has_relays:
        messages = messages.groupBy("bucket").applyInArrow(
            deduplicate_and_forward, _MESSAGE_SCHEMA
        )
    spans = messages.groupBy("bucket").applyInArrow(
        find_duplicate_spans, "to_shard long, spans binary"
    )
    result = map_shards_with_responses(shards, spans, apply_removals, schema)
    restored_cols = (col(aliases.get(name, name)).alias(name) for name in input_cols)
    return result.select(*restored_cols, col("removed_spans").alias(output))


def _route_segments(
    shard: Shard,
    segments: Segments,
    anchor_counts: np.ndarray,
    window_size: int,
    hot_key_threshold: int,
    routes: Routes,
) -> pa.Table:
    """Route candidate segments to buckets, resolving duplicates within the shard locally."""
    segments = segments.take(anchor_counts > 1)
    anchor_counts = anchor_counts[anchor_counts > 1]
    row_anchor_keys = segments.keys + shard.row_at(segments.starts).astype(np.uint64)
    _, inverse, per_row_counts = np.unique(
        row_anchor_keys, return_inverse=True, return_counts=True
    )
    is_shared = anchor_counts > per_row_counts[inverse]
    is_hot = anchor_counts > hot_key_threshold

    def deduplicate(candidates: Segments) -> tuple[_Parcel, np.ndarray]:
        return _Parcel.of(shard, candidates, window_size).without_copies()

    regular_batch, regular_duplicates = deduplicate(segments.take(is_shared & ~is_hot))
    hot_batch, hot_duplicates = deduplicate(segments.take(is_shared & is_hot))
    starts = ranges(
        hot_batch.heads["start"], hot_batch.heads["length"] - window_size + 1
    )
    windows = Segments(
        starts, np.ones_like(starts), hash_substrings(shard.text, starts, window_size)
    )
    window_batch, window_duplicates = deduplicate(windows)

    headers = np.concatenate((regular_batch.heads, window_batch.heads))
    buckets = routes.first_stop(headers["key"], shard.rows["shard"][0].as_py())
    duplicate_headers = np.concatenate(
        (regular_duplicates, hot_duplicates, window_duplicates)
    )
    return _Parcel(
        headers, pa.concat_arrays([regular_batch.strings, window_batch.strings])
    ).mail(buckets, duplicate_headers)


def _filter_passthrough_messages(messages: pa.Table) -> pa.Table:
    return messages.filter(messages["to_shard"].is_valid())


def _group_spans_by_shard(headers: np.ndarray) -> pa.Table:
    """Return one row per shard with the (start, length) byte spans to remove."""
    headers = headers[np.argsort(headers["shard"])]
    offsets = find_run_offsets(headers["shard"])
    spans = np.column_stack((headers["start"], headers["length"]))
    shard_ids = headers["shard"][offsets[:-1]].astype(np.int64)
    return pa.table(
        {"to_shard": shard_ids, "spans": pack_rows(spans.ravel(), 2 * offsets)}
    )


def _deduplicate_strings(
    strings: pa.Array, doc_ids: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return dictionary codes, the distinct strings and the minimum doc id per distinct string."""
    encoded = strings.dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _NO_DOCUMENT)
    np.minimum.at(min_doc_ids, codes, np.ascontiguousarray(doc_ids))
    return codes, encoded.dictionary, min_doc_ids


def _search_bucket(batch: _Parcel, window_size: int) -> np.ndarray:
    """Search a bucket block by block and return headers trimmed to the duplicate spans."""
    order = np.argsort(batch.heads["key"])
    headers = batch.heads[order]
    key_offsets = find_run_offsets(headers["key"])
    codes, distinct_strings, min_doc_ids = _deduplicate_strings(
        batch.strings.take(order), headers["doc_id"]
    )
    # Dictionary codes are assigned in order of first appearance, so each key's are consecutive.
    code_offsets = np.append(codes[key_offsets[:-1]], len(distinct_strings))
    text, text_offsets = unpack_rows(distinct_strings)
    duplicate_headers = [headers[:0]]
    for key_start, key_end in iter_row_ranges(text_offsets[code_offsets], BLOCK_BYTES):
        code_start = code_offsets[key_start]
        code_end = code_offsets[key_end]
        block_slice = slice(key_offsets[key_start], key_offsets[key_end])
        matched_segments, span_starts, span_lengths = _search_block(
            text[text_offsets[code_start] : text_offsets[code_end]],
            text_offsets[code_start : code_end + 1] - text_offsets[code_start],
            min_doc_ids[code_start:code_end],
            codes[block_slice] - code_start,
            headers["doc_id"][block_slice],
            window_size,
        )
        duplicate_headers.append(headers[block_slice][matched_segments])
        duplicate_headers[-1]["start"] += span_starts
        duplicate_headers[-1]["length"] = span_lengths
    return np.concatenate(duplicate_headers)


def _search_block(
    text: np.ndarray,
    offsets: np.ndarray,
    min_doc_ids: np.ndarray,
    codes: np.ndarray,
    doc_ids: np.ndarray,
    window_size: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find runs of windows that also occur in a document with a lower id.

    Returns each run's segment index, offset within that segment and length in bytes.
    ``text`` holds the block's distinct strings; ``codes`` and ``doc_ids`` describe its segments.
    """
    window_counts = np.diff(offsets) - window_size + 1
    window_doc_ids = np.full(len(text), _NO_DOCUMENT)
    window_doc_ids[ranges(offsets[:-1], window_counts)] = np.repeat(
        min_doc_ids, window_counts
    )
    earliest_doc_ids = min_label_per_window(text, window_doc_ids, window_size)

    positions = ranges(offsets[codes], window_counts[codes])
    segment_indices = np.repeat(np.arange(len(codes)), window_counts[codes])
    is_duplicate = earliest_doc_ids[positions] < doc_ids[segment_indices]
    positions = positions[is_duplicate]
    segment_indices = segment_indices[is_duplicate]
    run_offsets = find_run_offsets(
        segment_indices, positions - np.arange(len(positions))
    )
    matched_segments = segment_indices[run_offsets[:-1]]
    return (
        matched_segments,
        positions[run_offsets[:-1]] - offsets[codes[matched_segments]],
        np.diff(run_offsets) + window_size - 1,
    )


def _remove_spans(shard: Shard, spans: np.ndarray, whole_characters: bool) -> pa.Table:
    """Return the shard's rows with the (start, length) byte ``spans`` removed from their text."""
    spans = spans[np.argsort(spans[:, 0])].astype(np.int64)
    starts = spans[:, 0]
    ends = np.maximum.accumulate(spans[:, 0] + spans[:, 1])
    if whole_characters:
        is_continuation_byte = np.append(shard.text & 0xC0 == 0x80, False)
        for _ in range(3):
            starts = starts - is_continuation_byte[starts]
            ends = ends + is_continuation_byte[ends]
    row_indices = shard.row_at(starts)
    run_offsets = find_run_offsets(row_indices, np.cumsum(starts > np.roll(ends, 1)))
    row_indices = row_indices[run_offsets[:-1]]
    starts = starts[run_offsets[:-1]]
    ends = ends[run_offsets[1:] - 1]

    span_offsets = np.searchsorted(row_indices, np.arange(len(shard.offsets)))
    interval_lengths = np.diff(
        np.column_stack((starts, ends)).ravel(), prepend=0, append=len(shard.text)
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    remaining_text = pack_rows(
        shard.text[keep_mask],
        shard.offsets - lengths_to_offsets(ends - starts)[span_offsets],
    )
    remaining_text = remaining_text.take(
        pa.array(
            np.arange(len(remaining_text)), mask=shard.rows["text"].is_null().to_numpy()
        )
    )
    removed_spans = pa.StructArray.from_arrays(
        [starts - shard.offsets[row_indices], ends - shard.offsets[row_indices]],
        ["start", "end"],
    )
    return (
        shard.rows.drop_columns(["text", "shard"])
        .append_column(
            "text",
            remaining_text.view(pa.string()) if whole_characters else remaining_text,
        )
        .append_column(
            "removed_spans", pa.ListArray.from_arrays(span_offsets, removed_spans)
        )
    )
