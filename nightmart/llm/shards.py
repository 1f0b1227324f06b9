"""Partition documents into small shards and compute corpus-wide counts for each shard's keys.

Shingles, anchors and words outnumber documents by hundreds to one, so they are not shuffled as
individual rows. Each shard pre-aggregates its keys and sends them as packed arrays to buckets that
are range-partitioned by key. The buckets sum the partial counts and return the totals in request
order. Even a hot key costs its bucket only one entry per sender, and `Routes` bounds the number of
senders.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    octet_length,
    pmod,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from nightmart.llm.arrays import pack_rows, find_run_offsets, unpack_rows

# Bytes of text per shard. A task needs about thirty times as much memory.
SHARD_BYTES = 4 << 20
# Maximum number of buckets that a shard sends to directly.
FAN_OUT = 1 << 16

_PARTIAL_COUNTS_SCHEMA = "bucket long, from_shard long, keys binary, counts binary"
_RESPONSE_SCHEMA = "to_shard long, bucket long, totals binary"


class Routes(NamedTuple):
    """Routing of uniformly distributed 64-bit keys from shards to about as many buckets.

    With millions of shards, each shard-to-bucket message would hold a single key, and a key present
    in every shard would overload its bucket. At that scale, keys are routed through relays. Each
    relay handles one group of shards and one of the key ``ranges``, merges their partial counts,
    and forwards them to the ``parts`` of its range. Both numbers are the square root of the number
    of shards.
    """

    ranges: int
    parts: int = 1

    @staticmethod
    def between(num_shards: int) -> "Routes":
        grid_size = math.isqrt(num_shards - 1) + 1
        return (
            Routes(num_shards)
            if num_shards <= FAN_OUT
            else Routes(grid_size, grid_size)
        )

    @property
    def buckets(self) -> int:
        return self.ranges * self.parts

    @property
    def has_relays(self) -> bool:
        return self.parts > 1

    def bucket_of(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> 32) * np.uint64(self.buckets) >> 32

    def first_stop(self, keys: np.ndarray, shard: int) -> np.ndarray:
        """Return each key's first hop (bucket or relay), which is non-decreasing in the key."""
        group_offset = shard - shard % self.ranges if self.has_relays else 0
        return self.bucket_of(keys) // self.parts + group_offset


def assign_shards(
    documents: DataFrame, shard_bytes: int = SHARD_BYTES
) -> tuple[DataFrame, Routes]:
    """Return the documents repartitioned by a new ``shard`` column, and the shards' routes.

    The shard is a hash of ``doc_id`` and ``text``, so a source or a group of duplicates spreads
    over all shards, and the assignment is deterministic across task retries. Within one query, all
    consumers of the result reuse a single shuffle.
    """
    total_bytes = documents.agg(
        F.sum(coalesce(octet_length("text"), lit(0)) + 16)
    ).first()[0]
    num_shards = math.ceil((total_bytes or 1) / shard_bytes)
    shard = pmod(xxhash64("doc_id", "text"), lit(num_shards))
    return documents.withColumn("shard", shard).repartition("shard"), Routes.between(
        num_shards
    )


def map_shards_with_responses(
    shards: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: object,
) -> DataFrame:
    """Cogroup each shard's documents with its responses (by ``to_shard``) and apply ``func``."""
    cogrouped = shards.groupBy("shard").cogroup(responses.groupBy("to_shard"))
    return cogrouped.applyInArrow(func, schema)


class DistributedKeyCounter(NamedTuple):
    """Counts uniformly distributed 64-bit keys across all shards.

    Unless ``whole_keys`` is set, keys are truncated to 32 bits within a bucket. That halves the
    shuffle size, but about one key in ten thousand collides and shares its total with another.
    Totals never undercount, and all shards get the same total for the same key.
    """

    routes: Routes
    whole_keys: bool = False

    def tally(
        self, shards: DataFrame, extract_keys: Callable[[pa.Table], np.ndarray]
    ) -> DataFrame:
        """Return per-shard partial counts of the keys from ``extract_keys``, by bucket or relay."""

        def count_keys(documents: pa.Table) -> pa.Table:
            slots, counts = np.unique(
                self._slots(extract_keys(documents)), return_counts=True
            )
            return self._messages(slots, counts, documents["shard"][0].as_py())

        return shards.groupBy("shard").applyInArrow(count_keys, _PARTIAL_COUNTS_SCHEMA)

    def answers(
        self, partial_counts: DataFrame, known_totals: DataFrame | None = None
    ) -> DataFrame:
        """Return the totals of each shard's keys, for `map_shards_with_responses` and `read_answers`.

        Totals are summed from the partial counts, or looked up in ``known_totals`` if given. That
        table maps each full 64-bit ``key`` to its ``total``.
        """
        if self.routes.has_relays:
            return self._relayed_answers(partial_counts, known_totals)

        def sum_counts(messages: pa.Table) -> pa.Table:
            _, inverse, totals = _sum_by_key(
                unpack_rows(messages["keys"], self._dtype)[0], self._counts(messages)
            )
            return self._replies(messages, totals[inverse])

        def look_up_totals(messages: pa.Table, lookup: pa.Table) -> pa.Table:
            keys, _ = unpack_rows(messages["keys"], np.int64)
            indices = pd.Index(lookup["key"].to_numpy()).get_indexer(keys)
            return self._replies(
                messages, np.append(lookup["total"].to_numpy(), 0)[indices]
            )

        if known_totals is None:
            return partial_counts.groupBy("bucket").applyInArrow(
                sum_counts, _RESPONSE_SCHEMA
            )
        key_bucket = shiftright(shiftrightunsigned("key", 32) * self.routes.buckets, 32)
        totals_by_bucket = known_totals.withColumn("home", key_bucket).groupBy("home")
        return (
            partial_counts.groupBy("bucket")
            .cogroup(totals_by_bucket)
            .applyInArrow(look_up_totals, _RESPONSE_SCHEMA)
        )

    def read_answers(self, keys: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Return each key's total. ``keys`` must be those that `tally` counted for the shard."""
        totals, _ = unpack_rows(responses.sort_by("bucket")["totals"], self._dtype)
        return totals[np.unique(self._slots(keys), return_inverse=True)[1]]

    def _relayed_answers(
        self, partial_counts: DataFrame, known_totals: DataFrame | None
    ) -> DataFrame:
        """Compute totals via relays. Each queries the buckets like a shard, with the keys it received."""
        downstream = DistributedKeyCounter(Routes(self.routes.buckets), self.whole_keys)

        def forward_counts(messages: pa.Table) -> pa.Table:
            slots = downstream._slots(unpack_rows(messages["keys"], np.uint64)[0])
            unique_slots, _, counts = _sum_by_key(slots, self._counts(messages))
            return downstream._messages(
                unique_slots, counts, messages["bucket"][0].as_py()
            )

        def respond_to_shards(messages: pa.Table, responses: pa.Table) -> pa.Table:
            keys, _ = unpack_rows(messages["keys"], np.uint64)
            return self._replies(messages, downstream.read_answers(keys, responses))

        relays = partial_counts.repartition("bucket").groupBy("bucket")
        responses = downstream.answers(
            relays.applyInArrow(forward_counts, _PARTIAL_COUNTS_SCHEMA), known_totals
        )
        return relays.cogroup(responses.groupBy("to_shard")).applyInArrow(
            respond_to_shards, _RESPONSE_SCHEMA
        )

    @property
    def _sends_whole_keys(self) -> bool:
        return self.whole_keys or self.routes.has_relays

    @property
    def _dtype(self) -> type:
        return np.uint64 if self._sends_whole_keys else np.uint32

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        """Map each key to the hash slot it is counted in. Sorting slots also sorts them by bucket."""
        if self._sends_whole_keys:
            return keys
        return self.routes.bucket_of(keys) << 32 | keys & 0xFFFFFFFF

    def _messages(self, slots: np.ndarray, counts: np.ndarray, sender: int) -> pa.Table:
        destinations = (
            self.routes.first_stop(slots, sender)
            if self._sends_whole_keys
            else slots >> 32
        )
        offsets = find_run_offsets(destinations)
        return pa.table(
            {
                "bucket": destinations[offsets[:-1]].astype(np.int64),
                "from_shard": np.full(len(offsets) - 1, sender),
                "keys": pack_rows(slots.astype(self._dtype), offsets),
                "counts": pack_rows(self._saturated(counts), offsets),
            }
        )

    def _counts(self, messages: pa.Table) -> np.ndarray:
        return unpack_rows(messages["counts"], self._dtype)[0]

    def _replies(self, messages: pa.Table, totals: np.ndarray) -> pa.Table:
        packed_totals = pack_rows(
            self._saturated(totals), unpack_rows(messages["keys"], self._dtype)[1]
        )
        columns = [messages["from_shard"], messages["bucket"], packed_totals]
        return pa.table(columns, ["to_shard", "bucket", "totals"])

    def _saturated(self, counts: np.ndarray) -> np.ndarray:
        return np.minimum(counts.astype(np.uint64), np.iinfo(self._dtype).max).astype(
            self._dtype
        )


def _sum_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique keys, the inverse indices, and the summed counts per unique key."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, inverse, np.bincount(inverse, counts)
