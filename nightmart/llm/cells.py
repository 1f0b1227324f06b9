"""Compare members within overlapping cells and group the links into connected components.

A member row has a ``cell``, a ``node`` that represents ``copies`` exact duplicates, a ``weight``
that measures its memory cost, and ``marks``. Two nodes can co-occur in several cells. Marks assign
the pair to exactly one of them: a cell skips any pair that shares a mark. Each link is therefore
counted once without shuffling pairs, and a task emits only a count and one edge per member.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    count_if,
    explode,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from nightmart.llm.arrays import iter_row_ranges, lengths_to_offsets, find_run_offsets
from nightmart.llm.pairs import Pairs, find_local_components
from nightmart.operators.graphs import connected_components
from nightmart.operators.joins import lookup_join
from nightmart.workspace import materialize

# A task compares at most two blocks. Each member has a base weight of MIN_WEIGHT, plus its size.
BLOCK_WEIGHT = 1 << 20
MIN_WEIGHT = 1 << 10


def find_oversized_cells(members: DataFrame, block_weight: int) -> DataFrame:
    """Return each ``cell`` that is too large for one task, with its number of ``blocks``."""
    sizes = members.groupBy("cell").agg(
        _count_blocks(lit(True), block_weight).alias("blocks")
    )
    return materialize(sizes.filter("blocks > 2"))


def split_oversized_cells(
    members: DataFrame, block_weight: int, is_settled: Column | None = None
) -> DataFrame:
    """Split each cell that is too large for one task into one cell per pair of its blocks.

    Members matching ``is_settled`` go into separate blocks, which are never paired with each other.
    """
    is_settled = lit(False) if is_settled is None else is_settled
    block_counts = materialize(
        members.groupBy("cell")
        .agg(
            _count_blocks(~is_settled, block_weight).alias("open_blocks"),
            _count_blocks(is_settled, block_weight).alias("settled_blocks"),
        )
        .filter("open_blocks + settled_blocks > 2")
    )
    num_open = col("open_blocks")
    num_settled = col("settled_blocks")
    in_settled_block = is_settled & (num_settled > 0)
    node_hash = xxhash64("node")
    block = when(in_settled_block, num_open + pmod(node_hash, num_settled)).otherwise(
        pmod(node_hash, num_open)
    )
    num_pairs = when(in_settled_block, num_open).otherwise(num_open + num_settled)
    other_block = col("other_block")
    extended_marks = array_append("marks", xxhash64("cell", block))
    return (
        lookup_join(members, block_counts, ["cell"])
        .fillna({"open_blocks": 1, "settled_blocks": 0})
        .filter(num_pairs > 0)
        .withColumn("other_block", explode(sequence(lit(0), num_pairs - 1)))
        .withColumn(
            "marks", when(block == other_block, col("marks")).otherwise(extended_marks)
        )
        .withColumn(
            "cell",
            xxhash64("cell", least(block, other_block), greatest(block, other_block)),
        )
        .select(*members.columns)
    )


def map_cells(
    members: DataFrame,
    func: Callable[[pa.Table, list[slice]], pa.Table],
    schema: object,
) -> DataFrame:
    """Apply ``func`` to batches of complete cells, passing their rows and one slice per cell."""

    def process_cells(
        table: pa.Table, cell_offsets: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        cumulative_weights = lengths_to_offsets(table["weight"].to_numpy())[
            cell_offsets
        ]
        for start, end in iter_row_ranges(cumulative_weights, BLOCK_WEIGHT):
            local_offsets = (
                cell_offsets[start : end + 1] - cell_offsets[start]
            ).tolist()
            rows = table[cell_offsets[start] : cell_offsets[end]]
            yield from func(
                rows, list(map(slice, local_offsets, local_offsets[1:]))
            ).to_batches()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending_batches: list[pa.RecordBatch] = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending_batches, batch])
            cell_offsets = find_run_offsets(table["cell"].to_numpy())[:-1]
            yield from process_cells(table, cell_offsets)
            pending_batches = table[cell_offsets[-1] :].to_batches()
        if pending_batches:
            table = pa.Table.from_batches(pending_batches)
            yield from process_cells(table, np.array([0, len(table)]))

    sorted_members = members.repartition("cell").sortWithinPartitions("cell", "node")
    return sorted_members.mapInArrow(process_partition, schema)


def find_links(
    members: DataFrame, linked_pairs: Callable[[pa.Table, list[slice]], Iterable[Pairs]]
) -> DataFrame:
    """Return each linked ``node`` per cell, its count of ``links`` to rows and local ``root``."""

    def summarise_links(rows: pa.Table, cell_slices: list[slice]) -> pa.Table:
        empty_pairs = (np.empty(0, np.int32),) * 2
        left, right = map(
            np.concatenate, zip(empty_pairs, *linked_pairs(rows, cell_slices))
        )
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        link_counts = np.zeros(len(nodes), np.int64)
        np.add.at(link_counts, left, copies[right])
        np.add.at(link_counts, right, copies[left])
        roots = nodes[find_local_components(len(nodes), left, right)]
        return pa.table({"node": nodes, "links": link_counts, "root": roots}).filter(
            link_counts > 0
        )

    return materialize(
        map_cells(members, summarise_links, "node long, links long, root long")
    )


def label_components(
    rows: DataFrame, classes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links`` and ``first``, the minimum ``id`` in each row's connected component.

    Rows with the same ``fingerprint`` are duplicates and link to each other; a row without one has
    no links. ``classes`` holds each fingerprint's ``node``, ``copies`` and minimum ``id``.
    """
    nodes = materialize(
        classes.select("fingerprint", "node", "copies", "id")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(connected_components(links.select("node", "root")), "node", "left")
        .withColumn("component", coalesce("component", "node"))
    )
    min_ids = nodes.groupBy("component").agg(F.min("id").alias("first"))
    n_links = (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links")
    labels = lookup_join(nodes, min_ids, ["component"], "inner").select(
        "fingerprint", n_links, "first"
    )
    is_singleton = isnull("fingerprint")
    singletons = rows.filter(is_singleton).withColumns(
        {"n_links": lit(0), "first": col("id")}
    )
    return lookup_join(rows.filter(~is_singleton), labels, ["fingerprint"]).unionByName(
        singletons
    )


def _count_blocks(condition: Column, block_weight: int) -> Column:
    """Return an aggregate counting the blocks that matching members need, at most one each."""
    weight = F.sum(when(condition, col("weight")).otherwise(0))
    return least(ceil(weight / block_weight), count_if(condition))
