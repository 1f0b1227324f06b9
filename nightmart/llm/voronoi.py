"""Exact similarity self-join of shingle sets using recursive Voronoi partitioning.

Jaccard distance is a metric. Each member of a cell is assigned to the region of its nearest pivot
(its home region). If two members are within distance r, the triangle inequality puts each at most
2r farther from the other's pivot than from its own. Each member is therefore replicated to every
lower-numbered region within that margin, and each matching pair is compared in exactly one region
that is the home region of either member.

Regions are split recursively: by Spark while they are too large for a task, and then locally
within the task. A region that pivots no longer split effectively, such as a dense cluster of
near-duplicates, falls back to an all-pairs comparison, tiled if it is large. If only connected
components are needed, members already known to be connected to its centre are not compared with
each other, which keeps the cost of a dense cluster linear in its size.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    count_if,
    element_at,
    explode,
    isnotnull,
    lit,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from nightmart.llm import cells
from nightmart.llm.arrays import RaggedArray, flatten, lengths_to_offsets, take_rows
from nightmart.llm.pairs import (
    Pairs,
    find_local_components,
    overlaps,
    owned_pair_mask,
    matrix_to_pairs,
    slice_rows,
)
from nightmart.llm.shingles import ShingleSimilarity
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import stack
from nightmart.workspace import materialize

_MAX_PIVOTS = 32
# A split justifies its replication cost if the regions hold at most this fraction of a cell's pairs.
_MAX_SPLIT_COST_RATIO = 0.75


def join_cells(
    members: DataFrame,
    similarity: ShingleSimilarity,
    block_weight: int,
    every_link: bool,
) -> DataFrame:
    """Return the similarity links within each cell, in the format of `cells.find_links`.

    ``members`` needs a ``text`` column and an ``oddity`` score, which is low for good pivots.
    Unless ``every_link`` is set, links between transitively connected members may be omitted.
    """

    def find_similar_pairs(
        table: pa.Table, cell_slices: list[slice]
    ) -> Iterator[Pairs]:
        sets = similarity.sets(table["text"])
        marks = flatten(table["marks"])
        for cell in cell_slices:
            pair_mask = owned_pair_mask(slice_rows(marks, cell))
            yield matrix_to_pairs(
                join_region(slice_rows(sets, cell), pair_mask, similarity), cell
            )

    leaf_cells = []
    root_links = []
    has_root = isnotnull("root")
    while not (
        oversized_cells := cells.find_oversized_cells(members, block_weight)
    ).isEmpty():
        leaf_cells.append(lookup_join(members, oversized_cells, ["cell"], "anti"))
        oversized_members = lookup_join(members, oversized_cells, ["cell"], "inner")
        assigned = materialize(
            _place(oversized_members, similarity, settle=not every_link)
        )
        root_links.append(assigned.where(has_root).select("node", "root"))
        cells_to_split = materialize(_select_cells_to_split(assigned))
        dense_members = lookup_join(assigned, cells_to_split, ["cell"], "anti")
        leaf_cells.append(
            cells.split_oversized_cells(dense_members, block_weight, has_root).select(
                *members.columns
            )
        )
        split_members = _regions_to_cells(
            lookup_join(assigned, cells_to_split, ["cell"], "semi")
        )
        members = materialize(split_members.select(*members.columns))
    return stack(
        [
            cells.find_links(stack([*leaf_cells, members]), find_similar_pairs),
            *root_links,
        ]
    )


def join_region(
    sets: RaggedArray, pair_mask: np.ndarray, similarity: ShingleSimilarity
) -> np.ndarray:
    """Return a mask of the similar pairs in ``pair_mask``. Both are upper triangular matrices."""
    if not pair_mask.any():
        return pair_mask
    sets = pd.factorize(sets[0])[0], sets[1]
    home_regions, membership = regions(
        sets, np.arange(len(pair_mask)), similarity.radius
    )
    if np.square(membership.mean(axis=0)).sum() > _MAX_SPLIT_COST_RATIO:
        sizes = np.diff(sets[1])
        return pair_mask & similarity.links(
            overlaps(sets).astype(np.int64), sizes, sizes[:, None]
        )
    matches = np.zeros_like(pair_mask)
    for region, rows in enumerate(map(np.flatnonzero, membership.T)):
        is_home = home_regions[rows] == region
        submatrix = np.ix_(rows, rows)
        region_mask = pair_mask[submatrix] & (is_home | is_home[:, None])
        matches[submatrix] |= join_region(
            take_rows(*sets, rows), region_mask, similarity
        )
    return matches


def regions(
    sets: RaggedArray, candidates: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home region and a region membership matrix that includes replicas.

    Sets must contain small integers. Pivots are chosen from ``candidates`` by farthest-first
    traversal, until every candidate is within ``2 * radius`` of a pivot or the limit is reached.
    """
    values, offsets = sets
    sizes, distances = np.diff(offsets), []
    min_distances = np.full(len(candidates), np.inf)
    pivot = candidates[0]
    while len(distances) < _MAX_PIVOTS and min_distances.max() > 2 * radius:
        in_pivot = np.zeros(len(values), bool)
        in_pivot[values[offsets[pivot] : offsets[pivot + 1]]] = True
        overlap = np.add.reduceat(in_pivot[values], offsets[:-1], dtype=np.int32)
        distances.append(1 - overlap / (sizes + sizes[pivot] - overlap))
        min_distances = np.minimum(min_distances, distances[-1][candidates])
        pivot = candidates[min_distances.argmax()]
    pivot_distances = np.column_stack(distances)
    home_regions = pivot_distances.argmin(axis=1)
    within_margin = (
        pivot_distances <= pivot_distances.min(axis=1, keepdims=True) + 2 * radius
    )
    return home_regions, within_margin & (
        np.arange(len(distances)) <= home_regions[:, None]
    )


def _place(
    members: DataFrame, similarity: ShingleSimilarity, settle: bool
) -> DataFrame:
    """Assign ``regions`` to each member of the oversized cells, with the home region last.

    Every block of a cell receives the same candidates, so all blocks choose the same pivots. The
    candidate with the lowest ``oddity`` is the cell's centre. With ``settle``, it becomes the
    ``root`` of the members connected to it within their block.
    """
    candidates = (
        members.groupBy("cell", pmod(xxhash64("node", "cell"), lit(_MAX_PIVOTS)))
        .agg(
            min_by(struct("*"), struct("oddity", xxhash64("cell", "node"))).alias("row")
        )
        .select(
            "row.*", explode(sequence(lit(0), col("row.blocks") - 1)).alias("block")
        )
        .withColumn("is_candidate", lit(True))
    )
    block_members = members.withColumns(
        {"block": pmod(xxhash64("node"), "blocks"), "is_candidate": lit(False)}
    )

    def assign_block_regions(table: pa.Table) -> pa.Table:
        values, offsets = similarity.sets(table["text"])
        sets = (pd.factorize(values)[0], offsets)
        is_candidate = table["is_candidate"].to_numpy()
        candidate_rows = np.flatnonzero(is_candidate)
        candidate_rows = candidate_rows[
            np.argsort(table["oddity"].to_numpy()[candidate_rows], kind="stable")
        ]
        _, membership = regions(sets, candidate_rows, similarity.radius)
        region_ids = pa.ListArray.from_arrays(
            lengths_to_offsets(membership.sum(axis=1)), membership.nonzero()[1]
        )

        pair_mask = np.triu(np.full((len(table), len(table)), settle), 1)
        components = find_local_components(
            len(table), *join_region(sets, pair_mask, similarity).nonzero()
        )
        connected_to_centre = (components == components[candidate_rows[0]]) & settle
        roots = pa.array(
            np.full(len(table), table["node"][candidate_rows[0]].as_py()),
            mask=~connected_to_centre,
        )
        assigned = table.append_column("regions", region_ids).append_column(
            "root", roots
        )
        return assigned.filter(~is_candidate)

    def assign_regions(table: pa.Table, blocks: list[slice]) -> pa.Table:
        return pa.concat_tables(assign_block_regions(table[block]) for block in blocks)

    keyed_by_block = block_members.unionByName(candidates).withColumns(
        {"whole_cell": col("cell"), "cell": xxhash64("cell", "block")}
    )
    schema = StructType(
        [*keyed_by_block.schema, *StructType.fromDDL("regions array<long>, root long")]
    )
    return cells.map_cells(keyed_by_block, assign_regions, schema).withColumn(
        "cell", col("whole_cell")
    )


def _select_cells_to_split(assigned: DataFrame) -> DataFrame:
    """Return the cells where splitting eliminates enough pairwise comparisons."""
    is_home = col("region") == element_at("regions", -1)
    return (
        assigned.select("cell", "regions", explode("regions").alias("region"))
        .groupBy("cell", "region")
        .agg(count("*").alias("members"), count_if(is_home).alias("residents"))
        .groupBy("cell")
        .agg((F.sum(col("members") ** 2) / F.sum("residents") ** 2).alias("share"))
        .where(col("share") <= _MAX_SPLIT_COST_RATIO)
        .select("cell")
    )


def _regions_to_cells(assigned: DataFrame) -> DataFrame:
    """Convert each region into a new cell.

    Replicas share a mark so that pairs of them are skipped: such a pair is compared in the home
    region of one of the two.
    """
    is_home = col("region") == element_at("regions", -1)
    replica_marks = array_append("marks", col("cell"))
    return (
        assigned.withColumn("region", explode("regions"))
        .withColumn("cell", xxhash64("region", "cell"))
        .withColumn("marks", when(is_home, col("marks")).otherwise(replica_marks))
        .drop("blocks", "regions", "region")
    )
