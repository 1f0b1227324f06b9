"""Group near-duplicate embeddings with a pivot-permutation index.

A vector's signature is the ordered list of its nearest pivots. Similar vectors rank the pivots in
nearly the same order, so their signatures overlap. Each vector is added to one posting list per
pair of its top-ranked pivots. Keying by pair intersects the two pivots' lists, which keeps lists
short at any table size. Vectors in the same list are candidates if they share enough pivots, and
candidates are verified by exact cosine similarity.

Signature overlap between similar vectors drops as pivots become more numerous and more alike. The
index is therefore first tuned for 99% recall on probe pairs exactly at the threshold.

Postings carry signatures rather than vectors. A vector is shuffled only to the lists where it has a
candidate, exact duplicates are indexed once, and oversized lists are tiled rather than truncated.

Since pivots are sampled from the data, a dense cluster of near-duplicates has a pivot at its
centre. Vectors within half the threshold angle of a pivot form its core. They are guaranteed to
match each other, so their links are counted without pairwise comparison.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from nightmart.llm import cells
from nightmart.llm.arrays import RaggedArray, flatten, ranges, offsets_to_row_indices
from nightmart.llm.pairs import (
    Pairs,
    overlaps,
    owned_pair_mask,
    matrix_to_pairs,
    slice_rows,
)
from nightmart.operators.joins import lookup_join
from nightmart.workspace import materialize

_FEWEST_PIVOTS = 128
_SIMILARITY_BATCH_SIZE = 1 << 21
_CORE_MARK = -1
_NUM_PROBES = 4096
# Maximum fraction of probe pairs that each of the two candidate filters may miss.
_MAX_MISS_RATE = 0.005


class IndexParams(NamedTuple):
    """Index parameters. ``signature`` and ``posted`` are lower bounds that tuning may raise.

    A vector has one posting per pair of posted pivots, so the cost is quadratic in ``posted``.
    """

    signature: int = 16
    posted: int = 5
    min_shared: int = 7
    max_pivots: int = 16384


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = 0.98,
    params: IndexParams = IndexParams(),
    block_weight: int = cells.BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows are linked if they have the same ``label`` and their ``embedding`` cosine similarity is at
    least ``threshold`` in double precision. False negatives are possible, but false positives are
    not. Each connected component is identified by its lowest id, and that row is kept. Pivots are
    fitted on a sample of at most twice ``params.max_pivots`` vectors, and the index is tuned on a
    sample of at most 4,096; every row is indexed.

    A row has no links if its label is null, or its vector is null, empty, zero, or contains a null
    or non-finite element. Vectors of different dimensions are never linked. Every row is counted,
    including duplicates and rows with a null id. Other columns are ignored, and empty input gives
    an empty result.
    """
    if not 2 <= params.posted <= params.signature:
        raise ValueError(
            "At least two pivots must be posted, and no more than the signature has"
        )
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    vector = col("embedding")
    fingerprint = struct("label", xxhash64(vector), xxhash64(F.size(vector), vector))
    rows = embeddings.select(
        col("vec_id").alias("id"),
        when(isnotnull("label") & _is_finite_nonzero(vector), fingerprint).alias(
            "fingerprint"
        ),
        vector,
    )
    classes = materialize(
        rows.filter(isnotnull("fingerprint"))
        .groupBy("fingerprint")
        .agg(
            count("*").alias("copies"),
            F.min("id").alias("id"),
            first(vector).alias("embedding"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    pivots, params = _fit_index(classes, threshold, params)
    signatures = _with_signatures(classes, pivots, threshold, params)
    postings = cells.split_oversized_cells(
        _build_postings(signatures, params), block_weight, col("in_core")
    ).drop("in_core")

    def filter_candidates(members: pa.Table, cell_slices: list[slice]) -> pa.Table:
        has_candidate = np.zeros(len(members), bool)
        for cell, pair_mask in _iter_candidate_pairs(
            members, cell_slices, params.min_shared
        ):
            has_candidate[cell] = pair_mask.any(axis=0) | pair_mask.any(axis=1)
        return members.filter(has_candidate)

    def verify_candidates(
        members: pa.Table, cell_slices: list[slice]
    ) -> Iterator[Pairs]:
        vectors = flatten(members["embedding"])
        for cell, pair_mask in _iter_candidate_pairs(
            members, cell_slices, params.min_shared
        ):
            unit_vectors = _normalize_vectors(slice_rows(vectors, cell))
            yield matrix_to_pairs(
                pair_mask & (unit_vectors @ unit_vectors.T >= threshold), cell
            )

    candidates = cells.map_cells(postings, filter_candidates, postings.schema)
    with_vectors = candidates.join(classes.select("node", "copies", vector), "node")
    links = cells.find_links(with_vectors, verify_candidates).unionByName(
        _link_core_members(signatures)
    )
    return cells.label_components(rows.drop("embedding"), classes, links).select(
        col("id").alias("vec_id"),
        "n_links",
        col("first").alias("component_id"),
        col("id").eqNullSafe(col("first")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    """Check for a finite, nonzero vector. Spark orders NaN above inf, so ``< inf`` rejects both."""
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    return is_finite & exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: RaggedArray, dim: int | None = None) -> np.ndarray:
    """L2-normalise vectors into matrix rows, then truncate or zero-pad them to ``dim`` columns."""
    values = vectors[0].astype(np.float64)
    offsets = vectors[1]
    lengths = np.diff(offsets)
    rows = offsets_to_row_indices(offsets)
    values /= np.maximum.reduceat(np.abs(values), offsets[:-1])[rows]
    values /= np.sqrt(np.add.reduceat(values * values, offsets[:-1]))[rows]
    dim = dim or int(np.median(lengths))
    if (lengths == dim).all():
        return values.reshape(-1, dim)
    matrix = np.zeros((len(lengths), dim))
    columns = ranges(np.zeros_like(lengths), lengths)
    matrix[rows[columns < dim], columns[columns < dim]] = values[columns < dim]
    return matrix


def _fit_index(
    classes: DataFrame, threshold: float, params: IndexParams
) -> tuple[np.ndarray, IndexParams]:
    """Fit the pivots and tune the index parameters for them.

    The pivot count grows with the square root of the row count, so the number of posting lists
    grows linearly with the row count.
    """
    num_vectors = classes.count()
    if not num_vectors:
        return np.ones((1, 1)), params

    def sample(size: int, row_hash: Column) -> RaggedArray:
        sampled = (
            classes.filter(pmod(row_hash, lit(num_vectors)) < 1.5 * size)
            .orderBy(row_hash)
            .limit(size)
        )
        return flatten(sampled.select("embedding").toArrow()[0])

    num_pivots = min(
        max(math.isqrt(num_vectors // 2), _FEWEST_PIVOTS), params.max_pivots
    )
    pivots = _fit_pivots(
        sample(2 * num_pivots, xxhash64("fingerprint")), num_pivots, threshold
    )
    probes = sample(_NUM_PROBES, xxhash64(lit("probe"), "fingerprint"))
    return pivots, _tune_index_params(params, pivots, probes, threshold)


def _fit_pivots(sample: RaggedArray, max_pivots: int, threshold: float) -> np.ndarray:
    """Select unit-length pivots from the sample, moving each to the centroid of its matches.

    Pivots are more than twice the threshold angle apart. Closer pivots would swap ranks under tiny
    perturbations, and vectors in different cores could match.
    """
    unit_vectors = _normalize_vectors(sample).astype(np.float32)
    pivots, num_pivots, max_similarity = (
        np.empty_like(unit_vectors),
        0,
        2 * threshold**2 - 1 - 1e-4,
    )

    def is_well_separated(candidate: np.ndarray) -> bool:
        return (pivots[:num_pivots] @ candidate < max_similarity).all()

    for candidate in unit_vectors:
        if num_pivots < max_pivots and is_well_separated(candidate):
            centroid = candidate + unit_vectors[
                unit_vectors @ candidate >= threshold
            ].sum(axis=0)
            pivots[num_pivots] = centroid / np.linalg.norm(centroid)
            num_pivots += int(is_well_separated(pivots[num_pivots]))
    selected = pivots[:num_pivots].astype(np.float64)
    return selected / np.linalg.norm(selected, axis=1, keepdims=True)


def _tune_index_params(
    params: IndexParams, pivots: np.ndarray, probes: RaggedArray, threshold: float
) -> IndexParams:
    """Return parameters under which nearly all probe pairs at the threshold become candidates."""
    perturbed = _perturb_vectors(probes, threshold)
    min_shared = max(params.min_shared, 2)
    batch_size = _SIMILARITY_BATCH_SIZE // max(pivots.shape) + 1
    required_sizes = []

    def rank_pivots(vectors: RaggedArray) -> np.ndarray:
        return (
            _compute_pivot_distances(vectors, pivots, min_shared)
            .argsort(axis=1)
            .argsort(axis=1)
            + 1
        )

    for start in range(0, len(probes[1]) - 1, batch_size):
        batch = slice(start, start + batch_size)
        # A pair shares a pivot once the signature length reaches the larger of its two ranks.
        max_ranks = np.maximum(
            rank_pivots(slice_rows(probes, batch)),
            rank_pivots(slice_rows(perturbed, batch)),
        )
        required_sizes.append(np.sort(max_ranks, axis=1)[:, [1, min_shared - 1]])
    min_sizes = np.quantile(
        np.vstack(required_sizes), 1 - _MAX_MISS_RATE, axis=0, method="higher"
    )
    num_posted, signature_size = np.maximum(
        min_sizes, [params.posted, params.signature]
    ).tolist()
    return params._replace(posted=num_posted, signature=signature_size)


def _perturb_vectors(vectors: RaggedArray, cosine: float) -> RaggedArray:
    """Generate a random unit vector for each input, with the same dimension and given cosine."""
    rng, perturbed = np.random.default_rng(0), []
    for row in range(len(vectors[1]) - 1):
        (unit_vector,) = _normalize_vectors(slice_rows(vectors, slice(row, row + 1)))
        orthogonal = rng.normal(size=len(unit_vector))
        orthogonal -= (orthogonal @ unit_vector) * unit_vector
        orthogonal /= np.linalg.norm(orthogonal) or 1
        perturbed.append(cosine * unit_vector + math.sqrt(1 - cosine**2) * orthogonal)
    return np.concatenate(perturbed), vectors[1]


def _with_signatures(
    classes: DataFrame, pivots: np.ndarray, threshold: float, params: IndexParams
) -> DataFrame:
    """Return each ``node`` with its ``signature`` and ``space``, a label/dimension blocking key."""
    broadcast_pivots = classes.sparkSession.sparkContext.broadcast(pivots)

    @arrow_udf("signature array<int>, in_core boolean")
    def signature_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_pivots = broadcast_pivots.value
        batch_size = _SIMILARITY_BATCH_SIZE // max(local_pivots.shape) + 1
        for vectors in batches:
            for start in range(0, len(vectors), batch_size):
                yield _compute_signatures(
                    vectors[start : start + batch_size],
                    local_pivots,
                    threshold,
                    params.signature,
                )

    signatures = classes.select(
        "node",
        "copies",
        xxhash64("fingerprint.label", F.size("embedding")).alias("space"),
        (F.size("embedding") + cells.MIN_WEIGHT).alias("weight"),
        signature_udf("embedding").alias("signed"),
    )
    return materialize(signatures.select("*", "signed.*").drop("signed"))


def _link_core_members(signatures: DataFrame) -> DataFrame:
    members = signatures.filter("in_core").withColumn("pivot", col("signature")[0])
    cores = members.groupBy("space", "pivot").agg(
        F.sum("copies").alias("rows"), F.min("node").alias("root")
    )
    link_count = (col("rows") - col("copies")).alias("links")
    return materialize(
        lookup_join(members, cores, ["space", "pivot"]).select(
            "node", link_count, "root"
        )
    )


def _build_postings(signatures: DataFrame, params: IndexParams) -> DataFrame:
    """Explode each ``node`` and its ``signature`` into one row per posting list (``cell``)."""
    # Marks deduplicate pairs: each belongs to the list of the two lowest pivot ids posted by both.
    cell = xxhash64("space", "low", "high").alias("cell")
    marks = array_remove("lower", col("low")).alias("marks")
    posted_pivots = sort_array(F.slice("signature", 1, params.posted)).cast(
        "array<long>"
    )
    core_marks = when(
        col("in_core"), array_append("marks", lit(_CORE_MARK).cast("long"))
    )
    return (
        signatures.withColumn("posted", posted_pivots)
        .select("*", posexplode("posted").alias("place", "high"))
        .withColumn("lower", F.slice("posted", 1, col("place")))
        .withColumn("low", explode("lower"))
        .select("node", "weight", "signature", "in_core", cell, marks)
        .withColumn("marks", coalesce(core_marks, "marks"))
    )


def _compute_pivot_distances(
    vectors: RaggedArray, pivots: np.ndarray, min_columns: int
) -> np.ndarray:
    """Return negated vector-pivot cosines, padded to ``min_columns`` with larger distances."""
    distances = -_normalize_vectors(vectors, pivots.shape[1]) @ pivots.T
    padding = np.arange(2, 2 + max(0, min_columns - len(pivots)))
    return np.hstack((distances, np.tile(padding, (len(distances), 1))))


def _compute_signatures(
    vectors: pa.Array, pivots: np.ndarray, threshold: float, size: int
) -> pa.Array:
    """Return each vector's nearest pivots in order, and whether it is in the nearest one's core.

    If there are fewer than ``size`` pivots, all signatures end in the same padding ids.
    """
    values, offsets = flatten(vectors)
    distances = _compute_pivot_distances((values, offsets), pivots, size)
    core_threshold = math.sqrt((1 + threshold) / 2) + 1e-9
    in_core = (distances.min(axis=1) < -core_threshold) & (
        np.diff(offsets) == pivots.shape[1]
    )
    nearest = np.argpartition(distances, size - 1, axis=1)[:, :size]
    order = np.take_along_axis(distances, nearest, axis=1).argsort(
        axis=1, kind="stable"
    )
    ranked = np.take_along_axis(nearest, order, axis=1).astype(np.int32)
    signatures = pa.ListArray.from_arrays(
        np.arange(0, ranked.size + 1, size), ranked.ravel()
    )
    return pa.StructArray.from_arrays([signatures, in_core], ["signature", "in_core"])


def _iter_candidate_pairs(
    members: pa.Table, cell_slices: list[slice], min_shared: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield each cell that has pairs sharing enough pivots, with a mask of those it owns."""
    signatures = flatten(members["signature"])
    marks = flatten(members["marks"])
    for cell in cell_slices:
        if cell.stop - cell.start > 1:
            pair_mask = np.triu(overlaps(slice_rows(signatures, cell)) >= min_shared, 1)
            if pair_mask.any():
                yield cell, pair_mask & owned_pair_mask(slice_rows(marks, cell))
