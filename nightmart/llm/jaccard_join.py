"""Group near-duplicate documents with an exact Jaccard similarity join in metric space.

The join itself is in `voronoi`. Pivots can't separate documents with no shingles in common, since
they are all at distance 1, so the recursion doesn't start from the whole corpus. Prefix filtering
builds the initial cells: two linked documents always share a shingle that is among the rarest of
both. All documents with such a shingle are assigned to a cell keyed by the first of them.

Exact duplicates are joined once, through a representative. No link is missed or approximated,
unless two shingles of the compared documents have a 64-bit hash collision.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    get,
    isnotnull,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from nightmart.llm import cells, voronoi
from nightmart.llm.arrays import lengths_to_offsets
from nightmart.llm.expressions import row_identity
from nightmart.llm.shards import (
    SHARD_BYTES,
    DistributedKeyCounter,
    assign_shards,
    map_shards_with_responses,
)
from nightmart.llm.shingles import ShingleSimilarity
from nightmart.operators.joins import lookup_join, prefilter_by_keys
from nightmart.workspace import materialize

_PROFILE_SCHEMA = "n_shingles long, n_unique long, fingerprint binary, rarest array<long>, text string"


def find_near_duplicate_groups(
    documents: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    shard_bytes: int = SHARD_BYTES,
    block_weight: int = cells.BLOCK_WEIGHT,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` to other rows.

    Two rows are linked if the Jaccard similarity of their shingle sets (see
    `ShingleSimilarity.sets`) is greater than or equal to ``threshold``. ``component_id`` is the
    minimum id in the row's connected component.

    A null or empty text has no links, and long texts are not truncated. Every row is treated as a
    document, even if it is a duplicate or its id is null; null ids sort last. Other columns are
    ignored, and an empty input gives an empty result.

    Counting links is quadratic in the size of a near-duplicate cluster. Disabling ``count_links``
    avoids that cost; the groups are the same, and ``n_links`` is omitted.
    """
    groups = _compute_groups(
        documents, words, threshold, count_links, shard_bytes, block_weight
    ).select(
        "id.doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )
    return groups if count_links else groups.drop("n_links")


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the lowest-id row of each group from `find_near_duplicate_groups`, with all columns."""
    row_count = count("*")
    is_first = every(col("id") == col("first"))
    duplicate_ids = materialize(
        _compute_groups(
            documents, words, threshold, False, SHARD_BYTES, cells.BLOCK_WEIGHT
        )
        .filter(isnotnull("fingerprint"))
        .groupBy("id")
        .agg(
            is_first.alias("is_first"),
            (~is_first | (row_count > 1)).alias("is_surplus"),
        )
        .filter("is_surplus")
    )
    rows = documents.select(row_identity().alias("id"), struct("*").alias("row"))
    deduplicated = lookup_join(rows, duplicate_ids, ["id"], "anti")
    if not (tied_ids := duplicate_ids.filter("is_first").select("id")).isEmpty():
        tied_rows = lookup_join(
            prefilter_by_keys(rows, ["id"], tied_ids), tied_ids, ["id"], "semi"
        )
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["id"]))
    return deduplicated.select("row.*")


def _compute_groups(
    documents: DataFrame,
    words: int,
    threshold: float,
    count_links: bool,
    shard_bytes: int,
    block_weight: int,
) -> DataFrame:
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "A shingle needs a word, and the threshold must be above 0 and at most 1"
        )
    similarity = ShingleSimilarity(words, Fraction(threshold).limit_denominator(10**6))
    profiles = materialize(
        _build_profiles(documents, similarity, shard_bytes).withColumn(
            "node", monotonically_increasing_id()
        )
    )
    candidates = profiles.filter(isnotnull("fingerprint"))
    classes = materialize(
        candidates.groupBy("fingerprint").agg(
            F.min("node").alias("node"),
            count("*").alias("copies"),
            F.min("id").alias("id"),
        )
    )
    initial_cells = materialize(
        _assign_initial_cells(candidates.join(classes, "node", "semi"), similarity)
    )
    texts = prefilter_by_keys(
        candidates, ["node"], initial_cells.select("node")
    ).select(
        "node",
        (col("n_shingles") + cells.MIN_WEIGHT).alias("weight"),
        (col("n_unique") / col("n_shingles")).alias("oddity"),
        "text",
    )
    members = materialize(
        initial_cells.join(classes.select("node", "copies"), "node").join(texts, "node")
    )
    links = voronoi.join_cells(members, similarity, block_weight, count_links)
    return cells.label_components(
        profiles.select("id", "n_shingles", "fingerprint"), classes, links
    )


def _build_profiles(
    documents: DataFrame, similarity: ShingleSimilarity, shard_bytes: int
) -> DataFrame:
    """Return each row's ``id``, ``n_shingles`` and ``n_unique`` (shingles found in no other row).

    Rows that are candidates for a link also have a ``fingerprint`` of their shingle set, their
    ``text``, and their ``rarest`` shingles, excluding the unique ones.
    """
    rows = documents.select(row_identity().alias("id"), "doc_id", "text")
    shards, routes = assign_shards(rows, shard_bytes)
    counter = DistributedKeyCounter(routes)

    def extract_shingles(shard: pa.Table) -> np.ndarray:
        return similarity.sets(shard["text"])[0]

    def profile_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = similarity.sets(shard["text"])
        doc_freqs = counter.read_answers(shingles, responses)
        sizes = np.diff(offsets)
        n_unique = np.diff(lengths_to_offsets(doc_freqs == 1)[offsets])
        max_unmatched = similarity.spare(sizes)
        is_candidate = (sizes > 0) & (n_unique <= max_unmatched)
        fingerprints = [None] * len(shard)
        rarest = [None] * len(shard)
        for row in np.flatnonzero(is_candidate):
            row_slice = slice(offsets[row], offsets[row + 1])
            fingerprints[row] = xxhash.xxh3_128_digest(shingles[row_slice])
            freq_order = np.argsort(doc_freqs[row_slice], kind="stable")
            rarest[row] = shingles[row_slice][
                freq_order[n_unique[row] : max_unmatched[row] + 1]
            ].view(np.int64)
        return pa.table(
            {
                "id": shard["id"],
                "n_shingles": sizes,
                "n_unique": n_unique,
                "fingerprint": pa.array(fingerprints, pa.binary()),
                "rarest": pa.array(rarest, pa.list_(pa.int64())),
                "text": pc.if_else(is_candidate, shard["text"], None),
            }
        )

    schema = StructType([rows.schema["id"], *StructType.fromDDL(_PROFILE_SCHEMA)])
    return map_shards_with_responses(
        shards,
        counter.answers(counter.tally(shards, extract_shingles)),
        profile_shard,
        schema,
    )


def _assign_initial_cells(nodes: DataFrame, similarity: ShingleSimilarity) -> DataFrame:
    """Return one row per ``node`` and ``cell``, with the node's lower cell ids as ``marks``."""
    node_cols = ["node", "n_shingles", "n_unique"]
    node_shingles = nodes.select(*node_cols, explode("rarest").alias("shingle"))
    shingle_cells = (
        node_shingles.groupBy("shingle")
        .agg(F.min("node").alias("cell"), F.max("node").alias("last"))
        .filter("cell < last")
    )
    assignments = materialize(
        lookup_join(node_shingles, shingle_cells, ["shingle"], "inner")
        .select(*node_cols, "cell")
        .distinct()
        .groupBy(*node_cols)
        .agg(sort_array(collect_list("cell")).alias("cells"))
        .select("*", posexplode("cells").alias("place", "cell"))
        .select(*node_cols, "cell", F.slice("cells", 1, col("place")).alias("marks"))
    )
    # A cell owns no pairs if all its members share the same minimum cell and it is another cell.
    min_cell = coalesce(get("marks", 0), "cell")
    owns_pairs = (F.min(min_cell) < F.max(min_cell)) | (F.max(min_cell) == col("cell"))
    required_cells = (
        assignments.groupBy("cell")
        .agg(owns_pairs.alias("owns_pairs"), F.min("n_shingles").alias("smallest"))
        .filter("owns_pairs")
    )
    size = col("n_shingles")
    can_meet_threshold = similarity.links(size - col("n_unique"), size, col("smallest"))
    members = lookup_join(assignments, required_cells, ["cell"], "inner").filter(
        can_meet_threshold
    )
    return members.select("node", "cell", "marks")
