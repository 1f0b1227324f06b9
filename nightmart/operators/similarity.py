"""Exact nearest-neighbour search over sets using Jaccard similarity.

Two sets are compared only if they share a member. Counting intersections is quadratic in each
member's degree (the number of sets containing it). That is prohibitive for a high-degree *hub*,
such as a crawler that belongs to every set. Hubs are counted exactly without enumerating their
pairs:

* Sets with the same hubs form an *equivalence class*, and shared hubs are counted per class pair.
* Among sets that share only hubs with a given set, and the same number of them, the smallest are
  the most similar. So only the smallest few sets of each class are candidates for hub-only matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    bit_xor,
    ceil,
    col,
    conv,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    md5,
    pmod,
    sequence,
    substring,
    when,
    xxhash64,
)

from nightmart.functions.numbers import fill_zero
from nightmart.operators.joins import lookup_join
from nightmart.operators.ordering import top_n_per_group
from nightmart.workspace import materialize

PAIRS_PER_MEMBERSHIP = 64

_SET_KEY = ["family", "set_id"]
_OTHER_SET_KEY = ["family", "other_id"]
_MEMBER_KEY = ["family", "member"]
_PAIR_KEY = ["family", "set_id", "other_id"]


def find_most_similar_sets(
    memberships: DataFrame,
    top_n: int,
    min_shared: int,
    hub_threshold: int | None = None,
    block_size: int = 256,
) -> DataFrame:
    """Find each set's ``top_n`` most similar sets within the same family.

    Matches must have at least ``min_shared`` members in common. ``memberships`` must have distinct,
    non-null rows of ``family``, ``set_id`` and ``member``. Returns ``family``, ``set_id``,
    ``place``, ``other_id``, ``shared`` and ``similarity``; ties are broken by ascending id.

    A member of more than ``hub_threshold`` sets is a hub. The default is the highest threshold at
    which non-hubs generate at most `PAIRS_PER_MEMBERSHIP` pairs per input row, keeping their cost
    linear in the input size. ``hub_threshold`` and ``block_size`` affect only performance.
    """
    memberships = materialize(memberships)
    eligible_sets = (
        memberships.groupBy(*_SET_KEY).count().filter(col("count") >= min_shared)
    )
    memberships = materialize(
        _with_degree(lookup_join(memberships, eligible_sets, _SET_KEY, "semi"))
    )
    hub_threshold = hub_threshold or compute_hub_degree_threshold(memberships)
    set_sizes = memberships.groupBy(*_SET_KEY).agg(count("*").alias("set_size"))
    pairs = _count_shared_members(
        memberships.filter(col("degree").between(2, hub_threshold)), block_size
    )
    hub_memberships = memberships.filter(col("degree") > hub_threshold).drop("degree")
    if not hub_memberships.isEmpty():
        pairs = _add_shared_hubs(
            pairs, hub_memberships, set_sizes, top_n, min_shared, block_size
        )

    is_different_set = col("set_id") != col("other_id")
    candidates = pairs.filter(is_different_set & (col("shared") >= min_shared))
    pairs_with_sizes = lookup_join(
        lookup_join(candidates, set_sizes, _SET_KEY),
        set_sizes.toDF(*_OTHER_SET_KEY, "other_size"),
        _OTHER_SET_KEY,
    )
    union_size = col("set_size") + col("other_size") - col("shared")
    scored_pairs = pairs_with_sizes.withColumn("similarity", col("shared") / union_size)
    order_by = [desc("similarity"), asc("other_id")]
    nearest_neighbours = top_n_per_group(scored_pairs, _SET_KEY, order_by, top_n)
    return nearest_neighbours.select(
        *_SET_KEY, "place", "other_id", "shared", "similarity"
    )


def compute_hub_degree_threshold(memberships: DataFrame) -> int:
    """Return the highest ``degree`` at which the cumulative pair count stays within budget.

    N memberships have fewer than sqrt(2N) distinct degrees, bounding the rows sent to the driver.
    """
    histogram = sorted(memberships.groupBy("degree").count().collect())
    pair_budget = PAIRS_PER_MEMBERSHIP * sum(row_count for _, row_count in histogram)
    threshold = 1
    for degree, row_count in histogram:
        pair_budget -= row_count * degree / 2
        if pair_budget >= 0:
            threshold = degree
    return threshold


def _with_degree(memberships: DataFrame) -> DataFrame:
    degrees = memberships.groupBy(*_MEMBER_KEY).agg(count("*").alias("degree"))
    return lookup_join(memberships, degrees, _MEMBER_KEY)


def _count_shared_members(memberships: DataFrame, block_size: int) -> DataFrame:
    """Count shared members per pair of sets, including both directions and self-pairs.

    Each member's sets are hashed into blocks of about ``block_size``, and each block pair has its
    own join key. This bounds the work per key and distributes high-degree members across tasks.
    """
    num_blocks = ceil(col("degree") / block_size)
    block_assignments = memberships.withColumn(
        "block", pmod(xxhash64("set_id"), num_blocks)
    )
    join_keys = ["member", "family", "first_block", "second_block"]
    # Pair each set with its own block and all later blocks, so each block pair is joined only once.
    later_blocks = sequence("block", num_blocks - 1)
    earlier_blocks = sequence(lit(0), "block")
    left_df = block_assignments.select(
        "member", "family", "block", explode(later_blocks), "set_id"
    )
    right_df = block_assignments.select(
        "member", "family", explode(earlier_blocks), "block", "set_id"
    )
    low_id, high_id = col("low"), col("high")
    return (
        left_df.toDF(*join_keys, "one")
        # A broadcast join would process all of a member's block pairs in the task that read it.
        .join(right_df.toDF(*join_keys, "other").hint("merge"), join_keys)
        .filter("first_block < second_block OR one <= other")
        .withColumns({"low": least("one", "other"), "high": greatest("one", "other")})
        .groupBy("family", "low", "high")
        .agg(count("*").alias("shared"))
        .withColumn("set_id", explode(array_distinct(array(low_id, high_id))))
        .withColumn(
            "other_id", when(col("set_id") == low_id, high_id).otherwise(low_id)
        )
        .select(*_PAIR_KEY, "shared")
    )


def _add_shared_hubs(
    pairs: DataFrame,
    hub_memberships: DataFrame,
    set_sizes: DataFrame,
    top_n: int,
    min_shared: int,
    block_size: int,
) -> DataFrame:
    """Add shared hub counts to ``pairs``, and include hub-only pairs that may rank in the top N."""
    classes = materialize(_classes(hub_memberships).join(set_sizes, _SET_KEY))
    set_to_class = classes.select(*_SET_KEY, "class_id")
    representatives = classes.filter(col("set_id") == col("class_id")).select(*_SET_KEY)
    class_hubs = materialize(
        lookup_join(hub_memberships, representatives, _SET_KEY, "semi")
    )
    class_pairs = materialize(
        _count_shared_members(_with_degree(class_hubs), block_size)
    ).toDF("family", "class_id", "other_class", "shared_hubs")

    pairs_with_classes = lookup_join(
        lookup_join(pairs, set_to_class, _SET_KEY),
        set_to_class.toDF(*_OTHER_SET_KEY, "other_class"),
        _OTHER_SET_KEY,
    )
    pair_totals = (
        lookup_join(
            pairs_with_classes, class_pairs, ["family", "class_id", "other_class"]
        )
        .select(*_PAIR_KEY, (col("shared") + fill_zero("shared_hubs")).alias("shared"))
        .filter(col("shared") >= min_shared)
    )

    # Keep one extra candidate, since a set can be among the smallest of its own class.
    order_by_size = [asc("set_size"), asc("other_id")]
    candidate_limit = top_n + 1
    other_sets = classes.withColumnsRenamed(
        {"set_id": "other_id", "class_id": "other_class"}
    )
    smallest_sets = top_n_per_group(
        other_sets, ["other_class", "family"], order_by_size, candidate_limit
    )
    eligible_class_pairs = class_pairs.filter(col("shared_hubs") >= min_shared)
    class_candidates = top_n_per_group(
        lookup_join(
            eligible_class_pairs,
            smallest_sets.drop("place"),
            ["family", "other_class"],
            "inner",
        ),
        ["class_id", "family", "shared_hubs"],
        order_by_size,
        candidate_limit,
    )
    hub_only_pairs = lookup_join(
        set_to_class, class_candidates, ["family", "class_id"], "inner"
    ).select(*_PAIR_KEY, col("shared_hubs").alias("shared"))
    return (
        pair_totals.union(hub_only_pairs)
        .groupBy(*_PAIR_KEY)
        .agg(F.max("shared").alias("shared"))
    )


def _classes(hub_memberships: DataFrame) -> DataFrame:
    """Group sets with identical hubs into classes, using the minimum set id as ``class_id``.

    Hubs are compared by a 128-bit digest to avoid collecting all of a set's hubs into a single row.
    """
    member_hash = md5(col("member").cast("string"))
    hash_halves = (
        conv(substring(member_hash, start, 16), 16, -10).cast("bigint")
        for start in (1, 17)
    )
    digests = hub_memberships.groupBy(*_SET_KEY).agg(
        array(*map(bit_xor, hash_halves)).alias("digest")
    )
    class_ids = digests.groupBy("family", "digest").agg(
        F.min("set_id").alias("class_id")
    )
    return lookup_join(digests, class_ids, ["family", "digest"]).drop("digest")
