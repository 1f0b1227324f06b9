"""Item-based recommendations of articles, stories and tracks.

An item's score for a user is its share of all user-item interactions, plus an affinity based on how
often users transition between it and the items in this user's history. Most items have only the
popularity term, so candidates are limited to neighbours of the user's items and the most popular
remaining items. This avoids a user-item cross join and scales linearly with the history.
"""

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    col,
    count,
    desc,
    explode,
    inline,
    least,
    lit,
    sequence,
    struct,
    when,
)

from nightmart.clock import current_run_time
from nightmart.functions.numbers import fill_zero
from nightmart.learning.split import is_training_row
from nightmart.model.content import CONTENT_KEY, is_like, get_distinct_publications
from nightmart.operators.joins import lookup_join
from nightmart.operators.ordering import (
    ascending,
    add_global_row_number,
    top_n_per_group,
)
from nightmart.operators.rows import stack, filter_not_null
from nightmart.operators.timelines import pair_consecutive_events
from nightmart.sources import Source, Tables, open_tables
from nightmart.workspace import materialize

# An item's neighbours are the items that users most often discover right before or after it.
DISCOVERY_GAP = timedelta(hours=1)
MIN_TRANSITIONS = 2
# Each user contributes at most two transitions per item, so an item's similarities sum to less
# than 2. This threshold alone therefore bounds the number of neighbours.
MIN_NEIGHBOUR_SIMILARITY = 0.02
# Smoothing term added to an item's audience, so a few chance transitions don't inflate similarity.
AUDIENCE_PRIOR = 20
LIKE_WEIGHT = 2

_RANKS_PER_BLOCK = 4096
_CANDIDATES_PER_TASK = 1_000_000


def recommend_content(
    spark: SparkSession, source: Source, run_time: datetime | None = None, size: int = 5
) -> DataFrame:
    """For each user with a history, recommend the top publications they have not liked or viewed.

    The last seven days before the run are held out for evaluation.
    """
    run_time = run_time or current_run_time()
    interactions = materialize(
        _get_first_interactions(open_tables(spark, source), run_time)
    )
    item_popularity = add_global_row_number(
        interactions.groupBy(*CONTENT_KEY).agg(count("*").alias("audience")),
        [desc("audience"), *ascending(*CONTENT_KEY)],
        "rank",
    )
    users = interactions.groupBy("user_id").agg(
        count("*").alias("known_pieces"), F.sum("weight").alias("total_weight")
    )
    history = lookup_join(
        interactions, item_popularity.drop("audience"), CONTENT_KEY
    ).drop(*CONTENT_KEY)
    num_interactions = max(interactions.count(), 1)
    # Excluding neighbours, each interaction adds one seen item and at most size + 1 popular items.
    num_partitions = math.ceil(num_interactions * (size + 2) / _CANDIDATES_PER_TASK)

    affinity = col("strength") * col("weight") / col("total_weight")
    neighbour_candidates = lookup_join(
        lookup_join(history, users, ["user_id"]),
        _compute_item_neighbours(history, item_popularity),
        ["rank"],
        "inner",
    ).select("user_id", col("neighbour").alias("rank"), affinity.alias("affinity"))
    seen_items = history.select("user_id", "rank", lit(True).alias("is_known"))
    candidates = (
        stack(
            [
                neighbour_candidates,
                _get_popular_candidates(users, size, num_partitions),
                seen_items,
            ]
        )
        # Duplicate candidates are rare, so map-side partial aggregation would only waste memory.
        .repartition(num_partitions, "user_id", "rank")
        .groupBy("user_id", "rank")
        .agg(
            fill_zero(F.sum("affinity")).alias("affinity"),
            count("is_known").alias("known"),
        )
        .filter(col("known") == 0)
    )
    score = col("affinity") + col("audience") / num_interactions
    scored_candidates = lookup_join(
        candidates, item_popularity, ["rank"], "inner"
    ).withColumn("score", score)
    recommendations = top_n_per_group(
        scored_candidates, ["user_id"], [desc("score"), asc("rank")], size
    )
    return recommendations.select("user_id", "place", *CONTENT_KEY, "score")


def _get_first_interactions(tables: Tables, run_time: datetime) -> DataFrame:
    """Return the first interaction time and a weight (higher if liked) per user and publication."""
    train_df = filter_not_null(tables["engagements"], ["user_id", "content_id"]).filter(
        is_training_row("updated_at", run_time)
    )
    interactions = train_df.groupBy("user_id", *CONTENT_KEY).agg(
        F.min("updated_at").alias("discovered_at"),
        F.max(when(is_like(), LIKE_WEIGHT).otherwise(1)).alias("weight"),
    )
    return lookup_join(
        interactions, get_distinct_publications(tables), CONTENT_KEY, "semi"
    )


def _compute_item_neighbours(
    history: DataFrame, item_popularity: DataFrame
) -> DataFrame:
    """Compute each item's neighbours, using popularity rank as the item id."""
    transitions = pair_consecutive_events(
        history, "user_id", "discovered_at", ["rank"], DISCOVERY_GAP
    )
    symmetric_pairs = (
        struct(col(src_col).alias("rank"), col(dst_col).alias("neighbour"))
        for src_col, dst_col in (("previous_rank", "rank"), ("rank", "previous_rank"))
    )
    transition_counts = (
        transitions.select(inline(array(*symmetric_pairs)))
        .groupBy("rank", "neighbour")
        .count()
    )
    similarity = col("count") / (col("audience") + AUDIENCE_PRIOR)
    return (
        lookup_join(
            transition_counts.filter(col("count") >= MIN_TRANSITIONS),
            item_popularity,
            ["rank"],
            "inner",
        )
        .select("rank", "neighbour", similarity.alias("strength"))
        .filter(col("strength") >= MIN_NEIGHBOUR_SIMILARITY)
    )


def _get_popular_candidates(
    users: DataFrame, size: int, num_partitions: int
) -> DataFrame:
    """Return enough top popularity ranks per user to include at least ``size`` unseen items.

    Ranks are generated in blocks because a crawler can need the whole catalogue. Blocks are tiny
    until exploded, so without an explicit ``num_partitions`` Spark would coalesce them into a
    single partition.
    """
    max_rank = col("known_pieces") + size
    block_start = col("block_start")
    block_end = least(block_start + _RANKS_PER_BLOCK - 1, max_rank)
    block_starts = sequence(lit(1), max_rank, lit(_RANKS_PER_BLOCK))
    return (
        users.withColumn("block_start", explode(block_starts))
        .repartition(num_partitions, "user_id", "block_start")
        .select("user_id", explode(sequence(block_start, block_end)).alias("rank"))
    )
