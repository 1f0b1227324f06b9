"""Content ranking based on user navigation paths."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from nightmart.functions.numbers import fill_zero
from nightmart.model.content import CONTENT_KEY, is_view
from nightmart.operators.graphs import page_rank
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import filter_not_null
from nightmart.operators.timelines import pair_consecutive_events
from nightmart.sources import Source, open_tables
from nightmart.workspace import materialize

MAX_TRANSITION_GAP = timedelta(minutes=30)


def content_navigation_rank(
    spark: SparkSession, source: Source, iterations: int = 15
) -> DataFrame:
    """Compute the PageRank of each viewed item in the graph of transitions between views.

    A transition links two different items that a user views consecutively, at most 30 minutes
    apart. ``in_weight`` counts an item's incoming transitions.
    """
    engagements = open_tables(spark, source)["engagements"]
    views = filter_not_null(
        engagements.filter(is_view()), ["user_id", "content_id", "updated_at"]
    )
    views = views.select("user_id", "updated_at", *CONTENT_KEY)
    nodes = materialize(
        views.select(*CONTENT_KEY)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )

    previous_key = [f"previous_{name}" for name in CONTENT_KEY]
    transitions = pair_consecutive_events(
        views.distinct(), "user_id", "updated_at", CONTENT_KEY, MAX_TRANSITION_GAP
    )
    transition_counts = transitions.groupBy(*previous_key, *CONTENT_KEY).agg(
        count("*").alias("weight")
    )
    edges = materialize(
        lookup_join(
            lookup_join(transition_counts, nodes, CONTENT_KEY),
            nodes.toDF(*previous_key, "origin"),
            previous_key,
        )
        .filter(col("origin") != col("node"))
        .select("origin", "node", "weight")
    )
    in_weights = edges.groupBy("node").agg(F.sum("weight").alias("in_weight"))
    return (
        page_rank(nodes, edges, iterations)
        .join(in_weights, "node", "left")
        .join(nodes, "node")
        .select(*CONTENT_KEY, fill_zero("in_weight").alias("in_weight"), "score")
    )
