"""Iterative graph algorithms implemented with joins and aggregations.

No step collects a node's adjacency list, and each iteration is materialized to shared storage, so
the algorithms tolerate high-degree nodes and executor loss.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    when,
)

from nightmart.operators.joins import lookup_join, repeated_lookup
from nightmart.operators.rows import stack
from nightmart.workspace import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node id in its ``component``.

    ``input_edges`` has two columns of node ids. The large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), alternate until every component is a
    star. A path graph converges in a number of iterations that is logarithmic in its length.
    """
    src, dst = (col(name) for name in input_edges.columns)
    edges = materialize(
        input_edges.filter(src != dst)
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("lower"))
        .distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("lower", "lower").distinct()
    return edges.union(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = edges.groupBy(col("node").alias("via")).agg(
        F.min("lower").alias("lowest")
    )
    return (
        lookup_join(edges.withColumnRenamed("lower", "via"), min_neighbours, ["via"])
        .select("node", coalesce("lowest", "via").alias("lower"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its lower-id neighbours to the minimum node among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    relinked_node = when(col("lower") == col("lowest"), col("node")).otherwise(
        col("lower")
    )
    return (
        lookup_join(edges, min_neighbours, ["node"])
        .select(relinked_node.alias("node"), col("lowest").alias("lower"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node has a single root, treating each lower endpoint as its own root."""
    root_candidates = edges.select(
        explode(array("node", "lower")).alias("end"), "lower"
    )
    conflict_flags = root_candidates.groupBy("end").agg(
        (F.min("lower") < F.max("lower")).alias("is_disputed")
    )
    return conflict_flags.filter("is_disputed").isEmpty()


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` after ``iterations`` steps. Scores sum to 1.

    ``nodes`` has one row per ``node``. ``edges`` has ``origin``, ``node`` and a positive
    ``weight``, and must reference only listed nodes. Both are read more than once. Initial scores
    are uniform, and a dangling node (no outgoing edges) distributes its score evenly to all nodes.

    Each iteration adds a uniform teleport term to every node, and all these terms propagate along
    the edges identically. It is therefore enough to propagate unit mass from each node, hop by hop,
    and weight the hops afterwards. This avoids a second pass per iteration to sum dangling mass.
    """
    out_weights = edges.groupBy("origin").agg(F.sum("weight").alias("out_weight"))
    transition_weight = damping * col("weight") / col("out_weight")
    transitions = materialize(
        lookup_join(edges, out_weights, ["origin"]).select(
            "origin", "node", transition_weight.alias("fraction")
        )
    )
    hop_dfs = [nodes.select("node", lit(1.0).alias("amount"))]
    incoming_mass = F.sum(col("amount") * col("fraction")).alias("amount")
    with repeated_lookup(transitions, "origin") as join_transitions:
        for _ in range(iterations):
            contributions = join_transitions(hop_dfs[-1].toDF("origin", "amount"))
            hop_dfs.append(
                materialize(contributions.groupBy("node").agg(incoming_mass))
            )

    all_hops = stack(
        hop_df.withColumn("age", lit(hop)) for hop, hop_df in enumerate(hop_dfs)
    )
    mass_by_hop = dict(all_hops.groupBy("age").agg(F.sum("amount")).collect())
    hop_weight = get(lit(_compute_teleport_terms(mass_by_hop, iterations)), "age")
    return all_hops.groupBy("node").agg(
        F.sum(hop_weight * col("amount")).alias("score")
    )


def _compute_teleport_terms(
    mass_by_hop: dict[int, float], iterations: int
) -> list[float]:
    """Return each iteration's teleport term, latest first, chosen so that the scores sum to 1."""
    terms: list[float] = []
    for _ in range(iterations + 1):
        propagated_mass = sum(
            term * mass_by_hop.get(hop, 0) for hop, term in enumerate(terms, start=1)
        )
        terms.insert(0, (1 - propagated_mass) / mass_by_hop.get(0, 1))
    return terms
