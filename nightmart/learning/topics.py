"""Topic modelling for forum posts."""

from functools import cache
from itertools import combinations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_distinct,
    array_join,
    asc,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    explode,
    get,
    lit,
    max_by,
    regexp_replace,
    sort_array,
    sqrt,
    struct,
)

from nightmart.functions.text import words
from nightmart.learning.points import can_be_clustered
from nightmart.operators.aggregates import share_of_group_total
from nightmart.operators.joins import lookup_join
from nightmart.operators.ordering import top_n_per_group
from nightmart.operators.rows import deduplicate_by_id
from nightmart.sources import Source, open_tables
from nightmart.workspace import materialize

# A word is informative if it occurs in at least two posts, but in at most this fraction of them.
MAX_DOCUMENT_FREQUENCY = 0.15
# Maximum number of hashed word features, which bounds the size of the cluster centroids.
MAX_FEATURES = 2**15

CLUSTERS_PER_THEME = 5
WORDS_PER_THEME = 8

_MARKUP_AND_LINKS = r"</?[A-Za-z][^<>]*>|https?://\S+"


def forum_post_topics(
    spark: SparkSession, source: Source, themes: int = 8, seed: int = 1
) -> DataFrame:
    """Discover topics across all posts and compute each forum's topic distribution.

    Returns one row per known forum and topic that occurs in it. ``top_words`` labels the topic,
    ``post_count`` counts the forum's posts about it, and a forum's ``share`` values sum to 1.
    Topics are numbered by descending size. Posts with no informative words get a null topic.

    Posts are short and mostly cover one topic, so they are clustered as bags of words. K-means
    tends to split one topic and merge two others, so it is fitted with several clusters per topic
    and the most similar are merged. Each post is then assigned a topic by a weighted word vote.
    """
    tables = open_tables(spark, source)
    plain_text = regexp_replace("content", _MARKUP_AND_LINKS, " ")
    posts = materialize(
        deduplicate_by_id(tables["posts"]).select(
            "id", "forum_id", array_distinct(words(plain_text)).alias("words")
        )
    )
    post_words = materialize(_extract_informative_words(posts))
    votes = materialize(_compute_word_votes(_cluster_posts(post_words, themes, seed)))
    post_topics = (
        lookup_join(post_words, votes, ["word"], "inner")
        .groupBy("id", "topic")
        .agg(F.sum("vote").alias("votes"))
        .groupBy("id")
        .agg(max_by("topic", struct("votes", "topic")).alias("topic"))
    )
    ranked_words = sort_array(collect_list(struct("place", "word")))["word"]
    topic_labels = (
        top_n_per_group(votes, ["topic"], [desc("vote"), asc("word")], WORDS_PER_THEME)
        .groupBy("topic")
        .agg(array_join(ranked_words, " ").alias("top_words"))
    )
    forums = tables["forums"].select(col("id").alias("forum_id"), "name").distinct()
    return (
        posts.join(post_topics, "id", "left")
        .groupBy("forum_id", "topic")
        .agg(count("*").alias("post_count"))
        .join(forums, "forum_id")
        .join(broadcast(topic_labels), "topic", "left")
        .withColumn("share", share_of_group_total("post_count", "forum_id"))
        .select("forum_id", "name", "topic", "top_words", "post_count", "share")
    )


def merge_clusters(word_weights: np.ndarray, num_topics: int) -> list[tuple[int, ...]]:
    """Merge the rows of a cluster-by-word matrix into ``num_topics`` groups, by descending weight.

    Each step merges the two groups that lose the least log-likelihood by sharing one word
    distribution, so near-duplicate and nearly empty clusters are merged first.
    """

    @cache
    def neg_log_likelihood(group: tuple[int, ...]) -> float:
        weights = word_weights[list(group)].sum(axis=0)
        weights = weights[weights > 0]
        return -weights @ np.log(weights / weights.sum())

    def merge_cost(pair: tuple[tuple[int, ...], ...]) -> float:
        return (
            neg_log_likelihood(pair[0] + pair[1])
            - neg_log_likelihood(pair[0])
            - neg_log_likelihood(pair[1])
        )

    groups = [(cluster,) for cluster in range(len(word_weights))]
    while len(groups) > num_topics:
        closest = min(combinations(groups, 2), key=merge_cost)
        groups = [group for group in groups if group not in closest] + [
            closest[0] + closest[1]
        ]
    return sorted(groups, key=lambda group: -word_weights[list(group)].sum())


def _extract_informative_words(posts: DataFrame) -> DataFrame:
    """Return one row per post ``id`` and ``word``, filtered by document frequency."""
    post_words = posts.select("id", explode("words").alias("word"))
    max_doc_count = max(2, MAX_DOCUMENT_FREQUENCY * posts.count())
    vocabulary = (
        post_words.groupBy("word")
        .count()
        .filter(col("count").between(2, max_doc_count))
    )
    return lookup_join(post_words, vocabulary.select("word"), ["word"], "semi")


def _cluster_posts(post_words: DataFrame, num_topics: int, seed: int) -> DataFrame:
    """Cluster the posts and return each one's informative ``words`` and assigned ``topic``."""
    num_features = min(
        4 * post_words.agg(approx_count_distinct("word")).first()[0] + 1, MAX_FEATURES
    )
    hasher = HashingTF(
        inputCol="words", outputCol="features", numFeatures=num_features, binary=True
    )
    posts = materialize(
        post_words.groupBy("id").agg(collect_list("word").alias("words"))
    )
    points = hasher.transform(posts)
    if not can_be_clustered(points):
        return points.withColumn("topic", lit(0))
    kmeans = KMeans(
        k=CLUSTERS_PER_THEME * num_topics,
        distanceMeasure="cosine",
        maxIter=8,
        seed=seed,
    )
    model = kmeans.fit(points)
    centroids = np.array(model.clusterCenters())
    groups = merge_clusters(
        centroids * np.c_[model.summary.clusterSizes[: len(centroids)]], num_topics
    )
    cluster_to_topic = {
        cluster: topic for topic, group in enumerate(groups) for cluster in group
    }
    topics = lit([topic for _, topic in sorted(cluster_to_topic.items())])
    return model.transform(points).withColumn("topic", get(topics, "prediction"))


def _compute_word_votes(posts: DataFrame) -> DataFrame:
    """Return each ``word``, the ``topic`` where it is most overrepresented, and its ``vote``."""
    word_counts = materialize(
        posts.select(explode("words").alias("word"), "topic")
        .groupBy("word", "topic")
        .count()
    )
    sizes = dict(word_counts.groupBy("topic").sum("count").collect())
    total = sum(sizes.values()) or 1
    shares = lit(
        [sizes.get(topic, 0) / total for topic in range(max(sizes, default=0) + 1)]
    )
    word_total = F.sum("count").over(Window.partitionBy("word"))
    residual = (col("count") - get(shares, "topic") * word_total) / sqrt(word_total + 1)
    return (
        word_counts.withColumn("vote", residual)
        .groupBy("word")
        .agg(F.max(struct("vote", "topic")).alias("best"))
        .select("word", "best.*")
    )
