"""User segmentation based on app activity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, get, lit, log1p

from nightmart.learning.points import can_be_clustered
from nightmart.model.activity import ACTIVITY_COUNTS, activity_per_user
from nightmart.operators.rows import deduplicate_by_id
from nightmart.sources import Source, open_tables
from nightmart.workspace import materialize


def segment_users(
    spark: SparkSession, source: Source, segments: int = 5, seed: int = 1
) -> DataFrame:
    """Cluster all users by k-means on their likes, views, posts, diary entries and consultations.

    The five counts are scaled as ln(1 + count), which keeps crawlers from forming their own
    segments. Segments are numbered from least to most active, so ids are comparable across runs.
    """
    tables = open_tables(spark, source)
    user_activity = materialize(
        activity_per_user(tables, deduplicate_by_id(tables["consultations"]))
    )
    feature_vector = array_to_vector(array(*(log1p(name) for name in ACTIVITY_COUNTS)))
    features_df = user_activity.withColumn("features", feature_vector)
    if not can_be_clustered(features_df):
        return user_activity.withColumn("segment", lit(0))

    model = KMeans(k=segments, seed=seed, maxIter=50, tol=0.005).fit(features_df)
    cluster_activity = [centroid.sum() for centroid in model.clusterCenters()]
    sorted_clusters = sorted(
        range(len(cluster_activity)), key=cluster_activity.__getitem__
    )
    cluster_to_segment = [
        sorted_clusters.index(cluster) for cluster in range(len(cluster_activity))
    ]
    segment = get(lit(cluster_to_segment), "prediction")
    return model.transform(features_df).select(
        *user_activity.columns, segment.alias("segment")
    )
