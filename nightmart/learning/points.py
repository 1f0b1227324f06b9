"""Validation of feature vectors before model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, unwrap_udt, xxhash64


def can_be_clustered(features_df: DataFrame) -> bool:
    """Check whether ``features`` has at least two distinct values, as Spark's k-means requires.

    The scan short-circuits at the first row that differs, which is usually the second.
    """
    hashes = features_df.select(xxhash64(unwrap_udt("features")).alias("digest"))
    first_row = hashes.first()
    return (
        first_row is not None
        and not hashes.filter(col("digest") != first_row.digest).isEmpty()
    )
