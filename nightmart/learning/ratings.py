"""Doctor ratings adjusted for rater bias."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from nightmart.operators.joins import repeated_lookup
from nightmart.operators.rows import deduplicate_by_id, filter_not_null
from nightmart.sources import Source, open_tables
from nightmart.workspace import materialize

RATING_RANGE = (1, 5)


def adjusted_doctor_ratings(
    spark: SparkSession, source: Source, iterations: int = 10, shrinkage: float = 5
) -> DataFrame:
    """Compute each doctor's mean rating, adjusted for rater bias and small sample sizes.

    A rating is modelled as the global mean plus a doctor bias and a user bias. The biases are
    fitted alternately, each regularised with ``shrinkage`` pseudo-ratings at the mean. Only ratings
    of 1 to 5 stars with a non-null user and doctor are included.
    """
    if iterations < 1:
        raise ValueError(f"Fitting takes at least one iteration, not {iterations}")
    ratings = filter_not_null(
        open_tables(spark, source)["ratings"], ["user_id", "doctor_id"]
    )
    pair_totals = materialize(
        deduplicate_by_id(ratings.filter(col("rate").between(*RATING_RANGE)))
        .groupBy("user_id", "doctor_id")
        .agg(count("*").alias("ratings"), F.sum("rate").alias("stars"))
    )
    mean_rating = F.sum("stars") / F.sum("ratings")
    global_mean = pair_totals.agg(mean_rating).first()[0] or 0.0
    residual = col("stars") - col("ratings") * (global_mean + col("offset"))
    updated_bias = (F.sum(residual) / (F.sum("ratings") + shrinkage)).alias("offset")

    doctor_biases = (
        pair_totals.withColumn("offset", lit(0.0))
        .groupBy("doctor_id")
        .agg(updated_bias)
    )
    with (
        repeated_lookup(pair_totals, "doctor_id") as join_on_doctor,
        repeated_lookup(pair_totals, "user_id") as join_on_user,
    ):
        for _ in range(iterations - 1):
            user_biases = (
                join_on_doctor(doctor_biases).groupBy("user_id").agg(updated_bias)
            )
            doctor_biases = materialize(
                join_on_user(user_biases).groupBy("doctor_id").agg(updated_bias)
            )

    return (
        pair_totals.groupBy("doctor_id")
        .agg(F.sum("ratings").alias("rating_count"), mean_rating.alias("avg_rating"))
        .join(doctor_biases, "doctor_id")
        .withColumn("adjusted_rating", global_mean + col("offset"))
        .drop("offset")
    )
