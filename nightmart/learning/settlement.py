"""Predict the probability that a booking is paid."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    floor,
    hour,
    lit,
    log,
    log1p,
    lower,
    pmod,
    sequence,
    transform,
    weekday,
)

from nightmart.clock import current_run_time
from nightmart.functions.dates import to_calendar_date
from nightmart.functions.numbers import fill_zero
from nightmart.learning.split import is_training_row
from nightmart.model.consultations import is_settled, plausible_age, with_doctor_columns
from nightmart.operators.aggregates import alias_columns
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import deduplicate_by_id
from nightmart.sources import Source, Tables, open_tables
from nightmart.workspace import materialize

# Categories are hashed into a fixed number of buckets, so spelling variants can't grow the model.
CATEGORY_SIZES = {"specialist": 32, "gender": 8, "weekday": 7, "day_part": 4}
NUMERIC_FEATURES = ("fee", "experience", "points", "age", "is_available")
# L2 regularisation strength, expressed as a roughly equivalent number of training examples.
PRIOR_EXAMPLES = 20


def predict_settlement(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Predict the settlement probability of each recent or undated consultation.

    A logistic regression is trained on older consultations, using only features known at booking:
    the time, the doctor's fee, experience, availability and specialty, and the user's age, gender
    and points. Without training data, every probability is 0.5.
    """
    run_time = run_time or current_run_time()
    bookings = materialize(
        _build_booking_features(open_tables(spark, source), run_time)
    )
    train_df = bookings.filter("is_training")
    holdout_df = bookings.filter(~col("is_training"))
    num_examples, *means = train_df.agg(
        count("*"), *(avg(name) for name in NUMERIC_FEATURES)
    ).first()
    if num_examples == 0:
        return holdout_df.select(
            "consultation_id", "settled", lit(0.5).alias("probability")
        )

    features = _build_feature_vector(means).alias("features")
    estimator = LogisticRegression(
        family="binomial", regParam=PRIOR_EXAMPLES / num_examples, tol=1e-4
    )
    model = estimator.fit(
        train_df.select(features, col("settled").cast("double").alias("label"))
    )
    probability = vector_to_array(col("probability"))[1]
    predictions = model.transform(
        holdout_df.select("consultation_id", "settled", features)
    )
    return predictions.select(
        "consultation_id", "settled", probability.alias("probability")
    )


def _build_booking_features(tables: Tables, run_time: datetime) -> DataFrame:
    """Return each consultation with its label, numeric features and category indices."""
    consultations = deduplicate_by_id(
        tables["consultations"].withColumn("settled", is_settled())
    )
    users = tables["users"].select(
        col("id").alias("user_id"), "age", "gender", "points"
    )
    enriched_df = lookup_join(
        with_doctor_columns(
            consultations,
            tables["doctors"],
            "fee",
            "experience",
            "is_available",
            "specialist",
        ),
        users.distinct(),
        ["user_id"],
    )
    # Log-transform so that extreme outliers, such as values 1000x too high, don't dominate the fit.
    numeric_features = {
        **{name: log1p(name) for name in ("fee", "experience", "points")},
        "age": log(plausible_age()),
        "is_available": col("is_available").cast("double"),
    }
    category_indices = {
        "specialist": pmod(F.hash(lower("specialist")), CATEGORY_SIZES["specialist"]),
        "gender": pmod(F.hash(lower("gender")), CATEGORY_SIZES["gender"]),
        "weekday": weekday(to_calendar_date("created_at")),
        "day_part": floor(hour("created_at") / 6),
    }
    return enriched_df.select(
        col("id").alias("consultation_id"),
        coalesce("settled", lit(False)).alias("settled"),
        is_training_row("created_at", run_time).alias("is_training"),
        *alias_columns(numeric_features),
        *alias_columns(category_indices),
    )


def _build_feature_vector(means: list[float | None]) -> Column:
    """Assemble the numeric features and one-hot encoded categories into a vector.

    Numeric features are centred on their training means, and nulls are then filled with 0.
    """
    centred_features = (
        fill_zero(col(name) - lit(mean)) for name, mean in zip(NUMERIC_FEATURES, means)
    )
    one_hot_features = (
        _one_hot_encode(name, num_buckets)
        for name, num_buckets in CATEGORY_SIZES.items()
    )
    return array_to_vector(concat(array(*centred_features), *one_hot_features))


def _one_hot_encode(column: str, num_buckets: int) -> Column:
    indices = sequence(lit(0), lit(num_buckets - 1))
    return transform(
        indices, lambda index: index.eqNullSafe(col(column)).cast("double")
    )
