"""Route complaints to medical specialties using text classification."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    lit,
    log,
    max_by,
    min_by,
    size,
    struct,
)

from nightmart.clock import current_run_time
from nightmart.functions.text import words
from nightmart.learning.split import is_training_row
from nightmart.model.consultations import with_doctor_columns
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import deduplicate_by_id, filter_not_null
from nightmart.sources import Source, Tables, open_tables
from nightmart.workspace import materialize

SMOOTHING = 0.1


def route_complaints(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Return the predicted and actual specialty for each recent or undated complaint.

    A naive Bayes model is trained on the message and medical history of older complaints. Spelling
    variants of a specialty are merged into one class, labelled with its most frequent spelling.

    The model is stored in DataFrames, so it scales to any number of classes and words. A complaint
    is scored against the classes that share a word with it, falling back to the majority class if
    there are none.
    """
    run_time = run_time or current_run_time()
    complaints = materialize(
        _load_labelled_complaints(open_tables(spark, source), run_time)
    )
    train_df = complaints.filter(col("is_training") & col("specialist").isNotNull())
    holdout_df = complaints.filter(~col("is_training"))

    class_stats, word_weights = _fit_naive_bayes(
        train_df.withColumn("field", array_join(words("specialist"), ""))
    )
    tokens = holdout_df.select(
        "complaint_id", size("words").alias("length"), explode("words").alias("word")
    )
    candidates = (
        lookup_join(tokens, word_weights, ["word"], "inner")
        .groupBy("complaint_id", "length", "field")
        .agg(F.sum("evidence").alias("evidence"))
    )
    score = col("prior") + col("length") * col("per_word") + col("evidence")
    predictions = (
        lookup_join(candidates, class_stats, ["field"], "inner")
        .groupBy("complaint_id")
        .agg(max_by("spelling", struct(score, "spelling")).alias("spelling"))
    )
    (majority_label,) = class_stats.agg(
        max_by("spelling", struct("prior", "spelling"))
    ).first()
    predicted_label = coalesce("spelling", lit(majority_label)).alias(
        "predicted_specialist"
    )
    return holdout_df.join(predictions, "complaint_id", "left").select(
        "complaint_id", "specialist", predicted_label
    )


def _load_labelled_complaints(tables: Tables, run_time: datetime) -> DataFrame:
    """Load tokenised complaints, labelled with their consultations' first non-null specialty."""
    consultations = (
        filter_not_null(tables["consultations"], ["complaint_id", "doctor_id"])
        .groupBy("complaint_id", "doctor_id")
        .agg(F.min("id").alias("id"))
    )
    labels = (
        filter_not_null(
            with_doctor_columns(consultations, tables["doctors"], "specialist"),
            ["specialist"],
        )
        .groupBy("complaint_id")
        .agg(min_by("specialist", "id").alias("specialist"))
    )
    complaints = deduplicate_by_id(tables["complaints"]).select(
        col("id").alias("complaint_id"),
        words(concat_ws(" ", "message", "medical_history")).alias("words"),
        is_training_row("created_at", run_time).alias("is_training"),
    )
    return complaints.join(labels, "complaint_id", "left")


def _fit_naive_bayes(train_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Fit the model and return per-class statistics and a weight per observed word-class pair.

    A class's score is its log ``prior``, plus the unseen-word log likelihood ``per_word`` for every
    token, plus the ``evidence`` weight of each token observed in that class.
    """
    word_counts = materialize(
        train_df.select(explode("words").alias("word"), "field")
        .groupBy("word", "field")
        .count()
    )
    vocab_size = word_counts.select("word").distinct().count() + 1
    token_count = F.sum(size("words")).alias("length")
    class_stats = (
        train_df.groupBy("field", "specialist")
        .agg(count("*").alias("examples"), token_count)
        .groupBy("field")
        .agg(
            max_by("specialist", struct("examples", "specialist")).alias("spelling"),
            _fixed_point_log(F.sum("examples")).alias("prior"),
            _fixed_point_log(
                SMOOTHING / (F.sum("length") + SMOOTHING * vocab_size)
            ).alias("per_word"),
        )
    )
    word_weight = _fixed_point_log(1 + col("count") / SMOOTHING).alias("evidence")
    return materialize(class_stats), word_counts.select("word", "field", word_weight)


def _fixed_point_log(value: Column) -> Column:
    """Return the natural log in integer millionths, so scores don't depend on summation order."""
    return floor(log(value) * 1e6)
