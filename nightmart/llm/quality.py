"""Filter out documents whose text statistics are outliers for their language and source.

There are no per-feature thresholds. Each document is mapped to a feature vector and rejected if its
Mahalanobis distance from a robust model of its peer group is too large (see `robust_covariance`).
Symbol-heavy text can therefore be normal in a source of program code but an outlier in news.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    col,
    greatest,
    least,
    lit,
    log1p,
    min_by,
    posexplode,
    sqrt,
    struct,
    to_json,
)

from nightmart.llm.expressions import case_when
from nightmart.llm.robust_covariance import (
    chi_squared_quantile,
    fit_robust_models,
    squared_mahalanobis_distance,
)
from nightmart.llm.text_statistics import with_text_statistics
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import make_unique_column_name
from nightmart.workspace import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

# (numerator, denominator, minimum standard deviation after the arcsine transform) for each ratio.
# Repetition features have a higher floor because repetition naturally grows with text length.
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.05),
    ("n_non_letters", "word_chars", 0.07),
    ("n_upper_words", "n_words", 0.07),
    ("dup_line_chars", "word_chars", 0.1),
    ("n_repeat_words", "n_words", 0.1),
)
_WORD_LENGTH_FLOOR = 0.05
_FLOORS = (_WORD_LENGTH_FLOOR, *(floor for *_, floor in _RATIO_FEATURES))


def filter_quality_outliers(
    documents: DataFrame, significance: float = 1e-6
) -> DataFrame:
    """Return the documents that pass `evaluate_quality`, with all columns unchanged.

    The text is scanned twice, once to fit and once to filter, to avoid joining it back to the
    evaluation results.
    """
    wrapped_rows = documents.select(struct("*").alias("row"), "text", "lang", "source")
    statistics = with_text_statistics(wrapped_rows)
    evaluated = evaluate_quality(statistics, fit_peer_models(statistics), significance)
    return evaluated.filter("kept").select("row.*")


def fit_peer_models(statistics: DataFrame, min_peers: int = 60) -> DataFrame:
    """Fit a model per ``lang`` and ``source`` on all documents that pass the base rules.

    ``statistics`` is the output of `with_text_statistics`. A group with fewer than ``min_peers``
    documents falls back to the language-level model, then to the corpus-level model. If the corpus
    is also too small, no model is fitted. A null language or source forms its own group.

    Many duplicates would form the most concentrated half of a source and turn all other documents
    into outliers. Peers with the same ``min_hash`` are therefore collapsed to their mean vector.
    This covers all duplicate rows and exact duplicate texts, and most near-duplicates.
    """
    mean_vector = array(*(avg(col("vector")[axis]) for axis in range(len(_FLOORS))))
    points = materialize(
        statistics.filter(~_fails_base_rules())
        .select("min_hash", "lang", "source", _build_feature_vector().alias("vector"))
        .groupBy("min_hash", "lang", "source")
        .agg(mean_vector.alias("vector"))
        .drop("min_hash")
    )
    grouping_levels = (["lang", "source"], ["lang"], [])
    pools = posexplode(array(*map(_build_pool_key, grouping_levels))).alias(
        "level", "pool"
    )
    groups = points.groupBy("lang", "source").count().select("*", pools)
    eligible_pools = (
        groups.groupBy("pool")
        .agg(F.sum("count").alias("n"))
        .filter(col("n") >= min_peers)
    )
    pool_assignments = materialize(
        lookup_join(groups, eligible_pools.select("pool"), ["pool"], "semi")
        .groupBy("lang", "source")
        .agg(min_by("pool", "level").alias("pool"))
    )
    assigned_pools = pool_assignments.select("pool").distinct()
    training_points = lookup_join(
        points.select("vector", pools), assigned_pools, ["pool"], "semi"
    )
    models = fit_robust_models(
        materialize(training_points.select("pool", "vector")), _FLOORS
    )
    return materialize(lookup_join(pool_assignments, models, ["pool"], "inner"))


def evaluate_quality(
    statistics: DataFrame, models: DataFrame, significance: float = 1e-6
) -> DataFrame:
    """Add or replace the ``base_failed``, ``kept`` and Mahalanobis ``distance`` columns.

    A text fails the base rules if it has fewer than 50 words (including null or empty text) or more
    than half of its words are in repeated windows. Any other document is kept unless its distance
    exceeds the chi-squared threshold for ``significance``; documents exactly at the threshold or
    without a model are kept. Length itself is not an outlier feature. Rows are evaluated
    independently, other columns pass through, and empty input produces empty output.
    """
    model_col = make_unique_column_name("model", statistics)
    group_models = models.select(
        "lang", "source", struct("centre", "whitening").alias(model_col)
    )
    centre = col(model_col)["centre"]
    whitening = col(model_col)["whitening"]
    vector_col = make_unique_column_name("vector", statistics)
    distance = sqrt(
        squared_mahalanobis_distance(col(vector_col), centre, whitening, len(_FLOORS))
    )
    max_distance = chi_squared_quantile(1 - significance, len(_FLOORS)) ** 0.5
    rejection_rules = [
        (col("base_failed"), False),
        (col("distance") > max_distance, False),
    ]
    return (
        lookup_join(statistics, group_models, ["lang", "source"], match_nulls=True)
        .withColumn(vector_col, _build_feature_vector())
        .withColumns({"base_failed": _fails_base_rules(), "distance": distance})
        .withColumn("kept", case_when(rejection_rules, True))
        .drop(model_col, vector_col)
    )


def _fails_base_rules() -> Column:
    n_words = col("n_words")
    return (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * n_words
    )


def _build_feature_vector() -> Column:
    """Build approximately normal features using log and arcsine square-root transforms."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return col(numerator) / greatest(denominator, lit(1))

    ratios = (
        asin(sqrt(least(safe_ratio(num, denom), lit(1.0))))
        for num, denom, _ in _RATIO_FEATURES
    )
    return array(log1p(safe_ratio("word_chars", "n_words")), *ratios)


def _build_pool_key(keys: list[str]) -> Column:
    return to_json(array(lit("pool"), *(col(key).cast("string") for key in keys)))
