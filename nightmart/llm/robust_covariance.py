"""Minimum covariance determinant (MCD) estimation for many groups at once, without sampling.

The estimate is the mean and covariance of the most concentrated half of a group, so it is robust
to outliers as long as they are a minority. Starting from the medians, each concentration step
(Rousseeuw and Van Driessen, 1999) refits on the half closest to the previous fit, which never
increases the determinant.

Each step takes one pass: moments are aggregated into narrow distance bins (the ``shell`` column),
and the closest half is selected from those bins. Only the aggregates are shuffled, so large groups
do not cause skew.
"""

import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    greatest,
    hypot,
    lit,
    log2,
    percentile_approx,
)

from nightmart.llm.arrays import flatten
from nightmart.operators.joins import lookup_join
from nightmart.workspace import materialize

_SHELLS_PER_DOUBLING = 16
_MIN_SHELL_DISTANCE = 2.0**-12
_CONVERGENCE_TOLERANCE = 1e-3
_REWEIGHTING_COVERAGE = 0.975
_NORMAL_INTERQUARTILE_RANGE = 1.349


def fit_robust_models(
    points: DataFrame,
    std_floors: Sequence[float],
    support_fraction: float = 0.5,
    max_steps: int = 20,
) -> DataFrame:
    """Fit a ``centre`` and ``whitening`` matrix per ``pool`` for `squared_mahalanobis_distance`.

    ``points`` must have a non-null ``pool`` and a finite ``vector``, and is scanned once per step.
    ``std_floors`` are per-feature standard deviations that regularize every estimate, so a mostly
    constant feature doesn't make the covariance singular. Iteration stops once all determinants
    converge or after ``max_steps``. A final reweighting step refits on all inliers.
    """
    n_features = len(std_floors)
    inlier_threshold = chi_squared_quantile(_REWEIGHTING_COVERAGE, n_features)

    def compute_support_weights(counts: np.ndarray, _: np.ndarray) -> np.ndarray:
        preceding_counts = np.cumsum(counts) - counts
        return np.clip(
            (math.ceil(support_fraction * counts.sum()) - preceding_counts) / counts,
            0,
            1,
        )

    def compute_inlier_weights(counts: np.ndarray, distances: np.ndarray) -> np.ndarray:
        return np.maximum(
            distances <= inlier_threshold, compute_support_weights(counts, distances)
        )

    models = materialize(_fit_initial_models(points, std_floors))
    for _ in range(max_steps):
        models = materialize(
            _refit(
                points, models, std_floors, compute_support_weights, support_fraction
            )
        )
        if models.filter(F.abs("gain") > _CONVERGENCE_TOLERANCE).isEmpty():
            break
    reweighted = _refit(
        points, models, std_floors, compute_inlier_weights, _REWEIGHTING_COVERAGE
    )
    return materialize(reweighted.drop("gain"))


def squared_mahalanobis_distance(
    vector: Column, centre: Column, whitening: Column, n_features: int
) -> Column:
    """Return the squared Mahalanobis distance. ``whitening`` is lower triangular and row-major."""
    deviations = [vector[axis] - centre[axis] for axis in range(n_features)]
    whitened = (
        sum(
            whitening[row * n_features + axis] * deviations[axis]
            for axis in range(row + 1)
        )
        for row in range(n_features)
    )
    return sum(coordinate**2 for coordinate in whitened)


def chi_squared_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-squared CDF at ``x`` using its power series."""
    shape, half_x = dof / 2, x / 2
    powers = (shape + step for step in range(int(x) + 100))
    return sum(
        math.exp(power * math.log(half_x) - half_x - math.lgamma(power + 1))
        for power in powers
    )


def chi_squared_quantile(probability: float, dof: int) -> float:
    """Invert `chi_squared_cdf` by bisection."""
    low, high = 0.0, 10.0 * dof + 100
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_squared_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high


def _fit_initial_models(points: DataFrame, std_floors: Sequence[float]) -> DataFrame:
    """Initialize diagonal-covariance models from each feature's median and interquartile range."""
    axes = range(len(std_floors))
    quartile_exprs = (
        percentile_approx(col("vector")[axis], [0.25, 0.5, 0.75], 200) for axis in axes
    )
    quartiles = col("quartiles")

    def estimate_inverse_std(axis: int) -> Column:
        std = (quartiles[axis][2] - quartiles[axis][0]) / _NORMAL_INTERQUARTILE_RANGE
        return 1 / hypot(std, lit(std_floors[axis]))

    diagonal = [
        estimate_inverse_std(row) if row == axis else lit(0.0)
        for row in axes
        for axis in axes
    ]
    return (
        points.groupBy("pool")
        .agg(array(*quartile_exprs).alias("quartiles"))
        .select(
            "pool",
            array(*(quartiles[axis][1] for axis in axes)).alias("centre"),
            array(*diagonal).alias("whitening"),
        )
    )


def _refit(
    points: DataFrame,
    models: DataFrame,
    std_floors: Sequence[float],
    weight_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    coverage: float,
) -> DataFrame:
    """Refit each pool on distance bins weighted by ``weight_fn(counts, squared_distances)``.

    The covariance is scaled by a consistency factor that corrects for truncating a normal
    distribution to ``coverage``. ``gain`` is the decrease in the covariance's log-determinant.
    """
    n_features = len(std_floors)
    upper_indices = np.triu_indices(n_features)
    consistency_factor = coverage / chi_squared_cdf(
        chi_squared_quantile(coverage, n_features), n_features + 2
    )

    def estimate_model(bins: pa.Table) -> pa.Table:
        bins = bins.sort_by("shell")
        counts = bins["count"].to_numpy()
        weights = weight_fn(
            counts, 2 ** (bins["shell"].to_numpy() / _SHELLS_PER_DOUBLING)
        )
        means = (
            weights
            @ flatten(bins["sums"])[0].reshape(len(counts), -1)
            / (weights @ counts)
        )
        centre = means[:n_features]
        second_moments = np.empty((n_features, n_features))
        second_moments[upper_indices] = second_moments.T[upper_indices] = means[
            n_features:
        ]
        covariance = consistency_factor * (
            second_moments - np.outer(centre, centre)
        ) + np.diag(np.square(std_floors))
        whitening = np.linalg.inv(np.linalg.cholesky(covariance))
        gain = 2 * math.log(np.diag(whitening).prod() / bins["tightness"][0].as_py())
        columns = [bins["pool"][:1], [centre], [whitening.ravel()], [gain]]
        return pa.table(columns, ["pool", "centre", "whitening", "gain"])

    vector = col("vector")
    whitening = col("whitening")
    distance = squared_mahalanobis_distance(
        vector, col("centre"), whitening, n_features
    )
    distance_bin = ceil(
        log2(greatest(distance, lit(_MIN_SHELL_DISTANCE))) * _SHELLS_PER_DOUBLING
    )
    moments = [vector[axis] for axis in range(n_features)]
    moments += [
        vector[int(row)] * vector[int(axis)] for row, axis in zip(*upper_indices)
    ]
    whitening_det = math.prod(
        whitening[axis * (n_features + 1)] for axis in range(n_features)
    )
    return (
        lookup_join(points, models, ["pool"], "inner")
        .groupBy(distance_bin.alias("shell"), "pool")
        .agg(
            count("*").alias("count"),
            array(*map(F.sum, moments)).alias("sums"),
            F.max(whitening_det).alias("tightness"),
        )
        .groupBy("pool")
        .applyInArrow(
            estimate_model,
            "pool string, centre array<double>, whitening array<double>, gain double",
        )
    )
