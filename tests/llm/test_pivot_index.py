import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nightmart.llm import pivot_index
from nightmart.llm.pivot_index import find_near_duplicate_vectors
from tests.comparison import sorted_rows
from tests.llm.corpus import brute_force_components, with_conflicting_columns


def embeddings(spark, rows: list[tuple], element_type=pa.float64()):
    schema = pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(element_type), "label": pa.int32()}
    )
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(3)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def vectors_at_cosine(
    vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    """For each unit vector, return a random unit vector with exactly this cosine similarity."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


@pytest.mark.parametrize("size, bias", [(64, 0), (256, 1)])
def test_finds_pairs_just_above_threshold_and_none_below(spark, size, bias):
    rng = np.random.default_rng(size)
    originals = l2_normalize(rng.normal(bias, 1, (1000, size)))
    above = vectors_at_cosine(originals[:600], 0.9801, rng)
    below = vectors_at_cosine(originals[600:], 0.9799, rng)
    rows = [
        (n, vector, 0) for n, vector in enumerate(np.vstack((originals, above, below)))
    ]
    duplicates_df = find_near_duplicate_vectors(embeddings(spark, rows)).filter(
        "NOT kept"
    )
    duplicates = sorted_rows(duplicates_df["vec_id", "component_id"])
    assert all(
        vec_id == component_id + 1000 < 1600 for vec_id, component_id in duplicates
    )
    assert len(duplicates) >= 0.95 * len(above)


@pytest.mark.parametrize("pivots, count", [(128, 1000), (2236, 6000)])
def test_finds_pairs_in_anisotropic_embeddings(spark, monkeypatch, pivots, count):
    """Unrelated vectors have a cosine similarity of 0.9. Ten million would use 2,236 pivots."""
    monkeypatch.setattr(pivot_index, "_FEWEST_PIVOTS", pivots)
    rng = np.random.default_rng(pivots)
    originals = l2_normalize(rng.normal(3, 1, (count, 384)))
    vectors = np.vstack((originals, vectors_at_cosine(originals[:1000], 0.9801, rng)))
    rows = [(n, vector, 0) for n, vector in enumerate(vectors)]
    result_rows = sorted_rows(find_near_duplicate_vectors(embeddings(spark, rows)))
    duplicates = [
        (vec_id - component_id, n_links)
        for vec_id, n_links, component_id, kept in result_rows
        if not kept
    ]
    assert set(duplicates) == {(count, 1)}
    assert len(duplicates) >= 980


def test_counts_links_in_dense_cluster_without_enumerating_pairs(spark):
    rng = np.random.default_rng(3)
    cluster = vectors_at_cosine(
        l2_normalize(rng.normal(size=(1, 16))).repeat(60_000, axis=0), 0.996, rng
    )
    result_df = find_near_duplicate_vectors(
        embeddings(spark, [(n, vector, 0) for n, vector in enumerate(cluster)])
    )
    assert sorted_rows(result_df.groupBy("component_id", "n_links").count()) == [
        (0, 59_999, 60_000)
    ]


def test_tiles_skewed_group_and_counts_each_link_once(spark):
    rng = np.random.default_rng(2)
    centre = l2_normalize(rng.normal(size=(1, 32))).repeat(100, axis=0)
    cluster = np.vstack(
        [vectors_at_cosine(centre, cosine, rng) for cosine in (0.9995, 0.993)]
    )
    vectors = np.vstack(
        (rng.normal(size=(600, 32)), cluster, cluster[:50], 3 * cluster[:50])
    )
    vectors, labels = vectors.astype(np.float32), np.arange(len(vectors)) % 2
    rows = list(zip(range(len(vectors)), vectors, labels))
    result_df = find_near_duplicate_vectors(
        embeddings(spark, rows, pa.float32()), block_weight=30_000
    )
    cosines = (
        l2_normalize(vectors.astype(float)) @ l2_normalize(vectors.astype(float)).T
    )
    adjacency = (cosines >= 0.98) & (labels == labels[:, None])
    expected = brute_force_components(list(range(len(rows))), adjacency)
    assert sorted_rows(result_df) == [
        (n, n_links, component_id, n == component_id)
        for n, (component_id, n_links) in enumerate(expected)
    ]


def test_invalid_or_incomparable_vectors_have_no_links(spark):
    unmatched_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    unmatched_vectors.append([1.0, 2.0, 0.0])
    unmatched_rows = [
        (n, vector, 1) for n, vector in enumerate(unmatched_vectors, start=10)
    ]
    unmatched_rows += [(7, [1.0, 2.0], None), (8, [1.0, 2.0], None), (9, [1.0, 2.0], 2)]
    matched_rows = [
        (2, [1.0, 2.0], 1),
        (2, [1.0, 2.0], 1),
        (3, [1e300, 2.1e300], 1),
        (None, [1e-300, 2e-300], 1),
    ]
    result_df = find_near_duplicate_vectors(
        with_conflicting_columns(embeddings(spark, unmatched_rows + matched_rows))
    )
    expected = [(n, 0, n, True) for n, *_ in unmatched_rows] + [
        (n, 3, 2, n == 2) for n, *_ in matched_rows
    ]
    assert Counter(sorted_rows(result_df)) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(embeddings(spark, [])).count() == 0
