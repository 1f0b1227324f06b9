import random
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from nightmart.llm import cells, voronoi
from nightmart.llm.arrays import lengths_to_offsets
from nightmart.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from nightmart.llm.pairs import overlaps
from nightmart.llm.queries import jaccard_components
from nightmart.llm.shingles import ShingleSimilarity
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    brute_force_components,
    preserves_conflicting_columns,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def get_shingles(text: str | None, size: int) -> set[tuple]:
    words = words_of(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_adjacency_matrix(
    texts: list[str | None], shingle_size: int, threshold_pct: int
) -> np.ndarray:
    shingle_sets = [get_shingles(text, shingle_size) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersections = np.array([[len(a & b) for b in shingle_sets] for a in shingle_sets])
    return (intersections > 0) & (
        100 * intersections >= threshold_pct * (sizes + sizes[:, None] - intersections)
    )


def reference_components(
    rows: list[tuple], shingle_size: int, threshold_pct: int, count_links: bool
) -> Counter:
    ids, texts = zip(*rows)
    components = brute_force_components(
        ids, reference_adjacency_matrix(texts, shingle_size, threshold_pct)
    )
    return Counter(
        (doc_id, len(get_shingles(text, shingle_size)), *component[: 1 + count_links])
        for (doc_id, text), component in zip(rows, components)
    )


def sliding_window_texts(count: int) -> list[str]:
    """Return overlapping windows of one long text, so that links cross every region boundary."""
    words = words_of(generate_text(5, 100 + 3 * count))
    return [" ".join(words[3 * n : 3 * n + 100]) for n in range(count)]


def test_overlaps_counts_both_frequent_and_rare_values():
    rng = random.Random(1)
    sets = [{int(rng.paretovariate(0.3)) % 5000 for _ in range(60)} for _ in range(300)]
    values = np.array([value for value_set in sets for value in value_set])
    actual = overlaps(
        (values, lengths_to_offsets([len(value_set) for value_set in sets]))
    )
    assert (
        np.triu(actual, 1) == np.triu([[len(a & b) for b in sets] for a in sets], 1)
    ).all()


def test_pivots_prune_most_comparisons_without_missing_links(monkeypatch):
    texts = sliding_window_texts(400)
    comparison_counts = []
    monkeypatch.setattr(
        voronoi,
        "overlaps",
        lambda sets: comparison_counts.append(len(sets[1]) ** 2) or overlaps(sets),
    )
    similarity = ShingleSimilarity(4, Fraction(85, 100))
    candidate_mask = np.triu(np.ones((len(texts),) * 2, bool), 1)
    actual = voronoi.join_region(
        similarity.sets(pa.array(texts)), candidate_mask, similarity
    )
    assert (actual == np.triu(reference_adjacency_matrix(texts, 4, 85), 1)).all()
    assert sum(comparison_counts) < 0.2 * len(texts) ** 2


def test_splits_oversized_cell_and_counts_each_link_once(spark):
    texts = sliding_window_texts(150) + [
        replace_random_words(generate_text(1, 150), n, 1 + n % 2) for n in range(70)
    ]
    members_df = documents(spark, list(enumerate(texts))).selectExpr(
        "doc_id AS node",
        "0L AS cell",
        "CAST(array() AS array<long>) AS marks",
        "1L AS copies",
        "1L AS weight",
        "0D AS oddity",
        "text",
    )
    links_df = voronoi.join_cells(
        members_df, ShingleSimilarity(4, Fraction(85, 100)), 15, every_link=True
    )
    expected = reference_adjacency_matrix(texts, 4, 85).sum(axis=1) - 1
    assert sorted_rows(links_df.groupBy("node").sum("links")) == [
        row for row in enumerate(expected) if row[1]
    ]


@pytest.mark.parametrize(
    "size, percent, count_links, block_weight",
    [(4, 85, True, 12_000), (4, 85, False, 6_000), (5, 80, True, 1 << 20)],
)
def test_groups_and_links_match_brute_force(
    spark, size, percent, count_links, block_weight
):
    texts = sliding_window_texts(40) + [
        replace_random_words(generate_text(n % 3, 120), n, n % 5) for n in range(240)
    ]
    texts += [f"{generate_text(4, 50)} {generate_text(100 + n, n)}" for n in range(30)]
    # Prefixes of one text, including pairs whose similarity is exactly at each threshold.
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (20, 23, 24, 30, 3, 2)]
    rows = [(7919 * n % 1009, text) for n, text in enumerate(texts)] + edge_case_rows()
    result_df = find_near_duplicate_groups(
        documents(spark, rows), size, percent / 100, count_links, 60_000, block_weight
    )
    assert Counter(sorted_rows(result_df)) == reference_components(
        rows, size, percent, count_links
    )


def test_groups_many_near_duplicates_without_comparing_all_pairs(spark, monkeypatch):
    original_find_links = cells.find_links
    member_counts = []

    def find_links_spy(members_df, linked_pairs):
        member_counts.append(members_df.count())
        return original_find_links(members_df, linked_pairs)

    monkeypatch.setattr(cells, "find_links", find_links_spy)
    base_text = generate_text(1, 200)
    rows = [
        (n, f"{replace_random_words(base_text, n, 2)} copy{n}") for n in range(6000)
    ]
    result_df = find_near_duplicate_groups(
        documents(spark, rows), count_links=False, block_weight=100_000
    )
    assert sorted_rows(result_df.groupBy("component_id").count()) == [(0, len(rows))]
    assert member_counts[0] < len(rows)


def test_sample_data_groups_match_brute_force(spark, small_sample, sample_texts):
    result_df = jaccard_components(spark, small_sample)
    assert Counter(sorted_rows(result_df)) == reference_components(
        sample_texts, 4, 85, count_links=False
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, edge_case_rows()))
    )
    dropped_rows = Counter(edge_case_rows()) - Counter(
        sorted_rows(deduplicated_df["doc_id", "text"])
    )
    assert list(dropped_rows.elements()) == [
        edge_case_rows()[i] for i in (4, 9, 11, 14)
    ]
    assert preserves_conflicting_columns(deduplicated_df)


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
