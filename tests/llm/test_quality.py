from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightmart.llm.quality import (
    fit_peer_models,
    evaluate_quality,
    filter_quality_outliers,
)
from nightmart.llm.queries import quality_verdicts, read_table
from nightmart.llm.robust_covariance import chi_squared_quantile, fit_robust_models
from nightmart.llm.text_statistics import (
    COUNT_COLUMNS,
    compute_text_counts,
    with_text_statistics,
)
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def counted_by_hand(text: str | None) -> tuple[int, ...]:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def with_symbols(text: str) -> str:
    return text.replace(" ", " <#> ")


@given(st.lists(st.text("ab é#\n\r\x0b\xa0😀", max_size=60), min_size=1, max_size=6))
def test_counts_match_reference_implementation(texts):
    counts = compute_text_counts(pa.array(texts))
    assert list(zip(*(counts[name] for name in COUNT_COLUMNS[:5]))) == list(
        map(counted_by_hand, texts)
    )


@given(st.lists(st.text("ab ", max_size=30), min_size=1, max_size=6))
def test_min_hash_is_independent_of_other_texts_in_batch(texts):
    unbatched_hashes = [
        compute_text_counts(pa.array([text]))["min_hash"][0] for text in texts
    ]
    assert list(compute_text_counts(pa.array(texts))["min_hash"]) == unbatched_hashes
    assert [value == 0 for value in unbatched_hashes] == [
        len(words_of(text)) < 5 for text in texts
    ]


def test_edge_case_and_sample_counts_match_reference(spark, sample_texts):
    rows = edge_case_rows() + sample_texts
    result_df = with_text_statistics(documents(spark, rows)).select(
        "doc_id", *COUNT_COLUMNS[:5]
    )
    assert Counter(sorted_rows(result_df)) == Counter(
        (doc_id, *counted_by_hand(text)) for doc_id, text in rows
    )


def test_chi_squared_quantiles_match_reference_values():
    assert chi_squared_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)
    assert chi_squared_quantile(0.5, 1) == pytest.approx(0.455, abs=1e-3)


def test_robust_estimate_tolerates_one_third_outliers(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[4, 1.8], [1.8, 1]])
    inliers = rng.multivariate_normal([1, -2], covariance, 4000)
    pools = {
        "clean": inliers,
        "mixed": np.vstack((inliers, rng.normal([-6, 6], 0.3, (2000, 2)))),
    }
    rows = [
        {"pool": name, "vector": point}
        for name, points in pools.items()
        for point in points
    ]
    models_df = fit_robust_models(
        spark.createDataFrame(pa.Table.from_pylist(rows)), [1e-3, 1e-3]
    )
    assert models_df.count() == 2
    for model in models_df.collect():
        whitening = np.reshape(model.whitening, (2, 2))
        assert model.centre == pytest.approx([1, -2], abs=0.1)
        assert np.linalg.inv(whitening.T @ whitening) == pytest.approx(
            covariance, rel=0.15
        )


def test_detects_outliers_per_language_and_source(spark):
    rows = [(n, generate_text(n, 60 + 3 * n), "en", "news") for n in range(150)]
    rows += [
        (n, with_symbols(generate_text(n, 90)), "en", "code") for n in range(200, 270)
    ]
    rows += [(n, generate_text(n, 90).upper(), None, None) for n in range(300, 365)]
    outliers = [
        (1000, with_symbols(generate_text(1, 90)), "en", "news"),
        (1001, generate_text(2, 90), "en", "code"),
        (1002, generate_text(3, 90), None, None),
        (
            1003,
            generate_text(4, 90).upper(),
            "en",
            "a source too small for its own model",
        ),
        (1004, with_symbols(generate_text(5, 90)), "a language too small", "news"),
    ]
    rows += [*outliers, (2000, generate_text(6, 90), "a language too small", "news")]
    stats_df = with_text_statistics(documents(spark, rows))
    rejected_df = evaluate_quality(stats_df, fit_peer_models(stats_df)).filter(
        "NOT kept"
    )
    assert sorted_rows(rejected_df.select("doc_id", "base_failed")) == [
        (row[0], False) for row in outliers
    ]


def test_duplicates_do_not_skew_source_baseline(spark):
    clean_rows = [(n, generate_text(n, 60 + 3 * n), "en", "news") for n in range(100)]
    spam_text = with_symbols(generate_text(0, 90))
    duplicate_rows = [(n, spam_text, "en", "news") for n in range(1000, 1300)]
    duplicate_rows += [
        (n, f"{spam_text} offer {n}", "en", "news") for n in range(2000, 2300)
    ]
    filtered_df = filter_quality_outliers(documents(spark, clean_rows + duplicate_rows))
    assert sorted_rows(filtered_df.select("doc_id")) == [row[:1] for row in clean_rows]


def test_quality_predictions_match_labels(spark, sample):
    predictions_df = quality_verdicts(spark, sample).filter("NOT base_failed")
    labelled_df = predictions_df.join(read_table(spark, sample, "labels"), "doc_id")
    confusion_matrix = Counter(sorted_rows(labelled_df.select("quality", "kept")))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_applies_only_base_rules_when_peer_group_is_too_small(spark):
    half_repeated = " ".join([f"w{n}" for n in range(26)] + ["again"] * 26)
    rows = edge_case_rows() + [
        (1, generate_text(1, 49)),
        (2, generate_text(1, 50)),
        (3, half_repeated),
    ]
    rows.append((4, half_repeated + " again"))
    docs_df = with_conflicting_columns(documents(spark, rows))
    filtered_df = filter_quality_outliers(docs_df)
    assert filtered_df.columns == docs_df.columns and preserves_conflicting_columns(
        filtered_df
    )
    expected = [-(2**63), 2, 3, 9007, 9009, 9009, 9009, 2**63 - 1, None]
    assert [
        doc_id for (doc_id,) in sorted_rows(filtered_df.select("doc_id"))
    ] == expected


def test_empty_input_returns_no_rows(spark):
    assert filter_quality_outliers(documents(spark, [])).count() == 0
