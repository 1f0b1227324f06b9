import math
import random
from collections import Counter

import numpy as np
import pytest

from nightmart.llm import pseudo_likelihood
from nightmart.llm.pseudo_likelihood import score_documents, train_masked_model
from nightmart.llm.window_network import NO_TARGET, Network
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    with_conflicting_columns,
    words_of,
)

PHRASES = [
    "red fox runs",
    "old owl sleeps",
    "big cat purrs",
    "wet dog barks",
    "shy elk hides",
]


def story(seed: int) -> str:
    """Generate a text of random phrases.

    A phrase's first word is predictable only from right context, and its last only from left.
    """
    return " ".join(random.Random(seed).choices(PHRASES, k=100))


@pytest.fixture(scope="module")
def model(spark):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(pseudo_likelihood, "_FAN_IN", 2)
        return train_masked_model(
            documents(spark, [(n, story(n)) for n in range(1500)])
        )


def test_gradient_matches_finite_differences():
    network = Network(symbols=7, classes=5, embedding=3, hidden=4)
    rng = np.random.default_rng(1)
    weights = 5 * network.initial_weights(np.ones(5), seed=1).astype(np.float64)
    symbols = rng.integers(0, 7, 30)
    targets = rng.integers(0, 5, 30)
    targets[[0, 1, 10, -2, -1]] = NO_TARGET

    def compute_loss(perturbed_weights):
        return (
            -network.log_probabilities(perturbed_weights, symbols, targets).sum(
                dtype=float
            )
            / 25
        )

    numerical_grad = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-3
        for step in np.eye(len(weights)) / 1e3
    ]
    assert network.gradient(weights, symbols, targets) == pytest.approx(
        numerical_grad, abs=2e-3
    )


def test_probabilities_ignore_masked_token_and_sum_to_one():
    network = Network(symbols=7, classes=5)
    weights = 5 * network.initial_weights(np.ones(5), seed=2)

    def predict_probs(symbols):
        log_probs = (
            network.log_probabilities(weights, np.array(symbols), np.full(5, n))
            for n in range(5)
        )
        return [math.exp(class_log_probs[2]) for class_log_probs in log_probs]

    baseline = predict_probs([1, 2, 3, 4, 5])
    assert sum(baseline) == pytest.approx(1) and baseline == predict_probs(
        [1, 2, 6, 4, 5]
    )
    assert predict_probs([6, 2, 3, 4, 5]) != baseline != predict_probs([1, 2, 3, 4, 6])


def test_hierarchical_softmax_sums_to_one_and_has_correct_gradient():
    network = Network(
        symbols=7, classes=4, embedding=3, hidden=4, class_sizes=(1, 0, 3, 2)
    )
    rng = np.random.default_rng(1)
    weights = 5 * network.initial_weights(np.ones(6), seed=1).astype(np.float64)
    symbols = rng.integers(0, 7, 30)
    targets = rng.integers(0, 6, 30)
    targets[[0, 1, 10, -2, -1]] = NO_TARGET
    log_probs = [
        network.log_probabilities(weights, symbols, np.full(30, n)) for n in range(6)
    ]
    assert np.exp(log_probs).sum(axis=0)[2:-2] == pytest.approx(1, abs=1e-5)

    def compute_loss(perturbed_weights):
        return (
            -network.log_probabilities(perturbed_weights, symbols, targets).sum(
                dtype=float
            )
            / 25
        )

    numerical_grad = [
        (compute_loss(weights + step) - compute_loss(weights - step)) / 2e-3
        for step in np.eye(len(weights)) / 1e3
    ]
    assert network.gradient(weights, symbols, targets) == pytest.approx(
        numerical_grad, abs=2e-3
    )


def test_scoring_skips_softmax_for_positions_without_target(monkeypatch):
    network = Network(symbols=7, classes=2, class_sizes=(3, 3))
    weights = network.initial_weights(np.ones(6), seed=1)
    symbols = np.arange(1000) % 7
    targets = np.full(1000, NO_TARGET)
    targets[100:106] = range(6)
    input_sizes, original_exp = [], np.exp
    monkeypatch.setattr(
        np,
        "exp",
        lambda x, **kwargs: input_sizes.append(x.size) or original_exp(x, **kwargs),
    )
    assert network.log_probabilities(weights, symbols, targets)[100:106].all()
    assert sum(input_sizes) == 6 * (2 + 3)
    assert not network.log_probabilities(
        weights, symbols, np.full(1000, NO_TARGET)
    ).any()


@pytest.mark.parametrize("scale", [1, 10, 100])
def test_small_and_large_logits_are_stable_in_float32(scale):
    network = Network(symbols=7, classes=4, class_sizes=(1, 0, 3, 2))
    rng = np.random.default_rng(1)
    weights = scale * network.initial_weights(np.ones(6), seed=1)
    symbols = rng.integers(0, 7, 300)
    targets = rng.integers(0, 6, 300)
    log_probs = [
        network.log_probabilities(weights, symbols, np.full(300, n)) for n in range(6)
    ]
    assert np.exp(log_probs).sum(axis=0)[2:-2] == pytest.approx(1, abs=1e-5)
    grad32, grad64 = (
        network.gradient(weights.astype(dtype), symbols, targets) for dtype in "fd"
    )
    assert grad32 == pytest.approx(grad64, abs=1e-4 * abs(grad64).max())


def test_long_sequence_scores_match_chunked_scores():
    network = Network(symbols=7, classes=4, class_sizes=(1, 0, 300, 2))
    rng = np.random.default_rng(1)
    weights = 5 * network.initial_weights(np.ones(303), seed=1)
    symbols = rng.integers(0, 7, 150_004)
    targets = rng.integers(NO_TARGET, 303, 150_004)
    chunk_scores = [
        network.log_probabilities(
            weights, symbols[i : i + 1004], targets[i : i + 1004]
        )[2:-2]
        for i in range(0, 150_000, 1000)
    ]
    full_scores = network.log_probabilities(weights, symbols, targets)[2:-2]
    assert np.allclose(full_scores, np.concatenate(chunk_scores), atol=1e-4)


def test_context_distinguishes_thousands_of_words_with_same_shape(spark):
    def generate_word_pairs(seed: int) -> str:
        return " ".join(
            f"wo{n}a wo{n}b" for n in random.Random(seed).choices(range(1000), k=200)
        )

    trained_model = train_masked_model(
        documents(spark, [(n, generate_word_pairs(n)) for n in range(1500)], 1)
    )
    words = generate_word_pairs(5000).split()
    rows = [
        (1, " ".join(words)),
        (2, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    fluent_ppl, shuffled_ppl = (
        row[3]
        for row in sorted_rows(score_documents(documents(spark, rows), trained_model))
    )
    assert 10 * fluent_ppl < shuffled_ppl


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    words = story(-1).split()
    rows = [(1, story(5000)), (2, " ".join(random.Random(1).sample(words, len(words))))]
    rows.append((3, "words that the corpus never had"))
    fluent_ppl, shuffled_ppl, unseen_ppl = (
        row[3] for row in sorted_rows(score_documents(documents(spark, rows), model))
    )
    best_unidirectional_ppl = len(PHRASES) ** (1 / 3)
    assert (
        1
        <= fluent_ppl
        < 1.2
        < best_unidirectional_ppl
        < 15
        < shuffled_ppl
        < unseen_ppl
        < math.inf
    )


def test_counts_all_words_and_splits_class_probability_by_frequency(spark):
    rare_words = [f"zz{n}z" for n in range(3000)]
    text = " ".join(rare_words + ["zz7z"] * 4 + [f"common{n}" for n in range(20)] * 9)
    trained_model = train_masked_model(documents(spark, [(1, text)]), lexicon_size=20)
    assert sorted(sorted_rows(trained_model.counts[["total"]])) == sorted(
        (n,) for n in Counter(text.split()).values()
    )
    scores_df = score_documents(
        documents(spark, [(1, "zz7z"), (2, "zz8z"), (3, "zzz")]), trained_model, 5000
    )
    repeated_score, singleton_score, unseen_score = (
        row[2] for row in sorted_rows(scores_df)
    )
    assert (
        repeated_score - singleton_score,
        singleton_score - unseen_score,
    ) == pytest.approx((math.log(5.5 / 1.5), math.log(3)))


def test_edge_case_scores_are_independent_of_partitioning(spark):
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    trained_model = train_masked_model(docs_df)
    unsplit_rows, split_rows = (
        sorted_rows(score_documents(docs_df, trained_model, size))
        for size in (1 << 22, 20_000)
    )
    assert Counter(row[:2] for row in unsplit_rows) == Counter(
        (doc_id, len(words_of(text))) for doc_id, text in edge_case_rows()
    )
    assert [row[2] for row in unsplit_rows] == pytest.approx(
        [row[2] for row in split_rows]
    )
    assert all(row[2] < 0 if row[1] else row[2:] == (0, None) for row in unsplit_rows)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_corpus_without_words_produces_no_scores(spark, rows):
    docs_df = documents(spark, rows)
    scores_df = score_documents(docs_df, train_masked_model(docs_df))
    assert sorted_rows(scores_df) == [(1, 0, 0, None)] * len(rows)
