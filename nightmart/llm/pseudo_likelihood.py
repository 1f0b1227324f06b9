"""Score documents by masked pseudo-likelihood (Salazar et al., 2020).

Every word is masked in turn and predicted from the words on both sides, and a document's score is
the sum of these conditional log-probabilities. The network (see `window_network`) uses a two-level
hierarchical softmax: it predicts the word's class from the context, then the lexicon word within
that class. A class's rare words share one extra outcome, split in proportion to their corpus
counts. As a result no word is out of vocabulary, and only the fixed-size network is sent to tasks.

Training covers every word in the corpus. Each task trains a replica of the network on its
partition, and the replicas are averaged after each of a few phases of increasing length.
"""

import itertools
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, exp, lit, pmod, try_divide, xxhash64
from pyspark.sql.types import StructType

from nightmart.llm.arrays import (
    TokenizedTexts,
    iter_column_slices,
    offsets_to_row_indices,
    split_words,
    unpack_rows,
)
from nightmart.llm.shards import (
    SHARD_BYTES,
    DistributedKeyCounter,
    Routes,
    assign_shards,
    map_shards_with_responses,
)
from nightmart.llm.window_network import NO_TARGET, RMSPropTrainer, Network
from nightmart.workspace import materialize

# The most frequent words each get their own class. All others are classified by word shape.
_OWN_CLASSES, _SHAPES = 16, 32
# Context words outside the lexicon are hashed into buckets by their first and last letters.
_SPELLING_BUCKETS = 1021
# Each training phase uses the documents whose hash bucket falls between two adjacent boundaries.
_PHASE_BOUNDARIES = (0, 1, 4, 16)
_SMOOTHING = 0.5
_FAN_IN = 64


class Lexicon(NamedTuple):
    """The words that have their own embedding and outcome, in descending order of frequency."""

    keys: np.ndarray
    shapes: np.ndarray

    def network(self) -> Network:
        sizes = np.bincount(self._classes()).tolist()
        return Network(
            1 + _SPELLING_BUCKETS + len(self.keys), len(sizes), class_sizes=tuple(sizes)
        )

    def outcomes(self) -> np.ndarray:
        """Return the outcome index of each lexicon word, then of each shape's rare words."""
        return self._classes().argsort(kind="stable").argsort()

    def encode(
        self, words: TokenizedTexts, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the input symbol and outcome of each distinct word. Symbol 0 is padding."""
        ranks = pd.Index(self.keys).get_indexer(keys)
        shapes, spelling_buckets = _extract_word_features(words)
        symbols = 1 + np.where(ranks < 0, spelling_buckets, _SPELLING_BUCKETS + ranks)
        return (
            symbols,
            self.outcomes()[np.where(ranks < 0, len(self.keys) + shapes, ranks)],
        )

    def _classes(self) -> np.ndarray:
        classes = _OWN_CLASSES + np.concatenate((self.shapes, np.arange(_SHAPES)))
        num_singletons = min(_OWN_CLASSES, len(self.keys))
        classes[:num_singletons] = np.arange(num_singletons)
        return classes


class MaskedModel(NamedTuple):
    """A trained model. ``counts`` is a materialised table of every word's ``key`` and ``total``."""

    lexicon: Lexicon
    weights: np.ndarray
    outcome_masses: np.ndarray
    counts: DataFrame


def train_masked_model(
    documents: DataFrame,
    lexicon_size: int = 2048,
    epochs: int = 1,
    rate: float = 0.01,
    seed: int = 0,
) -> MaskedModel:
    """Count word frequencies and train the network on the full corpus for ``epochs`` epochs.

    Null and empty texts contribute nothing, and duplicate rows are each counted. The weights
    depend slightly on how the input is partitioned.
    """
    counts = materialize(_count_words(documents))
    top_words = counts.orderBy(desc("total"), "key").limit(lexicon_size).collect()
    keys = np.array([word.key for word in top_words], np.int64).view(np.uint64)
    lexicon = Lexicon(keys, np.array([word.shape for word in top_words], np.int64))

    # Each shape class reserves smoothing mass for one extra word representing all unseen words.
    lexicon_masses = np.array([word.total + _SMOOTHING for word in top_words])
    rare_masses = _SMOOTHING - np.bincount(lexicon.shapes, lexicon_masses, _SHAPES)
    for shape, mass in (
        counts.groupBy("shape").agg(F.sum(col("total") + _SMOOTHING)).collect()
    ):
        rare_masses[shape] += mass
    masses = np.concatenate((lexicon_masses, rare_masses))[lexicon.outcomes().argsort()]

    weights = lexicon.network().initial_weights(masses, seed)
    hash_bucket = pmod(xxhash64("doc_id"), lit(_PHASE_BOUNDARIES[-1]))
    for low, high in list(itertools.pairwise(_PHASE_BOUNDARIES)) * epochs:
        texts = documents.where(hash_bucket.between(low, high - 1)).select("text")
        weights = _train_phase(texts, lexicon, weights, rate, seed)
    return MaskedModel(lexicon, weights, masses, counts)


def score_documents(
    documents: DataFrame, model: MaskedModel, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``log_likelihood`` and ``pseudo_perplexity`` for each row.

    Text is tokenised on ASCII whitespace and scored without truncation. Null or empty text has a
    log-likelihood of 0 and a null perplexity. Duplicate rows are preserved, ids may be null, other
    columns are ignored, and empty input gives an empty result.
    """
    lexicon, weights, masses, counts = model
    network = lexicon.network()
    rows = documents.select("doc_id", "text")
    shards, routes = assign_shards(rows, shard_bytes)
    num_buckets = max(routes.buckets, counts.count() * 8 // shard_bytes)
    counter = DistributedKeyCounter(Routes.between(num_buckets), whole_keys=True)

    def extract_word_keys(shard: pa.Table) -> np.ndarray:
        return split_words(shard["text"]).hashes()

    def score_shard(shard: pa.Table, responses: pa.Table) -> pa.Table:
        words = split_words(shard["text"])
        keys = words.hashes()
        symbols, outcomes = lexicon.encode(words, keys)
        log_fractions = np.log(
            (counter.read_answers(keys, responses) + _SMOOTHING) / masses[outcomes]
        )
        positions, *stream = _build_token_stream(
            words, symbols, outcomes, network.reach
        )
        log_probs = (
            network.log_probabilities(weights, *stream)[positions]
            + log_fractions[words.codes]
        )
        log_likelihoods = np.bincount(
            offsets_to_row_indices(words.offsets), log_probs, len(shard)
        ).astype(np.float64)
        columns = [shard["doc_id"], np.diff(words.offsets), log_likelihoods]
        return pa.table(columns, ["doc_id", "n_tokens", "log_likelihood"])

    score_fields = StructType.fromDDL("n_tokens long, log_likelihood double")
    responses = counter.answers(
        counter.tally(shards, extract_word_keys), counts.select("key", "total")
    )
    scores = map_shards_with_responses(
        shards,
        responses,
        score_shard,
        StructType([rows.schema["doc_id"], *score_fields]),
    )
    mean_log_prob = try_divide("log_likelihood", "n_tokens")
    return scores.withColumn("pseudo_perplexity", exp(-mean_log_prob))


def _extract_word_features(words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Compute each distinct word's shape and spelling bucket from its first two and last bytes."""
    data, offsets = unpack_rows(words.distinct)
    starts, ends = offsets[:-1], offsets[1:] - 1
    first, second, last = data[[starts, np.minimum(starts + 1, ends), ends]].astype(
        np.int64
    )
    is_capital = (first >= ord("A")) & (first <= ord("Z"))
    prefix_bucket = ((first | 32) * 31 + (second | 32)) % (_SHAPES // 4)
    shapes = prefix_bucket * 4 + is_capital * 2 + (last < ord("A"))
    return shapes, (first << 16 | second << 8 | last) % _SPELLING_BUCKETS


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    for batch in batches:
        for row_slice in iter_column_slices(batch["text"], 2 * SHARD_BYTES):
            yield split_words(batch["text"][row_slice])


def _count_words(documents: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _tokenize_batches(batches):
            shapes, _ = _extract_word_features(words)
            columns = [words.hashes().view(np.int64), shapes, np.bincount(words.codes)]
            yield pa.record_batch(columns, ["key", "shape", "total"])

    partial_counts = documents.select("text").mapInArrow(
        count_partition, "key long, shape long, total long"
    )
    return partial_counts.groupBy("key").agg(
        F.min("shape").alias("shape"), F.sum("total").alias("total")
    )


def _build_token_stream(
    words: TokenizedTexts, symbols: np.ndarray, outcomes: np.ndarray, pad_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Concatenate texts with padding around each, returning word positions, inputs and targets."""
    positions = np.arange(len(words.codes)) + pad_width * (
        offsets_to_row_indices(words.offsets) + 1
    )
    length = len(positions) + pad_width * len(words.offsets)
    inputs = np.zeros(length, np.int64)
    targets = np.full(length, NO_TARGET)
    inputs[positions], targets[positions] = symbols[words.codes], outcomes[words.codes]
    return positions, inputs, targets


def _train_phase(
    texts: DataFrame, lexicon: Lexicon, weights: np.ndarray, rate: float, seed: int
) -> np.ndarray:
    """Train one replica per partition and tree-aggregate them into a token-weighted average."""
    network = lexicon.network()
    schema = "tokens long, weighted binary"

    def emit_partial(
        num_tokens: int, weighted_sum: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        if num_tokens:
            yield pa.record_batch(
                {"tokens": [num_tokens], "weighted": [weighted_sum.tobytes()]}
            )

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = RMSPropTrainer(network, weights, rate, seed)
        num_tokens = 0
        for words in _tokenize_batches(batches):
            symbols, outcomes = lexicon.encode(words, words.hashes())
            _, inputs, targets = _build_token_stream(
                words, symbols, outcomes, network.reach
            )
            trainer.learn(inputs, targets)
            num_tokens += len(words.codes)
        yield from emit_partial(
            num_tokens, num_tokens * trainer.weights.astype(np.float64)
        )

    def sum_partials(batches: Iterable[pa.RecordBatch]) -> tuple[int, np.ndarray]:
        num_tokens = 0
        weighted_sum = np.zeros(len(weights))
        for batch in batches:
            num_tokens += sum(batch["tokens"].to_pylist())
            values, _ = unpack_rows(batch["weighted"], np.float64)
            weighted_sum += values.reshape(-1, len(weights)).sum(axis=0)
        return num_tokens, weighted_sum

    partials = texts.mapInArrow(train_partition, schema)
    num_partitions = texts.rdd.getNumPartitions()
    while num_partitions > _FAN_IN:
        num_partitions = -(-num_partitions // _FAN_IN)
        partials = partials.repartition(num_partitions).mapInArrow(
            lambda batches: emit_partial(*sum_partials(batches)), schema
        )
    num_tokens, weighted_sum = sum_partials(partials.toArrow().to_batches())
    return (weighted_sum / num_tokens).astype(np.float32) if num_tokens else weights
