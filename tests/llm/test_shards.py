from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from nightmart.llm import shards
from nightmart.llm.arrays import split_words
from nightmart.llm.shards import (
    DistributedKeyCounter,
    Routes,
    assign_shards,
    map_shards_with_responses,
)
from tests.comparison import sorted_rows
from tests.llm.corpus import documents, generate_text, words_of


@pytest.mark.parametrize("fan_out", [2, 99])
@pytest.mark.parametrize("from_table", [False, True])
def test_each_shard_receives_global_counts_for_its_keys(
    spark, monkeypatch, fan_out, from_table
):
    monkeypatch.setattr(shards, "FAN_OUT", fan_out)
    texts = [generate_text(n, 50) for n in range(60)] + [None]
    sharded_df, routes = assign_shards(
        documents(spark, list(enumerate(texts))), shard_bytes=2000
    )
    counter = DistributedKeyCounter(routes, from_table)
    expected = Counter(w for t in texts for w in words_of(t))
    assert routes.has_relays == (fan_out == 2)

    def get_word_totals(shard, responses):
        words = split_words(shard["text"])
        totals = counter.read_answers(words.hashes(), responses).astype(np.int64)
        return pa.table({"word": words.distinct, "total": totals})

    def hash_words(shard):
        words = split_words(shard["text"])
        return words.hashes()[words.codes]

    keys = split_words(pa.array(list(expected))).hashes().view(np.int64)
    totals_df = spark.createDataFrame(
        pa.table({"key": keys, "total": list(expected.values())})
    )
    responses = counter.answers(
        counter.tally(sharded_df, hash_words), totals_df if from_table else None
    )
    result = map_shards_with_responses(
        sharded_df, responses, get_word_totals, "word string, total long"
    )
    assert set(sorted_rows(result)) == set(expected.items())


def test_fan_out_is_bounded_with_millions_of_shards():
    routes = Routes.between(25_000_000)
    keys = np.random.default_rng(1).integers(0, 2**64, 200_000, np.uint64)
    first_hops = routes.first_stop(keys, shard=24_999_999)
    assert (
        len(set(first_hops)) == 5000 and first_hops.max() < routes.buckets == 25_000_000
    )
    assert np.ptp(routes.bucket_of(keys[first_hops == first_hops[0]])) < 5000
