import hashlib
import os
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from nightmart.llm import bpe
from nightmart.llm.queries import token_round_trip
from nightmart.llm.vocabulary import Vocabulary
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    preserves_conflicting_columns,
    edge_case_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = st.one_of(
    st.text(max_size=8), st.sampled_from([" ", "\n", "'ll", "<|endoftext|>", "İ", "Σ"])
)


@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=10).map("".join), min_size=1, max_size=5
    )
)
@settings(deadline=None, max_examples=300)
def test_token_ids_match_tokenizers_library(vocabulary, tokenizer, texts):
    ids, offsets = bpe.encode_texts(pa.array(texts), vocabulary)
    expected = [
        encoding.ids
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == expected


def test_splits_word_at_byte_pairs_not_in_any_token(vocabulary):
    # No token mixes the two scripts, and none contains both bytes of the Cyrillic letter.
    symbols, offsets, _ = vocabulary.symbols(pa.array(["theжthe"]))
    assert offsets.tolist() == [0, 8]
    assert bpe.find_fragment_boundaries(symbols, offsets, vocabulary).tolist() == [
        0,
        3,
        4,
        5,
        8,
    ]


def test_digests_match_tokenizers_library(spark, tokenizer, sample_texts, tmp_path):
    rows = edge_case_rows() + sample_texts
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        payloads = (np.array(ids, "<u4").tobytes(), decoded.encode())
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert Counter(sorted_rows(token_round_trip(spark, tmp_path))) == Counter(
        build_expected_row(*row) for row in rows
    )


def test_byte_level_vocabulary_round_trips_text(spark):
    vocabulary = Vocabulary(Path(os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.json")
    docs_df = with_conflicting_columns(documents(spark, edge_case_rows()))
    result_df = bpe.decode(bpe.encode(docs_df, vocabulary), vocabulary)
    assert all(
        (text or "") == decoded
        for text, decoded in sorted_rows(result_df["text", "decoded"])
    )
    assert preserves_conflicting_columns(result_df)


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert (
        sorted_rows(
            bpe.decode(bpe.encode(documents(spark, []), vocabulary), vocabulary)
        )
        == []
    )
