from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightmart.llm.packing import pack_documents, plan_sequences
from tests.llm.corpus import documents, edge_case_rows, with_conflicting_columns


@given(st.lists(st.integers(1, 300), max_size=60))
def test_packs_each_token_once_and_fills_every_sequence(lengths):
    sequences = plan_sequences(lengths, (8, 32, 128), devices=2)
    tokens = [
        (piece.document, piece.start + offset)
        for seq in sequences
        for piece in seq.pieces
        for offset in range(piece.length)
    ]
    assert sorted(tokens) == [
        (n, pos) for n, length in enumerate(lengths) for pos in range(length)
    ]
    assert all(
        sum(piece.length for piece in seq.pieces) == seq.size for seq in sequences
    )
    assert len({(seq.step, seq.size) for seq in sequences}) == len(
        {seq.step for seq in sequences}
    )


def test_short_documents_fill_longer_sequences_before_their_own_tier():
    sequences = plan_sequences([100, 20, 8] + [4] * 8, (8, 32, 128), devices=1)
    lengths = [[piece.length for piece in seq.pieces] for seq in sequences]
    assert lengths == [[100, 20, 8]] + [[4, 4]] * 4


def test_balances_attention_cost_across_devices_per_step():
    lengths = np.random.default_rng(1).lognormal(6, 1, 6000).astype(int) + 1
    costs = defaultdict(Counter)
    for seq in plan_sequences(lengths.tolist(), (256, 1024, 4096), devices=4):
        costs[seq.step][seq.device] += sum(piece.length**2 for piece in seq.pieces)
    total_cost, critical_path_cost = (
        sum(agg(step.values()) for step in costs.values()) for agg in (sum, max)
    )
    assert total_cost / (4 * critical_path_cost) > 0.97


def test_pieces_contain_document_token_ids(spark, vocabulary, tokenizer, sample_texts):
    rows = edge_case_rows() + sample_texts
    docs_df = with_conflicting_columns(documents(spark, rows))
    pieces = pack_documents(docs_df, vocabulary, end_id=2, pool_tokens=20_000).collect()

    expected = Counter()
    actual = Counter()
    end_offsets = Counter()
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        expected.update((doc_id, len(ids), pos, token) for pos, token in enumerate(ids))
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        ids = np.frombuffer(piece.token_ids, "<u4").tolist()
        actual.update(
            (piece.doc_id, piece.doc_tokens, *indexed_token)
            for indexed_token in enumerate(ids, piece.start)
        )
        assert piece.offset == end_offsets[piece.sequence_id] and piece.length == len(
            ids
        )
        end_offsets[piece.sequence_id] += piece.length
    assert actual == expected
    assert all(
        end_offsets[piece.sequence_id] == piece.context_size <= 4096 for piece in pieces
    )


def test_empty_input_returns_no_rows(spark, vocabulary):
    assert pack_documents(documents(spark, []), vocabulary, end_id=2).count() == 0


def test_rejects_non_power_of_two_tiers(spark, vocabulary):
    with pytest.raises(ValueError, match="power of two"):
        pack_documents(documents(spark, []), vocabulary, end_id=2, tiers=(100,))
