import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightmart.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from nightmart.llm.queries import repeated_passages
from nightmart.llm.repeats import remove_repeats
from tests.comparison import sorted_rows
from tests.llm.corpus import (
    documents,
    replace_random_words,
    preserves_conflicting_columns,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)


def reference_remove_repeats(
    rows: list[tuple], width: int
) -> list[tuple[int | None, bytes, bytearray]]:
    """Return each row's ID, remaining bytes and per-byte removal mask, using brute force."""
    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in texts if row[0] is not None):
        for offset in range(len(data) - width + 1):
            first_doc_ids.setdefault(data[offset : offset + width], doc_id)
    results = []
    for doc_id, data in texts:
        mask = bytearray(len(data))
        for offset in range(0 if doc_id is None else len(data) - width + 1):
            if first_doc_ids[data[offset : offset + width]] < doc_id:
                mask[offset : offset + width] = b"\1" * width
        results.append(
            (doc_id, bytes(b for b, removed in zip(data, mask) if not removed), mask)
        )
    return results


def overlapping_rows() -> list[tuple]:
    passage = generate_text(1, 60)
    rows = [
        (
            n,
            f"{generate_text(100 + n, 20)} {replace_random_words(passage, n, n % 4)} {generate_text(n % 7, 9)}",
        )
        for n in range(150)
    ]
    rows += [(200 + n, "x" * (45 + 40 * n) + "ab" * 20 * n) for n in range(12)]
    rows += [(300 + n, passage[: 40 + n]) for n in range(15)]
    return rows + edge_case_rows()


@given(
    st.lists(st.sampled_from(b"ab\0\xff"), min_size=1, max_size=120), st.integers(1, 20)
)
def test_lcp_array_matches_brute_force(symbols, limit):
    text = np.array(symbols, np.uint8)
    suffix_array = build_suffix_array(text, limit)
    rotations = [
        (bytes(symbols) * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert rotations == sorted(rotations)
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert build_lcp_array(text[suffix_array - 1], limit).tolist() == [0, *expected]


@pytest.mark.parametrize(
    "width, common_anchor, fan_out", [(50, 2048, 99), (50, 3, 2), (17, 20, 99)]
)
def test_remove_repeats_matches_brute_force_across_shards(
    spark, monkeypatch, width, common_anchor, fan_out
):
    monkeypatch.setattr("nightmart.llm.shards.FAN_OUT", fan_out)
    rows = overlapping_rows()
    result = remove_repeats(documents(spark, rows), width, False, 30_000, common_anchor)
    actual = Counter(
        (doc_id, text or b"") for doc_id, text in sorted_rows(result["doc_id", "text"])
    )
    assert actual == Counter(row[:2] for row in reference_remove_repeats(rows, width))


def test_repeated_passages_report_matches_brute_force(
    spark, small_sample, sample_texts
):
    expected = [
        (
            doc_id,
            len(mask),
            sum(mask),
            len(re.findall(b"\1+", mask)),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for doc_id, remaining_bytes, mask in reference_remove_repeats(sample_texts, 50)
    ]
    assert sorted_rows(repeated_passages(spark, small_sample)) == sorted(expected)


def test_removes_whole_characters_and_preserves_other_columns(spark):
    shared = "a passage that is long enough to count as a repeat of itself"
    rows = [(1, f"é{shared}é"), (2, f"<ũ{shared}è>"), (3, None)]
    result = remove_repeats(with_conflicting_columns(documents(spark, rows)))
    assert sorted_rows(result["doc_id", "text"]) == [rows[0], (2, "<>"), (3, None)]
    assert preserves_conflicting_columns(result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
