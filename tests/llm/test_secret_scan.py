"""All keys and passwords in this module are synthetic test data."""

import hashlib
import random
import re
import string

import numpy as np
import pytest
from pyspark.sql.functions import col
from nightmart.llm.randomness import score_randomness
from tests.llm.corpus import documents

ALPHABETS = {
    "decimal": string.digits,
    "hex": "0123456789abcdef",
    "base32": string.ascii_uppercase + "234567",
    "base62": string.ascii_letters + string.digits,
}
SECRET_ASSIGNMENT_PATTERN = (
    r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
)
EDGE_CASE_TEXTS = [
    '😀 PassWord\' :  "0123456789abcdef0" é token=short token=token=abcdefghijkl',
    "secret=password: abcdefghijklmnop api_key=AKIAABCDEFGHIJKLMN AKIAABCDEFGHIJKLM",
    "0123456789abcde 0123456789abcdef x0123456789abcdefg apikey:abcdefghijk toKen=abcdefghijkl",
    " ".join(f"token={n:016x}" for n in range(3000)),
]


def reference_secret_spans(text: str) -> list[tuple[int, int, str, int]]:
    rules = [
        ("assign", SECRET_ASSIGNMENT_PATTERN, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    return sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    )


def run_token_checks(spark, tokens: list[str]) -> list[dict]:
    scores_df = documents(spark, list(enumerate(tokens))).select(
        "doc_id", score_randomness(col("text"))
    )
    return scores_df.toArrow().sort_by("doc_id")[1].to_pylist()


@pytest.mark.parametrize("encoding", ALPHABETS)
def test_p_values_of_random_tokens_are_uniform(spark, encoding):
    rng = random.Random(encoding)
    results = run_token_checks(
        spark, ["".join(rng.choices(ALPHABETS[encoding], k=48)) for _ in range(1500)]
    )
    assert {result["encoding"] for result in results} == {encoding}
    p_values = np.array([result["p_value"] for result in results])
    for alpha in (0.01, 0.1, 0.5):
        assert np.mean(p_values < alpha) == pytest.approx(alpha, abs=0.01 + 0.2 * alpha)


def test_each_randomness_check_detects_its_target_pattern(spark):
    patterns = {
        "quarters": "0a1203b3120e13021f3201d32013",
        "symbols": "048c40c80c84c0488c04c840804c",
        "runs": "0f1e2d3c4b5a69788796a5b4c3d2",
        "serial": "00112233445566778899aabbccddeeffffeeddccbbaa99887766554433221100"
        * 4,
    }
    for name, result in zip(patterns, run_token_checks(spark, list(patterns.values()))):
        assert result[name] < 0.001 and result["p_value"] < 0.001
