"""Helpers for small test corpora. All texts here and in this package's tests are synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu an er in ol ür é".split()

# Names that collide with the operators' internal columns, plus two that need quoting.
CONFLICTING_COLUMN_NAMES = (
    *"shard bucket row id node cell number parts edits counts model vector kept n_words".split(),
    *"other_0 _key_0 _key_1 fingerprint pool centre".split(),
    "a.b",
    "with space",
)


def generate_text(seed: int, num_words: int) -> str:
    """Generate lines of synthetic words. Texts with different seeds rarely share word n-grams."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 1, 1])[0] for word in words
    ).strip()


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"new{rng.randrange(50)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case rows.

    Covers nulls, blanks, unusual characters, very long texts and words, and duplicate rows and IDs.
    """
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "one"),
        (9005, "ONE"),
        (9006, "Ünï cödé é İİ ΣΑΣ 漢字 😀😀 \x00 \x1c\x85 it's <|endoftext|> 1²3"),
        (9007, generate_text(7, 40_000)),
        (9008, "x" * 5000 + " " + "ab" * 3000),
        (9009, generate_text(9, 80)),
        (9009, generate_text(9, 80)),
        (9009, generate_text(10, 80)),
        (None, generate_text(9, 80)),
        (None, None),
        (-(2**63), generate_text(11, 70)),
        (2**63 - 1, generate_text(11, 70)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], num_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` rows, with optional ``lang`` and ``source``."""
    columns = ("doc_id", "text", "lang", "source")
    schema = pa.schema(
        zip(columns, [pa.int64(), pa.string(), pa.string(), pa.string()])
    )
    table = pa.Table.from_pylist(
        [dict(zip(columns, (*row, "en", "web"))) for row in rows], schema
    )
    return spark.createDataFrame(table).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMN_NAMES})


def preserves_conflicting_columns(df: DataFrame) -> bool:
    table = df.toArrow()
    return all(
        set(table[name].to_pylist()) == {name} for name in CONFLICTING_COLUMN_NAMES
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def brute_force_components(
    ids: list[int | None], adjacency
) -> list[tuple[int | None, int]]:
    """Return each row's component ID and degree, given a symmetric adjacency matrix.

    The component ID is the smallest non-null ID in the row's connected component.
    """
    neighbours = [
        [j for j, is_link in enumerate(row) if is_link and j != i]
        for i, row in enumerate(adjacency)
    ]
    component_ids: dict[int, int | None] = {}
    for start in range(len(ids)):
        if start not in component_ids:
            visited, stack = {start}, [start]
            while stack:
                unvisited = set(neighbours[stack.pop()]) - visited
                visited |= unvisited
                stack += unvisited
            non_null_ids = [ids[node] for node in visited if ids[node] is not None]
            component_ids |= dict.fromkeys(visited, min(non_null_ids, default=None))
    return [(component_ids[node], len(neighbours[node])) for node in range(len(ids))]
