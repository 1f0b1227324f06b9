"""Per-document text statistics, computed in a single pass without a shuffle."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from nightmart.llm.arrays import (
    TokenizedTexts,
    iter_column_slices,
    lengths_to_offsets,
    offsets_to_row_indices,
    split_words,
    unpack_rows,
)
from nightmart.operators.rows import make_unique_column_name

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "dup_line_chars",
    "n_upper_words",
    "n_non_letters",
    "min_hash",
)

_SLICE_BYTES = 1 << 20
_SYMBOLS = b"#*$%&|<>"
_HASHED_WORDS = 5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_UNCOUNTED, _LETTER, _SYMBOL, _OTHER = range(4)


def with_text_statistics(documents: DataFrame) -> DataFrame:
    """Add statistics computed over the full ``text``, replacing columns of the same names.

    ``n_words`` counts words split on ASCII whitespace, ``word_chars`` their code points, and
    ``n_upper_words`` the uppercase words. ``n_non_letters`` counts ASCII digits and punctuation,
    and ``n_symbols`` the subset ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that duplicate
    an earlier line, and ``dup_line_chars`` is their total length. ``n_repeat_words`` counts words
    in repeated trigrams. All values are zero for a null or empty text.

    ``min_hash`` is the minimum hash over word 5-grams, or 0 if there are none. Exact duplicates
    always share it, and other texts do so with probability equal to their Jaccard similarity.
    """

    @arrow_udf(", ".join(f"{name} long" for name in COUNT_COLUMNS))
    def compute_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in iter_column_slices(texts, _SLICE_BYTES):
                counts = compute_text_counts(texts[row_slice].fill_null(""))
                yield pa.StructArray.from_arrays(
                    [counts[name] for name in COUNT_COLUMNS], COUNT_COLUMNS
                )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a filter on its result.
    counts_column = make_unique_column_name("counts", documents)
    return (
        documents.withColumn(
            counts_column, compute_statistics.asNondeterministic()("text")
        )
        .withColumns({name: col(counts_column)[name] for name in COUNT_COLUMNS})
        .drop(counts_column)
    )


def compute_text_counts(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute all `COUNT_COLUMNS` for a batch of non-null texts."""
    data, offsets = unpack_rows(texts)
    bin_indices = (
        np.repeat(np.arange(0, 4 * len(texts), 4), np.diff(offsets))
        + _build_byte_classes()[data]
    )
    class_counts = np.bincount(bin_indices, minlength=4 * len(texts)).reshape(-1, 4).T
    words = split_words(texts)
    is_upper = np.asarray(pc.utf8_is_upper(words.distinct))[words.codes]
    n_dup_lines, dup_line_chars = _count_duplicate_lines(texts)
    return {
        "n_words": np.diff(words.offsets),
        "word_chars": class_counts[_LETTER]
        + class_counts[_SYMBOL]
        + class_counts[_OTHER],
        "n_symbols": class_counts[_SYMBOL],
        "n_dup_lines": n_dup_lines,
        "n_repeat_words": _row_sums(_is_in_repeated_window(words), words.offsets),
        "dup_line_chars": dup_line_chars,
        "n_upper_words": _row_sums(is_upper, words.offsets),
        "n_non_letters": class_counts[_SYMBOL] + class_counts[_OTHER],
        "min_hash": _compute_min_hashes(words),
    }


def _build_byte_classes() -> np.ndarray:
    """Map each UTF-8 byte to a character class. Non-ASCII lead bytes count as letters."""
    classes = np.full(256, _OTHER, np.uint8)
    classes[[byte for byte in range(128) if chr(byte).isalpha()]] = _LETTER
    classes[0xC0:] = _LETTER
    classes[[*range(0x09, 0x0E), 0x20, *range(0x80, 0xC0)]] = _UNCOUNTED
    classes[list(_SYMBOLS)] = _SYMBOL
    return classes


def _row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.diff(lengths_to_offsets(values)[offsets])


def _is_in_repeated_window(words: TokenizedTexts) -> np.ndarray:
    """Return whether each word is part of a trigram that occurs more than once in its text."""
    row_indices = offsets_to_row_indices(words.offsets)
    codes = words.codes
    vocab_size = len(words.distinct)
    starts = np.flatnonzero(row_indices[:-2] == row_indices[2:])
    bigram_ids, _ = pd.factorize(
        (row_indices[starts] * vocab_size + codes[starts]) * vocab_size
        + codes[starts + 1]
    )
    trigram_ids, _ = pd.factorize(bigram_ids * vocab_size + codes[starts + 2])
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_covered = np.zeros(len(codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(3)] = True
    return is_covered


def _compute_min_hashes(words: TokenizedTexts) -> np.ndarray:
    row_indices = offsets_to_row_indices(words.offsets)
    word_hashes = words.hashes()[words.codes]
    ngram_hashes = word_hashes
    for step in range(1, _HASHED_WORDS):
        ngram_hashes = ngram_hashes[:-1] * _HASH_MULTIPLIER + word_hashes[step:]
    ngram_rows = row_indices[: len(ngram_hashes)]
    is_within_row = ngram_rows == row_indices[_HASHED_WORDS - 1 :]
    min_hashes = np.where(
        np.diff(words.offsets) < _HASHED_WORDS, 0, np.iinfo(np.int64).max
    )
    np.minimum.at(
        min_hashes,
        ngram_rows[is_within_row],
        ngram_hashes[is_within_row].view(np.int64),
    )
    return min_hashes


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and total length of each text's non-blank lines that repeat an earlier one."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    offsets = lengths_to_offsets(line_lists.value_lengths().to_numpy())
    keys = (
        offsets_to_row_indices(offsets) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    has_word = np.asarray(pc.not_equal(pc.ascii_trim_whitespace(lines), ""))
    is_duplicate = pd.Index(keys).duplicated() & has_word
    lengths = pc.utf8_length(lines).to_numpy()
    return _row_sums(is_duplicate, offsets), _row_sums(is_duplicate * lengths, offsets)
