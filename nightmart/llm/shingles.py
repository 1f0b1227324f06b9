"""Word shingling of texts and Jaccard similarity thresholds for the resulting sets."""

from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column

from nightmart.llm.arrays import (
    ArrowColumn,
    RaggedArray,
    iter_column_slices,
    mix64,
    lengths_to_offsets,
    split_words,
    combine_chunks,
)

Counts = TypeVar("Counts", np.ndarray, Column)

_SLICE_BYTES = 2 << 20
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class ShingleSimilarity(NamedTuple):
    """Matches texts whose shingles of length ``words`` have Jaccard similarity >= ``threshold``."""

    words: int
    threshold: Fraction

    @property
    def radius(self) -> float:
        """The maximum Jaccard distance between matching texts, rounded up."""
        return float(1 - self.threshold) + 1e-9

    def links(
        self, intersection_size: Counts, size: Counts, other_size: Counts
    ) -> Counts:
        """Return whether two sets meet the similarity threshold, using integer arithmetic."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            intersection_size * (numerator + denominator) - numerator * size
            >= numerator * other_size
        )

    def spare(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum number of each set's shingles that a matching set can be missing."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return sizes * (denominator - numerator) // denominator

    def sets(self, texts: ArrowColumn) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes.

        Texts are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a
        shingle yields one shingle, and a text without words yields none.
        """
        texts = combine_chunks(texts)
        batches = (
            self._sets_of(texts[row_slice])
            for row_slice in iter_column_slices(texts, _SLICE_BYTES)
        )
        values, sizes = map(np.concatenate, zip(*batches))
        return values, lengths_to_offsets(sizes)

    def _sets_of(self, texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
        tokenized = split_words(pc.ascii_lower(texts))
        hashes = tokenized.hashes()[tokenized.codes]
        lengths = np.diff(tokenized.offsets)
        remaining_words = np.repeat(tokenized.offsets[1:], lengths) - np.arange(
            len(hashes)
        )
        shingles = hashes.copy()
        for step in range(1, self.words):
            shingles = (shingles ^ shingles >> 29) * _HASH_MULTIPLIER
            shingles[:-step] += hashes[step:] * (remaining_words[:-step] > step)
        is_shingle_start = remaining_words >= self.words
        is_shingle_start[tokenized.offsets[:-1][lengths > 0]] = True
        shingles = mix64(shingles[is_shingle_start])
        offsets = lengths_to_offsets(is_shingle_start)[tokenized.offsets]

        for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
            shingles[start:end].sort()
        is_first_occurrence = np.ones(len(shingles) + 1, bool)
        is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
        is_first_occurrence[offsets] = True
        return shingles[is_first_occurrence[:-1]], np.diff(
            lengths_to_offsets(is_first_occurrence)[offsets]
        )
