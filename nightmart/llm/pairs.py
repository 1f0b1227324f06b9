"""Task-local matrix operations for pairwise comparison of a cell's members."""

import numpy as np
import pandas as pd

from nightmart.llm.arrays import (
    RaggedArray,
    iter_row_ranges,
    lengths_to_offsets,
    ranges,
    offsets_to_row_indices,
    find_run_offsets,
)

Pairs = tuple[np.ndarray, np.ndarray]

_MAX_BATCH_VALUES = 1 << 21


def slice_rows(ragged: RaggedArray, row_slice: slice) -> RaggedArray:
    """Return consecutive rows of a ragged array without copying the values."""
    values = ragged[0]
    offsets = ragged[1][row_slice.start : row_slice.stop + 1]
    return values[offsets[0] : offsets[-1]], offsets - offsets[0]


def matrix_to_pairs(matrix: np.ndarray, cell: slice) -> Pairs:
    """Convert a cell's boolean matrix to pairs of row indices into the enclosing table."""
    left, right = np.nonzero(matrix)
    return left.astype(np.int32) + cell.start, right.astype(np.int32) + cell.start


def owned_pair_mask(marks: RaggedArray) -> np.ndarray:
    """Return an upper-triangular mask of the pairs with no mark in common."""
    return np.triu(overlaps(marks) == 0, 1)


def overlaps(sets: RaggedArray) -> np.ndarray:
    """Compute pairwise set intersection sizes. Only entries above the diagonal are valid.

    Frequent values are counted with a matrix product, and rare values by enumerating pairs.
    """
    num_sets = len(sets[1]) - 1
    rows = offsets_to_row_indices(sets[1])
    codes, uniques = pd.factorize(sets[0])
    if num_sets * num_sets * len(uniques) <= _MAX_BATCH_VALUES:
        return _incidence_product(num_sets, rows, codes, len(uniques))
    value_counts = np.bincount(codes, minlength=1)
    is_frequent = value_counts > max(1, num_sets // 32)
    columns = np.cumsum(is_frequent) - 1
    frequent = is_frequent[codes]
    counts = _incidence_product(
        num_sets, rows[frequent], columns[codes[frequent]], is_frequent.sum()
    )

    rare_indices = np.flatnonzero(~frequent & (value_counts[codes] > 1))
    rare_indices = rare_indices[np.argsort(codes[rare_indices], kind="stable")]
    run_offsets = find_run_offsets(codes[rare_indices])
    rows = rows[rare_indices]
    num_pairs = (
        np.repeat(run_offsets[1:], np.diff(run_offsets))
        - np.arange(len(rare_indices))
        - 1
    )
    for start, stop in iter_row_ranges(
        lengths_to_offsets(num_pairs), _MAX_BATCH_VALUES
    ):
        right_rows = rows[ranges(np.arange(start, stop) + 1, num_pairs[start:stop])]
        flat_indices = (
            np.repeat(rows[start:stop], num_pairs[start:stop]) * num_sets + right_rows
        )
        np.add.at(counts.ravel(), flat_indices, np.int32(1))
    return counts


def _incidence_product(
    num_sets: int, rows: np.ndarray, columns: np.ndarray, width: int
) -> np.ndarray:
    counts = np.zeros((num_sets, num_sets), np.int32)
    batch_size = _MAX_BATCH_VALUES // num_sets + 1
    for start in range(0, width, batch_size):
        in_batch = (columns >= start) & (columns < start + batch_size)
        incidence = np.zeros((num_sets, min(batch_size, width - start)), np.float32)
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        counts += (incidence @ incidence.T).astype(np.int32)
    return counts


def find_local_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Find connected components within a task using union-find with path compression."""
    roots = np.arange(num_nodes, dtype=np.int32)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        left, right = left[left != right], right[left != right]
    return roots
