"""Longest common prefixes (LCP) of a text's suffixes, derived from its Burrows-Wheeler transform.

The text is treated as cyclic, so it needs no end sentinel and may contain any byte.
"""

import numpy as np

from nightmart.llm.arrays import ranges


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first ``depth`` bytes.

    Each pass sorts 64-bit keys that pack a start position with as many ranks from the previous
    pass as fit, which multiplies the length of the sorted prefix.
    """
    start_bits = max(1, (len(text) - 1).bit_length())
    if start_bits > 21:
        raise ValueError(f"A block of {len(text)} bytes is too large to index")
    starts = np.arange(len(text), dtype=np.uint64)
    ranks = text.astype(np.uint64)
    rank_bits = 8
    sorted_depth = 1
    while True:
        ranks_per_key = (64 - start_bits) // rank_bits
        sort_keys = ranks
        for i in range(1, ranks_per_key):
            sort_keys = sort_keys << rank_bits | np.roll(ranks, -i * sorted_depth)
        sort_keys = np.sort(sort_keys << start_bits | starts)
        suffix_array = (sort_keys & (1 << start_bits) - 1).view(np.int64)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return suffix_array
        sort_keys >>= start_bits
        ranks = np.zeros(len(text), np.uint64)
        rank_bits = start_bits
        ranks[suffix_array[1:]] = np.cumsum(
            sort_keys[1:] != sort_keys[:-1], dtype=np.uint64
        )


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix and its predecessor, capped at ``max_lcp``.

    This is the breadth-first search of Beller, Gog, Ohlebusch and Schnattinger, "Computing the
    longest common prefix array based on the Burrows-Wheeler transform" (2013). Level n holds the
    intervals of suffixes that begin with the same n bytes. Extending them backwards by one byte
    gives the next level, and an interval with a previously unseen end position marks an LCP of n.
    Only those intervals are extended further. The search stops at ``max_lcp``, so any unvisited
    position has an LCP of at least that length.
    """
    size = len(bwt)
    sort_order = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(size, np.int32)
    lf_mapping[sort_order] = np.arange(size, dtype=np.int32)
    same_byte = bwt[sort_order[1:]] == bwt[sort_order[:-1]]
    before = sort_order[:-1][same_byte]
    after = sort_order[1:][same_byte]
    prev_occurrence = np.full(size, -1, np.int32)
    next_occurrence = np.full(size, size, np.int32)
    prev_occurrence[after], next_occurrence[before] = before, after

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    low = np.array([0], np.int32)
    high = np.array([size], np.int32)
    for level in range(max_lcp):
        widths = high - low
        rows = ranges(low, widths)
        # A byte's first and last occurrence in an interval bound its extension. The intervals of a
        # level are disjoint, so sorting both ends pairs them up.
        low = np.sort(lf_mapping[rows[prev_occurrence[rows] < np.repeat(low, widths)]])
        high = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(high, widths)]])
            + 1
        )
        is_new = lcp[high] == max_lcp
        low, high = low[is_new], high[is_new]
        if not len(high):
            break
        lcp[high] = level
    return lcp[:-1]


def min_label_per_window(
    text: np.ndarray, labels: np.ndarray, width: int
) -> np.ndarray:
    """Return, per position, the minimum label over all occurrences of its ``width``-byte window."""
    suffix_array = build_suffix_array(text, width)
    group_starts = np.flatnonzero(
        build_lcp_array(text[suffix_array - 1], width) < width
    )
    min_labels = np.empty_like(labels)
    min_labels[suffix_array] = np.repeat(
        np.minimum.reduceat(labels[suffix_array], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_labels
