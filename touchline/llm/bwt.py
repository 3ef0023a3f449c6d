"""Find duplicate substrings in a text shard using its suffix array and Burrows-Wheeler transform (BWT).

The shard is treated as a cyclic string, so it needs no sentinel and may contain any byte value.
"""

import numpy as np

from touchline.llm.arrays import concat_ranges


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all rotations, sorted by at least their first ``depth`` bytes via prefix doubling."""
    size = len(text)
    keys = np.ndarray(size, ">u8", np.resize(text, size + 7), strides=1).astype(
        np.uint64
    )
    order, prefix_length = np.argsort(keys), 8
    while prefix_length < depth:
        sorted_keys = keys[order]
        ranks = np.zeros(size, np.uint64)
        ranks[order[1:]] = np.cumsum(
            sorted_keys[1:] != sorted_keys[:-1], dtype=np.uint64
        )
        keys = ranks << 32 | np.roll(ranks, -prefix_length)
        order = np.argsort(keys)
        prefix_length = 2 * prefix_length
    return order


def lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each sorted rotation and its predecessor, up to ``max_lcp``.

    Uses the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013). Rotations that
    share a prefix form an interval, and backward extension maps it to the intervals of that prefix with
    one byte prepended. The first interval to end at a row determines that row's LCP value, and only those
    intervals are extended further, so values are assigned in increasing order. The search stops at
    ``max_lcp``, so its cost does not grow with the length of long repeats.
    """
    size = len(bwt)
    byte_order = np.argsort(bwt, kind="stable").astype(np.int32)
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[byte_order] = np.arange(size)
    is_same_byte = np.diff(bwt[byte_order]) == 0
    prev_occurrence[byte_order] = np.append(
        -1, np.where(is_same_byte, byte_order[:-1], -1)
    )
    next_occurrence[byte_order] = np.append(
        np.where(is_same_byte, byte_order[1:], size), size
    )

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts, ends = np.int32([0]), np.int32([size])
    for length in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # The first and last occurrence of each byte in an interval map to the bounds of the extended interval.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_unassigned = lcp[ends] == max_lcp
        starts = starts[is_unassigned]
        ends = ends[is_unassigned]
        lcp[ends] = length
    return lcp[:size]


def min_over_equal_substrings(
    text: np.ndarray, values: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum of ``values`` over all positions that start the same ``length`` bytes."""
    order = suffix_array(text, length)
    group_starts = np.flatnonzero(lcp_array(text[order - 1], length) < length)
    min_values = np.empty_like(values)
    min_values[order] = np.repeat(
        np.minimum.reduceat(values[order], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_values
