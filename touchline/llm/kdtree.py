"""K-d trees over letter-count vectors, with batched range search.

Vectors are unary-encoded as binary features of the form "at least k of this letter". Splitting an axis at
a count then tests a single feature, the corners of a bounding box are the AND and the OR of its points'
features, and L1 distance becomes Hamming distance.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from touchline.llm.batches import code_points

_PAIRS_PER_STEP = 1 << 16


def encode_letter_counts(letters: pa.Array) -> np.ndarray:
    """Encode equal-length strings of sorted letters as rows of features: ``code_point << 32 | occurrence_index``."""
    char_codes = code_points(letters).astype(np.int64).reshape(len(letters), -1)
    positions = np.arange(char_codes.shape[1])
    letter_starts = np.maximum.accumulate(
        positions * (char_codes != np.roll(char_codes, 1, axis=1)), axis=1
    )
    return char_codes << 32 | positions - letter_starts


class KdTree(NamedTuple):
    """Array-backed k-d tree. ``low`` and ``high`` bound each node, as bitsets over the features in ``marks``.

    Node 0 is the root. A node's children are ``first_child`` and ``first_child + 1``. For a leaf,
    ``first_child`` is 0 and ``point`` is the index of one of its points.
    """

    marks: np.ndarray
    low: np.ndarray
    high: np.ndarray
    first_child: np.ndarray
    point: np.ndarray


def build_point_index(points: np.ndarray) -> KdTree:
    """Build a tree with one leaf per point and tight bounding boxes. The points must be distinct."""
    return _build_tree(points, leaf_size=1, tight=True)


def build_partition_tree(sample: np.ndarray, leaf_size: float) -> KdTree:
    """Build a tree whose leaves partition the whole space, each holding a roughly equal share of ``sample``."""
    return _build_tree(sample, max(leaf_size, 1), tight=False)


def range_search(
    tree: KdTree, queries: np.ndarray, lose: int, gain: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of (query indices, leaf nodes), pairing each query with every leaf whose box is in range.

    A query may drop up to ``lose`` letters and add up to ``gain``. Out-of-range subtrees are pruned.
    """
    query_bits = _pack_bits(_feature_flags(tree.marks, queries))
    stack = [(np.arange(len(queries)), np.zeros(len(queries), np.int64))]
    batch_size = max(_PAIRS_PER_STEP // len(query_bits), 1)
    while stack:
        query_ids, nodes = stack.pop()
        if len(nodes) > batch_size:
            stack.append((query_ids[batch_size:], nodes[batch_size:]))
            query_ids = query_ids[:batch_size]
            nodes = nodes[:batch_size]
        batch_bits = query_bits.take(query_ids, axis=1)
        n_excess = np.bitwise_count(batch_bits & ~tree.high.take(nodes, axis=1)).sum(
            axis=0, dtype=np.int32
        )
        n_missing = np.bitwise_count(tree.low.take(nodes, axis=1) & ~batch_bits).sum(
            axis=0, dtype=np.int32
        )
        in_range = np.flatnonzero((n_excess <= lose) & (n_missing <= gain))
        query_ids = query_ids[in_range]
        nodes = nodes[in_range]
        children = tree.first_child[nodes]
        is_internal = children > 0
        if not is_internal.all():
            yield query_ids[~is_internal], nodes[~is_internal]
        if is_internal.any():
            stack.append(
                (
                    np.tile(query_ids[is_internal], 2),
                    np.concatenate([children[is_internal], children[is_internal] + 1]),
                )
            )


def _build_tree(points: np.ndarray, leaf_size: float, tight: bool) -> KdTree:
    """Build the tree one level at a time, splitting each node on the feature that divides its points most evenly."""
    features = np.unique(points)
    has_feature = _feature_flags(features, points)
    point_ids = np.arange(len(points))
    sizes = np.array([len(points)])
    low = np.zeros((1, len(features)), bool)
    high = np.ones((1, len(features)), bool)
    levels, n_nodes = [], 1
    while len(sizes):
        starts = np.cumsum(sizes) - sizes
        feature_counts = np.add.reduceat(has_feature[point_ids], starts, dtype=np.int32)
        if tight:
            low = feature_counts == sizes[:, None]
            high = feature_counts > 0
        is_split = sizes > leaf_size
        first_child = is_split * (n_nodes + 2 * np.cumsum(is_split) - 2)
        levels.append(
            (_pack_bits(low), _pack_bits(high), first_child, point_ids[starts])
        )

        point_ids = point_ids[np.repeat(is_split, sizes)]
        sizes = sizes[is_split]
        split_features = np.abs(2 * feature_counts[is_split] - sizes[:, None]).argmin(
            axis=1
        )
        parents = np.arange(len(sizes))
        child_ids = (
            2 * np.repeat(parents, sizes)
            + has_feature[point_ids, np.repeat(split_features, sizes)]
        )
        point_ids = point_ids[np.argsort(child_ids, kind="stable")]
        sizes = np.bincount(child_ids)
        low = low[is_split].repeat(2, axis=0)
        high = high[is_split].repeat(2, axis=0)
        high[2 * parents, split_features], low[2 * parents + 1, split_features] = (
            False,
            True,
        )
        n_nodes += len(sizes)
    return KdTree(
        features, *(np.concatenate(column, axis=-1) for column in zip(*levels))
    )


def _feature_flags(features: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    feature_indices = np.minimum(np.searchsorted(features, vectors), len(features) - 1)
    rows, columns = np.nonzero(features[feature_indices] == vectors)
    has_feature = np.zeros((len(vectors), len(features)), bool)
    has_feature[rows, feature_indices[rows, columns]] = True
    return has_feature


def _pack_bits(flags: np.ndarray) -> np.ndarray:
    """Pack each row of boolean flags into a column of 64-bit words."""
    packed = np.packbits(flags, axis=1)
    return np.ascontiguousarray(
        np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64).T
    )
