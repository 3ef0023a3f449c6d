"""Find near-duplicate vectors with cross-polytope LSH (Andoni et al., NeurIPS 2015).

Each vector is rotated by three rounds of random sign flips and a fast Hadamard transform, then hashed to
the nearest axis. A table's bucket key combines several such hashes. With multi-probe LSH, a vector probes the
closest neighbouring buckets as well as its own. Candidate pairs are verified by exact cosine similarity.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm import tiles
from touchline.llm.arrays import mix64
from touchline.llm.bloom import bloom_inner_join
from touchline.llm.components import connected_components, label_components
from touchline.llm.corpus import deduplicate_by_id, settle
from touchline.llm.salting import join_salted
from touchline.llm.shared_keys import Occurrences, shared_keys

COSINE_THRESHOLD = 0.93
_MIN_PADDED_DIM = 64
_VALUES_PER_CHUNK = 1 << 17
_TRIAL_PAIRS = 2000
# Added to each vector's size when sizing cells; this bounds the size of a tile's cosine similarity matrix.
_VECTOR_OVERHEAD_BYTES = 2048


class LshPlan(NamedTuple):
    """LSH parameters: the number of ``tables``, ``hashes`` per bucket key, and ``probes`` per table."""

    tables: int
    hashes: int
    probes: int
    seed: int


def cluster_similar_vectors(
    vectors_df: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    scope_col: str | None = "label",
    recall: float = 0.999,
    probes: int = 4,
    seed: int = 42,
) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id in the component) and ``kept`` per vector.

    Two embeddings with the same dimension and ``scope_col`` value are linked if their double-precision cosine
    similarity is at least ``threshold``. Regardless of table size, a pair exactly at the threshold is found with
    probability ``recall`` and closer pairs with higher probability; pairs below it are never linked.

    Vectors that are null, empty or zero, or contain a null or non-finite value, are never linked, and neither
    are rows with a null id or ``scope_col``. Rows are deduplicated by id, keeping the greatest vector.
    Other columns are ignored.
    """
    vector = F.col("embedding").cast("array<double>")
    scope = F.col(scope_col).cast("string") if scope_col else F.lit("")
    deduped_df = deduplicate_by_id(
        vectors_df.select(
            F.col("vec_id").cast("long"), vector.alias("vector"), scope.alias("scope")
        ),
        "vec_id",
        "vector",
    )
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.col("scope").isNotNull()
        & F.forall("vector", lambda value: F.abs(value) < math.inf)
        & F.exists("vector", lambda value: value != 0)
    )
    deduped_df = deduped_df.withColumn(
        "digest",
        F.when(is_valid, F.unhex(F.sha2(F.to_json(F.struct("scope", "vector")), 256))),
    )
    digests_df = settle(deduped_df.select("vec_id", "digest"))
    valid_df = digests_df.filter(F.col("digest").isNotNull())
    groups_df = settle(
        valid_df.groupBy("digest").agg(
            F.min("vec_id").alias("id"), F.count("*").alias("copies")
        )
    )
    space = F.concat_ws(":", F.size("vector"), "scope")
    scoped_df = deduped_df.select(
        F.col("vec_id").alias("id"), "vector", space.alias("space")
    )
    edges_df = _find_similar_pairs(
        scoped_df, groups_df.select("id", "copies"), threshold, recall, probes, seed
    )

    link_counts_df = edges_df.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    groups_df = settle(
        groups_df.join(link_counts_df, "id", "left").join(
            connected_components(edges_df), "id", "left"
        )
    )
    component = F.coalesce("component", "id", "vec_id")
    return join_salted(
        digests_df, groups_df, "digest", size="copies", spread_by=["vec_id"], how="left"
    ).select(
        "vec_id",
        (F.zeroifnull(F.col("copies") - 1) + F.zeroifnull("n_links")).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def plan_lsh(
    n_vectors: int, length: int, threshold: float, recall: float, probes: int, seed: int
) -> LshPlan:
    """Choose enough hashes that unrelated vectors rarely collide, and enough tables to reach ``recall``.

    The per-table collision probability depends only on a pair's angle, so it is estimated from random pairs.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "The threshold must be above 0 and at most 1, and the recall between 0 and 1."
        )
    padded_dim = _padded_dim(length)
    plan = LshPlan(
        1,
        max(2, math.ceil(math.log(256 * max(n_vectors, 1), 2 * padded_dim))),
        probes,
        seed,
    )
    left, orthogonal = np.random.default_rng(seed).standard_normal(
        (2, _TRIAL_PAIRS, padded_dim)
    )
    left = _l2_normalize(left)
    orthogonal = _l2_normalize(
        orthogonal - left * (orthogonal * left).sum(axis=1, keepdims=True)
    )
    right = threshold * left + math.sqrt(1 - threshold**2) * orthogonal
    left_buckets = _multiprobe_buckets(left, plan, 0)
    right_buckets = _multiprobe_buckets(right, plan, 0)
    collisions = (
        (left_buckets == right_buckets[:, :1]) | (right_buckets == left_buckets[:, :1])
    ).any(axis=1)
    collision_prob = (collisions.sum() + 1) / (_TRIAL_PAIRS + 2)
    return plan._replace(
        tables=math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )


def _find_similar_pairs(
    vectors_df: DataFrame,
    distinct_df: DataFrame,
    threshold: float,
    recall: float,
    probes: int,
    seed: int,
) -> DataFrame:
    most_common_dim = (
        vectors_df.agg(F.mode(F.size("vector"), deterministic=True)).first()[0] or 0
    )
    plan = plan_lsh(
        distinct_df.count(), most_common_dim, threshold, recall, probes, seed
    )
    n_keys = distinct_df.count() * plan.tables * plan.probes
    collisions_df = shared_keys(
        vectors_df.join(distinct_df, "id", "left_semi"),
        partial(_bucket_keys, plan=plan),
        n_keys,
    )
    postings_df = settle(collisions_df.withColumn("visiting", F.col("payload") > 0))
    members_df = bloom_inner_join(
        vectors_df,
        settle(tiles.assign_home_groups(postings_df).join(distinct_df, "id")),
        "id",
    )
    size_bytes = 8 * F.size("vector") + _VECTOR_OVERHEAD_BYTES
    members_df = settle(
        members_df.withColumns({"bytes": size_bytes, "component": F.col("id")})
    )
    contents_df = members_df.select("id", "copies", "space", "vector")
    return tiles.compare_in_tiles(
        members_df, postings_df, contents_df, partial(_verify_tile, threshold=threshold)
    )


def _padded_dim(length: int) -> int:
    return max(_MIN_PADDED_DIM, 1 << (length - 1).bit_length())


def _rescale(vectors: np.ndarray) -> np.ndarray:
    """Scale each vector by a power of two to avoid overflow and underflow when its values are squared."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _to_matrix(vectors: pa.Array, indices: np.ndarray) -> np.ndarray:
    return _rescale(
        vectors.take(indices).flatten().to_numpy().reshape(len(indices), -1)
    )


def hadamard_transform(matrix: np.ndarray) -> None:
    """Apply the unnormalised Walsh-Hadamard transform to every column, in place."""
    stride = len(matrix)
    while stride := stride // 2:
        pairs = matrix.reshape(-1, 2, stride * matrix.shape[1])
        upper, lower = pairs[:, 0], pairs[:, 1]
        upper[:], lower[:] = upper + lower, upper - lower


def _multiprobe_buckets(
    vectors: np.ndarray, plan: LshPlan, table_index: int
) -> np.ndarray:
    """Return the buckets of one table most likely to hold each vector's neighbours, its own bucket first."""
    n_vectors = len(vectors)
    padded_dim = _padded_dim(vectors.shape[1])
    rng = np.random.default_rng([plan.seed, table_index])
    buckets = mix64(np.full((n_vectors, 1), table_index + 1, np.uint64))
    costs = np.zeros((n_vectors, 1), np.float32)
    for _ in range(plan.hashes):
        rotated = np.zeros((padded_dim, n_vectors), np.float32)
        rotated[: vectors.shape[1]] = vectors.T
        for signs in rng.choice(np.float32([-1, 1]), (3, padded_dim, 1)):
            rotated *= signs
            hadamard_transform(rotated)
        rotated = np.ascontiguousarray(rotated.T)
        axes = np.argsort(-np.abs(rotated), axis=1)[:, : plan.probes]
        coords = np.take_along_axis(rotated, axes, axis=1)
        vertices = (2 * axes + (coords < 0)).astype(np.uint64)
        gaps = np.abs(coords[:, :1]) - np.abs(coords)
        buckets = (buckets[:, :, None] + vertices[:, None, :]).reshape(n_vectors, -1)
        costs = (costs[:, :, None] + gaps[:, None, :] ** 2).reshape(n_vectors, -1)
        top_probes = np.argsort(costs, axis=1, kind="stable")[:, : plan.probes]
        buckets = mix64(np.take_along_axis(buckets, top_probes, 1))
        costs = np.take_along_axis(costs, top_probes, 1)
    return buckets


def _bucket_keys(batch: pa.RecordBatch, plan: LshPlan) -> Iterator[Occurrences]:
    ids = batch["id"].to_numpy()
    lengths = batch["vector"].value_lengths().to_numpy()
    space_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, batch["space"].cast(pa.binary()).to_pylist()),
        np.uint64,
    )
    for length in np.unique(lengths).tolist():
        indices = np.flatnonzero(lengths == length)
        chunk_size = max(1, _VALUES_PER_CHUNK // _padded_dim(length))
        for chunk in np.split(indices, range(chunk_size, len(indices), chunk_size)):
            vectors = _to_matrix(batch["vector"], chunk)
            buckets = np.hstack(
                [
                    _multiprobe_buckets(vectors, plan, table_index)
                    for table_index in range(plan.tables)
                ]
            )
            keys = mix64(buckets ^ space_hashes[chunk, None]).ravel()
            yield Occurrences(
                keys,
                np.repeat(ids[chunk], buckets.shape[1]),
                np.arange(len(keys)) % plan.probes,
            )


def _verify_tile(tile: pa.RecordBatch, n_first: int, threshold: float):
    space_ids = tile["space"].dictionary_encode().indices.to_numpy()
    copies = tile["copies"].to_numpy()
    src_chunks, dst_chunks = [], []
    for space_id in range(space_ids.max() + 1):
        indices = np.flatnonzero(space_ids == space_id)
        vectors = _to_matrix(tile["vector"], indices)
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        is_src = indices < n_first
        is_dst = is_src if n_first == len(space_ids) else ~is_src
        src, dst = np.nonzero(
            vectors[is_src] @ vectors[is_dst].T / np.outer(norms[is_src], norms[is_dst])
            >= threshold
        )
        src = indices[is_src][src]
        dst = indices[is_dst][dst]
        src_chunks.append(src[src < dst])
        dst_chunks.append(dst[src < dst])
    src = np.concatenate(src_chunks)
    dst = np.concatenate(dst_chunks)
    n_links = np.zeros(len(space_ids), np.int64)
    np.add.at(n_links, src, copies[dst])
    np.add.at(n_links, dst, copies[src])
    nodes, labels = label_components(src, dst)
    return nodes, labels, n_links[nodes]
