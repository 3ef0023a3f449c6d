"""Compute connected components from edges between documents or vectors."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.corpus import settle
from touchline.llm.salting import join_salted
from touchline.operators.skew import group_limit


def label_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the smallest node in its component."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([left, right]), return_inverse=True
    )
    left, right = np.split(endpoint_indices, 2)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return nodes, nodes[parents]


def connected_components(edges_df: DataFrame, depth: int = 0) -> DataFrame:
    """Label each node of the (``id``, ``other``) edges with ``component``, the smallest id reachable from it.

    Self-loops are ignored. The graph is contracted with joins until the remaining edges fit in one task. Each pass
    merges every node into its minimum-hash neighbour, so even a chain needs only logarithmically many passes.
    """
    endpoints = [
        F.least("id", "other").alias("id"),
        F.greatest("id", "other").alias("other"),
    ]
    edges_df = settle(
        edges_df.filter(F.col("id") != F.col("other")).select(*endpoints).distinct()
    )
    if edges_df.count() <= group_limit(edges_df.sparkSession):
        return settle(
            edges_df.coalesce(1).mapInArrow(_label_partition, "id long, component long")
        )

    hashed_nodes = [
        F.struct(F.xxhash64(name, F.lit(depth)).alias("lot"), F.col(name).alias("node"))
        for name in edges_df.columns
    ]
    min_neighbours_df = settle(
        edges_df.select(
            F.least(*hashed_nodes).alias("drawn"),
            F.explode(F.array("id", "other")).alias("id"),
        )
        .groupBy("id")
        .agg(F.min("drawn")["node"].alias("node"), F.count("*").alias("degree"))
    )
    groups_df = settle(
        min_neighbours_df.groupBy("node").agg(
            F.min("id").alias("leader"), F.count("*").alias("n_merged")
        )
    )
    leaders_df = settle(
        join_salted(
            min_neighbours_df, groups_df, "node", size="n_merged", spread_by=["id"]
        ).drop("node", "n_merged")
    )
    components_df = connected_components(
        _relabel_endpoint(_relabel_endpoint(edges_df, leaders_df), leaders_df),
        depth + 1,
    )
    labels_df = settle(
        groups_df.join(components_df.toDF("leader", "component"), "leader", "left")
    )
    labelled_df = join_salted(
        leaders_df, labels_df, "leader", size="n_merged", spread_by=["id"]
    )
    return settle(
        labelled_df.select("id", F.coalesce("component", "leader").alias("component"))
    )


def _relabel_endpoint(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each ``id`` with its leader and reverse the edge, so that a second call relabels the other endpoint."""
    joined_df = join_salted(
        edges_df, leaders_df, "id", size="degree", spread_by=["other"]
    )
    return joined_df.select("other", "leader").toDF("id", "other").distinct()


def _label_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        labels = label_components(edges["id"].to_numpy(), edges["other"].to_numpy())
        yield pa.record_batch(list(labels), names=["id", "component"])
