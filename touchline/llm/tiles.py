"""Co-locate rows that share a key for comparison, without materializing candidate pairs.

Rows that are likely to be similar are assigned to one group, and groups are split into cells of bounded
size. A tile is either a single cell, or a cell plus a bounded batch (``party``) of replicated rows: rows of
smaller groups that share a key with it, and rows of earlier cells in its own group. Two rows are thus compared
in at most one tile however many keys they share, and a hot key is split into many bounded tasks.

``postings`` are rows of ``shared_keys`` with a ``visiting`` flag that marks them as probe-only: two probe-only
rows of a key need not be compared. ``members`` have an ``id``, a ``group``, their size in ``bytes`` and the
connected ``component`` they are already known to belong to. Their ``contents``, the columns that the comparison
reads, are joined by id only after the tiles are assigned.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.llm.arrays import run_starts
from touchline.llm.batches import align_batches_to_groups
from touchline.llm.bloom import bloom_inner_join
from touchline.llm.corpus import settle
from touchline.llm.salting import join_salted

CELL_BYTES_SETTING = "spark.touchline.llm.cellBytes"
DEFAULT_CELL_BYTES = 1 << 20
_CELL_KEY = ["group", "lot"]

# A comparison function takes a tile's rows and the number of them that belong to the cell itself. It returns
# the indices of the linked rows and, for each, the index of a row it is connected to and its number of links.
CompareFn = Callable[[pa.RecordBatch, int], tuple[np.ndarray, np.ndarray, np.ndarray]]


def get_cell_bytes(spark: SparkSession) -> int:
    """Return the mean cell size in bytes above which a group is split into more cells."""
    return int(spark.conf.get(CELL_BYTES_SETTING, str(DEFAULT_CELL_BYTES)))


def assign_home_groups(postings: DataFrame) -> DataFrame:
    """Assign each ``id`` a ``group``: the first owner of its most frequent key, so that few groups share a key."""
    key_frequency = F.col("holders") + F.pmod("key", F.lit(1 << 16)) / (1 << 16)
    return postings.groupBy(F.col("owner").alias("id")).agg(
        F.max_by("first_owner", key_frequency).alias("group")
    )


def compare_in_tiles(
    members: DataFrame, postings: DataFrame, contents: DataFrame, compare: CompareFn
) -> DataFrame:
    """Compare all members that share a key, unless they are already known to be connected.

    Returns edges (``id``, ``other``, ``n_links``) with the same connected components as the full set of links found.
    """
    cell_index = F.pmod(F.xxhash64("id"), F.col("n_cells")).alias("lot")
    assignments = settle(
        _join_group_summary(
            members.select("id", "group", "bytes"), settle(_summarize_groups(members))
        ).select("*", cell_index)
    )
    replicas = settle(_replicate_to_foreign_cells(assignments, postings))
    batch_counts = replicas.groupBy(*_CELL_KEY).agg(
        F.ceil(F.sum("bytes") / get_cell_bytes(members.sparkSession)).alias("n_parties")
    )
    cells = assignments.groupBy(*_CELL_KEY, "connected").agg(F.min("id").alias("cell"))
    cells = settle(cells.join(batch_counts, _CELL_KEY, "left"))

    # Batch 0 has no replicas and is reserved for comparing a cell's own rows.
    batch_id = F.pmod(F.xxhash64("id", "cell"), F.col("n_parties")) + 1
    replica_rows = settle(
        replicas.join(cells, _CELL_KEY).select(
            "id", *_CELL_KEY, "cell", batch_id.alias("party")
        )
    )
    self_tiles = cells.filter(~F.col("connected")).select(*_CELL_KEY, "cell", F.lit(0))
    local_rows = assignments.select("id", *_CELL_KEY).join(
        replica_rows.drop("id").distinct().union(self_tiles), _CELL_KEY
    )
    tile_rows = local_rows.withColumn("side", F.lit(0)).unionByName(
        replica_rows.withColumn("side", F.lit(1))
    )
    return _compare(
        tile_rows.join(members.select("id", "component"), "id"), contents, compare
    )


def compare_within_large_groups(
    members: DataFrame, contents: DataFrame, compare: CompareFn
) -> DataFrame | None:
    """Hash-partition each multi-cell group in two independent rounds, and compare only within each cell.

    The cost is linear in group size, and a group of similar rows ends up connected. Returns None if no group is large.
    """
    large_groups = settle(_summarize_groups(members).filter(F.col("n_cells") > 1))
    if large_groups.isEmpty():
        return None
    replicated = _join_group_summary(members, large_groups).withColumn(
        "deal", F.explode(F.lit([1, 2]))
    )
    cell = F.xxhash64(
        "group", "deal", F.pmod(F.xxhash64("id", "deal"), F.col("n_cells"))
    )
    return _compare(
        replicated.withColumns({"cell": cell, "party": F.lit(0), "side": F.lit(0)}),
        contents,
        compare,
    )


def _summarize_groups(members: DataFrame) -> DataFrame:
    """Compute per-group statistics. A group whose members are all ``apart`` also counts as ``connected``."""
    all_apart = F.bool_and("apart") if "apart" in members.columns else F.lit(False)
    return members.groupBy("group").agg(
        F.count("*").alias("group_size"),
        F.ceil(F.sum("bytes") / get_cell_bytes(members.sparkSession)).alias("n_cells"),
        ((F.min("component") == F.max("component")) | all_apart).alias("connected"),
    )


def _join_group_summary(members: DataFrame, groups: DataFrame) -> DataFrame:
    return join_salted(members, groups, "group", size="group_size", spread_by=["id"])


def _replicate_to_foreign_cells(
    assignments: DataFrame, postings: DataFrame
) -> DataFrame:
    """Return each member's ``id`` and ``bytes`` once for every other cell it must be compared with."""
    group_rank = F.struct("group_size", "group").alias("standing")
    cell_postings = postings.join(assignments.withColumnRenamed("id", "owner"), "owner")
    cell_postings = settle(
        cell_postings.select(
            "key", "visiting", F.col("owner").alias("id"), "bytes", group_rank, "lot"
        )
    )
    key_flags = cell_postings.groupBy("key").agg(
        (F.min("standing.group") != F.max("standing.group")).alias("crosses")
    )
    cell_postings = settle(
        bloom_inner_join(
            cell_postings, settle(key_flags.filter("crosses").select("key")), "key"
        )
    )
    unconnected = assignments.filter(
        ~F.col("connected") & (F.col("lot") + 1 < F.col("n_cells"))
    )
    later_cells = F.explode(F.sequence(F.col("lot") + 1, F.col("n_cells") - 1))
    return _find_foreign_cells(cell_postings).union(
        unconnected.select("id", "bytes", "group", later_cells)
    )


def _find_foreign_cells(cell_postings: DataFrame) -> DataFrame:
    """Return the distinct cells of larger groups with which each member shares at least one key.

    A key's cells are stored as a bitmap of 64-bit words. Keys with the same cells, such as those of one passage,
    share a ``route``. Each member is joined once per route, and its bitmaps are ORed before being exploded into cells.
    """
    cell_bit = F.expr("shiftleft(1L, int(lot % 64))")
    by_word = cell_postings.groupBy(
        "key", F.col("standing").alias("host"), F.shiftright("lot", 6).alias("word")
    )
    bitmaps = by_word.agg(
        F.bit_or(cell_bit).alias("lots"),
        F.bit_or(F.when(~F.col("visiting"), cell_bit)).alias("at_home"),
    )
    route = F.bit_xor(F.xxhash64("host", "word", "lots", "at_home")).over(
        Window.partitionBy("key")
    )
    bitmaps = settle(bitmaps.withColumn("route", route))
    member_routes = (
        cell_postings.join(settle(bitmaps.select("key", "route").distinct()), "key")
        .drop("key", "lot")
        .distinct()
    )
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(63)), lambda pos: F.bit_get("lots", pos) == 1
    )
    return (
        member_routes.join(bitmaps.drop("key").distinct(), "route")
        .filter(F.col("standing") < F.col("host"))
        .groupBy("id", "bytes", "host.group", "word")
        .agg(
            F.bit_or(
                F.when(F.col("visiting"), F.col("at_home")).otherwise(F.col("lots"))
            ).alias("lots")
        )
        .select(
            "id",
            "bytes",
            "group",
            F.explode(F.transform(set_bits, lambda pos: 64 * F.col("word") + pos)),
        )
        .toDF("id", "bytes", *_CELL_KEY)
    )


def _compare(
    tile_rows: DataFrame, contents: DataFrame, compare: CompareFn
) -> DataFrame:
    keys = ["cell", "party"]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, keys):
            ids, sides, edges = batch["id"].to_numpy(), batch["side"].to_numpy(), []
            for start, stop in pairwise(
                [
                    *run_starts(*(batch[key].to_numpy() for key in keys)).tolist(),
                    len(ids),
                ]
            ):
                src, dst, counts = compare(
                    batch[start:stop], np.count_nonzero(sides[start:stop] == 0)
                )
                edges.append((ids[start + src], ids[start + dst], counts))
            yield pa.record_batch(
                [np.concatenate(column) for column in zip(*edges)],
                ["id", "other", "n_links"],
            )

    joined = bloom_inner_join(
        contents, settle(tile_rows.select("id", "component", *keys, "side")), "id"
    )
    partitioned = joined.repartition(*keys).sortWithinPartitions(*keys, "side", "id")
    return settle(
        partitioned.mapInArrow(compare_tiles, "id long, other long, n_links long")
    )
