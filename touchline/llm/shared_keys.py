"""Find hash keys shared by multiple rows, where each row has hundreds of keys and most are unique to it.

Keys are shuffled in packed arrays, one per bucket of the key space, because a Spark row per key would cost
several times the key's size. Each task pre-aggregates, sending a key to its bucket only once with a count. Other
occurrences are partitioned by owner and get their totals through a join, which Spark splits for hot keys.

When there are more buckets than a task can fill arrays for, keys are shuffled in multiple hops, as in a radix sort.
Each hop merges the partial counts so that a hot key never skews its bucket.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from touchline.llm.arrays import run_starts, mix64
from touchline.llm.corpus import settle

KEYS_PER_BUCKET = 500_000
BUCKETS_PER_HOP = 16_384
_RECORD_DTYPE = np.dtype(
    [
        ("key", np.int64),
        ("owner", np.int64),
        ("payload", np.int64),
        ("holders", np.int64),
    ]
)
_PACKED_SCHEMA = "bucket int, records binary"


class Occurrences(NamedTuple):
    """Parallel arrays of uniformly distributed unsigned hash ``keys``, their owning row ids and integer payloads."""

    keys: np.ndarray
    owners: np.ndarray
    payloads: np.ndarray


def shared_keys(
    df: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], Iterable[Occurrences]],
    expected_keys: int,
) -> DataFrame:
    """Return every occurrence (``key``, ``owner``, ``payload``) of the keys that appear in two or more rows.

    Each occurrence includes the key's distinct owner count (``holders``) and the ``first_owner`` and
    ``first_payload`` of its first occurrence. ``df`` must have a unique ``id`` column. ``extract_keys`` must
    return keys in row order and must not split a row across chunks.
    """
    n_buckets = max(
        expected_keys // KEYS_PER_BUCKET,
        df.sparkSession.sparkContext.defaultParallelism,
    )
    strides = [1]
    while strides[0] * BUCKETS_PER_HOP < n_buckets:
        strides.insert(0, strides[0] * BUCKETS_PER_HOP)

    def extract_and_pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for occurrences in chain.from_iterable(map(extract_keys, batches)):
            if len(occurrences.keys):
                yield _pack_records(_build_records(occurrences), n_buckets, strides[0])

    def make_combiner(stride: int) -> Callable[[pa.Table], pa.Table]:
        return lambda bucket: pa.Table.from_batches(
            [_pack_records(_merge_counts(bucket), n_buckets, stride)]
        )

    # Sort the input so that a retried task routes every occurrence to the same bucket as before.
    packed_df = df.sortWithinPartitions("id").mapInArrow(
        extract_and_pack, _PACKED_SCHEMA
    )
    for stride in strides[1:]:
        packed_df = _group_by_bucket(packed_df).applyInArrow(
            make_combiner(stride), _PACKED_SCHEMA
        )
    counts_df = settle(
        _group_by_bucket(packed_df).applyInArrow(
            _count_key_owners,
            "key long, owner long, payload long, holders long, first_owner long, first_payload long",
        )
    )
    resolved_df = counts_df.filter(F.col("holders") > 0)
    totals_df = resolved_df.filter(F.col("owner") == F.col("first_owner")).drop(
        "owner", "payload"
    )
    unresolved_df = counts_df.filter(F.col("holders") == 0).select(
        "key", "owner", "payload"
    )
    return resolved_df.unionByName(unresolved_df.join(totals_df, "key"))


def _group_by_bucket(packed_df: DataFrame) -> GroupedData:
    """Group by bucket. Buckets are equal in size, so round-robin assignment balances tasks better than hashing."""
    n_partitions = int(packed_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return packed_df.repartitionById(n_partitions, "bucket").groupBy("bucket")


def _build_records(occurrences: Occurrences) -> np.ndarray:
    """Build records with ``holders`` set to the chunk's owner count on a key's first occurrence and 0 elsewhere."""
    records = np.zeros(len(occurrences.keys), _RECORD_DTYPE)
    records["key"], records["owner"], records["payload"] = occurrences
    order = np.argsort(occurrences.keys, kind="stable")
    sorted_keys = occurrences.keys[order]
    key_owner_starts = run_starts(sorted_keys, occurrences.owners[order])
    key_starts = run_starts(sorted_keys[key_owner_starts])
    records["holders"][order[key_owner_starts[key_starts]]] = np.diff(
        key_starts, append=len(key_owner_starts)
    )
    return records


def _pack_records(records: np.ndarray, n_buckets: int, stride: int) -> pa.RecordBatch:
    """Pack records into one row per range of ``stride`` buckets, routed to a pseudorandom bucket in that range.

    Records are byte-transposed (all first bytes, then all second bytes, and so on) to improve compression.
    """
    keys = records["key"].view(np.uint64)
    owner_hashes = mix64(records["owner"].view(np.uint64))
    final_bucket = np.where(records["holders"] > 0, keys, owner_hashes) % n_buckets
    bucket = final_bucket // stride * stride + (keys + owner_hashes).sum() % stride
    order = np.argsort(
        bucket.astype(np.min_scalar_type(n_buckets + stride)), kind="stable"
    )
    starts = run_starts(bucket[order])
    record_bytes = records.view(np.uint8).reshape(len(records), -1).take(order, axis=0)
    packed = [chunk.T.tobytes() for chunk in np.split(record_bytes, starts[1:])]
    return pa.record_batch(
        {"bucket": bucket[order[starts]].astype(np.int32), "records": packed}
    )


def _unpack_records(bucket: pa.Table) -> np.ndarray:
    rows = [
        np.frombuffer(row.as_buffer(), np.uint8).reshape(_RECORD_DTYPE.itemsize, -1).T
        for row in bucket["records"]
    ]
    records = np.empty(sum(map(len, rows)), _RECORD_DTYPE)
    np.concatenate(rows, out=records.view(np.uint8).reshape(len(records), -1))
    return records


def _sum_counts_by_key(records: np.ndarray) -> np.ndarray:
    """Replace each nonzero count with its key's total, in place.

    Returns, for each record, the index of its key's first record. Records with a zero count map to themselves.
    """
    nonzero_idx = np.flatnonzero(records["holders"])
    nonzero_idx = nonzero_idx[np.argsort(records["key"][nonzero_idx])]
    starts = run_starts(records["key"][nonzero_idx])
    owners = records["owner"][nonzero_idx]
    lengths = np.diff(starts, append=len(nonzero_idx))
    first_idx = np.arange(len(records))
    records["holders"][nonzero_idx] = np.repeat(
        np.add.reduceat(records["holders"][nonzero_idx], starts), lengths
    )
    first_idx[nonzero_idx] = np.repeat(
        nonzero_idx[owners == np.repeat(np.minimum.reduceat(owners, starts), lengths)],
        lengths,
    )
    return first_idx


def _merge_counts(bucket: pa.Table) -> np.ndarray:
    records = _unpack_records(bucket)
    records["holders"][_sum_counts_by_key(records) != np.arange(len(records))] = 0
    return records


def _count_key_owners(bucket: pa.Table) -> pa.Table:
    records = _unpack_records(bucket)
    first_idx = _sum_counts_by_key(records)
    shared_idx = np.flatnonzero(records["holders"] != 1)
    columns = {name: records[name][shared_idx] for name in _RECORD_DTYPE.names}
    return pa.table(
        columns
        | {
            f"first_{name}": records[name][first_idx[shared_idx]]
            for name in ("owner", "payload")
        }
    )
