"""Bloom filters, probed with SQL functions, that let most wide rows skip the shuffle in a join or aggregation.

A key table grows with the corpus and cannot be broadcast, but its filter can: it has a bounded number of
64-bit words, and each key sets a few bits in one of them. Exceeding the filter's capacity raises the
false positive rate but does not change any result.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import run_starts
from touchline.llm.batches import coalesce_batches
from touchline.llm.corpus import settle

MAX_FILTER_KEYS = 1 << 24
WORDS_PER_SHARD = 1 << 20
_BITMAP_BYTES = 16 << 20
# These values give a false positive rate of about 1 in 130.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 3


class BloomFilter(NamedTuple):
    """A Bloom filter of ``n_words`` 64-bit words over the column ``key``. ``words`` holds only the nonzero ones."""

    key: str
    n_words: int
    words: DataFrame

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key might be in the filter and those whose key definitely is not."""
        hashed_df = rows.select(
            F.struct("*").alias("row"),
            _word_index(self.key, self.n_words),
            _bit_mask(self.key).alias("mask"),
        )
        probed_df = hashed_df.join(F.broadcast(self.words), "word", "left")
        might_contain = (
            F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
        )
        return probed_df.filter(might_contain).select("row.*"), probed_df.filter(
            ~might_contain
        ).select("row.*")


def build_key_filter(materialized_df: DataFrame, key: str) -> BloomFilter:
    """Build a Bloom filter containing every ``key`` of a materialized table."""
    n_words = _filter_word_count(materialized_df)
    return BloomFilter(
        key,
        n_words,
        materialized_df.groupBy(_word_index(key, n_words)).agg(
            F.bit_or(_bit_mask(key)).alias("bits")
        ),
    )


def build_duplicate_key_filter(
    materialized_df: DataFrame, key: str, words_per_shard: int = WORDS_PER_SHARD
) -> BloomFilter:
    """Build a Bloom filter of every duplicate ``key`` in a materialized table, from the bits set by multiple rows.

    Each task tracks which bits were set at least once and which more than once. These bitmaps grow with the
    table, so they are merged by shard in a single job. The duplicate bitmap is sparse, so it can be folded
    (OR-ed modulo the filter size) until it is small enough to broadcast.
    """
    n_words = _filter_word_count(materialized_df)
    n_unfolded_words = n_words * (materialized_df.count() // MAX_FILTER_KEYS + 1)
    shard_size = min(
        words_per_shard,
        n_unfolded_words // materialized_df.sparkSession.sparkContext.defaultParallelism
        + 1,
    )

    def merge_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield _merge_bitmaps(batches, shard_size)

    duplicate_bits_df = (
        materialized_df.select(
            _word_index(key, n_unfolded_words), _bit_mask(key).alias("mask")
        )
        .mapInArrow(
            partial(_build_partial_bitmaps, shard_size=shard_size),
            "shard long, bitmaps binary",
        )
        .groupBy("shard")
        .applyInArrow(merge_shard, "word long, bits long")
    )
    folded_df = duplicate_bits_df.groupBy((F.col("word") % n_words).alias("word")).agg(
        F.bit_or("bits").alias("bits")
    )
    return BloomFilter(key, n_words, settle(folded_df))


def bloom_inner_join(rows: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join ``rows`` with the materialized ``lookup_df``, using a shuffle hash join to avoid sorting ``rows``."""
    return (
        build_key_filter(lookup_df, key)
        .split(rows)[0]
        .join(lookup_df.hint("shuffle_hash"), key)
    )


def bloom_left_join(
    rows: DataFrame, notes: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Left join ``rows`` with ``notes`` on ``key``. Columns from ``notes`` replace those of the same name."""
    candidates_df, unmatched_df = build_key_filter(notes, key).split(
        rows.drop(*(name for name in notes.columns if name != key))
    )
    return candidates_df.join(notes.hint("shuffle_hash"), key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def bloom_anti_join(
    rows: DataFrame, excluded_df: DataFrame, key: str = "doc_id"
) -> DataFrame:
    """Return the rows whose ``key`` is not in the materialized ``excluded_df``."""
    candidates_df, unmatched_df = build_key_filter(excluded_df, key).split(rows)
    return unmatched_df.unionByName(
        candidates_df.join(excluded_df.hint("shuffle_hash"), key, "left_anti")
    )


def _build_partial_bitmaps(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> Iterator[pa.RecordBatch]:
    """Yield the nonzero words of each shard as their offsets, seen bits and duplicate bits."""
    for batch in coalesce_batches(batches, _BITMAP_BYTES):
        word_indices, seen_bits = (
            column.to_numpy().copy() for column in batch.sort_by("word").columns
        )
        duplicate_bits = np.zeros_like(seen_bits)
        stride = 1
        # Segmented prefix scan: doubling the stride accumulates each word's bits in its last row.
        while len(
            source_rows := np.flatnonzero(
                word_indices[stride:] == word_indices[:-stride]
            )
        ):
            duplicate_bits[source_rows + stride] |= (
                duplicate_bits[source_rows]
                | seen_bits[source_rows] & seen_bits[source_rows + stride]
            )
            seen_bits[source_rows + stride] |= seen_bits[source_rows]
            stride *= 2
        last_rows = np.append(run_starts(word_indices)[1:], len(word_indices)) - 1
        shards, offsets = np.divmod(word_indices[last_rows], shard_size)
        bitmaps = np.split(
            np.stack([offsets, seen_bits[last_rows], duplicate_bits[last_rows]]),
            run_starts(shards)[1:],
            axis=1,
        )
        yield pa.record_batch(
            {
                "shard": shards[run_starts(shards)],
                "bitmaps": [bitmap.tobytes() for bitmap in bitmaps],
            }
        )


def _merge_bitmaps(
    batches: Iterator[pa.RecordBatch], shard_size: int
) -> pa.RecordBatch:
    seen_bits, duplicate_bits = np.zeros((2, shard_size), np.int64)
    for batch in batches:
        shard_start = batch["shard"][0].as_py() * shard_size
        for bitmaps in batch["bitmaps"]:
            offsets, partial_seen, partial_duplicates = np.frombuffer(
                bitmaps.as_py(), np.int64
            ).reshape(3, -1)
            duplicate_bits[offsets] |= (
                partial_duplicates | seen_bits[offsets] & partial_seen
            )
            seen_bits[offsets] |= partial_seen
    return pa.record_batch(
        {
            "word": shard_start + np.flatnonzero(duplicate_bits),
            "bits": duplicate_bits[duplicate_bits != 0],
        }
    )


def _filter_word_count(materialized_df: DataFrame) -> int:
    return min(materialized_df.count(), MAX_FILTER_KEYS) // _KEYS_PER_WORD + 1


def _hash(key: str, seed: int) -> Column:
    # Cast to string so that equal numbers hash the same regardless of their type.
    return F.xxhash64(F.col(key).cast("string"), F.lit(seed))


def _word_index(key: str, n_words: int) -> Column:
    return F.pmod(_hash(key, 0), F.lit(n_words)).alias("word")


def _key_bits(key: str) -> list[Column]:
    bit_positions = (
        F.shiftright(_hash(key, 1), 6 * i).bitwiseAND(63).cast("int")
        for i in range(_BITS_PER_KEY)
    )
    return [
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    ]


def _bit_mask(key: str) -> Column:
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), _key_bits(key))
