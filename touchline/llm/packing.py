"""Pack documents into training sequences of several allowed lengths using best-fit decreasing bin packing.

Texts are tokenized once and split into pieces only if they exceed the maximum length. A single shuffle
hash-partitions the pieces, along with their tokens, into shards of bounded size.
Within a shard, pieces are placed longest first into the open sequence, of any length, with the tightest fit.
If none has room, a new sequence is opened with the lowest cost per token among the lengths that fit the piece.
Finally, each sequence is shrunk to the cheapest length that holds its contents.
"""

import bisect
import math
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from touchline.llm.batches import (
    CHUNK_BYTES,
    to_binary_array,
    flatten_bytes,
    coalesce_batches,
    chunk_slices,
    slices_by_size,
)
from touchline.llm.bloom import build_key_filter
from touchline.llm.corpus import settle, get_shuffle_partitions, sanitized_text
from touchline.llm.tokens import DocumentEncoder

# Training cost per sequence length, in tokens: fixed overhead + linear token cost + quadratic attention cost.
SEQUENCE_COSTS = {
    length: 64 + length + length**2 / 65536 for length in (512, 1024, 2048, 4096, 8192)
}
DOCUMENTS_PER_SHARD = 8192
_TEXT_BYTES_PER_SHARD = 8 << 20
_SHARDS_PER_TASK = 4
_TOKENS_PER_BATCH = 1 << 19
_COPIES_PER_ROW = 1024
_PIECE_COLUMNS = ["doc_id", "text_hash", "copy", "token_start", "n_tokens"]
_CHUNK_SCHEMA = "doc_id long, text_hash long, first_copy long, n_copies long, token_start long, n_tokens long, tokens binary"
_PLACED_PIECE_SCHEMA = ", ".join(f"{name} long" for name in [*_PIECE_COLUMNS, "offset"])
_SEQUENCE_SCHEMA = f"sequence_id long, capacity long, n_tokens long, token_ids array<int>, pieces array<struct<{_PLACED_PIECE_SCHEMA}>>"


def pack_best_fit(
    sizes: Sequence[int], costs: Mapping[int, float]
) -> tuple[list[int], list[int], list[int]]:
    """Pack ``sizes`` into bins in the given order. Return each item's bin and offset, and each bin's capacity."""
    bin_ids, offsets, bin_loads = [], [], []
    open_bins: list[tuple[int, int]] = []
    lengths_by_unit_cost = sorted(
        costs, key=lambda length: (costs[length] / length, -length)
    )
    for size in sizes:
        best_fit_idx = bisect.bisect_left(open_bins, (size, 0))
        if best_fit_idx < len(open_bins):
            free_space, bin_id = open_bins.pop(best_fit_idx)
        else:
            free_space = next(
                length for length in lengths_by_unit_cost if length >= size
            )
            bin_id = len(bin_loads)
            bin_loads.append(0)
        bin_ids.append(bin_id)
        offsets.append(bin_loads[bin_id])
        bin_loads[bin_id] += size
        if free_space > size:
            bisect.insort(open_bins, (free_space - size, bin_id))
    lengths_by_cost = sorted(costs, key=lambda length: (costs[length], length))
    return (
        bin_ids,
        offsets,
        [
            next(length for length in lengths_by_cost if length >= load)
            for load in bin_loads
        ],
    )


def pack_sequences(
    docs: DataFrame,
    vocabulary: Broadcast,
    costs: Mapping[int, float] = SEQUENCE_COSTS,
    documents_per_shard: int = DOCUMENTS_PER_SHARD,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``capacity``, ``n_tokens``, unpadded ``token_ids`` and ``pieces``.

    The keys of ``costs`` are the allowed capacities. A piece is a span of ``n_tokens`` tokens that starts at
    ``token_start`` in document ``doc_id`` and at ``offset`` in the sequence; ``doc_ids`` lists each piece's document.
    Every token belongs to exactly one piece, and splitting a long text does not change its tokenization. Every
    document ends with an end token, so null or empty text produces only that token.

    Rows are not deduplicated, because a mix repeats documents intentionally. Rows with a duplicate or null
    ``doc_id`` are distinguished by the piece's ``text_hash`` and zero-based ``copy``. Ties between pieces of equal
    size are broken by those three fields and ``token_start``, so results are deterministic. Other columns are ignored.
    """
    if not costs or min(costs) < 1:
        raise ValueError(
            "Packing needs at least one sequence length, and all must be positive."
        )
    doc_key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
    texts = docs.select(doc_key.alias("document"), sanitized_text())
    aggregations = [
        F.count("*").alias("rows"),
        F.sum(F.octet_length("text")).alias("size"),
    ]
    doc_stats = settle(texts.groupBy("document").agg(*aggregations))
    n_rows, n_bytes = (
        total or 1 for total in doc_stats.agg(F.sum("rows"), F.sum("size")).first()
    )
    n_shards = math.ceil(
        max(n_rows / documents_per_shard, n_bytes / _TEXT_BYTES_PER_SHARD)
    )
    n_tasks = max(
        min(n_shards, get_shuffle_partitions(docs.sparkSession)),
        n_shards // _SHARDS_PER_TASK,
    )

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _pack_shard(pa.concat_batches(list(batches)), costs)

    return (
        _with_copy_counts(texts, doc_stats.filter(F.col("rows") > 1))
        .mapInArrow(
            partial(_tokenize_and_chunk, vocabulary=vocabulary, longest=max(costs)),
            _CHUNK_SCHEMA,
        )
        .withColumn(
            "copy",
            _explode_range(
                F.col("first_copy"), F.col("first_copy") + F.col("n_copies"), 1
            ),
        )
        .select(
            *_PIECE_COLUMNS,
            "tokens",
            F.pmod(F.xxhash64(*_PIECE_COLUMNS), F.lit(n_shards))
            .cast("int")
            .alias("shard"),
        )
        .repartitionById(n_tasks, "shard")
        .groupBy("shard")
        .applyInArrow(pack, _SEQUENCE_SCHEMA)
        .withColumn("doc_ids", F.col("pieces.doc_id"))
    )


def _with_copy_counts(texts: DataFrame, duplicate_keys: DataFrame) -> DataFrame:
    """Collapse duplicates into rows that each represent ``n_copies`` copies, numbered from ``first_copy``.

    Only rows that match the Bloom filter of duplicate keys are shuffled.
    """
    candidates, unique_rows = build_key_filter(duplicate_keys, "document").split(texts)
    counts = candidates.groupBy("document", "text").count()
    counts = settle(counts).withColumn(
        "first_copy", _explode_range(F.lit(0), F.col("count"), _COPIES_PER_ROW)
    )
    is_hot_key = F.col("count") > _COPIES_PER_ROW
    if n_hot_rows := counts.filter(is_hot_key).count():
        n_tasks = min(n_hot_rows, get_shuffle_partitions(texts.sparkSession))
        counts = counts.filter(~is_hot_key).union(
            counts.filter(is_hot_key).repartition(n_tasks, "document", "first_copy")
        )
    n_copies = F.least(
        F.col("count") - F.col("first_copy"), F.lit(_COPIES_PER_ROW)
    ).alias("n_copies")
    return counts.select("document.*", "first_copy", n_copies, "text").union(
        unique_rows.select("document.*", F.lit(0), F.lit(1), "text")
    )


def _explode_range(start: Column, stop: Column, step: int) -> Column:
    return F.explode(F.sequence(start.cast("long"), stop - 1, F.lit(step).cast("long")))


def _tokenize_and_chunk(
    batches: Iterator[pa.RecordBatch], vocabulary: Broadcast, longest: int
) -> Iterator[pa.RecordBatch]:
    encoder = None
    for batch in coalesce_batches(batches):
        encoder = encoder or DocumentEncoder(vocabulary.value)
        for rows in (
            batch[chunk] for chunk in chunk_slices(batch["text"], 2 * CHUNK_BYTES)
        ):
            ids, lengths = encoder.encode(rows["text"])
            row_idx = segment_ids(-(-lengths // longest))
            starts = longest * concat_ranges(0, -(-lengths // longest))
            sizes = np.minimum(lengths[row_idx] - starts, longest)
            tokens = to_binary_array(ids, lengths_to_offsets(sizes))
            metadata = rows.drop_columns("text")
            names = [*metadata.column_names, "token_start", "n_tokens", "tokens"]
            yield pa.record_batch(
                [*metadata.take(row_idx).columns, starts, sizes, tokens], names
            )


def _pack_shard(
    shard: pa.RecordBatch, costs: Mapping[int, float]
) -> Iterator[pa.RecordBatch]:
    shard = shard.sort_by(
        [
            ("n_tokens", "descending"),
            *((name, "ascending") for name in _PIECE_COLUMNS[:-1]),
        ]
    )
    bin_ids, offsets, capacities = map(
        np.int64, pack_best_fit(shard["n_tokens"].to_pylist(), costs)
    )
    sort_order = np.lexsort((offsets, bin_ids))
    bin_starts = lengths_to_offsets(np.bincount(bin_ids))
    bin_loads = np.int64(np.bincount(bin_ids, shard["n_tokens"]))
    placed = shard.append_column("offset", pa.array(offsets))
    for bin_slice in slices_by_size(bin_loads, _TOKENS_PER_BATCH):
        bounds = bin_starts[bin_slice.start : bin_slice.stop + 1]
        pieces = placed.take(sort_order[bounds[0] : bounds[-1]])
        data, _ = flatten_bytes(pieces["tokens"])
        token_ids = data.view(f"u{len(data) // bin_loads[bin_slice].sum()}").astype(
            np.int32
        )
        sequences = {
            "sequence_id": (shard["shard"][0].as_py() << 32)
            + np.arange(bin_slice.start, bin_slice.stop),
            "capacity": capacities[bin_slice],
            "n_tokens": bin_loads[bin_slice],
            "token_ids": pa.ListArray.from_arrays(
                lengths_to_offsets(bin_loads[bin_slice]), token_ids
            ),
            "pieces": pa.ListArray.from_arrays(
                bounds - bounds[0],
                pieces.select([*_PIECE_COLUMNS, "offset"]).to_struct_array(),
            ),
        }
        yield pa.record_batch(sequences)
