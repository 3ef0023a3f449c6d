"""Exact substring deduplication across documents, using sharded suffix arrays.

A window is a substring of the minimum length, and its anchor (minimizer) is the minimum hash among its
shorter substrings. Equal windows have equal anchors, so the corpus can be sharded without missing a match:

1. Windows whose anchor occurs in no other document cannot be duplicates. The rest are extracted as fragments
   and routed by the location of their anchor's first occurrence, so that long repeats stay contiguous.
2. Each shard of distinct fragments gets a suffix array and a Burrows-Wheeler transform, on which
   interval expansion finds the equal windows and thus the first document containing each window.
3. A route too large for one shard is salted across several. A window that comes first in its own shard is
   then still undecided. These few windows go through the same steps again, with the whole window as the anchor.
4. Windows that already occur in an earlier document are merged into spans and removed.
"""

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    hash_sequences,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    mix64,
)
from touchline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    slices_by_size,
    align_batches_to_groups,
)
from touchline.llm.bloom import bloom_left_join, bloom_inner_join
from touchline.llm.bwt import min_over_equal_substrings
from touchline.llm.corpus import deduplicate_by_id, settle
from touchline.llm.salting import join_salted, get_min_salt_rows
from touchline.llm.shared_keys import Occurrences, shared_keys
from touchline.operators.skew import salted_join

MIN_LENGTH = 50
SHARD_BYTES = 1 << 18
_HASH_CHUNK_SIZE = 1 << 15
_ANCHORS_PER_PORTION = 400_000
_MAX_RUN_LENGTH = 255
_ROUTE_BYTES = 4096
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows sharing an ``anchor``, with their ``piece`` index, ``start`` and window count."""

    piece: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def remove_repeated_substrings(
    docs: DataFrame, min_length: int = MIN_LENGTH, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``min_length`` bytes that also occurs in a document with a smaller id.

    Substrings are matched on the UTF-8 bytes of the input. Adds ``removed_spans`` (maximal byte ranges, end
    exclusive) and ``kept_bytes``, and sets ``text`` to those bytes, dropping any character split by a span.
    Other columns pass through, unless they have one of those names.

    A null text is treated as empty, and a very long one is searched in full. Rows are deduplicated by id,
    keeping the greatest text. Nothing is removed from a row with a null id.
    """
    if min_length < 8:
        raise ValueError("The minimum length must be at least 8 bytes.")
    docs = deduplicate_by_id(docs)
    repeated_spans = _find_repeated_spans(
        docs.filter(F.col("doc_id").isNotNull()), min_length, shard_bytes
    )
    remove_spans_udf = F.arrow_udf(
        _remove_spans, "spans array<struct<start long, end long>>, kept binary"
    )
    decode_udf = F.arrow_udf(_drop_partial_characters, "string")
    return (
        bloom_left_join(docs, repeated_spans)
        .withColumn("kept_bytes", remove_spans_udf("text", "removed_spans"))
        .withColumns(
            {
                "removed_spans": F.col("kept_bytes.spans"),
                "kept_bytes": F.col("kept_bytes.kept"),
            }
        )
        .withColumn("text", decode_udf("kept_bytes"))
    )


def _find_repeated_spans(docs: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the possibly overlapping ``removed_spans`` of each document that has any."""
    full_text = F.struct(
        F.lit(0).cast("long").alias("start"),
        F.col("text").cast("binary").alias("undecided"),
    )
    undecided = docs.select(
        F.col("doc_id").cast("long").alias("id"), F.array(full_text).alias("pieces")
    )
    location_key = F.xxhash64(
        "first_owner", F.floor(F.shiftright("first_payload", 8) / _ROUTE_BYTES)
    )
    # The last pass gives every distinct window its own route, so no route can be oversized.
    passes = [
        (8 * max(1, length // 12), location_key, True),
        (length, location_key, True),
        (length, F.col("key"), False),
    ]

    results = []
    for anchor_length, route, allow_salting in passes:
        fragments = _find_shared_fragments(undecided, length, anchor_length, route)
        results.append(
            _classify_fragments(fragments, length, shard_bytes, allow_salting)
        )
        remaining = results[-1].filter(~F.col("repeated"))
        if remaining.isEmpty():
            break
        pieces = F.sort_array(F.collect_list(F.struct("start", "undecided")))
        undecided = settle(remaining.groupBy("id").agg(pieces.alias("pieces")))
    spans = F.collect_list(F.array("start", F.col("start") + F.col("size"))).alias(
        "removed_spans"
    )
    return settle(
        reduce(DataFrame.union, results)
        .filter("repeated")
        .groupBy(F.col("id").alias("doc_id"))
        .agg(spans)
    )


def _find_shared_fragments(
    undecided: DataFrame, length: int, anchor_length: int, route: Column
) -> DataFrame:
    """Return the fragments of each document's ``pieces`` whose anchors also occur in another document."""
    bytes_per_anchor = (length - anchor_length + 2) // 2

    def extract_anchors(batch: pa.RecordBatch) -> Iterator[Occurrences]:
        data, offsets = flatten_bytes(batch["pieces"].flatten().field("undecided"))
        ids = batch["id"].to_numpy()
        n_pieces = batch["pieces"].value_lengths().to_numpy()
        first_pieces = lengths_to_offsets(n_pieces)
        piece_rows = segment_ids(n_pieces)
        for chunk in slices_by_size(
            np.diff(offsets[first_pieces]), _ANCHORS_PER_PORTION * bytes_per_anchor
        ):
            bounds = offsets[first_pieces[chunk.start] : first_pieces[chunk.stop] + 1]
            runs = _find_anchor_runs(
                data[bounds[0] : bounds[-1]], bounds - bounds[0], length, anchor_length
            )
            run_rows = piece_rows[first_pieces[chunk.start] + runs.piece]
            # Until the fragments are extracted, positions are offsets into the document's concatenated pieces.
            positions = bounds[0] + runs.start - offsets[first_pieces[run_rows]]
            yield Occurrences(runs.anchor, ids[run_rows], positions << 8 | runs.windows)

    n_bytes = (
        undecided.select(F.inline("pieces"))
        .agg(F.sum(F.length("undecided")))
        .first()[0]
        or 0
    )
    shared_ranges = settle(
        shared_keys(undecided, extract_anchors, n_bytes // bytes_per_anchor)
        .select("owner", "payload", route)
        .repartition("owner")
        .sortWithinPartitions("owner", "payload")
        .mapInArrow(
            partial(_merge_adjacent_runs, length=length),
            "id long, position long, size long, route long",
        )
        .groupBy("id")
        .agg(F.collect_list(F.struct("position", "size", "route")).alias("stretches"))
    )
    return settle(
        bloom_inner_join(undecided, shared_ranges, "id")
        .mapInArrow(
            _extract_fragments, "id long, start long, route long, fragment binary"
        )
        .withColumn("digest", F.unhex(F.substring(F.sha2("fragment", 256), 1, 32)))
    )


def _classify_fragments(
    fragments: DataFrame, length: int, shard_bytes: int, allow_salting: bool
) -> DataFrame:
    """Return the byte ranges of the fragments that are ``repeated`` or still ``undecided``."""
    occurrence_aggs = [
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.count("*").alias("count"),
    ]
    distinct = settle(
        fragments.groupBy("route", "digest", "fragment").agg(*occurrence_aggs)
    )
    n_shards = F.ceil(F.sum(F.length("fragment")) / shard_bytes)
    route_sizes = distinct.groupBy("route").agg(
        n_shards.alias("n_shards"), F.count("*").alias("n_fragments")
    )
    hot_routes = settle(route_sizes.filter((F.col("n_shards") > 1) & allow_salting))
    salt = F.pmod(F.xxhash64("digest"), F.col("n_shards"))
    first_occurrences = settle(
        join_salted(
            distinct.drop("count"),
            hot_routes,
            "route",
            size="n_fragments",
            spread_by=["digest"],
            how="left",
        )
        .withColumns({"shard": F.xxhash64("route", salt), "salted": salt.isNotNull()})
        .repartition("shard")
        .sortWithinPartitions("shard")
        .mapInArrow(
            partial(_find_first_occurrences, length=length, shard_bytes=shard_bytes),
            "digest binary, offset long, size long, holder long, undecided binary",
        )
    )
    is_repeated = F.col("holder") < F.col("id")
    start = F.col("start") + F.col("offset")
    undecided = F.when(~is_repeated, F.col("undecided")).alias("undecided")
    locations = fragments.select("id", "start", "digest")
    min_salt_rows = get_min_salt_rows(fragments.sparkSession)
    hot_digests = (
        distinct.filter(F.col("count") > min_salt_rows)
        .groupBy("digest")
        .agg(F.sum("count").alias("count"))
    )
    return settle(
        salted_join(
            locations,
            first_occurrences,
            ["digest"],
            ["id", "start"],
            sizes=hot_digests,
            limit=min_salt_rows,
        )
        .filter(is_repeated | (F.length("undecided") > 0))
        .select(
            "id", start.alias("start"), "size", is_repeated.alias("repeated"), undecided
        )
    )


def _compute_anchors(data: np.ndarray, length: int, anchor_length: int) -> np.ndarray:
    """Compute the anchor of every complete window in ``data``."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
    word_offsets = [*range(0, anchor_length - 8, 8), anchor_length - 8]
    min_hashes = hash_sequences(words, word_offsets, len(data) - anchor_length + 1)
    covered = 1
    while step := min(covered, length - anchor_length + 1 - covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes


def _find_anchor_runs(
    data: np.ndarray, offsets: np.ndarray, length: int, anchor_length: int
) -> _AnchorRuns:
    n_windows = max(len(data) - length + 1, 0)
    past_last_window = np.maximum(offsets[1:] - length + 1, offsets[:-1])
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = breaks[past_last_window] = breaks[::_MAX_RUN_LENGTH] = breaks[
        ::_HASH_CHUNK_SIZE
    ] = True
    starts = [np.empty(0, np.int64)]
    anchors = [np.empty(0, np.uint64)]
    for chunk_start in range(0, n_windows, _HASH_CHUNK_SIZE):
        min_hashes = _compute_anchors(
            data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + length - 1],
            length,
            anchor_length,
        )
        breaks[chunk_start + 1 : chunk_start + len(min_hashes)] |= (
            min_hashes[1:] != min_hashes[:-1]
        )
        local_starts = np.flatnonzero(
            breaks[chunk_start : chunk_start + len(min_hashes)]
        )
        starts.append(chunk_start + local_starts)
        anchors.append(mix64(min_hashes[local_starts]))
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    piece_ids = segment_ids(np.diff(np.searchsorted(starts, offsets)))
    runs = _AnchorRuns(piece_ids, starts, np.diff(starts, append=n_windows), anchors)
    in_bounds = starts < past_last_window[piece_ids]
    return _AnchorRuns(*(column[in_bounds] for column in runs))


def _merge_adjacent_runs(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Merge a document's adjacent runs of windows that have the same route."""
    for batch in batches:
        ids, payloads, routes = (column.to_numpy() for column in batch.columns)
        starts = payloads >> 8
        window_counts = payloads & _MAX_RUN_LENGTH
        first_idx = run_starts(
            ids, routes, starts - lengths_to_offsets(window_counts)[:-1]
        )
        sizes = np.add.reduceat(window_counts, first_idx) + length - 1
        yield pa.record_batch(
            {
                "id": ids[first_idx],
                "start": starts[first_idx],
                "size": sizes,
                "route": routes[first_idx],
            }
        )


def _extract_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        piece_starts, pieces = batch["pieces"].flatten().flatten()
        data, offsets = flatten_bytes(pieces)
        rows = pc.list_parent_indices(batch["stretches"]).to_numpy()
        positions, sizes, routes = (
            field.to_numpy() for field in batch["stretches"].flatten().flatten()
        )
        data_offsets = (
            offsets[
                lengths_to_offsets(batch["pieces"].value_lengths().to_numpy())[rows]
            ]
            + positions
        )
        piece_ids = np.searchsorted(offsets, data_offsets, side="right") - 1
        starts = piece_starts.to_numpy()[piece_ids] + data_offsets - offsets[piece_ids]
        locations = pa.record_batch(
            {"id": batch["id"].take(rows), "start": starts, "route": routes}
        )
        for chunk in slices_by_size(sizes, SHARD_BYTES):
            yield locations[chunk].append_column(
                "fragment", _gather_slices(data, data_offsets[chunk], sizes[chunk])
            )


def _gather_slices(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return to_binary_array(
        data[concat_ranges(starts, sizes)], lengths_to_offsets(sizes)
    )


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Index complete shards, batching small ones together."""
    for shards in align_batches_to_groups(batches, ["shard"]):
        bounds = np.append(run_starts(shards["shard"].to_numpy()), shards.num_rows)
        for chunk in slices_by_size(
            np.diff(flatten_bytes(shards["fragment"])[1][bounds]), shard_bytes // 2
        ):
            yield _index_shard(shards[bounds[chunk.start] : bounds[chunk.stop]], length)


def _index_shard(shard: pa.RecordBatch, length: int) -> pa.RecordBatch:
    """Return each fragment's repeated or undecided byte ranges, with the first document that contains them."""
    text, offsets = flatten_bytes(shard["fragment"])
    rows = segment_ids(np.diff(offsets))
    first_ids = shard["first_id"].to_numpy()
    # A window that crosses into the next fragment belongs to no document.
    is_valid = np.ones(len(text), bool)
    is_valid[(offsets[1:, None] - np.arange(1, length)).ravel()] = False
    min_doc_ids = min_over_equal_substrings(
        text, np.where(is_valid, first_ids[rows], np.iinfo(np.int64).max), length
    )

    bounds = np.append(run_starts(is_valid, min_doc_ids * is_valid), len(text))
    starts = bounds[:-1][is_valid[bounds[:-1]]]
    sizes = np.diff(bounds)[is_valid[bounds[:-1]]] + length - 1
    rows = rows[starts]
    min_doc_ids = min_doc_ids[starts]
    is_undecided = shard["salted"].to_numpy(zero_copy_only=False)[rows] & (
        min_doc_ids == first_ids[rows]
    )
    columns = {
        "digest": shard["digest"].take(rows),
        "offset": starts - offsets[rows],
        "size": sizes,
        "holder": min_doc_ids,
    }
    ranges = pa.record_batch(
        {**columns, "undecided": _gather_slices(text, starts, sizes * is_undecided)}
    )
    return ranges.filter(
        is_undecided | (min_doc_ids < shard["last_id"].to_numpy()[rows])
    )


def _remove_spans(texts: pa.Array, repeated_spans: pa.Array) -> pa.Array:
    all_spans, kept = [], []
    for text, raw_spans in zip(texts.cast(pa.binary()).fill_null(b""), repeated_spans):
        data, spans = text.as_py(), []
        for start, end in sorted(raw_spans.as_py() or []):
            if spans and start <= spans[-1]["end"]:
                spans[-1]["end"] = max(end, spans[-1]["end"])
            else:
                spans.append({"start": start, "end": end})
        bounds = [0, *(bound for span in spans for bound in span.values()), len(data)]
        kept.append(
            b"".join(data[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
        all_spans.append(spans)
    return pa.StructArray.from_arrays(
        [pa.array(all_spans, _SPANS_TYPE), pa.array(kept, pa.binary())],
        ["spans", "kept"],
    )


def _drop_partial_characters(kept: pa.Array) -> pa.Array:
    return pa.array(
        (data.as_py().decode(errors="ignore") for data in kept),
        pa.string(),
        size=len(kept),
    )
