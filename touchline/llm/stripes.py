"""Count n-grams with the MapReduce stripes pattern: each prefix maps to the counts of the words that follow it.

Each task builds partial stripes from its own texts, which are then summed element-wise per prefix.
Each pass over the corpus extends the prefixes by one word. Between passes, a size-bounded sketch is broadcast
with two estimates per phrase. It can only overestimate, which adds work but never changes a count:

* Whether the phrase may be frequent. Only such prefixes get a stripe. A next word is recorded only if the phrase
  without its first word may also be frequent; other words, and the end of a clause, count as the empty word.
* How frequent it is. The stripe of a hot prefix is split into segments by next word to keep each one small.

Most stripes are smaller than the overhead of a Spark row, so they are shuffled in compressed blocks, one per
bucket of prefixes. When there are more buckets than a task can fill blocks for, the shuffle takes multiple hops.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from touchline.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    mix64,
)
from touchline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    coalesce_batches,
    chunk_slices,
    split_words,
)
from touchline.llm.corpus import settle, get_shuffle_partitions

OCCURRENCES_PER_SEGMENT = 1 << 16
# The sketch uses one byte per slot.
MAX_SKETCH_SLOTS = 1 << 24
_SLOTS_PER_PHRASE, _SLOT_SHIFTS = 16, (0, 20, 40)
BUCKETS_PER_HOP = 4096
_SEGMENTS_PER_BUCKET = 16
_PORTION_BYTES, _MERGE_BYTES = 6 << 20, 32 << 20
_PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    _PHRASE_DELIMITERS, b"\n" * len(_PHRASE_DELIMITERS)
).lower()
# A stripe with n segments (a power of two) uses segment ids n to 2n - 1, so an unsplit stripe is segment 1.
_UNSPLIT_SEGMENT = 1
_STRIPE_KEY = ["lang", "prefix", "segment"]
_BLOCK_SCHEMA = "bucket int, n_stripes long, n_entries long, size long, content binary"
_MERGED_SCHEMA = "lang string, prefix string, total long, extensions map<string, long>, extension_keys array<long>"


def count_stripes(
    texts_df: DataFrame,
    max_words: int,
    min_count: int,
    per_segment: int = OCCURRENCES_PER_SEGMENT,
) -> DataFrame:
    """Return the merged stripes for the empty prefix and every frequent prefix shorter than ``max_words``.

    ``texts_df`` has ``lang`` and ``text`` columns. Each output row is one segment of the stripe for a ``lang`` and
    ``prefix``. Summing ``total`` across segments gives the prefix's occurrence count, and ``extensions`` maps each
    word that follows the prefix at least ``min_count`` times to its count.
    """
    # Every word follows the empty prefix and takes at least two bytes, including its trailing separator.
    n_occurrences = max_corpus_words = (
        texts_df.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    ) // 2
    n_segments = max(
        n_occurrences // per_segment, 8 * get_shuffle_partitions(texts_df.sparkSession)
    )
    sketch = np.uint8([n_segments.bit_length()])
    levels = []
    for n_words in range(max_words):
        n_buckets = n_occurrences // (per_segment * _SEGMENTS_PER_BUCKET)
        levels.append(_count_level(texts_df, n_words, sketch, n_buckets, min_count))
        extensions = levels[-1].select(
            F.inline(F.arrays_zip("extension_keys", F.map_values("extensions")))
        )
        extensions = extensions.toDF("key", "n")
        n_phrases, n_occurrences = extensions.agg(F.count("*"), F.sum("n")).first()
        if n_words + 1 == max_words or not n_phrases:
            break
        sketch = _build_sketch(extensions, n_phrases, per_segment)
        # The buckets must also hold the sketch's false positives: rare prefixes that pass it by chance.
        n_occurrences += int(
            max_corpus_words * np.mean(sketch > 0) ** len(_SLOT_SHIFTS)
        )
    return reduce(DataFrame.union, levels).drop("extension_keys")


def _count_level(
    texts_df: DataFrame,
    n_words: int,
    sketch: np.ndarray,
    n_buckets: int,
    min_count: int,
) -> DataFrame:
    n_partitions = get_shuffle_partitions(texts_df.sparkSession)
    sketch_bc = texts_df.sparkSession.sparkContext.broadcast(sketch)
    n_buckets, strides = max(n_buckets, n_partitions), [1]
    while strides[0] * BUCKETS_PER_HOP < n_buckets:
        strides.insert(0, strides[0] * BUCKETS_PER_HOP)

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _partition_into_blocks(
            _build_partial_stripes(batches, n_words, sketch_bc),
            n_buckets,
            strides[0],
            TaskContext.get().partitionId(),
        )

    def rebucket_blocks(grouped_blocks: GroupedData, stride: int) -> DataFrame:
        def split_bucket(
            group_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            yield from _partition_into_blocks(
                _deserialize_stripes(batches), n_buckets, stride, group_key[0].as_py()
            )

        return grouped_blocks.applyInArrow(split_bucket, _BLOCK_SCHEMA)

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = []
        for batch in coalesce_batches(_deserialize_stripes(batches), _MERGE_BYTES):
            merged = [_merge_stripes(pa.concat_batches([*merged, batch]))]
        yield _filter_frequent_stripes(merged[0], n_words, min_count)

    def group_by_bucket(blocks_df: DataFrame) -> GroupedData:
        return blocks_df.repartitionById(n_partitions, "bucket").groupBy("bucket")

    blocks_df = texts_df.mapInArrow(build_blocks, _BLOCK_SCHEMA)
    for stride in strides[1:]:
        blocks_df = rebucket_blocks(group_by_bucket(blocks_df), stride)
    level_df = settle(
        group_by_bucket(blocks_df).applyInArrow(merge_bucket, _MERGED_SCHEMA)
    )
    sketch_bc.unpersist()
    return level_df


def _build_sketch(
    extensions: DataFrame, n_phrases: int, per_segment: int
) -> np.ndarray:
    """Build a sketch whose slots hold the maximum grade of the extensions hashed to them.

    An extension's grade is 1 + log2 of the number of segments its own stripe needs.
    """
    n_slots = min(1 << (_SLOTS_PER_PHRASE * n_phrases).bit_length(), MAX_SKETCH_SLOTS)
    slots = [
        F.shiftrightunsigned("key", shift).bitwiseAND(n_slots - 1).cast("int")
        for shift in _SLOT_SHIFTS
    ]
    grade = (
        (F.greatest(F.ceil(F.log2(F.max("n") / per_segment)), F.lit(0)) + 1)
        .cast("byte")
        .alias("grade")
    )
    slot_grades = (
        extensions.select(F.explode(F.array(*slots)).alias("slot"), "n")
        .groupBy("slot")
        .agg(grade)
        .toArrow()
    )
    sketch = np.zeros(n_slots, np.uint8)
    sketch[slot_grades["slot"].to_numpy()] = slot_grades["grade"].to_numpy()
    return sketch


def _query_sketch(sketch: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return reduce(
        np.minimum,
        (
            sketch[(keys >> shift).view(np.int64) & len(sketch) - 1]
            for shift in _SLOT_SHIFTS
        ),
    )


def _hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
    )


def _extend_prefix_keys(keys: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    return mix64(keys * np.uint64(3) + word_hashes)


def _build_partial_stripes(
    batches: Iterator[pa.RecordBatch], n_words: int, sketch_bc: Broadcast
) -> Iterator[pa.RecordBatch]:
    for batch in coalesce_batches(batches, _PORTION_BYTES):
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for chunk in chunk_slices(texts, _PORTION_BYTES):
                yield _build_language_stripes(
                    texts[chunk], lang, n_words, sketch_bc.value
                )


def _build_language_stripes(
    texts: pa.Array, lang: pa.Scalar, n_words: int, sketch: np.ndarray
) -> pa.RecordBatch:
    """Build partial stripes for the prefixes of ``n_words`` words in a chunk of texts in one language."""
    data, offsets = flatten_bytes(texts)
    normalized = to_binary_array(
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8), offsets
    ).view(pa.string())
    vocabulary, word_ids, clause_lengths = split_words(
        pc.split_pattern(normalized, "\n").flatten()
    )
    vocabulary = pa.concat_arrays([vocabulary, pa.array([""])])
    empty_word_id = len(vocabulary) - 1
    word_hashes = _hash_words(vocabulary)
    words_left = np.repeat(clause_lengths, clause_lengths) - concat_ranges(
        0, clause_lengths
    )
    word_ids = np.append(word_ids, np.full(n_words + 1, empty_word_id, word_ids.dtype))

    keys = _hash_words(pa.repeat(lang, 1)).repeat(len(words_left) + 1)
    for i in range(n_words):
        keys = _extend_prefix_keys(keys, word_hashes[word_ids[i : i + len(keys)]])
    grades = _query_sketch(sketch, keys)
    positions = np.flatnonzero((grades[:-1] > 0) & (words_left >= n_words))
    next_ids = np.where(
        (grades[positions + 1] > 0) & (words_left[positions] > n_words),
        word_ids[positions + n_words],
        empty_word_id,
    )

    # Prefixes are compared by their words. Hash keys are used only for sketch lookups and partitioning.
    prefix_ids = np.zeros(len(positions), np.int64)
    for i in range(n_words):
        prefix_ids = _dictionary_encode(
            prefix_ids * len(vocabulary) + word_ids[positions + i]
        )
    n_segments = 1 << grades[positions].astype(np.int64) - 1
    segments = n_segments | word_hashes[next_ids].view(np.int64) & n_segments - 1
    stripe_ids = _dictionary_encode(segments * len(positions) + prefix_ids)
    entries, counts = np.unique(
        stripe_ids * len(vocabulary) + next_ids, return_counts=True
    )
    starts = run_starts(entries // len(vocabulary))
    representatives = np.empty(len(starts), np.int64)
    representatives[stripe_ids] = np.arange(len(positions))

    prefix_words = [
        vocabulary.take(word_ids[positions[representatives] + i])
        for i in range(n_words)
    ] or [pa.repeat("", len(starts))]
    key_columns = [
        pa.repeat(lang, len(starts)),
        pc.binary_join_element_wise(*prefix_words, " "),
        segments[representatives],
    ]
    return _make_stripe_batch(
        key_columns,
        np.append(starts, len(entries)),
        vocabulary.take(entries % len(vocabulary)),
        counts,
    )


def _dictionary_encode(values: np.ndarray | pa.Array) -> np.ndarray:
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)


def _make_stripe_batch(
    key_columns: list, offsets: np.ndarray, words: pa.Array, counts: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        [*key_columns, pa.MapArray.from_arrays(offsets, words, counts)],
        [*_STRIPE_KEY, "following"],
    )


def _flatten_stripes(
    stripes: pa.RecordBatch,
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Flatten stripes into per-stripe offsets and the word and count arrays that they index."""
    counters = stripes["following"]
    offsets = counters.offsets.to_numpy()
    entry_slice = slice(offsets[0], offsets[-1])
    return (
        offsets - offsets[0],
        counters.keys[entry_slice],
        counters.items[entry_slice].to_numpy(),
    )


def _merge_stripes(stripes: pa.RecordBatch) -> pa.RecordBatch:
    """Merge stripes with the same language, prefix and segment by summing their counts per word."""
    encoded_columns = (_dictionary_encode(stripes[name]) for name in _STRIPE_KEY)
    stripe_ids = reduce(
        lambda acc, codes: _dictionary_encode(acc << 32 | codes), encoded_columns
    )
    representatives = np.empty(stripe_ids.max() + 1, np.int64)
    representatives[stripe_ids] = np.arange(len(stripe_ids))
    offsets, words, counts = _flatten_stripes(stripes)
    words = words.dictionary_encode()
    entries = stripe_ids.repeat(np.diff(offsets)) << 32 | words.indices.to_numpy()
    order = np.argsort(entries)
    starts = run_starts(entries[order])
    entries = entries[order[starts]]
    sums = np.add.reduceat(counts[order], starts)
    offsets = np.append(run_starts(entries >> 32), len(entries))
    words = words.dictionary.take(entries & 0xFFFFFFFF)
    return _make_stripe_batch(
        stripes.select(_STRIPE_KEY).take(representatives).columns, offsets, words, sums
    )


def _partition_into_blocks(
    parts: Iterable[pa.RecordBatch], n_buckets: int, stride: int, source_id: int
) -> Iterator[pa.RecordBatch]:
    """Partition stripes into one block per range of ``stride`` buckets.

    ``source_id`` selects the bucket within each range, so routing is deterministic across task retries.
    """
    for stripes in map(
        _merge_stripes, coalesce_batches(filter(len, parts), _MERGE_BYTES)
    ):
        prefix_hashes = _extend_prefix_keys(
            _hash_words(stripes["lang"]), _hash_words(stripes["prefix"])
        )
        final_buckets = (
            prefix_hashes + stripes["segment"].to_numpy().view(np.uint64)
        ) % n_buckets
        buckets = (final_buckets // stride * stride + source_id % stride).astype(
            np.int32
        )
        stripes, buckets = stripes.take(np.argsort(buckets, kind="stable")), np.sort(
            buckets
        )
        starts = run_starts(buckets)
        blocks = [
            _serialize_stripes(stripes[start:stop])
            for start, stop in pairwise([*starts, len(buckets)])
        ]
        yield pa.RecordBatch.from_pylist(blocks).add_column(
            0, "bucket", pa.array(buckets[starts])
        )


def _serialize_stripes(stripes: pa.RecordBatch) -> dict:
    """Serialize stripes into a compressed block of byte-transposed integers followed by the string data."""
    offsets, words, counts = _flatten_stripes(stripes)
    string_data, string_offsets = flatten_bytes(
        pa.concat_arrays([stripes["lang"], stripes["prefix"], words])
    )
    int_data = np.concatenate(
        [stripes["segment"], np.diff(offsets), counts, np.diff(string_offsets)],
        dtype=np.int64,
    )
    content = int_data.view(np.uint8).reshape(-1, 8).T.tobytes() + string_data.tobytes()
    header = {"n_stripes": len(stripes), "n_entries": len(counts), "size": len(content)}
    return header | {"content": pa.compress(content, "zstd", asbytes=True)}


def _deserialize_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (block for batch in batches for block in batch.to_pylist()):
        n_stripes = block["n_stripes"]
        n_entries = block["n_entries"]
        content = np.frombuffer(
            pa.decompress(block["content"], block["size"], "zstd"), np.uint8
        )
        int_data, string_data = np.split(content, [8 * (4 * n_stripes + 2 * n_entries)])
        int_data = (
            np.ascontiguousarray(int_data.reshape(8, -1).T).view(np.int64).ravel()
        )
        segments, stripe_sizes, counts, string_lengths = np.split(
            int_data, np.cumsum([n_stripes, n_stripes, n_entries])
        )
        strings = to_binary_array(string_data, lengths_to_offsets(string_lengths)).view(
            pa.string()
        )
        key_columns = [
            strings[:n_stripes],
            strings[n_stripes : 2 * n_stripes],
            segments,
        ]
        yield _make_stripe_batch(
            key_columns,
            lengths_to_offsets(stripe_sizes),
            strings[2 * n_stripes :],
            counts,
        )


def _filter_frequent_stripes(
    stripes: pa.RecordBatch, n_words: int, min_count: int
) -> pa.RecordBatch:
    offsets, words, counts = _flatten_stripes(stripes)
    frequent_idx = np.flatnonzero(
        (counts >= min_count) & (pc.binary_length(words).to_numpy() > 0)
    )
    totals = np.add.reduceat(counts, offsets[:-1])
    words = words.take(frequent_idx)
    offsets = np.searchsorted(frequent_idx, offsets)
    entry_prefixes = stripes.select(["lang", "prefix"]).take(
        segment_ids(np.diff(offsets))
    )
    prefix_words = (
        pc.list_element(pc.split_pattern(entry_prefixes["prefix"], " "), i)
        for i in range(n_words)
    )
    keys = reduce(
        _extend_prefix_keys,
        map(_hash_words, [entry_prefixes["lang"], *prefix_words, words]),
    )
    columns = {
        "lang": stripes["lang"],
        "prefix": stripes["prefix"],
        "total": totals,
        "extensions": pa.MapArray.from_arrays(offsets, words, counts[frequent_idx]),
        "extension_keys": pa.ListArray.from_arrays(offsets, keys.view(np.int64)),
    }
    return pa.record_batch(columns).filter(
        (totals >= min_count) | (stripes["segment"].to_numpy() != _UNSPLIT_SEGMENT)
    )
