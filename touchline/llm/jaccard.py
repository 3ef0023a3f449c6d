"""Exact Jaccard similarity join on word shingles, using parity sketches.

Each shingle is XOR-ed into exactly one position of a sketch, so the Hamming distance between two
sketches is a lower bound on the size of the symmetric difference of their shingle sets.

1. Documents with identical shingle sets are deduplicated to one representative.
2. Sets are bucketed into size bands, whose sketches have more blocks than similar sets can differ in.
   By the pigeonhole principle, similar sets share at least one whole block, so blocks serve as join keys.
   Each set drops as many of its most frequent blocks as that bound allows, which filters out boilerplate.
3. Candidate pairs are filtered by the Hamming distance of their bit sketches, then verified on their shingles.
   Large groups of near-duplicates, or of pages sharing a template, are resolved without comparing all pairs.

No step introduces false negatives. Shingles are compared as 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchline.llm import tiles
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
    chunk_slices,
    split_words,
)
from touchline.llm.bloom import bloom_anti_join, build_key_filter, bloom_inner_join
from touchline.llm.components import connected_components
from touchline.llm.corpus import deduplicate_by_id, settle
from touchline.llm.salting import join_salted
from touchline.llm.shared_keys import Occurrences, shared_keys

SHINGLE_WORDS = 5
THRESHOLD_PERCENT = 75
_MIN_BLOCK_BITS = 6
_SKETCH_BITS_PER_SHINGLE = 8
# Fixed per-set overhead added to the size of its shingles; this bounds the number of sets in a cell.
_SET_OVERHEAD_BYTES = 1024


def cluster_near_duplicates(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    percent: int = THRESHOLD_PERCENT,
    count_links: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its cluster.

    Text is split on ASCII whitespace, with A-Z lowercased. Two documents are linked when the Jaccard
    similarity of their shingle sets is at least ``percent`` percent; clusters are the connected components.
    A text with fewer than ``words`` words forms a single shingle. Null or blank texts and rows with a null
    id are never linked. Long texts are not truncated. For duplicate ids, only the row with the greatest
    text is used. Other columns are ignored.

    With ``count_links``, ``n_links`` is the number of directly linked documents. This requires verifying
    every near-duplicate pair, whereas clustering alone skips pairs that are already connected.
    """
    if not (words >= 1 and 0 < percent <= 100):
        raise ValueError(
            "A shingle needs a word, and the threshold must be from 1 to 100 percent."
        )
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        F.col("doc_id").cast("long").alias("id"), "text"
    )
    digest_sets = partial(_digest_shingle_sets, words=words)
    digests = settle(
        texts.mapInArrow(digest_sets, "doc_id long, n_shingles long, digest binary")
    )
    is_comparable = F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    digests = digests.withColumn("digest", F.when(is_comparable, F.col("digest")))
    distinct_sets = settle(
        digests.filter(is_comparable)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("id"),
            F.count("*").alias("copies"),
            F.max("n_shingles").alias("size"),
        )
    )
    join_on_digest = partial(
        join_salted, key="digest", size="copies", spread_by=["doc_id"]
    )
    duplicated_sets = distinct_sets.filter(F.col("copies") > 1)
    candidates, _ = build_key_filter(duplicated_sets, "digest").split(digests)
    duplicates = join_on_digest(candidates, duplicated_sets).filter(
        F.col("doc_id") > F.col("id")
    )
    representatives = bloom_anti_join(
        texts.dropna(subset="id"), settle(duplicates.select("doc_id").toDF("id")), "id"
    )
    postings = _build_postings(
        representatives,
        distinct_sets.agg(F.sum("size")).first()[0] or 0,
        words,
        percent,
    )
    links = _find_similar_pairs(
        texts, postings, distinct_sets, words, percent, count_links
    )

    clusters = distinct_sets.join(connected_components(links), "id", "left")
    columns = [
        "doc_id",
        "n_shingles",
        F.coalesce(F.when(is_comparable, F.coalesce("component", "id")), "doc_id"),
    ]
    if count_links:
        clusters = clusters.join(
            links.groupBy("id").agg(F.sum("n_links").alias("n_links")), "id", "left"
        )
        columns.append(
            F.when(
                is_comparable, F.col("copies") - 1 + F.zeroifnull("n_links")
            ).otherwise(0)
        )
    column_names = ["doc_id", "n_shingles", "component_id", "n_links"][: len(columns)]
    return (
        join_on_digest(digests, settle(clusters), how="left")
        .select(*columns)
        .toDF(*column_names)
    )


def drop_near_duplicates(
    docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, with all its columns. Rows with a null id are kept."""
    docs = deduplicate_by_id(docs)
    duplicates = cluster_near_duplicates(docs, words, percent).filter(
        F.col("doc_id") != F.col("component_id")
    )
    return bloom_anti_join(docs, settle(duplicates.select("doc_id")))


def _find_similar_pairs(
    texts: DataFrame,
    postings: DataFrame,
    distinct_sets: DataFrame,
    words: int,
    percent: int,
    count_links: bool,
) -> DataFrame:
    set_bytes = 8 * F.col("size") + _SET_OVERHEAD_BYTES
    members = tiles.assign_home_groups(postings).join(
        distinct_sets.drop("digest"), "id"
    )
    members = settle(
        members.withColumns({"bytes": set_bytes, "component": F.col("id")})
    )
    member_texts = bloom_inner_join(texts, members.select("id", "copies"), "id")
    sets = settle(
        member_texts.mapInArrow(
            partial(_attach_shingle_sets, words=words),
            "id long, copies long, shingles binary",
        )
    )
    verify = partial(_verify_tile, percent=percent, count_links=count_links)
    initial_links = (
        None
        if count_links
        else tiles.compare_within_large_groups(members, sets, verify)
    )
    if initial_links is None:
        return tiles.compare_in_tiles(members, postings, sets, verify)
    regrouped = _isolate_unmatchable_sets(
        _regroup_by_component(members, initial_links), postings, sets, percent
    )
    return initial_links.union(
        tiles.compare_in_tiles(regrouped, postings, sets, verify)
    )


def _regroup_by_component(members: DataFrame, links: DataFrame) -> DataFrame:
    """Assign each large connected component its own group, which needs no further internal comparisons."""
    components = connected_components(links).withColumnRenamed("component", "found")
    aggregations = [F.sum("bytes").alias("found_bytes"), F.count("*").alias("n_found")]
    component_sizes = settle(
        members.join(components, "id").groupBy("found").agg(*aggregations)
    )
    sized_components = join_salted(
        components, component_sizes, "found", size="n_found", spread_by=["id"]
    )
    is_large = F.col("found_bytes") > tiles.get_cell_bytes(members.sparkSession) / 2
    regrouped = members.join(sized_components, "id", "left").withColumns(
        {
            "component": F.coalesce("found", "component"),
            "group": F.when(is_large, F.xxhash64("found")).otherwise(F.col("group")),
        }
    )
    return settle(regrouped.select(members.columns))


def _isolate_unmatchable_sets(
    members: DataFrame, postings: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Move sets that have a hot block key but cannot match each other to a group with no internal comparisons.

    A shingle unique to one of these sets is in its symmetric difference with each of the others. Linked sets
    differ in at most a fixed fraction of their combined size, so two sets whose unique shingles each exceed
    that fraction can never match. This is the case for pages that share only a template.
    """
    max_frequencies = postings.groupBy(F.col("owner").alias("id")).agg(
        F.max("holders").alias("holders")
    )
    has_hot_key = F.col("holders") * F.col("bytes") > tiles.get_cell_bytes(
        members.sparkSession
    )
    unconnected = members.filter(F.col("group") != F.xxhash64("component"))
    hot_key_sets = settle(
        unconnected.join(max_frequencies, "id").filter(has_hot_key).select("id", "size")
    )
    if not (n_shingles := hot_key_sets.agg(F.sum("size")).first()[0]):
        return members
    shared_shingles = shared_keys(
        bloom_inner_join(sets, hot_key_sets, "id"), _shingle_occurrences, n_shingles
    )
    n_unique = F.col("size") - F.zeroifnull("count")
    unmatchable_flags = hot_key_sets.join(
        shared_shingles.groupBy(F.col("owner").alias("id")).count(), "id", "left"
    ).select(
        "id",
        (n_unique * (100 + percent) > F.col("size") * (100 - percent)).alias("apart"),
    )
    flagged_members = members.join(unmatchable_flags, "id", "left").fillna(
        False, ["apart"]
    )
    group = F.when(F.col("apart"), F.xxhash64(F.lit("apart"))).otherwise(F.col("group"))
    return settle(flagged_members.withColumn("group", group))


def _shingle_occurrences(batch: pa.RecordBatch) -> Iterator[Occurrences]:
    data, offsets = flatten_bytes(batch["shingles"])
    set_ids = batch["id"].to_numpy().repeat(np.diff(offsets) // 8)
    yield Occurrences(data.view(np.uint64), set_ids, np.zeros_like(set_ids))


def _build_postings(
    texts: DataFrame, n_shingles: int, words: int, percent: int
) -> DataFrame:
    """Return postings for the blocks each set shares with others, dropping the most frequent ones where safe."""

    def extract_blocks(batch: pa.RecordBatch) -> Iterator[Occurrences]:
        for rows, shingles, sizes in _iter_shingle_sets([batch], words):
            yield _sketch_blocks(rows["id"].to_numpy(), shingles, sizes, percent)

    shared_blocks = shared_keys(texts, extract_blocks, n_shingles)
    frequency_window = Window.partitionBy("owner", "payload").orderBy(
        F.desc("holders"), "key"
    )
    return settle(
        shared_blocks.withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") > F.shiftright("payload", 8))
        .select(
            "key",
            "owner",
            "holders",
            "first_owner",
            (F.col("payload") % 2 == 1).alias("visiting"),
        )
    )


def _iter_shingle_sets(
    batches, words: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield chunks of rows with each text's sorted distinct shingle hashes, concatenated, and the set sizes."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            vocabulary, codes, counts = split_words(
                pc.ascii_lower(batch["text"][chunk])
            )
            word_bytes = vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
            word_hashes = np.fromiter(
                map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
            )
            # Zero-pad each text so that one shorter than a full shingle still produces a shingle.
            starts = lengths_to_offsets(counts + words - 1)
            padded = np.zeros(starts[-1] + words, np.uint64)
            padded[concat_ranges(starts[:-1], counts)] = word_hashes[codes]
            lengths = np.maximum(counts - words + 1, counts > 0)
            shingles = hash_sequences(padded, range(words), starts[-1])[
                concat_ranges(starts[:-1], lengths)
            ]
            for doc_shingles in np.split(shingles, lengths_to_offsets(lengths)[1:-1]):
                doc_shingles.sort()
            row_indices = segment_ids(lengths)
            distinct_indices = run_starts(row_indices, shingles)
            yield batch[chunk], shingles[distinct_indices], np.bincount(
                row_indices[distinct_indices], minlength=len(counts)
            )


def _digest_shingle_sets(batches, words: int) -> Iterator[pa.RecordBatch]:
    for rows, shingles, sizes in _iter_shingle_sets(batches, words):
        digests = [
            hashlib.sha256(doc_shingles).digest()[:16]
            for doc_shingles in np.split(shingles, lengths_to_offsets(sizes)[1:-1])
        ]
        yield pa.record_batch(
            {"doc_id": rows["id"], "n_shingles": sizes, "digest": digests}
        )


def _attach_shingle_sets(batches, words: int) -> Iterator[pa.RecordBatch]:
    for rows, shingles, sizes in _iter_shingle_sets(batches, words):
        yield rows.drop_columns("text").append_column(
            "shingles", to_binary_array(shingles, lengths_to_offsets(sizes))
        )


def _size_band(sizes: np.ndarray) -> np.ndarray:
    """Return the band b of each size, such that 2 ** (b - 1) < size <= 2 ** b."""
    return np.searchsorted(1 << np.arange(40), sizes)


def _sketch_blocks(
    ids: np.ndarray, shingles: np.ndarray, sizes: np.ndarray, percent: int
) -> Occurrences:
    """Return the non-empty sketch blocks of each set, for its own band and any lower band that may hold a match.

    A pair is joined in the band of its smaller set. From high bits to low, the payload packs the number of
    blocks the set can safely drop, the band, and a flag for whether that band is below the set's own.
    """
    own_band = _size_band(sizes)
    lowest_band = _size_band(-(-sizes * percent // 100))
    shingle_rows, band_blocks = segment_ids(sizes), []
    for band in range(lowest_band.min(), own_band.max() + 1):
        in_band = (sizes > 0) & (lowest_band <= band) & (band <= own_band)
        shingle_mask = np.repeat(in_band, sizes)
        hashes = shingles[shingle_mask]
        rows = shingle_rows[shingle_mask]
        block_ids = hashes >> (64 - max(band - 1, _MIN_BLOCK_BITS))
        block_starts = run_starts(rows, block_ids)
        keys = np.bitwise_xor.reduceat(hashes, block_starts) + mix64(
            block_ids[block_starts]
        )
        rows = rows[block_starts]
        max_distance = np.minimum(sizes, 1 << band) * (100 - percent) // percent
        n_droppable = np.bincount(rows, minlength=len(sizes)) - max_distance - 1
        # Similar sets can share no non-empty block only if both have too few, so these join on an empty-block key.
        sparse_rows = np.flatnonzero(in_band & (n_droppable < 0))
        keys = np.append(keys, np.zeros(len(sparse_rows), np.uint64))
        rows = np.append(rows, sparse_rows)
        payloads = np.maximum(n_droppable, 0) << 8 | band << 1 | (band < own_band)
        band_blocks.append((mix64(keys + np.uint64(band)), rows, payloads[rows]))
    keys, rows, payloads = map(np.concatenate, zip(*band_blocks))
    order = np.argsort(rows, kind="stable")
    return Occurrences(keys[order], ids[rows[order]], payloads[order])


def _bit_sketches(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Build a parity sketch per set: a row of 64-bit words in which each shingle flips one bit."""
    width = len(shingles) * _SKETCH_BITS_PER_SHINGLE // (64 * len(sizes)) + 1
    sketches = np.zeros(len(sizes) * width, np.uint64)
    word_indices = segment_ids(sizes).astype(np.int64) * width + (
        (shingles >> 6) % width
    ).astype(np.int64)
    np.bitwise_xor.at(sketches, word_indices, np.uint64(1) << (shingles & 63))
    return sketches.reshape(len(sizes), width)


def _verify_tile(tile: pa.RecordBatch, n_first: int, percent: int, count_links: bool):
    data, offsets = flatten_bytes(tile["shingles"])
    shingles = data.view(np.uint64)
    offsets = offsets // 8
    sizes = np.diff(offsets)
    copies = tile["copies"].to_numpy()
    sketches = _bit_sketches(shingles, sizes)
    _, first_rows, component_indices = np.unique(
        tile["component"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_rows[component_indices]
    n_links = np.zeros(len(sizes), np.int64)

    for left in range(n_first):
        right_start = n_first if n_first < len(sizes) else left + 1
        hamming = np.bitwise_count(sketches[right_start:] ^ sketches[left]).sum(
            axis=1, dtype=np.int64
        )
        min_distance = np.maximum(hamming, np.abs(sizes[right_start:] - sizes[left]))
        is_candidate = min_distance * (100 + percent) <= (
            sizes[right_start:] + sizes[left]
        ) * (100 - percent)
        left_shingles = shingles[offsets[left] : offsets[left + 1]]
        for right in right_start + np.flatnonzero(
            is_candidate & (count_links | (roots[right_start:] != roots[left]))
        ):
            if roots[right] == roots[left] and not count_links:
                continue
            n_common = len(
                np.intersect1d(
                    left_shingles,
                    shingles[offsets[right] : offsets[right + 1]],
                    assume_unique=True,
                )
            )
            if 100 * n_common >= percent * (sizes[left] + sizes[right] - n_common):
                roots[roots == roots[right]] = roots[left]
                n_links[left] += copies[right]
                n_links[right] += copies[left]
    linked_rows = np.flatnonzero(n_links)
    return linked_rows, roots[linked_rows], n_links[linked_rows]
