"""Find all word pairs at edit distance 1 using k-d trees over letter-count vectors.

A deletion moves a word's letter-count vector by an L1 distance of 1, and a substitution moves it by 2.

1. Anagrams share a vector, so they are deduplicated into a single point.
2. For each word length, a shallow k-d tree partitions the points into cells of bounded size. Each vector is
   routed as a query to the cells of its own length and the next shorter length whose bounding boxes are in range.
3. Each cell is indexed with its own k-d tree, where a range search identifies the letters removed and added.
4. Letter order is verified by applying those edits to each word and looking up the result, which avoids
   a pairwise comparison between two groups of anagrams.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.llm import kdtree
from touchline.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    mix64,
)
from touchline.llm.batches import code_points, chunk_slices, slices_by_size
from touchline.llm.bloom import build_key_filter
from touchline.llm.corpus import settle, get_shuffle_partitions
from touchline.llm.salting import join_salted

LETTERS_PER_CELL = 1 << 18
# Approximate cap on the sample used to fit the partition trees. The sample affects cell balance only, not results.
MAX_SAMPLE_LETTERS = 1 << 22
_SAMPLE_LETTERS_PER_CELL = 1 << 10
_LEAST_CELL_LETTERS = 1 << 12
_QUERY_BYTES = 1 << 17
_RESPELLED_LETTERS = 1 << 21
_RESIDENT, _SAME_LENGTH, _ONE_LONGER = range(3)
_NOTHING, _COPY_STEP = -1, 1 << 32
_ROUTED_SCHEMA = "letters string, length long, cell long, role long"
_EDITS_SCHEMA = "letters string, edits array<struct<lost int, gained int>>"


def find_single_edit_pairs(
    words: DataFrame, cell_letters: int = LETTERS_PER_CELL
) -> DataFrame:
    """Return row pairs (``one``, ``other``) whose ``word`` differs by one inserted, deleted or substituted code point.

    ``words`` must be a materialized table of distinct, non-empty words. Each pair appears once, in either order.
    """
    letters = F.array_join(F.sort_array(F.split("word", "")), "").alias("letters")
    keyed_words = settle(
        words.select(
            F.struct("*").alias("row"), letters, _word_hash(F.col("word")).alias("key")
        )
    )
    vectors = settle(keyed_words.groupBy("letters").agg(F.count("*").alias("n_words")))
    grouped_edits = (
        assign_cells(vectors.select("letters"), cell_letters)
        .mapInArrow(_search_cells, _EDITS_SCHEMA)
        .groupBy("letters")
    )
    edits = settle(
        grouped_edits.agg(F.flatten(F.collect_list("edits")).alias("edits")).join(
            vectors, "letters"
        )
    )

    word_edits = join_salted(
        keyed_words.select("row.word", "letters"),
        edits,
        "letters",
        size="n_words",
        spread_by=["word"],
    )
    edited_keys = word_edits.select("word", "edits").mapInArrow(
        _hash_edited_words, "own_key long, key long, place int, n_gained int"
    )
    left, right = (
        keyed_words.select("key", "row").toDF(*names)
        for names in (("own_key", "one"), ("key", "other"))
    )
    candidates, _ = build_key_filter(right, "key").split(edited_keys)
    edited_word = F.overlay(
        "one.word", F.substr("other.word", "place", "n_gained"), "place", 1
    )
    matched = candidates.join(right, "key").join(left, "own_key")
    return matched.filter(edited_word == F.col("other.word")).select("one", "other")


def assign_cells(vectors: DataFrame, cell_letters: int) -> DataFrame:
    """Route each vector of sorted ``letters`` to its own ``length`` and ``cell``, and to the cells it must query."""
    n_partitions = get_shuffle_partitions(vectors.sparkSession)
    vectors = vectors.withColumn("length", F.length("letters"))
    n_letters = vectors.agg(F.sum("length")).first()[0] or 1
    cell_letters = min(
        cell_letters, max(n_letters // (4 * n_partitions), _LEAST_CELL_LETTERS)
    )
    route = partial(
        _route_to_cells,
        tops=_broadcast_partition_trees(vectors, n_letters, cell_letters),
    )
    routed = vectors.sortWithinPartitions("length").mapInArrow(route, _ROUTED_SCHEMA)
    return routed.repartition(n_partitions, "length", "cell").sortWithinPartitions(
        "length", "cell", "role"
    )


def _broadcast_partition_trees(
    vectors: DataFrame, n_letters: int, cell_letters: int
) -> Broadcast:
    sample_modulus = max(
        cell_letters // _SAMPLE_LETTERS_PER_CELL, -(-n_letters // MAX_SAMPLE_LETTERS)
    )
    sample = (
        vectors.filter(F.pmod(F.xxhash64("letters"), F.lit(sample_modulus)) == 0)
        .toArrow()
        .sort_by("length")
    )
    trees_by_length = {
        length: tuple(
            kdtree.build_partition_tree(
                kdtree.encode_letter_counts(letters),
                cell_letters / sample_modulus / length,
            )
        )
        for (length,), letters in _iter_key_runs(
            sample.combine_chunks().to_batches(), "length"
        )
    }
    return vectors.sparkSession.sparkContext.broadcast(trees_by_length)


def _iter_key_runs(
    batches: Iterator[pa.RecordBatch], *keys: str
) -> Iterator[tuple[tuple, pa.Array]]:
    """Yield the key values and ``letters`` of each run of consecutive rows with equal keys within a batch."""
    for batch in batches:
        columns = [batch[key].to_numpy() for key in keys]
        for start, stop in pairwise([*run_starts(*columns).tolist(), batch.num_rows]):
            yield tuple(int(column[start]) for column in columns), batch["letters"][
                start:stop
            ]


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], tops: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Route vectors to cells using the broadcast partition trees in ``tops``.

    To limit skew when the next length has many times more vectors, a length's cells are replicated and the
    queries from the longer vectors are spread across the replicas.
    """

    def find_cells(
        length: int, encoded: np.ndarray, lose: int, gain: int
    ) -> list[np.ndarray]:
        if length not in tops.value:
            return [np.arange(len(encoded)), np.zeros(len(encoded), np.int64)]
        matches = kdtree.range_search(
            kdtree.KdTree(*tops.value[length]), encoded, lose, gain
        )
        return [np.concatenate(column) for column in zip(*matches)]

    def count_replicas(length: int) -> int:
        n_nodes, n_longer_nodes = (
            (
                len(kdtree.KdTree(*tree).point)
                if (tree := tops.value.get(length + n))
                else 1
            )
            for n in (0, 1)
        )
        return max((n_longer_nodes + 1) // (n_nodes + 1), 1)

    def build_batch(
        letters: pa.Array,
        length: int,
        role: int,
        rows: np.ndarray,
        cell_ids: np.ndarray,
    ) -> pa.RecordBatch:
        length = np.full(len(rows), length)
        role = np.full(len(rows), role)
        return pa.record_batch(
            {
                "letters": letters.take(rows),
                "length": length,
                "cell": cell_ids,
                "role": role,
            }
        )

    for (length,), run in _iter_key_runs(batches, "length"):
        for letters in (run[chunk] for chunk in chunk_slices(run, _QUERY_BYTES)):
            encoded = kdtree.encode_letter_counts(letters)
            point_rows, point_cells = find_cells(length, encoded, lose=0, gain=0)
            query_rows, query_cells = find_cells(length, encoded, lose=1, gain=1)
            is_later_cell = (
                query_cells > point_cells[np.argsort(point_rows)][query_rows]
            )
            for replica in range(count_replicas(length)):
                yield build_batch(
                    letters,
                    length,
                    _RESIDENT,
                    point_rows,
                    point_cells + replica * _COPY_STEP,
                )
            yield build_batch(
                letters,
                length,
                _SAME_LENGTH,
                query_rows[is_later_cell],
                query_cells[is_later_cell],
            )
            query_rows, query_cells = find_cells(length - 1, encoded, lose=1, gain=0)
            salts = mix64(encoded.view(np.uint64)).sum(axis=1).view(
                np.int64
            ) % count_replicas(length - 1)
            yield build_batch(
                letters,
                length - 1,
                _ONE_LONGER,
                query_rows,
                query_cells + salts[query_rows] * _COPY_STEP,
            )


def _search_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the edits that turn one vector into another, in one direction only for vectors of equal length.

    A cell's own points (``_RESIDENT`` rows) arrive first and are indexed in a tree. Query rows are then streamed
    against it without being buffered.
    """
    for (_, cell_id), cell_runs in groupby(
        _iter_key_runs(batches, "length", "cell", "role"), key=lambda run: run[0][:2]
    ):
        tree = None
        for role, runs in groupby(cell_runs, key=lambda run: run[0][2]):
            runs = (letters for _, letters in runs)
            if role == _RESIDENT:
                runs = [pa.concat_arrays(runs)]
                points = kdtree.encode_letter_counts(runs[0])
                tree = kdtree.build_point_index(points)
            is_replica = role == _RESIDENT and cell_id >= _COPY_STEP
            for run in runs if tree and not is_replica else ():
                for chunk in chunk_slices(run, _QUERY_BYTES):
                    yield from _search_tree(tree, points, run[chunk], role)


def _search_tree(
    tree: kdtree.KdTree, points: np.ndarray, letters: pa.Array, role: int
) -> Iterator[pa.RecordBatch]:
    queries = kdtree.encode_letter_counts(letters)
    if not (
        matches := list(
            kdtree.range_search(tree, queries, lose=1, gain=int(role != _ONE_LONGER))
        )
    ):
        return
    query_rows, leaves = (np.concatenate(column) for column in zip(*matches))
    # The letter sums differ by (lost - gained), and the sums of squares by (lost - gained) * (lost + gained).
    diff, squares_diff = (
        _power_sums(queries)[:, query_rows] - _power_sums(points)[:, tree.point[leaves]]
    )
    selected = np.flatnonzero(diff > 0 if role == _RESIDENT else diff)
    selected = selected[np.argsort(query_rows[selected])]
    query_rows, diff, total = (
        query_rows[selected],
        diff[selected],
        squares_diff[selected] // diff[selected],
    )
    lost, gained = (np.int32((total + sign * diff) // 2 + _NOTHING) for sign in (1, -1))
    starts = run_starts(query_rows)
    edits = pa.StructArray.from_arrays([lost, gained], ["lost", "gained"])
    edits_by_vector = pa.ListArray.from_arrays(
        np.append(starts, len(query_rows)), edits
    )
    yield pa.record_batch(
        {"letters": letters.take(query_rows[starts]), "edits": edits_by_vector}
    )


def _power_sums(encoded: np.ndarray) -> np.ndarray:
    letters = (encoded >> 32) - _NOTHING
    return np.stack([letters.sum(axis=1), (letters * letters).sum(axis=1)])


def _hash_terms(letters: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Hash each (letter, position) pair.

    A word's key is the sum of these terms, so an edited word's key can be computed without building the string.
    """
    return mix64((letters.astype(np.int64) + 1 << 32 | positions).view(np.uint64)).view(
        np.int64
    )


def _word_hash(word: Column) -> Column:
    @F.arrow_udf("long")
    def hash_words(words: pa.Array) -> pa.Array:
        lengths = pc.utf8_length(words).to_numpy()
        return pa.array(
            np.diff(
                lengths_to_offsets(
                    _hash_terms(code_points(words), concat_ranges(0, lengths))
                )[lengths_to_offsets(lengths)]
            )
        )

    return hash_words(word)


def _hash_edited_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's key with the key that results from applying each edit at each position of the removed letter."""
    for batch in batches:
        row_costs = pc.utf8_length(batch["word"]).to_numpy() * batch[
            "edits"
        ].value_lengths().to_numpy().astype(np.int64)
        for rows in (
            batch[chunk] for chunk in slices_by_size(row_costs, _RESPELLED_LETTERS)
        ):
            letters, lengths = (
                code_points(rows["word"]),
                pc.utf8_length(rows["word"]).to_numpy(),
            )
            offsets, positions = lengths_to_offsets(lengths), concat_ranges(0, lengths)
            prefix_sums, shifted_sums = (
                lengths_to_offsets(
                    _hash_terms(letters, np.maximum(positions - shift, 0))
                )
                for shift in (0, 1)
            )
            lost, gained = (
                column.to_numpy() for column in rows["edits"].flatten().flatten()
            )
            word_idx = segment_ids(rows["edits"].value_lengths().to_numpy())

            edit_idx = segment_ids(lengths[word_idx])
            letter_idx = concat_ranges(offsets[word_idx], lengths[word_idx])
            matches = np.flatnonzero(letters[letter_idx] == lost[edit_idx])
            letter_idx = letter_idx[matches]
            gained = gained[edit_idx[matches]]
            word_idx = word_idx[edit_idx[matches]]
            start = offsets[word_idx]
            stop = offsets[word_idx + 1]
            substituted_suffix = (
                _hash_terms(gained, positions[letter_idx])
                + prefix_sums[stop]
                - prefix_sums[letter_idx + 1]
            )
            keys = (
                prefix_sums[letter_idx]
                - prefix_sums[start]
                + np.where(
                    gained == _NOTHING,
                    shifted_sums[stop] - shifted_sums[letter_idx + 1],
                    substituted_suffix,
                )
            )
            # Deleting any letter in a run of equal letters gives the same word, so keep only the first deletion.
            is_distinct = (
                (gained != _NOTHING)
                | (letter_idx == start)
                | (letters[letter_idx] != letters[letter_idx - 1])
            )
            columns = [
                prefix_sums[stop] - prefix_sums[start],
                keys,
                np.int32(positions[letter_idx] + 1),
                np.int32(gained != _NOTHING),
            ]
            yield pa.record_batch(
                columns, ["own_key", "key", "place", "n_gained"]
            ).filter(is_distinct)
