"""Synthetic corpus generators and pure-Python reference implementations for the operator tests."""

import random
from itertools import combinations

import duckdb

from touchline.sources.tables import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string"


def make_documents_df(spark, rows, schema=DOCUMENTS_SCHEMA, partitions=3):
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    return create_small_df(spark, rows, schema).repartition(partitions)


def random_words(
    rng: random.Random, count: int, alphabet="abcdefghijklmnopqrstuvwxyzé"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for word in random_words(rng, num_edits):
        words[rng.randrange(len(words))] = word
    return words


def assign_random_ids(rng: random.Random, values: list) -> dict:
    """Key the values by random ids that can be negative, exceed 32 bits and are independent of input order."""
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(values)), values))


def brute_force_components(ids, is_linked) -> tuple[dict, dict]:
    """Return each node's degree and the minimum id in its connected component, by comparing all pairs."""
    degrees = dict.fromkeys(ids, 0)
    components = {node: {node} for node in ids}
    for left, right in combinations(ids, 2):
        if is_linked(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if right not in components[left]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return degrees, {node: min(members) for node, members in components.items()}


def run_duckdb_query(data_dir, query: str) -> list[dict]:
    connection = duckdb.connect()
    for table_name in ("documents", "embeddings", "conversations"):
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
    return connection.sql(query).to_arrow_table().to_pylist()


def sorted_rows(rows) -> list[tuple]:
    """Return the rows of a DataFrame or list as sorted tuples, for order-independent comparison."""
    return sorted(
        map(tuple, rows if isinstance(rows, list) else rows.collect()), key=repr
    )


def brute_force_spelling_groups(counts: dict[str, int], ratio: int = 10) -> list[tuple]:
    """Return (word, correction, root, count, neighbor count, correction count) rows by trying every single edit."""
    alphabet = {"", *"".join(counts)}
    neighbors = {}
    corrections = {}
    for word in counts:
        positions = range(len(word) + 1)
        edits = {
            word[:i] + char + word[i + skip :]
            for i in positions
            for char in alphabet
            for skip in (0, 1)
        }
        neighbors[word] = sorted(
            counts.keys() & (edits - {word}), key=lambda other: (-counts[other], other)
        )
        if neighbors[word] and counts[neighbors[word][0]] >= ratio * counts[word]:
            corrections[word] = neighbors[word][0]

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    return [
        (
            w,
            corrections.get(w),
            find_root(w),
            n,
            len(neighbors[w]),
            counts.get(corrections.get(w)),
        )
        for w, n in counts.items()
    ]
