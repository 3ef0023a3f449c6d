from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import sorted_rows, make_documents_df, brute_force_components
from touchline.llm import bloom
from touchline.llm.arrays import mix64
from touchline.llm.batches import chunk_slices, split_words, align_batches_to_groups
from touchline.llm.components import connected_components
from touchline.llm.corpus import deduplicate_by_id
from touchline.llm.shared_keys import (
    BUCKETS_PER_HOP,
    KEYS_PER_BUCKET,
    Occurrences,
    shared_keys,
)


def test_split_words_splits_on_ascii_whitespace_only():
    words = split_words(pa.array([" a\tb\x0b\x0cc\r\n", None, "", "a b \x1c"]))
    assert words.counts.tolist() == [3, 0, 0, 2]
    assert words.vocabulary.take(words.codes).to_pylist() == [
        "a",
        "b",
        "c",
        "a b",
        "\x1c",
    ]


def test_chunk_slices_never_splits_a_text():
    assert list(chunk_slices(pa.array(["aaa", None, "b" * 20, "c", "d"]), 4)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


@settings(deadline=None)
@given(st.lists(st.integers(0, 5), max_size=30), st.integers(1, 7))
def test_aligned_batches_never_split_a_group(keys, batch_size):
    batches = pa.table({"key": pa.array(sorted(keys), pa.int64())}).to_batches(
        batch_size
    )
    aligned = [
        batch["key"].to_pylist() for batch in align_batches_to_groups(batches, ["key"])
    ]
    assert [key for batch in aligned for key in batch] == sorted(keys)
    assert sum(len(set(batch)) for batch in aligned) == len(set(keys))


def test_deduplicate_by_id_keeps_one_row_per_non_null_id(spark):
    rows = [
        (1, "a", 0),
        (1, "b", 1),
        (1, None, 2),
        (2, "c", 3),
        (2, "c", 3),
        (None, "d", 4),
        (None, "d", 4),
    ]
    deduped_df = deduplicate_by_id(
        make_documents_df(spark, rows, "doc_id long, text string, place int")
    )
    assert sorted_rows(deduped_df) == sorted_rows(
        [(1, "b", 1), (2, "c", 3), (None, "d", 4), (None, "d", 4)]
    )


def test_bloom_join_has_few_false_positives_and_loses_no_rows_when_saturated(
    spark, monkeypatch
):
    left_df = spark.range(10_000)
    right_df = spark.range(0, 10_000, 10).selectExpr("int(id) AS id", "-id AS note")
    assert (
        1000 <= bloom.build_key_filter(right_df, "id").split(left_df)[0].count() < 1150
    )
    expected = [(i, None if i % 10 else -i) for i in range(10_000)]
    for max_keys in (bloom.MAX_FILTER_KEYS, 8):
        monkeypatch.setattr(bloom, "MAX_FILTER_KEYS", max_keys)
        assert (
            sorted(bloom.bloom_left_join(left_df, right_df, "id").collect()) == expected
        )


@pytest.mark.parametrize("buckets_per_hop", [BUCKETS_PER_HOP, 3])
def test_shared_keys_returns_all_occurrences_of_keys_with_multiple_owners(
    spark, chance, monkeypatch, buckets_per_hop
):
    monkeypatch.setattr("touchline.llm.shared_keys.BUCKETS_PER_HOP", buckets_per_hop)
    keys_by_owner = {
        owner: [0, *chance.choices(range(1, 900), k=8), 1000 + owner, 1000 + owner]
        for owner in range(90)
    }

    def extract_keys(batch):
        raw_keys = batch["keys"].flatten().to_numpy()
        owners = np.repeat(
            batch["id"].to_numpy(), batch["keys"].value_lengths().to_numpy()
        )
        yield Occurrences(mix64(raw_keys.view(np.uint64)), owners, raw_keys)

    owners_by_key = defaultdict(set)
    for owner, keys in keys_by_owner.items():
        for key in keys:
            owners_by_key[key].add(owner)
    expected = [
        (owner, key, len(owners_by_key[key]), min(owners_by_key[key]), key)
        for owner in keys_by_owner
        for key in keys_by_owner[owner]
    ]
    result_df = shared_keys(
        make_documents_df(spark, keys_by_owner, "id long, keys array<long>"),
        extract_keys,
        20 * KEYS_PER_BUCKET,
    )
    assert sorted_rows(result_df.drop("key")) == sorted_rows(
        [row for row in expected if row[2] > 1]
    )


def test_connected_components_match_brute_force_when_graph_exceeds_task_limit(
    spark, chance, limit_groups_to
):
    chain = [(node, node + 1) for node in range(60)]
    star = [(200, node) for node in range(100, 160)]
    edges = {
        *chain,
        *star,
        *(tuple(chance.sample(range(300, 400), 2)) for _ in range(60)),
    }
    nodes = sorted({node for edge in edges for node in edge})
    _, expected = brute_force_components(
        nodes, lambda left, right: bool({(left, right), (right, left)} & edges)
    )
    limit_groups_to(20)
    assert (
        dict(
            connected_components(
                make_documents_df(spark, list(edges), "id long, other long")
            ).collect()
        )
        == expected
    )
