import hashlib
import os
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    sorted_rows,
    make_documents_df,
    apply_random_edits,
    random_words,
    run_duckdb_query,
    assign_random_ids,
)
from touchline.llm import bwt, queries
from touchline.llm.substrings import remove_repeated_substrings


def brute_force_substring_dedup(texts, length=50):
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + length] for start in range(len(data) - length + 1)
        ]
        duplicate_mask = bytearray(len(data))
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = b"x" * length
        seen.update(windows)
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id] = [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes
    return results


def results_by_doc_id(rows):
    return {
        row.doc_id: (list(map(tuple, row.removed_spans)), bytes(row.kept_bytes))
        for row in rows
    }


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=1, max_size=12),
    st.integers(1, 6),
    st.binary(max_size=5),
)
def test_lcp_array_matches_brute_force_up_to_limit(pattern, repeats, tail):
    data, limit = bytes(pattern) * repeats + tail, 16
    text = np.frombuffer(data, np.uint8)
    suffix_array = bwt.suffix_array(text, limit)
    rotations = [(data * (limit + 1))[start : start + limit] for start in suffix_array]
    assert rotations == sorted(rotations)
    expected = [0] + [
        len(os.path.commonprefix(pair)) for pair in zip(rotations, rotations[1:])
    ]
    assert bwt.lcp_array(text[suffix_array - 1], limit).tolist() == expected


@pytest.mark.parametrize("length, shard_bytes", [(50, 1 << 18), (50, 600), (9, 4000)])
def test_spans_match_brute_force_regardless_of_shard_size(
    spark, chance, monkeypatch, length, shard_bytes
):
    monkeypatch.setattr("touchline.llm.substrings._ANCHORS_PER_PORTION", 200)
    shared_passage = random_words(chance, 60)
    original = random_words(chance, 300)
    texts = [
        random_words(chance, 5) + shared_passage + random_words(chance, 5)
        for _ in range(60)
    ]
    texts += [
        apply_random_edits(chance, original, n_edits)
        for n_edits in (0, 0, 0, 1, 3, 10, 30, 60)
    ]
    texts += [random_words(chance, 20) * 3 for _ in range(3)]
    texts = (
        [" ".join(words) for words in texts]
        + ["a" * size for size in (49, 50, 51, 700, 701)]
        + ["ab" * 300] * 2
    )
    boundary_text = "".join(random_words(chance, 40, "abcdefgh"))
    texts += [
        f"{marker}{boundary_text[:49]}{marker} {marker}{boundary_text[60:110]}{marker}"
        for marker in "123"
    ] + [boundary_text[110:135], boundary_text[135:160]]
    texts = assign_random_ids(chance, [*texts, boundary_text[110:160]])
    actual_df = remove_repeated_substrings(
        make_documents_df(spark, texts), length, shard_bytes
    )
    assert results_by_doc_id(actual_df.collect()) == brute_force_substring_dedup(
        texts, length
    )


def test_handles_edge_case_rows(spark, chance):
    long_text = " ".join(random_words(chance, 100_000))
    shared_text = "0123456789" * 5
    rows = [
        (1, None),
        (2, ""),
        (3, f"{shared_text}é"),
        (3, f"{shared_text}é"),
        (4, f"{shared_text}è!"),
        (None, shared_text),
    ]
    docs = make_documents_df(
        spark, [*rows, (5, long_text), (6, f"<{long_text}>")]
    ).selectExpr("*", "1 AS id", "2 AS removed_spans")
    actual = remove_repeated_substrings(docs).collect()
    expected = [
        (1, ""),
        (2, ""),
        (3, f"{shared_text}é"),
        (4, "!"),
        (None, shared_text),
        (5, long_text),
        (6, "<>"),
    ]
    assert sorted_rows([(row.doc_id, row.text) for row in actual]) == sorted_rows(
        expected
    )
    assert results_by_doc_id(actual)[4] == ([(0, 51)], b"\xa8!")
    assert {row.id for row in actual} == {1}


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, data_dir):
    texts = {
        row["doc_id"]: row["text"]
        for row in run_duckdb_query(data_dir, "FROM documents")
    }
    sizes = {doc_id: len(text.encode()) for doc_id, text in texts.items()}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force_substring_dedup(texts).items()
    ]
    assert sorted_rows(queries.repeated_substrings(spark, data_dir)) == sorted_rows(
        expected
    )
