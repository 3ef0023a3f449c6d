import re
import string

import numpy as np
import pytest

from tests.llm.support import (
    sorted_rows,
    make_documents_df,
    apply_random_edits,
    random_words,
    brute_force_components,
    run_duckdb_query,
    assign_random_ids,
)
from tests.support.compare import assert_same_rows
from touchline.llm import jaccard, queries, sql, tiles

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_near_duplicates(texts, words=5, percent=75):
    shingles = {}
    for doc_id, text in texts.items():
        tokens = re.findall(
            r"[^ \t-\r]+", (text or "").translate(ASCII_LOWERCASE_TABLE)
        )
        shingles[doc_id] = {
            tuple(tokens[i : i + words])
            for i in range(max(len(tokens) - words + 1, bool(tokens)))
        }

    def is_similar(left, right):
        overlap = len(shingles[left] & shingles[right])
        return overlap and 100 * overlap >= percent * (
            len(shingles[left]) + len(shingles[right]) - overlap
        )

    link_counts, cluster_ids = brute_force_components(list(texts), is_similar)
    return [
        (doc_id, len(shingles[doc_id]), cluster_ids[doc_id], link_counts[doc_id])
        for doc_id in texts
    ]


@pytest.fixture
def corpus(chance):
    """Build a corpus with variants on both sides of the threshold and band boundaries, a dense cluster and boilerplate."""
    texts = []
    for length in (1, 4, 5, 7, 8, 9, 12, 20, 36, 40, 68, 75, 132, 150, 300):
        original = random_words(chance, length)
        texts += [
            original,
            original,
            original[: 4 + (length - 4) * 3 // 4],
            original[: length * 2 // 3],
        ]
        texts += [
            apply_random_edits(chance, original, num_edits)
            for num_edits in (1, 1, 2, 1 + length // 35, 1 + length // 30)
        ]
    cluster_base = random_words(chance, 120)
    boilerplate = random_words(chance, 60)
    texts += [
        apply_random_edits(chance, cluster_base, chance.randint(1, 4))
        for _ in range(120)
    ]
    texts += [
        boilerplate + random_words(chance, chance.randint(5, 40)) for _ in range(80)
    ]
    sliding_window_base = random_words(chance, 400)
    texts += [sliding_window_base[start : start + 100] for start in range(0, 300, 10)]
    return assign_random_ids(chance, [" ".join(words) for words in texts])


@pytest.mark.parametrize("words, percent", [(5, 75), (2, 40)])
def test_clusters_match_brute_force_when_groups_span_many_cells(
    spark, corpus, small_cells, words, percent
):
    result_df = jaccard.cluster_near_duplicates(
        make_documents_df(spark, corpus), words, percent
    )
    assert sorted_rows(result_df) == sorted_rows(
        [row[:3] for row in brute_force_near_duplicates(corpus, words, percent)]
    )


def test_link_counts_match_brute_force(spark, corpus, small_cells):
    assert sorted_rows(
        jaccard.cluster_near_duplicates(
            make_documents_df(spark, corpus), count_links=True
        )
    ) == sorted_rows(brute_force_near_duplicates(corpus))


def test_shingle_sets_with_too_few_nonempty_blocks_still_share_a_key():
    shingles = np.uint64([1, 2, 4, 1, 2, 4, 8])
    occurrences = jaccard._sketch_blocks(
        np.int64([10, 20]), shingles, np.int64([3, 4]), 75
    )
    assert set(occurrences.keys[occurrences.owners == 10]) & set(
        occurrences.keys[occurrences.owners == 20]
    )


def test_edge_case_rows(spark, chance):
    long_doc_words = random_words(chance, 200_000)
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "A b"),
        (6, "a\tB "),
        (6, "a\tB "),
        (7, "É"),
        (8, "é"),
    ]
    rows += [
        (None, "a b"),
        (9, " ".join(long_doc_words)),
        (10, " ".join(apply_random_edits(chance, long_doc_words, 100))),
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "'x' AS id", "'y' AS component_id"
    )
    expected = [
        (1, 0, 1),
        (2, 0, 2),
        (3, 0, 3),
        (4, 0, 4),
        (5, 1, 5),
        (6, 1, 5),
        (7, 1, 7),
        (8, 1, 8),
    ]
    expected += [(None, 1, None), (9, 199_996, 9), (10, 199_996, 9)]
    assert sorted_rows(jaccard.cluster_near_duplicates(docs)) == sorted_rows(expected)
    deduped_df = jaccard.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df.drop("text")) == sorted_rows(
        [(doc_id, "x", "y") for doc_id in (1, 2, 3, 4, 5, 7, 8, 9, None)]
    )


def test_empty_input(spark):
    assert jaccard.cluster_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.near_duplicates(spark, data_dir),
        run_duckdb_query(data_dir, sql.NEAR_DUPLICATES),
    )


def test_templated_pages_cluster_correctly_without_all_pairs_comparison(
    spark, chance, small_cells, monkeypatch
):
    template = random_words(chance, 164)
    assignment_counts = []
    original_compare = tiles._compare
    pages = [template + random_words(chance, 40) for _ in range(600)]
    pages += [apply_random_edits(chance, pages[0], 1), pages[1][:-3]]
    texts = dict(enumerate(map(" ".join, pages)))
    monkeypatch.setattr(
        tiles,
        "_compare",
        lambda assignments_df, *args: assignment_counts.append(assignments_df.count())
        or original_compare(assignments_df, *args),
    )
    assert sorted_rows(
        jaccard.cluster_near_duplicates(make_documents_df(spark, texts))
    ) == sorted_rows([row[:3] for row in brute_force_near_duplicates(texts)])
    assert sum(assignment_counts) < 5 * len(pages)
