from functools import partial

import pytest

from tests.llm.support import sorted_rows, make_documents_df, run_duckdb_query
from tests.support.compare import assert_same_rows
from tests.support.spark import count_spark_jobs
from touchline.llm import bloom, exact, queries, sql
from touchline.llm.corpus import settle


@pytest.mark.parametrize(
    "max_keys, words_per_shard",
    [(bloom.MAX_FILTER_KEYS, bloom.WORDS_PER_SHARD), (100, 3)],
)
def test_duplicate_groups_are_exact_even_with_sharded_and_folded_bloom_filter(
    spark, monkeypatch, max_keys, words_per_shard
):
    monkeypatch.setattr(bloom, "MAX_FILTER_KEYS", max_keys)
    texts = {i: "Hot" if i % 3 == 0 else f"text {i % 700}" for i in range(900)}
    ids_by_text = {
        text: [doc_id for doc_id in texts if texts[doc_id] == text]
        for text in set(texts.values())
    }
    marked_df = exact.mark_exact_duplicates(
        exact.with_text_digest(make_documents_df(spark, texts)), words_per_shard
    )
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids))
        for ids in ids_by_text.values()
        for doc_id in ids
    ]
    assert sorted_rows(
        marked_df.select("doc_id", "keep_id", "group_size", "kept")
    ) == sorted_rows(expected)


def test_bloom_filter_matches_all_duplicates_with_few_false_positives(spark):
    hashed_df = exact.with_text_digest(
        make_documents_df(spark, {i: str(i % 5000) for i in range(5100)})
    )
    candidates_df, _ = bloom.build_duplicate_key_filter(hashed_df, "text_sha256").split(
        hashed_df
    )
    candidate_ids = {row.doc_id for row in candidates_df.collect()}
    assert candidate_ids >= {*range(100), *range(5000, 5100)}
    assert len(candidate_ids) < 260


def test_job_count_is_independent_of_shard_count(spark):
    hashed_df = settle(
        exact.with_text_digest(
            make_documents_df(spark, {i: str(i % 900) for i in range(1000)})
        )
    )
    jobs_few_shards, jobs_many_shards = (
        count_spark_jobs(
            spark,
            partial(
                bloom.build_duplicate_key_filter, hashed_df, "text_sha256", shard_size
            ),
        )
        for shard_size in (999, 2)
    )
    assert jobs_few_shards == jobs_many_shards > 0


def test_edge_case_rows(spark):
    long_text = "word " * 500_000
    rows = [
        (1, None),
        (2, ""),
        (3, "Abc"),
        (4, "aBC"),
        (4, "aBC"),
        (5, "É"),
        (6, "é"),
        (7, "abc "),
        (None, "ABC"),
    ]
    rows += [
        (None, "alone"),
        (8, long_text + "a"),
        (9, long_text + "b"),
        (10, long_text + "A"),
        (7, "same id"),
    ]
    docs = make_documents_df(spark, rows).selectExpr(
        "*", "'k' AS kept", "'t' AS text_sha256", "'d' AS document"
    )
    deduped_df = exact.drop_exact_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted_rows(deduped_df.drop("text")) == sorted_rows(
        [(doc_id, "k", "t", "d") for doc_id in (2, 4, 5, 6, 7, 7, None, 9, 10)]
    )


def test_empty_input(spark):
    assert exact.drop_exact_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_reference_sql(spark, data_dir):
    assert_same_rows(
        queries.exact_copies(spark, data_dir),
        run_duckdb_query(data_dir, sql.EXACT_COPIES),
    )
