import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.llm.support import sorted_rows, make_documents_df
from touchline.llm import mixing, queries

DOCUMENTS_SCHEMA = "doc_id long, text string, source string"
WEIGHTS_SCHEMA = "source string, weight double"


def assert_near_targets(rows):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    for source_rows in by_source.values():
        sampled_size = sum(row.size * row.copies for row in source_rows)
        assert (
            abs(sampled_size - source_rows[0].target)
            <= max(row.size for row in source_rows) / 2
        )
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


def collect_plan(plan):
    return plan.select(
        "document.doc_id", "document.source", "size", "source_size", "target", "copies"
    ).collect()


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap(spark):
    # Sources of 100, 230, 200 and 470 words give a budget of 1,500. B is capped first, then b after receiving B's excess.
    sources = ["B"] * 10 + ["a"] * 23 + ["b"] * 20 + [None] * 47
    docs = make_documents_df(
        spark,
        [(i, "word " * 10, source) for i, source in enumerate(sources)],
        DOCUMENTS_SCHEMA,
    )
    weights_df = mixing.assign_cyclic_weights(docs)
    assert dict(weights_df.collect()) == {"B": 3, "a": 1, "b": 2, None: 3}
    rows = collect_plan(mixing.plan_mix(docs, weights_df))
    assert {row.source: row.target for row in rows} == {
        "B": 200,
        "a": 225,
        "b": 400,
        None: 675,
    }
    assert_near_targets(rows)


def test_sampling_follows_priority_and_is_deterministic(spark):
    rows = [(i, "word " * (1, 3, 40)[i % 3], "only") for i in range(6000)]
    weights_df = make_documents_df(spark, [("only", 1.0)], WEIGHTS_SCHEMA)
    # The longest documents are always sampled; the others have inclusion probabilities of 0.2 and 0.6.
    budget_ratio = (0.2 * 1 + 0.6 * 3 + 40) / 44
    plan = collect_plan(
        mixing.plan_mix(
            make_documents_df(spark, rows, DOCUMENTS_SCHEMA), weights_df, budget_ratio
        )
    )
    sampled_by_size = Counter(row.size for row in plan if row.copies)
    assert sampled_by_size == {
        1: pytest.approx(400, abs=60),
        3: pytest.approx(1200, abs=25),
        40: 2000,
    }
    assert sorted_rows(plan) == sorted_rows(
        collect_plan(
            mixing.plan_mix(
                make_documents_df(spark, rows[::-1], DOCUMENTS_SCHEMA, 7),
                weights_df,
                budget_ratio,
            )
        )
    )

    uniform_plan = collect_plan(
        mixing.plan_mix(
            make_documents_df(spark, rows, DOCUMENTS_SCHEMA),
            weights_df,
            0.5,
            priority=F.lit(1),
        )
    )
    assert Counter(row.size for row in uniform_plan if row.copies) == dict.fromkeys(
        (1, 3, 40), pytest.approx(1000, abs=100)
    )
    assert_near_targets(uniform_plan)


@pytest.mark.parametrize("unit", [1e-3, 2e6])
def test_sample_matches_odds_ratio_ranking_at_any_priority_scale(spark, chance, unit):
    sizes = chance.choices(range(1, 30), k=500)
    priorities = chance.choices([0, 0.1, 0.9, 1.7, 50], k=500)
    rows = [(n, "word " * sizes[n], "only", unit * priorities[n]) for n in range(500)]
    docs = make_documents_df(spark, rows, f"{DOCUMENTS_SCHEMA}, worth double")
    hash_col = F.xxhash64(
        F.xxhash64("doc_id", F.lit(42)), mixing.word_count(F.col("text"))
    )
    draws = {
        doc_id: ((hash_value % 2**64 >> 12) + 0.5) / 2**52
        for doc_id, hash_value in docs.select("doc_id", hash_col).collect()
    }
    remaining_budget = 0.45 * sum(sizes)
    low = 0
    high = 100
    for _ in range(80):
        scale = (low + high) / 2
        below_budget = (
            sum(
                size * min(1, scale * priority)
                for size, priority in zip(sizes, priorities)
            )
            < remaining_budget
        )
        low, high = (scale, high) if below_budget else (low, scale)

    def odds_ratio(n):
        return (
            draws[n] / (1 - draws[n]) * (1 / min(1, scale * priorities[n]) - 1)
            if priorities[n]
            else math.inf
        )

    expected = set()
    for n in sorted(draws, key=odds_ratio):
        if sizes[n] / 2 > remaining_budget:
            break
        expected.add(n)
        remaining_budget -= sizes[n]
    plan = mixing.plan_mix(
        docs,
        make_documents_df(spark, [("only", 1.0)], WEIGHTS_SCHEMA),
        0.45,
        priority=F.col("worth"),
    )
    assert {row.doc_id for row in collect_plan(plan) if row.copies} == expected


@pytest.mark.parametrize("priority", [-1.0, math.nan])
def test_rejects_negative_or_nan_priority(spark, priority):
    docs = make_documents_df(spark, [(1, "word", "only")], DOCUMENTS_SCHEMA)
    with pytest.raises(Exception, match="finite and not negative"):
        mixing.plan_mix(
            docs,
            make_documents_df(spark, [("only", 1.0)], WEIGHTS_SCHEMA),
            priority=F.lit(priority),
        )


def test_null_id_rows_are_sampled_individually(spark):
    docs = make_documents_df(
        spark, [(None, f"text {i}", "only") for i in range(200)], DOCUMENTS_SCHEMA
    )
    plan = collect_plan(mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)))
    assert Counter(row.copies for row in plan) == {1: 100, 2: 100}


def test_edge_case_rows(spark):
    rows = [
        (1, None, "empty"),
        (2, " \t", "empty"),
        (3, "a b", None),
        (3, "a b", None),
        (None, "a b", None),
    ]
    rows += [(4, "word " * 300_000, "long"), (5, "a b c", "unlisted")]
    docs = make_documents_df(spark, rows, DOCUMENTS_SCHEMA).selectExpr(
        "*", "'s' AS size", "'d' AS document"
    )
    plan = mixing.plan_mix(
        docs,
        make_documents_df(
            spark, [("empty", 1.0), (None, 1.0), ("long", 1.0)], WEIGHTS_SCHEMA
        ),
        3.0,
    )
    expected = [
        (1, "empty", 0, 0, 0.0, 0),
        (2, "empty", 0, 0, 0.0, 0),
        *[(3, None, 2, 5, 10.0, 2)] * 2,
    ]
    expected += [
        (None, None, 1, 5, 10.0, 2),
        (4, "long", 300_000, 300_000, 6e5, 2),
        (5, "unlisted", 3, 3, 0.0, 0),
    ]
    assert sorted_rows(collect_plan(plan)) == sorted_rows(expected)
    mixed_df = mixing.apply_mix_plan(plan)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {3: 4, None: 2, 4: 2}


def test_empty_input(spark):
    docs = make_documents_df(spark, [], DOCUMENTS_SCHEMA)
    assert mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs)).collect() == []


def test_query_allocates_full_budget(spark, data_dir):
    rows = queries.source_mix(spark, data_dir).collect()
    assert_near_targets(rows)
    assert sum({row.source: row.target for row in rows}.values()) == pytest.approx(
        1.5 * sum(row.size for row in rows)
    )
    assert all(row.taken == row.size * row.copies for row in rows)
