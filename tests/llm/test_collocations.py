"""Test collocation mining against Python and SQL reference implementations, using synthetic texts."""

import re
from collections import Counter, defaultdict

import pytest

from tests.llm.support import sorted_rows, make_documents_df, run_duckdb_query
from tests.support.spark import override_conf
from touchline.llm import collocations, queries, sql, stripes
from touchline.sources.tables import create_small_df

DOCUMENTS_SCHEMA = "lang string, text string"


def brute_force_collocations(rows, max_words=5, min_count=3, percent=100):
    counts_by_lang = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(
            r"[.,;:!?\n-\r]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", clause))
            ngrams = (
                words[i : i + k]
                for k in range(1, max_words + 1)
                for i in range(len(words) - k + 1)
            )
            counts_by_lang["und" if lang is None else lang].update(ngrams)
    results = []
    for lang, freqs in counts_by_lang.items():
        total_words = sum(count for words, count in freqs.items() if len(words) == 1)
        candidates = {
            words: f" {' '.join(words)} "
            for words, count in freqs.items()
            if len(words) > 1 and count >= min_count
        }
        for words, phrase in candidates.items():
            count, superphrases = freqs[words], [
                other
                for other, other_phrase in candidates.items()
                if phrase in other_phrase != phrase
            ]
            if not any(100 * freqs[other] >= percent * count for other in superphrases):
                score, k = min(
                    (
                        1000
                        * count
                        * total_words
                        // (freqs[words[:k]] * freqs[words[k:]]),
                        k,
                    )
                    for k in range(1, len(words))
                )
                results.append(
                    (
                        lang,
                        phrase[1:-1],
                        count,
                        freqs[words[:k]],
                        freqs[words[k:]],
                        total_words,
                        score,
                    )
                )
    return results


def random_rows(rng):
    terms = [
        "a",
        "A",
        "b",
        "c",
        "É",
        "é",
        "New York",
        "as soon as we can go",
        "x\u00a0y",
        "und",
    ]
    terms += [f"rare{i}" for i in range(40)]
    separators = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\x0b", "?!"]
    weights = [20] * 10 + [1] * 40
    texts = [
        "".join(
            term + rng.choice(separators) for term in rng.choices(terms, weights, k=30)
        )
        for _ in range(60)
    ]
    rows = [(rng.choice(["en", "en", "und", None, ""]), text) for text in texts]
    return rows + rows[:5] + [("en", None), ("fr", ""), ("de", " . "), ("it", "solo")]


def test_drops_subsumed_phrase_and_scores_by_weakest_split(spark):
    rows = [("en", "New York City. New York City, new york; new ideas in the city")]
    assert sorted_rows(
        collocations.mine_collocations(
            make_documents_df(spark, rows, DOCUMENTS_SCHEMA), min_count=2
        )
    ) == [
        ("en", "new york city", 2, 3, 3, 13, 2888),
        ("en", "new york", 3, 4, 3, 13, 3250),
    ]


@pytest.mark.parametrize(
    "max_words, percent, per_segment", [(5, 100, 1 << 16), (3, 60, 2)]
)
def test_random_texts_match_brute_force(
    spark, chance, monkeypatch, max_words, percent, per_segment
):
    monkeypatch.setattr(stripes, "BUCKETS_PER_HOP", 16)
    rows = random_rows(chance)
    with override_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = collocations.mine_collocations(
            make_documents_df(spark, rows, DOCUMENTS_SCHEMA),
            max_words,
            3,
            percent,
            per_segment,
        )
    assert sorted_rows(result_df) == sorted_rows(
        brute_force_collocations(rows, max_words, 3, percent)
    )


def test_saturated_sketch_preserves_results_and_ties_break_by_count_then_phrase(
    spark, chance, monkeypatch
):
    monkeypatch.setattr(stripes, "MAX_SKETCH_SLOTS", 4)
    rows = random_rows(chance) + [("nl", "b b2. a a2. é e2. z z2. " * 3)]
    result_df = collocations.mine_collocations(
        make_documents_df(spark, rows, DOCUMENTS_SCHEMA), min_count=3, per_segment=16
    )
    by_lang = defaultdict(list)
    for lang, *rest in sorted(
        brute_force_collocations(rows), key=lambda row: (-row[6], -row[2], row[1])
    ):
        by_lang[lang].append((lang, len(by_lang[lang]) + 1, *rest))
    assert sorted_rows(collocations.top_collocations(result_df, 9)) == sorted_rows(
        [row for ranked in by_lang.values() for row in ranked[:9]]
    )


def test_hot_prefix_stripe_is_split_into_small_segments(spark):
    docs = make_documents_df(
        spark, [("en", f"the w{i}") for i in range(2000)], DOCUMENTS_SCHEMA
    )
    segments = (
        stripes.count_stripes(docs, 2, 1, per_segment=50)
        .filter("prefix = 'the'")
        .collect()
    )
    assert sum(row.total for row in segments) == 2000
    assert max(len(row.extensions) for row in segments) < 100


def test_scores_are_exact_beyond_64_bits(spark):
    total_words = 9 * 10**15 + 7
    left_count = 3 * 10**14 + 1
    right_count = 7 * 10**13 + 3
    phrase_count = 10**13 + 9
    rows = [
        ("en", "", total_words, []),
        ("en", "x", left_count, [("y", phrase_count)]),
        ("en", "y", right_count, []),
    ]
    stripes_df = create_small_df(
        spark,
        rows,
        "lang string, prefix string, total long, extensions map<string, long>",
    )
    score = 1000 * phrase_count * total_words // (left_count * right_count)
    assert sorted_rows(collocations.score_phrases(stripes_df)) == [
        ("en", "x y", phrase_count, left_count, right_count, total_words, score)
    ]


def test_long_text_column_name_collisions_and_empty_input(spark):
    rows = [("en", "ho " * 300_000)]
    docs = make_documents_df(
        spark, [(*rows[0], "x", 1)], f"{DOCUMENTS_SCHEMA}, phrase string, key int"
    )
    assert sorted_rows(collocations.mine_collocations(docs)) == sorted_rows(
        brute_force_collocations(rows)
    )
    assert (
        collocations.top_collocations(
            collocations.mine_collocations(docs.limit(0))
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    larger_data_dir = data_dir.replace("sf0.001", "sf0.01")
    expected = [
        tuple(row.values())
        for row in run_duckdb_query(larger_data_dir, sql.TOP_PHRASES)
    ]
    assert expected and sorted_rows(
        queries.top_phrases(spark, larger_data_dir)
    ) == sorted_rows(expected)
