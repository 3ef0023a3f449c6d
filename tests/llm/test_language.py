"""Tests for language identification, using synthetic languages: random words over different alphabets."""

import random
from collections import Counter
from itertools import product
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    sorted_rows,
    make_documents_df,
    random_words,
    run_duckdb_query,
)
from touchline.llm import language, queries

ALPHABETS = {"aa": "abcdefgh", "ee": "efghijkl", "cy": "абвгдежз"}
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def random_text(rng, lang, num_words):
    return " ".join(random_words(rng, num_words, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, random_text(rng, lang, 300), lang) for lang in ALPHABETS for _ in range(40)
    ]
    return language.fit_language_model(
        make_documents_df(
            spark, [*rows, (1, None, "aa"), (2, "xyz", None)], LABELLED_SCHEMA
        ),
        30,
    )


def test_viterbi_finds_highest_scoring_path():
    lengths = np.int64([3, 0, 6, 1, 6, 5])
    penalty = 1.5
    scores = (
        np.random.default_rng(0).normal(0, 2, (lengths.sum(), 3)).astype(np.float32)
    )
    offsets = lengths.cumsum()[:-1]
    for doc_scores, path in zip(
        np.split(scores, offsets),
        np.split(language.viterbi_decode(scores, lengths, penalty), offsets),
    ):
        path_scores = {
            states: sum(doc_scores[step] for step in enumerate(states))
            - penalty * np.count_nonzero(np.diff(states))
            for states in product(range(3), repeat=len(doc_scores))
        }
        assert tuple(path) == max(path_scores, key=path_scores.get)


def test_paragraphs_get_spans_but_isolated_foreign_word_does_not(spark, model, chance):
    first = f"{random_text(chance, 'aa', 60)} abcd "
    second = f"ijkl {random_text(chance, 'ee', 20)}\n"
    third = "где"
    texts = {1: first + second + third, 2: f"{first}ijkl {first}"}
    predictions = {
        row.doc_id: row
        for row in language.identify_languages(
            make_documents_df(spark, texts), model
        ).collect()
    }
    boundaries = np.cumsum([0, len(first), len(second), len(third)]).tolist()
    assert list(map(tuple, predictions[1].lang_spans)) == list(
        zip(boundaries, boundaries[1:], ["aa", "ee", "cy"])
    )
    assert predictions[1].lang_pred == "aa"
    assert predictions[1].score == pytest.approx(
        sum(map(str.isalpha, first)) / sum(map(str.isalpha, texts[1]))
    )
    assert list(map(tuple, predictions[2].lang_spans)) == [(0, len(texts[2]), "aa")]


def test_words_split_at_script_boundaries(spark, model, chance):
    unspaced = random_text(chance, "cy", 100).replace(" ", "")
    predictions_df = language.identify_languages(
        make_documents_df(spark, {1: f"ab A-{unspaced}", 2: "где abc"}), model
    )
    first, second = predictions_df.orderBy("doc_id").collect()
    assert list(map(tuple, first.lang_spans)) == [
        (0, 5, "aa"),
        (5, 5 + len(unspaced), "cy"),
    ]
    assert (first.lang_pred, first.score) == (
        "cy",
        pytest.approx(len(unspaced) / (len(unspaced) + 3)),
    )
    assert second.lang_pred == "aa", "a tie goes to the first language"


def test_duplicate_texts_do_not_change_model(spark, chance):
    docs = make_documents_df(
        spark,
        [
            (0, random_text(chance, lang, 20), lang)
            for lang in ALPHABETS
            for _ in range(7)
        ],
        LABELLED_SCHEMA,
    )
    duplicates_df = spark.range(500_000).select(
        "id", *map(F.lit, docs.select("text", "lang").first())
    )
    baseline_model, model_with_duplicates = (
        language.fit_language_model(df, 5) for df in (docs, docs.union(duplicates_df))
    )
    assert all(map(np.array_equal, baseline_model, model_with_duplicates))


def test_distinguishes_hundreds_of_languages(spark):
    rows = [(n, " ".join([chr(0x4E00 + n) * 3] * 5), f"l{n}") for n in range(300)]
    docs = make_documents_df(spark, rows, LABELLED_SCHEMA)
    predictions_df = language.identify_languages(
        docs, language.fit_language_model(docs)
    )
    assert predictions_df.filter("lang = lang_pred").count() == 300


def test_spans_match_reference_naive_bayes_and_viterbi(spark, chance):
    def char_ngrams(word):
        return [
            *word,
            *(
                f" {word} "[i : i + n]
                for n in (2, 3, 4)
                for i in range(len(word) + 3 - n)
            ),
        ]

    vocabulary = {
        lang: random_words(chance, 25, "abcdef") for lang in ("xx", "yy", "zz")
    }
    counts = {
        lang: Counter(ngram for word in words for ngram in char_ngrams(word))
        for lang, words in vocabulary.items()
    }

    def predict_labels(words):
        paths = {lang: (0, []) for lang in counts}
        for word in words:
            log_probs = {
                lang: sum(
                    log(freqs[ngram] / freqs.total() + 1e-7)
                    for ngram in char_ngrams(word)
                )
                / 4
                for lang, freqs in counts.items()
            }
            best_score, best_path = max(paths.values())
            paths = {
                lang: max(
                    paths[lang],
                    (best_score - language.SWITCH_PENALTY - 1e-6, best_path),
                )
                for lang in counts
            }
            emissions = {
                lang: max(log_probs[lang] - max(log_probs.values()), -6)
                for lang in counts
            }
            paths = {
                lang: (score + emissions[lang], [*path, lang])
                for lang, (score, path) in paths.items()
            }
        return max(paths.values())[1]

    doc_specs = [
        zip((main, inserted, main, trailing), (9, 1, 7, 4))
        for main, inserted, trailing in product(vocabulary.values(), repeat=3)
    ]
    texts = [
        [word for words, n in spec for word in chance.choices(words, k=n)]
        for spec in doc_specs
    ]
    labelled_df = make_documents_df(
        spark,
        [(0, " ".join(words), lang) for lang, words in vocabulary.items()],
        LABELLED_SCHEMA,
    )
    docs = make_documents_df(spark, dict(enumerate(map(" ".join, texts))))
    for row in language.identify_languages(
        docs, language.fit_language_model(labelled_df)
    ).collect():
        actual = [
            lang
            for start, end, lang in row.lang_spans
            for _ in row.text[start:end].split()
        ]
        assert actual == predict_labels(row.text.split())


def test_edge_case_rows(spark, model, chance):
    valid_text = random_text(chance, "ee", 30)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 ?! \x00😀"),
        (4, "日本語"),
        (5, valid_text),
        (5, valid_text),
        (None, valid_text),
    ]
    docs = make_documents_df(
        spark, [*rows, (6, random_text(chance, "cy", 60_000))]
    ).selectExpr("*", "'s' AS score", "0 AS lang")
    predictions_df = language.identify_languages(docs, model).selectExpr(
        "doc_id", "lang_pred", "round(score, 3)"
    )
    expected = [
        (1, "und", 0.0),
        (2, "und", 0.0),
        (3, "und", 0.0),
        (5, "ee", 1.0),
        (5, "ee", 1.0),
        (None, "ee", 1.0),
    ]
    assert sorted_rows(
        predictions_df.filter("doc_id IS DISTINCT FROM 4")
    ) == sorted_rows([*expected, (6, "cy", 1.0)])
    _, predicted_lang, score = predictions_df.filter("doc_id = 4").first()
    assert predicted_lang in ALPHABETS and score == 0
    filtered_df = language.filter_by_language_score(docs, model)
    assert sorted_rows(filtered_df.drop("text")) == sorted_rows(
        [(doc_id, "s", 0) for doc_id in (5, 5, None, 6)]
    )


def test_untrained_model_predicts_und_and_does_not_filter_by_language(spark, model):
    untrained_model = language.fit_language_model(
        make_documents_df(spark, [], LABELLED_SCHEMA)
    )
    docs = make_documents_df(spark, {1: "abc", 2: "12"})
    assert {
        row.lang_pred
        for row in language.identify_languages(docs, untrained_model).collect()
    } == {"und"}
    assert sorted_rows(language.filter_by_language_score(docs, untrained_model)) == [
        (1, "abc")
    ]
    assert (
        language.identify_languages(make_documents_df(spark, []), model).collect() == []
    )


def test_held_out_accuracy(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in run_duckdb_query(data_dir, "FROM documents")
    }
    predictions = queries.predicted_languages(spark, data_dir).collect()
    held_out = [row for row in predictions if row.held_out]
    assert (
        len(predictions) == len(labels)
        and 0.15 < len(held_out) / len(predictions) < 0.35
    )
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.98 * len(
        held_out
    )
    assert all(0 <= row.score <= 1 for row in predictions)
