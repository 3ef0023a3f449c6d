from collections import Counter
from functools import partial

import pytest

import corpus_pipeline
from tests.llm.support import make_documents_df, apply_random_edits, random_words
from touchline.errors import MissingInputError
from touchline.llm import queries
from touchline.llm.corpus import settle

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"


def test_each_stage_consumes_previous_stage_output(spark, chance):
    word_lists = [random_words(chance, 200) for _ in range(40)]
    texts = {doc_id: " ".join(words) for doc_id, words in enumerate(word_lists)}
    texts |= {
        40: None,
        41: "",
        42: "1 2 3",
        43: texts[0].replace("a", "A"),
        44: " ".join(apply_random_edits(chance, word_lists[1], 2)),
    }
    rows = [
        (doc_id, text, "xx", ("web", "web", "books", None)[doc_id % 4], None)
        for doc_id, text in texts.items()
    ]
    rows += [rows[5], (None, " ".join(random_words(chance, 20_000)), None, "web", 0)]
    docs = make_documents_df(
        spark, [(*row, "clash", "clash") for row in rows], DOCUMENTS_SCHEMA
    )

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_columns = docs.columns
        docs = settle(stage(spark, docs, ""))
        results[name] = docs.collect()
        assert docs.columns == input_columns or name == "packing"

    pieces = [piece for sequence in results.pop("packing") for piece in sequence.pieces]
    id_counts = {
        name: Counter(row.doc_id for row in rows) for name, rows in results.items()
    }
    assert id_counts["language_id"] == Counter([*range(40), 5, 43, 44, None])
    assert id_counts["exact_dedup"] == Counter([*range(1, 40), 43, 44, None])
    assert id_counts["near_dedup"] == Counter([*range(1, 40), 43, None])
    assert id_counts["source_mix"].keys() <= id_counts["near_dedup"].keys() and set(
        id_counts["source_mix"].values()
    ) == {1, 2}
    assert (
        Counter(piece.doc_id for piece in pieces if piece.token_start == 0)
        == id_counts["source_mix"]
    )


@pytest.mark.parametrize(
    "query", [corpus_pipeline.run, queries.secret_findings, queries.repeated_substrings]
)
def test_tolerates_invalid_utf8(spark, tmp_path, query):
    # The text is deliberately invalid UTF-8.
    corrupt_df = spark.range(1).selectExpr(
        "id AS doc_id", "string(x'6162FF20E282') AS text", "'x' AS lang", "'' AS source"
    )
    corrupt_df.write.parquet(str(tmp_path / "documents.parquet"))
    (row,) = query(spark, str(tmp_path)).collect()
    assert set(row.doc_ids if query is corpus_pipeline.run else [row.doc_id]) == {0}


def test_resumed_run_skips_completed_stages(spark, store, tmp_path, monkeypatch):
    started_stages = []
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def stub_stage(name, spark, docs, directory):
        started_stages.append(name)
        if len(started_stages) == 4:
            raise OSError("simulated stop")
        return docs

    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    original_value = spark.conf.get(conf_key)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(stub_stage, name)) for name in stage_names],
    )
    make_documents_df(spark, {1: "one"}).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    with pytest.raises(OSError, match="simulated stop"):
        corpus_pipeline.run(spark, str(tmp_path), store)
    corpus_pipeline.run(spark, str(tmp_path), store)
    assert (
        started_stages == stage_names[:4] + stage_names[3:]
        and spark.conf.get(conf_key) == original_value
    )
    make_documents_df(spark, {2: "two"}).write.parquet(
        str(tmp_path / "documents.parquet"), mode="append"
    )
    assert corpus_pipeline.run(spark, str(tmp_path), store).count() == 2

    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    with pytest.raises(MissingInputError):
        corpus_pipeline.run(spark, str(tmp_path))
    assert started_stages[6:] == stage_names


def test_empty_corpus_returns_no_sequences(spark, tmp_path):
    make_documents_df(spark, [], DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
