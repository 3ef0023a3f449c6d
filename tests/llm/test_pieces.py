"""Test SentencePiece encoding and decoding against the reference library.

The edge-case texts and small vocabularies are synthetic.
"""

import hashlib
import os
import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.support import (
    sorted_rows,
    make_documents_df,
    random_words,
    run_duckdb_query,
)
from touchline.errors import DataQualityError, MissingInputError
from touchline.llm import pieces, queries
from touchline.llm.backtracking import (
    BacktrackingTokenizer,
    index_pieces,
    merge_by_score,
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "  ",
    "a",
    " a",
    "a ",
    " " * 45 + "x" + " " * 17,
    "\n\t\r\n",
    "\0a\0",
    "\u2581",
    "a\u2581\u2581b",
    "<s></s><unk><0x41>",
    "12345.678",
    "naïve Ünïcödé",
    "e\u0301",
    "日本語のテキスト𠀋",
    "🙂👩‍👩‍👧",
    "\ufffd\ufeff",
    "=" * 1000,
    "ab" * 30_000,
    "supercalifragilistic" * 2000,
    "word, " * 200_000,
]


@pytest.fixture(scope="module")
def model_file() -> Path:
    return Path(os.environ["TOKENIZER_DIR"]) / pieces.DEFAULT_MODEL_FILE


@pytest.fixture(scope="module")
def library(model_file):
    return sentencepiece.SentencePieceProcessor(model_file=str(model_file))


@pytest.fixture(scope="module")
def model(spark):
    return pieces.broadcast_piece_model(spark)


@settings(max_examples=400, deadline=None)
@given(
    st.dictionaries(
        st.text("abc", min_size=2, max_size=5), st.integers(-4, 0), min_size=10
    ),
    st.text("abcd"),
)
def test_backtracking_matches_bpe_merge_with_tied_scores_and_unreachable_pieces(
    scores, text
):
    assert BacktrackingTokenizer(scores, *index_pieces(scores)).split(
        text
    ) == merge_by_score(text, scores)


def test_higher_scoring_merge_takes_precedence_over_longest_match():
    scores = {"cd": 0, "ab": -1, "abc": -2}
    assert BacktrackingTokenizer(scores, *index_pieces(scores)).split("abcdabc") == [
        "ab",
        "cd",
        "abc",
    ]


def test_edge_case_and_random_text_round_trips_match_sentencepiece(
    spark, model, library, chance
):
    alphabets = ["ab ", "etaoin  shr", "=-_*# \n", "éüßñаоеи日本🙂 ", "The quick,.0 "]
    texts = EDGE_CASE_TEXTS + [
        "".join(random_words(chance, 30, alphabet)) for alphabet in alphabets * 40
    ]
    encoded_df = pieces.encode_texts(
        make_documents_df(spark, dict(enumerate(texts))), model
    )
    rows = pieces.decode_ids(encoded_df, model).toArrow().to_pylist()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == library.encode(text, add_bos=True, add_eos=True)
        assert (
            row["text"]
            == library.decode(row["token_ids"])
            == text.replace("\u2581", " ")
        )


def test_invalid_utf8_is_replaced_byte_by_byte(spark, model, library):
    invalid_utf8 = [
        b"a\xffb",
        b"\xe2\x82 x",
        b"\x80\x80",
        b"\xed\xa0\x80",
        b"caf\xc3",
        b"\xf0\x9f\xe2\x96\x81",
    ]
    docs = make_documents_df(
        spark, dict(enumerate(invalid_utf8)), "doc_id long, text binary"
    )
    encoded_df = pieces.encode_texts(
        docs.withColumn("text", F.col("text").cast("string")),
        model,
        begin=False,
        end=False,
    )
    assert dict(encoded_df.select("doc_id", "token_ids").collect()) == dict(
        enumerate(map(library.encode, invalid_utf8))
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, model, library, chance):
    byte_token_ids = [
        library.piece_to_id(f"<0x{byte:02X}>") for byte in "é€ \u2581".encode()
    ]
    candidate_ids = [0, 1, 2, *byte_token_ids, *library.encode("  the   cat's é")]
    id_lists = [
        chance.choices(candidate_ids, k=chance.randrange(8)) for _ in range(2000)
    ]
    invalid_rows = [(-1, None), (-2, [None, -5, 10**6])]
    token_ids_df = make_documents_df(
        spark,
        [*enumerate(id_lists), *invalid_rows],
        "doc_id long, token_ids array<int>",
    )
    expected = dict(enumerate(library.decode(ids) if ids else "" for ids in id_lists))
    decoded = dict(
        pieces.decode_ids(token_ids_df, model).select("doc_id", "text").collect()
    )
    assert decoded == expected | {-1: "", -2: library.decode([0, 0, 0])}


def test_handles_duplicate_rows_column_collisions_and_empty_input(
    spark, model, library
):
    schema = "doc_id long, text string, token_ids string, piece int"
    docs = make_documents_df(
        spark, [(None, "Hi", "old", 1)] * 2 + [(1, None, "old", None)], schema
    )
    expected = [(None, "Hi", [1, *library.encode("Hi"), 2], 1)] * 2 + [
        (1, None, [1, 2], None)
    ]
    assert sorted_rows(pieces.encode_texts(docs, model)) == sorted_rows(expected)
    assert (
        pieces.decode_ids(pieces.encode_texts(docs.limit(0), model), model).collect()
        == []
    )
    no_tokens_df = pieces.encode_texts(
        docs.filter("text IS NULL"), model, begin=False, end=False
    )
    assert sorted_rows(pieces.decode_ids(no_tokens_df, model)) == [(1, "", [], None)]


def test_rejects_unsupported_or_missing_model(spark, model_file, tmp_path):
    # A later protobuf field overrides an earlier one, so the appended bytes set the model type to unigram.
    (tmp_path / "unigram.model").write_bytes(
        model_file.read_bytes() + bytes([0x12, 2, 0x18, 1])
    )
    with pytest.raises(DataQualityError, match="merge type"):
        pieces.broadcast_piece_model(spark, str(tmp_path / "unigram.model"))
    with pytest.raises(MissingInputError):
        pieces.broadcast_piece_model(spark, str(tmp_path / "absent.model"))


def test_sample_corpus_digests_match_sentencepiece(spark, data_dir, library):
    expected = []
    for row in run_duckdb_query(
        data_dir, "SELECT doc_id, coalesce(text, '') AS text FROM documents"
    ):
        ids = library.encode(row["text"], add_bos=True, add_eos=True)
        payloads = struct.pack(f"<{len(ids)}I", *ids), library.decode(ids).encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted_rows(queries.piece_round_trips(spark, data_dir)) == sorted_rows(
        expected
    )
