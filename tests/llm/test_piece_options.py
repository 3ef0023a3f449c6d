"""Test non-default SentencePiece model options against the reference library, using synthetic models and texts."""

import os
import struct
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql import functions as F

from tests.llm.support import make_documents_df
from touchline.errors import DataQualityError
from touchline.llm import pieces
from touchline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    UNKNOWN,
    UNUSED,
    USER_DEFINED,
    parse_model,
)
from touchline.llm.piece_text import Normalizer

USER_DEFINED_PIECES = ["<turn>", "<turn>user", "\n", "he", "▁▁▁", "▁<b>", "ﬁx", "x  y"]
FRAGMENTS = [
    *USER_DEFINED_PIECES,
    *"abet  \t\r\0\x01▁\u00a0\u200b\u3000\ufffd",
    "the",
    " then",
    "<turn",
    "ﬁ",
    "e\u0301",
    "\u0301",
    "Ｆｕｌｌ",
    "㌔",
    "¨",
    "ｶﾞ",
    "\u1100\u1161",
    "𠀋",
    "🙂",
    "½",
    "<s>",
]
TOKENIZER_OPTIONS = {
    "defaults of the trainer": {
        "rules": "nmt_nfkc",
        "squeeze": True,
        "fallback": False,
    },
    "user-defined pieces": {"defined": USER_DEFINED_PIECES},
    "everything": {
        "rules": "nmt_nfkc_cf",
        "squeeze": True,
        "defined": USER_DEFINED_PIECES,
    },
    "mapping alone": {"rules": "nmt_nfkc"},
    "no leading space": {
        "squeeze": True,
        "leading": False,
        "fallback": False,
        "defined": USER_DEFINED_PIECES,
    },
}


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value & 127 | 128]) + encode_varint(value >> 7)
    )


def field(field_number: int, value: int | float | bytes) -> bytes:
    if isinstance(value, bytes):
        return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return encode_varint(field_number << 3) + encode_varint(value)


def encode_piece_entry(text: str, piece_type: int, score: float = 0.0) -> bytes:
    return field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))


@pytest.fixture(scope="module")
def variant():
    """Return a factory for serialized models built from the public vocabulary's first merges and single characters."""
    base_model = sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"]) / pieces.DEFAULT_MODEL_FILE)
    )
    scored_pieces = [
        (base_model.id_to_piece(piece_id), base_model.get_score(piece_id))
        for piece_id in range(259, len(base_model))
    ]
    vocab_subset = scored_pieces[:2000] + [
        (text, score)
        for text, score in scored_pieces[2000:]
        if len(text) == 1 and text <= "▁"
    ]

    def build_model(
        rules=None, squeeze=False, leading=True, fallback=True, defined=()
    ) -> bytes:
        proto = (
            encode_piece_entry("<unk>", UNKNOWN)
            + encode_piece_entry("<s>", CONTROL)
            + encode_piece_entry("</s>", CONTROL)
        )
        proto += b"".join(encode_piece_entry(text, USER_DEFINED) for text in defined)
        proto += b"".join(
            encode_piece_entry(f"<0x{value:02X}>", BYTE)
            for value in range(256 * fallback)
        )
        proto += b"".join(
            encode_piece_entry(text, NORMAL, score)
            for text, score in vocab_subset
            if text not in defined
        )
        proto += field(2, field(3, 2) + field(35, fallback))
        if rules:
            proto += sentencepiece.SentencePieceNormalizer(
                rule_name=rules
            ).serialized_model_proto()
        return proto + field(3, field(3, leading) + field(4, squeeze) + field(5, True))

    return build_model


@pytest.mark.parametrize("options", TOKENIZER_OPTIONS.values(), ids=TOKENIZER_OPTIONS)
def test_encode_and_decode_match_sentencepiece(
    spark, variant, options, chance, tmp_path
):
    (tmp_path / "own.model").write_bytes(variant(**options))
    reference = sentencepiece.SentencePieceProcessor(str(tmp_path / "own.model"))
    model = pieces.broadcast_piece_model(spark, str(tmp_path / "own.model"))

    fragments = [*map(str.encode, FRAGMENTS), b"\xc3", b"\xa9", b"\xff"]
    texts = [
        None,
        *fragments,
        *(
            b"".join(chance.choices(fragments, k=size))
            for size in [*range(12)] * 300 + [20_000]
        ),
    ]
    docs = make_documents_df(spark, dict(enumerate(texts)), "doc_id long, text binary")
    encoded_df = pieces.encode_texts(
        docs.withColumn("text", F.col("text").cast("string")),
        model,
        begin=False,
        end=False,
    )
    encoded = dict(encoded_df.select("doc_id", "token_ids").collect())
    assert [
        text
        for doc_id, text in enumerate(texts)
        if encoded[doc_id] != reference.encode(text or "")
    ] == []

    candidate_ids = [
        0,
        1,
        2,
        reference.piece_to_id("▁"),
        *range(3, 11),
        *reference.encode("the é🙂 a"),
    ]
    id_lists = [
        *encoded.values(),
        *(chance.choices(candidate_ids, k=chance.randrange(6)) for _ in range(3000)),
    ]
    token_ids_df = make_documents_df(
        spark, dict(enumerate(id_lists)), "doc_id long, token_ids array<int>"
    )
    decoded = dict(
        pieces.decode_ids(token_ids_df, model).select("doc_id", "text").collect()
    )
    assert [
        ids
        for doc_id, ids in enumerate(id_lists)
        if decoded[doc_id] != (reference.decode(ids) if ids else "")
    ] == []


def test_character_normalization_matches_sentencepiece(variant):
    proto = variant(rules="nmt_nfkc_cf", squeeze=True)
    text = "".join(
        chr(code_point)
        for code_point in range(0x30000)
        if not 0xD800 <= code_point <= 0xDFFF
    )
    expected = (
        sentencepiece.SentencePieceProcessor(model_proto=proto)
        .normalize(text)
        .split("▁")
    )
    assert (
        Normalizer(parse_model(proto)).normalize(text.encode()).split(" ") == expected
    )


@pytest.mark.parametrize(
    "addition, reason",
    [
        (encode_piece_entry("zzz", UNUSED), "unused pieces"),
        (field(2, field(24, True)), "spaces before words"),
        (field(5, field(2, b"x")), "after decoding"),
    ],
)
def test_unsupported_options_raise_descriptive_errors(variant, addition, reason):
    with pytest.raises(DataQualityError, match=reason):
        parse_model(variant() + addition)
