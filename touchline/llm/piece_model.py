"""Parse SentencePiece BPE model files."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

from touchline.errors import DataQualityError

SPACE_MARK = "\u2581"
# Piece types and field numbers from SentencePiece's published protobuf schema. Only the fields read here are listed.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_BPE_MODEL_TYPE = 2


class PieceModel(NamedTuple):
    """A SentencePiece vocabulary, with the whitespace marker (U+2581) represented as a plain space.

    ``ids`` and ``scores`` cover the pieces that BPE merges can produce. ``whole_ids`` covers the user-defined pieces,
    which are never merged and are ``protected`` from normalization. ``surfaces`` holds the decoded bytes of each ID.
    With byte fallback enabled, ``byte_ids`` maps each byte value to an ID for encoding out-of-vocabulary characters.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    surfaces: list[bytes]
    kinds: list[int]
    byte_ids: list[int]
    begin_id: int
    end_id: int
    leading_space: bool
    squeezes_spaces: bool
    character_map: bytes
    whole_ids: dict[str, int]
    protected: list[str]


def parse_model(content: bytes) -> PieceModel:
    """Parse the contents of a ``.model`` file. Raise ``DataQualityError`` if the model cannot be applied exactly."""
    sections = list(_iter_proto_fields(content))
    trainer, normalizer, denormalizer = (
        _merge_sections(sections, field)
        for field in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    entries = [
        dict(_iter_proto_fields(entry)) for field, entry in sections if field == _PIECE
    ]
    texts = [entry[_TEXT].decode() for entry in entries]
    kinds = [entry.get(_KIND, NORMAL) for entry in entries]
    unsupported = {
        "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "maps characters after decoding": denormalizer.get(_CHARACTER_MAP),
        "does not mark spaces before words": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_MARK_SPACES, True),
        "has unused pieces": UNUSED in kinds,
    }
    if reasons := [reason for reason, applies in unsupported.items() if applies]:
        raise DataQualityError(
            f"This SentencePiece model cannot be used: it {' and '.join(reasons)}."
        )

    ids = {
        text.replace(SPACE_MARK, " "): piece_id
        for piece_id, text in enumerate(texts)
        if kinds[piece_id] == NORMAL
    }
    user_defined = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if kinds[piece_id] == USER_DEFINED
    }
    byte_ids = (
        [texts.index(f"<0x{value:02X}>") for value in range(256)]
        if trainer.get(_BYTE_FALLBACK)
        else []
    )
    surfaces = {
        piece_id: piece.replace(SPACE_MARK, " ").encode()
        for piece, piece_id in [*ids.items(), *user_defined.items()]
    }
    surfaces |= {piece_id: bytes([value]) for value, piece_id in enumerate(byte_ids)}
    surfaces[kinds.index(UNKNOWN)] = trainer.get(_UNKNOWN_SURFACE, " \u2047 ".encode())
    return PieceModel(
        ids=ids,
        scores={
            piece: struct.unpack("<f", entries[piece_id].get(_SCORE, bytes(4)))[0]
            for piece, piece_id in ids.items()
        },
        surfaces=[surfaces.get(piece_id, b"") for piece_id in range(len(entries))],
        kinds=kinds,
        byte_ids=byte_ids,
        begin_id=texts.index(trainer.get(_BEGIN_PIECE, b"<s>").decode()),
        end_id=texts.index(trainer.get(_END_PIECE, b"</s>").decode()),
        leading_space=bool(normalizer.get(_LEADING_SPACE, True)),
        squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        character_map=normalizer.get(_CHARACTER_MAP, b""),
        # SentencePiece escapes spaces before matching, so a piece that contains a literal space can never match.
        whole_ids={
            text.replace(SPACE_MARK, " "): piece_id
            for text, piece_id in user_defined.items()
            if " " not in text
        },
        protected=list(user_defined),
    )


def _merge_sections(
    sections: list[tuple[int, bytes]], field_number: int
) -> dict[int, int | bytes]:
    """Return the fields of an embedded message. If it occurs more than once, later values override earlier ones."""
    return dict(
        _iter_proto_fields(
            b"".join(section for field, section in sections if field == field_number)
        )
    )


def _iter_proto_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, start = (
                _read_varint(message, position)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, position)
            )
            value = message[start : start + size]
            position = start + size
        yield tag >> 3, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value = 0
    for index, byte in enumerate(message[start : start + 10]):
        value |= (byte & 127) << 7 * index
        if byte < 128:
            return value, start + index + 1
    raise DataQualityError("This is not a SentencePiece model file.")
