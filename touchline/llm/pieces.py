"""SentencePiece encoding and decoding that matches the output of the reference library.

Texts are not shuffled; only the vocabulary is broadcast. Each task splits its texts at boundaries that
no piece can span, then encodes each distinct segment once with a backtracking tokenizer.
"""

import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.arrays import lengths_to_offsets, concat_ranges
from touchline.llm.backtracking import BacktrackingTokenizer, index_pieces
from touchline.llm.batches import (
    to_binary_array,
    flatten_bytes,
    chunk_slices,
    slices_by_size,
)
from touchline.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
    parse_model,
)
from touchline.llm.piece_text import (
    Normalizer,
    decode_utf8,
    build_longest_match_pattern,
)
from touchline.llm.tokens import resolve_tokenizer_file

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"
_PORTION_BYTES, _PORTION_IDS = 1 << 20, 1 << 19
_REMEMBERED_SEGMENTS = 1 << 18
_LONGEST_REMEMBERED = 64


def broadcast_piece_model(
    spark: SparkSession, model_file: str | None = None
) -> Broadcast:
    """Load, index and broadcast a model. Defaults to the model in the ``TOKENIZER_DIR`` directory."""
    model = parse_model(
        resolve_tokenizer_file(model_file, DEFAULT_MODEL_FILE).read_bytes()
    )
    return spark.sparkContext.broadcast((tuple(model), index_pieces(model.scores)))


def encode_texts(
    docs: DataFrame, model: Broadcast, begin: bool = True, end: bool = True
) -> DataFrame:
    """Tokenize the full ``text`` into ``token_ids``, adding a BOS ID if ``begin`` is set and an EOS ID if ``end`` is.

    Null or empty text produces no other IDs. Out-of-vocabulary characters fall back to byte IDs, invalid UTF-8
    bytes are treated as U+FFFD, and strings such as ``</s>`` are treated as plain text. Ties between merge scores
    are broken leftmost first. A very long text is encoded by a single task in linear time and memory.

    The model's settings apply: it may first map characters and collapse spaces, and its user-defined pieces are
    never split. Without byte fallback, a run of out-of-vocabulary characters produces a single unknown ID.

    Rows are encoded independently, including duplicates. Other columns pass through; ``token_ids`` is overwritten.
    """

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields, index = model.value
        encoder = _Encoder(PieceModel(*fields), index, begin, end)
        for texts in batches:
            yield pa.concat_arrays(
                [
                    encoder.encode(texts[chunk])
                    for chunk in chunk_slices(texts, _PORTION_BYTES)
                ]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for every expression that reads the IDs.
    return docs.withColumn(
        "token_ids", encode.asNondeterministic()(F.col("text").cast("binary"))
    )


def decode_ids(df: DataFrame, model: Broadcast) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column.

    This inverts ``encode_texts``, except that normalization is not reversed and whitespace markers decode to spaces.
    Control IDs produce no output, and invalid UTF-8 bytes decode to U+FFFD. Null or out-of-range IDs decode as the
    unknown piece. A null or empty list produces an empty string, and long lists are not truncated. Rows are
    decoded independently. Other columns pass through; ``text`` is overwritten.
    """

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(PieceModel(*model.value[0]))
        for id_lists in batches:
            sizes = id_lists.value_lengths().fill_null(0).to_numpy()
            yield pa.concat_arrays(
                [
                    decoder.decode(id_lists[chunk])
                    for chunk in slices_by_size(sizes, _PORTION_IDS)
                ]
            )

    return df.withColumn("text", decode(F.col("token_ids")))


class _Encoder:
    def __init__(self, model: PieceModel, index: tuple, begin: bool, end: bool):
        self._model = model
        self._backtracker = BacktrackingTokenizer(model.scores, *index)
        self._opening = array("i", [model.begin_id] * begin)
        self._closing = array("i", [model.end_id] * end)
        self._remembered_ids = lru_cache(_REMEMBERED_SEGMENTS)(self._ids)
        self._normalizer = (
            Normalizer(model) if model.character_map or model.squeezes_spaces else None
        )
        self._whole_piece = re.compile(build_longest_match_pattern(model.whole_ids))
        self._unknown = model.kinds.index(UNKNOWN)
        # Never split inside a UTF-8 character, or between two bytes that are adjacent in any piece.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in model.ids | model.whole_ids),
            np.uint8,
        )
        self._separable[piece_bytes[:-1], piece_bytes[1:]] = False

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(self._normalized(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = to_binary_array(data, boundaries).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        ids = [
            (
                self._remembered_ids(segment)
                if len(segment) <= _LONGEST_REMEMBERED
                else self._ids(segment)
            )
            for segment in distinct
        ]

        encoded_segments = pa.array(ids, pa.binary()).take(segments.indices)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(
                np.searchsorted(boundaries, offsets), encoded_segments
            ),
            b"",
        )
        data, offsets = flatten_bytes(
            pc.binary_join_element_wise(
                bytes(self._opening), joined, bytes(self._closing), b""
            )
        )
        return self._lists(offsets // 4, data.view(np.int32))

    def _lists(self, row_offsets: np.ndarray, ids: np.ndarray) -> pa.Array:
        """Split the IDs into one list per row, collapsing each run of unknown IDs into one, even across segments."""
        if self._model.byte_ids:
            return pa.ListArray.from_arrays(row_offsets, ids)
        repeats = np.setdiff1d(
            np.flatnonzero((ids[:-1] == self._unknown) & (ids[1:] == self._unknown))
            + 1,
            row_offsets,
        )
        return pa.ListArray.from_arrays(
            row_offsets - np.searchsorted(repeats, row_offsets), np.delete(ids, repeats)
        )

    def _normalized(self, texts: pa.Array) -> pa.Array:
        if self._normalizer:
            return pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.large_string()
            )
        texts = pc.replace_substring(texts.cast(pa.binary()), SPACE_MARK, " ")
        if not self._model.leading_space:
            return texts
        return pc.if_else(
            pc.equal(texts, b""), texts, pc.binary_join_element_wise(b" ", texts, b"")
        )

    def _ids(self, segment: bytes) -> bytes:
        user_defined_ids = self._model.whole_ids
        ids = array("i")
        for span in filter(None, self._whole_piece.split(decode_utf8(segment))):
            ids.extend(
                [user_defined_ids[span]]
                if span in user_defined_ids
                else self._merged_ids(span)
            )
        return ids.tobytes()

    def _merged_ids(self, text: str) -> Iterator[int]:
        piece_ids = self._model.ids
        byte_ids = self._model.byte_ids
        for piece in self._backtracker.split(text):
            if piece in piece_ids:
                yield piece_ids[piece]
            elif byte_ids:
                yield from (
                    byte_ids[byte] for byte in piece.replace(" ", SPACE_MARK).encode()
                )
            else:
                yield self._unknown


class _Decoder:
    def __init__(self, model: PieceModel):
        self._kinds = np.int8(model.kinds)
        self._unknown = model.kinds.index(UNKNOWN)
        strip_leading_space = model.leading_space or model.squeezes_spaces
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if kind in (NORMAL, USER_DEFINED) and strip_leading_space
                else surface
            )
            for surface, kind in zip(model.surfaces, model.kinds)
        ]
        # When spaces are collapsed, a lone space does not count as the start of the text, so the next piece is stripped too.
        self._opens = (
            np.array(list(map(bool, initial_surfaces)))
            if model.squeezes_spaces
            else self._kinds != CONTROL
        )
        self._surfaces = pa.array(
            [*model.surfaces, *initial_surfaces], pa.large_binary()
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((0 <= ids) & (ids < len(self._kinds)), ids, self._unknown)
        kinds = self._kinds[ids]
        row_offsets = lengths_to_offsets(
            id_lists.value_lengths().fill_null(0).to_numpy()
        )
        start_candidates = np.append(np.flatnonzero(self._opens[ids]), len(ids))
        text_starts = start_candidates[
            np.searchsorted(start_candidates, row_offsets[:-1])
        ]
        ids[
            concat_ranges(
                row_offsets[:-1],
                np.minimum(text_starts + 1, row_offsets[1:]) - row_offsets[:-1],
            )
        ] += len(self._kinds)
        data, offsets = flatten_bytes(self._surfaces.take(ids))

        # Bytes separated by a control ID must not be decoded as a single character.
        boundaries = np.union1d(
            row_offsets,
            np.flatnonzero((kinds[:-1] == BYTE) & (kinds[1:] == CONTROL)) + 1,
        )
        spans = pa.array(
            map(decode_utf8, to_binary_array(data, offsets[boundaries]).to_pylist()),
            pa.string(),
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(np.searchsorted(boundaries, row_offsets), spans),
            "",
        )
