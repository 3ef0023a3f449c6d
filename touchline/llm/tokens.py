"""Tokenize text with a public byte-level BPE vocabulary, which is read on the driver."""

import base64
import os
import re
from collections.abc import Iterator
from itertools import cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from touchline.errors import MissingInputError
from touchline.llm.arrays import lengths_to_offsets, concat_ranges
from touchline.llm.batches import to_binary_array, flatten_bytes

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_RANKS_FILE = "byte_bpe_50k.tiktoken"
# The published pre-tokenization regex that these vocabularies apply before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# A long whitespace run would overflow the regex engine's stack. This pattern matches the same part of the run.
_SPACE, _LONG_RUN = r"[^\S\x1c-\x1f]", 1 << 14
_LONG_WHITESPACE_PATTERN = re.compile(
    rf"(?<!{_SPACE})({_SPACE}{{{_LONG_RUN},}})(?={_SPACE}|\Z)"
)


def resolve_tokenizer_file(path: str | None, default_name: str) -> Path:
    """Return the file at ``path``, falling back to ``default_name`` in the ``TOKENIZER_DIR`` directory."""
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise MissingInputError(
            f"Name a tokenizer's file, or set {TOKENIZER_DIR_ENV_VAR}."
        )
    file = Path(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR]) / default_name)
    if not file.is_file():
        raise MissingInputError(f"The tokenizer's file is missing: {file}")
    return file


def broadcast_vocabulary(
    spark: SparkSession, ranks_file: str | None = None
) -> Broadcast:
    """Broadcast a BPE ranks file, by default the one in the ``TOKENIZER_DIR`` directory."""
    return spark.sparkContext.broadcast(
        resolve_tokenizer_file(ranks_file, DEFAULT_RANKS_FILE).read_bytes()
    )


class DocumentEncoder:
    """Encodes documents as token ids of the smallest dtype, appending an EOS token (the highest id plus one) to each."""

    def __init__(self, vocabulary: bytes):
        self._ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, vocabulary.splitlines())
        }
        self._end_id = max(self._ranks.values()) + 1
        self._token_bytes = np.zeros(self._end_id, np.int32)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))
        self._encodings: dict[str, tiktoken.Encoding] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count of each text. A null text is treated as empty.

        The regex always splits between a visible character and a space. The words between such boundaries can
        be encoded in any order, so each distinct word is encoded only once.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = _is_visible_ascii(data[:-1]) & (data[1:] == ord(" "))
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = to_binary_array(data, boundaries).dictionary_encode()
        ids, starts, stops = self._encode_words(words.dictionary)
        codes = words.indices.to_numpy()
        lengths = (stops - starts)[codes]
        doc_offsets = lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)]
        return (
            np.insert(
                ids[concat_ranges(starts[codes], lengths)],
                doc_offsets[1:],
                self._end_id,
            ),
            np.diff(doc_offsets) + 1,
        )

    def _encode_words(
        self, words: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the token ids and each word's start and stop. Only a text's first and last words need separate calls."""
        data, offsets = flatten_bytes(words)
        is_inner = (data[offsets[:-1]] == ord(" ")) & _is_visible_ascii(
            data[offsets[1:] - 1]
        )
        texts = [
            *words.filter(~is_inner).to_pylist(),
            flatten_bytes(words.filter(is_inner))[0].tobytes(),
        ]
        ids = np.concatenate(
            [part for text in texts for part in self._encode_text(text.decode())]
        )
        order = np.argsort(is_inner, kind="stable")
        bounds = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(np.diff(offsets)[order]),
        )
        inverse_order = np.argsort(order)
        return (
            ids.astype(np.min_scalar_type(self._end_id)),
            bounds[inverse_order],
            bounds[inverse_order + 1],
        )

    def _encode_text(self, text: str) -> Iterator[np.ndarray]:
        # Cheap pre-check: sampling every 1,024th character of a long run gives at least 16 whitespace characters.
        may_have_run = len(text) >= _LONG_RUN and re.search(
            r"\s{16}", text[:: _LONG_RUN // 16]
        )
        for part, pattern in zip(
            _LONG_WHITESPACE_PATTERN.split(text) if may_have_run else [text],
            cycle([SPLIT_PATTERN, r"\s+"]),
        ):
            if pattern not in self._encodings:
                self._encodings[pattern] = tiktoken.Encoding(
                    "corpus",
                    pat_str=pattern,
                    mergeable_ranks=self._ranks,
                    special_tokens={},
                )
            yield self._encodings[pattern].encode_to_numpy(part, disallowed_special=())


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (ord("!") <= data) & (data <= ord("~"))
