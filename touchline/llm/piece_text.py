"""SentencePiece text normalization: apply the model's character map and collapse repeated spaces."""

import re
from collections.abc import Iterable, Iterator

import numpy as np

from touchline.llm.piece_model import SPACE_MARK, PieceModel

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
_MULTI_SPACE_PATTERN = re.compile("  +")
# Bit layout of a unit in the published double-array trie format. Value units set the top bit so they never match a label.
_LABEL = 0x800000FF
_ENDS_RULE = 1 << 8
_WIDE_OFFSET = 1 << 9
_OFFSET_SHIFT = 10
_VALUE = 0x7FFFFFFF


def decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with its own U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _INVALID_BYTE_PATTERN.sub(
            "\ufffd", data.decode(errors="surrogateescape")
        )


def build_longest_match_pattern(pieces: Iterable[str]) -> str:
    """Build a regex whose only group captures the longest piece at a position. With no pieces, it never matches."""
    return (
        f"({'|'.join(map(re.escape, sorted(pieces, key=len, reverse=True))) or '(?!)'})"
    )


class Normalizer:
    """Rewrites texts from left to right by the longest rule, leaving the user-defined pieces as they are."""

    def __init__(self, model: PieceModel):
        self._model = model
        self._rules = (
            _PrecompiledCharMap(model.character_map) if model.character_map else None
        )
        self._protected = re.compile(
            build_longest_match_pattern(model.protected).encode()
        )
        self._openings = (
            self._rules.openings() if self._rules else np.zeros((256, 256), bool)
        )
        for first, *rest in map(str.encode, model.protected):
            self._openings[first, rest[0] if rest else slice(None)] = True

    def normalize(self, text: bytes | None) -> str:
        """Return the normalized text to tokenize, with whitespace markers represented as plain spaces."""
        if not text:
            return ""
        collapse_spaces = self._model.squeezes_spaces
        parts = [" " * self._model.leading_space]
        after_space = collapse_spaces
        for span in self._stretches(text):
            if span := span.lstrip(" ") if after_space else span:
                parts.append(span)
                after_space = collapse_spaces and span.endswith(" ")
        joined = "".join(parts).replace(SPACE_MARK, " ")
        return joined.rstrip(" ") if collapse_spaces else joined

    def _stretches(self, text: bytes) -> Iterator[str]:
        """Yield replacements and the unmatched spans between them, trying a match only at candidate two-byte prefixes."""
        data = np.frombuffer(text + b"\0", np.uint8)
        consumed = 0
        for start in map(int, np.flatnonzero(self._openings[data[:-1], data[1:]])):
            if start >= consumed and (match := self._match(text, start)):
                yield self._plain(text[consumed:start])
                consumed, replacement = match
                yield replacement.decode()
        yield self._plain(text[consumed:])

    def _match(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        if match := self._protected.match(text, start):
            return match.end(), match[0]
        return self._rules.longest(text, start) if self._rules else None

    def _plain(self, data: bytes) -> str:
        return (
            _MULTI_SPACE_PATTERN.sub(" ", decode_utf8(data))
            if self._model.squeezes_spaces
            else decode_utf8(data)
        )


class _PrecompiledCharMap:
    """A character map as serialized in the model file: a byte-level double-array trie followed by the replacements."""

    def __init__(self, content: bytes):
        trie_size = int.from_bytes(content[:4], "little")
        units = np.frombuffer(content, "<u4", trie_size // 4, 4).astype(np.int64)
        offsets = units >> _OFFSET_SHIFT << np.where(units & _WIDE_OFFSET, 8, 0)
        self._units = units.tolist()
        self._bases = (np.arange(len(units)) ^ offsets).tolist()
        self._replacements = content[4 + trie_size :]

    def openings(self) -> np.ndarray:
        """Return a lookup table of the two-byte prefixes that can start a rule match."""
        table = np.zeros((256, 256), bool)
        for first in range(256):
            if node := self._child(0, first):
                table[first] = [
                    self._units[node] & _ENDS_RULE or self._child(node, second)
                    for second in range(256)
                ]
        return table

    def longest(self, text: bytes, start: int) -> tuple[int, bytes] | None:
        """Return the end offset and replacement of the longest rule that matches at ``start``, or None."""
        node, end, longest_match = 0, start, None
        while end < len(text) and (node := self._child(node, text[end])):
            end += 1
            if self._units[node] & _ENDS_RULE:
                offset = self._units[self._bases[node]] & _VALUE
                longest_match = (
                    end,
                    self._replacements[offset : self._replacements.index(0, offset)],
                )
        return longest_match

    def _child(self, node: int, byte: int) -> int:
        """Return the child of ``node`` for ``byte``, or 0 (the root) if there is none."""
        child = self._bases[node] ^ byte
        return child if self._units[child] & _LABEL == byte else 0
