"""Helpers for processing a task's Arrow batches in chunks of bounded size."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from touchline.llm.arrays import lengths_to_offsets, segment_ids, run_starts

CHUNK_BYTES = 4 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``vocabulary``, and ``counts`` holds each text's word count."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


def chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of roughly ``max_bytes`` that cover all texts without splitting any."""
    return slices_by_size(pc.binary_length(texts).fill_null(0).to_numpy(), max_bytes)


def slices_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield consecutive slices whose item sizes sum to roughly ``target_size`` each."""
    for start, stop in pairwise(
        [
            *run_starts(lengths_to_offsets(sizes)[:-1] // target_size).tolist(),
            len(sizes),
        ]
    ):
        yield slice(start, stop)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], min_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches until they reach ``min_bytes``. The last batch may be smaller."""
    buffered_batches = []
    for batch in batches:
        buffered_batches.append(batch)
        if sum(buffered.nbytes for buffered in buffered_batches) >= min_bytes:
            yield pa.concat_batches(buffered_batches)
            buffered_batches = []
    if buffered_batches:
        yield pa.concat_batches(buffered_batches)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def code_points(texts: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all texts as one flat array."""
    return np.frombuffer(
        flatten_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), np.uint32
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values``, split at the element ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. Null texts have no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    counts = np.bincount(
        segment_ids(word_lists.value_lengths().to_numpy())[is_nonempty],
        minlength=len(texts),
    )
    encoded = words.dictionary_encode()
    return EncodedWords(
        encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], counts
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group spans two batches. The input must be sorted by the integer ``keys``."""
    pending_group = None
    for batch in batches:
        if pending_group is not None:
            in_pending_group = np.logical_and.reduce(
                [batch[key].to_numpy() == pending_group[key][0].as_py() for key in keys]
            )
            group_end = int(in_pending_group.sum())
            pending_group, batch = (
                pa.concat_batches([pending_group, batch[:group_end]]),
                batch[group_end:],
            )
        if not batch.num_rows:
            continue
        if pending_group is not None:
            yield pending_group
        last_group_start = run_starts(*(batch[key].to_numpy() for key in keys))[-1]
        if last_group_start:
            yield batch[:last_group_start]
        pending_group = batch[last_group_start:]
    if pending_group is not None:
        yield pending_group
