"""NumPy idioms for runs, ranges and hashes, used inside tasks."""

import numpy as np


def mix64(values: np.ndarray) -> np.ndarray:
    """Spread unsigned 64-bit values evenly over their range, one to one."""
    # The shifts and multipliers are those of the SplitMix64 finaliser.
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_sequences(parts: np.ndarray, steps, count: int) -> np.ndarray:
    """For each i below ``count``, one hash of the hashes ``parts[i + step]``, which depends on their order."""
    hashes = np.zeros(count, np.uint64)
    for step in steps:
        hashes ^= parts[step : step + count]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> 32
    return hashes


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index of every run of rows that are equal in all ``columns``."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all ranges ``[start, start + length)``, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For every element of consecutive pieces of these lengths, the number of its piece."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
