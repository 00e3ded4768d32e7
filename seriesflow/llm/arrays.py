"""NumPy helpers for batches of variable-length lists (ragged arrays)."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return each list's start offset in the flattened array, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each Arrow list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous row in any column."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def merge_intervals(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent intervals sorted by start. Return each group's first row index and stop."""
    running_max_stop = np.maximum.accumulate(stops)
    is_group_start = np.ones(len(starts), bool)
    is_group_start[1:] = starts[1:] > running_max_stop[:-1]
    return np.flatnonzero(is_group_start), running_max_stop[np.roll(is_group_start, -1)]


def splitmix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash values with the SplitMix64 finalizer. Each seed defines a permutation of the unsigned 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15 * (seed + 1) % 2**64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed
