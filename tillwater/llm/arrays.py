"""Helpers for ragged NumPy arrays, stored as flat values plus row offsets."""

from collections.abc import Iterator

import numpy as np


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def reduce_rows(ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Reduce each row with a ufunc such as ``np.add``, returning zero for empty rows."""
    is_non_empty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][is_non_empty])
    result = np.zeros(len(is_non_empty), reduced.dtype)
    result[is_non_empty] = reduced
    return result


def find_run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal keys."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def balanced_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of similar total size, exceeding ``target_size`` by less than one item."""
    if len(sizes):
        offsets = sizes_to_offsets(sizes)
        total_size = max(1, int(offsets[-1]))
        n_slices = -(-total_size // target_size)
        boundaries = find_run_offsets(
            offsets[:-1] // -(-total_size // n_slices)
        ).tolist()
        yield from map(slice, boundaries[:-1], boundaries[1:])
