"""NumPy helpers shared by several operators."""

import numpy as np


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def in_duplicate_run(is_start: np.ndarray) -> np.ndarray:
    """Given a ``run_starts`` mask, mark every element that belongs to a run of two or more."""
    is_duplicate = ~is_start
    is_duplicate[:-1] |= ~is_start[1:]
    return is_duplicate


def run_bounds(is_start: np.ndarray) -> list[tuple[int, int]]:
    """Given a ``run_starts`` mask, return the half-open index range of each run."""
    starts = np.flatnonzero(is_start).tolist()
    return list(zip(starts, [*starts[1:], len(is_start)]))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def sliding_byte_view(data: bytes, dtype: str) -> np.ndarray:
    """Return a sliding-window view with one ``dtype`` value starting at each byte offset."""
    return np.ndarray(
        len(data) - np.dtype(dtype).itemsize + 1, dtype, data, strides=(1,)
    )
