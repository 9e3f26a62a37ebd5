"""NumPy helpers for vectorized operations on ragged sequences."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values = (values ^ (values >> 27)) * _MULTIPLIERS[1]
    return values ^ (values >> 31)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_bounds(*keys: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of the runs in which all ``keys`` are constant."""
    is_boundary = np.ones(len(keys[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(is_boundary)


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` into parallel arrays of range indices and values."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_indices,
        np.arange(len(range_indices))
        + (starts - sizes_to_bounds(sizes)[:-1])[range_indices],
    )


def group_sums(
    values: np.ndarray, bounds: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum ``values`` by group, returning zero for empty groups."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.diff(bounds) > 0
    sums[non_empty] = np.add.reduceat(
        values[: bounds[-1]], bounds[:-1][non_empty], dtype=dtype
    )
    return sums


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any range ``[start, end)``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def slices_by_cost(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split the items into consecutive slices that each cost at most ``budget``, excluding their last item."""
    bounds = run_bounds(sizes_to_bounds(costs)[:-1] // budget).tolist()
    return map(slice, bounds, bounds[1:])


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by combining pairs of smaller, possibly overlapping windows."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width += step
    return values


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, in order of start position."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * GOLDEN_GAMMA + right)
    )


def build_list_array(
    row_indices: np.ndarray, num_rows: int, values: np.ndarray | dict[str, np.ndarray]
) -> pa.ListArray:
    """Build an Arrow array of ``num_rows`` lists from values or struct fields, which must be sorted by row index."""
    if isinstance(values, dict):
        values = pa.StructArray.from_arrays(
            [pa.array(field) for field in values.values()], list(values)
        )
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32), values
    )
