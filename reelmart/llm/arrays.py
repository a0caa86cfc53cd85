"""NumPy helpers for ragged arrays, stored as a flat array of values and row `offsets`."""

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row using a 64-bit dtype. Empty rows sum to zero."""
    sums = np.zeros(
        len(offsets) - 1, np.result_type(values.dtype.kind.replace("b", "i") + "8")
    )
    non_empty = offsets[1:] > offsets[:-1]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges [start, start + length) into one array."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def slice_by_weight(weights: np.ndarray, max_weight: int) -> list[slice]:
    """Return consecutive slices that each total at most `max_weight` or contain a single element."""
    cumulative_weights = lengths_to_offsets(weights)
    boundaries = [0]
    while boundaries[-1] < len(weights):
        max_end = (
            np.searchsorted(
                cumulative_weights,
                cumulative_weights[boundaries[-1]] + max_weight,
                side="right",
            )
            - 1
        )
        boundaries.append(max(int(max_end), boundaries[-1] + 1))
    return [slice(start, end) for start, end in zip(boundaries, boundaries[1:])]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    run_start_mask = np.ones(len(values), bool)
    run_start_mask[1:] = values[1:] != values[:-1]
    return run_start_mask


def has_adjacent_duplicate(run_start_mask: np.ndarray) -> np.ndarray:
    """Return a mask of the values equal to an adjacent value, given the mask from `is_run_start`."""
    return ~(run_start_mask & np.roll(run_start_mask, -1))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit hash using the SplitMix64 constants."""
    hashes = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow ListArray from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build an Arrow StructArray from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
