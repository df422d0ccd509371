"""NumPy helpers for ragged arrays, stored as a flat array of values plus segment offsets."""

import numpy as np
import pyarrow as pa

# 2**64 divided by the golden ratio, and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64, copy=False) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each (start, count) pair."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive equal rows."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integer or boolean values per segment. Sums wrap around on 64-bit overflow."""
    return np.diff(counts_to_offsets(values)[offsets])


def merged_span_offsets(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of overlapping or adjacent spans, given spans sorted by start."""
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > np.maximum.accumulate(ends)[:-1]
    return np.flatnonzero(is_boundary)


def records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from columns of equal length."""
    return np.rec.fromarrays([fields[name] for name in dtype.names], dtype=dtype).view(
        np.ndarray
    )


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string array, treating nulls as empty."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``flatten_strings``."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
