"""Executor-side array helpers. A ragged array is stored as one flat array plus the `bounds` of its segments."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.sources.task_io import pickle_module_by_value


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to bounds, where segment `i` spans `bounds[i]:bounds[i + 1]`."""
    bounds = np.zeros(len(lengths) + 1, np.int64)
    bounds[1:] = np.cumsum(lengths)
    return bounds


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. For integers, sorting is several times faster than `np.unique`."""
    sorted_values = np.sort(values)
    return sorted_values[run_start_mask(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on unsigned 64-bit integers with full avalanche."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def flatten_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of `texts` and their bounds. Nulls are treated as empty strings."""
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _validity, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return bytes(memoryview(data or b"")[bounds[0] : bounds[-1]]), bounds - bounds[0]


def to_binary_array(
    data: bytes | np.ndarray, bounds: np.ndarray
) -> pa.LargeBinaryArray:
    """Wrap the segments of `data` in a zero-copy Arrow array."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(bounds, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def to_list_array(
    values: np.ndarray | pa.Array, bounds: np.ndarray, null_mask: pa.Array | None = None
) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(bounds, pa.int32()), pa.array(values), mask=null_mask
    )


pickle_module_by_value(__name__)
