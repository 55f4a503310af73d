"""NumPy helpers for ragged arrays, stored as a flat array of values plus row ``offsets``."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa

# The odd integer nearest to 2**64 divided by the golden ratio, and the two SplitMix64 multipliers.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_SPLITMIX = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * _SPLITMIX[0]
    values = (values ^ (values >> 27)) * _SPLITMIX[1]
    return values ^ (values >> 31)


def hash_rows(columns: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    """Compute a 64-bit hash per row over zero or more unsigned integer columns."""
    hashes = np.ones(num_rows, np.uint64)
    for column in columns:
        hashes ^= column
        hashes *= GOLDEN_GAMMA
        hashes ^= hashes >> 32
    return hashes


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def find_sorted(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in the sorted ``keys``, or ``len(keys)`` if it is not found."""
    indices = np.searchsorted(keys, values)
    if len(keys):
        indices[keys.take(indices, mode="clip") != values] = len(keys)
    return indices


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the last axis in double precision. Empty rows sum to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    sums = np.zeros((*values.shape[:-1], len(is_nonempty)))
    sums[..., is_nonempty] = np.add.reduceat(
        values, offsets[:-1][is_nonempty], axis=-1, dtype=np.float64
    )
    return sums


def chunked_row_sums(
    get_values: Callable[[slice], np.ndarray], offsets: np.ndarray, chunk_size: int
) -> np.ndarray:
    """Compute ``row_sums`` over values generated ``chunk_size`` at a time, to bound memory use on long rows."""
    total = int(offsets[-1])
    chunks = [
        slice(start, min(start + chunk_size, total))
        for start in range(0, max(total, 1), chunk_size)
    ]
    return sum(
        row_sums(get_values(chunk), offsets.clip(chunk.start, chunk.stop) - chunk.start)
        for chunk in chunks
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array with one entry per row, as a zero-copy view of ``values``."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, byte_offsets.buffers()[1], pa.py_buffer(values)],
    )


def list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def unpack_rows(rows: Sequence[bytes], dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Decode byte strings into a flat array of ``dtype`` values and its row offsets."""
    values = np.frombuffer(b"".join(rows), dtype)
    return values, lengths_to_offsets([len(row) for row in rows]) // values.itemsize
