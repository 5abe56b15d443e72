"""Ragged arrays stored as flat NumPy values and offsets, with conversions to and from Arrow.

List `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each list, or 0 for an empty list."""
    non_empty = np.diff(offsets) > 0
    totals = np.zeros(len(non_empty), np.result_type(values, np.int64))
    totals[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty])
    return totals


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row where a key differs from the previous row."""
    starts = np.zeros(len(keys[0]), bool)
    starts[:1] = True
    for key in keys:
        starts[1:] |= key[1:] != key[:-1]
    return starts


def chunk_slices(offsets: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of consecutive lists totalling at most `limit` values.

    A list longer than `limit` gets its own slice.
    """
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def factorize(values: np.ndarray | pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning zero-based codes and one row index for each code."""
    encoded = pc.dictionary_encode(values)
    codes = encoded.indices.to_numpy()
    representative_rows = np.empty(len(encoded.dictionary), np.int64)
    representative_rows[codes] = np.arange(len(codes))
    return codes, representative_rows


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array that has no nulls."""
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def get_list_buffers(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return lists.flatten().to_numpy(zero_copy_only=False), list_offsets(lists)


def list_offsets(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into `lists.flatten()`."""
    return lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def string_array(
    data: np.ndarray, offsets: np.ndarray, data_type=pa.large_string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. Inverse of `get_string_buffers`."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of `get_list_buffers`."""
    return pa.ListArray.from_arrays(offsets, values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine equal-length arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
