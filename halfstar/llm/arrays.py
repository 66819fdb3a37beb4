"""NumPy helpers for runs, segments and the buffers of variable-length Arrow arrays."""

import numpy as np
import pyarrow as pa


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers to signed 64-bit values with the SplitMix64 finaliser."""
    hashes = values.astype(np.uint64)
    hashes = (hashes ^ hashes >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ hashes >> 27) * np.uint64(0x94D049BB133111EB)
    return (hashes ^ hashes >> 31).view(np.int64)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous in any column."""
    mask = np.zeros(len(columns[0]), bool)
    mask[:1] = True
    for column in columns:
        mask[1:] |= column[1:] != column[:-1]
    return mask


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows."""
    return np.flatnonzero(is_run_start(*columns))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment delimited by `offsets`; 0 for empty segments."""
    return np.diff(lengths_to_offsets(values)[offsets])


def segment_counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values in each segment delimited by `offsets`."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def build_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group `values` into `n_rows` lists by `row_indices`, which must be sorted ascending."""
    offsets = np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def bytes_isin(data: np.ndarray, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes in `data` that are in `byte_set`."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(data.tobytes().translate(lookup_table), bool)


def get_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' concatenated bytes, and the offsets into it."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(strings: pa.Array) -> np.ndarray:
    """Return the Unicode code points of all strings as one flat array."""
    return np.frombuffer(
        str(get_byte_buffer(strings)[0], "utf-8").encode("utf-32-le"), np.uint32
    )


def binary_array_from_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the segments delimited by `offsets`, without copying `data`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def copy_byte_ranges(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.BinaryArray:
    """Copy each [start, end) byte range into a binary array. Ranges may overlap."""
    raw_bytes = data.tobytes()
    return pa.array(
        [raw_bytes[start:end] for start, end in zip(starts.tolist(), ends.tolist())],
        pa.binary(),
    )
