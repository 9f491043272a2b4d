"""Small NumPy and Arrow helpers for code that runs on executors."""

from collections.abc import Callable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def uint64_windows(data: bytes, byte_order: str = "<") -> np.ndarray:
    """Return the 8-byte sliding window at each offset from 0 to ``len(data)`` inclusive, as a zero-padded uint64."""
    return np.ndarray(len(data) + 1, f"{byte_order}u8", data + bytes(8), strides=1)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive group, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first value and each value that differs from the previous one."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of the maximal runs of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[::2], edges[1::2]


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split a sequence into consecutive slices whose total size exceeds ``limit`` by at most one item."""
    starts = np.flatnonzero(run_start_mask(sizes_to_offsets(sizes)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def group_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each consecutive group of rows. Empty groups sum to zero."""
    sums = np.zeros((len(offsets) - 1, *values.shape[1:]), values[:0].sum().dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def group_distinct(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort and deduplicate each consecutive group. Return the values and the new group offsets."""
    values = values.copy()
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_first = run_start_mask(values)
    is_first[offsets[offsets < len(values)]] = True
    return group_filter(values, offsets, is_first)


def group_filter(
    values: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values where ``mask`` is true and the new group offsets."""
    indices = np.flatnonzero(mask)
    return values[indices], np.searchsorted(indices, offsets)


def sums_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct keys and the sum of the rows for each key."""
    order = np.argsort(keys)
    starts = np.flatnonzero(run_start_mask(keys[order]))
    return keys[order[starts]], group_sums(values[order], np.append(starts, len(keys)))


def partition_by_hash_range(
    hashes: np.ndarray, num_partitions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition sorted 64-bit hashes into equal-width ranges. Return the non-empty partitions' IDs and offsets."""
    partition_ids = ((hashes >> 32) * np.uint64(num_partitions) >> 32).astype(np.int32)
    starts = np.flatnonzero(run_start_mask(partition_ids))
    return partition_ids[starts], np.append(starts, len(hashes))


def group_sorted_batches(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Yield each value of the numeric ``key`` column with a stream of its rows. Input must be sorted by ``key``."""

    def split_by_key(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        starts = np.flatnonzero(run_start_mask(batch[key].to_numpy())).tolist()
        return (batch[start:end] for start, end in pairwise([*starts, len(batch)]))

    return groupby(
        (run for batch in batches for run in split_by_key(batch)),
        lambda run: run[key][0].as_py(),
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode consecutive groups of values as an Arrow binary array, which Spark transfers faster than lists."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary_array(column: pa.Array, dtype: type) -> np.ndarray:
    """Decode a column produced by ``to_binary_array`` into one flat array."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Convert consecutive groups of values to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length columns into an Arrow struct array."""
    return pa.record_batch(fields).to_struct_array()


def packed(values: np.ndarray) -> bytes:
    """Compress an array with zstd and prefix the result with its uncompressed size in bytes."""
    return values.nbytes.to_bytes(8) + pa.compress(
        pa.py_buffer(values), "zstd", asbytes=True
    )


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    """Decompress the output of ``packed`` into a flat, read-only array."""
    return np.frombuffer(
        pa.decompress(data[8:], int.from_bytes(data[:8]), "zstd", asbytes=True), dtype
    )


def packed_numbers(values: np.ndarray, dtype: type) -> bytes:
    """Byte-shuffle numbers and compress them with ``packed``. Grouping by byte position helps small values compress."""
    return packed(
        np.ascontiguousarray(values, dtype)
        .view(np.uint8)
        .reshape(-1, np.dtype(dtype).itemsize)
        .T.ravel()
    )


def unpacked_numbers(data: bytes, dtype: type) -> np.ndarray:
    """Decode the output of ``packed_numbers`` back into an array."""
    return (
        np.column_stack(unpacked(data, np.uint8).reshape(np.dtype(dtype).itemsize, -1))
        .view(dtype)
        .ravel()
    )


def release_memory() -> None:
    """Release unused memory from Arrow's current pool to the OS. A worker would otherwise retain it across tasks."""
    pa.default_memory_pool().release_unused()


def returning_memory(function: Callable) -> Callable:
    """Wrap a function so that Arrow shares NumPy's system allocator during each call and releases unused memory after.

    Arrow's default allocator retains freed memory, which NumPy cannot reuse.
    """

    def wrapper(*args: object) -> object:
        release_memory()
        previous_pool = pa.default_memory_pool()
        pa.set_memory_pool(pa.system_memory_pool())
        try:
            return function(*args)
        finally:
            release_memory()
            pa.set_memory_pool(previous_pool)

    return wrapper


class HashIndex:
    """An index of sorted, uniformly distributed 64-bit hashes. A bitmap prefilter rejects most misses cheaply."""

    def __init__(self, keys: np.ndarray):
        num_bits = (16 * len(keys) + 1).bit_length()
        self._keys, self._shift = keys, 64 - num_bits
        self._flags = np.zeros(1 << num_bits, bool)
        self._flags[keys >> self._shift] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the hashes that match a key, and the indices of those keys."""
        candidates = np.flatnonzero(self._flags[(hashes >> self._shift).view(np.int64)])
        key_idx = np.minimum(
            np.searchsorted(self._keys, hashes[candidates]), len(self._keys) - 1
        )
        is_match = self._keys[key_idx] == hashes[candidates]
        return candidates[is_match], key_idx[is_match]
