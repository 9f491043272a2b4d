"""Compact representation of the context model's slots.

Within a word, a context and its nibble determine the next context. A *path* therefore encodes up to 15 slots: its
``head`` is the hash of the first context, and its ``tail`` packs the nibbles from the most significant bits down,
with their count in the lowest four bits. Sorted paths share the slots of their common prefix, and slots are numbered
in path order. A head's lowest bit flags whether its context type selects the mixer's weights.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from mailtally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    ranges,
    run_start_mask,
)

PATH_NIBBLES = 15
_PATHS_PER_CHUNK = 2**15
_TOP_NIBBLE_MASKS = np.array(
    [2**64 - 16 ** (16 - size) for size in range(16)], np.uint64
)


class Slots(NamedTuple):
    """Parallel arrays of slot numbers, first-in-context flags, nibbles and counts."""

    numbers: np.ndarray
    is_first: np.ndarray
    nibbles: np.ndarray
    counts: np.ndarray


class Branches(NamedTuple):
    """Sorted ``slots`` at one depth, their ``counts``, the ``paths`` through them, and slot indices (``which``)."""

    slots: np.ndarray
    counts: np.ndarray
    paths: np.ndarray
    which: np.ndarray


class Paths(NamedTuple):
    """A batch of paths. No tail is a prefix of a longer tail with the same head."""

    heads: np.ndarray
    tails: np.ndarray

    @classmethod
    def joined(cls, batches: Iterable["Paths"]) -> "Paths":
        """Concatenate batches of paths in order."""
        return cls(*map(np.concatenate, zip(*batches)))

    def distinct(self) -> tuple["Paths", np.ndarray]:
        """Return the sorted, distinct paths and each input path's rank among them."""
        order = _argsort_runs(self.heads)
        is_first = run_start_mask(self.heads.take(order))
        tails = self.tails.take(order)
        _sort_groups(tails, order, is_first)
        is_first |= run_start_mask(tails)
        ranks = np.empty(len(order), np.int32)
        unique_idx = np.flatnonzero(is_first)
        ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
        return (
            Paths(self.heads.take(order.take(unique_idx)), tails.take(unique_idx)),
            ranks,
        )

    def sizes(self) -> np.ndarray:
        """Return the number of nibbles in each path."""
        return self.tails.astype(np.int8) & 15

    def shared(self) -> np.ndarray:
        """Return the length, in slots, of each path's common prefix with the previous path."""
        diff_bits = self.tails ^ np.roll(self.tails, 1)
        # Clear the bit below each set bit so the float conversion cannot round up to the next power of two.
        bit_lengths = np.frexp((diff_bits & ~(diff_bits >> 1)).astype(np.float32))[
            1
        ].astype(np.int8)
        return (64 - bit_lengths >> 2) * ~run_start_mask(self.heads)

    def slot_numbers(self) -> np.ndarray:
        """Return the slot number of every nibble, in path order. Paths must be sorted and distinct."""
        shared, sizes = self.shared(), self.sizes()
        numbers = np.empty(sizes.sum(), np.int32)
        offset = 0
        n_slots = 0
        for chunk in _independent_slices(shared):
            chunk_numbers = _slot_numbers(shared[chunk], sizes[chunk])
            np.add(
                chunk_numbers,
                n_slots,
                out=numbers[offset : offset + len(chunk_numbers)],
            )
            offset = offset + len(chunk_numbers)
            n_slots = n_slots + len(chunk_numbers) - int(shared[chunk].sum())
        return numbers

    def forks(self, counts: np.ndarray) -> Iterator[Branches]:
        """Yield the slots of contexts shared by multiple paths, by depth. Paths must be sorted and distinct."""
        fork_depths = self.shared() - run_start_mask(self.heads)
        cum_counts = sizes_to_offsets(counts)
        max_depths = np.maximum(fork_depths, np.roll(fork_depths, -1))
        active = np.arange(len(fork_depths))
        for depth in range(max_depths.max(initial=-1) + 1):
            active = active.compress(max_depths.take(active) >= depth)
            is_new = fork_depths.take(active) <= depth
            starts = active.compress(is_new)
            ends = active.compress(np.roll(is_new, -1)) + 1
            contexts = np.cumsum(fork_depths.take(starts) < depth, dtype=np.uint64)
            slots = contexts << 4 | self.tails.take(starts) >> 60 - 4 * depth & 15
            yield Branches(
                slots,
                cum_counts.take(ends) - cum_counts.take(starts),
                active,
                np.cumsum(is_new) - 1,
            )

    def slots(self, counts: np.ndarray) -> Slots:
        """Return the slots grouped by context, given per-path ``counts``. Paths must be sorted and distinct."""
        shared = self.shared()
        sizes = self.sizes()
        cum_counts = sizes_to_offsets(counts)
        by_depth = []
        base_slots = sizes_to_offsets(sizes - shared)[:-1] - shared
        fork_depths = shared - run_start_mask(self.heads)
        for depth in range(PATH_NIBBLES):
            boundaries = np.flatnonzero(np.append(shared <= depth, True))
            active = np.flatnonzero(sizes.take(boundaries[:-1]) > depth)
            starts = boundaries.take(active)
            ends = boundaries.take(active + 1)
            nibbles = (self.tails.take(starts) >> 60 - 4 * depth).astype(np.uint8) & 15
            totals = cum_counts.take(ends) - cum_counts.take(starts)
            by_depth.append(
                (
                    base_slots.take(starts) + depth,
                    fork_depths.take(starts) < depth,
                    nibbles,
                    totals,
                )
            )
        return Slots(*map(np.concatenate, zip(*by_depth)))

    def slot_hashes(self) -> np.ndarray:
        """Pack each slot's 60-bit context hash with its nibble, in slot order. Paths must be sorted and distinct."""
        shared = self.shared()
        n_new = self.sizes() - shared
        heads = np.repeat(self.heads, n_new)
        tails = np.repeat(self.tails, n_new)
        depths = ranges(shared, n_new)
        return (
            mix64(heads + leading_nibbles(tails, depths)) << 4
            | tails >> (60 - 4 * depths).view(np.uint64) & 15
        )


class Segments(NamedTuple):
    """Segments of a nibble stream, each with a start offset and an index into ``paths`` (``which``)."""

    paths: Paths
    starts: np.ndarray
    which: np.ndarray | slice


def spans(starts: np.ndarray, sizes: np.ndarray, dtype: type = np.int64) -> np.ndarray:
    """Compute the same result as ``ranges`` using a cumulative sum, which is faster for many short ranges."""
    if not sizes.all():
        non_empty = np.flatnonzero(sizes > 0)
        starts = starts.take(non_empty)
        sizes = sizes.take(non_empty)
    offsets = sizes_to_offsets(sizes)
    deltas = np.ones(offsets[-1], dtype)
    deltas[:1], deltas[offsets[1:-1]] = (
        starts[:1],
        starts[1:] - starts[:-1] - sizes[:-1] + 1,
    )
    return np.cumsum(deltas, dtype=dtype, out=deltas)


def unique_with_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct 64-bit keys and each input key's rank among them."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 64:
        return np.unique(keys, return_inverse=True)
    sorted_keys, order = _sorted_with_order(keys, index_bits)
    is_first = run_start_mask(sorted_keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return sorted_keys.compress(is_first), ranks


def leading_nibbles(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Encode the leading ``sizes`` nibbles of 64-bit values as path tails."""
    return values & _TOP_NIBBLE_MASKS.take(sizes) | sizes.astype(np.uint64)


def deduplicate_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence of each distinct 64-bit key, and the inverse index of every input key."""
    if not len(keys):
        return np.arange(0), np.arange(0)
    bits = max(len(keys).bit_length() - 1, 1)
    buckets = (keys * GOLDEN_GAMMA >> 64 - bits).view(np.int64)
    table = np.full(1 << bits, -1, np.int32)
    table[buckets] = np.arange(len(keys), dtype=np.int32)
    used = table >= 0
    indices = table[used].astype(np.intp)
    inverse = (np.cumsum(used, dtype=np.int32) - 1).take(buckets).astype(np.intp)
    # Rehash and retry the keys that were overwritten in a bucket collision.
    collisions = np.flatnonzero(keys.take(indices).take(inverse) != keys)
    retry_indices, retry_inverse = deduplicate_keys(mix64(keys.take(collisions)))
    inverse[collisions] = retry_inverse + len(indices)
    return np.append(indices, collisions.take(retry_indices)), inverse


def split_word_segments(
    paths: Paths, starts: np.ndarray, find_hot_heads: Callable[[np.ndarray], np.ndarray]
) -> Iterator[Segments]:
    """Split paths beginning at ``starts`` in a nibble stream into segments. Modifies the input arrays in place.

    ``find_hot_heads`` returns the indices of heads shared by many words. Their paths are limited to one nibble,
    which bounds the number of paths per head.
    """
    (heads, tails), hot_idx = paths, find_hot_heads(paths.heads)
    while len(hot_idx := hot_idx.compress(tails.take(hot_idx) & 15 > 1)):
        hot_heads = heads.take(hot_idx)
        hot_tails = tails.take(hot_idx)
        offsets = starts.take(hot_idx)
        prefixes = hot_tails & _TOP_NIBBLE_MASKS[1] | 1
        is_new = run_start_mask(hot_heads) | run_start_mask(prefixes)
        prefix_paths = Paths(hot_heads[is_new], prefixes[is_new])
        inverse = np.cumsum(is_new, dtype=np.int32) - 1
        yield Segments(prefix_paths, offsets, inverse)
        next_heads = (
            mix64(prefix_paths.heads + prefix_paths.tails) << 1 | prefix_paths.heads & 1
        ).take(inverse)
        heads[hot_idx], tails[hot_idx], starts[hot_idx] = (
            next_heads,
            hot_tails >> 4 << 8 | (hot_tails & 15) - 1,
            offsets + 1,
        )
        hot_idx = hot_idx.take(find_hot_heads(next_heads))
    yield Segments(paths, starts, slice(None))


def _independent_slices(shared: np.ndarray) -> Iterator[slice]:
    """Split sorted paths into chunks of roughly ``_PATHS_PER_CHUNK``, such that no slot is shared across chunks."""
    boundaries = np.flatnonzero(np.append(shared == 0, True))
    split_points = boundaries.take(
        np.searchsorted(boundaries, np.arange(0, len(shared), _PATHS_PER_CHUNK))
    )
    return (
        slice(start, end)
        for start, end in pairwise(np.union1d(split_points, boundaries[-1:]).tolist())
    )


def _slot_numbers(shared: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    base_slots = (sizes_to_offsets(sizes - shared)[:-1] - shared).astype(np.int32)
    starts = sizes_to_offsets(sizes)
    numbers = spans(base_slots, sizes, np.int32)
    active = np.flatnonzero(shared)
    for depth in range(shared.max(initial=0)):
        owners = np.maximum.accumulate((active - 1) * (np.diff(active, prepend=-1) > 1))
        numbers[depth:][starts.take(active)] = base_slots.take(owners) + depth
        active = active.compress(shared.take(active) > depth + 1)
    return numbers


def _argsort_runs(values: np.ndarray) -> np.ndarray:
    """Return the indices that sort ``values``, sorting only one element per run of equal values."""
    run_starts = np.flatnonzero(run_start_mask(values))
    run_order = np.argsort(values.take(run_starts))
    return spans(
        run_starts.take(run_order),
        np.diff(run_starts, append=len(values)).take(run_order),
    )


def _sorted_with_order(
    keys: np.ndarray, index_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted keys and their original indices. Keys must have ``index_bits`` unused high bits.

    Packing the index into each key is several times faster than ``np.argsort``.
    """
    keys = keys << index_bits
    keys |= np.arange(len(keys), dtype=np.uint64)
    keys.sort()
    order = (keys & (1 << index_bits) - 1).view(np.int64)
    keys >>= index_bits
    return keys, order


def _sort_groups(
    tails: np.ndarray, order: np.ndarray, is_first: np.ndarray, prefix_bits: int = 0
) -> None:
    """Radix sort each group of tails sharing their top ``prefix_bits`` bits in place, permuting ``order`` to match."""
    out_of_order = np.append(False, tails[1:] < tails[:-1]) & ~is_first
    if not out_of_order.any():
        return
    starts = np.flatnonzero(is_first)
    unsorted = np.flatnonzero(np.logical_or.reduceat(out_of_order, starts))
    sizes = np.diff(starts, append=len(tails)).take(unsorted)
    indices = spans(starts.take(unsorted), sizes)
    index_bits = len(indices).bit_length()
    digit_bits = 64 - index_bits - len(sizes).bit_length()
    keys = np.repeat(np.arange(len(sizes), dtype=np.uint64) << digit_bits, sizes)
    keys |= tails.take(indices) << prefix_bits >> 64 - digit_bits
    keys, permutation = _sorted_with_order(keys, index_bits)
    is_first = run_start_mask(keys)
    permutation = indices.take(permutation)
    group_tails = tails.take(permutation)
    group_order = order.take(permutation)
    del keys, permutation
    _sort_groups(group_tails, group_order, is_first, prefix_bits + digit_bits)
    tails[indices], order[indices] = group_tails, group_order
