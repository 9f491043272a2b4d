"""Blockwise suffix sorting with a difference cover (Kärkkäinen, "Fast BWT in Small Space", 2007).

For any two positions there is an offset, smaller than the period, that shifts both into the cover. Once the
suffixes starting in the cover are ranked, two suffixes that share their first ``PERIOD`` bytes can be ordered
with a single rank comparison, regardless of their common prefix length. The suffix array is then generated one
bucket at a time and never fully materialised.
"""

from collections.abc import Iterator

import numpy as np

from mailtally.llm.arrays import uint64_windows, run_start_mask

# Every residue modulo the period is the difference of two members of the cover.
PERIOD = 64
COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_IN_COVER = np.isin((np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER)
_STEPS_TO_COVER = (_IN_COVER[:, None] & _IN_COVER).argmax(axis=2)
_PLACE_IN_COVER = np.searchsorted(COVER, np.arange(PERIOD))
_BUCKET_SUFFIXES = 2**14


class CoverSample:
    """Difference cover sample: the suffixes starting in the cover, ranked by at least their first ``depth`` bytes."""

    def __init__(self, data: bytes, depth: int):
        starts = (np.arange(0, len(data) + PERIOD, PERIOD)[:, None] + COVER).ravel()
        self._ranks = _dense_ranks(_prefixes(data, PERIOD)[starts])
        periods = 1
        # Prefix doubling: the sample is periodic, so a pair of ranks gives the rank at twice the depth.
        while periods * PERIOD < depth and self._ranks.max() < len(starts):
            next_ranks = np.zeros_like(self._ranks)
            next_ranks[: -periods * len(COVER)] = self._ranks[periods * len(COVER) :]
            self._ranks = _dense_ranks(self._ranks * (len(starts) + 1) + next_ranks)
            periods = 2 * periods

    def compare(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Compare pairs of suffixes that share their first ``PERIOD`` bytes, returning -1, 0 or 1 for each."""
        offsets = _STEPS_TO_COVER[left % PERIOD, right % PERIOD]
        return np.sign(self._rank(left + offsets) - self._rank(right + offsets))

    def _rank(self, starts: np.ndarray) -> np.ndarray:
        return self._ranks[
            starts // PERIOD * len(COVER) + _PLACE_IN_COVER[starts % PERIOD]
        ]


def iter_sorted_buckets(
    data: bytes, suffixes: np.ndarray, depth: int, bucket_size: int = _BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Yield the given suffixes in buckets, sorted by their first ``depth`` bytes.

    The data is treated as zero-padded. Suffixes that share their first ``depth`` bytes are in the same bucket.
    """
    sample = CoverSample(data, depth)
    prefixes = _prefixes(data, PERIOD)
    bucket_keys = uint64_windows(data, ">")[suffixes] >> 8 * max(8 - depth, 0)
    splitters = np.unique(np.sort(bucket_keys)[::bucket_size])
    bucket_ids = np.searchsorted(splitters, bucket_keys, side="right").astype(np.int32)
    for bucket_id in range(1, len(splitters) + 1):
        bucket = suffixes[bucket_ids == bucket_id]
        bucket = bucket[np.argsort(prefixes[bucket])]
        _resolve_ties(bucket, run_start_mask(prefixes[bucket]), sample)
        yield bucket


def find_repeated_prefixes(
    data: bytes, suffixes: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return two boolean masks over the data, both false at positions that are not in ``suffixes``.

    The first marks suffixes that share their first ``length`` bytes with another given suffix. The second
    marks exactly one representative suffix for each distinct prefix.
    """
    is_repeated = np.zeros(len(data), bool)
    is_representative = np.zeros(len(data), bool)
    prefixes = _prefixes(data, length)
    is_representative[suffixes] = True
    for bucket in iter_sorted_buckets(data, suffixes, length):
        for start in range(0, len(bucket), _BUCKET_SUFFIXES):
            chunk = bucket[start : start + _BUCKET_SUFFIXES + 1]
            duplicate_indices = np.flatnonzero(~run_start_mask(prefixes[chunk]))
            is_repeated[chunk[duplicate_indices]] = is_repeated[
                chunk[duplicate_indices - 1]
            ] = True
            is_representative[chunk[duplicate_indices]] = False
    return is_repeated, is_representative


def _resolve_ties(
    bucket: np.ndarray, is_run_start: np.ndarray, sample: CoverSample
) -> None:
    """Sort all runs of tied suffixes in place, using a vectorised three-way quicksort on the sample's ranks."""
    indices = np.arange(len(bucket))
    while len(indices):
        is_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        indices = indices[is_tied]
        is_run_start = is_run_start[is_tied]
        run_starts = np.flatnonzero(is_run_start)
        run_ids = np.cumsum(is_run_start) - 1
        pivots = bucket[
            indices[(run_starts + np.append(run_starts[1:], len(indices))) // 2]
        ]
        partition_keys = (
            3 * run_ids + 1 + sample.compare(bucket[indices], pivots[run_ids])
        )

        order = np.argsort(partition_keys, kind="stable")
        bucket[indices], partition_keys = bucket[indices[order]], partition_keys[order]
        differs_from_pivot = partition_keys % 3 != 1
        indices = indices[differs_from_pivot]
        is_run_start = run_start_mask(partition_keys[differs_from_pivot])


def _prefixes(data: bytes, length: int) -> np.ndarray:
    """Return a strided view of every suffix's first ``length`` bytes, valid up to two periods past the end."""
    return np.ndarray(
        len(data) + 2 * PERIOD,
        f"S{length}",
        data + bytes(2 * PERIOD + length),
        strides=1,
    )


def _dense_ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(run_start_mask(keys[order]))
    return ranks
