"""Vectorized tokenization and word/n-gram hashing for Arrow text batches, with no per-word Python objects."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from mailtally.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    uint64_windows,
    group_sums,
    mix64,
    ranges,
    slices_by_size,
    find_true_runs,
)
from mailtally.llm.frames import set_default_batch_limit, text_bytes

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NON_WHITESPACE_TABLE = bytes(not bytes([byte]).isspace() for byte in range(256))
# Treat non-ASCII bytes as letters so that words in any script are not split.
ALPHANUMERIC_TABLE = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# Maximum bytes of text a task processes at a time. A longer text gets its own slice.
_SLICE_BYTES = 2**19
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)


class Texts(NamedTuple):
    """A buffer of concatenated, whitespace-terminated texts. Text ``i`` starts at byte offset ``bounds[i]``."""

    data: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, ending: bytes = b"\n") -> "Texts":
        """Build the buffer from an Arrow binary array, which must not contain nulls."""
        sizes = pc.binary_length(texts).to_numpy() + len(ending)
        return cls(ending.join([*texts.to_pylist(), b""]), sizes_to_offsets(sizes))

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return self._replace(data=self.data.lower())

    def flags(self, lookup_table: bytes) -> np.ndarray:
        """Return a boolean mask by mapping each byte through a 256-entry lookup table of zeros and ones."""
        return np.frombuffer(self.data.translate(lookup_table), bool)

    def letters_and_digits(self) -> np.ndarray:
        """Return a byte mask that excludes whitespace and punctuation in ASCII, Latin-1 and U+2000 to U+2FFF."""
        data = np.frombuffer(self.data, np.uint8)
        mask = self.flags(ALPHANUMERIC_TABLE).copy()
        for lead_byte, size in ((0xC2, 2), (0xE2, 3)):
            mask.put(
                np.flatnonzero(data == lead_byte)[:, None] + np.arange(size),
                False,
                mode="clip",
            )
        return mask

    def words(self, lookup_table: bytes = NON_WHITESPACE_TABLE) -> "Words":
        """Tokenize the texts into maximal runs of the bytes flagged in ``lookup_table``."""
        return self.runs(self.flags(lookup_table))

    def runs(self, mask: np.ndarray) -> "Words":
        """Return one word for each maximal run of true values in the byte mask."""
        starts, ends = find_true_runs(mask)
        return Words(self.data, starts, ends, np.searchsorted(starts, self.bounds))


class Words(NamedTuple):
    """Words stored as byte spans of ``data``. ``bounds[i]`` is the index of the first word of text ``i``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        blocks = uint64_windows(self.data)
        sizes = self.ends - self.starts
        hashes = mix64(blocks[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

        long_word_idx = np.flatnonzero(sizes > 8)
        tail_block_counts = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, tail_block_counts)
        offset = 8 * ranges(1, tail_block_counts)
        tail_blocks = (
            blocks[self.starts[word_idx] + offset]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offset, 8)]
        )
        hashes[long_word_idx] += group_sums(
            mix64(mix64(tail_blocks) + offset.view(np.uint64)),
            sizes_to_offsets(tail_block_counts),
        )
        return mix64(hashes + sizes.view(np.uint64))


def hash_ngrams(
    hashes: np.ndarray, bounds: np.ndarray, offsets: range | tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes and their per-text bounds. N-grams never cross a text boundary.

    ``offsets`` are relative word positions: ``range(3)`` gives trigrams, and ``(0, 2)`` bigrams that skip one word.
    """
    num_windows = max(len(hashes) - offsets[-1], 0)
    ngram_hashes = np.zeros(num_windows, np.uint64)
    for offset in offsets:
        ngram_hashes = mix64(
            ngram_hashes * GOLDEN_GAMMA
            + hashes[offset : offset + num_windows]
            + np.uint64(offset)
        )
    ngram_counts = np.maximum(np.diff(bounds) - offsets[-1], 0)
    return ngram_hashes[ranges(bounds[:-1], ngram_counts)], sizes_to_offsets(
        ngram_counts
    )


def iter_text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of up to ``max_bytes``. Texts are never split, so a longer text gets its own slice."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = _SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the size of their ``text`` column, using ``iter_text_slices``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"], max_bytes)
    )


def map_texts(
    fn_factory: Callable[[], Callable[..., pa.Array]],
    return_type: str,
    *extra_cols: Column
) -> Column:
    """Build a column by applying an Arrow UDF to slices of the texts and ``extra_cols``.

    ``fn_factory`` is called once per task and returns the function to apply to each slice.
    Multiple such columns share one Python worker, which they would not as iterator UDFs.
    """
    map_fn = None

    def process_batch(batch: pa.Array) -> pa.Array:
        nonlocal map_fn
        map_fn, columns = map_fn or fn_factory(), batch.flatten()
        return pa.concat_arrays(
            [
                map_fn(*(col[row_slice] for col in columns))
                for row_slice in iter_text_slices(columns[0])
            ]
        )

    set_default_batch_limit(SparkSession.active())
    return arrow_udf(process_batch, return_type)(struct(text_bytes(), *extra_cols))
