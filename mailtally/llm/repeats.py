"""Exact substring deduplication: remove every passage repeated in the corpus, using per-block suffix arrays.

A *window* is the first ``length`` bytes of a suffix. A global suffix array would shuffle about 12 times the
corpus size, so suffixes are instead partitioned to co-locate identical windows:

1. A window's *anchor* (minimiser) is the minimum hash of its quarter-length substrings. Adjacent windows usually
   share an anchor, so a text reduces to a few runs. A window whose anchor occurs only once cannot be a duplicate.
2. The remaining runs are extracted from the texts and shuffled by anchor.
3. Each task groups them into bounded-size blocks and builds each block's suffix array with a difference cover.
   A window is a duplicate if and only if it matches an adjacent entry in the array.
4. A skewed anchor that is too frequent for one block is salted across several. Each block emits its distinct
   windows once, and these go through the same steps again with anchors from longer substrings.

Exact duplicate texts are counted first and then processed as a single text.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    first,
    inline,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from mailtally.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    uint64_windows,
    ranges,
    run_start_mask,
    slices_by_size,
    find_true_runs,
)
from mailtally.llm.frames import (
    Store,
    distinct_texts,
    shuffle_partitions,
    stored,
    temporary_steps,
    text_bytes,
    text_digest,
    temp_column_name,
    with_struct_fields,
    join_text_results,
)
from mailtally.llm.suffix_sort import find_repeated_prefixes
from mailtally.llm.words import Texts, map_texts, slice_batches

_RUNS_SCHEMA = "array<struct<anchor long, occurrences long, start long, windows long>>"
_FRAGMENTS_SCHEMA = "digest binary, start long, key long, is_split boolean, text binary"
_MATCHES_SCHEMA = "digest binary, start long, end long, reported binary"
_REMOVAL_SCHEMA = "removed array<struct<start long, end long>>, kept binary"
_WINDOWS_PER_CHUNK = 2**16
_LONG_RUN_THRESHOLD = 2**10
# Skewed anchors are salted so that this many keys fit in one block.
_KEYS_PER_BLOCK = 4


@dataclass(frozen=True)
class RepeatSettings:
    """Minimum duplicate length and block size, in bytes. The block size does not affect the result."""

    length: int = 200
    block_bytes: int = 2**20

    def __post_init__(self) -> None:
        if self.length < 8 or self.block_bytes < 3 * _KEYS_PER_BLOCK * self.length:
            raise ValueError(
                "A repeat must have at least 8 bytes, and a block must hold a dozen repeats."
            )


def remove_repeats(
    docs: DataFrame, settings: RepeatSettings = RepeatSettings()
) -> DataFrame:
    """Add ``removed``, the maximal byte ranges covered by duplicate windows, and ``kept``, the remaining bytes.

    Texts are processed as UTF-8 bytes and a range may end mid-character, so ``kept`` is binary. A window is a duplicate
    if it occurs at any other position, even an overlapping one in the same text. All occurrences are removed, including
    those in duplicate rows. Nothing is removed from texts that are null, empty or shorter than a window.
    """
    spans_col = temp_column_name()
    with temporary_steps(docs.sparkSession) as store:
        sorted_spans = sort_array(collect_list(struct("start", "end"))).alias(spans_col)
        spans = stored(
            _find_repeated_ranges(docs, settings, store)
            .groupBy("digest")
            .agg(sorted_spans),
            "spans",
        )
    removal = map_texts(lambda: _remove_spans, _REMOVAL_SCHEMA, col(spans_col))
    return with_struct_fields(join_text_results(docs, spans), removal).drop(spans_col)


def _find_repeated_ranges(
    docs: DataFrame, settings: RepeatSettings, store: Store
) -> DataFrame:
    """Return the byte ranges (``digest``, ``start``, ``end``) covered by duplicate windows. Ranges may overlap."""
    width = max(settings.length // 4, 8)
    text_length = F.length(text_bytes()).cast("long").alias("end")
    texts = (
        docs.select(
            text_digest().alias("digest"),
            text_length,
            _anchor_runs_column(settings.length, width),
        )
        .filter(col("end") >= settings.length)
        .groupBy("digest", "end")
        .agg(count("*").alias("copies"), first("runs").alias("runs"))
    )
    texts = store(texts, "runs")
    duplicate_ranges = texts.filter("copies > 1").selectExpr(
        "digest", "0L AS start", "end"
    )

    passages = distinct_texts(docs)
    runs = texts.select("digest", "runs")
    while True:
        matches = _search_passages(passages, runs, settings, store)
        duplicate_ranges = duplicate_ranges.unionByName(
            matches.filter("reported IS NULL").drop("reported")
        )
        passages = matches.filter("reported IS NOT NULL").selectExpr(
            "digest", "start AS origin", "reported AS text"
        )
        if passages.isEmpty():
            return duplicate_ranges
        width = settings.length - (settings.length - width) // 8
        runs = store(
            passages.select(
                "digest", "origin", _anchor_runs_column(settings.length, width)
            ),
            "runs",
        )


def _anchor_runs_column(length: int, width: int) -> Column:
    return map_texts(lambda: partial(_anchor_runs, length, width), _RUNS_SCHEMA).alias(
        "runs"
    )


def _search_passages(
    passages: DataFrame, passage_runs: DataFrame, settings: RepeatSettings, store: Store
) -> DataFrame:
    """Extract the runs whose anchor occurs more than once and search them for duplicates, block by block.

    A passage is either a full text, keyed by ``digest``, or a substring of one starting at offset ``origin``.
    """
    passage_keys = passages.drop("text").columns
    runs = passage_runs.select(*passage_keys, inline("runs"))
    num_salts = ceil(
        F.sum(col("windows") + settings.length) * _KEYS_PER_BLOCK / settings.block_bytes
    )
    duplicate_anchors = (
        runs.groupBy("anchor")
        .agg(F.sum("occurrences").alias("total"), num_salts.alias("parts"))
        .filter("total > 1")
    )

    salted_key = xxhash64("anchor", pmod(xxhash64(*passage_keys, "start"), "parts"))
    fragment_spec = struct(
        "start",
        "windows",
        salted_key.alias("key"),
        (col("parts") > 1).alias("is_split"),
    )
    candidates = runs.join(store(duplicate_anchors.drop("total"), "anchors"), "anchor")
    fragment_specs = store(
        candidates.groupBy(passage_keys).agg(collect_list(fragment_spec).alias("cuts")),
        "cuts",
    )

    matches = (
        passages.join(fragment_specs, passage_keys)
        .mapInArrow(partial(_extract_fragments, settings.length), _FRAGMENTS_SCHEMA)
        .repartition(shuffle_partitions(passages), "key")
        .sortWithinPartitions("key")
        .mapInArrow(partial(_search_blocks, settings), _MATCHES_SCHEMA)
    )
    return store(matches, "findings")


def window_anchors(
    data: bytes, length: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's minimum ``width``-byte substring hash, and whether the window's prefix has that hash."""
    hashes = uint64_windows(data)[: len(data) - 7] * GOLDEN_GAMMA
    covered = 8
    while covered < width:
        step = min(covered, width - covered)
        hashes = (
            (hashes[:-step] ^ hashes[:-step] >> 29) + hashes[step:]
        ) * GOLDEN_GAMMA
        covered = covered + step

    min_hashes = hashes
    while covered < length:
        step = min(covered - width + 1, length - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes.view(np.int64), min_hashes == hashes[: len(min_hashes)]


def _anchor_runs(length: int, width: int, texts: pa.Array) -> pa.Array:
    """Return each text's runs of consecutive windows sharing an anchor, with the anchor's occurrence count per run."""
    data, offsets = Texts.of(texts, ending=b"")
    breaks = np.concatenate([offsets, offsets - length + 1])
    chunk_runs = [np.zeros((4, 0), np.int64)]
    for chunk_start in range(0, len(data) - length + 1, _WINDOWS_PER_CHUNK):
        anchors, is_prefix_anchor = window_anchors(
            data[chunk_start : chunk_start + _WINDOWS_PER_CHUNK + length - 1],
            length,
            width,
        )
        is_run_start = run_start_mask(anchors)
        is_run_start[
            breaks[(breaks >= chunk_start) & (breaks < chunk_start + len(anchors))]
            - chunk_start
        ] = True
        is_run_start[::_LONG_RUN_THRESHOLD] |= ~run_start_mask(
            anchors[::_LONG_RUN_THRESHOLD]
        )
        starts = np.flatnonzero(is_run_start)
        # If a run continues after its anchor slides out of the window, the anchor must occur again.
        recurrence_runs = (
            np.searchsorted(
                starts,
                np.flatnonzero(is_prefix_anchor[:-1] & ~is_run_start[1:]),
                side="right",
            )
            - 1
        )
        occurrences = 1 + np.bincount(recurrence_runs, minlength=len(starts))
        chunk_runs.append(
            np.stack(
                [
                    anchors[starts],
                    occurrences,
                    chunk_start + starts,
                    np.diff(starts, append=len(anchors)),
                ]
            )
        )

    anchors, occurrences, starts, window_counts = np.hstack(chunk_runs)
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    runs = to_struct_array(
        anchor=anchors,
        occurrences=occurrences,
        start=starts - offsets[text_indices],
        windows=window_counts,
    )
    in_bounds = starts + length <= offsets[text_indices + 1]
    return to_list_array(
        runs.filter(in_bounds), np.searchsorted(starts[in_bounds], offsets)
    )


def _extract_fragments(
    length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = Texts.of(batch["text"], ending=b"")
        text_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["cuts"])
        )
        starts, window_counts, keys, is_split = batch["cuts"].flatten().flatten()
        buffer_starts = offsets[text_indices] + starts
        fragments = [
            data[start:end]
            for start, end in zip(
                buffer_starts.tolist(),
                (buffer_starts + window_counts + length - 1).tolist(),
            )
        ]
        if "origin" in batch.schema.names:
            starts = pc.add(starts, batch["origin"].take(text_indices))
        columns = [
            batch["digest"].take(text_indices),
            starts,
            keys,
            is_split,
            pa.array(fragments, pa.binary()),
        ]
        yield pa.record_batch(
            columns, names=["digest", "start", "key", "is_split", "text"]
        )


def _search_blocks(
    settings: RepeatSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Group key-sorted fragments into blocks without splitting any key, and search each block."""
    pending = []
    for batch in batches:
        fragments = pa.concat_batches([*pending, batch])
        key_offsets = np.append(
            np.flatnonzero(run_start_mask(fragments["key"].to_numpy())), len(fragments)
        )
        key_bytes = np.diff(
            sizes_to_offsets(pc.binary_length(fragments["text"]))[key_offsets]
        )
        blocks = [
            fragments[key_offsets[keys.start] : key_offsets[keys.stop]]
            for keys in slices_by_size(key_bytes, settings.block_bytes)
        ]
        pending = blocks[-1:]
        for block in blocks[:-1]:
            yield from _search_block(block, settings.length)
    for block in pending:
        yield from _search_block(block, settings.length)


def _search_block(block: pa.RecordBatch, length: int) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate ranges in a block, then the distinct windows of its salted anchors with their bytes."""
    encoded = block["text"].dictionary_encode()
    fragment_ids, (data, offsets) = encoded.indices.to_numpy(), Texts.of(
        encoded.dictionary, ending=b""
    )
    _, first_rows, fragment_counts = np.unique(
        fragment_ids, return_index=True, return_counts=True
    )
    window_counts = np.diff(offsets) - length + 1
    is_duplicate, is_representative = find_repeated_prefixes(
        data, ranges(offsets[:-1], window_counts), length
    )
    is_duplicate[ranges(offsets[:-1], window_counts * (fragment_counts > 1))] = True

    def build_matches(
        rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, reported: pa.Array
    ) -> pa.RecordBatch:
        shift = block["start"].to_numpy()[rows] - offsets[fragment_ids[rows]]
        columns = {
            "start": starts + shift,
            "end": ends + length - 1 + shift,
            "reported": reported,
        }
        return pa.record_batch({"digest": block["digest"].take(rows), **columns})

    starts, ends = find_true_runs(is_duplicate)
    run_offsets = np.searchsorted(starts, offsets)
    run_counts = np.diff(run_offsets)[fragment_ids]
    run_indices = ranges(run_offsets[fragment_ids], run_counts)
    rows = np.repeat(np.arange(len(block)), run_counts)
    yield build_matches(
        rows,
        starts[run_indices],
        ends[run_indices],
        pa.nulls(len(run_indices), pa.binary()),
    )

    is_split = block["is_split"].to_numpy(zero_copy_only=False)[first_rows]
    starts, ends = find_true_runs(
        is_representative & np.repeat(is_split, np.diff(offsets))
    )
    reported = pa.array(
        [data[start : end + length - 1] for start, end in zip(starts, ends)],
        pa.binary(),
    )
    yield build_matches(
        first_rows[np.searchsorted(offsets, starts, side="right") - 1],
        starts,
        ends,
        reported,
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Merge overlapping or adjacent spans and remove them from each text. Spans must be sorted."""
    data, offsets = Texts.of(texts)
    text_indices = np.repeat(
        np.arange(len(texts)), pc.list_value_length(spans).fill_null(0)
    )
    starts, ends = (
        offsets[text_indices] + column.to_numpy()
        for column in spans.flatten().flatten()
    )
    max_ends = np.maximum.accumulate(ends)
    is_new_span = starts > np.append(-1, max_ends)[:-1]
    starts = starts[is_new_span]
    ends = max_ends[np.roll(is_new_span, -1)]
    text_starts = offsets[text_indices[is_new_span]]

    # Each kept segment runs from a text start or span end to the next span start or text end.
    kept_starts = np.sort(np.append(offsets[:-1], ends))
    kept_ends = np.sort(np.append(offsets[1:] - 1, starts))
    kept_segments = pa.array(
        [
            data[start:end]
            for start, end in zip(kept_starts.tolist(), kept_ends.tolist())
        ],
        pa.binary(),
    )
    return to_struct_array(
        removed=to_list_array(
            to_struct_array(start=starts - text_starts, end=ends - text_starts),
            np.searchsorted(starts, offsets),
        ),
        kept=pc.binary_join(
            to_list_array(kept_segments, np.searchsorted(kept_starts, offsets)), b""
        ),
    )
