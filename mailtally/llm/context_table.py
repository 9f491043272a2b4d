"""Context counts stored as a Spark table, which grows with the corpus and is never collected or broadcast.

Texts are grouped into bounded-size bundles, and the table is split by hash range into bounded-size partitions. Slots
are stored and shuffled as compressed paths. A bundle sends each partition one lookup request with all its distinct
paths in that partition, so a frequent context does not become a hot key.

Requests and responses are each about as large as the raw text, so both are shuffled in waves. Counting deletes a
wave's requests as soon as they are processed; scoring keeps only one wave's requests and responses at a time.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain, pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    floor,
    isnotnull,
    lit,
    pmod,
    struct,
)

from mailtally.llm.arrays import (
    group_sorted_batches,
    sizes_to_offsets,
    partition_by_hash_range,
    packed,
    packed_numbers,
    release_memory,
    returning_memory,
    run_start_mask,
    slices_by_size,
    unpacked,
    unpacked_numbers,
)
from mailtally.llm.bit_model import (
    Block,
    Predicted,
    Predictors,
    find_hot_contexts,
    predict_paths,
    ensure_tokenized,
)
from mailtally.llm.frames import (
    Store,
    repartition_by_group,
    step_settings,
    stored_in_waves,
)
from mailtally.llm.paths import PATH_NIBBLES, Paths, spans
from mailtally.llm.vocabulary import Tokens

Task = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
Result = TypeVar("Result")

_PATHS_SCHEMA = "size int, heads binary, tails binary, counts binary"
_PREDICTIONS_SCHEMA = "bundle int, logits binary, confidence binary"
_PATHS_PER_ROW = 2**11
_PATHS_PER_BATCH = 2**16
_LOOKUP_BATCH_SIZE = 2**20
_MIN_WAVES = 5
_MAX_TABLE_PASSES = 3


@dataclass(frozen=True)
class ContextTable:
    """Paths in ascending order and their ``counts``, in rows numbered by ``piece`` within each partition (``part``).

    ``busy`` holds the hot context heads sampled from one bundle. They affect partition skew but not the counts.
    """

    paths: DataFrame
    parts: int
    code: np.ndarray
    busy: np.ndarray

    @classmethod
    def count(
        cls, bundles: DataFrame, code: np.ndarray, parts: int, store: Store
    ) -> tuple["ContextTable", DataFrame]:
        """Count each context's continuations across all bundles. The table is valid while ``store`` retains its data.

        Also return leave-one-out predictions for the same bundles, in the format of ``answers``.
        """
        largest_bundle_id = bundles.agg(
            F.max(struct("tokens", "bundle"))["bundle"]
        ).first()[0]
        sample = bundles.filter(col("bundle") == lit(largest_bundle_id))
        with step_settings(bundles.sparkSession):
            heads = sample.mapInArrow(
                partial(_emit_hot_contexts, code, parts), "head long"
            ).toArrow()
        hot_heads = np.unique(heads["head"].to_numpy().view(np.uint64))

        requests = bundles.mapInArrow(
            partial(_build_lookup_requests, code, hot_heads, parts, True),
            f"bundle int, part int, {_PATHS_SCHEMA}",
        )
        results = _map_request_partitions(
            requests,
            parts,
            _aggregate_counts,
            f"part int, piece int, {_PATHS_SCHEMA}, {_PREDICTIONS_SCHEMA}",
            store,
        )
        paths = results.filter(isnotnull("piece")).drop("bundle", *Predictors._fields)
        predictions = results.filter(isnotnull("bundle")).select(
            "part", "bundle", *Predictors._fields
        )
        return cls(paths, parts, code, hot_heads), predictions

    @property
    def rows(self) -> DataFrame:
        """The expanded table: for each ``part``, the hashes of its ``slots`` and their ``counts``."""
        partitioned = repartition_by_group(self.paths, "part", self.parts, "piece")
        return partitioned.mapInArrow(
            _expand_paths_to_slots, "part int, slots binary, counts binary"
        )

    def answers(self, bundles: DataFrame) -> DataFrame:
        """Look up the predictions that each ``bundle`` needs from each ``part``."""
        build_requests = partial(
            _build_lookup_requests, self.code, self.busy, self.parts, False
        )
        requests = bundles.mapInArrow(
            build_requests, f"bundle int, part int, {_PATHS_SCHEMA}"
        )
        combined = self.paths.unionByName(requests, allowMissingColumns=True)
        partitioned = repartition_by_group(
            combined, "part", self.parts, asc_nulls_last("piece")
        )
        return partitioned.mapInArrow(
            _process_lookup_requests, f"part int, {_PREDICTIONS_SCHEMA}"
        )

    def map_bundles(
        self,
        bundles: DataFrame,
        num_bundles: int,
        task: Task,
        schema: str,
        store: Store,
    ) -> DataFrame:
        """Run a task that uses ``process_predicted_bundles``, scanning the full table once per wave of bundles."""
        num_cores = bundles.sparkSession.sparkContext.defaultParallelism
        results = []
        wave_size = num_cores * count_chunks(num_bundles, num_cores * _MAX_TABLE_PASSES)
        for start, end in pairwise([*range(0, num_bundles, wave_size), num_bundles]):
            wave = bundles.filter(col("bundle").between(start, end - 1))
            combined = wave.unionByName(self.answers(wave), allowMissingColumns=True)
            results.append(
                store(
                    repartition_by_group(
                        combined, "bundle", end - start, "part"
                    ).mapInArrow(task, schema),
                    "results",
                )
            )
        return reduce(DataFrame.unionByName, results)


def bundle_texts(
    texts: DataFrame,
    num_bundles: int,
    code: np.ndarray,
    label_col: str,
    *sort_cols: str,
) -> DataFrame:
    """Return one row per ``bundle`` with its texts' tokens and ``labels``, sorted by label and then ``sort_cols``."""

    @returning_memory
    def encode_bundle(rows: pa.Table) -> pa.RecordBatch:
        vocabulary, token_ids = ensure_tokenized(rows["text"].combine_chunks(), code)
        return pa.record_batch(
            {
                "bundle": pa.array([rows["bundle"][0].as_py()], pa.int32()),
                "tokens": [len(token_ids)],
                "vocabulary": [packed(np.frombuffer(vocabulary, np.uint8))],
                "ids": [packed_numbers(token_ids, np.int32)],
                "labels": pa.ListArray.from_arrays(
                    [0, len(rows)], rows[label_col].combine_chunks()
                ),
            }
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            encode_bundle(pa.Table.from_batches(group))
            for _, group in group_sorted_batches(batches, "bundle")
        )

    labels_schema = f"labels array<{texts.schema[label_col].dataType.simpleString()}>"
    partitioned = repartition_by_group(
        texts, "bundle", num_bundles, label_col, *sort_cols
    )
    return partitioned.mapInArrow(
        encode_partition,
        f"bundle int, tokens long, vocabulary binary, ids binary, {labels_schema}",
    )


def map_with_predictions(
    bundles: DataFrame,
    predictions: DataFrame,
    num_groups: int,
    task: Task,
    schema: str,
    store: Store,
) -> DataFrame:
    """Run a task that uses ``process_predicted_bundles``. A bundle's ``group`` is its ID modulo ``num_groups``."""
    combined = bundles.unionByName(predictions, allowMissingColumns=True).withColumn(
        "group", pmod("bundle", lit(num_groups))
    )
    results = []
    for start, end in _plan_waves(combined, num_groups):
        wave = repartition_by_group(
            combined.filter(col("group").between(start, end - 1)),
            "group",
            end - start,
            "bundle",
            "part",
        )
        results.append(store(wave.mapInArrow(task, schema), "results"))
    return reduce(DataFrame.unionByName, results)


def process_predicted_bundles(
    batches: Iterator[pa.RecordBatch],
    code: np.ndarray,
    busy: np.ndarray,
    func: Callable[[pa.Array, Predicted], Result],
) -> Iterator[Result]:
    """Apply ``func`` to each bundle's labels and predicted block. Rows must be sorted by ``bundle`` and ``part``.

    A decoded bundle is about 20 times the size of its text, so it is freed before the next one is read.
    """

    @returning_memory
    def process_bundle(bundle_batches: Iterator[pa.RecordBatch]) -> Result:
        first_batch = next(bundle_batches)
        block = Block.of(_tokens(first_batch), code, busy)
        release_memory()
        block = block.without_paths()
        release_memory()
        predicted = _decode_predictors(
            pa.Table.from_batches(chain([first_batch[1:]], bundle_batches))
        ).fill(block)
        release_memory()
        return func(first_batch["labels"][0].values, predicted)

    return (
        process_bundle(group) for _, group in group_sorted_batches(batches, "bundle")
    )


def count_chunks(total: float, chunk_size: int) -> int:
    """Return the number of chunks needed to hold ``total``, with a minimum of one."""
    return max(math.ceil(total / chunk_size), 1)


def _plan_waves(df: DataFrame, num_groups: int) -> list[tuple[int, int]]:
    """Return each wave's range of groups. All but the last have the same size, large enough to use every core."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return list(
        pairwise(
            [
                *range(
                    0,
                    num_groups,
                    num_cores * max(num_groups // (num_cores * _MIN_WAVES), 1),
                ),
                num_groups,
            ]
        )
    )


def _map_request_partitions(
    requests: DataFrame, parts: int, task: Task, schema: str, store: Store
) -> DataFrame:
    """Run a task on each partition's lookup requests."""
    waves, results = _plan_waves(requests, parts), []
    with stored_in_waves(
        requests, floor(col("part") / waves[0][1]), len(waves)
    ) as requests_by_wave:
        for (start, end), wave_requests in zip(waves, requests_by_wave):
            results.append(
                store(
                    repartition_by_group(wave_requests, "part", end - start).mapInArrow(
                        task, schema
                    ),
                    "answers",
                )
            )
    return reduce(DataFrame.unionByName, results)


def _tokens(rows: pa.Table | pa.RecordBatch) -> Tokens:
    vocabulary = rows["vocabulary"][0].as_py()
    token_ids = rows["ids"][0].as_py()
    return Tokens(
        unpacked(vocabulary, np.uint8).tobytes(), unpacked_numbers(token_ids, np.int32)
    )


def _decode_predictors(predictions: pa.Table) -> Predictors:
    confidence = _unpack_groups(predictions["confidence"], np.uint8)
    logits = np.empty(len(confidence), np.int32)
    offset = 0
    for encoded in predictions["logits"]:
        decoded = _run_length_decode(encoded.as_py(), np.int32)
        logits[offset : offset + len(decoded)] = decoded
        offset += len(decoded)
    return Predictors(logits, confidence)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (batch[i : i + 1] for batch in batches for i in range(len(batch)))


def _emit_hot_contexts(
    code: np.ndarray, parts: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row in _iter_rows(batches):
        yield pa.record_batch(
            {
                "head": find_hot_contexts(_tokens(row), code, 1 / (2 * parts)).view(
                    np.int64
                )
            }
        )


def _build_lookup_requests(
    code: np.ndarray,
    busy: np.ndarray,
    parts: int,
    with_counts: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    @returning_memory
    def build_bundle_requests(row: pa.RecordBatch) -> pa.RecordBatch:
        block = Block.of(_tokens(row), code, busy)
        partition_ids, offsets = partition_by_hash_range(block.paths.heads, parts)
        encoded_cols = _encode_path_columns(
            block.paths, block.counts() if with_counts else None, offsets
        )
        return pa.record_batch(
            {
                "bundle": np.full_like(partition_ids, row["bundle"][0].as_py()),
                "part": partition_ids,
                **encoded_cols,
            }
        )

    for requests in map(build_bundle_requests, _iter_rows(batches)):
        yield from (
            requests[row_slice]
            for row_slice in slices_by_size(
                requests["size"].to_numpy(), _PATHS_PER_BATCH
            )
        )


def _run_length_encode(values: np.ndarray) -> bytes:
    """Run-length encode the array's bytes. Along a path, logits change only where other paths branch off."""
    run_starts = run_start_mask(data := values.view(np.uint8))
    packed_mask = packed(np.packbits(run_starts))
    return (
        len(data).to_bytes(4)
        + len(packed_mask).to_bytes(4)
        + packed_mask
        + packed(data.compress(run_starts))
    )


def _run_length_decode(data: bytes, dtype: type) -> np.ndarray:
    num_bytes = int.from_bytes(data[:4])
    mask_end = 8 + int.from_bytes(data[4:8])
    run_starts = np.unpackbits(
        unpacked(data[8:mask_end], np.uint8), count=num_bytes
    ).astype(np.intp)
    run_starts[0] = 0
    return unpacked(data[mask_end:], np.uint8).take(run_starts.cumsum()).view(dtype)


def _pack_groups(
    values: np.ndarray,
    offsets: np.ndarray,
    pack: Callable[[np.ndarray], bytes] = packed,
) -> pa.Array:
    return pa.array(
        [pack(values[start:end]) for start, end in pairwise(offsets.tolist())],
        pa.binary(),
    )


def _unpack_groups(
    column: Iterable[pa.Scalar],
    dtype: type,
    unpack: Callable[..., np.ndarray] = unpacked,
) -> np.ndarray:
    return np.concatenate(
        [np.empty(0, dtype), *(unpack(encoded.as_py(), dtype) for encoded in column)]
    )


def _encode_path_columns(
    paths: Paths, counts: np.ndarray | None, offsets: np.ndarray
) -> dict[str, pa.Array]:
    sizes = pa.array(np.diff(offsets), pa.int32())
    pack = partial(packed_numbers, dtype=np.int64)
    encoded_counts = (
        pa.nulls(len(sizes), pa.binary())
        if counts is None
        else _pack_groups(counts, offsets, pack)
    )
    return {
        "size": sizes,
        **{
            name: _pack_groups(values, offsets)
            for name, values in paths._asdict().items()
        },
        "counts": encoded_counts,
    }


def _decode_paths(rows: pa.Table) -> Paths:
    return Paths(*(_unpack_groups(rows[name], np.uint64) for name in Paths._fields))


def _decode_counts(rows: pa.Table) -> np.ndarray:
    return _unpack_groups(rows["counts"].drop_null(), np.int64, unpacked_numbers)


def _aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each partition's count table rows and its predictions for the bundles that contributed the counts."""
    for partition_id, group in group_sorted_batches(batches, "part"):
        paths, counts, predictions = _compute_predictions(list(group), leave_out=1)
        nonzero_indices = np.flatnonzero(counts > 0)
        offsets = np.append(
            np.arange(0, len(nonzero_indices), _PATHS_PER_ROW), len(nonzero_indices)
        )
        piece_ids = np.arange(len(offsets) - 1, dtype=np.int32)
        encoded_cols = _encode_path_columns(
            Paths(*(values.take(nonzero_indices) for values in paths)),
            counts.take(nonzero_indices),
            offsets,
        )
        table = pa.table(
            {
                "part": np.full_like(piece_ids, partition_id),
                "piece": piece_ids,
                **encoded_cols,
            }
        )
        yield from pa.concat_tables(
            [table, pa.table(predictions)], promote_options="default"
        ).to_batches()


def _expand_paths_to_slots(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for partition_id, group in group_sorted_batches(batches, "part"):
        rows = pa.Table.from_batches(group)
        paths = _decode_paths(rows)
        slots = paths.slots(_decode_counts(rows))
        encoded_cols = {
            "slots": [paths.slot_hashes()[slots.numbers].tobytes()],
            "counts": [slots.counts.tobytes()],
        }
        yield pa.record_batch(
            {"part": pa.array([partition_id], pa.int32()), **encoded_cols}
        )


def _process_lookup_requests(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Buffer each partition's counts, which arrive first, then process its lookup requests in bounded batches."""
    for _, group in group_sorted_batches(batches, "part"):
        count_batches = []
        request_batches = []
        num_pending_paths = 0
        for batch in group:
            if num_count_rows := batch["bundle"].null_count:
                count_batches.append(batch[:num_count_rows])
            if num_count_rows < len(batch):
                request_batches.append(batch[num_count_rows:])
                num_pending_paths += request_batches[-1]["size"].to_numpy().sum()
            if num_pending_paths >= _LOOKUP_BATCH_SIZE:
                yield _compute_predictions(count_batches + request_batches)[-1]
                request_batches, num_pending_paths = [], 0
        if request_batches:
            yield _compute_predictions(count_batches + request_batches)[-1]


def _compute_predictions(
    batches: list[pa.RecordBatch], leave_out: int = 0
) -> tuple[Paths, np.ndarray, pa.RecordBatch]:
    """Return distinct paths, their summed counts and one prediction row per request. Count table rows must come first."""
    rows = pa.Table.from_batches(batches)
    input_paths = _decode_paths(rows)
    input_counts = _decode_counts(rows)
    requests = rows[rows["bundle"].null_count :]
    paths, ranks = input_paths.distinct()
    counts = np.bincount(
        ranks[: len(input_counts)], input_counts, len(paths.heads)
    ).astype(np.int64)
    predictors = predict_paths(paths, counts, leave_out)

    request_offsets = sizes_to_offsets(requests["size"].to_numpy())
    requested_paths = Paths(*(values[-request_offsets[-1] :] for values in input_paths))
    prefix_lengths = requested_paths.shared()
    prefix_lengths[request_offsets[:-1]] = 0
    suffix_lengths = requested_paths.sizes() - prefix_lengths
    indices = spans(
        PATH_NIBBLES * ranks[-request_offsets[-1] :].astype(np.int64) + prefix_lengths,
        suffix_lengths,
    )
    output_offsets = sizes_to_offsets(suffix_lengths)[request_offsets]
    logits, confidence = (values.take(indices) for values in predictors)
    encoded_cols = {
        "logits": _pack_groups(logits, output_offsets, _run_length_encode),
        "confidence": _pack_groups(confidence, output_offsets),
    }
    key_cols = {name: requests[name].combine_chunks() for name in ("part", "bundle")}
    return paths, counts, pa.record_batch({**key_cols, **encoded_cols})
