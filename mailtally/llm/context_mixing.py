"""Language-model scoring with online logistic context mixing (Mahoney, "Adaptive Weighing of Context Models", 2005).

Several hashed contexts each predict the next bit. A logistic mixer combines their logits using weights selected by a
gate, and an adaptive probability map calibrates the result. The sum of the per-bit costs is the text's code length:
bits per byte are low for text similar to the training corpus, and high for junk and other languages.

Training makes three passes over the full corpus. The first counts byte frequencies. The second counts what follows each
context, in a table with a separate entry for every observed context. The third trains the mixer and probability map
online on each shard of the corpus and merges the results. The model is then frozen, so identical texts get identical
scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from mailtally.llm.arrays import group_sorted_batches
from mailtally.llm.bit_model import (
    CONTEXTS,
    GATES,
    LEVELS,
    Mixer,
    Predicted,
    block_code_lengths,
    build_byte_code,
    to_byte_stream,
    compute_calibrated_costs,
    count_total_slots,
)
from mailtally.llm.context_table import (
    ContextTable,
    bundle_texts,
    map_with_predictions,
    count_chunks,
    process_predicted_bundles,
)
from mailtally.llm.frames import (
    distinct_texts,
    reduced_batch_size,
    shuffle_partitions,
    stored,
    temporary_steps,
    text_bytes,
    join_text_results,
)
from mailtally.llm.training import ARRAY_CHUNKS_SCHEMA, to_array_chunks, sum_arrays
from mailtally.llm.words import slice_batches

# Blocks are joined to the context table in bundles, so contexts shared within a bundle are looked up only once.
_BLOCKS_PER_BUNDLE = 8
_SCORES_SCHEMA = "digest binary, score double, bits_per_byte double"


@dataclass(frozen=True)
class ContextSettings:
    """Sizes that control how much data a task processes at a time. They do not limit what is counted."""

    shard_bytes: int = 16 * 2**20
    block_bytes: int = 2**20
    part_slots: int = 2**23


@dataclass(frozen=True)
class ContextModel:
    """A fitted model: the byte code table, context counts, per-gate weights and calibrated bit costs."""

    code: np.ndarray
    table: ContextTable
    weights: np.ndarray
    costs: np.ndarray
    settings: ContextSettings

    def score(self, docs_df: DataFrame) -> DataFrame:
        """Add ``score`` (the log10 probability of the text's words and end-of-text marker) and ``bits_per_byte``.

        ASCII case and the type and amount of whitespace are ignored. Null or empty text is scored as just the marker.
        """
        size_df = docs_df.agg(F.sum(length(text_bytes()) + 2))
        parallelism = docs_df.sparkSession.sparkContext.defaultParallelism
        num_blocks = count_chunks(size_df.first()[0] or 0, self.settings.block_bytes)
        num_bundles = max(
            count_chunks(num_blocks, _BLOCKS_PER_BUNDLE), min(num_blocks, parallelism)
        )
        texts_df = distinct_texts(docs_df).withColumn(
            "bundle", pmod(xxhash64("digest"), lit(num_bundles)).cast("int")
        )
        score_fn = partial(
            _score_bundles, self.code, self.table.busy, self.weights, self.costs
        )
        with reduced_batch_size(docs_df.sparkSession), temporary_steps(
            docs_df.sparkSession
        ) as materialize:
            bundles_df = materialize(
                bundle_texts(texts_df, num_bundles, self.code, "digest"), "bundles"
            )
            scores_df = self.table.map_bundles(
                bundles_df, num_bundles, score_fn, _SCORES_SCHEMA, materialize
            )
            return join_text_results(docs_df, stored(scores_df, "context-scores"))


def fit_context_model(
    train_df: DataFrame, settings: ContextSettings = ContextSettings()
) -> ContextModel:
    """Fit the model on all texts, including duplicates. With no training data, each encoded bit costs one bit."""
    texts_df = train_df.select("doc_id", text_bytes().alias("text"))
    with reduced_batch_size(train_df.sparkSession):
        frequencies = sum_arrays(
            texts_df.mapInArrow(_count_bytes, ARRAY_CHUNKS_SCHEMA), 256, np.float64
        )
    code = build_byte_code(frequencies)
    num_shards = count_chunks(frequencies.sum(), settings.shard_bytes)
    num_blocks = num_shards * count_chunks(
        frequencies.sum() / num_shards, settings.block_bytes
    )
    num_partitions = max(
        count_chunks(count_total_slots(frequencies, code), settings.part_slots),
        shuffle_partitions(train_df),
    )

    # Blocks and bundles are both assigned to shards by ID modulo ``num_shards``, preserving order within each shard.
    bundles_per_shard = count_chunks(num_blocks // num_shards, _BLOCKS_PER_BUNDLE)
    bundle_idx = floor(
        floor(col("block") / num_shards)
        * bundles_per_shard
        / (num_blocks // num_shards)
    )
    assigned_df = _assign_blocks(texts_df, num_blocks).withColumn(
        "bundle", (bundle_idx * num_shards + col("block") % num_shards).cast("int")
    )

    with reduced_batch_size(train_df.sparkSession), temporary_steps(
        train_df.sparkSession
    ) as materialize:
        bundles_df = materialize(
            bundle_texts(
                assigned_df, num_shards * bundles_per_shard, code, "block", "draw"
            ),
            "bundles",
        )
        table, predictions = ContextTable.count(
            bundles_df, code, num_partitions, materialize
        )
        shard_stats_df = map_with_predictions(
            bundles_df,
            predictions,
            num_shards,
            partial(_train_mixers, code, table.busy),
            ARRAY_CHUNKS_SCHEMA,
            materialize,
        )
        merged_stats = sum_arrays(
            shard_stats_df, GATES * (CONTEXTS + LEVELS), np.float64
        ).reshape(GATES, -1)
        table = replace(table, paths=stored(table.paths, "context-counts"))

    weighted_sums = merged_stats[:, :CONTEXTS]
    level_counts = merged_stats[:, CONTEXTS:]
    weights = (weighted_sums + Mixer().weights) / (
        level_counts.sum(axis=1, keepdims=True) + 1
    )
    return ContextModel(
        code, table, weights, compute_calibrated_costs(level_counts), settings
    )


def _assign_blocks(texts_df: DataFrame, blocks: int) -> DataFrame:
    """Assign rows to blocks by content hash, salting duplicates with a sequence number to avoid skew."""
    salted_df = (
        texts_df.groupBy("doc_id", "text")
        .count()
        .withColumn("copy", explode(sequence(lit(1), "count")))
    )
    hashed_df = salted_df.select(
        "text", xxhash64("doc_id", "text", "copy").alias("draw")
    )
    return hashed_df.withColumn("block", pmod("draw", lit(blocks)).cast("int"))


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    streams = (
        np.frombuffer(to_byte_stream(batch["text"]).data, np.uint8)
        for batch in slice_batches(batches)
    )
    return to_array_chunks(
        sum((np.bincount(stream, minlength=256) for stream in streams), np.zeros(256)),
        np.float64,
    )


def _score_bundles(
    code: np.ndarray,
    busy: np.ndarray,
    weights: np.ndarray,
    costs: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def score_bundle(digests: pa.Array, bundle: Predicted) -> pa.RecordBatch:
        bits, num_bytes = block_code_lengths(bundle, weights, costs)
        return pa.record_batch(
            {
                "digest": digests,
                "score": -bits * np.log10(2),
                "bits_per_byte": bits / num_bytes,
            }
        )

    return process_predicted_bundles(batches, code, busy, score_bundle)


def _train_on_bundle(mixer: Mixer, blocks: pa.Array, bundle: Predicted) -> None:
    texts_per_block = np.unique(blocks.to_numpy(), return_counts=True)[1]
    for inputs in bundle.inputs(texts_per_block):
        mixer.learn(inputs)


def _train_mixers(
    code: np.ndarray, busy: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Train one mixer per shard. Yield its weights, scaled by each gate's bit count, and its output-level histogram."""
    for _, shard_batches in group_sorted_batches(batches, "group"):
        mixer = Mixer()
        list(
            process_predicted_bundles(
                shard_batches, code, busy, partial(_train_on_bundle, mixer)
            )
        )
        scaled_weights = mixer.weights * mixer.tally.sum(axis=1, keepdims=True)
        yield from to_array_chunks(
            np.hstack([scaled_weights, mixer.tally]).ravel(), np.float64
        )
