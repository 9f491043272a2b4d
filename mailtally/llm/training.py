"""Distributed training on Spark by parameter mixing: train shards in parallel and average the results."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    floor,
    lit,
    pmod,
    spark_partition_id,
    xxhash64,
)

from mailtally.llm.arrays import packed, unpacked
from mailtally.llm.frames import Store, shuffle_partitions, step_settings, text_bytes

ARRAY_CHUNKS_SCHEMA = "piece int, values binary"
_CHUNK_LENGTH = 2**15
_SUM_FAN_IN = 256
# Beyond this limit, shards grow in size rather than in number.
_MAX_SHARDS = 2**16


@dataclass(frozen=True)
class Shards:
    """Training rows sharded by content hash, so that the model does not depend on the input partitioning."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, df: DataFrame, total_bytes: int, shard_bytes: int) -> "Shards":
        """Assign rows to shards of about ``shard_bytes`` using ``draw``, a high-cardinality hash column."""
        num_shards = min(max(math.ceil(total_bytes / shard_bytes), 1), _MAX_SHARDS)
        return cls(
            df.withColumn("shard", pmod("draw", lit(num_shards)).cast("int")),
            num_shards,
        )

    def train(
        self,
        train_fn: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Stream each shard's rows through ``train_fn`` in pseudo-random order, using one task per shard."""
        return (
            self.rows.repartitionById(self.count, "shard")
            .sortWithinPartitions("draw")
            .mapInArrow(train_fn, schema)
        )


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    shard_bytes: int,
    store: Store,
    **extra_columns: Column,
) -> Shards:
    """Sample up to ``max_examples`` labelled IDs by hash and shard their ``text``, ``label`` and ``extra_columns``.

    ``labels`` has a ``doc_id`` and a ``label`` of 0 or 1. Null IDs and labels are dropped, multiple labels for
    one ID are averaged, and rows are deduplicated. The ``max_examples`` limit makes the broadcast join safe.
    """
    sampled_labels_df = (
        labels.dropna(subset=["doc_id", "label"])
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts_df = docs.select(
        "doc_id",
        text_bytes().alias("text"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )
    joined_df = texts_df.join(broadcast(sampled_labels_df), "doc_id").withColumn(
        "draw", xxhash64(*texts_df.columns)
    )
    examples_df = store(joined_df.dropDuplicates(["draw"]).drop("doc_id"), "examples")
    return Shards.deal(
        examples_df,
        examples_df.agg(F.sum(F.length("text") + 1)).first()[0] or 0,
        shard_bytes,
    )


def to_array_chunks(values: np.ndarray, dtype: type) -> Iterator[pa.RecordBatch]:
    """Split a task's dense array into chunk rows for ``sum_arrays``, skipping all-zero chunks."""
    for chunk_id, start in enumerate(range(0, len(values), _CHUNK_LENGTH)):
        if (chunk := values[start : start + _CHUNK_LENGTH]).any():
            yield _to_chunk_batch(chunk_id, chunk.astype(dtype))


def sum_arrays(chunks_df: DataFrame, length: int, dtype: type) -> np.ndarray:
    """Return the element-wise sum of the arrays that tasks emitted with ``to_array_chunks``.

    Chunks are aggregated on the executors in two stages, so the driver collects only one copy of the array.
    """

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk_id, values in zip(batch["piece"].to_pylist(), batch["values"]):
                sums[chunk_id] = sums.get(chunk_id, 0) + unpacked(
                    values.as_py(), dtype
                ).astype(np.float64)
        return (
            _to_chunk_batch(chunk_id, values.astype(dtype))
            for chunk_id, values in sums.items()
        )

    num_partitions = shuffle_partitions(chunks_df)
    grouped_df = chunks_df.withColumn(
        "group", floor(spark_partition_id() / _SUM_FAN_IN)
    )
    partial_sums_df = grouped_df.repartition(
        num_partitions, "piece", "group"
    ).mapInArrow(sum_chunks, ARRAY_CHUNKS_SCHEMA)
    with step_settings(chunks_df.sparkSession):
        summed_chunks = (
            partial_sums_df.repartition("piece")
            .mapInArrow(sum_chunks, ARRAY_CHUNKS_SCHEMA)
            .collect()
        )
    total = np.zeros(length, dtype)
    for chunk_id, values in summed_chunks:
        total[chunk_id * _CHUNK_LENGTH : (chunk_id + 1) * _CHUNK_LENGTH] = unpacked(
            values, dtype
        )
    return total


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -logits))


def _to_chunk_batch(chunk_id: int, values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"piece": pa.array([chunk_id], pa.int32()), "values": [packed(values)]}
    )
