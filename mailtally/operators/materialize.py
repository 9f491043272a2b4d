"""DataFrame size metrics and reliable checkpoints that truncate lineage and survive executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count
from pyspark.sql.types import AtomicType, BinaryType, StringType

from mailtally.session import session_settings
from mailtally.sources.files import Location
from mailtally.workspace import new_workspace, use_shared_checkpoints

# Fixed size of each field in a row, excluding the contents of strings and nested values.
FIELD_BYTES = 16
_STEPS_PER_TABLE = 5
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class CheckpointedFrame:
    """A checkpointed DataFrame, with its size and any other metrics observed while writing it."""

    frame: DataFrame
    rows: int
    bytes: int
    observed: dict[str, Any]


CheckpointFn = Callable[[DataFrame], CheckpointedFrame]


def save(frame: DataFrame, step: int = 0, **aggregates: Column) -> CheckpointedFrame:
    """Checkpoint a DataFrame to the cluster's shared directory and collect its metrics in the same pass.

    A checkpoint inherits the optimizer's size estimate. In iterative self-joins, the number of digits in that
    estimate multiplies with every iteration until query planning stalls. Such loops should pass their ``step``:
    every few steps the DataFrame is written as Parquet instead, which resets the estimate to the actual size.
    """
    spark = frame.sparkSession
    observation = Observation()
    metric_exprs = {"rows": count("*"), "bytes": total_bytes(frame), **aggregates}
    observed_df = frame.observe(
        observation, *(expr.alias(name) for name, expr in metric_exprs.items())
    )

    if (step + 1) % _STEPS_PER_TABLE == 0:
        path = new_workspace(spark, "step")
        observed_df.write.parquet(path)
        saved_df = spark.read.schema(frame.schema).parquet(path)
    else:
        use_shared_checkpoints(spark)
        saved_df = observed_df.checkpoint()

    metrics = observation.get
    return CheckpointedFrame(
        saved_df, metrics.pop("rows"), metrics.pop("bytes"), metrics
    )


def save_table(frame: DataFrame) -> CheckpointedFrame:
    """Like ``save``, but write compressed Parquet, which uses a fraction of a checkpoint's disk space."""
    return _written(frame, new_workspace(frame.sparkSession, "step"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[CheckpointFn]:
    """Yield a function like ``save_table`` that writes to a new temporary directory, which is deleted on exit.

    Within the block, shuffle files are cleaned up after each query unless the session is configured otherwise.
    """
    with (
        session_settings(spark, _SHUFFLE_CLEANUP_CONF, override=False),
        Location(spark, new_workspace(spark, "steps")).staging() as staging_dir,
    ):
        yield lambda frame: _written(frame, f"{staging_dir}/{uuid.uuid4().hex}")


def total_bytes(frame: DataFrame) -> Column:
    """Return an aggregate expression that estimates the DataFrame's uncompressed in-memory size in bytes."""
    size_exprs = [f"{FIELD_BYTES * len(frame.columns)}L"]
    for field in frame.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"zeroifnull(octet_length(`{field.name}`))")
        elif not isinstance(field.dataType, AtomicType):
            size_exprs.append(f"zeroifnull(octet_length(to_json(`{field.name}`)))")
    return F.expr(f"zeroifnull(sum({' + '.join(size_exprs)}))")


def _written(frame: DataFrame, path: str) -> CheckpointedFrame:
    observation = Observation()
    observed_df = frame.observe(
        observation, count("*").alias("rows"), total_bytes(frame).alias("bytes")
    )
    observed_df.write.parquet(path, compression="zstd")
    return CheckpointedFrame(
        frame.sparkSession.read.schema(frame.schema).parquet(path),
        **observation.get,
        observed={},
    )
