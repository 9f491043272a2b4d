"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
)

from mailtally.session import session_settings
from mailtally.sources.files import Location
from mailtally.workspace import new_workspace

Store = Callable[[DataFrame, str], DataFrame]

# Each Arrow batch sent to Python has several off-heap copies, and Spark's default limit is 64 MB per batch.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "8m"
_STEP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    _BATCH_SETTING: _BATCH_BYTES,
}
_REDUCED_BATCH_BYTES = "512k"
_GROUPS_PER_TASK = 4


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce("text", lit("")).cast("binary")


def text_digest(content: Column | None = None) -> Column:
    """Return the first 128 bits of the SHA-256 of ``content`` (default: the text). Assumes no hash collisions."""
    return unhex(
        substring(sha2(text_bytes() if content is None else content, 256), 1, 32)
    )


def distinct_texts(docs: DataFrame) -> DataFrame:
    """Return each distinct ``text`` as bytes, partitioned by ``digest``. Deduplicates map-side before the shuffle."""
    return docs.select(
        text_digest().alias("digest"), text_bytes().alias("text")
    ).dropDuplicates(["digest"])


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def with_struct_fields(docs: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing any existing columns with the same names."""
    temp_col = temp_column_name()
    df = docs.withColumn(temp_col, struct_col)
    return df.withColumns(
        {field: col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_text_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join a materialized table with one row per ``digest``. Its columns are null for unmatched texts.

    Both sides come directly from a scan, which lets adaptive query execution split partitions skewed by duplicates.
    """
    join_key = temp_column_name()
    result_col = temp_column_name()
    keyed_results = results.select(
        col("digest").alias(join_key),
        struct(*results.drop("digest").columns).alias(result_col),
    )
    joined = docs.withColumn(join_key, text_digest()).join(
        keyed_results, join_key, "left"
    )
    return with_struct_fields(joined, col(result_col)).drop(join_key, result_col)


def set_default_batch_limit(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit if unset. It is not restored, because results are evaluated lazily."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def step_settings(spark: SparkSession) -> AbstractContextManager:
    """Temporarily use small Arrow batches and per-query shuffle file cleanup, so a job needs disk for only one step."""
    return session_settings(spark, _STEP_SETTINGS, override=False)


def reduced_batch_size(spark: SparkSession) -> AbstractContextManager:
    """Temporarily reduce the Arrow batch size further, unless the session has a custom limit.

    Executors retain the memory allocated for their largest batches, so jobs with large Python tasks use this throughout.
    """
    is_default_limit = spark.conf.get(_BATCH_SETTING, None) == _BATCH_BYTES
    return session_settings(
        spark, {_BATCH_SETTING: _REDUCED_BATCH_BYTES}, override=is_default_limit
    )


def stored(frame: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame by writing it to the cluster's shared directory and reading it back.

    Downstream steps then survive executor loss without recomputing it, and are planned with its actual size.
    """
    return _written(frame, new_workspace(frame.sparkSession, purpose))


@contextmanager
def temporary_steps(spark: SparkSession) -> Iterator[Store]:
    """Yield a function like ``stored`` that writes to a new staging directory, which is deleted on exit."""
    with Location(spark, new_workspace(spark, "steps")).staging() as staging_dir:
        yield lambda frame, purpose: _written(
            frame, f"{staging_dir}/{purpose}-{uuid.uuid4().hex}"
        )


@contextmanager
def stored_in_waves(
    frame: DataFrame, wave: Column, waves: int
) -> Iterator[Iterator[DataFrame]]:
    """Stage rows by ``wave`` (0 to ``waves - 1``) and iterate over the waves. Advancing deletes the previous wave."""
    spark = frame.sparkSession
    rows = frame.withColumn("wave", wave.cast("int"))
    with Location(spark, new_workspace(spark, "waves")).staging_by_wave() as (
        staging_dir,
        delete_wave,
    ):
        with step_settings(spark):
            rows.write.partitionBy("wave").parquet(str(staging_dir))
        staged = spark.read.schema(rows.schema).parquet(str(staging_dir))

        def iter_waves() -> Iterator[DataFrame]:
            for wave_id in range(waves):
                yield staged.filter(col("wave") == wave_id).drop("wave")
                delete_wave(wave_id)

        yield iter_waves()


def shuffle_partitions(frame: DataFrame) -> int:
    """Return the session's shuffle partition count. Passing it explicitly stops Spark coalescing small but costly ones."""
    return int(frame.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_group(
    rows: DataFrame, key: str, num_groups: int, *order: Column | str
) -> DataFrame:
    """Evenly repartition similarly sized groups, numbered from 0 by ``key``, and sort each group by ``order``."""
    num_partitions = min(
        num_groups, max(shuffle_partitions(rows), num_groups // _GROUPS_PER_TASK)
    )
    return rows.repartitionById(
        num_partitions, pmod(key, lit(num_partitions))
    ).sortWithinPartitions(key, *order)


def _written(frame: DataFrame, path: str) -> DataFrame:
    with step_settings(frame.sparkSession):
        frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
