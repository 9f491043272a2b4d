"""Approximate frequent-item detection with memory usage independent of cardinality."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id

# Spark's limit on the number of values that one sketch tracks.
_MAX_TRACKED_ITEMS = 1_000_000
_SKETCH_SIZE_FACTOR = 16
MIN_SHARE = _SKETCH_SIZE_FACTOR / _MAX_TRACKED_ITEMS

_MERGE_GROUPS = 512


def find_frequent_values(df: DataFrame, value_col: Column, share: float) -> DataFrame:
    """Return each non-null string ``value`` in at least ``share`` of the ``total`` rows, with its estimated ``count``.

    A frequent-items sketch tracking m values has an error of at most 3.5 / m of the row count. The sketch is sized
    to keep the error below a quarter of ``share``, and the threshold is three quarters of ``share``. As a result,
    no value above ``share`` is missed and none below half of it is reported. Each task builds one sketch, and
    the sketches are merged in two stages so that no single task has to merge them all.
    """
    if not MIN_SHARE <= share <= 1:
        raise ValueError(f"share must lie between {MIN_SHARE} and 1, not {share}")
    sketch_size = min(math.ceil(_SKETCH_SIZE_FACTOR / share), _MAX_TRACKED_ITEMS)
    top_k = math.ceil(2 / share)
    return (
        df.select(
            value_col.alias("value"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(
            count("*").alias("rows"),
            expr(f"approx_top_k_accumulate(value, {sketch_size}) AS sketch"),
        )
        .groupBy(lit("all"))
        .agg(
            F.sum("rows").alias("total"),
            expr(f"approx_top_k_combine(sketch, {sketch_size}) AS sketch"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k})) AS (value, count)", "total"
        )
        .filter(col("count") >= 0.75 * share * col("total"))
    )
