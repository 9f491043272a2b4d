"""Top-k and latest-row selection per group, with most rows filtered out before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group under a total ordering, with their 1-based rank in ``place``.

    Spark pushes a small row-number limit down to every map task, so a group's reduce task receives at most
    ``k`` rows from each. Above Spark's window group limit threshold, a salted first pass has the same effect.
    """

    def take_top_k(input_df: DataFrame, *partition_cols: Column | str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return input_df.withColumn("place", row_number).filter(col("place") <= k)

    conf = df.sparkSession.conf
    if k > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = pmod(
            xxhash64(*df.columns), lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = take_top_k(df, *keys, salt)
    return take_top_k(df, *keys)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row that sorts last by the ``order_by`` columns."""
    value_cols = [name for name in df.columns if name not in keys]
    latest_df = df.groupBy(*keys).agg(
        max_by(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return latest_df.select(*keys, "_row.*")
