"""Exact quantiles of groups that are too large for one task."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, expr, floor, when

from mailtally.functions.numbers import floor_div


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
    band_width: int = 4096,
) -> DataFrame:
    """Return each group's ``size`` and one column per quantile of a non-null integer column.

    Quantile p lies at position p(n-1) of the n sorted values and is interpolated linearly. Values are
    bucketed into bands; cumulative counts identify the bands that contain a quantile position, and only
    those are sorted. A window partition holds at most one band's distinct values or one group's bands.
    """
    band_keys = [*keys, "_band"]
    positions = {name: (col("size") - 1) * float(p) for name, p in quantiles.items()}
    value_counts_df = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", floor_div(col(value_col), band_width))
    )

    def band_contains(position: Column) -> Column:
        return (col("_start") <= ceil(position)) & (floor(position) < col("_end"))

    group_window = Window.partitionBy(*keys)
    quantile_bands_df = (
        value_counts_df.groupBy(*band_keys)
        .agg(F.sum("_rows").alias("_rows"))
        .withColumn("_end", F.sum("_rows").over(group_window.orderBy("_band")))
        .withColumns(
            {"_start": expr("_end - _rows"), "size": F.sum("_rows").over(group_window)}
        )
        .filter(reduce(or_, map(band_contains, positions.values())))
        .select(*band_keys, "_start", "size")
    )

    def interpolate(position: Column) -> Column:
        low_index = floor(position)
        high_index = ceil(position)
        low, high = (
            F.min(when(col("_end") > index, col(value_col)))
            for index in (low_index, high_index)
        )
        return low + (high - low) * (position - low_index)

    cumulative_count = F.sum("_rows").over(
        Window.partitionBy(*band_keys).orderBy(value_col)
    )
    return (
        value_counts_df.join(quantile_bands_df, band_keys)
        .withColumn("_end", col("_start") + cumulative_count)
        .groupBy(*keys, "size")
        .agg(
            *(interpolate(position).alias(name) for name, position in positions.items())
        )
    )
