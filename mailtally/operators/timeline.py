"""Skew-resistant lag and lead over events, without sending all events of one key to a single task.

Each key's timeline is partitioned by week. One window runs within each week, and a second window over one
summary row per week carries values across week boundaries. Callers first merge events that share a key and a
timestamp; with whole-second timestamps, window size is then bounded by the calendar rather than the data volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, unix_date

from mailtally.functions.numbers import floor_div
from mailtally.operators.materialize import CheckpointFn, save


def week_index(timestamp: Column) -> Column:
    """Return a monotonically increasing index for the timestamp's Monday-to-Sunday week."""
    days_since_epoch_monday = unix_date(timestamp.cast("date")) + 3
    return floor_div(days_since_epoch_monday, 7)


def with_adjacent_values(
    events_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    previous: str | None = None,
    following: str | None = None,
    keep: CheckpointFn = save,
) -> DataFrame:
    """Add the nearest non-null ``value`` strictly before and/or after each event of the same key.

    Args:
        events_df: Events with non-null keys.
        keys: The columns that identify a timeline.
        order_by: The timestamp column, followed by any tie-breaker columns.
        value: The expression to lag or lead, null for events that should be skipped. Values must sort in
            the same order as their events, so use the timestamp or a struct that begins with it.
        previous: Output column for the previous value, or None to omit it.
        following: Output column for the next value, or None to omit it.
        keep: The function used to checkpoint the events.
    """
    directions = {previous: ("lag", "_last"), following: ("lead", "_first")}
    directions.pop(None, None)
    week_keys = [*keys, "_week"]
    # Both windows read the events, so checkpoint them to avoid recomputation.
    bucketed_df = keep(events_df).frame.withColumns(
        {"_week": week_index(col(order_by[0])), "_mark": value}
    )

    cross_week_window = Window.partitionBy(*keys).orderBy("_week")
    carryover_cols = [
        expr(f"{offset_fn}({boundary_col}) IGNORE NULLS")
        .over(cross_week_window)
        .alias(name)
        for name, (offset_fn, boundary_col) in directions.items()
    ]
    carryover_df = (
        bucketed_df.groupBy(*week_keys)
        .agg(F.min("_mark").alias("_first"), F.max("_mark").alias("_last"))
        .select(*week_keys, *carryover_cols)
        .dropna(how="all", subset=list(directions))
    )

    week_window = Window.partitionBy(*week_keys).orderBy(*order_by)
    adjacent_cols = {
        name: coalesce(expr(f"{offset_fn}(_mark) IGNORE NULLS").over(week_window), name)
        for name, (offset_fn, _) in directions.items()
    }
    return (
        bucketed_df.join(carryover_df, week_keys, "left")
        .withColumns(adjacent_cols)
        .drop("_week", "_mark")
    )
