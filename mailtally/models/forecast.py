"""Forecast daily email volume per area."""

from collections.abc import Callable, Iterable
from datetime import date, timedelta
from statistics import fmean

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    datediff,
    explode,
    get,
    lit,
    month,
    sequence,
    weekday,
    zeroifnull,
)

from mailtally.operators.materialize import save


def forecast_daily_volume(
    messages: DataFrame,
    train_start: date,
    forecast_start: date,
    forecast_end: date,
    half_life_days: float = 365,
) -> DataFrame:
    """Return actual ``emails`` and the ``forecast`` per area and day from ``forecast_start`` to ``forecast_end``.

    The training window runs from ``train_start`` up to, but excluding, ``forecast_start``. Only areas with mail
    in that window are forecast. A forecast is the area's exponentially weighted level times weekday and month
    seasonal factors. The factors use daily totals across all areas, since most areas have too little volume to
    estimate their own seasonality. ``messages`` is the output of ``threads.enrich``.
    """
    day = col("day")
    is_train_day = day < lit(forecast_start)
    daily_counts = save(
        messages.groupBy("area", col("sent_at").cast("date").alias("day"))
        .agg(count("*").alias("emails"))
        .filter(day.between(train_start, forecast_end))
    ).frame

    zero_totals = {
        train_start + timedelta(n): 0
        for n in range((forecast_start - train_start).days)
    }
    daily_totals = zero_totals | dict(
        daily_counts.filter(is_train_day).groupBy("day").sum("emails").collect()
    )
    weekday_factors = _compute_seasonal_factors(daily_totals, date.weekday, range(7))
    month_factors = _compute_seasonal_factors(
        daily_totals, lambda d: d.month, range(1, 13)
    )
    decay = 0.5 ** (1 / half_life_days)
    exposure = sum(
        decay ** (forecast_start - d).days
        * weekday_factors[d.weekday()]
        * month_factors[d.month - 1]
        for d in daily_totals
    )

    level = (
        F.sum(col("emails") * F.pow(decay, datediff(lit(forecast_start), day)))
        / exposure
    )
    seasonality = get(lit(weekday_factors), weekday(day)) * get(
        lit(month_factors), month(day) - 1
    )
    return (
        daily_counts.filter(is_train_day)
        .groupBy("area")
        .agg(level.alias("level"))
        .withColumn(
            "step", explode(sequence(lit(0), lit((forecast_end - forecast_start).days)))
        )
        .withColumn("day", date_add(lit(forecast_start), "step"))
        .join(daily_counts.filter(~is_train_day), ["area", "day"], "left")
        .select(
            "area",
            day,
            zeroifnull("emails").alias("emails"),
            (col("level") * seasonality).alias("forecast"),
        )
    )


def _compute_seasonal_factors(
    daily_totals: dict[date, int],
    season_fn: Callable[[date], int],
    seasons: Iterable[int],
) -> list[float]:
    """Return each season's mean daily total divided by the overall mean, or 1 for a season with no observations."""
    overall_mean = fmean(daily_totals.values()) if daily_totals else 0
    samples = [
        [total for day, total in daily_totals.items() if season_fn(day) == season]
        for season in seasons
    ]
    return [
        fmean(sample) / overall_mean if sample and overall_mean else 1.0
        for sample in samples
    ]
