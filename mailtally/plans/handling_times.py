"""Thread duration distributions and diagnostics for the report's averages. Inputs come from ``enrich``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, desc, expr, percentile_approx

from mailtally.functions.clock import DAY, iso_weekday
from mailtally.functions.durations import is_valid_duration, weekday_seconds
from mailtally.operators.quantiles import exact_quantiles
from mailtally.operators.ranking import top_per_group
from mailtally.plans import threads
from mailtally.plans.threads import AREA_KEYS, AREA_THREAD_KEYS, THREAD_KEYS
from mailtally.settings import Settings

_PERCENTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}


def summarize_media_durations(
    messages: DataFrame, years: DataFrame, settings: Settings
) -> DataFrame:
    """Compute the mean, sample standard deviation, min, max and exact quartiles of valid media thread durations.

    Threads are pre-aggregated by duration. Durations are whole seconds below the cap, so the final aggregation's
    memory use is bounded by the cap rather than the thread count. Sums use decimals to stay exact.
    """
    frequencies = (
        threads.compute_media_spans(messages)
        .filter(is_valid_duration(col("duration_s"), settings.media_cap_days))
        .groupBy("archive_year", "duration_s")
        .agg(count("*").alias("threads"))
    )
    yearly_stats = (
        frequencies.unionByName(years, allowMissingColumns=True)
        .withColumn("weight", col("threads").cast("decimal(38, 0)"))
        .groupBy("archive_year")
        .agg(
            expr("sum(weight) AS n"),
            expr("sum(weight * duration_s) AS total"),
            expr("sum(weight * duration_s * duration_s) AS squares"),
            expr(
                "percentile(duration_s, array(0.25, 0.5, 0.75), threads) AS quartiles"
            ),
            expr("min(duration_s) AS min_s"),
            expr("max(duration_s) AS max_s"),
        )
    )
    return yearly_stats.selectExpr(
        "archive_year",
        "double(total) / n AS mean_s",
        "sqrt(try_divide(double(n * squares - total * total), n * (n - 1))) AS std_s",
        "min_s",
        "quartiles[0] AS p25_s",
        "quartiles[1] AS p50_s",
        "quartiles[2] AS p75_s",
        "max_s",
    )


def compute_close_time_percentiles(messages: DataFrame) -> DataFrame:
    """Compute the exact p50, p90 and p99 of positive thread durations per area, with no cap."""
    durations = threads.compute_area_spans(messages).filter("duration_s > 0")
    quantiles = exact_quantiles(durations, AREA_KEYS, "duration_s", _PERCENTILES)
    return quantiles.withColumnRenamed("size", "threads")


def approx_close_time_quantiles(
    messages: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Estimate the p50, p90 and p99 close time per year, with a relative rank error of at most ``1 / accuracy``."""
    estimates = percentile_approx("duration_s", list(_PERCENTILES.values()), accuracy)
    columns = [
        col("estimates")[index].alias(name) for index, name in enumerate(_PERCENTILES)
    ]
    return (
        threads.compute_closing_spans(messages)
        .filter("duration_s > 0")
        .groupBy("archive_year")
        .agg(count("*").alias("threads"), estimates.alias("estimates"))
        .select("archive_year", "threads", *columns)
    )


def slowest_threads(messages: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` longest-running threads per area and year, breaking ties by thread key."""
    durations = threads.spans(
        threads.filter_threaded(messages), AREA_THREAD_KEYS
    ).filter("duration_s > 0")
    ranked = top_per_group(
        durations, AREA_KEYS, [desc("duration_s"), "thread_key"], top_n
    )
    return ranked.select(*AREA_KEYS, "place", "thread_key", "duration_s")


def duration_band_losses(messages: DataFrame, settings: Settings) -> DataFrame:
    """Count the threads that each of the report's three averages includes, or excludes as zero-duration or too long."""
    scopes_expr = f"""stack(3,
        'overall', counts_for_close_time, '', {settings.close_cap_days},
        'media', is_media, '', {settings.media_cap_days},
        'area', NOT is_direct_reply, area, {settings.area_cap_days}
    ) AS (scope, is_in_scope, part, cap_days)"""
    scoped = (
        threads.filter_threaded(messages)
        .selectExpr(*THREAD_KEYS, "sent_at", scopes_expr)
        .filter("is_in_scope")
    )
    duration = col("duration_s")
    cap_seconds = col("cap_days").cast("long") * DAY
    return (
        threads.spans(scoped, [*THREAD_KEYS, "scope", "part", "cap_days"])
        .groupBy("archive_year", "scope")
        .agg(
            count_if(duration == 0).alias("instant"),
            count_if(duration.between(1, cap_seconds - 1)).alias("kept"),
            count_if(duration >= cap_seconds).alias("over_cap"),
        )
    )


def weekend_rule_gap(messages: DataFrame) -> DataFrame:
    """Compare reported durations with actual elapsed weekday time, grouped by year and thread start weekday."""
    first_at = col("first_at")
    last_at = col("last_at")
    return (
        threads.spans(threads.filter_threaded(messages), THREAD_KEYS)
        .withColumns(
            {
                "start_weekday": iso_weekday(first_at),
                "weekday_s": weekday_seconds(first_at, last_at),
            }
        )
        .groupBy("archive_year", "start_weekday")
        .agg(
            expr("count(*) AS threads"),
            expr("count_if(duration_s > weekday_s) AS overstated"),
            expr("count_if(duration_s < weekday_s) AS understated"),
            expr("sum(duration_s) AS duration_sum_s"),
            expr("sum(weekday_s) AS weekday_sum_s"),
        )
    )
