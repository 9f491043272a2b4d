"""The register of all tickets across archive years.

Each register row stores one partial aggregate per archive year in ``by_year``. Loading a year replaces its
aggregate, so loads are idempotent, can run in any order and can be rerun after a correction.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    col,
    expr,
    flatten,
    isnotnull,
    lit,
    struct,
)


def build_year_entries(messages: DataFrame, year: int) -> DataFrame:
    """Build the register rows for a single archive year from the output of ``threads.enrich``."""
    year_stats = struct(
        lit(year).alias("archive_year"),
        expr("min(sent_at) AS first_at"),
        expr("max(struct(sent_at, area)) AS latest"),
        expr("count(*) AS messages"),
        expr("count_if(is_final_reply) AS final_replies"),
        expr("bool_or(is_crm) AS is_crm"),
    )
    ticketed_messages = messages.filter(
        (col("archive_year") == year) & isnotnull("ticket_id")
    )
    return ticketed_messages.groupBy("ticket_id").agg(
        array(year_stats).alias("by_year")
    )


def get_changed_entries(
    register: DataFrame, entries: DataFrame, year: int
) -> DataFrame:
    """Return the register rows to upsert when ``entries`` replace the existing aggregates for ``year``."""
    other_years = F.filter(
        "by_year", lambda year_stats: year_stats.archive_year != year
    )
    return (
        register.join(
            entries.withColumnRenamed("by_year", "loaded"), "ticket_id", "full"
        )
        .filter(isnotnull("loaded") | array_contains("by_year.archive_year", year))
        .select(
            "ticket_id",
            flatten(array_compact(array(other_years, "loaded"))).alias("by_year"),
        )
    )


def compute_ticket_totals(register: DataFrame) -> DataFrame:
    """Return one row per ticket with its metrics aggregated over all loaded years."""
    return register.filter("size(by_year) > 0").selectExpr(
        "ticket_id",
        "array_min(by_year.first_at) AS first_at",
        "array_max(by_year.latest).sent_at AS last_at",
        "aggregate(by_year.messages, 0L, (total, part) -> total + part) AS messages",
        "aggregate(by_year.final_replies, 0L, (total, part) -> total + part) AS final_replies",
        "size(by_year) AS archive_years",
        "array_contains(by_year.is_crm, true) AS is_crm",
        "array_max(by_year.latest).area AS last_area",
    )
