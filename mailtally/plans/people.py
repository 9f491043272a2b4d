"""Requester and helper metrics. ``messages`` come from ``threads.enrich``; ``items`` are mailbox items."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, expr, lower, trunc

from mailtally.functions import paths
from mailtally.functions.addresses import is_external_address
from mailtally.functions.text import substring_after_last
from mailtally.operators.frequent import find_frequent_values
from mailtally.operators.ranking import top_per_group
from mailtally.plans.address_book import AddressBook
from mailtally.plans.extraction import filter_mail_items
from mailtally.settings import Settings


def _filter_questions(messages: DataFrame) -> DataFrame:
    return messages.filter("is_question").withColumn("requester", lower("sender"))


def requester_domains(messages: DataFrame) -> DataFrame:
    """Return question counts, distinct requester counts and the top area per external domain and year.

    A single aggregation uses grouping sets to count a domain's questions by requester and by area. This
    mitigates skew by spreading a high-volume domain across its requesters.
    """
    domain_keys = ("archive_year", "domain")
    counts = (
        _filter_questions(messages)
        .withColumn("domain", substring_after_last(col("requester"), "@"))
        .groupingSets(
            [(*domain_keys, "requester"), (*domain_keys, "area")],
            *domain_keys,
            "requester",
            "area"
        )
        .agg(count("*").alias("asked"), count_if("is_media").alias("media"))
    )
    return counts.groupBy(*domain_keys).agg(
        expr("sum(asked) FILTER (WHERE requester IS NULL) AS questions"),
        expr("sum(media) FILTER (WHERE requester IS NULL) AS media_questions"),
        expr("count(requester) AS requesters"),
        expr(
            "min_by(area, struct(-asked, area)) FILTER (WHERE requester IS NULL) AS top_area"
        ),
    )


def requester_retention(messages: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of requesters, defined by the month of their first question.

    Both windows have at most one row per calendar month in each partition.
    """
    month = trunc(col("sent_at").cast("date"), "month")
    months_later = expr(
        "12 * (year(active) - year(cohort_month)) + month(active) - month(cohort_month)"
    )
    cohort_size = F.max("requesters").over(Window.partitionBy("cohort_month"))
    return (
        _filter_questions(messages)
        .select("requester", month.alias("active"))
        .distinct()
        .withColumn(
            "cohort_month", F.min("active").over(Window.partitionBy("requester"))
        )
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(count("*").alias("requesters"))
        .withColumn("share", col("requesters") / cohort_size)
    )


def area_top_helpers(
    items: DataFrame, address_book: AddressBook, settings: Settings, top_n: int = 5
) -> DataFrame:
    """Return the ``top_n`` colleagues per area by help requests received, counting each colleague once per item."""
    folder = col("folder_path")
    help_requests = (
        filter_mail_items(items, settings)
        .filter(
            col("subject").contains(settings.help_marker)
            & ~paths.is_spam(folder, settings)
        )
        .select(
            "message_id",
            "recipient_addresses",
            paths.extract_area(paths.format_display_path(folder)).alias("area"),
        )
    )
    counts = (
        address_book.colleagues()
        .translate(help_requests, "message_id", "recipient_addresses", "helpers")
        .selectExpr("area", "explode(array_distinct(helpers)) AS helper")
        .filter("helper IS NOT NULL")
        .groupBy("area", "helper")
        .agg(count("*").alias("requests"))
    )
    ranked = top_per_group(counts, ["area"], [desc("requests"), "helper"], top_n)
    return ranked.select("area", "place", "helper", "requests")


def find_frequent_senders(
    items: DataFrame, settings: Settings, support: float = 0.001
) -> DataFrame:
    """Find senders with at least a ``support`` fraction of external mail, in one pass with bounded memory.

    Senders above ``support / 2`` may appear as false positives. The error in ``messages`` is less than
    ``support / 4`` of all external mail.
    """
    external = filter_mail_items(items, settings).filter(
        is_external_address(col("sender_address"), settings)
    )
    return find_frequent_values(external, lower("sender_address"), support).selectExpr(
        "value AS sender", "count AS messages"
    )
