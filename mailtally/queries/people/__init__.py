"""Queries about requesters and the colleagues who help answer them."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.plans import people
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings


def requester_domains(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return the question count, requester count and top area for each external mail domain."""
    return people.requester_domains(inputs.messages(spark, data_dir, settings))


def requester_retention(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Compute requester retention, with cohorts defined by month of first contact."""
    return people.requester_retention(inputs.messages(spark, data_dir, settings))


def area_top_helpers(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Return the five most frequently consulted colleagues in each area."""
    address_book = inputs.address_book(spark, data_dir, settings)
    return people.area_top_helpers(
        inputs.items(spark, data_dir), address_book, settings
    )


def frequent_senders(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Find the external senders that account for at least 0.1% of external mail, using bounded memory."""
    return people.find_frequent_senders(inputs.items(spark, data_dir), settings)
