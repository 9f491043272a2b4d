"""Graph queries over the sender-recipient network."""

from pyspark.sql import DataFrame, SparkSession

from mailtally.plans import network
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings
from mailtally.sources.tables import read_table


def correspondent_rank(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Rank addresses by centrality in the mail graph, to identify the people the desk depends on."""
    return network.rank_correspondents(inputs.items(spark, data_dir), settings)


def escalation_hops(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Count the forwarding hops from the desk to each reachable person."""
    entries = read_table(spark, data_dir, "address_book")
    return network.compute_escalation_hops(
        inputs.items(spark, data_dir), entries, settings
    )


def correspondent_groups(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Detect communities of colleagues who work on questions together, returning one row per colleague."""
    address_book = inputs.address_book(spark, data_dir, settings)
    return network.detect_correspondent_groups(
        inputs.items(spark, data_dir), address_book, settings
    )
