"""Readers for the tables in a corpus directory, and settings shared by the built-in queries and the pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from mailtally.llm.mixing import MixLevel
from mailtally.sources.tables import repartition_if_needed

SHARDS = 16
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

# Target data mix: weighted by domain (a group of sources), then by language, then equally across a domain's sources.
TARGET_MIX = (
    MixLevel(
        """CASE WHEN source IN ('src1', 'src2', 'src3', 'src4') THEN 'books'
                WHEN source IN ('src5', 'src6', 'src7', 'src8', 'src9') THEN 'news'
                WHEN source IN ('src10', 'src11') THEN 'science'
                ELSE 'web' END""",
        {"web": 0.45, "books": 0.25, "news": 0.15, "science": 0.15},
    ),
    MixLevel("lang", {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.14}, other=0.02),
    MixLevel("source"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from ``<table_name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning them across the cores if they are stored in a single file."""
    return repartition_if_needed(read_corpus_table(spark, data_dir, "documents"))


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. A null ID is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def label_is_held_out() -> Column:
    """Check whether a document is in the 20% holdout set, whose labels are reserved for evaluating classifiers."""
    return in_fold(0, 5)


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (aliased to ``label``) from the labels table, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~label_is_held_out()).select(
        "doc_id", col(label_col).alias("label")
    )
