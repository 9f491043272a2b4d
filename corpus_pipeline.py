"""Build training shards from raw documents: toxicity filtering, near-deduplication, decontamination and mixing.

Each stage consumes the output of the previous one. Results are checkpointed as Parquet under
``spark.checkpoint.dir`` and read back, so losing an executor only recomputes the current stage.

As a script, it takes a corpus directory and a new output directory, and writes the output partitioned by shard.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from mailtally.llm.corpus import (
    SHARDS,
    TARGET_MIX,
    TOXICITY_THRESHOLD,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from mailtally.llm.decontamination import drop_contaminated
from mailtally.llm.frames import stored
from mailtally.llm.jaccard import drop_near_duplicates
from mailtally.llm.mixing import MixConfig, mix_sources
from mailtally.llm.sharding import ShardLayout
from mailtally.llm.toxicity import fit_toxicity
from mailtally.session import session_builder
from mailtally.workspace import new_workspace

# Documents are sampled without replacement, so take only a subset to leave room to meet the target weights.
RECIPE = MixConfig(TARGET_MIX, share=0.7, max_epochs=1)


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents in ``sf_dir`` and drop documents above the toxicity threshold."""
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_training_labels(spark, sf_dir, "toxic")
    )
    return (
        model.score(_select_with_row_struct(docs, "text"))
        .filter(col("score") <= TOXICITY_THRESHOLD)
        .select("row.*")
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a Jaccard threshold of 0.8 on 5-word shingles."""
    return drop_near_duplicates(docs)


def without_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mixed_to_target(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample 70% of the tokens according to the target domain, language and source weights."""
    return mix_sources(
        _select_with_row_struct(docs, "doc_id", "text", "lang", "source"), RECIPE
    ).select("row.*")


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to one of 16 shards balanced by byte size, with a position within that shard."""
    return (
        ShardLayout(spark, new_workspace(spark, "shard-layout"))
        .rebalance(docs, SHARDS)
        .assign_and_number(docs)
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_benchmark_items),
    ("mixing", mixed_to_target),
    ("sharding", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Null and empty texts never count as duplicates or as contaminated. Repeated rows that contain words are
    deduplicated, and a null language or source forms its own group in the mix. Extra columns pass through, except
    that the last stage overwrites ``size``, ``virtual_slot``, ``shard`` and ``position``. Empty input produces
    empty output.
    """
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: list[str] | None = None) -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description="Turn a corpus into training shards.")
    parser.add_argument(
        "corpus",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args(argv)
    sharded_df = run(session_builder("corpus-pipeline").getOrCreate(), args.corpus)
    sharded_df.orderBy("shard", "position").write.partitionBy("shard").parquet(
        args.output
    )


def _select_with_row_struct(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus a ``row`` struct of all columns, so operator output cannot overwrite the originals."""
    return docs.select(*columns, struct("*").alias("row"))


if __name__ == "__main__":
    main()
