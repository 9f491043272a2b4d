"""Queries that apply each corpus operator to a full table in a corpus directory, given ``(spark, data_dir)``.

Queries with an exactly specifiable result have an equivalent DuckDB ``.sql`` file of the same name.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length, lit, sha2, size

from mailtally.llm.context_mixing import fit_context_model
from mailtally.llm.corpus import (
    QUALITY_THRESHOLD,
    SHARDS,
    TARGET_MIX,
    TOXICITY_THRESHOLD,
    in_fold,
    label_is_held_out,
    read_corpus_table,
    read_documents,
    read_training_labels,
)
from mailtally.llm.decontamination import find_contamination
from mailtally.llm.frames import text_bytes
from mailtally.llm.jaccard import JaccardSettings, similar_documents
from mailtally.llm.mixing import MixConfig, mix_sources
from mailtally.llm.pseudonyms import pseudonymise
from mailtally.llm.quality import QualitySettings, fit_quality
from mailtally.llm.repeats import RepeatSettings, remove_repeats
from mailtally.llm.search import SearchSettings, quantise, find_nearest_neighbours
from mailtally.llm.sharding import ShardLayout
from mailtally.llm.toxicity import fit_toxicity
from mailtally.llm.unigrams import compute_unigram_scores
from mailtally.workspace import new_workspace

KEY_SETTING = "spark.mailtally.pseudonyms.secret"
EXAMPLE_KEY = "an example key that protects nothing"


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each text's likelihood under a context-mixing model and a unigram baseline, holding out 1 of 7 folds."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    train_docs = docs.filter(~col("held_out"))
    return compute_unigram_scores(
        fit_context_model(train_docs).score(docs), train_docs
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_byte",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each text with pseudonyms. Set your own key in ``spark.mailtally.pseudonyms.secret``."""
    pseudonymised = pseudonymise(
        read_documents(spark, data_dir), spark.conf.get(KEY_SETTING, EXAMPLE_KEY)
    )
    return pseudonymised.select(
        "doc_id", "text", size("replaced").alias("n_replaced"), "replaced"
    )


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a virtual slot, one of 16 byte-balanced shards, and a consecutive ``slot`` within it."""
    docs = read_corpus_table(spark, data_dir, "documents")
    slot_map = ShardLayout(spark, new_workspace(spark, "shard-layout")).rebalance(
        docs, SHARDS
    )
    return slot_map.assign_and_number(
        docs.withColumn("text_crc32", crc32(text_bytes()))
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        col("position").alias("slot"),
        lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 200-byte passages duplicated in the corpus and return per-document removal counts and checksums."""
    return remove_repeats(
        read_documents(spark, data_dir), RepeatSettings(length=200)
    ).select(
        "doc_id",
        length(text_bytes()).cast("long").alias("n_bytes"),
        (length(text_bytes()) - length("kept")).cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's toxicity probability with a model fitted on the training labels."""
    docs = read_documents(spark, data_dir)
    return _select_predictions(
        fit_toxicity(docs, read_training_labels(spark, data_dir, "toxic")).score(docs),
        TOXICITY_THRESHOLD,
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized mixture with at most two epochs per source, returning one row per document use."""
    mixed = mix_sources(
        read_documents(spark, data_dir), MixConfig(TARGET_MIX, max_epochs=2)
    )
    domain = expr(TARGET_MIX[0].expression).alias("domain")
    return mixed.select("doc_id", "epoch", "n_tokens", domain, "lang", "source")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree at a Jaccard threshold of 0.85 on 4-word shingles."""
    settings = JaccardSettings(shingle_words=4, threshold=Fraction(85, 100))
    return similar_documents(read_documents(spark, data_dir), settings)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, either verbatim or with different numbers, names and units."""
    annotated = find_contamination(
        read_documents(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return annotated.select(
        "doc_id", "contaminated", "item_ids", "matched_words", "reparameterised"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's probability of good quality. The only metadata feature is the log2 bin of ``n_chars``."""
    docs = read_documents(spark, data_dir)
    settings = QualitySettings(metadata=("floor(log2(n_chars))",))
    model = fit_quality(
        docs, read_training_labels(spark, data_dir, "quality"), settings
    )
    return _select_predictions(model.score(docs), QUALITY_THRESHOLD)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for every 20th embedding, quantised to steps of 1/64."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 64).alias("vector"))
    queries = vectors.filter(col("vec_id") % 20 == 0).withColumnRenamed(
        "vec_id", "query_id"
    )
    return find_nearest_neighbours(queries, vectors, SearchSettings(k=20))


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", label_is_held_out().alias("held_out"), "score", predicted
    )
