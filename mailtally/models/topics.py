"""Cluster incoming questions into recurring topics."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    sort_array,
    struct,
)

from mailtally.models.phrases import build_topic_vocabulary, with_topic_terms
from mailtally.models.vocabulary import Vocabulary
from mailtally.operators.materialize import CheckpointedFrame, save
from mailtally.operators.ranking import top_per_group

_PHRASES_PER_TOPIC = 6
_DISTINCT_QUESTIONS_PER_PARTITION = 20_000


def find_question_topics(
    messages: DataFrame,
    topics: int = 60,
    merge_threshold: float = 0.15,
    max_iterations: int = 12,
    seed: int = 0,
) -> DataFrame:
    """Find recurring topics with k-means on the TF-IDF of full question texts, numbered by descending size.

    Fits ``topics`` clusters, then merges those whose centroids have a cosine similarity of at least
    ``merge_threshold``. Each topic has its ``typical_phrases``, number of ``questions``, ``share`` of all questions,
    ``direct_share`` answered directly by the help desk, and ``top_area``. Questions without keywords, such as
    auto-replies, go to topic 0 so that the counts add up. ``messages`` is the output of ``threads.enrich``.
    """
    vocabulary = build_topic_vocabulary(messages)
    distinct_questions = save(
        with_topic_terms(messages.filter("is_question"), vocabulary)
        .groupBy("slots", "phrases", "area")
        .agg(count("*").alias("asked"), count_if("is_direct_reply").alias("direct"))
    )
    kmeans = KMeans(
        featuresCol="weighted",
        weightCol="asked",
        distanceMeasure="cosine",
        k=topics,
        maxIter=max_iterations,
        seed=seed,
    )
    clustered_df = save(
        _assign_clusters(distinct_questions, vocabulary, kmeans, merge_threshold)
    ).frame
    cluster_stats = (
        clustered_df.groupBy("cluster", "area")
        .agg(F.sum("asked").alias("asked"), F.sum("direct").alias("direct"))
        .groupBy("cluster")
        .agg(
            expr("sum(asked) AS questions"),
            expr("sum(direct) / sum(asked) AS direct_share"),
            expr("min_by(area, struct(-asked, area)) AS top_area"),
        )
    )
    return _rank_topics(
        cluster_stats.join(_get_top_phrases(clustered_df), "cluster", "left")
    )


def merge_centroids(centroids: np.ndarray, min_similarity: float) -> list[int]:
    """Return a cluster label for each unit vector, using average-linkage agglomerative clustering.

    The two closest clusters are merged while their mean cosine similarity is at least ``min_similarity``.
    """
    labels = np.arange(len(centroids))
    dot_products = centroids @ centroids.T
    while True:
        unique_labels = np.unique(labels)
        membership = labels == unique_labels[:, None]
        weights = membership / membership.sum(axis=1, keepdims=True)
        similarities = np.triu(weights @ dot_products @ weights.T, 1)
        if not similarities.any() or similarities.max() < min_similarity:
            return labels.tolist()
        target_label, source_label = unique_labels[
            list(np.unravel_index(similarities.argmax(), similarities.shape))
        ]
        labels[labels == source_label] = target_label


def _assign_clusters(
    questions: CheckpointedFrame,
    vocabulary: Vocabulary,
    kmeans: KMeans,
    merge_threshold: float,
) -> DataFrame:
    """Add a ``cluster`` column to the distinct questions. It is null for questions without keywords."""
    unclustered_df = questions.frame.filter("size(slots) = 0").withColumn(
        "cluster", lit(None).cast("int")
    )
    if not vocabulary.size:
        return unclustered_df

    # Initial centroids are sampled by row position, so a deterministic order makes the topics reproducible.
    num_partitions = questions.rows // _DISTINCT_QUESTIONS_PER_PARTITION + 2
    sort_cols = ["phrases", "area"]
    sorted_df = (
        questions.frame.filter("size(slots) > 0")
        .repartition(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    # Add an empty document so that a word appearing in every question still has a non-zero IDF.
    corpus = questions.frame.select("slots").union(
        sorted_df.sparkSession.range(1).select(array())
    )
    idf_model = IDF(inputCol="features", outputCol=kmeans.getFeaturesCol()).fit(
        vocabulary.with_features(corpus)
    )
    tfidf_df = idf_model.transform(vocabulary.with_features(sorted_df))
    model = kmeans.fit(tfidf_df)
    cluster = get(
        lit(merge_centroids(np.array(model.clusterCenters()), merge_threshold)),
        "prediction",
    )
    return unclustered_df.union(
        model.transform(tfidf_df).select(*questions.frame.columns, cluster)
    )


def _get_top_phrases(clustered_df: DataFrame) -> DataFrame:
    phrase_counts = (
        clustered_df.filter("cluster IS NOT NULL")
        .select("cluster", "asked", explode("phrases").alias("phrase"))
        .groupBy("cluster", "phrase")
        .agg(F.sum("asked").alias("mentions"))
    )
    top_phrases = top_per_group(
        phrase_counts, ["cluster"], [desc("mentions"), "phrase"], _PHRASES_PER_TOPIC
    )
    sorted_phrases = expr(
        "sort_array(collect_list(struct(place, phrase))).phrase AS typical_phrases"
    )
    return top_phrases.groupBy("cluster").agg(sorted_phrases)


def _rank_topics(topics: DataFrame) -> DataFrame:
    """Rank topics by size and add their shares. With one row per topic, it is safe to collect them into an array."""
    sortable_topic = struct(isnull("cluster"), -col("questions"), "*")
    return (
        topics.agg(
            sort_array(collect_list(sortable_topic)).alias("topics"),
            F.sum("questions").alias("total"),
        )
        .select("total", posexplode("topics").alias("position", "found"))
        .selectExpr(
            "nvl2(found.cluster, position + 1, 0) AS topic",
            "coalesce(found.typical_phrases, array()) AS typical_phrases",
            "found.questions",
            "found.questions / total AS share",
            "found.direct_share",
            "found.top_area",
        )
    )
