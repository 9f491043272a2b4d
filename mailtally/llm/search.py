"""Exact top-k search over integer vectors, with a k-d tree per shard.

Vectors are dealt into shards and queries into blocks, both of bounded size, and a task searches one shard's
tree for one block. Each block first searches a single shard. The k-th result from there travels with each query
to all other shards, where it prunes from the start and lets only better results through to the final ranking.
Trees prune well on clustered vectors or few dimensions; on others a search approaches a blocked full scan.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    isnotnull,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    transform,
    when,
    xxhash64,
)

from mailtally.llm.frames import shuffle_partitions, stored
from mailtally.llm.kd_tree import InnerProduct, KdTree, Metric
from mailtally.operators.ranking import top_per_group

_LONG = np.iinfo(np.int64)
_QUERIES_PER_TRAVERSAL = 512


@dataclass(frozen=True)
class SearchSettings:
    """How many results by which metric, and the sizes of the parts, which do not affect the result."""

    k: int = 10
    metric: Metric = InnerProduct
    shard_rows: int = 2**15
    block_rows: int = 2**15
    leaf_size: int = 128


def quantise(vector: Column | str, scale: float) -> Column:
    """Each component times ``scale``, rounded down. Null if the vector is, or has a null or non-finite component."""
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return when(is_finite, transform(vector, lambda x: floor(x.cast("double") * scale)))


def find_nearest_neighbours(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings = SearchSettings()
) -> DataFrame:
    """Each query's k best rows with an ID other than its own: ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    ``queries`` has a ``query_id`` and ``vectors`` a ``vec_id``, each beside a ``vector`` of integers; other columns
    are ignored. Ties go to the smaller ID. Rows with a null ID, vector or component take no part. Each repeat of a
    row is a candidate, while queries with one ID are one query, with the greatest of their vectors. Short vectors
    are filled with zeros. Scores are exact; one beyond the range of a long is given, and finally ranked, as its limit.
    """
    vectors = stored(
        _filter_valid_vectors(vectors, "vec_id").withColumn(
            "row", monotonically_increasing_id()
        ),
        "vectors",
    )
    queries = stored(
        _filter_valid_vectors(queries, "query_id")
        .groupBy("query_id")
        .agg(F.max("vector").alias("vector")),
        "queries",
    )
    least_parts = math.isqrt(vectors.sparkSession.sparkContext.defaultParallelism) + 1
    shards = max(math.ceil(vectors.count() / settings.shard_rows), least_parts)
    blocks = max(math.ceil(queries.count() / settings.block_rows), least_parts)

    def every(parts: int) -> Column:
        return explode(sequence(lit(0), lit(parts - 1).cast("long")))

    def ranked(found: DataFrame) -> DataFrame:
        return top_per_group(found, ["query_id"], [desc("score"), "vec_id"], settings.k)

    home = col("block") % shards
    vectors = vectors.withColumn(
        "shard", pmod(xxhash64("row"), lit(shards))
    ).withColumn("block", every(blocks))
    queries = queries.withColumn("block", pmod(xxhash64("query_id"), lit(blocks)))

    unknown = lit(None).cast("long")
    at_home = queries.withColumns(
        {"shard": home, "kth_score": unknown, "kth_id": unknown}
    )
    first = stored(
        ranked(_search_shards(at_home, vectors.filter(col("shard") == home), settings)),
        "first-results",
    )

    kth = first.filter(col("place") == settings.k).selectExpr(
        "query_id", "score AS kth_score", "vec_id AS kth_id"
    )
    abroad = queries.join(kth, "query_id", "left").withColumn("shard", every(shards))
    better = _search_shards(
        abroad.filter(col("shard") != home),
        vectors.filter(col("shard") != home),
        settings,
    )
    return ranked(first.drop("place").unionByName(better)).selectExpr(
        "query_id", "place AS rank", "vec_id", "score"
    )


def _filter_valid_vectors(rows: DataFrame, key: str) -> DataFrame:
    typed = rows.select(col(key).cast("long"), col("vector").cast("array<long>"))
    return typed.filter(col(key).isNotNull() & forall("vector", isnotnull))


def _search_shards(
    queries: DataFrame, vectors: DataFrame, settings: SearchSettings
) -> DataFrame:
    def search_cell(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = (
            _search_tree(block, shard, settings)
            if len(block) and len(shard)
            else ([], [], [])
        )
        return pa.table(
            [pa.array(column, pa.int64()) for column in results],
            names=["query_id", "vec_id", "score"],
        )

    cell = ["block", "shard"]
    partitions = shuffle_partitions(queries)
    blocks, shards = (
        rows.repartition(partitions, *cell).groupBy(*cell)
        for rows in (queries, vectors)
    )
    return blocks.cogroup(shards).applyInArrow(
        search_cell, "query_id long, vec_id long, score long"
    )


def _search_tree(
    block: pa.Table, shard: pa.Table, settings: SearchSettings
) -> tuple[np.ndarray, ...]:
    """The query, ID and score of the shard's best rows that beat a query's k-th result so far."""
    matrix = _to_exact_matrix(
        pa.concat_arrays([*block["vector"].chunks, *shard["vector"].chunks])
    )
    queries = matrix[: len(block)]
    query_ids = block["query_id"].to_numpy()
    tree = KdTree(matrix[len(block) :], shard["vec_id"].to_numpy(), settings.leaf_size)

    kth_scores = np.array(
        [[-np.inf if kth is None else kth] for kth in block["kth_score"].to_pylist()],
        matrix.dtype,
    )
    kth_ids = block["kth_id"].fill_null(_LONG.min).to_numpy()[:, None]
    scores = np.repeat(kth_scores, settings.k, axis=1)
    ids = np.repeat(kth_ids, settings.k, axis=1)
    # Queries that lie close together want the same nodes first, so they walk the tree together.
    for walk in KdTree(queries, query_ids, _QUERIES_PER_TRAVERSAL).leaves():
        best = scores[walk], ids[walk]
        tree.improve(queries[walk], query_ids[walk], *best, settings.metric)
        scores[walk], ids[walk] = best

    new = (scores != kth_scores) | (ids != kth_ids)
    return (
        query_ids[np.nonzero(new)[0]],
        ids[new],
        np.clip(scores[new], _LONG.min, _LONG.max).astype(np.int64),
    )


def _to_exact_matrix(vectors: pa.Array) -> np.ndarray:
    """The vectors as rows: of doubles if no score can be rounded, and otherwise of Python's unbounded integers."""
    sizes = pc.list_value_length(vectors).to_numpy()
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(sizes), sizes.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values
    largest = max(int(matrix.max()), -int(matrix.min()))
    return matrix.astype(
        np.float64 if 4 * matrix.shape[1] * largest**2 < 2**53 else object
    )
