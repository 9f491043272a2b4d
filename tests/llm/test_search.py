"""Tests for top-k nearest neighbour search against brute-force scoring of all pairs."""

import math
import random

import numpy as np
import pytest

from mailtally.llm.kd_tree import Euclidean, InnerProduct, KdTree
from mailtally.llm.search import SearchSettings, quantise, find_nearest_neighbours
from tests.factories import collect_sorted_rows
from tests.llm.samples import with_conflicting_columns

REFERENCE_SCORERS = {
    InnerProduct: lambda query, candidate: sum(a * b for a, b in zip(query, candidate)),
    Euclidean: lambda query, candidate: -sum(
        (a - b) ** 2 for a, b in zip(query, candidate)
    ),
}


def run_search(
    spark, queries: list[tuple], vectors: list[tuple], **options
) -> list[tuple]:
    input_dfs = (
        with_conflicting_columns(
            spark.createDataFrame(rows, f"{id_col} long, vector array<long>").coalesce(
                2
            ),
            "score",
            "shard",
        )
        for rows, id_col in ((queries, "query_id"), (vectors, "vec_id"))
    )
    return collect_sorted_rows(
        find_nearest_neighbours(*input_dfs, SearchSettings(**options))
    )


@pytest.mark.parametrize("metric", REFERENCE_SCORERS)
@pytest.mark.parametrize("largest", [2, 2**29])
def test_results_match_brute_force_with_ties_duplicates_and_large_values(
    spark, metric, largest
):
    rng = random.Random(0)
    vectors = [
        (n, [rng.randint(-largest, largest) if n % 3 else 1 for _ in range(4)])
        for n in range(-200, 400)
    ]
    queries, expected = vectors[::7], []
    for query_id, query in queries:
        ranked = sorted(
            (-REFERENCE_SCORERS[metric](query, candidate), vec_id)
            for vec_id, candidate in vectors
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:5], 1)
        ]
    assert (
        run_search(
            spark,
            queries,
            vectors,
            k=5,
            metric=metric,
            shard_rows=120,
            block_rows=20,
            leaf_size=8,
        )
        == expected
    )


def test_edge_case_rows(spark):
    vectors = [
        (1, [1, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
        (6, [2**62, 2**62]),
    ]
    queries = [(1, [1, 1]), (1, [0, 5]), (4, None), (None, [1, 1])]
    assert run_search(spark, queries, vectors) == [
        (1, 1, 6, 2**63 - 1),
        (1, 2, 2, 3),
        (1, 3, 2, 3),
        (1, 4, 3, 0),
    ]


def test_self_match_or_empty_input_returns_no_results(spark):
    single_row = [(1, [1])]
    assert (
        run_search(spark, single_row, single_row)
        == run_search(spark, single_row, [])
        == run_search(spark, [], single_row)
        == []
    )


def test_quantise_rounds_down_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [], None, [1.0, None], [math.nan], [-math.inf]]
    embeddings_df = spark.createDataFrame(
        list(enumerate(vectors)), "id int, embedding array<float>"
    )
    quantised = collect_sorted_rows(
        embeddings_df.select("id", quantise("embedding", 64))
    )
    assert [vector for _, vector in quantised] == [[32, -1], [], *[None] * 4]


@pytest.mark.parametrize("metric", REFERENCE_SCORERS)
def test_kd_tree_prunes_by_bounding_box_and_kth_score(metric):
    points = np.random.default_rng(0).integers(-1000, 1000, (4096, 3)).astype(float)
    tree = KdTree(points, np.arange(4096), leaf_size=16)

    def count_scored_pairs(kth_score: float) -> int:
        return tree.improve(
            points[:1],
            np.arange(1),
            np.full((1, 5), kth_score),
            np.zeros((1, 5), int),
            metric,
        )

    assert 0 < count_scored_pairs(-math.inf) < 400
    assert count_scored_pairs(1e9) == 0
