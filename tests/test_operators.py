"""Test generic operators against brute-force results on inputs with hot keys, ties and long chains."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import desc, expr, lit, repeat, spark_partition_id

from mailtally.operators.communities import detect_communities
from mailtally.operators.components import connected_components
from mailtally.operators.lookups import (
    BROADCAST_THRESHOLD_KEY,
    ArrayLookup,
    SkewedJoin,
    estimate_lookup_bytes,
)
from mailtally.operators.materialize import save
from mailtally.operators.pagerank import pagerank
from mailtally.operators.quantiles import exact_quantiles
from mailtally.operators.ranking import top_per_group
from mailtally.operators.reachability import shortest_hops
from mailtally.operators.recent_matches import find_top_earlier_matches
from mailtally.operators.timeline import with_adjacent_values
from mailtally.session import session_settings
from tests.factories import at, collect_sorted_rows


@pytest.fixture
def draw():
    return random.Random(7)


@pytest.fixture
def facts(spark):
    """Return a skewed fact table where a third of the keys are 'hot' and a third are null."""
    return spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
    )


def group_nodes_by_label(pairs) -> set[frozenset]:
    members = defaultdict(set)
    for node, label in pairs:
        members[label].add(node)
    return set(map(frozenset, members.values()))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skewed_join_matches_standard_join(spark, either_join, facts, how):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("1", 2), ("unused", 3)], "key string, value int"
    )
    joined_df = SkewedJoin(facts, "key", ["id"]).join(
        lookup_df, estimate_lookup_bytes(lookup_df), how
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(lookup_df, "key", how)
    )


def test_skewed_join_distributes_hot_keys_across_partitions(
    spark, no_broadcasts, facts
):
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, value int")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = SkewedJoin(facts, "key", ["id"]).join(
            lookup_df, estimate_lookup_bytes(lookup_df), "left"
        )
        partition_sizes = Counter(
            collect_sorted_rows(joined_df.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 3000 / 4


def test_size_estimate_short_circuits_above_broadcast_threshold(spark):
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "1000"}):
        assert estimate_lookup_bytes(spark.range(10**15)) > 1000
        assert (
            estimate_lookup_bytes(
                spark.range(1).select(repeat(lit("x"), 2000).alias("text"))
            )
            > 1000
        )
        assert estimate_lookup_bytes(spark.range(10)) < 1000


def test_size_estimates_stay_bounded_in_iterative_self_join(spark, capsys):
    df = spark.range(3)
    for step in range(10):
        df = save(df.join(df.select("id"), "id"), step).frame
    df.explain("cost")
    assert "E+" not in capsys.readouterr().out
    assert collect_sorted_rows(df) == [(0,), (1,), (2,)]


@pytest.mark.parametrize("step", [0, 4])
def test_save_reports_zero_size_for_empty_result(spark, step):
    saved = save(
        spark.range(9)
        .selectExpr("string(id % 2) AS key")
        .filter("key = '2'")
        .distinct(),
        step,
    )
    assert (saved.rows, saved.bytes, saved.frame.count()) == (0, 0, 0)


def test_array_lookup_preserves_order_duplicates_and_unmatched_positions(
    spark, either_join
):
    lookup_df = spark.createDataFrame(
        [("a", "A"), ("b", "")], "key string, value string"
    )
    rows = [
        (1, ["b", "x", "a", None, "a"]),
        (1, ["a"]),
        (1, ["a"]),
        (2, []),
        (3, ["x"]),
        (None, None),
    ]
    arrays_df = spark.createDataFrame(rows, "id int, keys array<string>")
    lookup = ArrayLookup(lookup_df, estimate_lookup_bytes(lookup_df))
    translated = collect_sorted_rows(
        lookup.translate(arrays_df, "id", "keys", "values"), "id", "values"
    )
    assert translated == [
        (None, None),
        (1, ["", None, "A", None, "A"]),
        (1, ["A"]),
        (1, ["A"]),
        (2, []),
        (3, [None]),
    ]


def test_adjacent_values_are_found_across_all_null_weeks(spark, draw):
    events = [
        (key, at("1969-10-01") + timedelta(hours=hour), draw.random() < marked_fraction)
        for key, size, marked_fraction in [
            ("hot", 600, 0.02),
            ("busy", 200, 0.5),
            ("unmarked", 20, 0),
            ("one", 1, 1),
        ]
        for hour in draw.sample(range(5000), size)
    ]
    expected = []
    for key, time, _ in events:
        marked_times = [
            other_time
            for other_key, other_time, marked in events
            if marked and other_key == key
        ]
        before = max((ts for ts in marked_times if ts < time), default=None)
        expected.append(
            (
                key,
                time,
                before,
                min((ts for ts in marked_times if ts > time), default=None),
            )
        )

    events_df = spark.createDataFrame(
        events, "key string, at timestamp_ntz, marked boolean"
    )
    result_df = with_adjacent_values(
        events_df, ["key"], ["at"], expr("if(marked, at, NULL)"), "before", "after"
    )
    assert collect_sorted_rows(result_df, "key", "at", "before", "after") == sorted(
        expected
    )


def test_exact_quantiles_match_numpy(spark, draw):
    samples = {
        "wide": [draw.randrange(-(10**6), 10**6) for _ in range(500)],
        "tied": [5] * 300 + [draw.randrange(40) for _ in range(200)],
        "pair": [15, 16],
        "single": [3],
    }
    quantiles = {"low": 0, "third": 1 / 3, "median": 0.5, "tail": 0.99, "high": 1}
    df = spark.createDataFrame(
        [(key, n) for key, sample in samples.items() for n in sample],
        "key string, n long",
    )
    actual = {
        row[0]: row[1:]
        for row in exact_quantiles(df, ["key"], "n", quantiles, band_width=16).collect()
    }
    assert actual.keys() == samples.keys()
    for key, sample in samples.items():
        assert actual[key] == pytest.approx(
            (len(sample), *np.quantile(sample, list(quantiles.values())))
        )


@pytest.mark.parametrize("k", [3, 1001])
def test_top_rows_per_group(spark, k):
    top_df = top_per_group(
        spark.range(4000).selectExpr("id % 2 AS key", "id"), ["key"], [desc("id")], k
    )
    expected = [
        (key, rank, 4000 + key - 2 * rank) for key in (0, 1) for rank in range(1, k + 1)
    ]
    assert collect_sorted_rows(top_df, "key", "place", "id") == expected


def test_connected_components_on_long_chain_star_and_pairs(spark, either_join):
    chain = [f"chain{n:04d}" for n in range(2000)]
    leaves = [f"leaf{n}" for n in range(300)]
    edges = [
        *pairwise(chain),
        *(("hub", leaf) for leaf in leaves),
        ("a", "b"),
        ("b", "a"),
        ("self", "self"),
    ]
    edges_df = spark.createDataFrame(edges, "source string, target string")
    actual = group_nodes_by_label(connected_components(edges_df, 10**6).collect())
    assert actual == set(map(frozenset, [chain, ["hub", *leaves], "ab", ["self"]]))


@pytest.mark.parametrize("dead_ends", [0, 10])
def test_pagerank_matches_dense_power_iteration(spark, either_join, draw, dead_ends):
    num_nodes = 30 + dead_ends
    weights = np.zeros((num_nodes, num_nodes))
    weights[0, 1:] = 1
    for source in range(1, 30):
        weights[source, draw.sample(range(num_nodes), 3)] = draw.choices([1, 2, 9], k=3)
    out_weights = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_weights > 0, weights / np.maximum(out_weights, 1), 1 / num_nodes
    )
    scores = np.full(num_nodes, 1 / num_nodes)
    for _ in range(6):
        scores = 0.15 / num_nodes + 0.85 * scores @ transition_matrix

    edges = [
        (int(source), int(target), int(weights[source, target]))
        for source, target in np.argwhere(weights)
    ]
    result_df = pagerank(
        spark.createDataFrame(edges, "source int, target int, weight int"), iterations=6
    )
    assert [score for _, score in collect_sorted_rows(result_df)] == pytest.approx(
        scores, rel=1e-12
    )


def test_shortest_hops_traverses_long_chain_and_prefers_smallest_predecessor(
    spark, either_join
):
    chain = [f"n{step}" for step in range(2, 20)]
    edges = [
        ("s", "b"),
        ("s", "a"),
        ("b", "n2"),
        ("a", "n2"),
        *pairwise(chain),
        ("n19", "s"),
        ("far", "s"),
    ]
    start_nodes_df = spark.createDataFrame([("s",), ("s",), ("alone",)], "node string")
    result_df = shortest_hops(
        spark.createDataFrame(edges, "source string, target string"), start_nodes_df
    )
    expected = [("s", 0, None), ("alone", 0, None), ("a", 1, "s"), ("b", 1, "s")]
    expected += [
        (node, int(node[1:]), predecessor)
        for predecessor, node in pairwise(["a", *chain])
    ]
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_detect_communities_separates_loosely_connected_cliques(spark, either_join):
    cliques = [
        [f"t{clique_id}m{member}" for member in range(size)]
        for clique_id, size in enumerate([4, 6, 6, 9])
    ]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)] + [
        ("x", "y", 1)
    ]
    edges += [(left[0], right[1], 1) for left, right in combinations(cliques, 2)]
    result_df = detect_communities(
        spark.createDataFrame(edges, "source string, target string, weight long")
    )
    assert group_nodes_by_label(collect_sorted_rows(result_df, "node", "label")) == set(
        map(frozenset, [*cliques, "xy"])
    )


def test_matches_rank_by_similarity_before_recency(spark):
    schema = "id int, at timestamp_ntz, words array<string>"
    start = at("2024-01-01")
    documents = [
        (n, start + timedelta(n), list(words))
        for n, words in enumerate(["abcd", *["ax", "by", "cz"] * 3])
    ]
    queries_df = spark.createDataFrame([(0, at("2024-02-01"), list("abc"))], schema)
    result_df = find_top_earlier_matches(
        queries_df, spark.createDataFrame(documents, schema), 3
    )
    assert collect_sorted_rows(result_df, "place", "match_id") == [
        (1, 0),
        (2, 9),
        (3, 8),
    ]


def test_top_earlier_matches_equal_brute_force_results(spark, either_join, draw):
    def make_random_rows():
        times = (
            at("2024-01-01") + timedelta(hours=draw.randrange(0, 200, 8))
            for _ in range(120)
        )
        return [
            (row_id, time, draw.sample("abcdefg", draw.randrange(7)))
            for row_id, time in enumerate(times)
        ]

    queries = make_random_rows()
    documents = make_random_rows()
    expected = []
    doc_frequency = Counter(word for *_, words in queries + documents for word in words)

    def squared_norm(words):
        return sum(math.log1p(240 / doc_frequency[word]) ** 2 for word in words)

    for query_id, query_time, words in queries:
        candidates = sorted(
            (time, doc_id, frozenset(doc_words))
            for doc_id, time, doc_words in documents
            if doc_words and time < query_time
        )
        scored = []
        for time, doc_id, doc_words in (
            candidate for candidate in candidates if candidate[2] & set(words)
        ):
            cosine = squared_norm(doc_words & set(words)) / math.sqrt(
                squared_norm(doc_words) * squared_norm(words)
            )
            scored.append((round(cosine, 9), time, doc_id))
        top_matches = sorted(scored, reverse=True)[:3]
        expected += [
            (query_id, rank, doc_id, score)
            for rank, (score, _, doc_id) in enumerate(top_matches, 1)
        ]

    schema = "id int, at timestamp_ntz, words array<string>"
    result_df = find_top_earlier_matches(
        spark.createDataFrame(queries, schema),
        spark.createDataFrame(documents, schema),
        3,
    )
    assert (
        collect_sorted_rows(result_df, "id", "place", "match_id", "similarity")
        == expected
    )


def test_small_tiles_give_same_matches_and_leave_no_intermediate_tables(
    spark, draw, tmp_path, monkeypatch
):
    def make_random_df():
        times = (
            at("2024-01-01") + timedelta(hours=draw.randrange(300)) for _ in range(1500)
        )
        rows = [
            (n, time, ["a", *draw.sample("bcdefg", draw.choice([0, 0, 1, 4]))])
            for n, time in enumerate(times)
        ]
        return spark.createDataFrame(
            rows, "id int, at timestamp_ntz, words array<string>"
        )

    queries_df = make_random_df()
    documents_df = make_random_df()
    expected = collect_sorted_rows(
        find_top_earlier_matches(queries_df, documents_df, 3)
    )
    monkeypatch.setattr(
        "mailtally.workspace.shared_folder", lambda spark: str(tmp_path)
    )
    assert (
        collect_sorted_rows(
            find_top_earlier_matches(queries_df, documents_df, 3, tile_rows=200)
        )
        == expected
    )
    assert len(expected) > 1400 * 3 and len(list(tmp_path.rglob("_SUCCESS"))) == 1


def test_similarity_ties_do_not_cause_quadratic_disk_usage(
    spark, tmp_path, monkeypatch
):
    def make_df(day: int, word_prefix: str):
        words_expr = f"array('common', concat('{word_prefix}', id)) AS words"
        return spark.range(1000).selectExpr(
            "id", f"timestamp_ntz '2024-01-0{day}' AS at", words_expr
        )

    monkeypatch.setattr(
        "mailtally.workspace.shared_folder", lambda spark: str(tmp_path)
    )
    result_df = find_top_earlier_matches(make_df(2, "asked"), make_df(1, "answered"), 3)
    assert (
        sum(file.stat().st_size for file in tmp_path.rglob("*") if file.is_file())
        < 1000 * 1000
    )
    assert collect_sorted_rows(result_df.groupBy("place", "match_id").count()) == [
        (1, 999, 1000),
        (2, 998, 1000),
        (3, 997, 1000),
    ]
