"""Tests for token budgets against hand-computed values, and for sampling against a sequential scan of each leaf."""

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import explode, expr, lit

from mailtally.llm.mixing import MixLevel, MixConfig, compute_leaf_budgets, mix_sources
from tests.factories import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LEVELS = [MixLevel("lang", {"en": 3, "de": 1}, other=0), MixLevel("source", {"big": 2})]
DOCUMENTS_PER_LEAF = {
    ("en", "big"): 100,
    ("en", "tiny"): 2,
    ("de", "big"): 5,
    ("de", "tiny"): 3,
    ("fr", "big"): 9,
}


@pytest.fixture(scope="module")
def ten_word_documents(spark):
    leaves = Counter(DOCUMENTS_PER_LEAF).elements()
    return documents(
        spark,
        [
            (doc_id, generate_text(doc_id, 10), *leaf)
            for doc_id, leaf in enumerate(leaves)
        ],
    )


@pytest.mark.parametrize(
    ("tokens", "max_epochs", "de_big", "de_tiny", "en_big", "en_tiny"),
    [
        (60, 1, 10, 5, 30, 15),
        # The en/tiny shortfall is reallocated only to its sibling, so German keeps 25% of the budget.
        (240, 1, 40, 20, 160, 20),
        (312, 1, 50, 28, 214, 20),
        # English exceeds 75% of the budget only once all German data is exhausted.
        (600, 1, 50, 30, 500, 20),
        (600, 2, 100, 50, 410, 40),
        (10**6, 2, 100, 60, 2000, 40),
    ],
)
def test_unused_budget_is_reallocated_to_siblings_first(
    ten_word_documents, tokens, max_epochs, de_big, de_tiny, en_big, en_tiny
):
    budgets_df = compute_leaf_budgets(
        ten_word_documents, MixConfig(LEVELS, tokens, max_epochs=max_epochs)
    )
    assert [
        budget for _, budget in collect_sorted_rows(budgets_df, "path", "budget")
    ] == [de_big, de_tiny, en_big, en_tiny]


def test_each_leaf_fills_its_budget_in_seeded_epoch_order(spark, either_join):
    rows = [
        (
            n,
            generate_text(n, n % 7),
            "en" if n % 5 else "de",
            "big" if n % 11 else "tiny",
        )
        for n in range(9000)
    ]
    docs = documents(spark, rows)
    config = MixConfig(LEVELS, tokens=20_003, max_epochs=3, seed=7)
    remaining_budget = {
        tuple(path): budget
        for path, budget in collect_sorted_rows(
            compute_leaf_budgets(docs, config), "path", "budget"
        )
    }
    assert sum(remaining_budget.values()) == config.tokens

    epochs_df = docs.withColumn("epoch", explode(lit([0, 1, 2])))
    expected = []
    for row in epochs_df.orderBy(
        "epoch", expr("xxhash64(7, epoch, doc_id, doc_id % 7)")
    ).collect():
        if remaining_budget[row.lang, row.source] > 0:
            remaining_budget[row.lang, row.source] -= row.doc_id % 7
            expected.append((row.doc_id, row.epoch))
    mixed_df = mix_sources(docs, config).filter("n_tokens > 0")
    assert collect_sorted_rows(mixed_df, "doc_id", "epoch") == sorted(
        doc_epoch for doc_epoch in expected if doc_epoch[0] % 7
    )


def test_sampling_depends_on_seed_but_not_partitioning(ten_word_documents):
    config = MixConfig(LEVELS, share=0.3)
    sampled_rows = collect_sorted_rows(mix_sources(ten_word_documents, config))
    assert (
        collect_sorted_rows(
            mix_sources(ten_word_documents.repartition(5, "text"), config)
        )
        == sampled_rows
    )
    assert (
        collect_sorted_rows(mix_sources(ten_word_documents, replace(config, seed=1)))
        != sampled_rows
    )


def test_edge_case_rows_are_sampled_normally(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "leaf", "budget", "epoch", "n_tokens"
    )
    config = MixConfig([MixLevel("lang"), MixLevel("source")], share=5, max_epochs=2)
    assert collect_sorted_rows(
        mix_sources(docs, config), "doc_id", "leaf"
    ) == collect_sorted_rows(docs.union(docs), "doc_id", "leaf")
    assert mix_sources(docs, replace(config, tokens=0)).collect() == []
    assert mix_sources(documents(spark, []), config).collect() == []
