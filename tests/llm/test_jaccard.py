"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction

import pytest

from mailtally.llm import jaccard
from mailtally.llm.jaccard import (
    JaccardSettings,
    drop_near_duplicates,
    similar_documents,
)
from tests.factories import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.oracle import assert_same_rows


def compare_all_pairs(rows: list[tuple], settings: JaccardSettings) -> list[tuple]:
    def get_shingles(text: str | None) -> set:
        words = (text or "").encode().lower().split()
        width = settings.shingle_words
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    def is_similar(left: set, right: set) -> bool:
        overlap = len(left & right)
        return overlap > 0 and overlap >= settings.threshold * (
            len(left) + len(right) - overlap
        )

    shingle_sets = [get_shingles(text) for _, text, *_ in rows]
    neighbours = [
        {
            j
            for j, right in enumerate(shingle_sets)
            if i != j and is_similar(left, right)
        }
        for i, left in enumerate(shingle_sets)
    ]
    result = []
    for index, (doc_id, *_) in enumerate(rows):
        component = {index}
        while (
            frontier := set().union(*(neighbours[node] for node in component))
            - component
        ):
            component |= frontier
        ids = [rows[node][0] for node in component if rows[node][0] is not None]
        result.append(
            (
                doc_id,
                len(shingle_sets[index]),
                min(ids, default=None),
                len(neighbours[index]),
            )
        )
    return result


def make_near_duplicate_corpus() -> list[tuple]:
    """Build near-duplicate clusters, a chain of successive edits, prefixes of one text, and texts sharing a passage."""
    rng = random.Random(0)
    texts = [generate_text("chain", 150)]
    for step in range(15):
        texts.append(mutate_text(texts[-1], 2, step))
    texts += [
        mutate_text(generate_text(n % 4, 40 + 50 * (n % 4)), rng.randint(0, 4), 100 + n)
        for n in range(120)
    ]
    texts += [generate_text("prefix", n_words) for n_words in range(1, 45)]
    texts += [
        f"{generate_text('passage', 100)} {generate_text(-n, rng.randint(5, 20))}"
        for n in range(1, 40)
    ]
    texts += [
        generate_text(0, 40).upper(),
        generate_text(1, 90).replace(" ", "\n\t"),
        "a b",
        "A  B",
        "b a",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "settings",
    [
        JaccardSettings(4, Fraction(85, 100)),
        JaccardSettings(group_texts=3),
        JaccardSettings(1, Fraction(1, 2), group_tokens=300),
        JaccardSettings(2, Fraction(1)),
    ],
)
def test_links_and_components_match_brute_force(spark, no_broadcasts, settings):
    rows = make_near_duplicate_corpus() + EDGE_CASE_ROWS
    result_df = similar_documents(
        with_conflicting_columns(documents(spark, rows), "n_links", "component_id"),
        settings,
    )
    assert_same_rows(result_df.collect(), compare_all_pairs(rows, settings))


def test_disabling_link_counts_prunes_group_comparisons_in_large_clusters(
    spark, monkeypatch
):
    rows = make_near_duplicate_corpus() + [
        (1000 + n, mutate_text(generate_text("form", 200), 1 + 6 * (n < 3), n))
        for n in range(400)
    ]
    settings = JaccardSettings(group_texts=10)
    pair_counts = []
    original_visits = jaccard._visits
    monkeypatch.setattr(
        jaccard,
        "_visits",
        lambda groups, pairs: pair_counts.append(pairs.count())
        or original_visits(groups, pairs),
    )
    result_df = similar_documents(documents(spark, rows), settings, count_links=False)
    assert_same_rows(
        result_df.collect(),
        [(*row[:3], None) for row in compare_all_pairs(rows, settings)],
    )
    assert sum(pair_counts) < 40 * 39 / 2 / 4


def test_similarity_threshold_is_inclusive(spark):
    rows = [
        (1, generate_text(1, 17 + 3)),
        (2, generate_text(1, 20 + 3)),
        (3, generate_text(2, 16 + 3)),
        (4, generate_text(2, 19 + 3)),
    ]
    result_df = similar_documents(
        documents(spark, rows), JaccardSettings(4, Fraction(85, 100))
    )
    assert collect_sorted_rows(result_df) == [
        (1, 17, 1, 1),
        (2, 20, 1, 1),
        (3, 16, 3, 0),
        (4, 19, 4, 0),
    ]


def test_deduplication_keeps_one_row_per_component_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (5, text),
        (3, mutate_text(text, 1, 1)),
        (None, text),
        (4, text),
        (6, generate_text(2)),
        (7, ""),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(documents(spark, rows), "n_links")
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected_ids = [None, None, 3, 6, 7, *range(900, 908), 907]
    assert collect_sorted_rows(deduplicated_df, "doc_id", "first", "digest") == [
        (doc_id, "mine", "mine") for doc_id in expected_ids
    ]


def test_empty_input(spark):
    assert similar_documents(documents(spark, [])).collect() == []
