"""Tests for the toxicity and quality classifiers on held-out rows. All toxic and low-quality text is synthetic."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import expr, length

from mailtally.llm.frames import stored
from mailtally.llm.quality import (
    Features,
    QualitySettings,
    forward_pass,
    fit_quality,
    loss_gradients,
)
from mailtally.llm.toxicity import ToxicitySettings, fit_toxicity, proximal_weights
from mailtally.llm.training import Shards, sample_labelled_documents
from tests.factories import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)

FEATURES = Features(
    np.array([0, 3, 4, 1, 3]),
    np.array([1.0, 0.5, -2.0, 0.3, 1.5]),
    np.array([0, 3, 3, 5]),
)
WEIGHT_TABLE = np.random.default_rng(0).normal(size=(5, 4))


def held_out_accuracy(fit, docs, true_labels: list[int], settings) -> float:
    train_labels = labels(docs.sparkSession, list(enumerate(true_labels))[200:])
    scores = collect_sorted_rows(
        fit(docs, train_labels, settings).score(docs.filter("doc_id < 200")),
        "doc_id",
        "score",
    )
    return np.mean([(score >= 0.5) == true_labels[doc_id] for doc_id, score in scores])


def test_toxicity_model_learns_unigrams_and_skip_grams(spark):
    templates = ["Grobnik!", "you {} toad", "toad {} you", "you {} {} {} toad", ""]
    fillers = [generate_text(-n, 3).split() for n in range(1500)]
    texts = [
        f"{generate_text(n, 20)} {templates[n % 5].format(*fillers[n])} {generate_text(n + 0.5, 9)}"
        for n in range(1500)
    ]
    true_labels = [int(n % 5 < 2) for n in range(1500)]
    settings = ToxicitySettings(shard_bytes=100_000)
    assert (
        held_out_accuracy(
            fit_toxicity,
            documents(spark, list(enumerate(texts))),
            true_labels,
            settings,
        )
        == 1
    )


def test_toxicity_model_is_sparse_and_does_not_truncate_long_texts(spark):
    docs = documents(
        spark, [(n, generate_text(n) + " grobnik" * (n % 4 == 0)) for n in range(400)]
    )
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    assert 0 < len(model.weights) < 30
    long_text = "calm " * 200_000
    scores = collect_sorted_rows(
        model.score(documents(spark, [(1, long_text), (2, long_text + "“GROBNIK”")])),
        "doc_id",
        "score",
    )
    assert scores[0][1] < 0.5 < scores[1][1]


@pytest.mark.parametrize("shard_bytes", [400, 10**6])
def test_feature_support_is_counted_across_all_shards(spark, shard_bytes):
    toxic = [f"grobnik{n}" for n in range(20)] * 2 + ["single"]
    non_toxic = [f"calm{n}" for n in range(20)] * 8 + ["seldom"] * 7
    docs = documents(spark, list(enumerate(toxic + non_toxic)))
    train_labels = labels(
        spark, [(n, int(n < len(toxic))) for n in range(len(toxic + non_toxic))]
    )
    # Without an L1 penalty, the intercept and every word with enough support get a weight.
    settings = ToxicitySettings(
        patterns=((0,),), stem_bytes=(), l1=0, averagings=1, shard_bytes=shard_bytes
    )
    assert len(fit_toxicity(docs, train_labels, settings).keys) == 1 + 20 + 20


def test_large_toxicity_shard_is_split_into_small_rows(spark, monkeypatch):
    original_train, row_sizes = Shards.train, []

    def spy_train(shards, learn, schema):
        result_df = original_train(shards, learn, schema)
        row_sizes.extend(
            size for (size,) in result_df.select(length("features")).collect()
        )
        return result_df

    monkeypatch.setattr(Shards, "train", spy_train)
    docs = documents(
        spark,
        [
            (n, generate_text(n % 25, 1500) + " grobnik" * (n % 4 == 0))
            for n in range(400)
        ],
    )
    model = fit_toxicity(
        docs, labels(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    )
    assert len(row_sizes) > 1 and max(row_sizes) < 2**20
    scores = collect_sorted_rows(model.score(docs), "doc_id", "score")
    assert [n for n, score in scores if score >= 0.5] == list(range(0, 400, 4))


def test_proximal_weights_match_hand_computed_values():
    settings = ToxicitySettings(alpha=0.5, beta=1, l1=2, l2=2)
    assert proximal_weights(
        np.array([-2, 1.9, 10, -5]), np.array([9, 9, 9, 1]), settings
    ).tolist() == [0, 0, -0.8, 0.5]


def test_quality_model_learns_structural_features(spark):
    corruptions = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: " ".join(text.split()[:4] * 15),
    ]
    texts = [
        (
            corruptions[n % 7](generate_text(n))
            if n % 7 < 3
            else generate_text(n, 30 + n % 90)
        )
        for n in range(1000)
    ]
    true_labels = [int(n % 7 >= 3) for n in range(1000)]
    settings = QualitySettings(shard_bytes=200_000)
    assert (
        held_out_accuracy(
            fit_quality, documents(spark, list(enumerate(texts))), true_labels, settings
        )
        == 1
    )


def test_latent_factors_learn_interactions_that_a_linear_model_cannot(spark):
    """Uppercase text is labelled high quality in telegrams and low quality otherwise."""
    docs = documents(
        spark,
        [
            (n, generate_text(n).upper() if n % 2 else generate_text(n))
            for n in range(1200)
        ],
    )
    docs = docs.withColumn("genre", expr("if(doc_id % 4 < 2, 'telegram', NULL)"))
    true_labels = [int((n % 2 == 1) == (n % 4 < 2)) for n in range(1200)]
    assert (
        held_out_accuracy(
            fit_quality, docs, true_labels, QualitySettings(metadata=("genre",))
        )
        == 1
    )
    assert (
        held_out_accuracy(
            fit_quality, docs, true_labels, QualitySettings(metadata=("genre",), rank=0)
        )
        < 0.8
    )


def test_forward_pass_matches_explicit_pairwise_sum():
    expected = []
    for start, end in zip(FEATURES.bounds, FEATURES.bounds[1:]):
        terms = [
            WEIGHT_TABLE[slot] * value
            for slot, value in zip(
                FEATURES.slots[start:end], FEATURES.values[start:end]
            )
        ]
        expected.append(
            sum(term[0] for term in terms)
            + sum(a[1:] @ b[1:] for a, b in combinations(terms, 2))
        )
    assert forward_pass(WEIGHT_TABLE, FEATURES)[0] == pytest.approx(expected)


def test_gradients_match_finite_differences():
    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, forward_pass(weights, FEATURES)[0] * [-1, 1, 1]).sum()

    slots, gradients = loss_gradients(WEIGHT_TABLE, FEATURES, np.array([1, 0, 0]))
    for (row, column), gradient in np.ndenumerate(gradients):
        perturbed = WEIGHT_TABLE.copy()
        perturbed[slots[row], column] += 1e-7
        assert (loss(perturbed) - loss(WEIGHT_TABLE)) / 1e-7 == pytest.approx(
            gradient, abs=1e-4
        )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_edge_case_scores_are_valid_and_independent_of_partitioning(spark, fit):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "score", "shard", "draw"
    )
    train_labels = labels(
        spark,
        [
            (900, 1),
            (901, None),
            (905, 0),
            (906, 1),
            (907, 0),
            (907, 1),
            (None, 1),
            (1, 1),
        ],
    )
    scores = collect_sorted_rows(fit(docs, train_labels).score(docs), "doc_id", "score")
    assert len(scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert (
        collect_sorted_rows(
            fit(docs.coalesce(1), train_labels).score(docs.repartition(5)),
            "doc_id",
            "score",
        )
        == scores
    )


@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_empty_input(spark, fit):
    model = fit(documents(spark, []), labels(spark, []))
    assert model.score(documents(spark, [])).collect() == []
    assert model.score(
        documents(spark, [(1, generate_text(1))])
    ).first().score == pytest.approx(0.5, abs=0.01)


def test_sample_is_capped_at_max_examples(spark):
    docs = documents(spark, [(n % 50, generate_text(n % 50)) for n in range(100)])
    train_labels = labels(spark, [(n, 1) for n in range(500)])
    assert (
        sample_labelled_documents(
            docs, train_labels, max_examples=20, shard_bytes=1000, store=stored
        ).rows.count()
        == 20
    )
