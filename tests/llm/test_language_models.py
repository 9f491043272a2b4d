"""Tests for the unigram baseline against reference counts, and for context-mixing probabilities on held-out text."""

import math
import random
from collections import Counter
from dataclasses import replace
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest

from mailtally.llm.arrays import from_binary_array
from mailtally.llm.bit_model import (
    Block,
    SlotCounts,
    find_hot_contexts,
    build_byte_code,
    to_byte_stream,
    code_lengths,
    count_slots,
    compute_calibrated_costs,
)
from mailtally.llm.context_mixing import ContextSettings, fit_context_model
from mailtally.llm.unigrams import compute_unigram_scores
from tests.factories import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.oracle import assert_same_rows

SMALL_SHARD_SETTINGS = ContextSettings(shard_bytes=300_000)
PHRASES = [generate_text(f"phrase {n}", 4) for n in range(50)]


def phrases(seed: int) -> str:
    return " ".join(random.Random(seed).choices(PHRASES, k=30))


@pytest.fixture(scope="module")
def model(spark):
    return fit_context_model(
        documents(spark, [(seed, phrases(seed)) for seed in range(1000)]),
        SMALL_SHARD_SETTINGS,
    )


@pytest.mark.parametrize("common_words", [0, 20, 10**6])
def test_unigram_scores_match_reference_for_any_common_word_limit(
    spark, no_broadcasts, common_words
):
    def tokenize(text: str | None) -> list:
        return [*(text or "").encode().lower().split(), None]

    train_rows = [(n, generate_text(n)) for n in range(20)] + EDGE_CASE_ROWS[6:]
    rows = [(1, generate_text(1).upper()), (2, generate_text(99)), *EDGE_CASE_ROWS]
    counts = Counter(token for _, text, *_ in train_rows for token in tokenize(text))
    expected = []
    for doc_id, text, *_ in rows:
        token_counts = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((count + 1) / (counts.total() + len(counts) + 1))
            for count in token_counts
        )
        expected.append(
            (
                doc_id,
                "mine",
                len(token_counts),
                np.count_nonzero(token_counts).item(),
                counts.total(),
                score,
            )
        )

    docs = with_conflicting_columns(documents(spark, rows), "n_tokens", "given")
    scored_df = compute_unigram_scores(docs, documents(spark, train_rows), common_words)
    actual = collect_sorted_rows(
        scored_df, "doc_id", "row", "n_tokens", "n_known", "train_tokens", "base_score"
    )
    assert_same_rows(actual, sorted(expected, key=lambda row: row[-1]))


def test_held_out_text_scores_higher_than_shuffled_words_or_characters(spark, model):
    text, rng = phrases(-1 - 10**6), random.Random(0)
    texts = [
        text,
        " ".join(rng.sample(text.split(), 120)),
        "".join(rng.sample(text, len(text))),
    ]
    scores = collect_sorted_rows(
        model.score(documents(spark, list(enumerate(texts)))),
        "doc_id",
        "bits_per_byte",
        "score",
    )
    assert scores[0][1] < 0.6 and 2 * scores[0][1] < scores[1][1] < scores[2][1]
    assert scores[0][2] == pytest.approx(
        -scores[0][1] * (len(text.encode()) + 2) * math.log10(2)
    )
    # No model can do much better than the source entropy: 30 uniform draws from 50 phrases.
    assert scores[0][2] < -30 * math.log10(50)


def test_per_context_counts_and_lookups_match_reference(spark):
    texts = [generate_text(n, 200) for n in range(200)] + [generate_text(0, 200)] * 3
    settings = ContextSettings(block_bytes=50_000, part_slots=100_000)
    fitted = fit_context_model(
        documents(spark, [(1, text) for text in texts]), settings
    )
    codes = [bytes(nibbles[nibbles < 16]) for nibbles in fitted.code.T]
    expected = Counter()
    for text in texts:
        data = f"{text} \n".encode()
        prev_word = None
        word = b""
        for pos, byte in enumerate(data):
            contexts = enumerate(
                [
                    data[max(pos - 2, 0) : pos],
                    data[max(pos - 4, 0) : pos],
                    word,
                    (prev_word, word),
                ]
            )
            expected.update(
                (context, codes[byte][: end + 1])
                for context in contexts
                for end in range(len(codes[byte]))
            )
            prev_word, word = (
                (word, b"") if byte == ord(" ") else (prev_word, word + bytes([byte]))
            )
    counts = from_binary_array(fitted.table.rows.toArrow()["counts"], np.int64)
    assert sorted(counts.tolist()) == sorted(expected.values())

    query_texts = [generate_text(n, 200) for n in range(150, 250)]
    train_counts = SlotCounts(*count_slots(pa.array(texts, pa.binary()), fitted.code))
    column = pa.array(query_texts, pa.binary())
    predictors = train_counts.predict(count_slots(column, fitted.code)[0])
    bits, sizes = code_lengths(
        column, fitted.code, predictors, fitted.weights, fitted.costs
    )
    scored_df = fitted.score(documents(spark, list(enumerate(query_texts))))
    assert collect_sorted_rows(scored_df, "doc_id", "bits_per_byte") == list(
        enumerate(bits / sizes)
    )


def test_context_table_is_smaller_than_one_hash_and_count_per_slot(model):
    n_slots = len(from_binary_array(model.table.rows.toArrow()["counts"], np.int64))
    assert model.table.paths.toArrow().nbytes < 16 * n_slots


@pytest.mark.parametrize("share", [0, 0.05, 2])
def test_nibble_context_counts_are_independent_of_path_splits(share):
    long_word = "".join(generate_text(1, 30).split())
    texts = (
        [generate_text(n, 40) for n in range(30)]
        + [f"{long_word}{n % 4}{long_word} é {long_word[:n]}" for n in range(12)]
        + ["", "a", ""]
    )
    column = pa.array(texts, pa.binary())
    data = to_byte_stream(column).data
    code = build_byte_code(np.bincount(list(data), minlength=256))
    codes, events, history, prev_word, word = (
        [bytes(nibbles[nibbles < 16]) for nibbles in code.T],
        [],
        b"",
        None,
        b"",
    )
    for pos, byte in enumerate(data):
        contexts = list(
            enumerate([history[-2:], history[-4:], word, (prev_word, word)])
        )
        events += [
            (end, pos, [(context, codes[byte][: end + 1]) for context in contexts])
            for end in range(len(codes[byte]))
        ]
        history = b"" if byte == ord("\n") else history + bytes([byte])
        prev_word, word = (
            (word or None, b"") if byte in b" \n" else (prev_word, word + bytes([byte]))
        )
    expected = Counter(slot for *_, slots in events for slot in slots)

    hot_contexts = find_hot_contexts(column, code, share)
    block = Block.of(column, code, hot_contexts)
    counts = count_slots(column, code, hot_contexts)[1]
    (step,) = block.steps()
    assert counts[step.slots].T.tolist() == [
        [expected[slot] for slot in slots] for *_, slots in sorted(events)
    ]
    assert len(block.paths.heads) < 0.6 * len(expected)


def test_logits_match_hand_computed_values_and_are_zero_for_unseen_contexts():
    slot_counts = SlotCounts(np.array([16, 17, 24], np.uint64), np.array([3, 1, 2]))
    actual = slot_counts.predict(np.array([16, 0, 32], np.uint64))
    expected_logits = [
        round(12 * math.log((count + 0.25) / (opposite_count + 0.25)))
        for count, opposite_count in [(4, 2), (4, 0), (4, 0), (3, 1)]
    ]
    assert (actual.logits.view(np.int8).tolist(), actual.confidence.tolist()) == (
        expected_logits + [0] * 8,
        [2, 0, 0],
    )


def test_learned_weights_outperform_uniform_weights(spark, model):
    docs = documents(spark, [(1, phrases(-1 - 10**6))])
    uncalibrated_costs = compute_calibrated_costs(np.zeros_like(model.costs))
    uniform_weights = np.full_like(model.weights, 1 / model.weights.shape[1])
    variants = [
        replace(model, weights=weights, costs=uncalibrated_costs)
        for weights in (model.weights, uniform_weights)
    ]
    bits = [variant.score(docs).first().bits_per_byte for variant in variants]
    assert bits[0] < 0.8 * bits[1]


def test_bit_probabilities_sum_to_one(model):
    assert 2.0 ** (-model.costs / 2**16) + 2.0 ** (
        -model.costs[:, ::-1] / 2**16
    ) == pytest.approx(1, abs=1e-4)
    slots = np.arange(64, dtype=np.uint64)
    counts = np.random.default_rng(0).poisson(3, 64)
    logits = (
        SlotCounts(slots, counts).predict(slots).logits.view(np.int8).reshape(64, 4)
    )
    assert all(
        (logits[:, bit] == -logits[np.arange(64) ^ 8 >> bit, bit]).all()
        for bit in range(4)
    )


def test_byte_code_is_prefix_free(model):
    codes = [
        "".join(f"{nibble:x}" for nibble in nibbles if nibble < 16)
        for nibbles in model.code.T
    ]
    assert len(codes[ord(" ")]) == 1 and not any(
        a.startswith(b) for a, b in permutations(codes, 2)
    )


def test_byte_stream_normalises_words_and_appends_end_marker():
    stream = to_byte_stream(pa.array([b" A\tb\n\nC\0", b"", b"d \n"]))
    assert (stream.data, stream.bounds.tolist()) == (b"a b c\0 \n\nd \n", [0, 8, 9, 12])


def test_scores_are_finite_and_independent_of_partitioning(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, *((n, phrases(n)) for n in range(200))]),
        "score",
    )
    scores = collect_sorted_rows(model.score(docs), "doc_id", "score")
    assert len(scores) == 200 + len(EDGE_CASE_ROWS) and all(
        -math.inf < score < 0 for _, score in scores
    )
    assert (
        collect_sorted_rows(model.score(docs.repartition(7, "text")), "doc_id", "score")
        == scores
    )


def test_training_on_edge_case_rows_or_empty_input(spark):
    edge_case_df = with_conflicting_columns(
        documents(spark, EDGE_CASE_ROWS), "draw", "shard"
    )
    empty_df = documents(spark, [])
    assert (
        fit_context_model(edge_case_df, SMALL_SHARD_SETTINGS).score(empty_df).collect()
        == []
    )
    untrained_scores_df = compute_unigram_scores(
        fit_context_model(empty_df, SMALL_SHARD_SETTINGS).score(edge_case_df), empty_df
    )
    assert set(collect_sorted_rows(untrained_scores_df, "base_score", "n_known")) == {
        (0, 0)
    }
    # With uniform byte frequencies, a line feed is encoded in one nibble, a space in two and an "x" in three.
    assert collect_sorted_rows(
        untrained_scores_df.filter("doc_id <= 903"), "bits_per_byte"
    ) == [(4,), (4,), (4,), (8,)]
    assert compute_unigram_scores(empty_df, edge_case_df).collect() == []


def test_table_stays_compact_and_lookups_stay_exact_with_many_bundles(spark):
    texts = [generate_text(n, 200) for n in range(200)]
    docs = documents(spark, list(enumerate(texts)))
    fitted = fit_context_model(
        docs,
        ContextSettings(shard_bytes=100_000, block_bytes=2_000, part_slots=100_000),
    )
    assert fitted.table.paths.toArrow().nbytes < 4 * len(
        from_binary_array(fitted.table.rows.toArrow()["counts"], np.int64)
    )

    column = pa.array(texts, pa.binary())
    slots, counts = count_slots(column, fitted.code)
    predictors = SlotCounts(slots, counts).predict(slots)
    bits, sizes = code_lengths(
        column, fitted.code, predictors, fitted.weights, fitted.costs
    )
    assert collect_sorted_rows(fitted.score(docs), "doc_id", "bits_per_byte") == list(
        enumerate(bits / sizes)
    )
