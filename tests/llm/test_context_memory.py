"""Tests that context model tasks use memory proportional to one bundle and scoring never persists lookup results."""

import random
import string
import tracemalloc
from collections.abc import Iterator
from dataclasses import replace
from itertools import islice

import numpy as np
import pyarrow as pa
import pytest

from mailtally.llm import frames
from mailtally.llm.arrays import packed, packed_numbers
from mailtally.llm.bit_model import (
    Mixer,
    find_hot_contexts,
    build_byte_code,
    to_byte_stream,
    compute_calibrated_costs,
    ensure_tokenized,
)
from mailtally.llm.context_mixing import (
    ContextSettings,
    _train_mixers,
    _score_bundles,
    fit_context_model,
)
from mailtally.llm.context_table import _build_lookup_requests, _compute_predictions
from mailtally.session import session_settings
from tests.factories import collect_sorted_rows
from tests.llm.samples import documents, generate_text


@pytest.fixture(scope="module")
def texts() -> pa.Array:
    """Generate about 4 MB of synthetic text with few repeated bigrams."""
    rng = random.Random(0)
    words = [
        "".join(rng.choices(string.ascii_lowercase[:16], k=rng.randint(2, 10)))
        for _ in range(100_000)
    ]
    sampled = rng.choices(
        words, [1 / rank for rank in range(1, len(words) + 1)], k=600_000
    )
    return pa.array(
        [
            " ".join(sampled[start : start + 500])
            for start in range(0, len(sampled), 500)
        ],
        pa.binary(),
    )


@pytest.mark.parametrize("step", ["ask", "learn", "score"])
def test_task_peak_memory_is_proportional_to_one_bundle(texts, step):
    def iter_two_bundles(table: pa.Table) -> Iterator[pa.RecordBatch]:
        for bundle_id in range(2):
            bundle_ids = pa.array([bundle_id] * len(table), pa.int32())
            yield from table.append_column("bundle", bundle_ids).append_column(
                "group", [[0] * len(table)]
            ).to_batches()

    code = build_byte_code(
        np.bincount(np.frombuffer(to_byte_stream(texts).data, np.uint8), minlength=256)
    )
    tokens = ensure_tokenized(texts, code)
    mixer = Mixer()
    hot_contexts = find_hot_contexts(tokens, code, 1 / 128)
    costs = compute_calibrated_costs(mixer.tally)
    vocabulary = packed(np.frombuffer(tokens.vocabulary, np.uint8))
    ids = packed_numbers(tokens.ids, np.int32)
    bundle = pa.table(
        {"vocabulary": [vocabulary], "ids": [ids], "labels": [[0] * len(texts)]}
    )
    requests = pa.concat_batches(
        list(
            _build_lookup_requests(
                code, hot_contexts, 64, True, islice(iter_two_bundles(bundle), 1)
            )
        )
    )
    predictions = pa.Table.from_batches(
        _compute_predictions([requests[i : i + 1]])[-1] for i in range(len(requests))
    )
    bundle_with_predictions = pa.concat_tables(
        [bundle, predictions.drop_columns("bundle")], promote_options="default"
    )
    tasks = {
        "ask": _build_lookup_requests(
            code, hot_contexts, 64, True, iter_two_bundles(bundle)
        ),
        "learn": _train_mixers(
            code, hot_contexts, iter_two_bundles(bundle_with_predictions)
        ),
        "score": _score_bundles(
            code,
            hot_contexts,
            mixer.weights,
            costs,
            iter_two_bundles(bundle_with_predictions),
        ),
    }

    original_backend = pa.default_memory_pool().backend_name
    tracemalloc.start()
    try:
        assert sum(map(len, tasks[step])) > 0
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak_bytes / texts.nbytes < 25
    assert pa.default_memory_pool().backend_name == original_backend


def test_batched_scoring_matches_single_pass_without_persisting_logits(
    spark, monkeypatch
):
    docs = documents(spark, [(n, generate_text(n, 200)) for n in range(400)])
    model = fit_context_model(docs.filter("doc_id < 300"))
    single_pass_scores = collect_sorted_rows(model.score(docs), "doc_id", "score")

    original_write = frames._written
    written_columns = set()
    monkeypatch.setattr(
        frames,
        "_written",
        lambda df, path: written_columns.update(df.columns) or original_write(df, path),
    )
    batched_df = replace(model, settings=ContextSettings(block_bytes=1_000)).score(docs)
    assert collect_sorted_rows(batched_df, "doc_id", "score") == single_pass_scores
    assert "score" in written_columns and "logits" not in written_columns


@pytest.mark.parametrize(
    ("given", "within"), [("8m", "512k"), ("64k", "64k"), ("32m", "32m")]
)
def test_reduced_batch_size_is_scoped_and_respects_user_override(spark, given, within):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with session_settings(spark, {config_key: given}):
        with frames.reduced_batch_size(spark), frames.step_settings(spark):
            assert spark.conf.get(config_key) == within
        assert spark.conf.get(config_key) == given
