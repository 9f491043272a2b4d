"""Document quality: a factorisation machine over hashed words, structure statistics and metadata.

Every feature has a weight and a short vector of factors, and two features interact by the inner product of
their factors (Rendle, "Factorization Machines", 2010). So the model can learn that capitals are fine in a short
note and bad in a long text. The sum over all pairs is half the square of the sum less the sum of squares, which
takes time in proportion to the text. Scoring is one scan without a shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, expr, lit, xxhash64

from mailtally.llm.arrays import (
    bounds_of,
    group_sets,
    group_sums,
    mix,
    ranges,
    run_starts,
)
from mailtally.llm.frames import temporary_steps
from mailtally.llm.training import (
    ARRAY_PIECES,
    array_pieces,
    labelled_sample,
    sigmoid,
    sum_arrays,
)
from mailtally.llm.words import ALPHANUMERIC, NOT_SPACE, Texts, map_texts, ngrams

_CAPITALS = bytes(bytes([byte]).isupper() for byte in range(256))
_DIGITS = bytes(bytes([byte]).isdigit() for byte in range(256))
_STOPS = bytes(byte in b".,;:?" for byte in range(256))
_SYMBOLS = bytes(
    NOT_SPACE[byte] and not ALPHANUMERIC[byte] and not _STOPS[byte]
    for byte in range(256)
)
_NOT_LINE_FEED = bytes(byte != ord("\n") for byte in range(256))
_LEVELS_PER_STATISTIC = 12


@dataclass(frozen=True)
class QualitySettings:
    """The size of the model, how it learns, and the bound on its sample."""

    # SQL expressions over the documents' columns. Each of their values is a feature.
    metadata: tuple[str, ...] = ()
    slots: int = 2**17
    rank: int = 4
    learning_rate: float = 0.1
    factor_penalty: float = 0.01
    batch_size: int = 16
    passes: int = 2
    averagings: int = 2
    seed: int = 0
    # The model is fitted on at most this many labelled documents, in shards of about ``shard_bytes``.
    max_examples: int = 50_000
    shard_bytes: int = 16 * 2**20


class Features(NamedTuple):
    """Sparse rows: the slots and values of all documents, and where those of each document start."""

    slots: np.ndarray
    values: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class QualityModel:
    """A table of fixed size with one row per slot: its weight, then its factors."""

    table: np.ndarray
    settings: QualitySettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability of good quality. Null metadata is a value like any other."""
        shared = docs.sparkSession.sparkContext.broadcast(self.table)
        settings = self.settings

        def prepare() -> Callable[[pa.Array, pa.Array], pa.Array]:
            def probabilities(texts: pa.Array, metadata: pa.Array) -> pa.Array:
                features = _features(texts, metadata, settings.slots)
                return pa.array(
                    sigmoid(evaluate(shared.value, features)[0].astype(np.float64))
                )

            return probabilities

        return docs.withColumn(
            "score", map_texts(prepare, "double", _metadata_hashes(settings))
        )


def fit_quality(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Learn from the documents whose ``doc_id`` has a ``label``, 1 for good. Without any, scores are about one half.

    ``labelled_sample`` says how null and repeated labels count.
    """
    # The table, and beside it the sums of squared gradients from which AdaGrad takes its rates.
    state = np.zeros((2, settings.slots, 1 + settings.rank), np.float32)
    state[0, :, 1:] = np.random.default_rng(settings.seed).normal(
        0, 0.01, (settings.slots, settings.rank)
    )
    state[1] = 0.1
    with temporary_steps(docs.sparkSession) as store:
        metadata = _metadata_hashes(settings)
        shards = labelled_sample(
            docs,
            labels,
            settings.max_examples,
            settings.shard_bytes,
            store,
            metadata=metadata,
        )
        for _ in range(settings.averagings):
            shared = docs.sparkSession.sparkContext.broadcast(state)
            changes = shards.train(partial(_learn, shared, settings), ARRAY_PIECES)
            state = (
                state
                + sum_arrays(changes, state.size, np.float32).reshape(state.shape)
                / shards.count
            )
            shared.destroy()
    return QualityModel(state[0], settings)


def evaluate(
    table: np.ndarray, features: Features
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each document's logit and sum of terms, and each feature's term: its row of the table times its value."""
    terms = table.take(features.slots, axis=0) * features.values[:, None]
    sums = group_sums(terms, features.bounds)
    squares = group_sums(terms**2, features.bounds)
    return sums[:, 0] + (sums**2 - squares)[:, 1:].sum(axis=1) / 2, sums, terms


def _learn(
    start: Broadcast, settings: QualitySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run AdaGrad on the logistic loss over one shard, and give the change of the shared state."""
    state = start.value.copy()
    size = settings.batch_size
    table, squared_gradients = state
    parts = (
        batch[first : first + size]
        for batch in batches
        for first in range(0, len(batch), size)
    )
    steps = [
        (
            _features(part["text"], part["metadata"], settings.slots),
            part["label"].to_pylist(),
        )
        for part in parts
    ]

    for features, labels in steps * settings.passes:
        slots, gradients = loss_gradients(table, features, np.array(labels, np.float32))
        gradients[:, 1:] += settings.factor_penalty * table[slots, 1:]
        squared_gradients[slots] += gradients**2
        table[slots] -= (
            settings.learning_rate * gradients / np.sqrt(squared_gradients[slots])
        )
    return array_pieces((state - start.value).ravel(), np.float32)


def loss_gradients(
    table: np.ndarray, features: Features, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The slots that the documents use, and the gradient of their summed logistic loss at those rows."""
    logits, sums, terms = evaluate(table, features)
    sizes = np.diff(features.bounds)
    gradients = np.repeat(sums, sizes, axis=0) - terms
    gradients[:, 0] = 1
    gradients *= (np.repeat(sigmoid(logits) - labels, sizes) * features.values)[:, None]

    order = np.argsort(features.slots)
    firsts = np.flatnonzero(run_starts(features.slots[order]))
    return features.slots[order[firsts]], np.add.reduceat(gradients[order], firsts)


def _metadata_hashes(settings: QualitySettings) -> Column:
    """A hash of each metadata value, after a constant one that serves as the intercept."""
    values = (
        xxhash64(lit(expression), expr(expression)) for expression in settings.metadata
    )
    return array(xxhash64(lit("intercept")), *values)


def _features(texts: pa.Array, metadata: pa.Array, slots: int) -> Features:
    """The distinct words, scaled to unit length, then each statistic, its level, and the metadata."""
    laid_out = Texts.of(texts)
    words = laid_out.lower().words()
    hashes = words.hashes()
    vocabulary, vocabulary_bounds = group_sets(hashes, words.bounds)
    distinct = np.diff(vocabulary_bounds)

    statistics = _structure(
        laid_out, hashes, words.ends - words.starts, words.bounds, distinct
    )
    names = np.broadcast_to(
        mix(np.arange(1, statistics.shape[1] + 1, dtype=np.uint64)), statistics.shape
    )
    levels = mix(names + (statistics * _LEVELS_PER_STATISTIC).astype(np.uint64))
    categories = np.hstack(
        [levels, metadata.flatten().to_numpy().view(np.uint64).reshape(len(texts), -1)]
    )
    others = np.hstack([names, categories])
    other_values = np.hstack([statistics, np.ones(categories.shape)])

    bounds = bounds_of(distinct + others.shape[1])
    is_word = np.zeros(bounds[-1], bool)
    is_word[ranges(bounds[:-1], distinct)] = True
    keys = np.empty(bounds[-1], np.uint64)
    values = np.empty(bounds[-1], np.float32)
    keys[is_word], values[is_word] = vocabulary, np.repeat(distinct, distinct) ** -0.5
    keys[~is_word], values[~is_word] = others.ravel(), other_values.ravel()
    return Features((keys % slots).astype(np.int32), values, bounds)


def _structure(
    texts: Texts,
    words: np.ndarray,
    word_sizes: np.ndarray,
    bounds: np.ndarray,
    distinct_words: np.ndarray,
) -> np.ndarray:
    """A row of statistics between 0 and 1 for each text: its kinds of bytes, repetition, and lengths."""

    def repeated_share(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 - (np.diff(group_sets(hashes, starts)[1]) + 1) / (np.diff(starts) + 1)

    def on_log_scale(amount: np.ndarray, most: int) -> np.ndarray:
        return np.minimum(np.log1p(amount) / np.log1p(most), 1)

    lines = texts.words(_NOT_LINE_FEED)
    byte_counts = np.diff(texts.bounds)
    word_counts = np.maximum(np.diff(bounds), 1)
    shares = [
        *(
            group_sums(texts.flags(kind), texts.bounds) / byte_counts
            for kind in (_CAPITALS, _DIGITS, _STOPS, _SYMBOLS)
        ),
        group_sums(word_sizes <= 3, bounds) / word_counts,
        group_sums(word_sizes >= 20, bounds) / word_counts,
        1 - distinct_words / word_counts,
        repeated_share(*ngrams(words, bounds, range(2))),
        repeated_share(*ngrams(words, bounds, range(5))),
        repeated_share(lines.hashes(), lines.bounds),
    ]
    lengths = [
        on_log_scale(np.diff(bounds), 4096),
        on_log_scale(byte_counts / word_counts, 24),
        on_log_scale(np.diff(bounds) / np.maximum(np.diff(lines.bounds), 1), 512),
    ]
    # The square root spreads out small shares, where prose and junk part.
    return np.column_stack([*np.sqrt(shares), *lengths])
