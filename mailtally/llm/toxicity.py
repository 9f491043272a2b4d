"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-proximal.

FTRL-proximal (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013) uses a per-feature
learning rate and keeps each weight at exactly zero until its accumulated gradient exceeds the L1 penalty.
Features are full 64-bit hashes, so long benign texts do not hit hash collisions with toxic features. The
nonzero weights are few enough to broadcast, so scoring is a single scan with no shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailtally.llm.arrays import (
    HashIndex,
    to_binary_array,
    group_sorted_batches,
    from_binary_array,
    group_filter,
    group_distinct,
    group_sums,
    partition_by_hash_range,
    packed_numbers,
    run_start_mask,
    sums_by_key,
    unpacked_numbers,
)
from mailtally.llm.frames import repartition_by_group, step_settings, temporary_steps
from mailtally.llm.training import (
    ARRAY_CHUNKS_SCHEMA,
    Shards,
    to_array_chunks,
    sample_labelled_documents,
    sigmoid,
    sum_arrays,
)
from mailtally.llm.words import Texts, Words, map_texts, hash_ngrams, slice_batches

_INTERCEPT = np.uint64(0)
# Minimum support over the whole sample: a feature must occur in _FEW_TEXTS toxic texts or _MANY_TEXTS texts overall.
_FEW_TEXTS, _MANY_TEXTS = 2, 8
# Features take several times the space of their texts, so large samples are counted one hash bucket at a time.
_MAX_SHARES, _PARTS_PER_SHARD = 4, 8
_INDEXED_SLICES_SCHEMA = (
    "shard int, piece int, features binary, bounds array<long>, labels array<double>"
)


@dataclass(frozen=True)
class ToxicitySettings:
    """Feature extraction settings, training hyperparameters and the sample size limit."""

    # Word offsets for each feature type: unigrams, bigrams, and skip-grams that skip one or two words.
    patterns: tuple[tuple[int, ...], ...] = ((0,), (0, 1), (0, 2), (0, 3))
    # Word prefixes of these byte lengths are also features, acting as stems shared by inflected forms.
    stem_bytes: tuple[int, ...] = (4, 6)
    alpha: float = 4.0
    beta: float = 0.1
    l1: float = 8.0
    l2: float = 0.0
    passes: int = 3
    averagings: int = 4
    # The model is fitted on at most this many labelled documents, in shards of about ``shard_bytes``.
    max_examples: int = 50_000
    shard_bytes: int = 16 * 2**20


class _FtrlState(NamedTuple):
    """Accumulators for each selected feature: the adjusted gradient sum ``z`` and the sum of squared gradients."""

    z: np.ndarray
    squares: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model's nonzero weights, sorted by ascending feature hash."""

    keys: np.ndarray
    weights: np.ndarray
    settings: ToxicitySettings

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the probability that the text is toxic. Texts without words use only the intercept."""
        model_broadcast = docs.sparkSession.sparkContext.broadcast(
            (self.keys, self.weights)
        )
        settings = self.settings

        def build_scorer() -> Callable[[pa.Array], pa.Array]:
            keys, weights = model_broadcast.value
            index = HashIndex(keys)

            def predict_probabilities(texts: pa.Array) -> pa.Array:
                feature_indices, offsets = _lookup_feature_indices(
                    texts, index, settings
                )
                return pa.array(sigmoid(group_sums(weights[feature_indices], offsets)))

            return predict_probabilities

        return docs.withColumn("score", map_texts(build_scorer, "double"))


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on the texts whose ``doc_id`` has a ``label`` (1 for toxic). If there are none, every score is 0.5.

    See ``sample_labelled_documents`` for how null and duplicate labels are handled.
    """
    with temporary_steps(docs.sparkSession) as store:
        with temporary_steps(docs.sparkSession) as store_sample:
            shards = sample_labelled_documents(
                docs, labels, settings.max_examples, settings.shard_bytes, store_sample
            )
            keys = _find_frequent_features(shards, settings)
            keys_broadcast = docs.sparkSession.sparkContext.broadcast(keys)
            indexed_df = store(
                shards.train(
                    partial(_index_shard, keys_broadcast, settings),
                    _INDEXED_SLICES_SCHEMA,
                ),
                "indexed",
            )
            keys_broadcast.destroy()
        state = _FtrlState(*np.zeros((2, len(keys))))
        for _ in range(settings.averagings):
            state = _train_and_average(
                repartition_by_group(indexed_df, "shard", shards.count, "piece"),
                state,
                settings,
            )

    weights = proximal_weights(state.z, state.squares, settings)
    return ToxicityModel(keys[weights != 0], weights[weights != 0], settings)


def proximal_weights(
    z: np.ndarray, sum_squares: np.ndarray, settings: ToxicitySettings
) -> np.ndarray:
    """Return the weights that minimise the regularised loss so far, which are zero wherever ``|z| <= l1``."""
    thresholded_z = z - np.clip(z, -settings.l1, settings.l1)
    return -thresholded_z / (
        (settings.beta + np.sqrt(sum_squares)) / settings.alpha + settings.l2
    )


def _train_and_average(
    indexed_df: DataFrame, state: _FtrlState, settings: ToxicitySettings
) -> _FtrlState:
    """Train all shards from the same state, then average each feature's state over the shards that contain it."""
    state_broadcast = indexed_df.sparkSession.sparkContext.broadcast(tuple(state))
    state_chunks_df = indexed_df.mapInArrow(
        partial(_train_shards, state_broadcast, settings), ARRAY_CHUNKS_SCHEMA
    )
    z, sum_squares, shard_counts = sum_arrays(
        state_chunks_df, 3 * len(state.z), np.float64
    ).reshape(3, -1)
    state_broadcast.destroy()
    return _FtrlState(
        z / shard_counts.clip(min=1), sum_squares / shard_counts.clip(min=1)
    )


def _find_frequent_features(shards: Shards, settings: ToxicitySettings) -> np.ndarray:
    """Return the sorted keys of the intercept and the features that meet the minimum support over the whole sample."""
    num_buckets = min(shards.count, _MAX_SHARES)
    num_partitions = _PARTS_PER_SHARD * shards.count
    key_arrays = [np.array([_INTERCEPT])]
    for bucket in range(num_buckets):
        count_fn = partial(
            _count_features, bucket, num_buckets, num_partitions, settings
        )
        counts_df = shards.rows.select("text", "label").mapInArrow(
            count_fn, "part int, keys binary, counts binary"
        )
        with step_settings(counts_df.sparkSession):
            frequent_features = (
                repartition_by_group(counts_df, "part", num_partitions)
                .mapInArrow(_filter_by_min_support, "key long")
                .toArrow()
            )
        key_arrays.append(frequent_features["key"].to_numpy().view(np.uint64))
    return np.unique(np.concatenate(key_arrays))


def _count_features(
    share: int,
    shares: int,
    parts: int,
    settings: ToxicitySettings,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each slice's total and toxic document frequencies for the features in hash bucket ``share``.

    Counts are capped at ``_MANY_TEXTS``, since higher values do not affect the minimum support check.
    """
    for batch in slice_batches(batches):
        is_toxic = batch["label"].to_numpy() >= 0.5
        keys = []
        toxic_keys = []
        for hashes, offsets in _hash_features(batch["text"], settings):
            distinct_keys, distinct_offsets = group_distinct(
                *group_filter(hashes, offsets, hashes % shares == share)
            )
            keys.append(distinct_keys)
            toxic_keys.append(
                distinct_keys[np.repeat(is_toxic, np.diff(distinct_offsets))]
            )
        keys, doc_counts = np.unique(np.concatenate(keys), return_counts=True)
        toxic_doc_counts = np.bincount(
            np.searchsorted(keys, np.concatenate(toxic_keys)), minlength=len(keys)
        )
        counts = (
            np.column_stack([doc_counts, toxic_doc_counts])
            .clip(max=_MANY_TEXTS)
            .astype(np.uint8)
        )
        partition_ids, offsets = partition_by_hash_range(keys, parts)
        binary_columns = {
            "keys": to_binary_array(keys, offsets),
            "counts": to_binary_array(counts.ravel(), 2 * offsets),
        }
        yield pa.record_batch({"part": partition_ids, **binary_columns})


def _filter_by_min_support(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for _, group in group_sorted_batches(batches, "part"):
        decoded = (
            (
                from_binary_array(batch["keys"], np.int64),
                from_binary_array(batch["counts"], np.uint8),
            )
            for batch in group
        )
        keys, counts = map(np.concatenate, zip(*decoded))
        keys, counts = sums_by_key(keys, counts.reshape(-1, 2))
        yield pa.record_batch(
            {"key": keys[(counts >= (_MANY_TEXTS, _FEW_TEXTS)).any(axis=1)]}
        )


def _index_shard(
    listed: Broadcast, settings: ToxicitySettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash a shard once for all passes, yielding one compact row of delta-encoded feature indices per slice."""
    index = HashIndex(listed.value)
    for slice_id, batch in enumerate(slice_batches(batches)):
        feature_indices, offsets = _lookup_feature_indices(
            batch["text"], index, settings
        )
        feature_columns = {
            "features": [packed_numbers(np.diff(feature_indices, prepend=0), np.int32)],
            "bounds": [offsets],
        }
        key_columns = {
            "shard": batch["shard"][:1],
            "piece": pa.array([slice_id], pa.int32()),
        }
        yield pa.record_batch(
            {**key_columns, **feature_columns, "labels": [batch["label"].to_numpy()]}
        )


def _train_shards(
    start: Broadcast, settings: ToxicitySettings, slices: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run FTRL-proximal over each shard, one example at a time, starting from the broadcast state.

    Each shard emits its state, zeroed for features it does not contain, and a mask of the features it does contain.
    """
    for _, shard in group_sorted_batches(slices, "shard"):
        shard_state = np.stack([*start.value, np.zeros_like(start.value[0])])
        examples = []
        z, sum_squares, feature_mask = shard_state
        for row in (row.as_py() for batch in shard for row in batch.to_struct_array()):
            feature_indices = np.cumsum(
                unpacked_numbers(row["features"], np.int32), dtype=np.int32
            )
            feature_mask[feature_indices] = 1
            examples += zip(
                np.split(feature_indices, row["bounds"][1:-1]), row["labels"]
            )

        for feature_indices, label in examples * settings.passes:
            active_indices = feature_indices.astype(np.intp)
            old_squares = sum_squares[active_indices]
            weights = proximal_weights(z[active_indices], old_squares, settings)
            gradient = sigmoid(weights.sum()) - label
            sum_squares[active_indices] = new_squares = old_squares + gradient**2
            z[active_indices] += (
                gradient
                - (np.sqrt(new_squares) - np.sqrt(old_squares))
                / settings.alpha
                * weights
            )
        shard_state[:2] *= feature_mask
        yield from to_array_chunks(shard_state.ravel(), np.float64)


def _hash_features(
    texts: pa.Array, settings: ToxicitySettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the flattened hashes and per-text offsets for each feature type."""
    lowercased = Texts.of(texts).lower()
    words = lowercased.runs(lowercased.letters_and_digits())
    hashes = words.hashes()
    yield np.full(len(texts), _INTERCEPT), np.arange(len(texts) + 1)
    for size in settings.stem_bytes:
        starts, offsets = group_filter(
            words.starts, words.bounds, words.ends - words.starts >= size
        )
        yield ~Words(words.data, starts, starts + size, offsets).hashes(), offsets
    for pattern in settings.patterns:
        yield hash_ngrams(hashes, words.bounds, pattern)


def _lookup_feature_indices(
    texts: pa.Array, index: HashIndex, settings: ToxicitySettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's deduplicated feature indices as a flat array with per-text offsets."""
    pairs = []
    for hashes, offsets in _hash_features(texts, settings):
        matches, feature_indices = index.find(hashes)
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(matches, offsets))
        )
        pairs.append(text_indices << 32 | feature_indices)
    pairs = np.sort(np.concatenate(pairs))
    pairs = pairs[run_start_mask(pairs)]
    return (pairs & 0xFFFFFFFF).astype(np.int32), np.searchsorted(
        pairs, np.arange(len(texts) + 1) << 32
    )
