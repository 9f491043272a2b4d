"""Numerical routines for the context-mixing model, run by tasks on slices of text.

Each byte is encoded as one to three nibbles, with shorter codes for more frequent bytes, and predicted bit by bit.
A slot is a (context, next nibble) pair, and the counts of a context's 16 slots give the odds of the nibble's four bits.
Odds are stored as integer logits in favour of the observed bit, and weights are quantised to fixed point,
so a text's score does not depend on the other texts in its batch.
"""

from collections.abc import Callable, Iterator, Sequence
from copy import copy
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from mailtally.llm.arrays import (
    HashIndex,
    sizes_to_offsets,
    group_sums,
    mix64,
    release_memory,
    run_start_mask,
    slices_by_size,
)
from mailtally.llm.paths import (
    PATH_NIBBLES,
    Paths,
    leading_nibbles,
    deduplicate_keys,
    unique_with_ranks,
    spans,
    split_word_segments,
)
from mailtally.llm.training import sigmoid
from mailtally.llm.vocabulary import NO_NIBBLE, Tokens, Vocabulary, get_code_lengths
from mailtally.llm.words import NON_WHITESPACE_TABLE, Texts, iter_text_slices

# The contexts are byte n-grams of these orders (at most four), the word prefix, and that prefix plus the previous word.
ORDERS = (2, 4)
CONTEXTS = len(ORDERS) + 2
# The gate selects a weight set based on whether the nibble is the first in its byte, the position in the word,
# and the confidence levels of two of the contexts.
_DEPTHS = np.array([0, 1, 2, 3, 4, 4, 5, 5, 6], np.uint8)
_GATING_CONTEXTS = (len(ORDERS) - 1, len(ORDERS))
_CONFIDENCE_THRESHOLDS = np.array([1, 4, 32])
GATES = 2 * 7 * 4 * 4

# Logits are quantised in steps of 1/12. The mixer has one output level per value reachable with clipped weights.
_LOGIT_SCALE = 12
_MAX_LOGIT, _MAX_WEIGHT = 127, 2
_MAX_LEVEL = CONTEXTS * _MAX_WEIGHT * _MAX_LOGIT
LEVELS = 2 * _MAX_LEVEL + 1
_PROBABILITY = sigmoid(
    np.arange(-_MAX_LEVEL, _MAX_LEVEL + 1).clip(-_MAX_LOGIT, _MAX_LOGIT) / _LOGIT_SCALE
)
_ERROR = (1 - _PROBABILITY).astype(np.float32)
_WEIGHT_SCALE = 2**10
_COST_SCALE = 2**16

_CONTEXT_SALTS = mix64(~np.arange(CONTEXTS, dtype=np.uint64))
_EMPTY_CONTEXT_HASHES = np.empty(0, np.uint64)
_MIN_HOT_CONTEXT_WORDS = 8
# After this many bytes of a word, the highest-order context covers only the word and the preceding space.
_PREFIX_BYTES = 3
_STEP_BYTES = 2**17
_STEP_BITS = (2 * 3 * _STEP_BYTES).bit_length()
_CHUNK_SIZE = 2**15
_TOKENS_PER_CHUNK = 2**11
_CURVATURE_BITS = 512
_LOG_TABLE = np.log(np.arange(2**14) + 0.25)

MixerInputs = Iterator[tuple[int, np.ndarray]]


class NibbleLayout(NamedTuple):
    """Per-nibble lookup tables for a block's distinct token pieces and token pairs.

    ``pieces`` has one row per nibble: its slots in every context but the last, then four times its position code in
    the word plus its index in the byte. ``pairs`` holds the slots for the last context.
    """

    pieces: np.ndarray
    pairs: np.ndarray


class NibbleBatch(NamedTuple):
    """A batch of consecutive nibbles from a block, stored as indices into ``layout``."""

    layout: NibbleLayout
    in_pieces: np.ndarray
    in_pairs: np.ndarray

    @property
    def slots(self) -> np.ndarray:
        """The batch expanded to one row of slots per context, with the first nibbles of all bytes sorted first."""
        *rows, positions = self.layout.pieces.take(self.in_pieces, axis=0).T
        return np.stack([*rows, self.layout.pairs.take(self.in_pairs)])[
            :, np.argsort(positions & 3, kind="stable")
        ]


class Predictors(NamedTuple):
    """Per-slot predictions: four int8 logits and a confidence level for the slot's context."""

    logits: np.ndarray
    confidence: np.ndarray

    def fill(self, block: "Block") -> "Predicted":
        """Update the block's layout in place, replacing slots with logits and positions with gates."""
        pieces, pairs = block.layout
        for chunk in _chunk_slices(len(pieces)):
            *slots, positions = pieces[chunk].T
            gates = positions >> 2
            for context in _GATING_CONTEXTS:
                gates = 4 * gates + self.confidence.take(slots[context])
            # Third nibbles sort last within their gate.
            positions[:] = 2 * gates + (positions >> 1 & 1)
            for column in slots:
                column[:] = self.logits.take(column)
        for chunk in _chunk_slices(len(pairs)):
            pairs[chunk] = self.logits.take(pairs[chunk])
        return Predicted(block)


class Predicted(NamedTuple):
    """A block whose layout holds logits. Each piece row ends with ``2 * gate``, plus one for a byte's third nibble."""

    block: "Block"

    def inputs(self, section_sizes: Sequence[int] = ()) -> Iterator[MixerInputs]:
        """Yield per-gate logit matrices (one row per context, one column per bit) for each of the block's ``steps``."""
        for batch in self.block.steps(section_sizes):
            rows = batch.layout.pieces.take(batch.in_pieces, axis=0)
            sort_keys = (rows[:, -1] << _STEP_BITS) + np.arange(
                len(rows), dtype=np.int32
            )
            rows[:, -1] = batch.layout.pairs.take(batch.in_pairs)
            sort_keys.sort()
            gate_offsets = np.searchsorted(
                sort_keys, 2 * np.arange(GATES + 1, dtype=np.int32) << _STEP_BITS
            )
            yield _group_by_gate(
                rows, (sort_keys & (1 << _STEP_BITS) - 1).astype(np.intp), gate_offsets
            )


class SlotCounts:
    """Sparse counts of distinct slots. Only observed slots are stored, tracked by a 16-bit mask per context."""

    def __init__(self, slots: np.ndarray, counts: np.ndarray):
        order = np.argsort(slots, kind="stable")
        slots = slots.take(order)
        counts = counts.take(order)
        starts = np.flatnonzero(run_start_mask(slots >> 4))
        # A trailing sentinel context with no slots represents all unseen contexts.
        self._contexts = np.append(slots[starts] >> 4, ~np.uint64(0))
        self._firsts = np.append(starts, len(slots))
        self._flags = np.append(
            group_sums(1 << (slots & 15).astype(np.int32), self._firsts), 0
        ).astype(np.int32)
        self._before = sizes_to_offsets(counts)

    def predict(self, slots: np.ndarray, leave_out: int = 0) -> Predictors:
        """Convert counts to logits. ``leave_out=1`` excludes each event from its own prediction (leave-one-out)."""
        context_idx = np.searchsorted(self._contexts, slots >> 4)
        context_idx[self._contexts[context_idx] != slots >> 4] = -1
        return self._predict(context_idx, (slots & 15).astype(np.int32), leave_out)

    def _predict(
        self, context_idx: np.ndarray, nibbles: np.ndarray, leave_out: int
    ) -> Predictors:
        """Compute the logit of each of a slot's four bits, conditioned on the preceding bits."""
        starts = self._firsts.take(context_idx)
        masks = self._flags.take(context_idx)

        def count_below(nibble: np.ndarray | int) -> np.ndarray:
            return self._before.take(
                starts + np.bitwise_count(masks & (1 << nibble) - 1)
            )

        low = self._before.take(starts)
        totals = count_below(16) - low
        confidence = _confidence(totals, leave_out)
        logits = np.empty((len(context_idx), 4), np.int8)
        for bit, width in enumerate((8, 4, 2, 1)):
            zeros = count_below(nibbles & -2 * width | width) - low
            is_one = nibbles & width > 0
            matches = zeros + is_one * (totals - 2 * zeros)
            logits[:, bit], low, totals = (
                _logits(matches, totals - matches, leave_out),
                low + is_one * zeros,
                matches,
            )
        return Predictors(logits.view(np.int32).ravel(), confidence)


class Block:
    """A batch of texts and the distinct ``paths`` of all their contexts. Contexts never cross text boundaries.

    Each token has two *pieces*: a prefix (its opening), whose contexts include the preceding bytes, and a suffix, which
    is independent of the token's position. Each distinct piece and each distinct token pair is computed only once.
    """

    def __init__(
        self,
        tokens: Tokens,
        code: np.ndarray,
        find_hot: Callable[[np.ndarray], np.ndarray],
    ):
        self._words = Vocabulary(tokens.vocabulary, code)
        self._ids = tokens.ids
        self._gram_of_byte, ngram_paths = _build_ngram_paths(self._find_pieces(), code)
        all_paths, segment_starts, segment_paths = zip(
            *split_word_segments(*self._find_pairs(), find_hot)
        )

        all_paths = [*(paths for paths, _ in ngram_paths), *all_paths]
        splits, all_paths = sizes_to_offsets([len(paths.heads) for paths in all_paths])[
            1:-1
        ], Paths.joined(all_paths)
        release_memory()
        self.paths, ranks = all_paths.distinct()
        ranks = iter(np.split(ranks, splits))
        self._paths_of_gram = [next(ranks)[path_idx] for _, path_idx in ngram_paths]
        self._stretches = [
            (starts, next(ranks)[path_idx])
            for starts, path_idx in zip(segment_starts, segment_paths)
        ]

    @classmethod
    def of(
        cls, texts: pa.Array | Tokens, code: np.ndarray, hot_contexts: np.ndarray
    ) -> "Block":
        """Build a block whose paths are split after the heads in ``hot_contexts``, which must be sorted ascending."""
        index = HashIndex(hot_contexts)
        return cls(
            ensure_tokenized(texts, code), code, lambda heads: index.find(heads)[0]
        )

    def without_paths(self) -> "Block":
        """Build ``layout`` and drop the paths to free memory for predictions. ``counts`` is unusable afterwards."""
        self.layout = self._lay_out()
        return self

    def counts(self) -> np.ndarray:
        """Count each path's occurrences. A byte after a space gets zero if its word only occurs at the start of texts."""
        word_counts = np.bincount(self._ids)
        prefix_counts = np.bincount(self._opening_of_token)
        starts = sizes_to_offsets(self._piece_lengths)
        byte_counts = np.repeat(
            np.append(word_counts, prefix_counts), self._piece_lengths
        )
        long_prefixes = np.flatnonzero(
            self._piece_lengths[len(word_counts) :] > _PREFIX_BYTES
        )
        np.subtract.at(
            byte_counts,
            starts.take(self._opened.take(long_prefixes)),
            prefix_counts.take(long_prefixes),
        )
        ngram_counts = np.bincount(self._gram_of_byte, byte_counts)
        counts = np.zeros(len(self.paths.heads), np.int64)
        for paths in self._paths_of_gram:
            np.add.at(counts, paths, ngram_counts.astype(np.int64))
        del byte_counts
        release_memory()

        word_and_pair_counts = np.append(
            word_counts, np.bincount(self._pair_of_token)
        ).astype(np.int32)
        nibble_counts = np.repeat(
            word_and_pair_counts,
            np.append(self._words.sizes, np.diff(self._pair_bounds)),
        )
        for starts, paths in self._some_stretches():
            np.add.at(counts, paths, nibble_counts.take(starts).astype(np.int64))
        return counts

    def text_sizes(self) -> np.ndarray:
        """Return the size of each text in bytes."""
        return self._by_text(self._words.lengths.take(self._ids))

    def text_sums(self, value_fn: Callable[[NibbleBatch], np.ndarray]) -> np.ndarray:
        """Sum ``value_fn``'s four values per nibble by text. Most tokens with identical contexts are evaluated once."""
        token_idx = np.empty(len(self._pair_bounds) - 1, np.int32)
        inverse = self._pair_of_token.astype(np.int32)
        token_idx[inverse] = np.arange(len(inverse), dtype=np.int32)
        mismatches = np.flatnonzero(
            self._opening_of_token[token_idx][inverse] != self._opening_of_token
        ).astype(np.int32)
        inverse[mismatches], token_idx = len(token_idx) + np.arange(
            len(mismatches)
        ), np.append(token_idx, mismatches)
        sums = np.empty(len(token_idx), np.int64)
        for chunk in _chunk_slices(len(token_idx), _TOKENS_PER_CHUNK):
            piece_idx, pair_idx, sizes = self._nibbles(token_idx[chunk].astype(np.intp))
            sums[chunk] = group_sums(
                value_fn(NibbleBatch(self.layout, piece_idx, pair_idx)),
                4 * sizes_to_offsets(sizes),
            )
        return self._by_text(sums[inverse])

    @cached_property
    def layout(self) -> NibbleLayout:
        """The slot IDs of all distinct pieces and pairs."""
        return copy(self)._lay_out()

    def steps(self, section_sizes: Sequence[int] = ()) -> Iterator[NibbleBatch]:
        """Yield all nibbles in mini-batches that never span sections. ``section_sizes`` counts the texts per section."""
        vocab = self._words
        token_offsets = sizes_to_offsets(self._words.lengths.take(self._ids))
        text_offsets = sizes_to_offsets(self.text_sizes())
        for low, high in pairwise(
            np.union1d(
                text_offsets.take(sizes_to_offsets(section_sizes)), text_offsets[-1:]
            ).tolist()
        ):
            batch_offsets = low + np.linspace(
                0, high - low, max((high - low) // _STEP_BYTES, 1) + 1, dtype=int
            )
            for start, stop in pairwise(batch_offsets):
                chunk = slice(
                    np.searchsorted(token_offsets, start, "right") - 1,
                    np.searchsorted(token_offsets, stop),
                )
                piece_idx, pair_idx, _ = self._nibbles(chunk)
                # A batch may start or end in the middle of a token.
                start_byte = vocab.edges[self._ids[chunk.start]]
                end_byte = vocab.edges[self._ids[chunk.stop - 1] + 1]
                left_trim = (
                    vocab.offsets[start_byte + start - token_offsets[chunk.start]]
                    - vocab.offsets[start_byte]
                )
                right_trim = (
                    vocab.offsets[end_byte]
                    - vocab.offsets[end_byte + stop - token_offsets[chunk.stop]]
                )
                window = slice(left_trim, len(pair_idx) - right_trim)
                yield NibbleBatch(self.layout, piece_idx[window], pair_idx[window])

    def _lay_out(self) -> NibbleLayout:
        """Build the layout, freeing each source array as soon as it has been consumed."""
        vocab, (ngram_offsets, ngram_slots, word_slots) = (
            self._words,
            self._find_slots(),
        )
        release_memory()
        idx_in_byte = spans(
            np.zeros(len(vocab.widths), np.int8), vocab.widths, np.int8
        ).view(np.uint8)
        depths = _DEPTHS.take(
            spans(np.zeros_like(vocab.lengths), vocab.lengths), mode="clip"
        )
        positions = (
            4 * (2 * np.repeat(depths, vocab.widths) + (idx_in_byte > 0)) + idx_in_byte
        )

        byte_offsets = sizes_to_offsets(self._piece_lengths)
        nibble_offsets = self._piece_bounds
        pieces = np.empty((nibble_offsets[-1], CONTEXTS), np.int32)
        for chunk in slices_by_size(self._piece_lengths, _CHUNK_SIZE):
            starts = self._piece_starts[chunk]
            nibbles = slice(nibble_offsets[chunk.start], nibble_offsets[chunk.stop])
            widths = vocab.widths.take(spans(starts, self._piece_lengths[chunk]))
            ngram_idx = spans(
                ngram_offsets.take(
                    self._gram_of_byte[
                        byte_offsets[chunk.start] : byte_offsets[chunk.stop]
                    ]
                ),
                widths,
            )
            word_idx = spans(
                vocab.offsets.take(starts),
                nibble_offsets[1:][chunk] - nibble_offsets[chunk],
            )
            columns = [
                *(slots.take(ngram_idx) for slots in ngram_slots),
                word_slots.take(word_idx),
                positions.take(word_idx),
            ]
            np.stack(columns, axis=1, out=pieces[nibbles])
        del self._gram_of_byte
        return NibbleLayout(pieces, word_slots)

    def _find_slots(self) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return the distinct n-grams' nibble offsets, their slots per order, and the slots of tokens and pairs."""
        slot_ids = self.paths.slot_numbers()
        sizes = self.paths.sizes()
        path_offsets = sizes_to_offsets(sizes).astype(np.int32)
        ngram_sizes = sizes[self._paths_of_gram[0]]
        ngram_slots = [
            slot_ids.take(spans(path_offsets[paths], ngram_sizes))
            for paths in self._paths_of_gram
        ]
        del self.paths, self._paths_of_gram
        release_memory()
        deltas = np.ones(self._pair_bounds[-1] + 1, np.int32)
        for starts, paths in self._some_stretches():
            base = path_offsets.take(paths) - 1
            size = sizes.take(paths)
            np.add.at(deltas, starts, base)
            np.subtract.at(deltas, starts + size, base + size)
        # The cumulative sum gives each nibble's index in the flattened paths, which is then replaced by its slot ID.
        word_slots = np.cumsum(deltas, dtype=np.int32, out=deltas)[:-1]
        for chunk in _chunk_slices(len(word_slots)):
            word_slots[chunk] = slot_ids.take(word_slots[chunk])
        del self._stretches
        return sizes_to_offsets(ngram_sizes), ngram_slots, word_slots

    def _some_stretches(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and path indices of all word segments, in chunks."""
        return (
            (starts[chunk], paths[chunk])
            for starts, paths in self._stretches
            for chunk in _chunk_slices(len(starts))
        )

    def _by_text(self, token_values: np.ndarray) -> np.ndarray:
        return group_sums(
            token_values, np.append(0, np.flatnonzero(self._ids == self._ids[-1]) + 1)
        )

    def _nibbles(
        self, token_idx: slice | np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the selected tokens' nibble indices into the piece and pair tables, and each token's nibble count."""
        ids = self._ids[token_idx].astype(np.intp)
        prefix_ids = self._opening_of_token[token_idx] + np.intp(len(self._words))
        token_sizes, (starts, sizes) = self._words.sizes.take(ids), np.empty(
            (2, len(ids), 2), np.int32
        )
        starts[:, 0] = self._piece_bounds.take(prefix_ids)
        sizes[:, 0] = self._piece_bounds[1:].take(prefix_ids) - starts[:, 0]
        sizes[:, 1] = token_sizes - sizes[:, 0]
        starts[:, 1] = self._piece_bounds[1:].take(ids) - sizes[:, 1]
        pair_idx = spans(
            self._pair_bounds.take(self._pair_of_token[token_idx]), token_sizes
        )
        return spans(starts.ravel(), sizes.ravel()), pair_idx, token_sizes

    def _find_pieces(self) -> np.ndarray:
        """Index the token suffixes, then the prefixes. Return each of their bytes packed with the four before it."""
        vocab = self._words
        windows = self._words.around_starts(self._ids)
        # A text's first word has no leading space, so its prefix is one byte longer.
        windows -= (windows & 255) * (windows >= 2**32)
        unique_idx, inverse = deduplicate_keys(windows)
        self._opening_of_token = inverse.astype(np.int32)
        windows, self._opened = windows.take(unique_idx), self._ids.take(unique_idx)
        prefix_lengths = np.minimum(
            vocab.lengths.take(self._opened), _PREFIX_BYTES + (windows < 2**32)
        )
        suffix_lengths = np.maximum(vocab.lengths - _PREFIX_BYTES, 0)

        self._piece_starts = starts = np.append(
            vocab.edges[1:] - suffix_lengths, vocab.edges.take(self._opened)
        )
        self._piece_lengths = lengths = np.append(suffix_lengths, prefix_lengths)
        sizes = vocab.offsets.take(starts + lengths) - vocab.offsets.take(starts)
        self._piece_bounds = sizes_to_offsets(sizes).astype(np.int32)
        prefix_ngrams = np.repeat(windows, prefix_lengths) >> (
            24 - 8 * spans(np.zeros_like(prefix_lengths), prefix_lengths)
        ).view(np.uint64)
        return np.append(
            vocab.bytes_up_to(spans(starts[: len(suffix_lengths)], suffix_lengths)),
            prefix_ngrams,
        )

    def _find_pairs(self) -> tuple[Paths, np.ndarray]:
        """Index the token unigrams, then the distinct bigrams. Return their paths and start offsets."""
        vocab = self._words
        id_bits = len(self._words).bit_length()
        pairs = np.roll(self._ids, 1).astype(np.int64) << id_bits | self._ids
        pairs, self._pair_of_token = unique_with_ranks(pairs.view(np.uint64))
        previous_ids = pairs.view(np.int64) >> id_bits
        current_ids = pairs.view(np.int64) & (1 << id_bits) - 1
        self._pair_bounds = (
            sizes_to_offsets(vocab.sizes.take(current_ids)) + vocab.bounds[-1]
        ).astype(np.int32)
        word_heads = _hash_contexts(np.zeros(len(vocab), np.uint64), CONTEXTS - 2)
        pair_heads = _hash_contexts(vocab.hashes(), CONTEXTS - 1)
        return vocab.paths(
            np.append(word_heads, pair_heads.take(previous_ids)),
            np.append(np.arange(len(vocab)), current_ids),
        )


class Mixer:
    """An online logistic mixer with one weight set per gate and a histogram of output levels for calibration."""

    def __init__(self) -> None:
        self.weights = np.full((GATES, CONTEXTS), 1 / CONTEXTS, np.float32)
        self.curvature = np.zeros((GATES, CONTEXTS, CONTEXTS))
        self.tally = np.zeros((GATES, LEVELS), np.int64)

    def learn(self, inputs: MixerInputs) -> None:
        """Predict the batch's bits, then update the weights with an online Newton step on the log loss."""
        gradient_sums = np.zeros((GATES, CONTEXTS), np.float32)
        hessians = np.zeros((GATES, CONTEXTS, CONTEXTS), np.float32)
        scales = np.zeros((GATES, 1, 1), np.float32)
        for gate, logits in inputs:
            levels = _compute_output_levels(self.weights[gate], logits)
            errors = _ERROR.take(levels)
            self.tally[gate] += np.bincount(levels, minlength=LEVELS)
            gradient_sums[gate] = logits @ errors
            # The Hessian only scales the step, so an estimate from the first bits is sufficient.
            sample_logits = logits[:, :_CURVATURE_BITS]
            sample_errors = errors[:_CURVATURE_BITS]
            hessians[gate] = (
                sample_logits * (sample_errors - sample_errors**2)
            ) @ sample_logits.T
            scales[gate] = len(errors) / len(sample_errors)
        self.curvature = np.where(
            scales,
            0.9 * self.curvature + hessians * scales / _LOGIT_SCALE**2,
            self.curvature,
        )
        gradients = (gradient_sums / _LOGIT_SCALE).astype(np.float64)[..., None]
        update = np.linalg.solve(self.curvature + 20 * np.eye(CONTEXTS), gradients)[
            ..., 0
        ].astype(np.float32)
        self.weights = np.clip(
            self.weights + np.clip(update, -0.25, 0.25), -_MAX_WEIGHT, _MAX_WEIGHT
        )


def compute_calibrated_costs(level_counts: np.ndarray) -> np.ndarray:
    """Compute the adaptive probability map, expressed as a bit's coding cost by gate and level.

    The mixer's probability acts as a prior that is updated towards each level's observed hit rate. A miss at one
    level is a hit at the opposite level, so the probabilities of a bit's two values always sum to one.
    """
    hits = level_counts + 50 * _PROBABILITY
    return np.rint(-np.log2(hits / (hits + hits[:, ::-1])) * _COST_SCALE).astype(
        np.float32
    )


def build_byte_code(frequencies: np.ndarray) -> np.ndarray:
    """Build a 3 x 256 code table: one nibble for the 12 most frequent bytes, two for the next 48, otherwise three."""
    codes = [(first, NO_NIBBLE, NO_NIBBLE) for first in range(12)]
    codes += [
        *product((12, 13, 14), range(16), [NO_NIBBLE]),
        *product([15], range(16), range(16)),
    ]
    return np.array(codes, np.uint8).T[
        :, np.argsort(np.argsort(-frequencies, kind="stable"))
    ]


def count_total_slots(frequencies: np.ndarray, code: np.ndarray) -> int:
    """Count all slot occurrences for these byte frequencies, an upper bound on the number of distinct slots."""
    return CONTEXTS * int(frequencies @ get_code_lengths(code))


def find_hot_contexts(
    texts: pa.Array | Tokens, code: np.ndarray, min_fraction: float
) -> np.ndarray:
    """Return the within-word contexts whose distinct word count is at least ``min_fraction`` of the token count."""
    tokens = ensure_tokenized(texts, code)
    min_count = max(min_fraction * len(tokens.ids), _MIN_HOT_CONTEXT_WORDS)
    hot_contexts = []

    def collect_hot(heads: np.ndarray) -> np.ndarray:
        distinct, inverse, counts = np.unique(
            heads, return_inverse=True, return_counts=True
        )
        hot_contexts.append(distinct[counts >= min_count])
        return np.flatnonzero(counts[inverse] >= min_count)

    Block(tokens, code, collect_hot)
    return np.unique(np.concatenate(hot_contexts))


def count_slots(
    texts: pa.Array, code: np.ndarray, hot_contexts: np.ndarray = _EMPTY_CONTEXT_HASHES
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and occurrence counts of the texts' distinct slots, ordered by slot ID."""
    block = Block.of(texts, code, hot_contexts)
    slots = block.paths.slots(block.counts())
    return block.paths.slot_hashes(), slots.counts[np.argsort(slots.numbers)]


def predict_paths(paths: Paths, counts: np.ndarray, leave_out: int = 0) -> Predictors:
    """Compute predictors for distinct, ascending paths. Nibble ``n`` of path ``p`` is at ``PATH_NIBBLES * p + n``.

    A path's count may be zero. Confidence is set to zero for non-gating contexts to save space.
    """
    # Most contexts occur on only one path, in which case all their bits have the same odds.
    default_logits = (
        _logits(counts, np.zeros(1, np.int64), leave_out).view(np.uint8)
        * np.uint32(0x01010101)
    ).view(np.int32)
    predictors = Predictors(
        np.repeat(default_logits, PATH_NIBBLES),
        np.repeat(_confidence(counts, leave_out), PATH_NIBBLES),
    )
    for depth, forks in enumerate(paths.forks(counts)):
        indices = PATH_NIBBLES * forks.paths + depth
        for values, fork_values in zip(
            predictors,
            SlotCounts(forks.slots, forks.counts).predict(forks.slots, leave_out),
        ):
            values[indices] = fork_values.take(forks.which)
    predictors.confidence[:] *= np.repeat(
        paths.heads.astype(np.uint8) & 1, PATH_NIBBLES
    )
    return predictors


def code_lengths(
    texts: pa.Array | Tokens,
    code: np.ndarray,
    predictors: Predictors,
    weights: np.ndarray,
    costs: np.ndarray,
    hot_contexts: np.ndarray = _EMPTY_CONTEXT_HASHES,
) -> np.ndarray:
    """Return two rows: each text's code length in bits under the model, and its normalised size in bytes.

    ``predictors`` must correspond to the slots that ``count_slots`` returns for the same texts and ``hot_contexts``.
    """
    return block_code_lengths(
        predictors.fill(Block.of(texts, code, hot_contexts)), weights, costs
    )


def block_code_lengths(
    predicted: Predicted, weights: np.ndarray, costs: np.ndarray
) -> np.ndarray:
    """Compute ``code_lengths`` for a block's texts. The block's layout is overwritten and cannot be reused."""
    block = predicted.block
    # A bit's gate, level and fractional level are packed into one integer. Partial sums are precomputed per piece.
    level_bits = LEVELS.bit_length()
    fraction_bits = _WEIGHT_SCALE.bit_length() - 1
    costs = (
        np.pad(costs, [(0, 0), (0, 2**level_bits - LEVELS)]).astype(np.int32).ravel()
    )
    weights = np.repeat(
        np.rint(weights.T * _WEIGHT_SCALE).astype(np.int32)[..., None], 4, axis=2
    )
    centres = np.repeat(
        (np.arange(GATES, dtype=np.int32)[:, None] << level_bits) + _MAX_LEVEL,
        4,
        axis=1,
    )

    def apply_weights(
        context: int, gates: np.ndarray, logits: np.ndarray
    ) -> np.ndarray:
        return weights[context].take(gates, axis=0) * logits.view(np.int8).astype(
            np.int32
        ).reshape(-1, 4)

    pieces = block.layout.pieces
    for chunk in _chunk_slices(len(pieces)):
        logits, gates = pieces[chunk, :-1].T.copy(), (pieces[chunk, -1] >> 1).astype(
            np.intp
        )
        terms = (
            apply_weights(context, gates, context_logits)
            for context, context_logits in enumerate(logits)
        )
        pieces[chunk] = sum(terms, (centres << fraction_bits).take(gates, axis=0))

    def compute_bit_costs(batch: NibbleBatch) -> np.ndarray:
        mixed = pieces.take(batch.in_pieces, axis=0)
        logits = batch.layout.pairs.take(batch.in_pairs)
        mixed += apply_weights(-1, mixed[:, 0] >> level_bits + fraction_bits, logits)
        # Round half to even, to match training.
        mixed += (mixed >> fraction_bits & 1) + (_WEIGHT_SCALE // 2 - 1)
        return costs.take(mixed.ravel() >> fraction_bits)

    return np.stack(
        [block.text_sums(compute_bit_costs) / _COST_SCALE, block.text_sizes()]
    )


def ensure_tokenized(texts: pa.Array | Tokens, code: np.ndarray) -> Tokens:
    """Normalise texts with ``to_byte_stream`` and convert them to token IDs. ``Tokens`` input is returned unchanged."""
    if isinstance(texts, Tokens):
        return texts
    return Tokens.of(
        b"".join(
            to_byte_stream(texts[chunk]).data for chunk in iter_text_slices(texts)
        ),
        code,
    )


def to_byte_stream(texts: pa.Array) -> Texts:
    """Normalise texts for the model: lowercase words, each followed by a space, and a newline ending each text."""
    lowercased = Texts.of(texts, ending=b"  ").lower()
    in_word = lowercased.flags(NON_WHITESPACE_TABLE)
    data = np.where(
        in_word, np.frombuffer(lowercased.data, np.uint8), np.uint8(ord(" "))
    )
    data[lowercased.bounds[1:] - 1] = ord("\n")
    data = data[(data != ord(" ")) | np.append(False, in_word[:-1])]
    return Texts(data.tobytes(), np.append(0, np.flatnonzero(data == ord("\n")) + 1))


def _chunk_slices(length: int, size: int = _CHUNK_SIZE) -> Iterator[slice]:
    return (slice(start, start + size) for start in range(0, length, size))


def _hash_contexts(keys: np.ndarray, context: int) -> np.ndarray:
    return mix64(keys + _CONTEXT_SALTS[context]) << 1 | (context in _GATING_CONTEXTS)


def _build_ngram_paths(
    ngrams: np.ndarray, code: np.ndarray
) -> tuple[np.ndarray, list[tuple[Paths, np.ndarray | slice]]]:
    """Return the ID of the n-gram ending at each byte and, per order, the paths and each n-gram's path index."""
    nibbles = sum(
        row.astype(np.uint64) % NO_NIBBLE << 60 - 4 * position
        for position, row in enumerate(code)
    )
    # Replace the last byte with the rank of its nibble code, so each context's paths are in ascending order.
    tails, ranks = np.unique(
        leading_nibbles(nibbles, get_code_lengths(code)), return_inverse=True
    )
    last_byte_ranks = ranks.astype(np.uint8)[ngrams.astype(np.uint8)]
    (ngrams, ngram_ids), paths_by_order = (
        unique_with_ranks(ngrams & 256 ** (max(ORDERS) + 1) - 256 | last_byte_ranks),
        [],
    )
    for context, order in enumerate(ORDERS):
        distinct, inverse = (
            unique_with_ranks(ngrams & 256 ** (order + 1) - 1)
            if order < max(ORDERS)
            else (ngrams, slice(None))
        )
        paths_by_order.append(
            (
                Paths(
                    _hash_contexts(distinct >> 8, context),
                    tails.take(distinct.astype(np.uint8)),
                ),
                inverse,
            )
        )
    return ngram_ids, paths_by_order


def _group_by_gate(
    rows: np.ndarray, order: np.ndarray, gate_offsets: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    for gate, (start, end) in enumerate(pairwise(gate_offsets.tolist())):
        if start < end:
            yield gate, rows.take(order[start:end], axis=0).T.copy().view(
                np.int8
            ).astype(np.float32)


def _confidence(totals: np.ndarray, leave_out: int) -> np.ndarray:
    return sum(
        (totals >= threshold + leave_out).view(np.uint8)
        for threshold in _CONFIDENCE_THRESHOLDS
    )


def _smoothed_log_counts(counts: np.ndarray) -> np.ndarray:
    """Return ``log(count + 0.25)`` for each count, treating negative counts as zero."""
    logs = _LOG_TABLE.take(counts, mode="clip")
    large_idx = np.flatnonzero(counts >= len(_LOG_TABLE))
    logs[large_idx] = np.log(counts.take(large_idx) + 0.25)
    return logs


def _logits(
    match_counts: np.ndarray, mismatch_counts: np.ndarray, leave_out: int
) -> np.ndarray:
    logit = _smoothed_log_counts(match_counts - leave_out) - _smoothed_log_counts(
        mismatch_counts
    )
    return np.clip(np.rint(_LOGIT_SCALE * logit), -_MAX_LOGIT, _MAX_LOGIT).astype(
        np.int8
    )


def _compute_output_levels(weights: np.ndarray, logits: np.ndarray) -> np.ndarray:
    mixed = np.rint(weights @ logits)
    mixed += _MAX_LEVEL
    return mixed.astype(np.int32).astype(np.intp)
