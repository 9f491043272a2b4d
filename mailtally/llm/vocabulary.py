"""Dictionary-encode texts as token IDs, so that position-independent values are computed once per distinct token.

A token is a word with its trailing space, or the newline that terminates a text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow.compute as pc

from mailtally.llm.arrays import (
    to_binary_array,
    to_list_array,
    sizes_to_offsets,
    uint64_windows,
    mix64,
)
from mailtally.llm.paths import PATH_NIBBLES, Paths, leading_nibbles, spans
from mailtally.llm.words import Words

NO_NIBBLE = 16


class Tokens(NamedTuple):
    """The concatenated distinct tokens, sorted by their leading nibbles, and the ID of each token occurrence."""

    vocabulary: bytes
    ids: np.ndarray

    @classmethod
    def of(cls, stream: bytes, code_table: np.ndarray) -> "Tokens":
        """Dictionary-encode the tokens in a stream of complete texts."""
        data = np.frombuffer(stream, np.uint8)
        encoded = to_binary_array(data, _find_token_offsets(data)).dictionary_encode()
        distinct_tokens = to_list_array(
            encoded.dictionary, np.array([0, len(encoded.dictionary)])
        )
        vocabulary = Vocabulary(
            pc.binary_join(distinct_tokens, b"")[0].as_py(), code_table
        )
        order = np.argsort(vocabulary.cut()[0].tails[: len(vocabulary)])
        ranks = np.empty(len(order), np.int32)
        ranks[order] = np.arange(len(order))
        sorted_tokens = vocabulary.data.take(
            spans(vocabulary.edges.take(order), vocabulary.lengths.take(order))
        )
        return cls(sorted_tokens.tobytes(), ranks.take(encoded.indices.to_numpy()))


class Vocabulary:
    """Distinct tokens, with offsets and lengths in bytes (``edges``, ``lengths``) and nibbles (``bounds``, ``sizes``)."""

    def __init__(self, tokens: bytes, code_table: np.ndarray):
        self._tokens, self._code = tokens, code_table
        self.data = np.frombuffer(tokens, np.uint8)
        self.widths = np.frombuffer(
            tokens.translate(bytes(get_code_lengths(code_table).tolist())), np.uint8
        )
        self.offsets, self.edges = sizes_to_offsets(self.widths).astype(
            np.int32
        ), _find_token_offsets(self.data)
        self.bounds = self.offsets.take(self.edges)
        self.lengths, self.sizes = np.diff(self.edges).astype(np.int32), np.diff(
            self.bounds
        ).astype(np.int32)

    def __len__(self) -> int:
        return len(self.lengths)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token."""
        return Words(
            self._tokens, self.edges[:-1], self.edges[1:], np.array([0, len(self)])
        ).hashes()

    def cut(self) -> tuple[Paths, np.ndarray]:
        """Split the tokens into paths and return them with the offsets of each token's continuation paths.

        All initial paths come before the continuation paths. A path's head is an even-valued hash of the
        preceding nibbles in its token, or zero if there are none.
        """
        counts = (self.sizes - 1) // PATH_NIBBLES
        continuation_offsets = sizes_to_offsets(counts) + len(self)
        token_ids = np.repeat(np.arange(len(self)), counts)
        ordinals = spans(np.ones_like(counts), counts)
        starts = np.append(
            self.bounds[:-1], self.bounds.take(token_ids) + PATH_NIBBLES * ordinals
        )
        sizes = np.minimum(
            np.append(self.bounds[1:], self.bounds.take(token_ids + 1)) - starts,
            PATH_NIBBLES,
        )
        tails = leading_nibbles(
            self._cells()[starts >> 1].astype(np.uint64)
            << (4 * (starts & 1)).view(np.uint64),
            sizes,
        )

        previous_tails = tails.take(
            np.where(ordinals == 1, token_ids, np.arange(len(self), len(starts)) - 1)
        )
        prefix_sums = np.append(
            np.uint64(0),
            np.cumsum(mix64(mix64(previous_tails) + ordinals.view(np.uint64))),
        )
        heads = (
            prefix_sums[1:]
            - prefix_sums.take(continuation_offsets.take(token_ids) - len(self))
            << 1
        )
        return (
            Paths(np.append(np.zeros(len(self), np.uint64), heads), tails),
            continuation_offsets,
        )

    def paths(self, heads: np.ndarray, ids: np.ndarray) -> tuple[Paths, np.ndarray]:
        """Return the paths of tokens ``ids`` in contexts ``heads``, and each path's nibble offset in that sequence."""
        vocabulary_paths, continuation_offsets = self.cut()
        counts = np.diff(continuation_offsets)
        starts = sizes_to_offsets(self.sizes.take(ids))[:-1].astype(np.int32)
        multi_path_positions = np.flatnonzero((counts > 0).take(ids))
        counts = counts.take(ids.take(multi_path_positions))
        token_positions = np.repeat(multi_path_positions, counts)
        path_indices = spans(
            continuation_offsets.take(ids.take(multi_path_positions)), counts
        )
        heads = np.append(
            heads,
            heads.take(token_positions) + vocabulary_paths.heads.take(path_indices),
        )
        starts = np.append(
            starts,
            starts.take(token_positions)
            + PATH_NIBBLES * spans(np.ones_like(counts), counts, np.int32),
        )
        return (
            Paths(heads, vocabulary_paths.tails.take(np.append(ids, path_indices))),
            starts,
        )

    def bytes_up_to(self, positions: np.ndarray) -> np.ndarray:
        """Return the eight bytes ending at each position as a uint64, treating every token as preceded by a space."""
        return uint64_windows(b" " * 7 + self._tokens.replace(b"\n", b" "), ">")[
            positions
        ].astype(np.uint64)

    def around_starts(self, ids: np.ndarray) -> np.ndarray:
        """Pack the four bytes before each token and its first four bytes into a uint64.

        ``ids`` must cover complete texts. Missing bytes are zero-filled.
        """
        num_bits = 8 * np.minimum(self.lengths, 4).astype(np.uint32)
        prefixes = (
            (uint64_windows(self._tokens, ">")[self.edges[:-1]] >> 32).astype(np.uint32)
            >> 32 - num_bits
            << 32 - num_bits
        )
        suffixes = (
            self.bytes_up_to(self.edges[1:] - 1).astype(np.uint32)
            << 32 - num_bits
            >> 32 - num_bits
        )
        suffixes[self.lengths == 1] = 0
        windows = np.empty((len(ids), 2), "<u4")
        windows[:, 0], windows[:, 1] = prefixes.take(ids), np.roll(
            suffixes.take(ids), 1
        )
        # A word and its trailing space take at least two bytes, so a four-byte lookback spans at most two tokens.
        shifts = np.where(self.lengths == 1, 32, num_bits).astype(np.uint8)
        windows[1:, 1] |= windows[:-1, 1] << shifts.take(ids[:-1])
        return windows.view("<u8").ravel()

    def _cells(self) -> np.ndarray:
        """Encode the bytes as a nibble stream and return a 16-nibble window at every even offset."""
        padded_codes = (
            np.column_stack([*self._code, np.full(256, NO_NIBBLE, np.uint8)])
            .view(np.uint32)
            .ravel()
        )
        nibbles = np.frombuffer(
            padded_codes.take(self.data).tobytes().translate(None, bytes([NO_NIBBLE]))
            + b"\0",
            np.uint8,
        )
        return uint64_windows((nibbles[:-1:2] << 4 | nibbles[1::2]).tobytes(), ">")


def get_code_lengths(code_table: np.ndarray) -> np.ndarray:
    """Return the code length, in nibbles, of each byte value."""
    return (code_table != NO_NIBBLE).sum(axis=0)


def _find_token_offsets(data: np.ndarray) -> np.ndarray:
    return np.append(0, np.flatnonzero((data == ord(" ")) | (data == ord("\n"))) + 1)
