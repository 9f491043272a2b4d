"""Extract hashed windows from texts and their templates, in which numbers, names and units are typed placeholders."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mailtally.llm.arrays import (
    GOLDEN_GAMMA,
    HashIndex,
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    group_sums,
    mix64,
    ranges,
)
from mailtally.llm.words import Texts, Words, hash_ngrams

WINDOWS_SCHEMA = (
    "array<struct<window long, is_template boolean, is_whole boolean, "
    "place long, first long, last long, fillers array<long>>>"
)

# Words replaced by each placeholder type. Words that start with a digit also count as numbers, and other
# capitalised words count as names. Pronouns are included because they change along with names.
PLACEHOLDER_WORDS = {
    "number": "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen "
    "seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million dozen",
    "name": "",
    "pronoun": "he him his himself she her hers herself",
    "length": "mm cm m km millimeter millimeters millimetre millimetres centimeter centimeters centimetre centimetres "
    "meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft yard yards "
    "mile miles",
    "mass": "mg g kg gram grams kilogram kilograms ton tons tonne tonnes ounce ounces oz pound pounds lb lbs",
    "volume": "ml l liter liters litre litres gallon gallons pint pints cup cups",
    "time": "second seconds minute minutes hour hours day days week weeks month months year years",
    "money": "cent cents dollar dollars euro euros yen rupee rupees usd eur gbp",
    "speed": "mph kph knots",
    "temperature": "celsius fahrenheit kelvin",
}
_LITERAL, _NUMBER, _NAME, _PRONOUN = range(4)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class _TokenizedTexts(NamedTuple):
    """Texts encoded as symbols. Symbol ``i`` starts at word ``words[i]`` and has a filler if it is a slot."""

    symbols: np.ndarray
    fillers: np.ndarray
    words: np.ndarray
    bounds: np.ndarray


class WindowFilter(NamedTuple):
    """Summary of the items' windows, used to prefilter document windows down to possible matches."""

    # Bitset of the item window hashes. Its size is a power of two.
    sieve: np.ndarray
    # The maximum window length and the lengths of single-window templates, both in symbols.
    longest: int
    whole_lengths: Sequence[int]


class WindowExtractor:
    """Tokenize texts both verbatim and as templates, and hash the sliding windows of each form.

    Both forms ignore case, whitespace and punctuation. A template window that is more than half slots is
    extended, once forwards and once backwards, until it contains half a window of fixed (non-slot) symbols. An
    item's template that is too short for any window becomes a single window, provided it has a fixed symbol and
    meets the minimum width.

    Texts are treated as items by default. With ``window_filter`` they are treated as documents, and only windows
    that could match an item are returned.
    """

    def __init__(
        self, widths: Sequence[int], window_filter: WindowFilter | None = None
    ):
        self._widths, self._sought = widths, window_filter
        placeholder_words = Texts.of(
            pa.array(list(PLACEHOLDER_WORDS.values()), pa.binary())
        ).words()
        order = np.argsort(placeholder_words.hashes())
        self._listed = HashIndex(placeholder_words.hashes()[order])
        self._listed_types = np.repeat(
            np.arange(1, len(PLACEHOLDER_WORDS) + 1), np.diff(placeholder_words.bounds)
        )[order]

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``n_words`` and ``windows`` (hash, symbol offset, first and last word, and fillers)."""
        cased_texts = _replace_punctuation(texts)
        words = _to_lowercase(cased_texts).words()
        hashes = words.hashes()
        verbatim = _TokenizedTexts(
            hashes, np.zeros_like(hashes), np.arange(len(hashes) + 1), words.bounds
        )
        template = self._template(cased_texts.words(), words, hashes)

        verbatim_windows = [
            self._verbatim_windows(verbatim, width) for width in self._widths
        ]
        text_indices, windows = zip(
            *verbatim_windows, *self._template_windows(template)
        )
        text_indices = np.concatenate(text_indices)
        windows_by_text = pa.concat_arrays(windows).take(
            np.argsort(text_indices, kind="stable")
        )
        offsets = sizes_to_offsets(np.bincount(text_indices, minlength=len(texts)))
        return to_struct_array(
            n_words=np.diff(words.bounds),
            windows=to_list_array(windows_by_text, offsets),
        )

    def _template(
        self, cased_words: Words, words: Words, hashes: np.ndarray
    ) -> _TokenizedTexts:
        cased_bytes = np.frombuffer(cased_words.data, np.uint8)
        lower_bytes = np.frombuffer(words.data, np.uint8)
        first_bytes = lower_bytes[words.starts]
        is_capitalised = cased_bytes[cased_words.starts] != first_bytes
        is_capitalised |= (
            cased_bytes[cased_words.starts + 1] != lower_bytes[words.starts + 1]
        )
        types = np.where(is_capitalised, _NAME, _LITERAL)
        matches, placeholder_indices = self._listed.find(hashes)
        types[matches] = self._listed_types[placeholder_indices]
        types[_is_digit(first_bytes)] = _NUMBER

        # Merge each multi-word name or number into a single slot.
        is_symbol_start = np.ones(len(types) + 1, bool)
        is_adjacent = (words.starts[1:] - words.ends[:-1] == 1) & (
            lower_bytes[words.ends[:-1]] != ord("\n")
        )
        is_symbol_start[1:-1] = (
            ~is_adjacent
            | (types[1:] != types[:-1])
            | ((types[1:] != _NAME) & (types[1:] != _NUMBER))
        )
        is_symbol_start[words.bounds] = True
        symbol_starts = np.flatnonzero(is_symbol_start)

        values = group_sums(hashes, symbol_starts)
        types = types[symbol_starts[:-1]]
        symbols = np.where(types == _LITERAL, values, types.view(np.uint64))
        fillers = np.where(
            (types == _LITERAL) | (types == _PRONOUN), np.uint64(0), values
        )
        return _TokenizedTexts(
            symbols,
            fillers,
            symbol_starts,
            np.searchsorted(symbol_starts, words.bounds),
        )

    def _verbatim_windows(
        self, tokenized: _TokenizedTexts, width: int
    ) -> tuple[np.ndarray, pa.Array]:
        hashes, offsets = hash_ngrams(tokenized.symbols, tokenized.bounds, range(width))
        starts = ranges(tokenized.bounds[:-1], np.diff(offsets))
        return self._windows(
            tokenized, hashes, starts, starts + width, is_template=False, is_whole=False
        )

    def _template_windows(
        self, tokenized: _TokenizedTexts
    ) -> Iterator[tuple[np.ndarray, pa.Array]]:
        hash_spans = _make_span_hasher(tokenized.symbols)
        width = max(self._widths)
        sizes = np.diff(tokenized.bounds)
        min_fixed = (width + 1) // 2
        fixed_indices = np.flatnonzero(tokenized.fillers == 0)
        fixed_before = sizes_to_offsets(tokenized.fillers == 0)

        def build_windows(
            starts: np.ndarray, ends: np.ndarray, is_whole: bool = False
        ) -> tuple[np.ndarray, pa.Array]:
            return self._windows(
                tokenized,
                hash_spans(starts, ends),
                starts,
                ends,
                is_template=True,
                is_whole=is_whole,
            )

        def get_window_starts(length: int) -> np.ndarray:
            return ranges(tokenized.bounds[:-1], np.maximum(sizes - length + 1, 0))

        starts = get_window_starts(width)
        has_min_fixed = fixed_before[starts + width] - fixed_before[starts] >= min_fixed
        yield build_windows(starts[has_min_fixed], starts[has_min_fixed] + width)

        starts, fixed_offsets = starts[~has_min_fixed], fixed_before[tokenized.bounds]
        text_indices = np.searchsorted(tokenized.bounds, starts, side="right") - 1
        forward_starts = starts[
            fixed_before[starts] + min_fixed <= fixed_offsets[text_indices + 1]
        ]
        yield build_windows(
            forward_starts,
            fixed_indices[fixed_before[forward_starts] + min_fixed - 1] + 1,
        )
        backward_ends = (
            starts[
                fixed_before[starts + width] - min_fixed >= fixed_offsets[text_indices]
            ]
            + width
        )
        yield build_windows(
            fixed_indices[fixed_before[backward_ends] - min_fixed], backward_ends
        )

        if self._sought is None:
            fixed_counts = np.diff(fixed_offsets)
            use_whole = (
                ((sizes < width) | (fixed_counts < min_fixed))
                & (sizes >= min(self._widths))
                & (fixed_counts > 0)
            )
            yield build_windows(
                tokenized.bounds[:-1][use_whole],
                tokenized.bounds[1:][use_whole],
                is_whole=True,
            )
        else:
            for length in self._sought.whole_lengths:
                yield build_windows(
                    starts := get_window_starts(length), starts + length, is_whole=True
                )

    def _windows(
        self,
        tokenized: _TokenizedTexts,
        hashes: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        **flags: bool,
    ) -> tuple[np.ndarray, pa.Array]:
        hashes = hashes.view(np.int64)
        if self._sought is not None:
            bitset = self._sought.sieve
            candidates = np.flatnonzero(
                bitset[(hashes >> 6) & (len(bitset) - 1)] >> (hashes & 63) & 1
            )
            candidates = candidates[
                ends[candidates] - starts[candidates] <= self._sought.longest
            ]
            hashes, starts, ends = (
                hashes[candidates],
                starts[candidates],
                ends[candidates],
            )

        text_indices = np.searchsorted(tokenized.bounds, starts, side="right") - 1
        text_word_offsets = tokenized.words[tokenized.bounds[text_indices]]
        return text_indices, to_struct_array(
            window=hashes,
            **{name: np.full(len(hashes), value) for name, value in flags.items()},
            place=starts - tokenized.bounds[text_indices],
            first=tokenized.words[starts] - text_word_offsets,
            last=tokenized.words[ends] - 1 - text_word_offsets,
            fillers=to_list_array(
                tokenized.fillers[ranges(starts, ends - starts)].view(np.int64),
                sizes_to_offsets(ends - starts),
            ),
        )


def _make_span_hasher(
    symbols: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """Return a function that computes a polynomial hash of each ``[start, end)`` span of symbols in constant time."""
    powers, inverses = (
        np.cumprod(np.full(len(symbols), base))
        for base in (GOLDEN_GAMMA, _GOLDEN_GAMMA_INVERSE)
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(mix64(symbols) * powers))
    return lambda starts, ends: mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inverses[starts]
    )


def _replace_punctuation(texts: pa.Array) -> Texts:
    """Replace punctuation with spaces. A dot, comma, colon or slash between digits is kept as part of the number."""
    text_buffer = Texts.of(texts)
    data = np.frombuffer(text_buffer.data, np.uint8)
    is_word_byte = text_buffer.letters_and_digits()
    after_digit = np.flatnonzero(_is_digit(data[:-2])) + 1
    is_word_byte[
        after_digit[
            np.isin(data[after_digit], list(b".,:/")) & _is_digit(data[after_digit + 1])
        ]
    ] = True
    return text_buffer._replace(
        data=np.where(
            is_word_byte | (data == ord("\n")), data, np.uint8(ord(" "))
        ).tobytes()
    )


def _to_lowercase(texts: Texts) -> Texts:
    """Apply Unicode lowercasing, which may change word lengths but not the word count."""
    buffers = [None, pa.py_buffer(texts.bounds), pa.py_buffer(texts.data)]
    column = pa.Array.from_buffers(pa.large_string(), len(texts.bounds) - 1, buffers)
    return Texts.of(pc.utf8_lower(column).cast(pa.large_binary()))


def _is_digit(data: np.ndarray) -> np.ndarray:
    return (data >= ord("0")) & (data <= ord("9"))
