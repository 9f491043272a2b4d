"""Property-based tests comparing vectorised text processing with plain Python implementations."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from mailtally.llm.arrays import slices_by_size
from mailtally.llm.bit_model import to_byte_stream
from mailtally.llm.jaccard import shingle_sets
from mailtally.llm.templates import WindowExtractor
from mailtally.llm.words import Texts

FRAGMENT_STRATEGY = st.sampled_from(
    [" ", "\n", "\t\r", "a", "A", "\0", "12345678", "1.5", "\xa0"]
) | st.characters(codec="utf-8")
TEXTS_STRATEGY = st.lists(
    st.lists(FRAGMENT_STRATEGY, max_size=40).map(
        lambda fragments: "".join(fragments).encode()
    ),
    min_size=1,
    max_size=6,
)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    words = Texts.of(pa.array(texts)).words()
    expected = [word for text in texts for word in text.split()]
    assert np.diff(words.bounds).tolist() == [len(text.split()) for text in texts]
    assert (
        len(set(zip(words.hashes(), expected, strict=True)))
        == len(set(words.hashes()))
        == len(set(expected))
    )


@settings(deadline=None)
@given(TEXTS_STRATEGY, st.integers(1, 4))
def test_shingles_do_not_cross_text_boundaries(texts, width):
    expected = []
    for words in (text.lower().split() for text in texts):
        expected.append(
            len(set(zip(*(words[start:] for start in range(width)))))
            or int(bool(words))
        )
    assert np.diff(shingle_sets(pa.array(texts), width)[1]).tolist() == expected


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_byte_stream_has_lowercased_words_and_a_terminator_per_text(texts):
    expected = b"".join(b" ".join([*text.lower().split(), b"\n"]) for text in texts)
    assert to_byte_stream(pa.array(texts)).data == expected


@settings(deadline=None)
@given(TEXTS_STRATEGY)
@example(
    [
        "5 \N{KELVIN SIGN} or 3 \N{OHM SIGN} at \N{LATIN CAPITAL LETTER A WITH STROKE}".encode()
    ]
)
def test_windows_do_not_depend_on_neighbouring_texts(texts):
    extractor = WindowExtractor([2, 3])
    assert extractor(pa.array(texts)).to_pylist() == [
        extractor(pa.array([text]))[0].as_py() for text in texts
    ]


@given(st.lists(st.integers(1, 30)), st.integers(1, 50))
def test_slices_cover_all_input_and_have_bounded_size(sizes, limit):
    batches = [
        sizes[batch_slice]
        for batch_slice in slices_by_size(np.array(sizes, int), limit)
    ]
    assert sum(batches, []) == sizes and all(
        sum(batch[:-1]) < limit for batch in batches
    )
