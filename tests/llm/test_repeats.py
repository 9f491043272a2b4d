"""Tests for suffix sorting and repeated-substring removal against brute-force sorting and counting."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from mailtally.llm.repeats import RepeatSettings, remove_repeats, window_anchors
from mailtally.llm.suffix_sort import COVER, PERIOD, iter_sorted_buckets
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    generate_text,
    with_conflicting_columns,
)
from tests.oracle import assert_same_rows

BYTE_FRAGMENTS = [b"\0", b"\xff", b"a", b"ab" * 40, b"a" * 70, b"\0" * 65]
REPETITIVE_BYTES_STRATEGY = st.lists(st.sampled_from(BYTE_FRAGMENTS), max_size=20).map(
    b"".join
)


def count_all_windows(rows: list[tuple], length: int) -> list[tuple]:
    texts = [(text or "").encode() for _, text, *_ in rows]
    counts = Counter(
        hash(text[start : start + length])
        for text in texts
        for start in range(len(text) - length + 1)
    )
    result = []
    for (doc_id, *_), text in zip(rows, texts):
        repeat_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if counts[hash(text[start : start + length])] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", repeat_mask)]
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_repeated in zip(text, repeat_mask)
                    if not is_repeated
                ),
            )
        )
    return result


def collect_removal_results(df) -> list[tuple]:
    return [
        (row.doc_id, list(map(tuple, row.removed)), bytes(row.kept))
        for row in df.collect()
    ]


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None)
@given(
    REPETITIVE_BYTES_STRATEGY,
    st.sampled_from([3, 64, 200, 2000]),
    st.sampled_from([7, 10_000]),
)
def test_sorted_buckets_form_suffix_array(data, depth, bucket_suffixes):
    suffix_array = [
        start
        for bucket in iter_sorted_buckets(
            data, np.arange(len(data)), depth, bucket_suffixes
        )
        for start in bucket
    ]
    prefixes = [
        data[start : start + depth].ljust(depth, b"\0") for start in suffix_array
    ]
    assert sorted(suffix_array) == list(range(len(data)))
    assert prefixes == sorted(prefixes)


@pytest.mark.parametrize(
    ("length", "width"), [(8, 8), (9, 8), (37, 9), (200, 50), (200, 198), (200, 200)]
)
def test_anchor_depends_only_on_window_contents(length, width):
    data = generate_text(1, 80).encode()
    windows = [data[start : start + length] for start in range(len(data) - length + 1)]
    expected = [window_anchors(window, length, width)[0].item() for window in windows]
    assert window_anchors(data, length, width)[0].tolist() == expected


@pytest.mark.parametrize(
    "options",
    [
        RepeatSettings(),
        RepeatSettings(block_bytes=3000),
        RepeatSettings(length=21, block_bytes=20_000),
    ],
)
def test_removal_matches_brute_force(spark, no_broadcasts, options):
    rng = random.Random(0)
    passage = generate_text("passage", 50)
    texts = [
        f"{generate_text(n, 20)}{passage[rng.randrange(90) : -rng.randrange(1, 90)]}{generate_text(-n, 9)}"
        for n in range(60)
    ]
    texts += [mutate_text(generate_text("near", 400), 4, seed) for seed in range(4)]
    texts += [
        "b" * 200,
        "c" * 201,
        "de" * 100,
        "fg" * 101,
        "🙂" * 51,
        generate_text("own") * 2,
        "short",
        "short",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = remove_repeats(
        with_conflicting_columns(
            documents(spark, rows), "kept", "removed", "start", "end"
        ),
        options,
    )
    assert_same_rows(
        collect_removal_results(result_df), count_all_windows(rows, options.length)
    )


def test_repeat_must_reach_minimum_length_within_one_document(spark):
    long_enough, too_short, split_text = (
        random.Random(n).randbytes(100).hex()[:size]
        for n, size in enumerate([200, 199, 200])
    )
    texts = [
        f"<{long_enough}>",
        f"({long_enough})",
        f"<{too_short}>",
        f"({too_short})",
        split_text,
        split_text[:100],
        split_text[100:],
    ]
    result_df = remove_repeats(
        documents(spark, list(enumerate(texts))).orderBy("doc_id").coalesce(1)
    )
    assert sorted(collect_removal_results(result_df)) == [
        (0, [(1, 201)], b"<>"),
        (1, [(1, 201)], b"()"),
        *((doc_id, [], texts[doc_id].encode()) for doc_id in range(2, 7)),
    ]


def test_empty_input(spark):
    assert remove_repeats(documents(spark, [])).collect() == []
