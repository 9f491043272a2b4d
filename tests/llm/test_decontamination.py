"""Tests that decontamination detects variants of benchmark items and ignores near misses. All questions are synthetic."""

import pytest

from mailtally.llm.decontamination import drop_contaminated, find_contamination
from tests.factories import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

QUESTION_TEMPLATE = (
    "{0} walks {1} {2} to the market and pays {3} for a basket of pears. On the way home {4} meets a neighbour, "
    "and {5} rests after {6} {7} of the road. How far must {8} still walk?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 3, "miles", "$4", "Tom", "he", 2, "miles", "Tom"
)
PASSAGE = generate_text("item", 40)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (2, PASSAGE),
    (3, "Which otter naps beside which weir?"),
    (4, "Yes"),
    (5, None),
]

CASES = {
    "verbatim": (ORIGINAL_QUESTION, [1], False),
    "shouted": (ORIGINAL_QUESTION.upper().replace(" ", "!!\n"), [1], False),
    "accents in capitals": (f"“{PASSAGE.upper()}”", [2], False),
    "new parameters": (
        QUESTION_TEMPLATE.format(
            "Éva Lee",
            "12.5",
            "km",
            "€1,200",
            "Éva Lee",
            "she",
            "twenty one",
            "km",
            "Éva Lee",
        ),
        [1],
        True,
    ),
    "inconsistent slots": (
        QUESTION_TEMPLATE.format("Ann", 5, "km", "$6", "Bo", "she", 7, "yards", "Cy"),
        [],
        False,
    ),
    "thirteen words": (" ".join(PASSAGE.split()[9:22]), [2], False),
    "twelve words": (" ".join(PASSAGE.split()[9:21]), [], False),
    "two items": (f"which otter naps beside which weir {PASSAGE}", [2, 3], False),
    "part of a short item": ("Yes, which otter naps beside which bank?", [], False),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return with_conflicting_columns(
        spark.createDataFrame(
            [*BENCHMARK_ITEMS, (None, generate_text("unnamed"))],
            "item_id long, text string",
        )
    )


def test_contamination_matching_rules(spark, benchmark_items, either_join):
    rows = [
        (n, f"{generate_text(n)} {text} {generate_text(-n - 1)}")
        for n, (text, *_) in enumerate(CASES.values())
    ]
    result_df = find_contamination(documents(spark, rows), benchmark_items)
    actual = collect_sorted_rows(result_df, "doc_id", "item_ids", "reparameterised")
    assert {name: row[1:] for name, row in zip(CASES, actual)} == {
        name: case[1:] for name, case in CASES.items()
    }


def test_short_questions_with_many_parameters(spark):
    questions = [
        "Tom runs 5 km in 20 minutes. How many km does Tom run in 2 hours?",
        "What is 12 divided by 4?",
        "Sort 4, 9, 2, 7, 5 and 1 upwards.",
        "Find the mean of these values: 1, 2, 3, 4, 5, 6, 7, 8, 9, 10",
    ]
    cases = {
        "Ann runs 8 miles in 45 minutes. How many miles does Ann run in 3 hours?": (
            [0],
            16,
        ),
        "Ann runs 8 miles in 45 minutes. How many yards does Bo run in 3 hours?": (
            [],
            0,
        ),
        "Ann swims 8 miles in 45 minutes. How many miles does Ann swim in 3 hours?": (
            [],
            0,
        ),
        "What is 90 divided by 15?": ([1], 6),
        "What is 90 multiplied by 15?": ([], 0),
        "Sort 14, 3, 8, 6, 11 and 20 upwards.": ([2], 9),
        "Find the mean of these values: 5, 3, 8, 1, 9, 4, 7, 2, 6, 0": ([3], 16),
        "5, 3, 8, 1, 9, 4, 7, 2, 6, 0, " * 5000: ([], 0),
    }
    docs = documents(
        spark,
        [
            (n, f"{generate_text(n)} {text} {generate_text(-n - 1)}")
            for n, text in enumerate(cases)
        ],
    )
    items_df = spark.createDataFrame(
        list(enumerate(questions)), "item_id long, text string"
    )
    actual = collect_sorted_rows(
        find_contamination(docs, items_df), "doc_id", "item_ids", "matched_words"
    )
    assert [row[1:] for row in actual] == list(cases.values())


def test_edge_case_rows_are_not_flagged_and_long_texts_are_not_truncated(
    spark, benchmark_items
):
    contaminated_rows = [
        (1, f"{generate_text(1, 150_000)} {PASSAGE}"),
        (2, generate_text("unnamed")),
        (2, generate_text("unnamed")),
        (None, PASSAGE),
    ]
    docs = with_conflicting_columns(
        documents(spark, contaminated_rows + EDGE_CASE_ROWS),
        "contaminated",
        "item_ids",
        "matched_words",
    )
    flagged_df = find_contamination(docs, benchmark_items).filter("contaminated")
    assert collect_sorted_rows(flagged_df, "doc_id", "item_ids", "matched_words") == [
        (None, [2], 40),
        (1, [2], 40),
        *[(2, [], 60)] * 2,
    ]

    clean_df = drop_contaminated(docs, benchmark_items)
    assert clean_df.columns == docs.columns
    assert collect_sorted_rows(clean_df, "doc_id", "text") == collect_sorted_rows(
        documents(spark, EDGE_CASE_ROWS), "doc_id", "text"
    )


def test_empty_input(spark, benchmark_items):
    assert find_contamination(documents(spark, []), benchmark_items).collect() == []
    assert (
        drop_contaminated(
            documents(spark, [(1, PASSAGE)]), benchmark_items.limit(0)
        ).count()
        == 1
    )
