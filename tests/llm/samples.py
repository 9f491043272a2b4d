"""Small synthetic test corpora, generated from random syllables."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_SYLLABLES = ["ka", "lo", "mi", "ne", "su", "ta", "ré", "wy", "po", "zü"]
_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate deterministic text from a seed. Different seeds produce dissimilar texts."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))) for _ in range(num_words)
    )


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


# Covers nulls in every column; blank, tiny and very long texts; control characters; and a duplicate row and ID.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c"),
    (903, "x"),
    (904, "Nul\0 bytes\x01 É 🙂 \x1f"),
    (905, generate_text("long", 120_000)),
    (906, "a" * 300_000),
    (907, generate_text("twice")),
    (907, generate_text("twice")),
    (907, generate_text("same ID")),
    (None, generate_text("no ID"), None, None),
    (None, None, None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text)`` tuples, with optional ``lang`` and ``source`` values."""
    records = [
        dict(zip(_SCHEMA.names, (*row, *("en", "web")[len(row) - 2 :]))) for row in rows
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, _SCHEMA)).repartition(3)


def with_conflicting_columns(docs_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Add string columns whose names collide with the operators' temporary columns, plus any ``extra_cols``."""
    temp_cols = [
        "digest",
        "row",
        "first",
        "key",
        "count",
        "value",
        "path",
        "place",
        "label",
        "tokens",
        "read",
        "a.b c",
    ]
    return docs_df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*temp_cols, *extra_cols))
    )


def labels(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, label)`` tuples."""
    return spark.createDataFrame(rows, "doc_id long, label int").coalesce(1)
