"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Items and documents are split into windows, both verbatim and as templates, and joined on the window hash. Windows
that match at the same offset form an occurrence. An occurrence counts only if its slots are consistent: each name
or number in the item must map to a single value in the document.

A bounded-size bitmap filter drops nearly all document windows during the scan. The rest are joined with the
benchmark as a table, so the benchmark can be any size, and the texts are not shuffled to find the matches.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    exists,
    expr,
    flatten,
    get,
    inline,
    inline_outer,
    least,
    lit,
    make_valid_utf8,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from mailtally.llm.frames import (
    Store,
    stored,
    temporary_steps,
    text_digest,
    temp_column_name,
    join_text_results,
)
from mailtally.llm.templates import WINDOWS_SCHEMA, WindowFilter, WindowExtractor
from mailtally.llm.words import map_texts

_WINDOWED_TEXT_SCHEMA = f"n_words long, windows {WINDOWS_SCHEMA}"
_FILTER_CELLS_PER_WINDOW = 32
_MAX_FILTER_CELLS = 2**22


@dataclass(frozen=True)
class ContaminationSettings:
    """Thresholds for how much of a benchmark item a document must contain to count as contaminated."""

    window_words: int = 8
    # An item matches if matching windows cover this many of its words, or this fraction of a shorter item.
    enough_words: int = 13
    enough_share: float = 0.8
    # An item shorter than a window must match in full. Items or templates below this length are too short to be evidence.
    shortest_item: int = 5
    # Fraction of an occurrence's slots allowed to conflict, since two parameters can be equal by chance.
    conflict_share: float = 0.1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Add ``contaminated``, the sorted matching ``item_ids``, and the maximum ``matched_words`` across those items.

    ``reparameterised`` indicates that an item matched with different slot values. ``benchmark`` must have
    ``item_id`` and ``text`` columns. Items with null text never match, duplicate items count once, and items with
    a null ID match but are not listed. Null or empty documents are never flagged; an empty benchmark flags nothing.
    """
    joined = join_text_results(
        docs, _find_contaminated_texts(docs, benchmark, settings)
    )
    return joined.withColumns(
        {
            "contaminated": col("matched_words").isNotNull(),
            "item_ids": coalesce("item_ids", array()),
            "matched_words": zeroifnull("matched_words"),
            "reparameterised": coalesce("reparameterised", lit(False)),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: ContaminationSettings = ContaminationSettings(),
) -> DataFrame:
    """Drop the rows that ``find_contamination`` would flag, leaving the columns unchanged."""
    match_col = temp_column_name()
    contaminated = _find_contaminated_texts(docs, benchmark, settings).select(
        "digest", col("matched_words").alias(match_col)
    )
    return (
        join_text_results(docs, contaminated)
        .filter(col(match_col).isNull())
        .drop(match_col)
    )


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    with temporary_steps(docs.sparkSession) as store:
        item_windows = store(_build_item_windows(benchmark, settings), "items")
        matches = _build_document_windows(docs, item_windows, settings, store).join(
            item_windows, ["window", "is_template"]
        )
        return stored(_filter_matches_by_coverage(matches, settings), "contaminated")


def _filter_matches_by_coverage(
    matches: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Return the texts whose consistent occurrences cover enough of an item. Group size is bounded by item size."""

    def collect_union(values: Column) -> Column:
        return array_distinct(flatten(collect_set(values)))

    def build_binding(slot_value: Column, index: Column) -> Column:
        return struct(
            (col("place") + index).alias("slot"),
            slot_value.alias("old"),
            get("found", index).alias("new"),
        )

    group_cols = ["digest", "item_id", "item_digest", "n_words"]
    occurrences = matches.groupBy(
        *group_cols, "is_template", (col("found_at") - col("place")).alias("offset")
    ).agg(
        collect_union(sequence("first", "last")).alias("words"),
        collect_union(
            F.filter(
                transform("fillers", build_binding), lambda binding: binding["old"] != 0
            )
        ).alias("slots"),
    )
    replacements = array_distinct(
        transform("slots", lambda binding: binding.dropFields("slot"))
    )
    num_conflicts = size(replacements) - size(array_distinct("slots.old"))
    min_matched_words = least(
        lit(settings.enough_words), settings.enough_share * col("n_words")
    )
    return (
        occurrences.filter(num_conflicts <= settings.conflict_share * size("slots"))
        .groupBy(*group_cols)
        .agg(
            size(collect_union(col("words"))).alias("matched_words"),
            bool_or(
                exists("slots", lambda binding: binding["old"] != binding["new"])
            ).alias("reparameterised"),
        )
        .filter(col("matched_words") >= min_matched_words)
        .groupBy("digest")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("matched_words").alias("matched_words"),
            bool_or("reparameterised").alias("reparameterised"),
        )
    )


def _build_item_windows(
    benchmark: DataFrame, settings: ContaminationSettings
) -> DataFrame:
    """Extract each item's windows. An item shorter than a window yields one window whose ``width`` is the item length."""
    widths = range(
        min(settings.shortest_item, settings.window_words), settings.window_words + 1
    )
    items = benchmark.select(
        "item_id", make_valid_utf8("text").alias("text")
    ).distinct()
    windowed_text = map_texts(
        lambda: WindowExtractor(widths), _WINDOWED_TEXT_SCHEMA
    ).alias("read")
    return (
        items.select("item_id", text_digest().alias("item_digest"), windowed_text)
        .select("item_id", "item_digest", "read.n_words", inline_outer("read.windows"))
        .withColumn("width", least("n_words", lit(settings.window_words)))
        .filter("is_template OR last - first + 1 = width")
    )


def _build_document_windows(
    docs: DataFrame,
    item_windows: DataFrame,
    settings: ContaminationSettings,
    store: Store,
) -> DataFrame:
    """Extract the windows of each distinct text that pass a bitmap filter built from the item windows."""
    window_length = size("fillers")
    num_windows, widths, max_length, whole_item_lengths = item_windows.agg(
        count("*"),
        collect_set("width"),
        F.max(window_length),
        collect_set(when(col("is_whole"), window_length)),
    ).first()
    bitmap = np.zeros(
        min(
            1 << (_FILTER_CELLS_PER_WINDOW * num_windows).bit_length(),
            _MAX_FILTER_CELLS,
        ),
        np.int64,
    )
    cell_index = shiftright("window", 6).bitwiseAND(len(bitmap) - 1)
    cell_indices, bitmasks = (
        item_windows.groupBy(cell_index)
        .agg(expr("bit_or(shiftleft(1L, CAST(window & 63 AS int)))"))
        .toArrow()
        .columns
    )
    bitmap[cell_indices.to_numpy()] = bitmasks.to_numpy()

    broadcast_bitmap, widths = docs.sparkSession.sparkContext.broadcast(bitmap), sorted(
        {*widths, settings.window_words}
    )
    windowed_text = map_texts(
        lambda: WindowExtractor(
            widths,
            WindowFilter(broadcast_bitmap.value, max_length or 0, whole_item_lengths),
        ),
        _WINDOWED_TEXT_SCHEMA,
    )
    texts = docs.select(
        text_digest().alias("digest"), make_valid_utf8("text").alias("text")
    )
    candidates = store(
        texts.select("digest", windowed_text["windows"].alias("windows")), "windows"
    )
    return (
        candidates.filter(size("windows") > 0)
        .dropDuplicates(["digest"])
        .select("digest", inline("windows"))
        .selectExpr(
            "digest", "window", "is_template", "place AS found_at", "fillers AS found"
        )
    )
