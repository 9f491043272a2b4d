"""Exact top-k similarity join of probes to earlier documents, using prefix filtering to prune most pairs.

Words are ordered rarest first, and a pair is scored under its first shared word. Each word's probes and documents are
partitioned into tiles of bounded size. A tile emits only each probe's top k, so the candidate set is never materialized.
"""

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    ceil,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    lit,
    log1p,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    xxhash64,
    zeroifnull,
)

from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import (
    CheckpointFn,
    CheckpointedFrame,
    save_table,
    temporary_tables,
)
from mailtally.operators.ranking import top_per_group

# Similarities are rounded to nine decimal places, so bounds are compared with a tolerance to avoid pruning ties.
_UNITS, _SLACK = 1e9, 1e-8
_PROBE_BATCH_SIZE = 512


def find_top_earlier_matches(
    probes_df: DataFrame,
    docs_df: DataFrame,
    k: int,
    checkpoint: CheckpointFn = save_table,
    tile_rows: int = 2**15,
) -> DataFrame:
    """Return each probe's ``k`` most similar earlier documents that share a word, breaking ties by most recent.

    Both inputs have a unique ``id``, a timestamp ``at`` and any number of distinct ``words``. ``similarity`` is the
    IDF-weighted cosine similarity over all words of the pair. The result also has the probe's ``id``, the
    ``match_id``, its rank in ``place`` and the ``shared_words``. It is materialized with ``checkpoint``.

    Searching a probe's rarest word gives a lower bound on its top-k similarities. A more frequent word is then searched
    only if it and the words after it could reach that bound by themselves. A task holds about ``tile_rows`` rows of
    each input at a time; this setting does not affect the result.
    """
    combined_df = probes_df.withColumn("is_document", lit(False)).unionByName(
        docs_df.withColumn("is_document", lit(True))
    )
    with temporary_tables(combined_df.sparkSession) as save_temp:
        vectors_df = _build_weighted_vectors(combined_df, save_temp).frame
        probe_vectors_df = vectors_df.filter("NOT is_document")
        doc_index_df = _build_inverted_index(vectors_df.filter("is_document"))
        first_pass_df = _search_tiles(
            _build_inverted_index(probe_vectors_df).filter("position = 0"),
            doc_index_df,
            k,
            tile_rows,
            save_temp,
        )

        lower_bounds_df = (
            first_pass_df.filter(col("place") == k)
            .groupBy("id")
            .agg(F.max("similarity").alias("floor"))
        )
        can_reach_bound = _l2_norm("squares") >= (zeroifnull("floor") - _SLACK) * col(
            "length"
        )
        remaining_index_df = save_temp(
            _build_inverted_index(
                probe_vectors_df.join(lower_bounds_df, "id", "left")
            ).filter((col("position") > 0) & can_reach_bound)
        ).frame
        candidates_df = first_pass_df.union(
            _search_tiles(remaining_index_df, doc_index_df, k, tile_rows, save_temp)
        ).repartition("id")

        # Deduplicate pairs: a pair can reappear under a later shared word, with fewer words and a lower similarity.
        dedup_window = Window.partitionBy("id", "match_id").orderBy(
            size("shared_words").desc()
        )
        pairs_df = candidates_df.withColumn(
            "place", row_number().over(dedup_window)
        ).filter("place = 1")
        top_matches_df = top_per_group(
            pairs_df,
            ["id"],
            [desc("similarity"), desc("match_at"), desc("match_id")],
            k,
        )
        return checkpoint(
            top_matches_df.select(
                "id", "match_id", "similarity", "shared_words", "place"
            )
        ).frame


def _build_weighted_vectors(
    df: DataFrame, checkpoint: CheckpointFn
) -> CheckpointedFrame:
    """Build IDF vectors: ``words`` sorted rarest first, their squared weights (``squares``) and L2 norm (``length``).

    Rows with no timestamp or no words are dropped.
    """
    with temporary_tables(df.sparkSession) as save_temp:
        corpus = save_temp(df)
        words_df = corpus.frame.select(
            "id", "at", "is_document", explode("words").alias("word")
        )
        idf_weights = save_temp(
            words_df.groupBy("word").agg(
                log1p(corpus.rows / F.count("*")).alias("weight")
            )
        )
        term = struct(expr("weight * weight AS square"), "word")
        return checkpoint(
            SkewedJoin(words_df.dropna(subset="at"), "word", ["id"])
            .join(idf_weights.frame, idf_weights.bytes)
            .groupBy("id", "at", "is_document")
            .agg(sort_array(collect_list(term), asc=False).alias("terms"))
            .selectExpr(
                "id",
                "at",
                "is_document",
                "terms.word AS words",
                "terms.square AS squares",
            )
            .withColumns(
                {"length": _l2_norm("squares"), "set": xxhash64(size("words"), "words")}
            )
        )


def _l2_norm(squares_col: str) -> Column:
    return sqrt(aggregate(squares_col, lit(0.0), lambda acc, square: acc + square))


def _build_inverted_index(vectors_df: DataFrame) -> DataFrame:
    """Explode to one row per ``word`` and ``position``, with the suffixes of ``words`` and ``squares`` starting there."""
    suffixes = {
        name: F.slice(name, col("position") + 1, size(name))
        for name in ("words", "squares")
    }
    return vectors_df.select(
        "*", posexplode("words").alias("position", "word")
    ).withColumns(suffixes)


def _search_tiles(
    probe_index_df: DataFrame,
    doc_index_df: DataFrame,
    k: int,
    tile_rows: int,
    checkpoint: CheckpointFn,
) -> DataFrame:
    """Return each probe's top ``k`` matches per tile. A word's tiles pair every probe block with every document block."""
    block_counts = (
        ceil(count_if(expr(condition)) / tile_rows)
        for condition in ("NOT is_document", "is_document")
    )
    tile_grid = checkpoint(
        probe_index_df.select("word", "is_document")
        .union(doc_index_df.select("word", "is_document"))
        .groupBy("word")
        .agg(
            *(
                count.alias(name)
                for count, name in zip(block_counts, ("rows", "columns"))
            )
        )
        .filter("rows > 0 AND columns > 0")
    )
    # An explicit partition count stops AQE from coalescing these small but compute-heavy partitions.
    num_partitions = int(
        probe_index_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    tile_keys = ["word", "row", "column"]

    def partition_by_tile(
        df: DataFrame, hash_axis: str, replicate_axis: str, extra_col: str
    ) -> DataFrame:
        return (
            SkewedJoin(df, "word", ["id"])
            .join(tile_grid.frame, tile_grid.bytes)
            .withColumn(hash_axis, pmod(xxhash64("id"), f"{hash_axis}s"))
            .withColumn(
                replicate_axis, explode(sequence(lit(0), col(f"{replicate_axis}s") - 1))
            )
            .select(
                *(
                    col(name).alias(name)
                    for name in (*tile_keys, "id", "at", "words", "length", extra_col)
                )
            )
            .repartition(num_partitions, *tile_keys)
        )

    def search_tile(probes: pa.Table, docs: pa.Table) -> pa.Table:
        return _top_k_in_tile(probes, docs, k)

    output_exprs = [
        "id",
        "words",
        "id AS match_id",
        "at AS match_at",
        "words AS match_words",
    ]
    matches_df = (
        partition_by_tile(probe_index_df, "row", "column", "squares")
        .groupBy(*tile_keys)
        .cogroup(
            partition_by_tile(doc_index_df, "column", "row", "set").groupBy(*tile_keys)
        )
        .applyInArrow(
            search_tile,
            probe_index_df.selectExpr(
                *output_exprs, "0D AS similarity", "0 AS place"
            ).schema.toNullable(),
        )
    )
    shared_words = sort_array(array_intersect("words", "match_words"))
    return checkpoint(
        matches_df.withColumn("shared_words", shared_words).drop("words", "match_words")
    ).frame


def _top_k_in_tile(probes: pa.Table, docs: pa.Table, k: int) -> pa.Table:
    probes, docs = probes.sort_by("at"), docs.sort_by(
        [("at", "descending"), ("id", "descending")]
    )
    probe_indices, doc_indices, ranks, scores = np.fromiter(
        _iter_top_matches(probes, docs, k), (np.int64, 4)
    ).T
    probe_cols = {name: probes[name].take(probe_indices) for name in ("id", "words")}
    match_cols = {
        f"match_{name}": docs[name].take(doc_indices) for name in ("id", "at", "words")
    }
    return pa.table(
        {
            **probe_cols,
            **match_cols,
            "similarity": scores / _UNITS,
            "place": ranks.astype(np.int32),
        }
    )


def _iter_top_matches(
    probes: pa.Table, docs: pa.Table, k: int
) -> Iterator[tuple[int, int, int, int]]:
    """Yield (probe index, document index, rank, score). Probes must be sorted earliest first, documents latest first."""
    first_earlier_idx = len(docs) - np.searchsorted(
        docs["at"].to_numpy()[::-1], probes["at"].to_numpy()
    )
    superseded_by = _find_superseding_documents(docs["set"].to_numpy(), k)
    doc_scales = _UNITS / docs["length"].to_numpy()
    posting_lists = defaultdict(list)
    for doc_idx, words in enumerate(docs["words"].to_pylist()):
        for word in words[1:]:
            posting_lists[word].append(doc_idx)
    postings = {
        word: np.array(doc_indices) for word, doc_indices in posting_lists.items()
    }

    for start in range(0, len(probes), _PROBE_BATCH_SIZE):
        batch_slice = slice(start, start + _PROBE_BATCH_SIZE)
        is_candidate = (np.arange(len(docs)) >= first_earlier_idx[batch_slice][-1]) & (
            superseded_by < first_earlier_idx[start]
        )
        candidates, doc_to_candidate = (
            np.flatnonzero(is_candidate),
            np.cumsum(is_candidate) - 1,
        )
        batch = probes[batch_slice].select(["words", "squares", "length"]).to_pydict()
        batch_words = {
            word for words in batch["words"] for word in words if word in postings
        }
        candidate_postings = {
            word: doc_to_candidate[postings[word][is_candidate[postings[word]]]]
            for word in batch_words
        }
        candidate_scales = doc_scales[candidates]
        offsets = np.searchsorted(candidates, first_earlier_idx[batch_slice]).tolist()

        for probe_idx, (words, squares, norm, offset) in enumerate(
            zip(*batch.values(), offsets), start
        ):
            dot_products = np.full(len(candidates), squares[0] / norm)
            for word, square in zip(words[1:], squares[1:]):
                if word in candidate_postings:
                    np.add.at(dot_products, candidate_postings[word], square / norm)
            dot_products *= candidate_scales
            scores = np.rint(dot_products, out=dot_products)[offset:]
            for rank in range(1, min(k, len(scores)) + 1):
                best_idx = scores.argmax()
                yield probe_idx, candidates[offset + best_idx], rank, int(
                    scores[best_idx]
                )
                scores[best_idx] = -1


def _find_superseding_documents(word_set_hashes: np.ndarray, k: int) -> np.ndarray:
    """Return, for each document, the index of the ``k``-th later one with the same words, or -1 if there is none.

    A document cannot be in the top ``k`` of any probe that comes after its superseding document.
    """
    order = np.argsort(word_set_hashes, kind="stable")
    superseded_by = np.full(len(word_set_hashes), -1)
    older = order[k:]
    newer = order[: len(older)]
    superseded_by[older] = np.where(
        word_set_hashes[older] == word_set_hashes[newer], newer, -1
    )
    return superseded_by
