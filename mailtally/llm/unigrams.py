"""Unigram model with exact counts and add-one smoothing, used as a baseline for language model scores."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    log10,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from mailtally.llm.arrays import (
    HashIndex,
    to_list_array,
    to_struct_array,
    group_filter,
    group_sums,
)
from mailtally.llm.frames import reduced_batch_size, stored, text_bytes
from mailtally.llm.words import Texts, map_texts, slice_batches

_COUNT_BATCH_SIZE = 2**21


def compute_unigram_scores(
    docs: DataFrame, training_df: DataFrame, max_common_words: int = 2**18
) -> DataFrame:
    """Score each document, replacing ``text`` with ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score``.

    Tokens are the ASCII-lowercased words plus one end token, so a null or empty text has only the end token.
    ``base_score`` sums log10((c + 1) / (N + V + 1)) over the tokens, where c is the token's training count, N is
    the number of training tokens and V is the vocabulary size. Words are identified by a 64-bit hash. Without
    training texts, every score is 0.

    Counts for the ``max_common_words`` most frequent words are broadcast and the rest are joined. This allows an
    unbounded vocabulary while keeping most tokens and all hot keys out of the shuffle.
    """
    partial_counts_df = training_df.select(text_bytes().alias("text")).mapInArrow(
        _count_words, "word long, count long"
    )
    with reduced_batch_size(training_df.sparkSession):
        counts_df = stored(
            partial_counts_df.groupBy("word").agg(F.sum("count").alias("count")),
            "word-counts",
        )
    (num_words, num_distinct_words), num_end_tokens = (
        counts_df.agg(zeroifnull(F.sum("count")), count("*")).first(),
        training_df.count(),
    )

    top_words = (
        counts_df.orderBy(desc("count"), "word").limit(max_common_words).toArrow()
    )
    keys = top_words["word"].to_numpy().view(np.uint64)
    counts_broadcast = docs.sparkSession.sparkContext.broadcast(
        (np.sort(keys), top_words["count"].to_numpy()[np.argsort(keys)])
    )
    lookup_column = map_texts(
        lambda: _build_common_word_lookup(*counts_broadcast.value),
        "words long, known long, logs double, rare array<long>",
    )
    non_text_columns = (
        col(f"`{name.replace('`', '``')}`") for name in docs.drop("text").columns
    )
    lookups_df = docs.select(
        struct(*non_text_columns).alias("given"), lookup_column.alias("read")
    )
    with reduced_batch_size(docs.sparkSession):
        lookups_df = stored(
            lookups_df.select(
                monotonically_increasing_id().alias("row"), "given", "read.*"
            ),
            "word-lookups",
        )
    counts_broadcast.destroy()

    rare_stats_df = (
        lookups_df.select("row", explode("rare").alias("word"))
        .join(counts_df, "word")
        .groupBy("row")
        .agg(
            count("*").alias("rare_known"),
            F.sum(log10(col("count") + 1)).alias("rare_logs"),
        )
    )
    num_tokens = col("words") + 1
    log_numerator = (
        col("logs") + zeroifnull("rare_logs") + log10(lit(num_end_tokens + 1))
    )
    score_columns = {
        "n_tokens": num_tokens,
        "n_known": col("known") + zeroifnull("rare_known") + min(num_end_tokens, 1),
        "train_tokens": lit(num_words + num_end_tokens).cast("long"),
        "base_score": log_numerator
        - num_tokens
        * log10(
            lit(
                num_words
                + num_end_tokens
                + num_distinct_words
                + min(num_end_tokens, 1)
                + 1
            )
        ),
    }
    passthrough_columns = (
        col("given")[name].alias(name)
        for name in docs.drop("text", *score_columns).columns
    )
    return lookups_df.join(rare_stats_df, "row", "left").select(
        *passthrough_columns,
        *(column.alias(name) for name, column in score_columns.items()),
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def count_hashes(hashes: list[np.ndarray]) -> pa.RecordBatch:
        words, counts = np.unique(
            np.concatenate(hashes).view(np.int64), return_counts=True
        )
        return pa.record_batch({"word": words, "count": counts})

    hash_buffer = []
    for batch in slice_batches(batches):
        hash_buffer.append(Texts.of(batch["text"]).lower().words().hashes())
        if sum(map(len, hash_buffer)) >= _COUNT_BATCH_SIZE:
            yield count_hashes(hash_buffer)
            hash_buffer = []
    if hash_buffer:
        yield count_hashes(hash_buffer)


def _build_common_word_lookup(
    keys: np.ndarray, counts: np.ndarray
) -> Callable[[pa.Array], pa.Array]:
    """Return a function that aggregates each text's common words and lists the hashes of its remaining words."""
    index = HashIndex(keys)
    log_counts = np.log10(counts + 1)

    def lookup_words(texts: pa.Array) -> pa.Array:
        words = Texts.of(texts).lower().words()
        hashes = words.hashes()
        matches, key_indices = index.find(hashes)
        is_rare = np.ones(len(hashes), bool)
        match_offsets = np.searchsorted(matches, words.bounds)
        is_rare[matches] = False
        return to_struct_array(
            words=np.diff(words.bounds),
            known=np.diff(match_offsets),
            logs=group_sums(log_counts[key_indices], match_offsets),
            rare=to_list_array(
                *group_filter(hashes.view(np.int64), words.bounds, is_rare)
            ),
        )

    return lookup_words
