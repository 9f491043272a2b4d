"""Keyword selection and vectorization for email text.

Word frequency alone cannot separate topic keywords from greetings, names and disclaimers. Instead, a word is
selected if it helps predict where the help desk filed an email, or if senders also use it in the subject line.

Quotes, copies and follow-ups duplicate text, so each word is counted once per *case*: one sender's messages in
a conversation. Otherwise a signature repeated through a long thread would look like a strong predictor of its folder.
"""

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    avg,
    bround,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    explode,
    expr,
    greatest,
    lit,
    ln,
    lower,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
    zeroifnull,
)

from mailtally.operators.lookups import ArrayLookup, SkewedJoin
from mailtally.operators.materialize import FIELD_BYTES, save

WORD_PATTERN = r"\p{L}+"

# Pseudo-count for smoothing each word's label distribution towards the overall label distribution.
_PRIOR_CASES = 10
# Minimum total log-likelihood gain, in nats, required to keep a word.
_MIN_GAIN = 2.0
_INDEX_BUCKETS = 16


def mail_text() -> Column:
    """Concatenate and lowercase the full ``subject`` and ``body``, treating nulls as empty."""
    return lower(concat_ws("\n", "subject", "body"))


def words(text: Column) -> Column:
    """Tokenize text into runs of Unicode letters."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def hash_case_id(sender_col: str) -> Column:
    """Hash the sender and conversation ID into a ``case_id`` column."""
    return xxhash64(lower(sender_col), "conversation_id").alias("case_id")


def select_keywords(texts: DataFrame, min_gain_per_case: float = 0.0) -> DataFrame:
    """Return each ``word`` that helps predict the label. ``texts`` must have ``words``, ``label`` and ``case_id``.

    Uses leave-one-out scoring: each case's label is predicted from the other cases containing the word,
    so rare words do not gain by chance. The only window has one row per label in each partition.
    """
    # Add an empty-string sentinel to every text so that the same aggregation yields the overall label counts.
    counts = save(
        texts.selectExpr(
            "label", "case_id", "explode(array_union(words, array(''))) AS word"
        )
        .groupBy("word", "label")
        .agg(count_distinct("case_id").alias("cases"))
        .withColumn("total", F.sum("cases").over(Window.partitionBy("word")))
        .filter("total > 1"),
        prior_bytes=expr(
            f"zeroifnull(sum(if(word = '', octet_length(string(label)) + {2 * FIELD_BYTES}, 0)))"
        ),
    )
    priors = counts.frame.filter("word = ''").selectExpr(
        "label", "cases / total AS prior"
    )
    smoothed_prob = expr(
        f"(cases - 1 + {_PRIOR_CASES} * prior) / (total - 1 + {_PRIOR_CASES})"
    )
    return (
        SkewedJoin(counts.frame.filter("word != ''"), "label", ["word"])
        .join(priors, counts.observed["prior_bytes"])
        .groupBy("word", "total")
        .agg(
            bround(F.sum(col("cases") * ln(smoothed_prob / col("prior"))), 6).alias(
                "gain"
            )
        )
        .filter(
            col("gain") >= greatest(lit(_MIN_GAIN), col("total") * min_gain_per_case)
        )
        .select("word")
    )


def select_subject_line_words(
    emails: DataFrame, min_share: float = 0.1, min_cases: int = 3
) -> DataFrame:
    """Return each ``word`` that is also in the subject for at least ``min_share`` of the cases with it in a body."""
    subject_words, body_words = (
        words(lower(coalesce(name, lit("")))) for name in ("subject", "body")
    )
    return (
        emails.select(
            "case_id",
            subject_words.alias("in_subject"),
            array_distinct(body_words).alias("in_body"),
        )
        .selectExpr(
            "case_id",
            "stack(2, 0, in_body, 1, array_intersect(in_body, in_subject)) AS (lifted, words)",
        )
        .select("case_id", "lifted", explode("words").alias("word"))
        .groupBy("word", "case_id")
        .agg(F.max("lifted").alias("lifted"))
        .groupBy("word")
        .agg(F.sum("lifted").alias("cases"), avg("lifted").alias("share"))
        .filter((col("cases") >= min_cases) & (col("share") >= min_share))
        .select("word")
    )


class Vocabulary:
    """A lookup table of any size that maps each word to a feature vector index (its slot).

    The vector size is roughly the vocabulary size. Beyond ``max_slots``, words share slots rather than being dropped.
    """

    def __init__(self, table: DataFrame, max_slots: int = 2**17):
        bucket = pmod(xxhash64("word"), lit(_INDEX_BUCKETS))
        word_idx = (
            row_number().over(Window.partitionBy(bucket).orderBy("word")) - 1
        ) * _INDEX_BUCKETS + bucket
        indexed_words = save(
            table.withColumn("slot", word_idx % max_slots),
            slots=zeroifnull(F.max("slot")) + 1,
        )
        self.size = indexed_words.rows
        self._slots = indexed_words.observed["slots"]
        self._lookup = ArrayLookup(
            indexed_words.frame.selectExpr("word AS key", "string(slot) AS value"),
            indexed_words.bytes,
        )

    def with_slots(self, texts: DataFrame) -> DataFrame:
        """Add a ``slots`` array with the slot of each entry in ``words``, or null for out-of-vocabulary words."""
        return self._lookup.translate(texts, "case_id", "words", "slots")

    def with_features(self, texts: DataFrame, binary: bool = False) -> DataFrame:
        """Add a sparse ``features`` vector of term counts from ``slots``, or 0/1 indicators if ``binary`` is set."""
        slot_names = [str(slot) for slot in range(self._slots)]
        vectorizer = CountVectorizerModel.from_vocabulary(
            slot_names, "slots", "features", binary=binary
        )
        return vectorizer.transform(texts.withColumn("slots", array_compact("slots")))
