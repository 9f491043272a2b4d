"""Extract topic keywords and phrases from the full text of a question."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_join,
    col,
    lit,
    lower,
    regexp_extract_all,
    when,
    xxhash64,
    zip_with,
)

from mailtally.models.vocabulary import (
    WORD_PATTERN,
    Vocabulary,
    hash_case_id,
    select_subject_line_words,
    select_keywords,
    mail_text,
    words,
)

# Minimum log-likelihood gain, in nats per case, for a word to count as predictive of the area.
_MIN_GAIN_PER_CASE = 0.3

# A token is a word or a run of punctuation. Phrases are matched after replacing non-keyword tokens with "|".
_TOKEN_PATTERN = rf"{WORD_PATTERN}|[^\p{{L}} ]+"
_PHRASE_PATTERN = r"[^| ](?:[^|]*[^| ])?"


def build_topic_vocabulary(messages: DataFrame) -> Vocabulary:
    """Build a vocabulary from all questions, keeping words that predict the area or are used in subject lines.

    Subject line words cover topics that span multiple areas. ``messages`` is the output of ``threads.enrich``.
    """
    questions = messages.filter("is_question")
    # Count each requester as one case, since a frequent sender's name predicts the area but is not a topic.
    requester_id = xxhash64(lower("sender")).alias("case_id")
    labeled_df = questions.select(
        requester_id, col("area").alias("label"), words(mail_text()).alias("words")
    )
    subject_line_words = select_subject_line_words(
        questions.select(hash_case_id("sender"), "subject", "body")
    )
    return Vocabulary(
        select_keywords(labeled_df, _MIN_GAIN_PER_CASE)
        .union(subject_line_words)
        .distinct()
    )


def with_topic_terms(questions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``body`` with all keyword occurrences: ``words``, their ``slots`` and ``phrases`` of adjacent keywords."""
    tokens = regexp_extract_all(mail_text(), lit(_TOKEN_PATTERN), 0).alias("words")
    return (
        vocabulary.with_slots(
            questions.select("*", hash_case_id("sender"), tokens).drop("body")
        )
        .withColumn(
            "words",
            zip_with("words", "slots", lambda word, slot: when(slot.isNotNull(), word)),
        )
        .withColumn(
            "phrases",
            regexp_extract_all(array_join("words", " ", "|"), lit(_PHRASE_PATTERN), 0),
        )
        .withColumns({name: array_compact(name) for name in ("words", "slots")})
    )
