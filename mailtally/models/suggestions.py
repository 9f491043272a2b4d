"""Suggest past answers for new questions. ``messages`` is the output of ``threads.enrich``.

Texts are reduced to keywords and digests before any shuffle, and full text is fetched only for top-ranked answers.
Intermediate tables are dropped as soon as no downstream step needs them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_set,
    explode,
    isnotnull,
    lower,
    split,
    struct,
    transform,
    trim,
    when,
)

from mailtally.functions.text import digest
from mailtally.models.phrases import build_topic_vocabulary, with_topic_terms
from mailtally.models.vocabulary import Vocabulary
from mailtally.operators.lookups import SkewedJoin
from mailtally.operators.materialize import (
    CheckpointFn,
    CheckpointedFrame,
    save,
    save_table,
    temporary_tables,
)
from mailtally.operators.ranking import top_per_group
from mailtally.operators.recent_matches import find_top_earlier_matches
from mailtally.operators.timeline import with_adjacent_values
from mailtally.plans.threads import THREAD_KEYS, filter_threaded

_EXCHANGE_KEYS = [*THREAD_KEYS, "requester"]
_QUESTION_COLUMNS = [*_EXCHANGE_KEYS, "asked_at", "area", "subject"]
_PAST_COLUMN_ALIASES = {
    name: f"past_{name}" for name in (*THREAD_KEYS, "area", "subject", "answered_at")
}


def build_question_answer_pairs(
    messages: DataFrame, vocabulary: Vocabulary, checkpoint: CheckpointFn = save
) -> DataFrame:
    """Return each distinct question with its ``id``, topic ``words``, and its answer's timestamp and ``text_id``.

    The answer is the next non-empty final reply to the same requester in the thread; unthreaded questions have
    none. Matching on requester is needed because a web form can put many people in the same thread.
    """
    raw_questions = messages.filter("is_question").selectExpr(
        "*", "trim(lower(sender)) AS requester", "sent_at AS asked_at"
    )
    tokenized_df = with_topic_terms(
        raw_questions.withColumn("id", digest(*_QUESTION_COLUMNS, "body")), vocabulary
    )
    questions = checkpoint(
        tokenized_df.select(
            "id", *_QUESTION_COLUMNS, array_distinct("words").alias("words")
        ).distinct()
    ).frame

    recipients = transform(
        split(lower("recipients"), ";"), lambda address: trim(address)
    )
    events = (
        _get_final_replies(messages)
        .select(
            *THREAD_KEYS,
            explode(recipients).alias("requester"),
            col("sent_at").alias("at"),
            "text_id",
        )
        .unionByName(
            filter_threaded(questions).selectExpr(*_EXCHANGE_KEYS, "asked_at AS at"),
            allowMissingColumns=True,
        )
        .groupBy(*_EXCHANGE_KEYS, "at", isnotnull("text_id").alias("is_reply"))
        .agg(F.min("text_id").alias("text_id"))
    )
    # Replies sort after questions on timestamp ties, so a reply in the same second counts as the answer.
    reply = when(col("is_reply"), struct(col("at").alias("answered_at"), "text_id"))
    answers = with_adjacent_values(
        events,
        _EXCHANGE_KEYS,
        ["at", "is_reply"],
        reply,
        following="answer",
        keep=checkpoint,
    )
    answers = answers.filter("NOT is_reply").selectExpr(
        *_EXCHANGE_KEYS, "at AS asked_at", "answer.*"
    )
    return questions.join(answers, [*_EXCHANGE_KEYS, "asked_at"], "left")


def suggest_past_answers(messages: DataFrame, top_k: int = 3) -> DataFrame:
    """For each question, including follow-ups, return the ``top_k`` best answers already sent when it arrived.

    An answer is represented by the keywords of the questions it answered, and ``similarity`` compares those
    with the new question's keywords. All earlier answers are candidates, and ties go to the most recent.
    Questions that share no keyword with an answered question are omitted.
    """
    with temporary_tables(messages.sparkSession) as checkpoint:
        with temporary_tables(messages.sparkSession) as inner_checkpoint:
            qa_pairs = checkpoint(
                build_question_answer_pairs(
                    messages, build_topic_vocabulary(messages), inner_checkpoint
                )
            ).frame
        answers = checkpoint(_aggregate_answers(qa_pairs)).frame
        matches = find_top_earlier_matches(
            qa_pairs.selectExpr("id", "asked_at AS at", "words"),
            answers.selectExpr("match_id AS id", "answered_at AS at", "words"),
            top_k,
            checkpoint,
        )
        past_answers = _join_answer_texts(
            answers.join(matches.select("match_id").distinct(), "match_id", "semi"),
            messages,
        )
        suggestions = save_table(
            matches.join(qa_pairs.select("id", *_QUESTION_COLUMNS), "id").drop("id")
        ).frame
    return (
        SkewedJoin(suggestions, "match_id", _QUESTION_COLUMNS)
        .join(past_answers.frame, past_answers.bytes)
        .select(
            *_QUESTION_COLUMNS,
            "place",
            "similarity",
            "shared_words",
            *_PAST_COLUMN_ALIASES.values(),
            "past_answer",
        )
    )


def _aggregate_answers(qa_pairs: DataFrame) -> DataFrame:
    """Return one row per answer with a ``match_id``, the ``words`` of all its questions and the latest ``question``."""
    return (
        qa_pairs.dropna(subset="text_id")
        .withColumn("match_id", digest(*THREAD_KEYS, "answered_at", "text_id"))
        .withColumn("word", explode("words"))
        .groupBy("match_id", *THREAD_KEYS, "answered_at", "text_id")
        .agg(
            collect_set("word").alias("words"),
            F.max(struct("asked_at", "area", "subject")).alias("question"),
        )
    )


def _get_final_replies(messages: DataFrame) -> DataFrame:
    return (
        filter_threaded(messages)
        .filter("is_final_reply AND body != ''")
        .withColumn("text_id", digest("body"))
    )


def _join_answer_texts(answers: DataFrame, messages: DataFrame) -> CheckpointedFrame:
    """Return the ``past_`` columns for each ``match_id``, with the reply text joined in as ``past_answer``."""
    with temporary_tables(messages.sparkSession) as checkpoint:
        past_answers = checkpoint(
            answers.select("*", "question.*").select(
                "match_id", "text_id", *_PAST_COLUMN_ALIASES
            )
        ).frame
        text_ids = checkpoint(past_answers.select("text_id").distinct())
        replies = _get_final_replies(messages).selectExpr(
            "text_id", "sent_at", "body AS past_answer"
        )
        matched_replies = SkewedJoin(replies, "text_id", ["sent_at"]).join(
            text_ids.frame, text_ids.bytes, "semi"
        )
        texts = checkpoint(
            top_per_group(matched_replies, ["text_id"], ["sent_at"], 1).select(
                "text_id", "past_answer"
            )
        )
        joined_df = SkewedJoin(past_answers, "text_id", ["match_id"]).join(
            texts.frame, texts.bytes
        )
        return save_table(
            joined_df.withColumnsRenamed(_PAST_COLUMN_ALIASES).drop("text_id")
        )
