"""Predict where the help desk will file an external email, using only its subject and body.

Each model trains on one archive year and scores another. The folder labels of the scored items are returned
for evaluation only and are never used as model input.
"""

from pyspark.ml.classification import LogisticRegression, NaiveBayes
from pyspark.ml.feature import StringIndexerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_distinct,
    array_max,
    col,
    exp,
    expr,
    get,
    lit,
)

from mailtally.functions import paths
from mailtally.functions.addresses import is_external_address
from mailtally.functions.constants import constant_lookup
from mailtally.models.vocabulary import (
    Vocabulary,
    hash_case_id,
    select_keywords,
    mail_text,
    words,
)
from mailtally.plans.extraction import filter_mail_items
from mailtally.settings import Settings

_WEIGHT_PRECISION = 10


def route_to_area(
    items: DataFrame, settings: Settings, train_year: int, score_year: int
) -> DataFrame:
    """Return each question's actual ``area`` with the naive Bayes ``predicted_area`` and ``confidence``.

    Both prediction columns are null without training data. Naive Bayes is overconfident, so use
    ``confidence`` to rank predictions, not as a calibrated probability.
    """
    area = paths.extract_area(paths.format_display_path(col("folder_path")))
    train_df, score_df = (
        _build_examples(_filter_questions(items, settings), area, year, settings)
        for year in (train_year, score_year)
    )
    base_cols = col("message_id"), col("label").alias("area")

    label_counts = dict(train_df.groupBy("label").count().collect())
    if not label_counts:
        return score_df.select(
            *base_cols,
            expr("string(NULL) AS predicted_area"),
            expr("double(NULL) AS confidence"),
        )

    areas = sorted(label_counts)
    vocabulary = Vocabulary(select_keywords(train_df))
    train_df, score_df = (
        vocabulary.with_features(vocabulary.with_slots(df))
        for df in (train_df, score_df)
    )
    indexed_df = StringIndexerModel.from_labels(areas, "label", "area_index").transform(
        train_df
    )
    model = NaiveBayes(labelCol="area_index").fit(indexed_df)
    return model.transform(score_df).select(
        *base_cols,
        get(lit(areas), col("prediction").cast("int")).alias("predicted_area"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )


def detect_spam(
    items: DataFrame,
    settings: Settings,
    train_year: int,
    score_year: int,
    max_iterations: int = 20,
) -> DataFrame:
    """Return each external email's ``filed_as_spam`` label and its predicted ``spam_score`` between 0 and 1."""
    is_spam = paths.is_spam(col("folder_path"), settings)
    train_df, score_df = (
        _build_examples(items, is_spam, year, settings)
        for year in (train_year, score_year)
    )
    return _predict_probabilities(train_df, score_df, max_iterations).toDF(
        "message_id", "filed_as_spam", "spam_score"
    )


def predict_direct_reply(
    items: DataFrame,
    settings: Settings,
    train_year: int,
    score_year: int,
    max_iterations: int = 20,
) -> DataFrame:
    """Return whether the help desk answered each question directly, and the predicted ``direct_probability``."""
    is_direct = col("folder_path").contains(settings.direct_marker)
    questions = _filter_questions(items, settings)
    train_df, score_df = (
        _build_examples(questions, is_direct, year, settings)
        for year in (train_year, score_year)
    )
    return _predict_probabilities(train_df, score_df, max_iterations).toDF(
        "message_id", "is_direct_reply", "direct_probability"
    )


def _filter_questions(items: DataFrame, settings: Settings) -> DataFrame:
    folder = col("folder_path")
    return items.filter(
        ~paths.is_spam(folder, settings) & ~folder.contains(settings.media_marker)
    )


def _build_examples(
    items: DataFrame, label: Column, year: int, settings: Settings
) -> DataFrame:
    in_archive = paths.is_descendant(col("folder_path"), settings.archive_root(year))
    emails = filter_mail_items(items, settings).filter(
        in_archive & is_external_address(col("sender_address"), settings)
    )
    return emails.select(
        "message_id",
        hash_case_id("sender_address"),
        label.alias("label"),
        words(mail_text()).alias("words"),
    )


def _predict_probabilities(
    train_df: DataFrame, score_df: DataFrame, max_iterations: int
) -> DataFrame:
    """Fit a logistic regression on keywords and return the positive-class probability for each ``score_df`` row."""
    vocabulary = Vocabulary(select_keywords(train_df))
    if not vocabulary.size:
        base_rate = train_df.agg(
            expr("(count_if(label) + 1) / (count(*) + 2)")
        ).scalar()
        return score_df.select("message_id", "label", base_rate)

    vectorized_df = vocabulary.with_features(
        vocabulary.with_slots(train_df), binary=True
    )
    features_df = vectorized_df.selectExpr(
        "features", "double(label) AS label"
    ).persist()
    # The L2 penalty is a fixed prior whose influence shrinks with more data. Spark expects it per example.
    reg_param = _WEIGHT_PRECISION / features_df.count()
    regression = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=max_iterations, tol=1e-4
    )
    try:
        model = regression.fit(features_df)
    finally:
        features_df.unpersist()

    # Score from the coefficients: the fitted model holds its training summary, which is not always serializable.
    weights = {
        str(slot): weight
        for slot, weight in enumerate(model.coefficients.toArray().tolist())
    }
    lookup_weight = constant_lookup(weights, "double")
    slots = array_distinct(array_compact("slots"))
    log_odds = aggregate(
        slots, lit(model.intercept), lambda acc, slot: acc + lookup_weight(slot)
    )
    return vocabulary.with_slots(score_df).select(
        "message_id", "label", 1 / (1 + exp(-log_odds))
    )
