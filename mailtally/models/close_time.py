"""Predict a thread's time to close from its first message."""

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, exp, expr, greatest, least, lit, log

from mailtally.functions.clock import DAY
from mailtally.functions.durations import is_valid_duration
from mailtally.operators.materialize import save
from mailtally.plans.threads import compute_closing_spans
from mailtally.settings import Settings

# Categorical features of the first message. Direct replies take hours while other threads take days,
# so most features are crossed with is_direct_reply.
_FEATURE_EXPRS = {
    "route": "is_direct_reply",
    "route_area": "is_direct_reply, area",
    "route_weekday": "is_direct_reply, weekday(sent_at)",
    "route_time_of_day": "is_direct_reply, hour(sent_at) div 3",
    "route_opener": "is_direct_reply, is_question, is_final_reply",
    "channel": "has_ticket, is_crm",
}
_NUM_HASHED_FEATURES = 1024


def predict_close_time(
    messages: DataFrame, settings: Settings, score_year: int
) -> DataFrame:
    """Return actual and predicted durations for the threads included in ``score_year``'s mean time to close.

    Fits a ridge regression on log duration using all earlier years. ``messages`` is the output of
    ``threads.enrich``. ``predicted_s`` is clamped to the report's valid range, and is null without training data.
    """
    year = col("archive_year")
    train_checkpoint = save(
        _build_examples(messages.filter(year < score_year), settings).drop("thread_key")
    )
    score_df = _build_examples(messages.filter(year == score_year), settings)
    if train_checkpoint.rows == 0:
        return score_df.selectExpr(
            "thread_key", "duration_s", "double(NULL) AS predicted_s"
        )

    hasher = FeatureHasher(
        inputCols=list(_FEATURE_EXPRS),
        outputCol="features",
        numFeatures=_NUM_HASHED_FEATURES,
    )
    train_df = hasher.transform(train_checkpoint.frame).withColumn(
        "label", log("duration_s")
    )
    model = LinearRegression(
        solver="normal", regParam=0.003, standardization=False
    ).fit(train_df)

    max_duration_s = float(settings.close_cap_days * DAY - 1)
    predicted = greatest(lit(1.0), least(exp("prediction"), lit(max_duration_s)))
    return model.transform(hasher.transform(score_df)).select(
        "thread_key", "duration_s", predicted.alias("predicted_s")
    )


def _build_examples(messages: DataFrame, settings: Settings) -> DataFrame:
    first_message = expr(
        "min(struct(sent_at, area, is_direct_reply, is_question, is_final_reply, is_crm,"
        " ticket_id IS NOT NULL AS has_ticket)) AS opening"
    )
    feature_exprs = [
        f"string(struct({fields})) AS {name}" for name, fields in _FEATURE_EXPRS.items()
    ]
    return (
        compute_closing_spans(messages, first_message)
        .filter(is_valid_duration(col("duration_s"), settings.close_cap_days))
        .select("thread_key", "duration_s", "opening.*")
        .selectExpr("thread_key", "duration_s", *feature_exprs)
    )
