"""Prediction and suggestion queries. Predictions are returned with the ground truth for a holdout period."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from mailtally.models import close_time, filing, forecast, suggestions, topics
from mailtally.queries import inputs
from mailtally.settings import EXAMPLE_DESK, Settings


def route_to_area(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    year: int = 2024,
) -> DataFrame:
    """Predict the area for each question in ``year``, training on how the previous year's were filed."""
    return filing.route_to_area(
        inputs.read_item_texts(spark, data_dir), settings, year - 1, year
    )


def detect_spam(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    year: int = 2024,
) -> DataFrame:
    """Score each external message in ``year`` for spam, training on the previous year's spam folders."""
    return filing.detect_spam(
        inputs.read_item_texts(spark, data_dir), settings, year - 1, year
    )


def predict_direct_reply(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    year: int = 2024,
) -> DataFrame:
    """Predict the probability of a direct reply to each question in ``year``, training on the previous year."""
    return filing.predict_direct_reply(
        inputs.read_item_texts(spark, data_dir), settings, year - 1, year
    )


def predict_close_time(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    year: int = 2021,
) -> DataFrame:
    """Predict the time to close each thread in ``year`` from its first message, training on earlier years."""
    return close_time.predict_close_time(
        inputs.messages(spark, data_dir, settings), settings, year
    )


def forecast_daily_volume(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = EXAMPLE_DESK,
    year: int = 2021,
) -> DataFrame:
    """Forecast each area's daily mail volume for Q4 of ``year``, training on the previous eleven quarters."""
    messages = inputs.messages(spark, data_dir, settings)
    return forecast.forecast_daily_volume(
        messages, date(year - 2, 1, 1), date(year, 10, 1), date(year, 12, 31)
    )


def question_topics(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Find recurring topics in incoming questions, to show what the desk should publish answers for."""
    return topics.find_question_topics(
        inputs.read_message_texts(spark, data_dir, settings)
    )


def suggest_past_answers(
    spark: SparkSession, data_dir: str, settings: Settings = EXAMPLE_DESK
) -> DataFrame:
    """Suggest the three most relevant past final replies to reuse for each new question."""
    return suggestions.suggest_past_answers(
        inputs.read_message_texts(spark, data_dir, settings)
    )
