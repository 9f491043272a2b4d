"""Tests for model accuracy on held-out periods and for target leakage."""

import random
from collections import defaultdict
from datetime import date, timedelta
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from mailtally import EXAMPLE_DESK
from mailtally.models import close_time, filing, forecast, suggestions
from mailtally.models.topics import find_question_topics
from mailtally.models.vocabulary import Vocabulary
from mailtally.plans import network, threads
from mailtally.plans.address_book import AddressBook
from mailtally.queries import inputs, learning
from tests.factories import (
    ARCHIVE_ROOT,
    at,
    make_enriched_df,
    frame,
    item,
    make_message,
    collect_sorted_rows,
)

PHRASES_BY_AREA = {
    "Rates": ["swap spread", "overnight fixing"],
    "Prices": ["core inflation", "food basket"],
}


def area_under_curve(labels, scores) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_routing_accuracy(spark, large_export):
    result = learning.route_to_area(spark, large_export).toPandas()
    assert (result.area == result.predicted_area).mean() > 0.65
    assert result.confidence.between(0, 1).all()


def test_routing_does_not_overfit_duplicate_messages(spark, large_export):
    items = inputs.items(spark, large_export)
    num_copies = when(col("folder_path").startswith(ARCHIVE_ROOT), 1).otherwise(10)
    duplicated_df = items.repartition(8).withColumn(
        "copy", explode(sequence(lit(1), num_copies))
    )
    result = filing.route_to_area(duplicated_df, EXAMPLE_DESK, 2023, 2024).toPandas()
    assert (result.area == result.predicted_area).mean() > 0.65


@pytest.mark.parametrize("others", [4000, 400_000])
def test_routing_handles_class_imbalance(spark, others):
    is_minority_class = col("message_id") < 60
    items = (
        frame(spark, "raw_messages", [item(0)])
        .withColumn("message_id", explode(sequence(lit(0), lit(60 + others - 1))))
        .repartition(8)
        .withColumn("conversation_id", col("message_id").cast("string"))
        .withColumn(
            "folder_path",
            when(is_minority_class, rf"{ARCHIVE_ROOT}\Coins").otherwise(
                col("folder_path")
            ),
        )
        .withColumn(
            "body",
            when(is_minority_class, "Dear desk, mintage").otherwise(
                "Dear desk, swap spread"
            ),
        )
    )
    routed_df = filing.route_to_area(items, EXAMPLE_DESK, 2024, 2024).where(
        "message_id < 100"
    )
    assert collect_sorted_rows(routed_df.groupBy("area", "predicted_area").count()) == [
        ("Coins", "Coins", 60),
        ("Rates", "Rates", 40),
    ]


def test_vocabulary_larger_than_feature_vector_encodes_every_word(spark):
    words_df = spark.range(100).selectExpr("string(id) AS word")
    vocabulary = Vocabulary(words_df, max_slots=8)
    texts_df = words_df.selectExpr("array(word, 'other') AS words", "1 AS case_id")
    vectors = [
        row.features
        for row in vocabulary.with_features(vocabulary.with_slots(texts_df)).collect()
    ]
    assert [(vector.size, vector.numNonzeros()) for vector in vectors] == [(8, 1)] * 100


def test_spam_scores_rank_spam_first(spark, large_export):
    result = learning.detect_spam(spark, large_export).toPandas()
    assert area_under_curve(result.filed_as_spam, result.spam_score) > 0.9


def test_direct_reply_probabilities_discriminate_and_are_calibrated(
    spark, large_export
):
    result = learning.predict_direct_reply(spark, large_export).toPandas()
    assert area_under_curve(result.is_direct_reply, result.direct_probability) > 0.7
    assert result.direct_probability.mean() == pytest.approx(
        result.is_direct_reply.mean(), abs=0.05
    )


@pytest.mark.parametrize(
    "model", [filing.route_to_area, filing.detect_spam, filing.predict_direct_reply]
)
def test_folders_of_scored_items_do_not_affect_predictions(spark, small_export, model):
    items = inputs.items(spark, small_export)
    folder = col("folder_path")
    refiled_df = items.withColumn(
        "folder_path",
        when(folder.startswith(ARCHIVE_ROOT), rf"{ARCHIVE_ROOT}\Elsewhere").otherwise(
            folder
        ),
    )
    original_scores, refiled_scores = (
        {row[0]: row[-1] for row in model(df, EXAMPLE_DESK, 2023, 2024).collect()}
        for df in (items, refiled_df)
    )
    assert original_scores and original_scores == pytest.approx(
        {key: refiled_scores[key] for key in original_scores}
    )


def test_filing_models_without_training_data(spark):
    items = frame(spark, "raw_messages", [item(1, subject=None, body=None)])
    assert collect_sorted_rows(
        filing.route_to_area(items, EXAMPLE_DESK, 2023, 2024)
    ) == [(1, "Rates", None, None)]
    assert collect_sorted_rows(filing.detect_spam(items, EXAMPLE_DESK, 2023, 2024)) == [
        (1, False, 0.5)
    ]


def test_filing_models_with_a_single_label(spark):
    items = frame(spark, "raw_messages", [item(1), item(2)])
    assert collect_sorted_rows(filing.route_to_area(items, EXAMPLE_DESK, 2024, 2024))[
        0
    ] == (1, "Rates", "Rates", 1.0)
    assert collect_sorted_rows(filing.detect_spam(items, EXAMPLE_DESK, 2024, 2024))[
        0
    ] == (1, False, 0.25)


def test_close_time_outperforms_median_baseline(spark, large_export):
    spans_df = threads.compute_closing_spans(
        inputs.messages(spark, large_export, EXAMPLE_DESK)
    )
    train_df = spans_df.where(
        "archive_year < 2021 AND duration_s BETWEEN 1 AND 30 * 86400 - 1"
    )
    median = train_df.agg(F.median("duration_s")).first()[0]
    result = learning.predict_close_time(spark, large_export).toPandas()
    model_error, baseline_error = (
        np.abs(np.log(pred / result.duration_s)).mean()
        for pred in (result.predicted_s, median)
    )
    assert model_error < 0.85 * baseline_error


def test_close_time_features_use_only_first_message(spark):
    def make_thread(year, ticket, folder, hours, last_folder):
        opened_at = at(f"{year}-01-08 09:00")
        fields = {"ticket_id": ticket, "archive_year": year}
        return [
            make_message(opened_at, folder, **fields),
            make_message(opened_at + timedelta(hours=hours), last_folder, **fields),
        ]

    train_rows = []
    for i in range(5):
        train_rows += make_thread(2020, f"a{i}", "A", 1, "A") + make_thread(
            2020, f"b{i}", "B", 9, "B"
        )
    test_rows = make_thread(2021, "quick", "A", 1, "A") + make_thread(
        2021, "slow", "A", 9, "B"
    )
    predictions_df = close_time.predict_close_time(
        make_enriched_df(spark, train_rows + test_rows), EXAMPLE_DESK, 2021
    )
    quick, slow = (
        seconds
        for _, seconds in collect_sorted_rows(
            predictions_df, "thread_key", "predicted_s"
        )
    )
    assert quick == slow == pytest.approx(3600, rel=0.1)

    untrained_df = close_time.predict_close_time(
        make_enriched_df(spark, test_rows), EXAMPLE_DESK, 2021
    )
    assert collect_sorted_rows(untrained_df) == [
        ("quick", 3600, None),
        ("slow", 32_400, None),
    ]

    single_example_df = close_time.predict_close_time(
        make_enriched_df(spark, train_rows[:2] + test_rows), EXAMPLE_DESK, 2021
    )
    assert [
        seconds for (seconds,) in collect_sorted_rows(single_example_df, "predicted_s")
    ] == pytest.approx([3600, 3600])


def test_forecast_outperforms_area_mean_baseline(spark, large_export):
    messages = inputs.messages(spark, large_export, EXAMPLE_DESK)
    train_df = messages.where("date(sent_at) BETWEEN '2019-01-01' AND '2021-09-30'")
    result = learning.forecast_daily_volume(spark, large_export).toPandas()
    result["baseline"] = (
        result.area.map(dict(train_df.groupBy("area").count().collect())) / 1004
    )

    def relative_mae(pdf):
        return (pdf.forecast - pdf.emails).abs().mean() / (
            pdf.baseline - pdf.emails
        ).abs().mean()

    assert len(result) == 92 * train_df.select("area").distinct().count()
    assert relative_mae(result) < 0.9
    assert relative_mae(result.groupby("day").sum(numeric_only=True)) < 0.6


def test_forecast_learns_weekly_seasonality_without_leakage(spark):
    monday_rows = [
        make_message(at("2024-01-01 09:00") + timedelta(weeks=week))
        for week in range(4)
    ] * 3
    future_rows = [make_message("2024-01-30 09:00")] * 50 + [
        make_message("2024-01-30 09:00", "New")
    ]
    days = date(2024, 1, 1), date(2024, 1, 29), date(2024, 1, 30)
    result = forecast.forecast_daily_volume(
        make_enriched_df(spark, monday_rows + future_rows), *days
    )
    assert collect_sorted_rows(result) == [
        ("Rates", days[1], 0, pytest.approx(3)),
        ("Rates", days[2], 50, 0),
    ]


def test_forecast_does_not_dampen_recurring_peak(spark):
    daily_rows = [
        make_message(at("2024-01-01 09:00") + timedelta(days)) for days in range(28)
    ]
    days = date(2024, 1, 1), date(2024, 1, 29), date(2024, 1, 30)
    result = forecast.forecast_daily_volume(
        make_enriched_df(spark, daily_rows + daily_rows[::7] * 99), *days
    )
    assert [
        value for _, value in collect_sorted_rows(result, "day", "forecast")
    ] == pytest.approx([100, 1])


@pytest.fixture(scope="module")
def help_desk(spark):
    """Build synthetic questions on four topics, each answered an hour later, in one web form conversation."""
    rng = random.Random(3)
    rows = [make_message("2023-12-01 09:00", body="Dear desk, many thanks")]
    for i in range(80):
        area = rng.choice(list(PHRASES_BY_AREA))
        subject = rng.choice(PHRASES_BY_AREA[area])
        sender = f"p{i}@example.net"
        asked_at = at("2024-01-01") + timedelta(days=i)
        common_fields = {"conversation_id": "form"}
        question = {
            "sender": sender.upper(),
            "subject": subject,
            "body": f"Dear desk, where is the {subject}?",
        }
        reply = {
            "sender": "desk@example.org",
            "recipients": sender,
            "body": f"On {subject}",
            "is_final_reply": True,
        }
        rows.append(make_message(asked_at, area, **common_fields, **question))
        rows.append(
            make_message(asked_at + timedelta(hours=1), area, **common_fields, **reply)
        )
    return make_enriched_df(spark, rows)


def test_topics_recover_subjects_and_cover_all_questions(help_desk):
    topics_df = find_question_topics(help_desk, topics=4)
    topics = collect_sorted_rows(
        topics_df, "topic", "typical_phrases", "top_area", "questions"
    )
    assert [topic for topic, *_ in topics] == [0, 1, 2, 3, 4]
    assert sorted(row[1:3] for row in topics[1:]) == sorted(
        ([phrase], area)
        for area, phrases in PHRASES_BY_AREA.items()
        for phrase in phrases
    )
    sizes = [size for *_, size in topics]
    assert sum(sizes) == 81
    assert sizes[1:] == sorted(sizes[1:], reverse=True)


def test_suggestions_return_latest_prior_answers_for_same_subject(help_desk):
    answer_times, expected = defaultdict(list), []
    for asked_at, subject in collect_sorted_rows(
        help_desk.where("subject IS NOT NULL"), "sent_at", "subject"
    ):
        latest = answer_times[subject][:-4:-1]
        expected += [
            (asked_at, rank, answered_at, f"On {subject}")
            for rank, answered_at in enumerate(latest, 1)
        ]
        answer_times[subject].append(asked_at + timedelta(hours=1))
    suggestions_df = suggestions.suggest_past_answers(help_desk)
    assert (
        collect_sorted_rows(
            suggestions_df, "asked_at", "place", "past_answered_at", "past_answer"
        )
        == expected
    )


def test_suggestions_use_full_text_and_all_questions(spark):
    def make_question(day, text, thread, area="Rates"):
        return make_message(
            f"2024-01-{day:02d} 09:00",
            area,
            subject=text,
            body=f"On {text}",
            conversation_id=thread,
        )

    def make_reply(day, text, thread):
        fields = {
            "sender": "desk@example.org",
            "recipients": "x@y; ANN@example.net",
            "is_final_reply": True,
        }
        return make_message(
            f"2024-01-{day:02d} 09:00", body=text, conversation_id=thread, **fields
        )

    # These terms occur in every area, so only the subject lines identify them as keywords.
    rows = [
        make_question(1, "oil, rent, wages, gold, GDP", area, area)
        for area in ("Rates", "Prices", "Banks")
    ]
    rows += [
        make_reply(2, "Unasked", "a"),
        make_question(3, "gold", "a"),
        make_reply(4, "On gold", "a"),
    ]
    rows += [make_question(5, "GDP", "a"), make_reply(6, "On GDP", "a")]
    rows += [
        make_question(7, "oil, oil, rent, rent, wages, wages, gold", "b"),
        make_question(8, "GDP", "b"),
    ]
    rows += [make_question(9, "gdp", None)] * 2
    suggestions_df = suggestions.suggest_past_answers(make_enriched_df(spark, rows))
    assert collect_sorted_rows(
        suggestions_df.selectExpr("day(asked_at)", "past_answer", "shared_words")
    ) == [
        (7, "On gold", ["gold"]),
        (8, "On GDP", ["gdp"]),
        (9, "On GDP", ["gdp"]),
    ]


def test_sample_topics_are_distinct_and_cover_large_areas(spark, large_export):
    topics = learning.question_topics(spark, large_export).collect()
    questions = inputs.messages(spark, large_export, EXAMPLE_DESK).where("is_question")
    assert sum(topic.questions for topic in topics) == questions.count()
    assert all(
        len({*a.typical_phrases} & {*b.typical_phrases}) <= 3
        for a, b in combinations(topics, 2)
    )
    assert (
        len({topic.top_area for topic in topics}) >= 10
        and max(topic.share for topic in topics) < 0.35
    )


def test_most_sample_questions_get_suggestion_from_same_area(spark, large_export):
    top_matches = (
        learning.suggest_past_answers(spark, large_export).where("place = 1").toPandas()
    )
    assert (
        len(top_matches)
        > 0.85
        * inputs.messages(spark, large_export, EXAMPLE_DESK)
        .where("is_question")
        .count()
    )
    assert (top_matches.area == top_matches.past_area).mean() > 0.5 and (
        top_matches.past_answered_at < top_matches.asked_at
    ).all()


def test_desk_messages_and_mass_emails_do_not_merge_teams(spark):
    teams = [["ada", "ben", "cy"], ["dee", "eli", "flo", "gus"]]
    names = [name for team in teams for name in team]
    entries = [
        {"address": f"/{name}", "kind": "user", "smtp": f"{name}@example.org"}
        for name in [*names, "desk"]
    ]
    emails = [
        (sender, [recipient])
        for team in teams
        for sender, recipient in permutations(team, 2)
    ]
    emails += [("desk", [name]) for name in names] * 5 + [
        ("ben", names),
        ("eli", ["flo", "gus", "eli", "unknown"]),
    ]
    items = [
        item(
            message_id,
            sender_address=f"/{sender}",
            recipient_addresses=[None, *(f"/{name}" for name in recipients)],
        )
        for message_id, (sender, recipients) in enumerate(emails)
    ]
    address_book = AddressBook(frame(spark, "address_book", entries), EXAMPLE_DESK)
    teams_df = network.detect_correspondent_groups(
        frame(spark, "raw_messages", items), address_book, EXAMPLE_DESK
    )
    assert collect_sorted_rows(teams_df, "colleague", "team", "team_size") == [
        (f"{name}@example.org", f"{most_active}@example.org", len(team))
        for most_active, team in zip(["ben", "eli"], teams, strict=True)
        for name in team
    ]


def test_sample_teams_have_high_modularity(spark, large_export):
    items = inputs.items(spark, large_export)
    address_book = inputs.address_book(spark, large_export, EXAMPLE_DESK)
    team_by_node = dict(
        network.detect_correspondent_groups(items, address_book, EXAMPLE_DESK)
        .select("colleague", "team")
        .collect()
    )
    internal_weight, volumes = 0, defaultdict(int)
    for source, target, weight in network.build_colleague_edges(
        items, address_book, EXAMPLE_DESK
    ).collect():
        internal_weight += 2 * weight * (team_by_node[source] == team_by_node[target])
        volumes[team_by_node[source]] += weight
        volumes[team_by_node[target]] += weight
    total = sum(volumes.values())
    assert (
        internal_weight / total
        - sum((volume / total) ** 2 for volume in volumes.values())
        > 0.7
    )
