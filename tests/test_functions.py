"""Tests for column functions using hand-picked cases and naive Python reference implementations."""

from datetime import datetime, timedelta
from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array, col, lit

from mailtally import EXAMPLE_DESK
from mailtally.functions import addresses, clock, durations, numbers, paths, text
from mailtally.functions.constants import constant_lookup
from mailtally.plans.extraction import with_ticket
from tests.factories import ARCHIVE_ROOT, at


def evaluate(spark, dtypes: str, inputs: list[tuple], column_fn) -> list:
    """Apply a column function to each input tuple and return the results."""
    schema = ", ".join(
        f"c{index} {dtype}" for index, dtype in enumerate(dtypes.split())
    )
    df = spark.createDataFrame(inputs, schema).coalesce(1)
    return [row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()]


def assert_cases(spark, dtypes: str, column_fn, cases: list[tuple]) -> None:
    """Assert that a column function returns the expected value for each (*inputs, expected) tuple."""
    assert evaluate(spark, dtypes, [case[:-1] for case in cases], column_fn) == [
        case[-1] for case in cases
    ]


def test_subjects_are_parsed_into_stem_and_ticket_id(spark):
    cases = {
        "RE: [EXT] Rates, 2024 (#CRM - 12345)": (" Rates 2024 ", "12345", True, False),
        "FW: Data REQ-123456789 x": (" Data ", "REQ-12345678", False, False),
        "REQ-12": ("", "REQ-12", False, False),
        "REQ-1 REQ-2": ("", "REQ-1 ", False, False),
        "REQ-00000001 (#A - 7)": ("REQ-00000001 ", "7", True, False),
        "Q (#A - B - C)": ("Q ", "B ", True, False),
        "Q (#A - 9": ("Q ", "9", True, False),
        "Q (#A - )": ("Q ", None, True, False),
        'EUR: "rate"': ("EU rate", None, False, False),
        "re: hello": ("re: hello", None, False, False),
        "R,E: hi": (" hi", None, False, False),
        "[EXT]: Input needed: Re: it's": ("its", None, False, False),
        "Q (#12345)": (None, None, None, True),
        "Q (#1) (#A - 2)": (None, None, None, True),
    }
    parsed_df = with_ticket(
        spark.createDataFrame([(subject,) for subject in cases], "subject string"),
        EXAMPLE_DESK,
    )
    rows = parsed_df.select(
        "subject", "subject_stem", "ticket_id", "is_crm", "malformed"
    ).collect()
    assert {row[0]: row[1:] for row in rows} == cases


def test_sender_resolution_follows_fallback_order(spark):
    def classify_and_resolve(kind, smtp, address):
        rule = addresses.classify_sender(address, kind, smtp, EXAMPLE_DESK)
        return array(rule, addresses.resolve_sender(rule, address, smtp, EXAMPLE_DESK))

    cases = [
        ("user", "ann@example.org", "/o=org/cn=ann", ["user", "ann@example.org"]),
        ("user", "", "/o=org/cn=escmDE01", ["legacy", "escmDE01"]),
        ("user", "", "ESCM", ["legacy", "ESCM"]),
        ("user", "", "/o=escm/cn=bob", ["internal", "none@example.org"]),
        ("list", "team@example.org", "/o=org/cn=team", ["list", "team@example.org"]),
        ("list", "", "/o=org/cn=old", ["list", ""]),
        ("room", "hall@example.org", "/o=org/cn=hall", ["raw", "/o=org/cn=hall"]),
        (None, None, "eve@example.net", ["raw", "eve@example.net"]),
        (None, None, None, ["none", "unknown"]),
    ]
    assert_cases(spark, "string string string", classify_and_resolve, cases)


def test_format_recipients_does_not_clean_up_after_removing_sender(spark):
    cases = [
        ("desk@e", ["a@e", "b@e"], "a@e; b@e"),
        ("desk@e", ["desk@e", "a@e"], "; a@e"),
        ("desk@e", ["a@e", "desk@e", "b@e"], "a@e; b@e"),
        ("desk@e", ["a@e", "desk@e"], "a@e; "),
        ("desk@e", ["helpdesk@e"], "help"),
        ("desk@e", [None, None], "u@x; v@x; u@x; v@x"),
        ("desk@e", [], ""),
        ("", ["a@e"], "a@e"),
    ]

    def format_recipients(sender, smtp_addresses):
        return addresses.format_recipients(smtp_addresses, lit("u@x; v@x"), sender)

    assert_cases(spark, "string array<string>", format_recipients, cases)


def test_weekend_adjusted_duration_labels(spark):
    cases = [
        ("2024-01-08 09:00", "2024-01-08 14:00", "0 days 05 hours"),
        ("2024-01-08 23:00", "2024-01-09 01:00", "0 days 02 hours"),
        ("2024-01-05 10:00", "2024-01-08 16:00", "1 days 06 hours"),
        ("2024-01-05 16:00", "2024-01-08 10:00", "1 days 18 hours"),
        ("2024-01-05 16:00", "2024-01-08 16:00", "1 days 00 hours"),
        ("2024-01-06 10:00", "2024-01-07 10:00", "0 days 00 hours"),
        ("2024-01-06 10:00", "2024-01-06 15:00", "0 days 05 hours"),
        ("2023-12-29 09:00", "2024-01-02 09:00", "2 days 00 hours"),
        ("2024-01-01 00:00", "2024-01-17 15:00", "12 days 1 hours"),
        ("2024-03-31 01:30", "2024-03-31 02:30", "0 days 01 hours"),
    ]

    def format_label(start, end):
        return durations.format_duration(durations.weekend_adjusted(start, end))

    assert_cases(
        spark,
        "timestamp_ntz timestamp_ntz",
        format_label,
        [(at(start), at(end), expected) for start, end, expected in cases],
    )


SPAN_STRATEGY = st.tuples(
    st.datetimes(datetime(1900, 1, 1), datetime(2100, 1, 1)),
    st.integers(0, 60 * clock.DAY),
)


@settings(max_examples=5, deadline=None, derandomize=True, database=None)
@given(st.lists(SPAN_STRATEGY, min_size=30, max_size=30))
def test_closed_form_durations_match_day_by_day_reference(spark, spans):
    cases = []
    for timestamp, elapsed in spans:
        start = timestamp.replace(microsecond=0)
        end = start + timedelta(seconds=elapsed)
        day_starts = [
            datetime.fromordinal(day)
            for day in range(start.toordinal(), end.toordinal() + 1)
        ]
        weekday_starts = [day for day in day_starts if day.weekday() < 5]
        weekday_count = sum(day.date() < end.date() for day in weekday_starts)
        weekday_seconds = sum(
            (min(end, day + timedelta(1)) - max(start, day)).total_seconds()
            for day in weekday_starts
        )
        adjusted_seconds = (
            min(elapsed // clock.DAY, weekday_count) * clock.DAY + elapsed % clock.DAY
        )
        cases.append((start, end, [weekday_count, adjusted_seconds, weekday_seconds]))

    duration_fns = (
        durations.weekday_count,
        durations.weekend_adjusted,
        durations.weekday_seconds,
    )
    assert_cases(
        spark,
        "timestamp_ntz timestamp_ntz",
        lambda *span: array(*(fn(*span) for fn in duration_fns)),
        cases,
    )


def test_duration_text(spark):
    cases = [
        (0, "0 days 00:00:00"),
        (108_061, "1 days 06:01:01"),
        (400 * clock.DAY, "400 days 00:00:00"),
        (None, None),
    ]
    assert_cases(spark, "bigint", durations.duration_text, cases)


def test_clock_functions_ignore_dst_gap(spark):
    dst_gap_ts = at("2024-03-31 02:30:15.999999")
    pre_epoch_ts = at("1969-12-31 23:59:59.5")
    assert_cases(
        spark,
        "timestamp_ntz",
        clock.whole_second,
        [(ts, ts.replace(microsecond=0)) for ts in (dst_gap_ts, pre_epoch_ts)],
    )
    assert_cases(
        spark,
        "timestamp_ntz",
        clock.whole_hour,
        [(dst_gap_ts, at("2024-03-31 02:00")), (pre_epoch_ts, at("1969-12-31 23:00"))],
    )
    assert_cases(
        spark, "timestamp_ntz", clock.format_time, [(dst_gap_ts, "2024/03/31 02:30:15")]
    )
    assert_cases(
        spark,
        "timestamp_ntz",
        lambda ts: clock.add_hours(ts, 48),
        [(dst_gap_ts - timedelta(2), dst_gap_ts)],
    )


def test_parse_time_accepts_only_valid_timestamps_in_exact_format(spark):
    invalid_values = [
        "2023/02/29 10:00:00",
        "2024/1/8 09:00:00",
        "2024/01/08 24:00:00",
        "2024/01/08 09:00:00\n",
        "",
        None,
    ]
    cases = [
        ("2024/03/31 02:30:00", at("2024-03-31 02:30")),
        *((value, None) for value in invalid_values),
    ]
    assert_cases(spark, "string", clock.parse_time, cases)


def test_percentages_round_half_to_even(spark):
    cases = [(0, 0, None), (1, 3, "33.33 %"), (3, 15, "20.0 %"), (1, 32, "3.12 %")]
    cases += [
        (part, 20_000, f"{float(round(Fraction(part, 200), 2))} %")
        for part in range(20_001)
    ]
    assert_cases(
        spark,
        "bigint bigint",
        lambda part, total: numbers.format_percent(numbers.percent(part, total)),
        cases,
    )


def test_null_if_missing_matches_tokens_exactly(spark):
    cases = [
        ("NA", None),
        ("", None),
        (None, None),
        ("na", "na"),
        (" NA", " NA"),
        ("0", "0"),
    ]
    assert_cases(spark, "string", text.null_if_missing, cases)


def test_digest_distinguishes_similar_rows(spark):
    noon = at("2024-01-08 12:00")
    rows = [
        ("", ["a"], noon),
        (None, ["a"], noon),
        ("", ["a", None], noon),
        ("", [None, "a"], noon),
    ]
    rows += [("", ["a"], noon + timedelta(microseconds=1)), rows[0]]
    digests = evaluate(
        spark,
        "string array<string> timestamp_ntz",
        rows,
        lambda *_: text.digest("c0", "c1", "c2"),
    )
    assert len(set(digests)) == 5
    assert digests[0] == digests[-1]


def test_extract_archive_year_requires_exact_root_match(spark):
    non_archive_paths = [
        f"{ARCHIVE_ROOT} old",
        f"{ARCHIVE_ROOT}5",
        f"{ARCHIVE_ROOT}\n",
        ARCHIVE_ROOT[:-1],
        ARCHIVE_ROOT.replace("desk", "library"),
    ]
    cases = [
        (ARCHIVE_ROOT, 2024),
        (rf"{ARCHIVE_ROOT}\A\B", 2024),
        *((path, None) for path in non_archive_paths),
    ]
    assert_cases(
        spark,
        "string",
        lambda path: paths.extract_archive_year(path, EXAMPLE_DESK),
        cases,
    )


def test_self_and_ancestors_returns_every_path_level(spark):
    assert_cases(
        spark,
        "string",
        paths.self_and_ancestors,
        [(r"\\m\a", ["", "\\", r"\\m", r"\\m\a"]), ("a", ["a"])],
    )


def test_constant_lookup_resolves_known_keys_and_returns_null_otherwise(spark):
    entries = {f'kéy "{number}\\ 🙂': str(number) for number in range(300)} | {
        "": "empty"
    }
    assert_cases(
        spark,
        "string",
        constant_lookup(entries, "string"),
        [*entries.items(), ("other", None), (None, None)],
    )
    assert_cases(spark, "string", constant_lookup({}, "string"), [("any", None)])
