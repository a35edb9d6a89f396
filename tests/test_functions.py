"""Edge-case tests for column expressions."""

from datetime import date, timedelta
from decimal import Decimal

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coverdesk.defaults import RUN_TIME
from coverdesk.functions import dates, lines, numbers, text, verdicts
from tests.builders import parse_timestamp, collect_sorted_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, spark, configure):
    """Return a helper that asserts an expression maps each input to its expected output."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_expression(expression, expected, column_name="x"):
        df = spark.createDataFrame(
            pa.table({"n": range(len(expected)), column_name: list(expected)})
        )
        results = [value for _, value in collect_sorted_rows(df, "n", expression)]
        assert dict(zip(expected, results, strict=True)) == expected

    return assert_expression


def test_parse_support_end_accepts_only_supported_formats(check):
    valid_cases = {
        "2027-04-09 13:05:59": parse_timestamp("2027-04-09 13:05:59"),
        "2027/04/09 00:00:00": parse_timestamp("2027-04-09"),
        "04/09/2027 0:00": parse_timestamp("2027-04-09"),
        "4-9-2027 0:00": parse_timestamp("2027-04-09"),
        "2/29/2024 0:00": parse_timestamp("2024-02-29"),
        "2024-03-10 02:30:00": parse_timestamp("2024-03-10 02:30:00"),
    }
    missing_cases = dict.fromkeys(
        [None, "", "nan", "NaT", "None"], parse_timestamp("2100-01-01")
    )
    invalid_dates = [
        "2/29/2023 0:00",
        "31/12/2027 0:00",
        "2027-02-30 00:00:00",
        "1/1/0000 0:00",
    ]
    invalid_times = [
        "2027-04-09 24:00:00",
        "2027-04-09 23:59:60",
        "4/9/2027 1:00",
        "2027-04-09",
    ]
    malformed = [
        " 4/9/2027 0:00",
        "2027-04-09 00:00:00\n",
        "2027-4-9 00:00:00",
        "NaN",
        "TBD",
        "46022",
    ]
    invalid_cases = dict.fromkeys(invalid_dates + invalid_times + malformed)
    check(lines.support_end(), valid_cases | missing_cases | invalid_cases, "ldos")


def test_support_has_ended_at_run_time_boundary(check):
    expected = {
        "2024-03-04 23:59:59": True,
        "3/5/2024 0:00": False,
        "TBD": True,
        None: False,
    }
    check(lines.support_has_ended(RUN_TIME), expected, "ldos")


def test_timestamp_conversions_use_utc(check):
    timestamps = [
        "2024-03-10 02:30:00",
        "2024-01-01 00:00:00.999999",
        "1969-12-31 23:59:59.5",
    ]
    check(
        dates.format_utc_timestamp("x"),
        {parse_timestamp(f"{ts}Z"): ts[:19] for ts in timestamps},
    )
    check(
        dates.utc_date("x"),
        {parse_timestamp(f"{ts}Z"): parse_timestamp(ts).date() for ts in timestamps},
    )


def test_parse_date_rejects_invalid_and_malformed_dates(check):
    invalid_cases = dict.fromkeys(
        ["2023-02-29", "2024-2-9", "2024-02-09 ", "2024-02-09T1", "", None]
    )
    check(
        dates.parse_date(F.col("x")), {"2024-02-29": date(2024, 2, 29)} | invalid_cases
    )


def test_count_business_days_matches_weekday_count(spark):
    days = [date(1969, 12, 22) + timedelta(offset) for offset in range(24)]
    date_ranges = [{"after": a, "through": b} for a in days for b in days if a <= b]
    df = spark.createDataFrame(pa.Table.from_pylist(date_ranges))
    for start, end, actual in collect_sorted_rows(
        df, "*", dates.count_business_days("after", "through")
    ):
        assert actual == sum(start < day <= end and day.weekday() < 5 for day in days)


def test_text_cleaning(check):
    check(
        text.clean_serial("x"),
        {" zz1 ": "ZZ1", "\tzz1": "\tZZ1", " n/a": None, "  ": None},
    )
    check(text.clean_region("x"), {"WEST__-Field-2": "WEST", "A_B ": "AB ", "-x": ""})
    check(text.clean_name("x"), {"Žluť & Sons, Inc. 2": "lusonsinc2"})
    check(text.ascii_upper("x"), {"straße é": "STRAßE é"})
    check(
        text.is_digits("x"),
        {"007": True, "7\n": False, "٣": False, "": False, "1.0": False},
    )
    check(text.is_null_or_not_in("x", ["a"]), {"a": False, "A": True, None: True})
    check(text.entry_count("x"), {None: 1, "": 1, "a,,a,": 4})


def test_printed_length_counts_sign_and_digits(check):
    expected = {Decimal(0): 1, Decimal(-1234567): 8, Decimal(10**20): 21}
    check(numbers.printed_length(F.col("x")), expected)


def test_invalid_durations_become_null(check):
    expected = {0.0: 0.0, 2.5: 2.5, -0.1: None, float("inf"): None, float("nan"): None}
    check(numbers.valid_duration(F.col("x")), expected)


def test_validation_statuses_and_colours(check):
    incorrect = verdicts.INCORRECT
    correct = verdicts.CORRECT
    percentages = {
        -0.1: incorrect,
        0.0: correct,
        100.0: correct,
        100.1: incorrect,
        None: incorrect,
    }
    check(verdicts.check_percentage(F.col("x")), percentages)
    check(verdicts.check_length(F.col("x")), {7: correct, 8: "Big value", None: None})
    check(
        verdicts.check_non_negative(F.col("x")),
        {0: correct, -1: "Negative Value", None: None},
    )
    check(
        verdicts.status_colour("x"),
        {correct: "green", None: "green", "Big value": "red"},
    )
