"""Tests for boundary conditions in support case statistics."""

from datetime import date

from coverdesk.plans.cases import queries
from tests.builders import (
    parse_timestamp,
    make_support_case,
    make_reading,
    collect_sorted_rows,
)


def test_incidents_are_deduplicated_by_latest_extract(spark, inputs):
    hours = [0.0, 10.0, 10.0, 30.0, float("nan"), -1.0]
    extract_fields = {"data_extracted_date": parse_timestamp("2024-02-01")}
    latest = [
        make_support_case(n, final_time_to_resolution=h, flag="GU", **extract_fields)
        for n, h in enumerate(hours)
    ]
    superseded = [
        make_support_case(0, final_time_to_resolution=99.0, flag="CAV"),
        make_support_case(
            0, final_time_to_resolution=99.0, flag="SAV", **extract_fields
        ),
    ]
    stats_df = queries.case_resolution_stats(
        spark, inputs(support_cases=latest + superseded)
    )
    [(*values, p90)] = collect_sorted_rows(stats_df)
    assert values == [None, None, None, 6, 6, 4, 12.5, 10.0] and round(p90, 9) == 24


def test_backlog_fills_date_gaps_and_ends_before_run_date(spark, inputs):
    cases = [
        make_support_case(
            1, "2024-01-01 23:59:59", closed_date=parse_timestamp("2024-01-03")
        ),
        make_support_case(2, "2024-01-01", closed_date=parse_timestamp("2024-01-05")),
        make_support_case(
            3, "2023-12-30 10:00:00", closed_date=parse_timestamp("2023-12-30 09:00:00")
        ),
        make_support_case(4, "2024-01-05", tech_name="Later"),
    ]
    source_dir = inputs(support_cases=cases)
    backlog_df = queries.open_case_backlog(spark, source_dir, run_date=date(2024, 1, 5))
    daily_counts = [
        (day.day, *counts) for _, day, *counts in collect_sorted_rows(backlog_df)
    ]
    assert daily_counts == [(1, 2, 0, 2), (2, 0, 0, 2), (3, 0, 1, 1), (4, 0, 0, 1)]


def test_as_of_join_includes_reading_at_case_open_time(spark, inputs):
    readings = [
        make_reading("A", "2024-01-01", "ACTIVE"),
        make_reading("a ", "2024-02-01"),
    ]
    open_times = ["2023-12-31", "2024-01-31 23:59:59", "2024-02-01", None]
    cases = [
        make_support_case(n, opened_at, current_serial_number=" a")
        for n, opened_at in enumerate(open_times)
    ]
    source_dir = inputs(support_cases=cases, telemetry=readings)
    result_df = queries.cases_on_uncovered_devices(spark, source_dir)
    assert collect_sorted_rows(result_df) == [
        (
            2,
            "A",
            parse_timestamp("2024-02-01"),
            parse_timestamp("2024-02-01"),
            None,
            None,
        )
    ]
