"""Tests for streaming queries with out-of-order data, failures and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from coverdesk.reference_sql import load_sql
from coverdesk.sinks.folders import Folder, materialize
from coverdesk.sources.schemas import SCHEMAS
from coverdesk.sources.tables import get_table_path
from coverdesk.streaming import devices, queries
from tests.builders import (
    parse_timestamp,
    make_support_case,
    make_asset_line,
    make_reading,
    request,
    collect_sorted_rows,
    read_stored_rows,
    write_rows,
)
from tests.comparison import assert_matches_sql
from tests.running import get_largest_task_share

# Maps each stream to its source tables and the last table written in each micro-batch.
STREAMS = {
    "stream_sheet_upsert": (["sheet_rows"], "live_sheet"),
    "stream_request_reports": (["requests"], "live_reports"),
    "stream_tracker_outcomes": (["tracker_calls"], "upload_status"),
    "stream_telemetry_daily": (["telemetry"], "telemetry_daily"),
    "stream_collector_spells": (["telemetry"], "collector_spells"),
    "stream_case_device_readings": (["support_cases", "telemetry"], "case_readings"),
}


def append_source_file(input_dir, table, rows):
    """Write rows to a new Parquet file in the table's directory."""
    table_dir = Path(get_table_path(input_dir, table))
    write_rows(table_dir / f"{len(list(table_dir.glob('*')))}.parquet", table, rows)


@pytest.mark.parametrize("name", STREAMS)
def test_stream_is_exactly_once_with_failures_before_and_after_commit(
    spark, rough_dir, tmp_path, output, monkeypatch, name
):
    source_tables, last_table = STREAMS[name]
    input_dir = str(tmp_path / "input")
    for table in SCHEMAS:
        rows = read_stored_rows(rough_dir, table)
        random.Random(name).shuffle(rows)
        for chunk in [rows[::2], rows[1::2]] if table in source_tables else [rows]:
            append_source_file(input_dir, table, chunk)

    original_move = Folder._move_to
    failure_points = ["after", "before"]

    def move_or_fail(source, target):
        if Path(target.path).parent.name != last_table or not failure_points:
            return original_move(source, target)
        if failure_points.pop(0) == "after":
            original_move(source, target)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(Folder, "_move_to", move_or_fail)
    run_stream = getattr(queries, name)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="stopped for the test"):
            run_stream(spark, input_dir, output_dir=output.path)
    assert_matches_sql(
        run_stream(spark, input_dir, output_dir=output.path), load_sql(name), input_dir
    )


@pytest.mark.parametrize("name", STREAMS)
def test_rerun_after_single_file_source_grows_matches_full_refresh(
    spark, rough_dir, inputs, output, name
):
    rows_by_table = {table: read_stored_rows(rough_dir, table) for table in SCHEMAS}
    input_dir = inputs(**rows_by_table)
    for step in (2, 1):
        for table in STREAMS[name][0]:
            write_rows(
                get_table_path(input_dir, table), table, rows_by_table[table][::step]
            )
        result_df = getattr(queries, name)(
            spark, input_dir, output_dir=output.path, batches=1
        )
    assert_matches_sql(result_df, load_sql(name), input_dir)


def test_request_updated_while_pending_is_reported_once(spark, inputs, output):
    input_dir = inputs(installed_base=[make_asset_line()])
    for comment in ("new", "edited"):
        write_rows(
            get_table_path(input_dir, "requests"),
            "requests",
            [request(1, comments=comment)],
        )
        reports_df = queries.stream_request_reports(
            spark, input_dir, output_dir=output.path
        )
    assert collect_sorted_rows(reports_df, "request_id", "installed_base_rows") == [
        (1, 1)
    ]
    assert (output / "live_installed_base").read().count() == 1


def test_device_join_distributes_skewed_key_and_skips_already_matched_pairs(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "32"})
    events_df = spark.range(1600).selectExpr(
        "'HOT' AS serial",
        "timestamp_seconds(id) AS at",
        "if(id % 2 = 0, id, NULL) AS incident_id",
        "id >= 800 AS is_new",
    )
    matches_df = devices.find_new_matches(materialize(events_df))
    assert matches_df.count() == 800 * 800 - 400 * 400
    assert get_largest_task_share(matches_df) < 0.15


def test_late_reading_merges_two_sessions(spark, tmp_path, output):
    def ingest_and_collect_sessions(*days):
        append_source_file(
            tmp_path,
            "telemetry",
            [make_reading("A", day, appliance_id="C") for day in days],
        )
        sessions_df = queries.stream_collector_spells(
            spark, str(tmp_path), output_dir=output.path
        )
        return collect_sorted_rows(sessions_df.drop("appliance_id"))

    first_ts = parse_timestamp("2024-01-25")
    last_ts = parse_timestamp("2024-02-14")
    separate_sessions = [(first_ts, first_ts, 1, True), (last_ts, last_ts, 1, True)]
    assert ingest_and_collect_sessions("2024-01-25", "2024-02-14") == separate_sessions
    assert ingest_and_collect_sessions("2024-02-01", "2024-02-14") == [
        (first_ts, last_ts, 3, True)
    ]


def test_join_window_includes_exactly_one_week_before_and_after_case(
    spark, tmp_path, output
):
    in_window = "2024-01-03", "2024-01-10", "2024-01-17"
    timestamps = ["2024-01-02 23:59:59.999999", *in_window, "2024-01-17 00:00:01"]
    append_source_file(
        tmp_path,
        "support_cases",
        [make_support_case(1, "2024-01-10", current_serial_number="a")],
    )
    for chunk in (timestamps[:2], timestamps[1:]):
        append_source_file(
            tmp_path, "telemetry", [make_reading("A", ts) for ts in chunk]
        )
    matches_df = queries.stream_case_device_readings(
        spark, str(tmp_path), output_dir=output.path
    )
    expected = [
        (parse_timestamp(timestamps[1]), "before"),
        (parse_timestamp(timestamps[2]), "after"),
        (parse_timestamp(timestamps[3]), "after"),
    ]
    assert collect_sorted_rows(matches_df, "collection_date", "phase") == expected


def test_single_file_is_split_into_batches_and_invalid_readings_are_quarantined(
    spark, inputs, output
):
    valid_readings = [
        make_reading("A", "2024-01-01 01:00:00"),
        make_reading("A", "2024-01-01 02:00:00", "ACTIVE"),
    ]
    invalid_readings = [
        make_reading("n/a", "2024-01-01"),
        make_reading("B", None),
        make_reading("C", "2024-01-01", id=None),
    ]
    input_dir = inputs(telemetry=valid_readings + invalid_readings)
    counts_df = queries.stream_telemetry_daily(
        spark, input_dir, output_dir=output.path, batches=2
    )
    assert collect_sorted_rows(
        counts_df, "reading_count", "device_count", "uncovered_devices"
    ) == [(2, 1, 0)]
    assert (output / "telemetry_daily").names() == ["change=0", "change=1"]
    quarantined_df = (output / "telemetry_quarantine").read()
    assert collect_sorted_rows(quarantined_df, "serial_number") == [
        ("B",),
        ("C",),
        ("n/a",),
    ]
    assert quarantined_df.drop("batch").columns == SCHEMAS["telemetry"].names


def test_calls_for_unknown_requests_are_quarantined_once(spark, inputs, output):
    calls = [
        {"call_id": n, "request_id": n, "called_at": parse_timestamp("2024-03-01")}
        for n in (1, 2, 2, 2)
    ]
    input_dir = inputs(tracker_calls=calls, requests=[request(1)])
    statuses_df = queries.stream_tracker_outcomes(
        spark, input_dir, output_dir=output.path, batches=2
    )
    assert collect_sorted_rows(statuses_df) == [
        (1, 1, 1, parse_timestamp("2024-03-01"), "On Hold", None)
    ]
    assert collect_sorted_rows(
        (output / "tracker_calls_quarantine").read(), "call_id"
    ) == [(2,)]
