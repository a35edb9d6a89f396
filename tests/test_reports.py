"""Tests for report run outputs, write order and restart behavior."""

from datetime import date
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from coverdesk.functions.lines import ANNUAL_AMOUNT, ANNUALIZED_AMOUNT
from coverdesk.operators.frames import frame_from_rows
from coverdesk.plans.reports import backup, coverage_run, queries
from coverdesk.plans.reports.publishing import PUBLISHED_COLUMNS, PUBLISHED_TABLES
from coverdesk.sinks.folders import Folder
from coverdesk.sources.schemas import REQUESTS_SCHEMA, build_schema
from coverdesk.sources.tables import read_table, get_table_path
from tests.builders import (
    parse_timestamp,
    make_support_case,
    get_parquet_mtimes,
    make_asset_line,
    make_in_process_row,
    make_reading,
    request,
    collect_sorted_rows,
    write_rows,
)
from tests.running import NO_BROADCAST_CONF, count_input_rows, count_shuffled_rows


def make_tracker_call(
    call_id, request_id, http_status, called_at="2024-03-04 10:00:00"
):
    ids = {"call_id": call_id, "request_id": request_id}
    return ids | {"http_status": http_status, "called_at": parse_timestamp(called_at)}


SAMPLE_DAY_TABLES = {
    "sheet_rows": [make_in_process_row(n, f"{n}.0") for n in (1, 2, 3, 9)],
    "requests": [
        request(1, "1"),
        request(2, "2, 2,"),
        request(3, "TBD"),
        request(4, "1"),
    ],
    "installed_base": [
        make_asset_line("1"),
        make_asset_line("1"),
        make_asset_line("2"),
    ],
    "asset_coverage": [make_asset_line("1", asset_list_amount=5)],
    "telemetry": [make_reading("A", "2024-01-01")],
    "tracker_calls": [
        make_tracker_call(1, 1, 200),
        make_tracker_call(2, 2, 200),
        make_tracker_call(3, 2, None),
    ],
}
EXPECTED_DAY_SUMMARY = [
    (1, 4, 2, 1, 0, 1, 0, 0, 0, "Prime", "Closed"),
    (2, 8, 1, 0, 0, 0, 0, 0, 0, "Lite", "On Hold"),
    (3, 12, 0, 0, 0, 0, 0, 0, 0, "No Report", "Validated"),
]


def test_daily_run_resumes_after_failure(spark, inputs, output, caplog):
    input_dir = inputs(**SAMPLE_DAY_TABLES)
    with open(get_table_path(input_dir, "telemetry"), "w") as corrupt_file:
        corrupt_file.write("a load that was cut off, made up for this test")
    with pytest.raises(Exception, match="telemetry"):
        queries.account_report_run(spark, input_dir, output_dir=output.path)
    assert not (output / "published_requests").exists()
    installed_base_mtimes = get_parquet_mtimes(output / "published_installed_base")
    assert installed_base_mtimes

    updated_input_dir = inputs(
        **SAMPLE_DAY_TABLES | {"sheet_rows": [make_in_process_row(4, "4")]}
    )
    summary_df = queries.account_report_run(
        spark, updated_input_dir, output_dir=output.path
    )
    assert collect_sorted_rows(summary_df) == EXPECTED_DAY_SUMMARY
    assert (
        get_parquet_mtimes(output / "published_installed_base") == installed_base_mtimes
    )
    assert "ALERT" in caplog.text and not (output / "published_support_cases").exists()
    assert collect_sorted_rows(
        (output / "published_quality").read(), "request_id", "colour"
    ) == [(1, "red")]
    columns = (output / "published_telemetry").read().columns
    key_columns = ["report_key", "request_id"]
    run_columns = ["run_date", "run_id"]
    assert columns == [*key_columns, *PUBLISHED_COLUMNS["telemetry"], *run_columns]

    output_mtimes = get_parquet_mtimes(output)
    input_dir_with_case = inputs(
        **SAMPLE_DAY_TABLES | {"support_cases": [make_support_case(1)]}
    )
    summary_df = queries.account_report_run(
        spark, input_dir_with_case, output_dir=output.path
    )
    assert collect_sorted_rows(summary_df) == EXPECTED_DAY_SUMMARY
    assert (
        get_parquet_mtimes(output) == output_mtimes
        and "skipped support_cases" in caplog.text
    )
    step_outcomes = dict(
        collect_sorted_rows(
            spark.read.json((output / "run_log").path), "step", "outcome"
        )
    )
    assert len(step_outcomes) == 9 and (
        step_outcomes["support_cases"],
        step_outcomes["requests"],
    ) == ("empty", "written")


def test_same_day_runs_process_only_remaining_requests(spark, inputs, output):
    sheet_rows = [
        make_in_process_row(1, "1"),
        make_in_process_row(2, "2", analyst="bo"),
    ]
    input_dir = inputs(**SAMPLE_DAY_TABLES | {"sheet_rows": sheet_rows})
    for run_id, analyst, expected_ids in [
        ("bo", "bo", [2]),
        ("noon", None, [1]),
        ("night", None, []),
    ]:
        options = {"output_dir": output.path, "run_id": run_id, "analyst": analyst}
        summary_df = queries.account_report_run(spark, input_dir, **options)
        assert collect_sorted_rows(summary_df) == [
            EXPECTED_DAY_SUMMARY[n - 1] for n in expected_ids
        ]
    published_df = (output / "published_installed_base").read()
    assert collect_sorted_rows(published_df, "request_id", "run_id") == [
        (1, "noon"),
        (1, "noon"),
        (2, "bo"),
    ]


def test_restarting_completed_run_reads_no_rows(spark, inputs, output):
    run_report = partial(
        queries.account_report_run,
        spark,
        inputs(**SAMPLE_DAY_TABLES),
        output_dir=output.path,
    )
    assert count_input_rows(spark, run_report) > 0
    assert count_input_rows(spark, run_report) == 0


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["broadcast", "shuffled"]
)
def test_quality_table_handles_nulls_and_duplicates(
    spark, inputs, output, configure, settings
):
    configure(settings)
    priced_line = make_asset_line(
        "1", default_service_list_price_usd=-1, contract_line_end_quarter="2025Q1"
    )
    input_dir = inputs(
        sheet_rows=[make_in_process_row(n, str(n)) for n in (1, 2, 3)],
        requests=[request(1), request(1), request(2, "2"), request(3, None)],
        installed_base=[
            priced_line,
            priced_line,
            make_asset_line(None),
            make_asset_line("2", None),
        ],
        asset_coverage=[
            make_asset_line("1", asset_list_amount=5),
            make_asset_line("2"),
            make_asset_line(None),
        ],
    )
    summary_df = queries.account_report_run(spark, input_dir, output_dir=output.path)
    assert collect_sorted_rows(summary_df, "request_id", "installed_base_rows") == [
        (1, 4),
        (1, 4),
        (2, 0),
        (3, 0),
    ]
    expected_df = queries.report_qa_table(spark, input_dir)
    stored_rows = collect_sorted_rows(
        (output / "published_quality").read(), *expected_df.columns
    )
    assert len(stored_rows) == 3 and stored_rows == collect_sorted_rows(expected_df)


def test_published_rows_are_clustered_and_sorted_by_request_id(
    spark, sample_dir, output, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    queries.publish_installed_base(spark, sample_dir, output_dir=output.path)
    ids_per_file = [
        pq.read_table(path)["request_id"].to_pylist()
        for path in get_parquet_mtimes(output)
    ]
    assert len(ids_per_file) > 1 and all(ids == sorted(ids) for ids in ids_per_file)
    assert sum(len(set(ids)) for ids in ids_per_file) == len(set().union(*ids_per_file))


def test_daily_run_without_pending_requests_writes_nothing(spark, inputs, output):
    input_dir = inputs(**SAMPLE_DAY_TABLES | {"requests": [request(1, oa_url="done")]})
    assert (
        collect_sorted_rows(
            queries.account_report_run(spark, input_dir, output_dir=output.path)
        )
        == []
    )
    assert not get_parquet_mtimes(output)


def test_publish_appends_once_per_run_date(spark, inputs, output):
    input_dir = inputs(**SAMPLE_DAY_TABLES)
    for day in (5, 6, 6):
        queries.publish_coverage(
            spark, input_dir, output_dir=output.path, run_date=date(2024, 3, day)
        )
    published_df = (output / "published_asset_coverage").read()
    assert collect_sorted_rows(published_df, F.day("run_date"), "request_id") == [
        (5, 1),
        (5, 4),
        (6, 1),
        (6, 4),
    ]


def test_cross_type_matches_are_limited_to_requested_accounts(spark, inputs):
    input_dir = inputs(
        requests=[request(1, "7"), request(2, "7", "GU ID")],
        installed_base=[
            make_asset_line("7", "GU", asset_list_amount=3),
            make_asset_line("7", "CAV"),
        ],
    )
    assert collect_sorted_rows(queries.service_list_price(spark, input_dir)) == [
        (1, 1, 0.0),
        (2, 1, 0.0),
    ]
    assert collect_sorted_rows(queries.cross_type_attachments(spark, input_dir)) == [
        (1, "7", "GU", "SAV", 1, 3.0)
    ]


def test_party_id_matches_only_gu_cases(spark, inputs):
    input_dir = inputs(
        requests=[request(1, "55", "CR Party ID"), request(2, "1", "GU ID")],
        support_cases=[
            make_support_case(
                1, flag="GU", party_id=55, bug_cnt="1.0", max_severity_int=2**40
            ),
            make_support_case(2, flag="SAV", party_id=55),
        ],
    )
    columns = "request_id", "id", "bug_cnt", "max_severity_int", "creation_date"
    assert collect_sorted_rows(queries.publish_cases(spark, input_dir), *columns) == [
        (1, "55", 1.0, 0, "3500-01-01"),
        (2, "1", 1.0, 0, "3500-01-01"),
    ]


def test_attributes_and_qa_handle_zero_totals_and_tied_renewals(spark, inputs):
    def make_renewal(quarter, amount):
        return make_asset_line(
            "1", contract_line_end_quarter=quarter, **{ANNUAL_AMOUNT: amount}
        )

    input_dir = inputs(
        requests=[request(n, str(n)) for n in (1, 2, 3)],
        asset_coverage=[
            make_asset_line("1"),
            make_asset_line("2", asset_list_amount=5),
            make_asset_line("2", coverage=None, asset_list_amount=-5),
            make_asset_line("3", coverage="Covered", asset_list_amount=1),
        ],
        installed_base=[
            make_renewal("2025Q2", 4),
            make_renewal("2025Q1", 4),
            make_renewal(None, 9),
        ],
    )
    attributes_df = queries.ib_attributes(spark, input_dir)
    assert collect_sorted_rows(attributes_df) == [
        (1, 0, 0, "2025Q1"),
        (2, 5, None, None),
    ]
    check_columns = "coverage_check", "renewal_check", "list_price_check", "colour"
    assert collect_sorted_rows(
        queries.report_qa_table(spark, input_dir), *check_columns
    ) == [
        ("Correct", "Correct", "Correct", "green"),
        ("Incorrect", "Empty Value", None, "red"),
    ]
    assert collect_sorted_rows(queries.report_qa_gaps(spark, input_dir)) == [
        (3, None, 0, 1, "No IB data")
    ]


def test_upgrade_values_round_half_to_even_before_length_check(spark, inputs):
    prices = {ANNUALIZED_AMOUNT: -2.5, "success_tracks_pricing_l2": 9999999.5}
    input_dir = inputs(
        requests=[request(1)],
        installed_base=[
            make_asset_line(product_id="P", adjusted_category="Mid", **prices)
        ],
        asset_coverage=[make_asset_line()],
    )
    assert collect_sorted_rows(queries.upgrade_eligible_value(spark, input_dir)) == [
        (1, -2, 2, 10_000_000, 8)
    ]
    for limit, expected in [(8, "Big value"), (9, "Correct")]:
        qa_df = queries.report_qa_table(spark, input_dir, length_limit=limit)
        assert collect_sorted_rows(qa_df, "level2_length_check") == [(expected,)]


def test_tracker_update_preserves_other_request_columns(spark, inputs, output):
    input_dir = inputs(
        requests=[request(1, comments="urgent")], installed_base=[make_asset_line()]
    )
    for _ in range(2):
        queries.tracker_update(
            spark, input_dir, output_dir=output.path, user="kim", link_prefix="r/"
        )
    published_df = (output / "published_requests").read()
    assert set(REQUESTS_SCHEMA.names) <= set(published_df.columns)
    assert collect_sorted_rows(published_df, "comments", "assigned_da", "oa_url") == [
        ("urgent", "kim", "r/4")
    ]


def test_close_out_is_idempotent_and_updates_only_requests_with_calls(
    spark, inputs, output
):
    calls = [
        make_tracker_call(1, 1, 500),
        make_tracker_call(2, 1, 299),
        make_tracker_call(2, 1, 299),
        make_tracker_call(9, 2, 200, "2024-03-01"),
    ]
    requests = [
        request(n, status="On Hold", uploaded_time="earlier") for n in (1, 2, 3)
    ]
    input_dir = inputs(
        requests=requests,
        tracker_calls=[
            *calls,
            make_tracker_call(3, 2, 300),
            make_tracker_call(4, 99, 200),
        ],
    )
    input_dir_without_calls = inputs(requests=requests)
    for folder in (input_dir, input_dir, input_dir_without_calls):
        assert collect_sorted_rows(
            queries.tracker_close_out(spark, folder, output_dir=output.path)
        ) == [
            (1, "Closed", "2024-03-04 10:00:00", 2),
            (2, "On Hold", "", 2),
            (3, "On Hold", "earlier", 0),
        ]
    unchanged_columns = [
        name
        for name in REQUESTS_SCHEMA.names
        if name not in ("status", "uploaded_time")
    ]
    source_rows = collect_sorted_rows(
        read_table(spark, input_dir, "requests"), *unchanged_columns
    )
    tracker_folder = output / "tracker"
    initial_df, updated_df, *later_dfs = (
        (tracker_folder / name).read(REQUESTS_SCHEMA) for name in tracker_folder.names()
    )
    assert (
        collect_sorted_rows(initial_df, *unchanged_columns) == source_rows
        and collect_sorted_rows(updated_df, *unchanged_columns) == source_rows[:2]
    )
    assert all(change_df.isEmpty() for change_df in later_dfs)
    assert collect_sorted_rows((output / "not_uploaded").read(), "request_id") == [(2,)]


def test_coverage_rerun_overwrites_extracts_and_inserts_only_new_serials(
    spark, inputs, output
):
    def run_report(products, serials):
        input_dir = inputs(
            requests=[request(1, customer_name="A & B Ltd")],
            installed_base=[
                make_asset_line(coverage="NOT COVERED", product_id=p) for p in products
            ],
            support_cases=[
                make_support_case(n, current_serial_number=s)
                for n, s in enumerate(serials)
            ],
        )
        return queries.coverage_report_run(
            spark, input_dir, output_dir=output.path, link_prefix="r/"
        )

    run_report(["old"], ["S1", " s1", "N/A"])
    assert collect_sorted_rows(run_report(["new"], ["S1", "S2"])) == [
        (1, 1, 0.0, 0, 0, 2, "r/A&BLtd")
    ]
    extract_df = coverage_run.read_extract(output, "uncovered")
    assert collect_sorted_rows(extract_df.where("request_id = 1"), "product_id") == [
        ("new",)
    ]
    assert collect_sorted_rows((output / "case_serials").read()) == [
        (1, "S1", 1),
        (1, "S2", 2),
    ]


def test_backup_reports_failed_table_and_retry_skips_completed_tables(
    spark, rough_dir, output
):
    valid_source = Folder(spark, get_table_path(rough_dir, "installed_base"))
    late_source = output / "late.parquet"
    pairs = [
        backup.TablePair("lines", valid_source, output / "a"),
        backup.TablePair("late", late_source, output / "b"),
    ]
    with pytest.raises(backup.BackupError, match="could not back up late"):
        backup.write_snapshots(spark, pairs, date(2024, 3, 5))
    backup_mtimes = get_parquet_mtimes(output / "a")

    write_rows(late_source.path, "requests", [])
    backup.write_snapshots(spark, pairs, date(2024, 3, 5))
    assert get_parquet_mtimes(output / "a") == backup_mtimes
    snapshot_df = (output / "a").read().drop("snapshot_date")
    assert snapshot_df.dtypes == valid_source.read().dtypes and collect_sorted_rows(
        snapshot_df
    ) == collect_sorted_rows(valid_source.read())
    sizes = collect_sorted_rows(
        backup.get_snapshot_sizes(spark, pairs), "table_name", "rows_inserted"
    )
    assert sizes == [("late", 0), ("lines", snapshot_df.count())]


def test_daily_run_output_can_be_backed_up(spark, sample_dir, output):
    published_dir = (output / "published").path
    backup_dir = (output / "backups").path
    summary_df = queries.account_report_run(spark, sample_dir, output_dir=published_dir)
    sizes_df = queries.back_up_tables(spark, published_dir, output_dir=backup_dir)
    inserted_counts = dict(collect_sorted_rows(sizes_df, "table_name", "rows_inserted"))
    assert set(inserted_counts) == set(PUBLISHED_TABLES)
    assert inserted_counts["published_requests"] == summary_df.count()
    assert (
        inserted_counts["published_telemetry"]
        == summary_df.agg(F.sum("telemetry_rows")).first()[0]
    )


def test_backup_check_detects_differences_but_ignores_row_order(spark, output):
    original_rows = [{"customer_id": "1"}, {"customer_id": "2"}, {}]
    modified_tables = {
        "reordered": original_rows[::-1],
        "repeated": [*original_rows, {}],
        "retyped": original_rows,
        "shifted": [{"customer_id": "1"}, {"cx_usecase_name": "2"}, {}],
    }
    source_folder = output / "tables"
    backup_folder = output / "backups"
    for name in modified_tables:
        write_rows((source_folder / name).path, "lifecycle_stages", original_rows)
    queries.back_up_tables(
        spark,
        source_folder.path,
        output_dir=backup_folder.path,
        pairs=list(modified_tables),
    )
    for name, rows in (modified_tables | {"unsaved": original_rows}).items():
        write_rows((source_folder / name).path, "lifecycle_stages", rows)
    write_rows((source_folder / "retyped").path, "ea_details", [])
    output_mtimes = get_parquet_mtimes(output)
    pairs = backup.parse_table_pairs(
        spark, source_folder.names(), source_folder.path, backup_folder.path
    )
    comparison_df = backup.compare_snapshots(spark, pairs, date(2024, 3, 5))
    assert collect_sorted_rows(comparison_df.drop("snapshot_date")) == [
        ("reordered", 3, 3, 0, 0, True, True),
        ("repeated", 4, 3, 1, 0, False, True),
        ("retyped", 0, 3, 0, 3, False, False),
        ("shifted", 3, 3, 1, 1, False, True),
        ("unsaved", 3, 0, 3, 0, False, False),
    ]
    with pytest.raises(
        backup.BackupError, match=r"from repeated \(1 rows missing, 0 extra\)$"
    ):
        queries.check_backups(
            spark,
            source_folder.path,
            backup_dir=backup_folder.path,
            pairs=list(modified_tables)[:2],
        )
    assert get_parquet_mtimes(output) == output_mtimes


def make_table_with_snapshots(output, source_df, *snapshot_dfs):
    """Write a source table and its backup snapshots; return the table pairs and snapshot dates."""
    pair = backup.TablePair("lines", output / "lines", output / "lines_bkp")
    source_df.write.parquet(pair.source.path)
    snapshot_dates = [date(2024, 3, 1 + offset) for offset in range(len(snapshot_dfs))]
    for snapshot_date, snapshot_df in zip(snapshot_dates, snapshot_dfs, strict=True):
        pair.snapshots.append(snapshot_df, snapshot_date, keep_empty=True)
    return [pair], snapshot_dates


def test_backup_check_scans_source_and_each_snapshot_once(spark, output):
    source_df = spark.range(1000)
    pairs, snapshot_dates = make_table_with_snapshots(
        output, source_df, spark.range(1, 1001), source_df, spark.range(2, 1002)
    )
    for dates_to_check in (snapshot_dates[:1], snapshot_dates):
        rows_read = count_input_rows(
            spark, partial(backup.compare_snapshots, spark, pairs, *dates_to_check)
        )
        assert rows_read // 1000 == 1 + len(dates_to_check)
    assert (
        count_shuffled_rows(
            spark, lambda: backup.compare_snapshots(spark, pairs, snapshot_dates[1])
        )
        < 1000
    )


def test_snapshot_comparison_handles_nulls_duplicates_and_empty_snapshots(
    spark, output
):
    def make_df(*values):
        return frame_from_rows(
            spark, [(value,) for value in values], build_schema(hours=DoubleType())
        )

    nan = float("nan")
    snapshot_dfs = (
        make_df(1, nan, 1, None),
        make_df(None, None, 1, 1),
        make_df(),
        make_df(1, 1, 1, nan),
    )
    pairs, snapshot_dates = make_table_with_snapshots(
        output, make_df(None, nan, 1, 1), *snapshot_dfs
    )
    comparison_df = backup.compare_snapshots(
        spark, pairs, *snapshot_dates, date(2024, 4, 1)
    )
    assert [row[2:] for row in collect_sorted_rows(comparison_df)] == [
        (4, 4, 0, 0, True, True),
        (4, 4, 1, 1, False, True),
        (4, 0, 4, 0, False, True),
        (4, 4, 1, 1, False, True),
        (4, 0, 4, 0, False, False),
    ]
