"""Tests for reading the intake sheet and updating its stored copy."""

from datetime import date

import pytest

from coverdesk.plans.sheet import edits, queries
from coverdesk.sinks.keyed_table import KeyedTable
from tests.builders import (
    parse_timestamp,
    make_cell,
    make_in_process_row,
    request,
    collect_sorted_rows,
    make_sheet_row,
)


def read_stored_sheet(output):
    return edits.read_active_rows(
        KeyedTable(output / "sheet", edits.STORED_ROWS_SCHEMA, ["row_id"])
    )


def read_stored_cells(output):
    return dict(collect_sorted_rows(read_stored_sheet(output), "row_no", "cells"))


def test_field_value_comes_from_last_matching_cell_of_latest_version(spark, inputs):
    versions = [
        make_sheet_row(
            1,
            make_cell("Notes", "old"),
            make_cell("Status", "old"),
            modified="2024-01-01",
        ),
        make_sheet_row(
            1,
            make_cell("Notes", "hidden"),
            None,
            make_cell(None, "x"),
            make_cell("Notes", None),
        ),
        make_sheet_row(2),
        make_sheet_row(3, make_cell("Status", " 12.0")),
    ]
    result_df = queries.sheet_to_rows(spark, inputs(sheet_rows=versions + versions))
    expected = [(1, "", ""), (2, "", ""), (3, "", " 12.0")]
    assert collect_sorted_rows(result_df, "row_id", "notes", "status") == expected


@pytest.mark.parametrize(
    ("run_date", "days_fetched"),
    [(date(2024, 3, 11), [7, 8, 9, 10, 11, 12]), (date(2024, 3, 13), [12])],
    ids=["monday", "wednesday"],
)
def test_lookback_window_depends_on_weekday(spark, inputs, run_date, days_fetched):
    rows = [
        make_in_process_row(day, "1", modified=f"2024-03-{day:02}")
        for day in range(6, 13)
    ]
    changed_df = queries.sheet_changed_rows(
        spark, inputs(sheet_rows=rows), run_date=run_date
    )
    assert [day for (day,) in collect_sorted_rows(changed_df, "row_id")] == days_fetched


def test_intake_cleans_rows_for_one_analyst_and_rejects_invalid_rows(
    spark, inputs, output
):
    rows = [
        make_in_process_row(
            1, "5.0", make_cell("SAV ID", "12.0,34.0"), make_cell("GU ID", "1, 2,,1")
        ),
        make_in_process_row(2, "6", analyst="bo"),
        make_in_process_row(3, "TBD"),
        make_in_process_row(4, "1" * 19),
    ]
    input_dir = inputs(sheet_rows=rows)
    intake_df = queries.sheet_intake(
        spark, input_dir, output_dir=output.path, analyst="ana"
    )
    list_columns = "sav_list", "gu_list", "cav_list"
    assert collect_sorted_rows(intake_df, "request_id", *list_columns) == [
        (5, ["12"], ["1", "2", "", "1"], [""])
    ]
    assert collect_sorted_rows((output / "intake_rejects").read(), "row_id") == [
        (3,),
        (4,),
    ]


def test_rows_with_null_keys_count_toward_tail_limit(spark, inputs):
    values = ["1.0", "2.0", "2", None]
    rows = [
        make_sheet_row(n, make_cell("Any", value)) for n, value in enumerate(values)
    ]
    tail_df = queries.sheet_tail_request_map(
        spark, inputs(sheet_rows=rows), row_count=3
    )
    assert collect_sorted_rows(tail_df) == [("2", 2, 2, 2)]


def test_missing_requests_are_appended_once_with_existing_column_ids(
    spark, inputs, output
):
    existing_cells = [
        make_cell("Request ID", "1.0", 71),
        make_cell("Status", "New", 72),
    ]
    blank_fields = {"ids": None, "id_type": "", "customer_name": " "}

    def insert_missing(*request_ids):
        requests = [request(n, **blank_fields) for n in request_ids]
        input_dir = inputs(
            sheet_rows=[make_sheet_row(5, *existing_cells, row_no=40)],
            requests=requests,
        )
        appended_df = queries.sheet_insert_missing(
            spark, input_dir, output_dir=output.path
        )
        return collect_sorted_rows(appended_df, "row_no", "request_id", "cell_count")

    assert insert_missing(1, 10, 9) == [(41, "9", 4), (42, "10", 4)]
    assert insert_missing(1, 10, 9, 2) == [(43, "2", 4)]
    cells_by_row = read_stored_cells(output)
    assert list(cells_by_row) == [40, 41, 42, 43] and cells_by_row[40] == existing_cells
    assert cells_by_row[41][0] == make_cell("Request ID", "9", 71)
    assert cells_by_row[41][-1] == make_cell("Status", "Validated", 72)


def test_insert_assigned_populates_analyst_on_new_rows(spark, inputs):
    input_dir = inputs(
        sheet_rows=[make_sheet_row(1, make_cell("Request ID", "1"))],
        requests=[
            request(1),
            request(2),
            request(3, assigned_da="bo"),
            request(4),
            request(5),
        ],
    )
    appended_df = queries.sheet_insert_assigned(
        spark, input_dir, cleared_analyst="ana", capacity=2
    )
    expected = [("2", "ana"), ("3", "bo"), ("4", "bo"), ("5", None)]
    assert collect_sorted_rows(appended_df, "request_id", "assigned_da") == expected


def test_update_changes_only_specified_cells_of_last_matching_row(
    spark, inputs, output
):
    key_cell = make_cell("Request ID", "1.0")
    first_status_cell = make_cell("Status", "first of two", 2)
    first_row_cells = [key_cell, make_cell("Uploaded Time", "never", 9)]
    last_row_cells = [
        key_cell,
        first_status_cell,
        None,
        make_cell("Status", "New", 3),
        None,
    ]
    input_dir = inputs(
        sheet_rows=[
            make_sheet_row(1, *first_row_cells),
            make_sheet_row(2, *last_row_cells),
        ],
        requests=[request(1, status="Closed"), request(2, status="Closed")],
    )
    options = {
        "fields": ["Status", "Uploaded Time"],
        "run_time": parse_timestamp("2024-06-01 12:00:00"),
    }
    for _ in range(2):
        result_df = queries.sheet_field_update(
            spark, input_dir, output_dir=output.path, **options
        )
        assert collect_sorted_rows(result_df, "row_id", "updated") == [
            (1, False),
            (2, True),
        ]
        updated_cells = (
            make_cell("Status", "Closed", 3),
            None,
            make_cell("Uploaded Time", "2024-06-01 12:00:00", 9),
        )
        assert read_stored_cells(output) == {
            1: first_row_cells,
            2: [key_cell, first_status_cell, None, *updated_cells],
        }


def test_incremental_update_with_late_versions_matches_full_refresh(
    spark, inputs, output
):
    def make_version(row_id, request_id, modified):
        return make_sheet_row(
            row_id,
            make_cell("Request ID", request_id),
            make_cell("Status", "New"),
            modified=modified,
        )

    requests = [request(1, status="Closed"), request(3, status="Closed")]
    initial_versions = [
        make_version(1, "1", "2024-01-01"),
        make_version(2, "3", "2024-01-01"),
    ]
    for versions in (
        initial_versions,
        [
            *initial_versions,
            make_version(1, "2", "2024-02-01"),
            make_version(3, "3", "2024-02-01"),
        ],
    ):
        input_dir = inputs(sheet_rows=versions, requests=requests)
        result_df = queries.sheet_field_update(spark, input_dir, output_dir=output.path)
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        queries.sheet_field_update(spark, input_dir)
    )
    assert collect_sorted_rows(result_df, "row_id", "status") == [
        (1, "New"),
        (2, "New"),
        (3, "Closed"),
    ]


def test_source_row_replaces_its_placeholder(spark, inputs, output):
    rows = [make_sheet_row(n, make_cell("Request ID", f"{n}.0")) for n in (1, 2)]
    for source_rows in (rows[:1], rows):
        input_dir = inputs(
            sheet_rows=source_rows, requests=[request(1), request(2), request(3)]
        )
        appended_df = queries.sheet_insert_missing(
            spark, input_dir, output_dir=output.path
        )
    assert collect_sorted_rows(appended_df) == []
    assert collect_sorted_rows(read_stored_sheet(output), "row_no", "row_id") == [
        (1, 1),
        (2, 2),
        (3, -2),
    ]


def test_update_rejects_field_missing_from_tracker(spark, inputs):
    with pytest.raises(ValueError, match="Notes"):
        queries.sheet_field_update(spark, inputs(), fields=["Notes"])
