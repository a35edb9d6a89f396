"""Entry points for reading and maintaining the intake sheet."""

import logging
from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.defaults import LEAD_ANALYST, RUN_DATE, RUN_TIME
from coverdesk.plans.requests import selection, workload
from coverdesk.plans.sheet import audit, edits, intake, layout
from coverdesk.sinks.append_table import AppendTable
from coverdesk.sinks.folders import materialize, materialized, resolve_output_folder
from coverdesk.sinks.runs import DatedRun, compute_content_hash
from coverdesk.sources.tables import read_table, read_tables

log = logging.getLogger(__name__)

TAIL_ROWS = 4000


def sheet_intake(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str | None = None,
    analyst: str | None = None,
) -> DataFrame:
    """Build a cleaned worklist from recently changed sheet rows, optionally for one analyst.

    Rows with an invalid request id are appended to `intake_rejects` for all analysts. The append
    is idempotent per run date and `run_id`, which defaults to a content hash of the rejected rows.
    """
    in_process = intake.get_in_process_rows(
        read_table(spark, input_dir, "sheet_rows"), run_date
    )
    rejects = AppendTable(resolve_output_folder(spark, output_dir) / "intake_rejects")
    with materialized(intake.find_invalid_rows(in_process)) as invalid_rows:
        if rejects.append(
            invalid_rows,
            DatedRun(run_date, run_id or compute_content_hash(invalid_rows)),
        ):
            log.warning(
                "sheet rows without a usable request id are in %s", rejects.folder.path
            )
    return intake.build_worklist(in_process, analyst)


def pending_requests(
    spark: SparkSession, input_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Join the sheet's worklist to the tracker's pending requests, cleaned for the run."""
    versions, requests = read_tables(spark, input_dir, "sheet_rows", "requests")
    worklist = intake.build_worklist(intake.get_in_process_rows(versions, run_date))
    return selection.look_up_requests(
        worklist, selection.build_worklist_view(selection.filter_pending(requests))
    )


def sheet_lookback_windows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the lookback window and pull size for each day of the sheet's history."""
    return intake.compute_daily_pull_sizes(read_table(spark, input_dir, "sheet_rows"))


def sheet_to_rows(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flatten the sheet's cell arrays into one column per field."""
    return layout.flatten_sheet(read_table(spark, input_dir, "sheet_rows"))


def sheet_changed_rows(
    spark: SparkSession, input_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every sheet row that changed within the lookback window, regardless of status."""
    return intake.get_changed_rows(read_table(spark, input_dir, "sheet_rows"), run_date)


def sheet_tail_rows(
    spark: SparkSession, input_dir: str, *, row_count: int = 100
) -> DataFrame:
    """Return the last rows of the sheet, where new requests are appended."""
    return layout.get_last_rows(
        layout.flatten_sheet(read_table(spark, input_dir, "sheet_rows")), row_count
    )


def sheet_column_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each column title to its current column id, type and position."""
    return layout.build_column_map(read_table(spark, input_dir, "sheet_rows"))


def sheet_row_map(spark: SparkSession, input_dir: str) -> DataFrame:
    """Map each zero-based row position to its row id."""
    return layout.build_row_map(read_table(spark, input_dir, "sheet_rows"))


def sheet_tail_request_map(
    spark: SparkSession, input_dir: str, *, row_count: int = TAIL_ROWS
) -> DataFrame:
    """Map the request ids in the sheet's last rows to their row ids."""
    return layout.build_tail_request_map(
        read_table(spark, input_dir, "sheet_rows"), row_count
    )


def sheet_cell_changes(spark: SparkSession, input_dir: str) -> DataFrame:
    """List every cell edit in the sheet, with the old and the new value."""
    return audit.find_cell_changes(read_table(spark, input_dir, "sheet_rows"))


def sheet_tracker_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the requests that differ between the sheet and the tracker."""
    return audit.find_tracker_drift(
        *read_tables(spark, input_dir, "sheet_rows", "requests")
    )


def sheet_insert_missing(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Idempotently append missing requests to the stored sheet and return the new rows."""
    versions, requests = read_tables(spark, input_dir, "sheet_rows", "requests")
    table = edits.refresh_sheet_copy(resolve_output_folder(spark, output_dir), versions)
    return edits.append_missing_requests(table, requests, run_time)


def sheet_insert_assigned(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_time: datetime = RUN_TIME,
    cleared_analyst: str = LEAD_ANALYST,
    capacity: int = workload.ANALYST_CAPACITY,
) -> DataFrame:
    """Assign queued requests, then append requests missing from the sheet with their analyst."""
    versions, requests = read_tables(spark, input_dir, "sheet_rows", "requests")
    assignments = workload.assign_requests(requests, cleared_analyst, capacity)
    table = edits.refresh_sheet_copy(resolve_output_folder(spark, output_dir), versions)
    assigned_requests = workload.with_assignments(requests, materialize(assignments))
    return edits.append_missing_requests(table, assigned_requests, run_time)


def sheet_field_update(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    fields: Sequence[str] = edits.CLOSING_FIELDS,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Write closed requests' fields back into their rows in the stored copy of the sheet."""
    versions, requests = read_tables(spark, input_dir, "sheet_rows", "requests")
    table = edits.refresh_sheet_copy(resolve_output_folder(spark, output_dir), versions)
    return edits.update_fields(
        table, requests.where(F.col("status") == "Closed"), fields, run_time
    )
