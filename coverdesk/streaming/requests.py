"""Streaming jobs for the intake sheet, request reports and tracker upload status."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.numbers import sum_or_zero
from coverdesk.operators.frames import cast_decimals_to_double, union_all
from coverdesk.operators.groups import last_per_key
from coverdesk.operators.joins import join_aggregates
from coverdesk.operators.parallel import run_concurrently
from coverdesk.plans.reports import tracker
from coverdesk.plans.reports.attachment import (
    build_links_by_account,
    build_request_lookup,
)
from coverdesk.plans.reports.publishing import cluster_by_request, build_report_rows
from coverdesk.plans.requests.selection import filter_pending
from coverdesk.plans.sheet.cells import field_columns, request_key
from coverdesk.sinks.append_table import AppendTable
from coverdesk.sinks.buckets import BucketedCopy
from coverdesk.sinks.folders import materialized
from coverdesk.sinks.keyed_table import KeyedTable
from coverdesk.sources.schemas import BIGINT, DOUBLE, TEXT, TIMESTAMP, build_schema
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS, with_account_keys
from coverdesk.streaming.history import EventHistory
from coverdesk.streaming.runner import StreamJob

REPORT_SUMMARY_SCHEMA = build_schema(
    request_id=BIGINT,
    installed_base_rows=BIGINT,
    telemetry_rows=BIGINT,
    asset_value=DOUBLE,
    package_type=TEXT,
)
UPLOAD_STATUS_SCHEMA = build_schema(
    request_id=BIGINT,
    attempts=BIGINT,
    failures=BIGINT,
    last_called_at=TIMESTAMP,
    last_call_id=BIGINT,
    status=TEXT,
    first_success_at=TIMESTAMP,
)


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    payload = F.struct(*versions.drop("row_id", "first_modified_at").columns)
    latest_df = versions.groupBy("row_id").agg(
        F.min("first_modified_at").alias("first_modified_at"),
        F.max_by(payload, "modified_at").alias("newest"),
    )
    return latest_df.select("row_id", "first_modified_at", "newest.*")


def upsert_sheet_rows(job: StreamJob, versions: DataFrame) -> DataFrame:
    """Upsert the latest version of each row into `live_sheet`, regardless of arrival order."""
    updates_df = versions.select(
        "row_id",
        "row_no",
        "modified_at",
        F.col("modified_at").alias("first_modified_at"),
        request_key(),
        *field_columns("Status", "OP Status", "Assigned DA"),
    )
    sheet_table = KeyedTable(job.output / "live_sheet", updates_df.schema, ["row_id"])
    job.drain(
        updates_df,
        lambda batch_df, batch_id: sheet_table.merge(
            batch_df, _get_latest_versions, batch_id
        ),
    )
    return sheet_table.read()


def _summarize_reports(
    requests: DataFrame, lines: DataFrame, readings: DataFrame
) -> DataFrame:
    """Compute each request's row counts, asset value and package type from its report rows."""
    input_dfs = [
        requests.select("request_id"),
        lines.select("request_id", "asset_list_amount", F.lit(1).alias("line")),
        readings.select("request_id", F.lit(1).alias("reading")),
    ]
    return cast_decimals_to_double(
        union_all(input_dfs)
        .groupBy("request_id")
        .agg(
            F.count("line").alias("installed_base_rows"),
            F.count("reading").alias("telemetry_rows"),
            sum_or_zero("asset_list_amount").alias("asset_value"),
        )
        .withColumn("package_type", tracker.package_type())
    )


def append_request_reports(
    job: StreamJob, requests: DataFrame, installed_base: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Append each incoming pending request's rows to `live_installed_base` and `live_telemetry`.

    The summary is upserted into `live_reports` after both writes complete. A report covers only the
    accounts listed on its own request, so it is independent of other requests in the batch.
    Requests that were already reported are skipped. The fact tables are bucketed by account once
    per run, and each micro-batch reads only the buckets for its accounts.
    """
    bucketed_facts = {
        table: BucketedCopy(with_account_keys(df, table), ACCOUNT_KEY_COLUMNS)
        for table, df in {
            "installed_base": installed_base,
            "telemetry": telemetry,
        }.items()
    }
    summary_table = KeyedTable(
        job.output / "live_reports", REPORT_SUMMARY_SCHEMA, ["request_id"]
    )

    def publish_reports(new_requests: DataFrame, batch_id: int) -> None:
        links = build_links_by_account(new_requests)
        request_lookup = build_request_lookup(links)

        def write_report_rows(table: str) -> DataFrame:
            report_df = build_report_rows(
                table, bucketed_facts[table].around(links), request_lookup
            )
            target_table = AppendTable(job.output / f"live_{table}", "batch")
            target_table.append(cluster_by_request(report_df), batch_id)
            return target_table.read_run(batch_id, report_df.schema)

        lines, readings = run_concurrently(
            job.output.spark, write_report_rows, bucketed_facts
        )
        summary_table.upsert(
            _summarize_reports(new_requests, lines, readings), batch_id
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        unreported_df = batch_df.join(
            summary_table.read_keys(batch_df), "request_id", "left_anti"
        )
        with materialized(
            last_per_key(unreported_df, ["request_id"], ["modified"])
        ) as new_requests:
            publish_reports(new_requests, batch_id)

    job.drain(filter_pending(requests), process_batch)
    return summary_table.read()


def _calls_to_statuses(calls: DataFrame) -> DataFrame:
    """Convert each call to a single-attempt upload status row."""
    succeeded = tracker.call_succeeded()
    return calls.select(
        "request_id",
        F.lit(1).alias("attempts"),
        (~succeeded).cast("int").alias("failures"),
        F.col("called_at").alias("last_called_at"),
        F.col("call_id").alias("last_call_id"),
        F.when(succeeded, tracker.CLOSED).otherwise(tracker.ON_HOLD).alias("status"),
        F.when(succeeded, F.col("called_at")).alias("first_success_at"),
    )


def _merge_statuses(statuses: DataFrame) -> DataFrame:
    merged_df = statuses.groupBy("request_id").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("failures").alias("failures"),
        F.max(F.struct("last_called_at", "last_call_id", "status")).alias("last"),
        F.min("first_success_at").alias("first_success_at"),
    )
    return merged_df.select("*", "last.*")


def update_upload_status(
    job: StreamJob, calls: DataFrame, requests: DataFrame
) -> DataFrame:
    """Update each request's row in `upload_status`, quarantining calls for unknown requests.

    Duplicate deliveries of a call are counted once.
    """
    history = EventHistory(job.output / "tracker_call_history", "called_at")
    status_table = KeyedTable(
        job.output / "upload_status", UPLOAD_STATUS_SCHEMA, ["request_id"]
    )
    quarantine_table = AppendTable(job.output / "tracker_calls_quarantine", "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        matched_requests = requests.join(
            batch_df.select("request_id").distinct(), "request_id", "left_semi"
        )
        known_requests = matched_requests.select(
            "request_id", F.lit(True).alias("known")
        )
        new_calls = history.add_unseen(batch_df, batch_id)
        with materialized(
            join_aggregates(new_calls, known_requests, ["request_id"], "left")
        ) as flagged_calls:
            quarantine_table.append(
                flagged_calls.where(F.isnull("known")).select(*calls.columns), batch_id
            )
            status_table.merge(
                _calls_to_statuses(flagged_calls.where("known")),
                _merge_statuses,
                batch_id,
            )

    job.drain(calls, process_batch)
    return status_table.read().drop("last_call_id")
