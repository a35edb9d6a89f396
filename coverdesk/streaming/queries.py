"""Entry points for the streaming jobs.

Each job processes all available input and returns the current state of its output table. Calling
it again with the same `output_dir` resumes where it left off.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from coverdesk.defaults import RUN_TIME
from coverdesk.sinks.folders import resolve_output_folder
from coverdesk.sources.tables import read_table, read_tables
from coverdesk.streaming import devices, requests
from coverdesk.streaming.runner import DEFAULT_BATCHES, StreamJob


def stream_sheet_upsert(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain a live copy of the intake sheet by upserting its stream of row versions."""
    job = StreamJob(resolve_output_folder(spark, output_dir), "sheet_upsert", batches)
    return requests.upsert_sheet_rows(job, job.read(input_dir, "sheet_rows"))


def stream_request_reports(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Publish each pending request's report as soon as the request arrives."""
    job = StreamJob(
        resolve_output_folder(spark, output_dir), "request_reports", batches
    )
    fact_dfs = read_tables(spark, input_dir, "installed_base", "telemetry")
    return requests.append_request_reports(
        job, job.read(input_dir, "requests"), *fact_dfs
    )


def stream_tracker_outcomes(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Update each request's upload status from the tracker call log."""
    job = StreamJob(
        resolve_output_folder(spark, output_dir), "tracker_outcomes", batches
    )
    calls = job.read(input_dir, "tracker_calls")
    return requests.update_upload_status(
        job, calls, read_table(spark, input_dir, "requests")
    )


def stream_telemetry_daily(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally count observed devices and those not under contract, per account and day."""
    job = StreamJob(
        resolve_output_folder(spark, output_dir), "telemetry_daily", batches
    )
    return devices.update_daily_counts(job, job.read(input_dir, "telemetry"))


def stream_collector_spells(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
    run_time: datetime = RUN_TIME,
) -> DataFrame:
    """Sessionize each collector's reporting activity and flag sessions that have ended."""
    job = StreamJob(
        resolve_output_folder(spark, output_dir), "collector_spells", batches
    )
    collections = job.read(input_dir, "telemetry", "appliance_id", "collection_date")
    return devices.update_collector_sessions(job, collections, run_time)


def stream_case_device_readings(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Join incoming cases to incoming readings of the same device within a week before or after."""
    job = StreamJob(
        resolve_output_folder(spark, output_dir), "case_device_readings", batches
    )
    case_columns = "incident_id", "current_serial_number", "incdt_creation_date"
    cases = job.read(input_dir, "support_cases", *case_columns)
    readings = job.read(input_dir, "telemetry", "serial_number", "collection_date")
    return devices.match_cases_to_readings(job, cases, readings)
