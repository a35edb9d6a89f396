"""Update tracker rows with the results of report runs and of the calls that post the reports."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.dates import fill_missing_date, utc_date, format_utc_timestamp
from coverdesk.functions.verdicts import NO_INSTALLED_BASE
from coverdesk.operators.frames import union_all
from coverdesk.plans.reports.attachment import aggregate_by_request
from coverdesk.plans.requests.accounts import report_key
from coverdesk.sinks.folders import Folder
from coverdesk.sinks.keyed_table import KeyedTable
from coverdesk.sources.schemas import BIGINT, REQUESTS_SCHEMA, extend_schema
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS, with_account_keys

NO_REPORT = "No Report"
CLOSED = "Closed"
ON_HOLD = "On Hold"

RUN_UPDATED_COLUMNS = """
    oa_package_type oa_url assigned_da rejected_reason da_assigned_date op_complete_date
    date_created arrival_date
""".split()


def package_type() -> Column:
    """Derive the report type from `installed_base_rows` and `telemetry_rows`; null counts as 0."""
    report_type = F.when(F.col("telemetry_rows") > 0, "Prime").otherwise("Lite")
    return F.when(F.col("installed_base_rows") > 0, report_type).otherwise(NO_REPORT)


def count_report_rows(
    installed_base: DataFrame, telemetry: DataFrame, links: DataFrame
) -> DataFrame:
    """Count `installed_base_rows` and `telemetry_rows` for each request with matching rows."""
    sources = {"installed_base": installed_base, "telemetry": telemetry}
    facts = union_all(
        with_account_keys(df, name).select(*ACCOUNT_KEY_COLUMNS, F.lit(1).alias(name))
        for name, df in sources.items()
    )
    return aggregate_by_request(
        facts, links, {f"{name}_rows": F.count(name) for name in sources}
    )


def apply_run_results(
    requests: DataFrame,
    row_counts: DataFrame,
    user: str,
    run_date: date,
    link_prefix: str,
) -> DataFrame:
    """Return tracker rows updated for the reports produced by `user`, with dates as strings."""
    report_url = F.concat(F.lit(link_prefix), report_key().cast("string"))
    updated = requests.join(row_counts, "request_id", "left").withColumns(
        {
            "oa_package_type": package_type(),
            "oa_url": F.when(package_type() == NO_REPORT, "N/A").otherwise(report_url),
            "assigned_da": F.lit(user),
            "rejected_reason": F.when(
                F.col("status") == "N/A", NO_INSTALLED_BASE
            ).otherwise(""),
            "da_assigned_date": F.lit(str(run_date)),
            "op_complete_date": F.lit(str(run_date)),
            "date_created": fill_missing_date(utc_date("date_created")),
            "arrival_date": fill_missing_date(F.col("arrival_date")),
        }
    )
    return updated.select(report_key(), *requests.columns)


def build_post_payloads(tracker_rows: DataFrame) -> DataFrame:
    """Build the JSON `body` to post to the tracker for each request's completed report."""
    fields = F.col("oa_url").alias("opUrl"), F.col("oa_package_type").alias(
        "oaPackageType"
    )
    return tracker_rows.select("request_id", F.to_json(F.struct(*fields)).alias("body"))


def call_succeeded() -> Column:
    """Return whether a tracker call got a 2xx status. A missing response counts as a failure."""
    return F.coalesce(F.col("http_status").between(200, 299), F.lit(False))


def summarize_call_outcomes(tracker_calls: DataFrame) -> DataFrame:
    """Aggregate calls per request: total `attempts`, plus the latest `called_at` and `posted`."""
    latest_call = F.max(
        F.struct("called_at", "call_id", call_succeeded().alias("posted"))
    )
    return (
        tracker_calls.select("request_id", "call_id", "called_at", "http_status")
        .distinct()
        .groupBy("request_id")
        .agg(F.count("*").alias("attempts"), latest_call.alias("latest"))
        .select("request_id", "attempts", "latest.called_at", "latest.posted")
    )


def apply_call_outcomes(tracker_rows: DataFrame, tracker_calls: DataFrame) -> DataFrame:
    """Close each request if its latest call succeeded, or put it on hold if that call failed.

    Adds `attempts`. Requests without calls are unchanged; calls for unknown requests are ignored.
    """
    posted = F.col("posted")
    outcomes = tracker_rows.join(
        summarize_call_outcomes(tracker_calls), "request_id", "left"
    )
    return outcomes.withColumns(
        {
            "status": F.when(posted, CLOSED)
            .when(~posted, ON_HOLD)
            .otherwise(F.col("status")),
            "uploaded_time": F.when(posted, format_utc_timestamp("called_at"))
            .when(~posted, "")
            .otherwise(F.col("uploaded_time")),
            "attempts": F.coalesce("attempts", F.lit(0)),
        }
    ).select(*tracker_rows.columns, "attempts")


def sync_tracker(
    output: Folder, requests: DataFrame, tracker_calls: DataFrame
) -> DataFrame:
    """Sync the stored `tracker` table with the call log and return its rows.

    New and modified requests are upserted first. After that, only rows changed by a call are
    written, so an outcome is preserved after its calls are removed from the log.
    `not_uploaded` lists the requests whose reports must be posted again.
    """
    target = KeyedTable(
        output / "tracker",
        extend_schema(REQUESTS_SCHEMA, attempts=BIGINT),
        ["request_id"],
    )
    target.upsert_newer(
        requests.withColumn("attempts", F.lit(0).cast(BIGINT)), "modified"
    )
    updated = apply_call_outcomes(target.read().drop("attempts"), tracker_calls)
    target.upsert_changed(updated.where("attempts > 0"))
    tracker = target.read()
    failed = tracker.where((F.col("attempts") > 0) & (F.col("status") == ON_HOLD))
    to_repost = failed.select("request_id", "assigned_da", "attempts")
    (output / "not_uploaded").replace(to_repost.write.format("parquet"))
    return tracker
