"""Daily pipeline: read the intake sheet, publish the report and quality tables, update the tracker."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.operators.frames import empty_frame, union_all
from coverdesk.operators.parallel import run_concurrently
from coverdesk.plans.reports import metrics, tracker
from coverdesk.plans.reports.attachment import build_links_by_id, build_request_lookup
from coverdesk.plans.reports.publishing import publish, build_report_rows
from coverdesk.plans.requests.selection import filter_pending
from coverdesk.plans.sheet import intake
from coverdesk.sinks.append_table import AppendTable
from coverdesk.sinks.folders import Folder, materialized
from coverdesk.sinks.runs import DatedRun, RunLog
from coverdesk.sources.schemas import BIGINT, REQUESTS_SCHEMA, TEXT, build_schema
from coverdesk.sources.tables import FACT_TABLE_ACCOUNT_KEYS

log = logging.getLogger(__name__)

SOURCES = ("sheet_rows", "requests", "tracker_calls", *FACT_TABLE_ACCOUNT_KEYS)
ROW_COUNT_COLUMNS = {table: f"{table}_rows" for table in FACT_TABLE_ACCOUNT_KEYS}
SUMMARY_SCHEMA = build_schema(
    request_id=BIGINT,
    report_key=BIGINT,
    **dict.fromkeys(ROW_COUNT_COLUMNS.values(), BIGINT),
    package_type=TEXT,
    status=TEXT,
)


def _count_published_rows(output: Folder, run: DatedRun) -> DataFrame:
    tagged = union_all(
        AppendTable(output / f"published_{table}")
        .read_run(run, build_schema(request_id=BIGINT))
        .select("request_id", F.lit(1).alias(table))
        for table in FACT_TABLE_ACCOUNT_KEYS
    )
    counts = [F.count(table).alias(name) for table, name in ROW_COUNT_COLUMNS.items()]
    return tagged.groupBy("request_id").agg(*counts)


def _select_unclaimed_requests(
    sources: Mapping[str, DataFrame],
    claims_table: AppendTable,
    run: DatedRun,
    analyst: str | None,
) -> DataFrame:
    """Return pending requests that are open in the sheet and not yet claimed by a run that day."""
    worklist = intake.build_worklist(
        intake.get_in_process_rows(sources["sheet_rows"], run.run_date), analyst
    )
    claimed_ids = claims_table.read_run(run.run_date, build_schema(request_id=BIGINT))
    return (
        filter_pending(sources["requests"])
        .join(worklist.select("request_id").distinct(), "request_id", "left_semi")
        .join(claimed_ids, "request_id", "left_anti")
    )


def _publish_reports(
    sources: Mapping[str, DataFrame], requests: DataFrame, output: Folder, run: DatedRun
) -> None:
    """Publish the seven fact tables and the quality table concurrently, skipping completed steps."""
    pending_steps = [
        step
        for step in ("quality", *FACT_TABLE_ACCOUNT_KEYS)
        if not RunLog(output, run).skips(step)
    ]
    if not pending_steps:
        return
    with materialized(build_links_by_id(requests)) as links:
        request_lookup = build_request_lookup(links)

        def publish_step(table: str) -> DataFrame:
            if table == "quality":
                facts = sources["installed_base"], sources["asset_coverage"]
                report_metrics = metrics.compute_report_metrics(
                    *facts, links, request_lookup
                )
                return publish(
                    output,
                    table,
                    metrics.build_quality_table(report_metrics, requests),
                    run,
                )
            return publish(
                output,
                table,
                build_report_rows(table, sources[table], request_lookup),
                run,
            )

        run_concurrently(output.spark, publish_step, pending_steps)


def run_reports(
    sources: Mapping[str, DataFrame],
    output: Folder,
    run: DatedRun,
    user: str,
    link_prefix: str,
    analyst: str | None = None,
) -> DataFrame:
    """Publish reports for open, pending requests, optionally for one analyst, and return a summary.

    A day can have any number of runs, each processing only unclaimed requests. Every step appends
    one partition and is then logged as complete, even if it is empty, so a restart runs only the
    missing steps. The run's requests are persisted first, so a restart processes the same requests
    even if the sheet has changed; if there are none, the run does not start.
    Tracker rows are written last, so they never reference an incomplete report.
    """
    claims_table = AppendTable(output / "run_requests")
    if not claims_table.append(
        _select_unclaimed_requests(sources, claims_table, run, analyst), run
    ):
        log.info("run %s has no pending requests", run)
        return empty_frame(output.spark, SUMMARY_SCHEMA)
    requests = claims_table.read_run(run, REQUESTS_SCHEMA)
    _publish_reports(sources, requests, output, run)
    published_counts = _count_published_rows(output, run)
    row_counts_table = AppendTable(output / "run_row_counts")
    row_counts_table.append(published_counts, run, keep_empty=True)
    row_counts = row_counts_table.read_run(run, published_counts.schema)

    updated_requests = tracker.apply_run_results(
        requests, row_counts, user, run.run_date, link_prefix
    )
    tracker_rows = tracker.apply_call_outcomes(
        updated_requests, sources["tracker_calls"]
    ).drop("attempts")
    return (
        publish(output, "requests", tracker_rows, run)
        .join(row_counts, "request_id", "left")
        .withColumnRenamed("oa_package_type", "package_type")
        .select(*SUMMARY_SCHEMA.names)
        .fillna(0, list(ROW_COUNT_COLUMNS.values()))
    )
