"""Entry points for the two report runs and for each of their steps."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.defaults import LEAD_ANALYST, LINK_PREFIX, RUN_DATE, RUN_ID
from coverdesk.functions.verdicts import LENGTH_LIMIT
from coverdesk.operators.frames import empty_frame, union_all
from coverdesk.plans.reports import (
    archive,
    attachment,
    backup,
    coverage_run,
    daily_run,
    metrics,
    tracker,
)
from coverdesk.plans.reports.publishing import (
    PUBLISHED_TABLES,
    publish,
    build_report_rows,
)
from coverdesk.plans.requests.selection import filter_pending
from coverdesk.sinks.folders import materialize, materialized, resolve_output_folder
from coverdesk.sinks.runs import DatedRun
from coverdesk.sources.schemas import BIGINT, TEXT, build_schema
from coverdesk.sources.tables import (
    CATALOG_PREFIX,
    FACT_TABLE_ACCOUNT_KEYS,
    read_table,
    read_tables,
)


def _read_pending_requests(spark: SparkSession, input_dir: str) -> DataFrame:
    return filter_pending(read_table(spark, input_dir, "requests"))


def _build_pending_links(spark: SparkSession, input_dir: str) -> DataFrame:
    return attachment.build_links_by_id(_read_pending_requests(spark, input_dir))


def _compute_pending_metrics(spark: SparkSession, input_dir: str) -> DataFrame:
    facts = read_tables(spark, input_dir, "installed_base", "asset_coverage")
    return metrics.compute_report_metrics(
        *facts, materialize(_build_pending_links(spark, input_dir))
    )


def _build_pending_tracker_rows(
    spark: SparkSession, input_dir: str, user: str, run_date: date, link_prefix: str
) -> DataFrame:
    requests = _read_pending_requests(spark, input_dir)
    facts = read_tables(spark, input_dir, "installed_base", "telemetry")
    row_counts = tracker.count_report_rows(
        *facts, attachment.build_links_by_id(requests)
    )
    return tracker.apply_run_results(requests, row_counts, user, run_date, link_prefix)


def _publish_pending(
    table: str,
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None,
    run: DatedRun,
) -> DataFrame:
    with materialized(_build_pending_links(spark, input_dir)) as links:
        request_lookup = attachment.build_request_lookup(links)
        report_rows = build_report_rows(
            table, read_table(spark, input_dir, table), request_lookup
        )
        return publish(
            resolve_output_folder(spark, output_dir), table, report_rows, run
        )


def account_report_run(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str = RUN_ID,
    analyst: str | None = None,
    user: str = LEAD_ANALYST,
    link_prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Publish the seven report tables, the quality table and the tracker rows for open requests.

    Use a unique `run_id` for each run on a given day; reusing an id resumes that run. If `analyst`
    is set, only the sheet rows assigned to that analyst are processed.
    """
    sources = {
        table: read_table(spark, input_dir, table) for table in daily_run.SOURCES
    }
    output = resolve_output_folder(spark, output_dir)
    run = DatedRun(run_date, run_id)
    return daily_run.run_reports(sources, output, run, user, link_prefix, analyst)


def coverage_report_run(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    link_prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Write the coverage report extracts and return each request's totals and report link."""
    sources = {
        table: read_table(spark, input_dir, table)
        for table in coverage_run.SOURCE_TABLES
    }
    return coverage_run.run(
        sources, resolve_output_folder(spark, output_dir), link_prefix
    )


def uncovered_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the uncovered lines of every requested account, with readable column names."""
    requests, lines = read_tables(spark, input_dir, "requests", "installed_base")
    return coverage_run.filter_to_requested_accounts(
        coverage_run.build_uncovered_view(lines), requests
    )


def contract_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the contract lines of every requested account, with readable column names."""
    requests, lines = read_tables(spark, input_dir, "requests", "installed_base")
    return coverage_run.filter_to_requested_accounts(
        coverage_run.build_contracts_view(lines), requests
    )


def publish_installed_base(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str = RUN_ID,
) -> DataFrame:
    """Extract, clean and publish the installed-base lines of all pending requests."""
    run = DatedRun(run_date, run_id)
    return _publish_pending("installed_base", spark, input_dir, output_dir, run)


def publish_coverage(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str = RUN_ID,
) -> DataFrame:
    """Extract, clean and publish the asset coverage rows of all pending requests."""
    run = DatedRun(run_date, run_id)
    return _publish_pending("asset_coverage", spark, input_dir, output_dir, run)


def publish_cases(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str = RUN_ID,
) -> DataFrame:
    """Extract, clean and publish the support cases of all pending requests."""
    run = DatedRun(run_date, run_id)
    return _publish_pending("support_cases", spark, input_dir, output_dir, run)


def publish_telemetry(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str = RUN_ID,
) -> DataFrame:
    """Extract, clean and publish the collector readings of all pending requests."""
    run = DatedRun(run_date, run_id)
    return _publish_pending("telemetry", spark, input_dir, output_dir, run)


def publish_lifecycle(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str = RUN_ID,
) -> DataFrame:
    """Extract, clean and publish the adoption stages of all pending requests."""
    run = DatedRun(run_date, run_id)
    return _publish_pending("lifecycle_stages", spark, input_dir, output_dir, run)


def publish_ea_details(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str = RUN_ID,
) -> DataFrame:
    """Extract, clean and publish the enterprise agreement products of all pending requests."""
    run = DatedRun(run_date, run_id)
    return _publish_pending("ea_details", spark, input_dir, output_dir, run)


def publish_ea_eligibility(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str = RUN_ID,
) -> DataFrame:
    """Extract, clean and publish the enterprise agreement eligibility of all pending requests."""
    run = DatedRun(run_date, run_id)
    return _publish_pending("ea_eligibility", spark, input_dir, output_dir, run)


def ib_attributes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each pending request's covered value, coverage percentage and main renewal quarter."""
    report_metrics = _compute_pending_metrics(spark, input_dir)
    return report_metrics.select(
        "request_id", "ib_value", "coverage_pct", "major_renewal"
    )


def service_list_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Sum the default service list price of each pending request's installed base."""
    lines = read_table(spark, input_dir, "installed_base")
    return metrics.compute_list_price_totals(
        lines, _build_pending_links(spark, input_dir)
    )


def upgrade_eligible_value(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute current and level 2 track prices of each pending request's upgrade-eligible lines."""
    lines = read_table(spark, input_dir, "installed_base")
    return metrics.compute_upgrade_value(lines, _build_pending_links(spark, input_dir))


def report_qa_table(
    spark: SparkSession, input_dir: str, *, length_limit: int = LENGTH_LIMIT
) -> DataFrame:
    """Build the quality table that an analyst reviews before publishing: six checks per request."""
    requests = _read_pending_requests(spark, input_dir)
    return metrics.build_quality_table(
        _compute_pending_metrics(spark, input_dir), requests, length_limit
    )


def report_qa_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """List the pending requests missing from the quality table, with the reason for each."""
    requests = _read_pending_requests(spark, input_dir)
    facts = read_tables(spark, input_dir, "installed_base", "asset_coverage")
    return metrics.find_unchecked_requests(
        requests, *facts, attachment.build_links_by_id(requests)
    )


def cross_type_attachments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find pending reports that include another customer's lines due to joining on id alone."""
    lines = read_table(spark, input_dir, "installed_base")
    return attachment.find_cross_type_matches(
        _read_pending_requests(spark, input_dir), lines
    )


def tracker_update(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str = RUN_ID,
    user: str = LEAD_ANALYST,
    link_prefix: str = LINK_PREFIX,
) -> DataFrame:
    """Append the pending requests, with report type, link, analyst and dates, to the tracker table.

    All request columns are stored; only the keys and the updated columns are returned.
    """
    rows = _build_pending_tracker_rows(spark, input_dir, user, run_date, link_prefix)
    stored = publish(
        resolve_output_folder(spark, output_dir),
        "requests",
        rows,
        DatedRun(run_date, run_id),
    )
    return stored.select("request_id", "report_key", *tracker.RUN_UPDATED_COLUMNS)


def tracker_post_bodies(
    spark: SparkSession, input_dir: str, *, link_prefix: str = LINK_PREFIX
) -> DataFrame:
    """Build each pending request's tracker POST payload, containing its link and report type."""
    rows = _build_pending_tracker_rows(
        spark, input_dir, LEAD_ANALYST, RUN_DATE, link_prefix
    )
    return tracker.build_post_payloads(rows)


def tracker_close_out(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Apply the call log to the stored tracker: close requests on success, hold them on failure."""
    sources = read_tables(spark, input_dir, "requests", "tracker_calls")
    stored = tracker.sync_tracker(resolve_output_folder(spark, output_dir), *sources)
    return stored.select("request_id", "status", "uploaded_time", "attempts")


def back_up_tables(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    pairs: Sequence[str] = PUBLISHED_TABLES,
) -> DataFrame:
    """Append snapshots of tables in `input_dir` to their backups and return all snapshot sizes.

    A pair is 'TABLE=BACKUP', or just 'TABLE' for the backup 'TABLE_bkp'. By default the tables
    are the eight that the daily run publishes, so `input_dir` is that run's output folder. The
    tables, the backups or both can be in 'catalog:DATABASE' instead of a folder.
    """
    table_pairs = backup.parse_table_pairs(
        spark, pairs, input_dir, resolve_output_folder(spark, output_dir).path
    )
    backup.write_snapshots(spark, table_pairs, run_date)
    return backup.get_snapshot_sizes(spark, table_pairs)


def check_backups(
    spark: SparkSession,
    input_dir: str,
    *,
    backup_dir: str,
    run_date: date = RUN_DATE,
    pairs: Sequence[str] = PUBLISHED_TABLES,
) -> DataFrame:
    """Verify that the snapshots written by `back_up_tables` exactly match their source tables.

    Raises `BackupError` listing the tables with missing rows, extra rows or mismatched columns.
    This check is read-only.
    """
    table_pairs = backup.parse_table_pairs(spark, pairs, input_dir, backup_dir)
    comparison = backup.compare_snapshots(spark, table_pairs, run_date)
    mismatches = [
        f"{row.table_name} ({row.missing_rows} rows missing, {row.extra_rows} extra"
        f"{'' if row.same_columns else ', columns differ'})"
        for row in comparison.where("NOT (matches AND same_columns)").collect()
    ]
    if mismatches:
        raise backup.BackupError(
            f"the snapshot of {run_date} differs from {', '.join(mismatches)}"
        )
    return comparison


def archive_closed_reports(
    spark: SparkSession,
    input_dir: str,
    *,
    database: str,
    cutoff: date,
    pairs: Sequence[str] = tuple(
        f"published_{table}" for table in FACT_TABLE_ACCOUNT_KEYS
    ),
) -> DataFrame:
    """Move rows of requests closed before `cutoff` from published catalog tables to archive tables.

    `input_dir` contains the tracker and `database` contains the tables. A pair is 'TABLE=ARCHIVE',
    or just 'TABLE' for the archive 'TABLE_archive'. Returns the number of rows moved per table.
    """
    location = CATALOG_PREFIX + database.removeprefix(CATALOG_PREFIX)
    table_pairs = backup.parse_table_pairs(
        spark, pairs, location, location, archive.ARCHIVE_SUFFIX
    )
    archived = archive.archive_closed_requests(
        table_pairs, read_table(spark, input_dir, "requests"), cutoff
    )
    counts = (
        df.select(
            F.lit(pair.name).alias("table_name"), F.count("*").alias("rows_moved")
        )
        for pair, df in zip(table_pairs, archived, strict=True)
    )
    return union_all(
        [empty_frame(spark, build_schema(table_name=TEXT, rows_moved=BIGINT)), *counts]
    )


def backup_published_tables(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Simulate two nightly backups of the fact tables and the tracker, retrying the second.

    The returned sizes show that snapshots accumulate and that the retry is idempotent.
    """
    pairs = backup.get_source_table_pairs(
        spark, input_dir, resolve_output_folder(spark, output_dir).path
    )
    for snapshot_date in (run_date - timedelta(days=1), run_date, run_date):
        backup.write_snapshots(spark, pairs, snapshot_date)
    return backup.get_snapshot_sizes(spark, pairs)
