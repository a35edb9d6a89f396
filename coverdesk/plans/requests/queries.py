"""Entry points for request tracker queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverdesk.defaults import LEAD_ANALYST, RUN_DATE
from coverdesk.plans.requests import accounts, screening, selection, workload
from coverdesk.sources.tables import read_table, read_tables


def request_account_ids(spark: SparkSession, input_dir: str) -> DataFrame:
    """Explode every request's id list into one row per token, with the request's keys."""
    return accounts.explode_id_tokens(read_table(spark, input_dir, "requests"))


def id_lists_by_type(
    spark: SparkSession, input_dir: str, *, separator: str = ";"
) -> DataFrame:
    """Flatten each analyst's requests into one id list per type, to paste into other tools."""
    return accounts.build_id_lists(read_table(spark, input_dir, "requests"), separator)


def pending_id_pages(
    spark: SparkSession, input_dir: str, *, page_size: int = 1000, separator: str = ","
) -> DataFrame:
    """Paginate the pending ids of each type to fit another system's id filter."""
    requests = selection.filter_pending(read_table(spark, input_dir, "requests"))
    return accounts.paginate_ids(requests, page_size, separator)


def account_names(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the name of every requested CAV account."""
    return accounts.resolve_cav_names(
        *read_tables(spark, input_dir, "requests", "asset_coverage")
    )


def recent_requests(
    spark: SparkSession,
    input_dir: str,
    *,
    condition: str = "status = 'Validated'",
    limit: int = 1000,
) -> DataFrame:
    """List the latest requests that match a SQL condition on the tracker's columns."""
    latest = selection.get_latest_requests(
        read_table(spark, input_dir, "requests"), condition, limit
    )
    columns = (
        "date_created",
        "customer_name",
        "campaign_name",
        "requester_name",
        "assigned_da",
    )
    return latest.select("request_id", "place", *columns)


def request_lookup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Look up the requests referenced in the call log and flag those that don't exist."""
    calls, requests = read_tables(spark, input_dir, "tracker_calls", "requests")
    columns = "date_created", "customer_name", "id_type", "status", "assigned_da"
    return selection.look_up_requests(calls, requests.select("request_id", *columns))


def package_info_check(
    spark: SparkSession, input_dir: str, *, limit: int = screening.MAX_HEADER_ENTRIES
) -> DataFrame:
    """Flag requests with a list too long for the report's header."""
    return screening.check_header_list_lengths(
        read_table(spark, input_dir, "requests"), limit
    )


def request_id_validation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Flag requests whose ids are missing, malformed or not found in the installed base."""
    return screening.validate_id_lists(
        *read_tables(spark, input_dir, "requests", "installed_base")
    )


def duplicate_requests(
    spark: SparkSession, input_dir: str, *, within_days: int = 90
) -> DataFrame:
    """Flag requests for an account already requested in the preceding `within_days` days."""
    return screening.find_duplicate_requests(
        read_table(spark, input_dir, "requests"), within_days
    )


def request_overlap_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Group requests that share accounts, so that one analyst can handle them together."""
    return screening.group_overlapping_requests(
        read_table(spark, input_dir, "requests")
    )


def assign_analysts(
    spark: SparkSession,
    input_dir: str,
    *,
    cleared_analyst: str = LEAD_ANALYST,
    capacity: int = workload.ANALYST_CAPACITY,
) -> DataFrame:
    """Assign queued requests to analysts with capacity; restricted ones go to `cleared_analyst`."""
    return workload.assign_requests(
        read_table(spark, input_dir, "requests"), cleared_analyst, capacity
    )


def analyst_workload(
    spark: SparkSession,
    input_dir: str,
    *,
    run_date: date = RUN_DATE,
    capacity: int = workload.ANALYST_CAPACITY,
) -> DataFrame:
    """Return each analyst's in-process request count and longest wait time."""
    return workload.compute_analyst_workloads(
        read_table(spark, input_dir, "requests"), run_date, capacity
    )


def request_turnaround(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the business days from request to completed report, per analyst and month."""
    return workload.compute_turnaround(read_table(spark, input_dir, "requests"))


def qa_review_sample(
    spark: SparkSession, input_dir: str, *, run_date: date = RUN_DATE, one_in: int = 10
) -> DataFrame:
    """Sample each analyst's closed requests for QA review, using `run_date` as the seed."""
    return workload.sample_for_review(
        read_table(spark, input_dir, "requests"), str(run_date), one_in
    )
