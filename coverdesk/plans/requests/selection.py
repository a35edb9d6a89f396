"""Filter and look up requests in the tracker."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.functions.dates import timestamp_literal, utc_date
from coverdesk.functions.text import blank_to_null
from coverdesk.plans.requests.accounts import report_key

# A request is pending if it was created after this cutoff, has one of these statuses and no report
# link yet, and doesn't belong to the excluded campaign, which is reported elsewhere.
PENDING_AFTER = date(2021, 8, 1)
PENDING_STATUSES = ("Validated", "QA Approved", "Review required")
EXCLUDED_CAMPAIGN = "SAVM"

# The worklist truncates list columns to this many characters.
MAX_LIST_DISPLAY_LENGTH = 499
TRUNCATED_LIST_COLUMNS = (
    "inventory_name",
    "contract_id",
    "appliance_id",
    "cr_party_name",
    "cr_party_id",
)
PROGRESS_DATE_COLUMNS = ("da_assigned_date", "op_complete_date", "uploaded_time")
WORKLIST_COLUMNS = """
    request_id report_key date_created assigned_da campaign_name customer_name id_type sav_id
    cav_id cav_bu_id gu_id lvl1 lvl2 contract_id inventory_name appliance_id cr_party_name
    cr_party_id da_comments status requester_name op_status da_assigned_date op_complete_date
    uploaded_time oa_package_type oa_url rejected_reason
""".split()


def filter_pending(requests: DataFrame) -> DataFrame:
    """Return the requests that are awaiting a report."""
    return requests.where(
        (F.col("date_created") > timestamp_literal(PENDING_AFTER))
        & F.isnull("oa_url")
        & F.col("status").isin(*PENDING_STATUSES)
        & (F.col("campaign_name") != EXCLUDED_CAMPAIGN)
    )


def filter_in_process(df: DataFrame) -> DataFrame:
    """Return the tracker or sheet rows that are validated and in process."""
    return df.where(
        (F.col("status") == "Validated") & (F.col("op_status") == "In Process")
    )


def look_up_requests(request_ids: DataFrame, requests: DataFrame) -> DataFrame:
    """Left join each distinct `request_id` in `request_ids` to its request, with a `found` flag."""
    detail_columns = requests.drop("request_id").columns
    result = request_ids.select("request_id").distinct()
    result = result.join(
        requests.withColumn("found", F.lit(True)), "request_id", "left"
    )
    return result.select(
        "request_id", F.isnotnull("found").alias("found"), *detail_columns
    )


def build_worklist_view(requests: DataFrame) -> DataFrame:
    """Build the worklist an analyst sees before a run, with report keys and normalized fields."""
    return requests.withColumns(
        {
            "report_key": report_key(),
            "date_created": utc_date("date_created"),
            "sav_id": F.coalesce("sav_id", F.lit("0")),
            **{name: blank_to_null(name) for name in PROGRESS_DATE_COLUMNS},
            **{
                name: F.left(name, F.lit(MAX_LIST_DISPLAY_LENGTH))
                for name in TRUNCATED_LIST_COLUMNS
            },
        }
    ).select(*WORKLIST_COLUMNS)


def get_latest_requests(
    requests: DataFrame, condition: Column | str, limit: int
) -> DataFrame:
    """Return the latest `limit` requests matching `condition`, with a 1-based rank in `place`."""
    sort_order = F.desc("date_created"), F.desc("request_id")
    latest = requests.where(condition).orderBy(*sort_order).limit(limit)
    return latest.withColumn("place", F.row_number().over(Window.orderBy(*sort_order)))
