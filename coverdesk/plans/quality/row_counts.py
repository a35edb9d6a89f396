"""Row counts per requested account, used to detect empty reports before a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.lines import is_uncovered
from coverdesk.operators.frames import union_all
from coverdesk.plans.reports.attachment import resolve_account_cases
from coverdesk.plans.requests.accounts import (
    explode_request_accounts,
    get_requested_accounts,
)
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS, with_account_keys


def count_rows_per_account(
    requests: DataFrame,
    installed_base: DataFrame,
    asset_coverage: DataFrame,
    telemetry: DataFrame,
    support_cases: DataFrame,
) -> DataFrame:
    """Count each requested account's rows in five sources (0 if none) with a single shuffle."""
    lines = with_account_keys(installed_base, "installed_base").select(
        *ACCOUNT_KEY_COLUMNS,
        is_uncovered().alias("uncovered_rows"),
        F.isnotnull("contract_number").alias("contract_rows"),
    )
    other_sources = {
        "coverage_rows": with_account_keys(asset_coverage, "asset_coverage"),
        "appliance_rows": with_account_keys(telemetry, "telemetry"),
        "case_rows": resolve_account_cases(support_cases),
        "mentions": explode_request_accounts(requests),
    }
    flags = union_all(
        [
            lines,
            *(
                df.select(*ACCOUNT_KEY_COLUMNS, F.lit(True).alias(name))
                for name, df in other_sources.items()
            ),
        ]
    )
    counts = [
        F.count_if(name).alias(name)
        for name in flags.drop(*ACCOUNT_KEY_COLUMNS).columns
    ]
    return (
        flags.groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(*counts)
        .where("mentions > 0")
        .drop("mentions")
    )


def count_cases_per_account(requests: DataFrame, support_cases: DataFrame) -> DataFrame:
    """Return the case row count and the matched column for each requested account with cases."""
    counts = resolve_account_cases(support_cases).groupBy(*ACCOUNT_KEY_COLUMNS).count()
    is_party_account = F.col("account_type") == "CR"
    return counts.join(
        get_requested_accounts(requests), list(ACCOUNT_KEY_COLUMNS), "left_semi"
    ).select(
        F.col("account_id").alias("customer_id"),
        F.when(is_party_account, "GU")
        .otherwise(F.col("account_type"))
        .alias("account_identifier"),
        F.when(is_party_account, "party_id").otherwise("id").alias("matched_on"),
        F.col("count").alias("num_rows"),
    )
