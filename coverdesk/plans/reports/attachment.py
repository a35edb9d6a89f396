"""Match fact rows to requests.

Both matching rules produce *links*: one row per `request_id` and account whose rows it receives.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.numbers import sum_or_zero
from coverdesk.operators.frames import cast_decimals_to_double, drop_null_rows
from coverdesk.operators.joins import Lookup, join_aggregates
from coverdesk.plans.requests.accounts import (
    explode_request_accounts,
    get_requested_accounts,
)
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS, with_account_keys


def build_links_by_account(requests: DataFrame) -> DataFrame:
    """Link each request to exactly the accounts it lists."""
    return explode_request_accounts(requests)


def build_links_by_id(requests: DataFrame) -> DataFrame:
    """Link each requested account to all requests listing its id, regardless of account type.

    The daily run uses this rule. `request_type` is the request's own account type.
    `find_cross_type_matches` shows where the two rules differ.
    """
    request_accounts = explode_request_accounts(requests).withColumnRenamed(
        "account_type", "request_type"
    )
    return request_accounts.join(get_requested_accounts(requests), "account_id")


def with_party_view(support_cases: DataFrame) -> DataFrame:
    """Return the cases plus a copy of each 'GU' row as a 'CR' row keyed by its party id.

    The case system has no party-level view, so 'CR' accounts join to these copies instead.
    """
    original_key = F.struct("id", "flag")
    party_key = F.struct(
        F.col("party_id").cast("string").alias("id"), F.lit("CR").alias("flag")
    )
    keys = F.when(F.col("flag") == "GU", F.array(original_key, party_key)).otherwise(
        F.array(original_key)
    )
    return support_cases.select(
        *support_cases.drop("id", "flag").columns, F.inline(keys)
    )


def resolve_account_cases(support_cases: DataFrame) -> DataFrame:
    """Return the cases keyed by account, matching 'CR' accounts on party id only."""
    return with_account_keys(
        with_party_view(support_cases.where("flag != 'CR'")), "support_cases"
    )


def build_request_lookup(links: DataFrame) -> Lookup:
    """Build a lookup from each account to its linked requests."""
    return Lookup(links.select("request_id", *ACCOUNT_KEY_COLUMNS), ACCOUNT_KEY_COLUMNS)


def join_to_requests(facts: DataFrame, request_lookup: Lookup) -> DataFrame:
    """Return each fact row once per request linked to its account, dropping unmatched rows."""
    return request_lookup.join(drop_null_rows(facts, *ACCOUNT_KEY_COLUMNS))


def aggregate_by_link(
    facts: DataFrame,
    links: DataFrame,
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate `measures` by account and `group_by`, then inner join the result to the links."""
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    per_account = (
        drop_null_rows(facts, *ACCOUNT_KEY_COLUMNS)
        .groupBy(*ACCOUNT_KEY_COLUMNS, *group_by)
        .agg(*aggregates)
    )
    return join_aggregates(links, per_account, ACCOUNT_KEY_COLUMNS)


def aggregate_by_request(
    facts: DataFrame,
    links: DataFrame,
    measures: Mapping[str, Column],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate additive `measures` (sums and counts) by request and `group_by`.

    Facts are pre-aggregated per account, so a very large account contributes only one row per
    group to the join, no matter how many requests list it.
    """
    grouped = aggregate_by_link(facts, links, measures, group_by).groupBy(
        "request_id", *group_by
    )
    return grouped.agg(*(F.sum(name).alias(name) for name in measures))


def find_cross_type_matches(
    requests: DataFrame, installed_base: DataFrame
) -> DataFrame:
    """Summarize lines that match a request only because an account of another type shares the id."""
    cross_type_links = build_links_by_id(requests).where(
        F.col("account_type") != F.col("request_type")
    )
    measures = {
        "foreign_rows": F.count("*"),
        "foreign_amount": sum_or_zero("asset_list_amount"),
    }
    totals = aggregate_by_link(
        with_account_keys(installed_base, "installed_base"), cross_type_links, measures
    )
    return cast_decimals_to_double(totals).select(
        "request_id",
        F.col("account_id").alias("customer_id"),
        F.col("account_type").alias("foreign_type"),
        "request_type",
        *measures,
    )
