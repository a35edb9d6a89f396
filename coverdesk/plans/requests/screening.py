"""Validation and duplicate checks that run on requests before they are processed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions import verdicts
from coverdesk.functions.dates import MICROS_PER_DAY
from coverdesk.functions.numbers import or_zero
from coverdesk.functions.text import entry_count, is_digits
from coverdesk.operators.frames import drop_null_rows
from coverdesk.operators.graph import with_components
from coverdesk.operators.joins import join_aggregates
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.plans.requests.accounts import (
    account_type,
    explode_request_accounts,
    listed_ids,
)
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS, with_account_keys

# The comma-separated list columns shown in a report header, and the maximum entries per list.
HEADER_LIST_COLUMNS = (
    "sav_id",
    "gu_id",
    "cav_id",
    "contract_id",
    "poc_after_completion_of_analysis",
    "appliance_id",
    "inventory_name",
)
MAX_HEADER_ENTRIES = 11


def check_header_list_lengths(
    requests: DataFrame, limit: int = MAX_HEADER_ENTRIES
) -> DataFrame:
    """Find each request's longest header list and flag it if it exceeds `limit` entries."""
    list_sizes = requests.select(
        "request_id", F.array(*map(entry_count, HEADER_LIST_COLUMNS)).alias("sizes")
    )
    max_entries = F.array_max("sizes")
    longest_position = F.array_position("sizes", max_entries).cast("int")
    return list_sizes.select(
        "request_id",
        max_entries.alias("max_entries"),
        F.element_at(F.lit(list(HEADER_LIST_COLUMNS)), longest_position).alias(
            "longest_list"
        ),
        verdicts.verdict_if(max_entries > limit, verdicts.HEADER_OVERFLOW).alias(
            "verdict"
        ),
    )


def validate_id_lists(requests: DataFrame, installed_base: DataFrame) -> DataFrame:
    """Count each request's ids that are duplicated, malformed or not in the installed base."""
    known_accounts = drop_null_rows(
        with_account_keys(installed_base, "installed_base"), *ACCOUNT_KEY_COLUMNS
    )
    known_accounts = (
        known_accounts.select(*ACCOUNT_KEY_COLUMNS)
        .distinct()
        .withColumn("known", F.lit(True))
    )
    ids = requests.withColumn("ids", listed_ids()).select(
        "request_id",
        account_type(),
        or_zero(F.array_size("ids")).alias("mentions"),
        F.explode_outer(F.array_distinct("ids")).alias("account_id"),
    )
    well_formed = is_digits("account_id")
    counts = (
        join_aggregates(ids, known_accounts, ACCOUNT_KEY_COLUMNS, "left")
        .groupBy("request_id")
        .agg(
            F.count("account_id").alias("id_count"),
            (F.max("mentions") - F.count("account_id")).alias("repeated_count"),
            F.count_if(~well_formed).alias("malformed_count"),
            F.count_if(well_formed & F.isnull("known")).alias("unknown_count"),
        )
    )
    return counts.withColumn(
        "verdict",
        F.when(F.col("id_count") == 0, "no_ids")
        .when(F.col("malformed_count") > 0, "malformed")
        .when(F.col("unknown_count") == F.col("id_count"), "no_data")
        .when(F.col("unknown_count") > 0, "partial")
        .otherwise("ok"),
    )


def find_duplicate_requests(requests: DataFrame, within_days: int) -> DataFrame:
    """Find requests created at most `within_days` days after an account's previous request."""
    accounts = explode_request_accounts(requests, "date_created", "requester_name")
    accounts = accounts.where(is_digits("account_id")).withColumn(
        "at", F.unix_micros("date_created")
    )
    with_previous = OrderedGroups(
        accounts, ACCOUNT_KEY_COLUMNS, ["at", "request_id"]
    ).previous(accounts, F.struct("request_id", "at", "requester_name"), "before")
    gap_micros = F.col("at") - F.col("before.at")
    same_requester = F.col("requester_name") == F.col("before.requester_name")
    return with_previous.where(gap_micros <= within_days * MICROS_PER_DAY).select(
        "request_id",
        *ACCOUNT_KEY_COLUMNS,
        F.col("before.request_id").alias("previous_request_id"),
        F.floor(gap_micros / MICROS_PER_DAY).cast("int").alias("gap_days"),
        F.coalesce(same_requester, F.lit(False)).alias("same_requester"),
    )


def group_overlapping_requests(requests: DataFrame) -> DataFrame:
    """Group requests into connected components, linked by shared accounts."""
    edges = explode_request_accounts(requests).where(is_digits("account_id"))
    edges = with_components(edges, "request_id", ACCOUNT_KEY_COLUMNS)
    groups = edges.groupBy("component").agg(
        F.min("request_id").alias("group_id"),
        F.count_distinct("request_id").alias("group_size"),
        F.count_distinct("account_id").alias("account_count"),
    )
    members = join_aggregates(
        edges.select("request_id", "component").distinct(), groups, ["component"]
    )
    return requests.join(members, "request_id", "left").select(
        "request_id",
        F.coalesce("group_id", "request_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        or_zero("account_count").alias("account_count"),
    )
