"""Entity resolution: identify accounts that belong to the same customer."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.numbers import or_zero
from coverdesk.functions.text import clean_name
from coverdesk.operators.frames import drop_null_rows
from coverdesk.operators.graph import with_components, find_reachable_members
from coverdesk.operators.joins import join_aggregates
from coverdesk.operators.similarity import find_similar_sets, find_pairs_within_one_edit
from coverdesk.plans.requests.accounts import account_type, explode_request_accounts
from coverdesk.sinks.folders import materialize
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS, CUSTOMER_KEY_COLUMNS

# Shorter names are too likely to be within one edit of an unrelated customer's name.
MIN_NAME_LENGTH = 8


def _account_contracts(installed_base: DataFrame) -> DataFrame:
    """Return each account's distinct contracts, mapping invalid contract numbers to null."""
    contract = F.when(F.col("contract_number") > 0, F.col("contract_number")).alias(
        "contract"
    )
    return (
        drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS)
        .select(*CUSTOMER_KEY_COLUMNS, contract)
        .distinct()
    )


def resolve_account_families(installed_base: DataFrame) -> DataFrame:
    """Group accounts into families: the connected components of the shared-contract graph."""
    account_contracts = materialize(_account_contracts(installed_base))
    components = with_components(
        drop_null_rows(account_contracts, "contract"), "contract", CUSTOMER_KEY_COLUMNS
    )
    account_label = F.concat_ws(":", "account_identifier", "customer_id")
    family_stats = components.groupBy("component").agg(
        F.min(account_label).alias("family_id"),
        F.count_distinct(*CUSTOMER_KEY_COLUMNS).alias("family_size"),
        F.count_distinct("contract").alias("contract_count"),
    )
    members = join_aggregates(
        components.drop("contract").distinct(), family_stats, ["component"]
    )
    accounts = account_contracts.drop("contract").distinct()
    return accounts.join(members, list(CUSTOMER_KEY_COLUMNS), "left").select(
        *CUSTOMER_KEY_COLUMNS,
        F.coalesce("family_id", account_label).alias("family_id"),
        F.coalesce("family_size", F.lit(1)).alias("family_size"),
        or_zero("contract_count").alias("contract_count"),
    )


def find_linked_accounts(
    requests: DataFrame, installed_base: DataFrame, max_steps: int
) -> DataFrame:
    """Find accounts not listed in a request but within `max_steps` shared-contract hops of it."""
    seed_accounts = explode_request_accounts(requests).withColumnsRenamed(
        dict(zip(ACCOUNT_KEY_COLUMNS, CUSTOMER_KEY_COLUMNS, strict=True))
    )
    account_contracts = drop_null_rows(_account_contracts(installed_base), "contract")
    return find_reachable_members(
        seed_accounts,
        account_contracts,
        "request_id",
        CUSTOMER_KEY_COLUMNS,
        "contract",
        max_steps,
    )


def find_similar_accounts(
    installed_base: DataFrame, threshold: float, min_products: int
) -> DataFrame:
    """Find account pairs whose product sets have a Jaccard similarity of at least `threshold`."""
    lines = drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS, "product_id")
    pairs = find_similar_sets(
        lines, CUSTOMER_KEY_COLUMNS, "product_id", threshold, min_products
    )
    flattened = pairs.select("first.*", "second.*", "shared", "similarity")
    return flattened.toDF(
        "id_a", "type_a", "id_b", "type_b", "shared_products", "similarity"
    )


def match_accounts_by_name(requests: DataFrame, installed_base: DataFrame) -> DataFrame:
    """Fuzzy-match requests without a valid id type to accounts by name (edit distance <= 1)."""
    request_names = (
        requests.where(account_type().isNull())
        .select("request_id", clean_name("customer_name").alias("typed_name"))
        .where(F.length("typed_name") >= MIN_NAME_LENGTH)
    )
    raw_names = (
        drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS)
        .select(*CUSTOMER_KEY_COLUMNS, "customer_name")
        .distinct()
    )
    account_names = raw_names.select(
        *CUSTOMER_KEY_COLUMNS, clean_name("customer_name").alias("known_name")
    )
    account_names = materialize(account_names).where(
        F.length("known_name") >= MIN_NAME_LENGTH
    )
    return (
        account_names.join(
            find_pairs_within_one_edit(
                request_names, "typed_name", account_names, "known_name"
            ),
            "known_name",
        )
        .join(request_names, "typed_name")
        .groupBy("request_id", *CUSTOMER_KEY_COLUMNS)
        .agg(F.min("distance").alias("distance"))
    )
