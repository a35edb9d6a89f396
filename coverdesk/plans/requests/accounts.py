"""Parse and aggregate the accounts listed in requests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.text import null_to_empty
from coverdesk.operators.groups import most_frequent
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS

# Maps a request's id_type to its account type and the column that lists its account ids.
ID_TYPES = {
    "SAV ID": ("SAV", "sav_id"),
    "GU ID": ("GU", "gu_id"),
    "CAV ID": ("CAV", "cav_id"),
    "CR Party ID": ("CR", "cr_party_id"),
}
ACCOUNT_TYPES = tuple(code for code, _ in ID_TYPES.values())

REPORT_KEY_FACTOR = 4


def report_key() -> Column:
    """Return the numeric key under which a request's report is published."""
    return F.try_multiply("request_id", F.lit(REPORT_KEY_FACTOR)).alias("report_key")


def account_type() -> Column:
    """Return a request's account type, or null if its `id_type` is not recognized."""
    branches = (
        F.when(F.col("id_type") == label, code) for label, (code, _) in ID_TYPES.items()
    )
    return F.coalesce(*branches).alias("account_type")


def _raw_id_tokens() -> Column:
    id_lists = (
        F.when(F.col("id_type") == label, F.col(id_col))
        for label, (_, id_col) in ID_TYPES.items()
    )
    return F.split(F.coalesce(*id_lists), ",")


def listed_ids() -> Column:
    """Return the trimmed, non-empty ids from the list selected by `id_type`, keeping duplicates."""
    return F.array_remove(
        F.transform(_raw_id_tokens(), lambda token: F.trim(token)), ""
    )


def explode_id_tokens(requests: DataFrame) -> DataFrame:
    """Explode each request's comma-separated id list, keeping empty and duplicate tokens."""
    tokens = requests.select(
        "request_id",
        account_type(),
        F.posexplode(_raw_id_tokens()).alias("position", "raw_piece"),
    )
    account_id = F.trim("raw_piece").alias("account_id")
    return tokens.select(
        "request_id", "position", report_key(), "account_type", "raw_piece", account_id
    )


def explode_request_accounts(requests: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per request and distinct listed account, passing through `extra_columns`."""
    account_id = F.explode(F.array_distinct(listed_ids())).alias("account_id")
    return requests.select("request_id", account_id, account_type(), *extra_columns)


def get_requested_accounts(requests: DataFrame) -> DataFrame:
    """Return the distinct accounts listed across all requests."""
    return explode_request_accounts(requests).select(*ACCOUNT_KEY_COLUMNS).distinct()


def _get_analyst_account_ids(requests: DataFrame) -> DataFrame:
    exploded_ids = F.posexplode(listed_ids()).alias("position", "account_id")
    assigned = requests.where(F.col("assigned_da") != "")
    return assigned.select("assigned_da", account_type(), "request_id", exploded_ids)


def build_id_lists(requests: DataFrame, separator: str) -> DataFrame:
    """Concatenate all ids per analyst and account type into one string, in request order."""
    ids = _get_analyst_account_ids(requests)
    counts = {
        "id_count": F.lit(1),
        "request_count": (F.col("position") == 0).cast("int"),
    }
    groups = OrderedGroups(
        ids, ["assigned_da", "account_type"], ["request_id", "position"]
    )
    return groups.joined_text(ids, F.col("account_id"), separator, "id_list", counts)


def paginate_ids(requests: DataFrame, page_size: int, separator: str) -> DataFrame:
    """Split each account type's distinct ids, sorted as text, into pages of up to `page_size`."""
    accounts = get_requested_accounts(requests)
    groups = OrderedGroups(
        explode_request_accounts(requests), ["account_type"], ["account_id"]
    )
    id_list = F.array_join(F.sort_array(F.collect_list("account_id")), separator)
    return (
        groups.numbered(accounts, "number")
        .groupBy("account_type", F.ceil(F.col("number") / page_size).alias("page"))
        .agg(id_list.alias("id_list"), F.count("*").alias("id_count"))
    )


def resolve_cav_names(requests: DataFrame, asset_coverage: DataFrame) -> DataFrame:
    """Return the most frequent name variant for each requested CAV account that has assets."""
    requested_accounts = get_requested_accounts(
        requests.where(F.col("id_type") == "CAV ID")
    )
    name_variants = asset_coverage.where(F.col("account_identifier") == "CAV").select(
        F.col("customer_id").alias("account_id"), "customer_name"
    )
    canonical_names = most_frequent(name_variants, ["account_id"], "customer_name")
    return canonical_names.join(requested_accounts, "account_id", "left_semi").select(
        F.col("account_id").alias("cav_id"),
        null_to_empty("customer_name").alias("cav_name"),
        F.col("variants").alias("spelling_count"),
    )
