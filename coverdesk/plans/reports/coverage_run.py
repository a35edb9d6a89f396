"""Build the coverage report, showing covered and uncovered assets for each request's accounts."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.lines import ANNUAL_AMOUNT, is_uncovered
from coverdesk.functions.numbers import sum_or_zero
from coverdesk.functions.text import clean_serial, remove_spaces
from coverdesk.operators.frames import (
    cast_decimals_to_double,
    conform_to_schema,
    drop_null_rows,
    union_all,
)
from coverdesk.operators.joins import lookup_join
from coverdesk.operators.parallel import run_concurrently
from coverdesk.plans.reports.attachment import (
    join_to_requests,
    resolve_account_cases,
    build_links_by_account,
    build_request_lookup,
)
from coverdesk.plans.reports.publishing import cluster_by_request
from coverdesk.plans.requests.accounts import get_requested_accounts
from coverdesk.plans.requests.selection import filter_in_process
from coverdesk.sinks.append_table import AppendTable
from coverdesk.sinks.folders import Folder
from coverdesk.sources.schemas import (
    AMOUNT,
    BIGINT,
    DOUBLE,
    INT,
    TEXT,
    TIMESTAMP,
    extend_schema,
    build_schema,
)
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS, with_account_keys

SOURCE_TABLES = ("requests", "installed_base", "asset_coverage", "support_cases")

_ACCOUNT_SCHEMA = build_schema(account_id=TEXT, account_type=TEXT, customer_name=TEXT)

# Schemas of the report's four account views. Stored extracts also include request_id.
VIEW_SCHEMAS = {
    "uncovered": extend_schema(
        _ACCOUNT_SCHEMA,
        product_id=TEXT,
        product_family=TEXT,
        product_type=TEXT,
        ldos=TEXT,
        quantity=AMOUNT,
        service_list_price=AMOUNT,
    ),
    "contracts": extend_schema(
        _ACCOUNT_SCHEMA,
        contract_number=BIGINT,
        contract_type=TEXT,
        line_status=TEXT,
        end_quarter=TEXT,
        offer_group=TEXT,
        business_entity_name=TEXT,
        product_id=TEXT,
        quantity=AMOUNT,
        annual_list_price=AMOUNT,
    ),
    "coverage": extend_schema(
        _ACCOUNT_SCHEMA,
        coverage=TEXT,
        quantity=AMOUNT,
        asset_list_amount=AMOUNT,
        asset_net_amount=AMOUNT,
    ),
    "cases": extend_schema(
        _ACCOUNT_SCHEMA,
        incident_number=TEXT,
        max_severity=INT,
        incident_status=TEXT,
        entry_channel_name=TEXT,
        tech_name=TEXT,
        opened_at=TIMESTAMP,
        closed_at=TIMESTAMP,
        resolution_hours=DOUBLE,
        serial_number=TEXT,
    ),
}
COLUMN_RENAMES = {
    "item_quantity": "quantity",
    "default_service_list_price_usd": "service_list_price",
    "covered_line_status": "line_status",
    "contract_line_end_quarter": "end_quarter",
    "sntc_sspt_offer_flag": "offer_group",
    ANNUAL_AMOUNT: "annual_list_price",
    "max_severity_int": "max_severity",
    "incdt_creation_date": "opened_at",
    "closed_date": "closed_at",
    "final_time_to_resolution": "resolution_hours",
    "current_serial_number": "serial_number",
}


def _conform_to_view(df: DataFrame, view: str) -> DataFrame:
    return conform_to_schema(df.withColumnsRenamed(COLUMN_RENAMES), VIEW_SCHEMAS[view])


def build_uncovered_view(installed_base: DataFrame) -> DataFrame:
    """Return the lines without a service contract, using the report's column names."""
    lines = with_account_keys(installed_base, "installed_base")
    return _conform_to_view(lines.where(is_uncovered()), "uncovered")


def build_contracts_view(installed_base: DataFrame) -> DataFrame:
    """Return the lines with a contract, active or not, using the report's column names."""
    lines = with_account_keys(installed_base, "installed_base")
    return _conform_to_view(drop_null_rows(lines, "contract_number"), "contracts")


def filter_to_requested_accounts(view_df: DataFrame, requests: DataFrame) -> DataFrame:
    """Filter to requested accounts, without duplicating rows when several requests list an account."""
    filtered_df = lookup_join(
        drop_null_rows(view_df, *ACCOUNT_KEY_COLUMNS),
        get_requested_accounts(requests),
        ACCOUNT_KEY_COLUMNS,
        "left_semi",
    )
    return cast_decimals_to_double(filtered_df)


def read_extract(output: Folder, view: str) -> DataFrame:
    """Read a stored extract. Rows are clustered by `request_id`, so filters on it can skip data."""
    return (output / "extracts" / view).read(
        extend_schema(VIEW_SCHEMAS[view], request_id=BIGINT)
    )


def _append_new_serials(table: AppendTable, cases: DataFrame) -> None:
    serials = cases.select("request_id", clean_serial("serial_number").alias("serial"))
    existing_serials = table.read(serials.schema)
    new_serials = (
        drop_null_rows(serials, "serial")
        .distinct()
        .join(existing_serials, serials.columns, "left_anti")
    )
    table.append(new_serials, run=max(map(int, table.runs()), default=0) + 1)


def _build_summary(requests: DataFrame, output: Folder, link_prefix: str) -> DataFrame:
    aggregates_by_view = {
        "uncovered": [
            F.count("*").alias("uncovered_rows"),
            sum_or_zero("service_list_price").alias("uncovered_list_price"),
        ],
        "contracts": [F.count_distinct("contract_number").alias("contract_count")],
        "coverage": [F.count("*").alias("coverage_rows")],
        "cases": [F.count("*").alias("case_rows")],
    }
    view_metrics = union_all(
        read_extract(output, view).groupBy("request_id").agg(*aggregates)
        for view, aggregates in aggregates_by_view.items()
    )
    metric_names = view_metrics.drop("request_id").columns
    totals = view_metrics.groupBy("request_id").agg(
        *(F.max(name).alias(name) for name in metric_names)
    )
    report_url = F.concat(F.lit(link_prefix), remove_spaces("customer_name")).alias(
        "report_url"
    )
    summary = requests.join(totals, "request_id", "left").select(
        "request_id", *metric_names, report_url
    )
    return cast_decimals_to_double(summary.fillna(0))


def run(
    sources: Mapping[str, DataFrame], output: Folder, link_prefix: str
) -> DataFrame:
    """Write the extracts for all in-process requests and return each one's totals and report URL.

    A rerun overwrites the extracts. `case_serials` is append-only and receives only the
    (request, serial number) pairs it doesn't already contain.
    """
    requests = filter_in_process(sources["requests"])
    request_lookup = build_request_lookup(build_links_by_account(requests))
    views = {
        "uncovered": build_uncovered_view(sources["installed_base"]),
        "contracts": build_contracts_view(sources["installed_base"]),
        "coverage": _conform_to_view(
            with_account_keys(sources["asset_coverage"], "asset_coverage"), "coverage"
        ),
        "cases": _conform_to_view(
            resolve_account_cases(sources["support_cases"]), "cases"
        ),
    }

    def write_extract(view: str) -> None:
        extract_df = cluster_by_request(join_to_requests(views[view], request_lookup))
        (output / "extracts" / view).replace(extract_df.write.format("parquet"))

    run_concurrently(output.spark, write_extract, views)
    _append_new_serials(
        AppendTable(output / "case_serials", "run"), read_extract(output, "cases")
    )
    return _build_summary(requests, output, link_prefix)
