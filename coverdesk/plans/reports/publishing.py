"""Build and publish the seven report dashboard tables, one per fact table."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.dates import fill_missing_date, format_utc_timestamp
from coverdesk.functions.numbers import or_zero
from coverdesk.functions.text import is_digits, is_full_match, strip_decimal_suffix
from coverdesk.operators.frames import cast_decimals_to_double, fill_nulls_by_type
from coverdesk.operators.joins import Lookup
from coverdesk.plans.reports.attachment import join_to_requests, with_party_view
from coverdesk.plans.requests.accounts import report_key
from coverdesk.sinks.append_table import AppendTable
from coverdesk.sinks.folders import Folder
from coverdesk.sinks.runs import DatedRun, RunLog
from coverdesk.sources.tables import FACT_TABLE_ACCOUNT_KEYS, with_account_keys

log = logging.getLogger(__name__)

PUBLISHED_TABLES = tuple(
    f"published_{table}" for table in (*FACT_TABLE_ACCOUNT_KEYS, "requests")
)

# The columns of each published table, in order, after report_key and request_id.
PUBLISHED_COLUMNS = {
    "installed_base": """
        coverage contract_number covered_line_status contract_type contract_line_end_quarter
        contract_line_end_fiscal_year instance_shipped_fiscal_year offer_type_name asset_type ldos
        business_entity_name sub_business_entity_name product_family product_id product_type
        default_service_list_price_usd item_quantity annual_extended_contract_line_list_usd_amount
        annual_contract_line_net_usd_amount annualized_extended_contract_line_list_usd_amount
        annualized_contract_line_net_usd_amount contract_line_list_price_usd
        contract_line_net_price_usd asset_list_amount convertsto sntc_sspt_offer_flag
        current_sspt_flag offer_category_l1 service_level multiplier uplift adjusted_category
        sntc_pricing sspt_pricing success_tracks_pricing_l1 success_tracks_pricing_l2 eligible
        channel_partner_name service_brand_code success_track_yorn sales_level_2
    """.split(),
    "asset_coverage": """
        coverage asset_list_amount annual_contract_line_net_usd_amount contract_line_net_price_usd
    """.split(),
    "support_cases": """
        max_severity_int sr_creation_fy_quarter incdt_closed_fiscal_qtr_nm current_serial_number
        bug_cnt contract_number contract_type resolution_code part_number hybrid_product_family
        sub_tech_name sr_product_id case_number party_id party_name id be_int data_extracted_date
        adjusted_category initial_time_to_resolution final_time_to_resolution
        customer_ownership_time delivery_ownership_time incident_number st_product_sku creation_date
    """.split(),
    "telemetry": """
        party_id active_yorn equipment_type_description appliance_id inventory collection_date
        product_id product_family business_entity sub_business_entity equipment_type product_type
        last_date_of_support contract_number contract_lines_status updated_date eligible
        adjusted_category serial_number snt
    """.split(),
    "lifecycle_stages": """
        cx_usecase_name max_lifecycle_stage_name customer_max_life_cycle_stage
    """.split(),
    "ea_details": """
        account_id account_name architecture sub_architecture product_id product_family
        product_category sspt_list_price item_qty list_price account_identifier
    """.split(),
    "ea_eligibility": """
        account_id account_name architecture existing_ea_cust_id_flag existing_ea_cust_name_flag
        ea_mig_elig_cust_id_flag ea_mig_elig_cust_name_flag sspt_list_price item_qty
        account_identifier
    """.split(),
}


def _fill_numeric_nulls(rows: DataFrame) -> DataFrame:
    return rows.fillna(0)


def _clean_lines(lines: DataFrame) -> DataFrame:
    return _fill_numeric_nulls(lines).withColumns(
        {
            "sspt_pricing": F.bround("sspt_pricing", 2),
            "ldos": fill_missing_date(F.col("ldos")),
        }
    )


def _clean_cases(cases: DataFrame) -> DataFrame:
    is_numeric = is_full_match("bug_cnt", r"[0-9]+(\.[0-9]+)?")
    cleaned = with_party_view(cases).withColumns(
        {
            "max_severity_int": F.col("max_severity_int").try_cast("int"),
            "bug_cnt": F.when(is_numeric, F.col("bug_cnt").try_cast("double")),
            "hybrid_product_family": F.col("ru_bk_product_family_id"),
            "st_product_sku": F.col("product_sku"),
            "creation_date": fill_missing_date(
                format_utc_timestamp("incdt_creation_date")
            ),
            "data_extracted_date": fill_missing_date(
                format_utc_timestamp("data_extracted_date")
            ),
        }
    )
    return fill_nulls_by_type(cleaned)


def _clean_readings(readings: DataFrame) -> DataFrame:
    equipment_type = strip_decimal_suffix(F.coalesce("equipment_type", F.lit("0")))
    return readings.withColumns(
        {
            "party_id": or_zero("party_id"),
            "active_yorn": F.lit("Y"),
            "eligible": F.col("sspt_yorn"),
            "equipment_type": F.when(
                is_digits(equipment_type), equipment_type.try_cast("double")
            ),
            "last_date_of_support": fill_missing_date(F.col("last_date_of_support")),
            "collection_date": fill_missing_date(
                format_utc_timestamp("collection_date")
            ),
            "updated_date": fill_missing_date(format_utc_timestamp("updated_date")),
        }
    )


_CLEANERS_BY_TABLE = {
    "installed_base": _clean_lines,
    "support_cases": _clean_cases,
    "telemetry": _clean_readings,
}


def build_report_rows(
    table: str, facts: DataFrame, request_lookup: Lookup
) -> DataFrame:
    """Clean a fact table and join it to requests, preserving the decimal precision of amounts."""
    cleaned = _CLEANERS_BY_TABLE.get(table, _fill_numeric_nulls)(facts)
    joined = join_to_requests(with_account_keys(cleaned, table), request_lookup)
    return joined.select(report_key(), "request_id", *PUBLISHED_COLUMNS[table])


def cluster_by_request(rows: DataFrame) -> DataFrame:
    """Rebalance rows by `request_id` and sort within partitions before writing.

    This lets a filter on `request_id` skip unrelated row groups. A very large request is split
    across several files.
    """
    return rows.hint("rebalance", "request_id").sortWithinPartitions("request_id")


def publish(output: Folder, table: str, rows: DataFrame, run: DatedRun) -> DataFrame:
    """Idempotently append a run's rows to `published_TABLE` and return the stored rows.

    If there are no rows, log an alert and write nothing.
    """
    target = AppendTable(output / f"published_{table}")
    published = cast_decimals_to_double(rows)

    def append_rows() -> bool:
        if not (written := target.append(cluster_by_request(published), run)):
            log.warning("ALERT: run %s has no rows for %s; nothing written", run, table)
        return written

    RunLog(output, run).once(table, append_rows)
    return target.read_run(run, published.schema)
