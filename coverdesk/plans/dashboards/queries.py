"""Entry points that refresh dashboard data. A rerun overwrites the previous output."""

from pyspark.sql import DataFrame, SparkSession

from coverdesk.plans.dashboards import feeds
from coverdesk.sinks.folders import resolve_output_folder
from coverdesk.sources.csv_files import csv_writer
from coverdesk.sources.exports import import_exports
from coverdesk.sources.tables import read_table, read_tables

# Case columns to verify, as they are most affected by the extract's casts and null filling.
CASE_VERIFICATION_COLUMNS = """
    flag id incident_number current_severity_int max_severity_int incdt_creation_date closed_date
    sr_time_to_close_days_cnt bug_cnt contract_number party_id resolution_code
    underlying_cause_description data_extracted_date
""".split()


def _overwrite_datasource(
    df: DataFrame, output_dir: str | None, name: str
) -> DataFrame:
    (resolve_output_folder(df.sparkSession, output_dir) / "datasources" / name).replace(
        csv_writer(df)
    )
    return df


def case_extracts(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Create or replace one typed, null-free support case extract per account type."""
    folder = resolve_output_folder(spark, output_dir) / "case_extracts"
    return feeds.replace_case_extracts(
        folder, read_table(spark, input_dir, "support_cases")
    )


def case_extract_replace(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Exercise a full refresh by writing the case extracts twice and reading them back."""
    output_dir = resolve_output_folder(spark, output_dir).path
    case_extracts(spark, input_dir, output_dir=output_dir)
    return case_extracts(spark, input_dir, output_dir=output_dir).select(
        *CASE_VERIFICATION_COLUMNS
    )


def case_datasource(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the cases, enriched from the contract types and the price list, as CSV."""
    sources = read_tables(
        spark, input_dir, "support_cases", "contract_types", "price_list"
    )
    return _overwrite_datasource(feeds.build_case_feed(*sources), output_dir, "cases")


def telemetry_datasource(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the readings, enriched with three groups of prices and the family's band, as CSV."""
    sources = read_tables(spark, input_dir, "telemetry", "price_list")
    return _overwrite_datasource(
        feeds.build_device_feed(*sources), output_dir, "devices"
    )


def installed_base_datasource(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the installed base, enriched from the price list and the contract mappings, as CSV."""
    sources = read_tables(
        spark, input_dir, "installed_base", "contract_types", "price_list"
    )
    service_mappings = read_tables(
        spark, input_dir, "software_contract_types", "combined_services"
    )
    lines = feeds.with_service_classification(
        feeds.build_line_feed(*sources), *service_mappings
    )
    return _overwrite_datasource(lines, output_dir, "installed_base")


def coverage_datasource(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the asset coverage rows, with numeric nulls set to 0, as CSV."""
    asset_coverage = read_table(spark, input_dir, "asset_coverage")
    return _overwrite_datasource(
        feeds.build_coverage_feed(asset_coverage), output_dir, "coverage"
    )


def subscription_datasource(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the enterprise agreement products, with their family's band, as CSV."""
    sources = read_tables(spark, input_dir, "ea_details", "price_list")
    return _overwrite_datasource(
        feeds.build_subscription_feed(*sources), output_dir, "subscriptions"
    )


def import_portal_exports(
    spark: SparkSession, input_dir: str, *, export_dir: str
) -> DataFrame:
    """Load the reporting portal's CSV exports for the account types used in requests."""
    return import_exports(export_dir, read_table(spark, input_dir, "requests"))
