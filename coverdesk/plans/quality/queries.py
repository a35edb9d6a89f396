"""Entry points for data quality checks on the source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverdesk.defaults import RUN_DATE
from coverdesk.operators.frames import cast_decimals_to_double, union_all
from coverdesk.operators.parallel import run_concurrently
from coverdesk.plans.quality import mappings, row_counts, validation
from coverdesk.sinks.append_table import AppendTable
from coverdesk.sinks.folders import resolve_output_folder
from coverdesk.sinks.runs import DatedRun, RunLog, compute_content_hash
from coverdesk.sources.tables import (
    FACT_TABLE_ACCOUNT_KEYS,
    read_table,
    read_tables,
    read_validated_table,
)

QUARANTINE_SUMMARY_COLUMNS = """
    customer_id account_identifier product_id coverage ldos asset_list_amount
    default_service_list_price_usd reasons
""".split()


def source_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the rows per requested account in five sources."""
    tables = (
        "requests",
        "installed_base",
        "asset_coverage",
        "telemetry",
        "support_cases",
    )
    return row_counts.count_rows_per_account(*read_tables(spark, input_dir, *tables))


def case_row_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the support cases per requested id, matching parties by `party_id` in 'GU' rows."""
    return row_counts.count_cases_per_account(
        *read_tables(spark, input_dir, "requests", "support_cases")
    )


def source_null_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the nulls, blanks and zeros in every column of the seven fact tables."""
    return union_all(
        validation.profile_nulls(read_table(spark, input_dir, table), table)
        for table in FACT_TABLE_ACCOUNT_KEYS
    )


def approx_line_value_quantiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate annualized line value quantiles per product family, as a baseline for outliers."""
    return validation.estimate_line_value_quantiles(
        read_table(spark, input_dir, "installed_base")
    )


def contract_type_drift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find lines whose contract type pricing fields differ from the mapping table."""
    return mappings.find_stale_mapping_values(
        *read_tables(spark, input_dir, "installed_base", "contract_types")
    )


def installed_base_quarantine(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    run_id: str | None = None,
) -> DataFrame:
    """Split an installed base load into an accepted table and a quarantine table.

    Fails before writing if a column is missing or mistyped. Returns the quarantined lines. `run_id`
    defaults to a content hash, so each distinct load on a given day is written exactly once.
    """
    source_df = read_validated_table(spark, input_dir, "installed_base")
    output = resolve_output_folder(spark, output_dir)
    run = DatedRun(run_date, run_id or compute_content_hash(source_df))
    lines = validation.with_failure_reasons(source_df)
    splits = {
        "installed_base_accepted": lines.where("reasons = ''").drop("reasons"),
        "installed_base_quarantine": lines.where("reasons != ''"),
    }

    def write_split(name: str) -> DataFrame:
        table = AppendTable(output / name)
        RunLog(output, run).once(
            name, lambda: table.append(splits[name], run, keep_empty=True)
        )
        return table.read_run(run, splits[name].schema)

    _, quarantined = run_concurrently(spark, write_split, splits)
    return cast_decimals_to_double(quarantined.select(*QUARANTINE_SUMMARY_COLUMNS))
