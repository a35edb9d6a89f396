"""Readers for the source tables.

Each table is a file or directory named `NAME.parquet` under the input directory. Alternatively,
pass 'catalog:DATABASE' to read from a database in any Spark catalog, such as a warehouse catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.sources.schemas import SCHEMAS

CATALOG_PREFIX = "catalog:"

# Accounts have a composite key because IDs are only unique within an account type.
ACCOUNT_KEY_COLUMNS = ("account_id", "account_type")

# Names of the account key columns in the installed base and its reports.
CUSTOMER_KEY_COLUMNS = ("customer_id", "account_identifier")

# Account ID and type column names for each of the seven fact tables.
FACT_TABLE_ACCOUNT_KEYS = {
    "installed_base": CUSTOMER_KEY_COLUMNS,
    "asset_coverage": CUSTOMER_KEY_COLUMNS,
    "support_cases": ("id", "flag"),
    "telemetry": ("id", "account_identifier"),
    "lifecycle_stages": ("customer_id", "customer_identifier"),
    "ea_details": ("account_id", "account_identifier"),
    "ea_eligibility": ("account_id", "account_identifier"),
}


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def get_table_path(input_dir: str, table: str) -> str:
    """Return the path of a table under `input_dir`."""
    return f"{input_dir}/{table}.parquet"


def get_catalog_table_name(input_dir: str, table: str) -> str | None:
    """Return the qualified catalog table name, or None if the input is a directory."""
    location = str(input_dir)
    return (
        f"{location.removeprefix(CATALOG_PREFIX)}.{table}"
        if location.startswith(CATALOG_PREFIX)
        else None
    )


def read_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema. No files are opened until an action runs."""
    if qualified_name := get_catalog_table_name(input_dir, table):
        return spark.table(qualified_name).to(SCHEMAS[table])
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(input_dir, table))


def read_tables(spark: SparkSession, input_dir: str, *tables: str) -> list[DataFrame]:
    """Read multiple tables in the given order."""
    return [read_table(spark, input_dir, table) for table in tables]


def read_validated_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read a table, raising an error if a declared column is missing or has the wrong type.

    Applying the schema without validation would silently read missing columns as null.
    """
    qualified_name = get_catalog_table_name(input_dir, table)
    raw_df = (
        spark.table(qualified_name)
        if qualified_name
        else spark.read.parquet(get_table_path(input_dir, table))
    )
    actual_types = dict(raw_df.dtypes)
    df = read_table(spark, input_dir, table)
    mismatches = [
        f"{name} should be {expected_type} but is {actual_types.get(name, 'missing')}"
        for name, expected_type in df.dtypes
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table}: {'; '.join(mismatches)}")
    return df


def with_account_keys(df: DataFrame, table: str) -> DataFrame:
    """Add standard `account_id` and `account_type` columns from a fact table's own key columns."""
    return df.withColumns(
        dict(
            zip(
                ACCOUNT_KEY_COLUMNS,
                map(F.col, FACT_TABLE_ACCOUNT_KEYS[table]),
                strict=True,
            )
        )
    )
