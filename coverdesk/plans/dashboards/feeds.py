"""Prepare fact tables for dashboards: cast types, fill nulls and enrich from lookup tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverdesk.functions.lines import current_annual_amount, support_end
from coverdesk.functions.text import blank_to_null, normalize_mapping_key
from coverdesk.operators.frames import (
    cast_decimals_to_double,
    conform_to_schema,
    fill_nulls_by_type,
    union_all,
)
from coverdesk.operators.groups import most_frequent
from coverdesk.operators.joins import lookup_join
from coverdesk.plans.pricing.rules import support_prices, with_prices, with_uplift_price
from coverdesk.sinks.folders import Folder
from coverdesk.sources.schemas import (
    INT,
    SUPPORT_CASES_SCHEMA,
    TRACK_CODES,
    extend_schema,
)

# Case extracts omit the internal incident id and store severities as 32-bit integers.
CASE_EXTRACT_SCHEMA = extend_schema(
    StructType(
        [field for field in SUPPORT_CASES_SCHEMA if field.name != "incident_id"]
    ),
    current_severity_int=INT,
    max_severity_int=INT,
)

# Installed-base line and contract type columns exposed to dashboards.
LINE_COLUMNS = """
    customer_id account_identifier coverage contract_number contract_type product_id product_family
    item_quantity
""".split()
CONTRACT_TYPE_COLUMNS = (
    "convertsto",
    "sntc_sspt_offer_flag",
    "current_sspt_flag",
    "service_level",
)

# Price columns compared on the device dashboard, prefixed with their group to disambiguate them.
DEVICE_PRICE_COLUMNS = {
    "basic_sntp": "sntp",
    "support_sssnt": "sssnt",
    "support_sssnp": "sssnp",
    "track_l1nbd": "l1nbd",
    "track_l2nbd": "l2nbd",
}


def replace_case_extracts(folder: Folder, support_cases: DataFrame) -> DataFrame:
    """Overwrite and return the null-free case extracts, partitioned by account type (`id_type`)."""
    extracts = fill_nulls_by_type(
        conform_to_schema(support_cases, CASE_EXTRACT_SCHEMA)
    ).withColumn("id_type", F.col("flag"))
    folder.replace(extracts.write.format("parquet").partitionBy("id_type"))
    return folder.read(CASE_EXTRACT_SCHEMA).drop("id_type")


def with_family_band(df: DataFrame, price_list: DataFrame) -> DataFrame:
    """Add `family_band`, the product family's most frequent band in the price list."""
    bands = price_list.withColumnRenamed("adjusted_category", "family_band")
    most_frequent_bands = most_frequent(bands, ["product_family"], "family_band").drop(
        "variants"
    )
    return lookup_join(df, most_frequent_bands, ["product_family"], "left")


def build_case_feed(
    support_cases: DataFrame, contract_types: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Enrich each case with contract type details and its product's band and track prices."""
    case_columns = "incident_id", "id", "flag", "contract_type", "sr_product_id"
    cases = support_cases.select(
        *case_columns, F.col("sr_product_id").alias("product_id")
    )
    type_details = contract_types.select("contract_type", *CONTRACT_TYPE_COLUMNS)
    cases_with_details = lookup_join(cases, type_details, ["contract_type"], "left")
    product_band = F.col("adjusted_category").alias("product_band")
    priced_cases = with_prices(
        cases_with_details,
        cast_decimals_to_double(price_list),
        [product_band, *TRACK_CODES],
    )
    return priced_cases.select(
        *case_columns, *CONTRACT_TYPE_COLUMNS, "product_band", *TRACK_CODES
    )


def build_device_feed(telemetry: DataFrame, price_list: DataFrame) -> DataFrame:
    """Enrich each reading with its product's prices, a `priced` flag and its family's band."""
    reading_columns = "id account_identifier serial_number collection_date product_id product_family".split()
    price_columns = [
        F.col(code).cast("double").alias(name)
        for name, code in DEVICE_PRICE_COLUMNS.items()
    ]
    priced_readings = with_prices(
        telemetry.select(*reading_columns),
        price_list,
        [F.lit(1).alias("listed"), *price_columns],
    )
    return with_family_band(priced_readings, price_list).select(
        *reading_columns,
        F.isnotnull("listed").alias("priced"),
        *DEVICE_PRICE_COLUMNS,
        "family_band"
    )


def build_line_feed(
    installed_base: DataFrame, contract_types: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Enrich and price each line from the current lookup tables, not its denormalized values."""
    lines = installed_base.select(
        *LINE_COLUMNS,
        support_end().alias("support_end"),
        current_annual_amount().alias("current_amount")
    )
    type_details = contract_types.select(
        "contract_type", *CONTRACT_TYPE_COLUMNS, "multiplier", "uplift"
    )
    lines_with_details = lookup_join(lines, type_details, ["contract_type"], "left")
    priced_lines = with_prices(
        lines_with_details, price_list, ["snt", support_prices(), *TRACK_CODES]
    )
    enriched_lines = with_family_band(with_uplift_price(priced_lines), price_list)
    price_columns = "snt", "uplift_price", *TRACK_CODES
    return cast_decimals_to_double(
        enriched_lines.select(
            *lines.columns, *CONTRACT_TYPE_COLUMNS, *price_columns, "family_band"
        )
    )


def with_service_classification(
    lines: DataFrame, software_types: DataFrame, bundles: DataFrame
) -> DataFrame:
    """Add `software_list` and the combined service's `bundle_name`, looked up by contract type.

    Multiple values for a type are concatenated with '/' so the join does not duplicate lines.
    """
    mappings = union_all([software_types, bundles])
    grouped = mappings.groupBy(normalize_mapping_key("contract_type"))
    value_columns = "software_list", "bundle_name"
    concatenated_values = (
        F.array_join(F.sort_array(F.collect_set(name)), "/") for name in value_columns
    )
    classifications = grouped.agg(*map(blank_to_null, concatenated_values)).toDF(
        "code", *value_columns
    )
    keyed_lines = lines.withColumn("code", normalize_mapping_key("contract_type"))
    return lookup_join(keyed_lines, classifications, ["code"], "left").drop("code")


def build_coverage_feed(asset_coverage: DataFrame) -> DataFrame:
    """Return asset coverage with numeric nulls set to 0 and quantities truncated to integers."""
    integer_quantity = F.col("item_quantity").cast("bigint")
    return cast_decimals_to_double(
        asset_coverage.fillna(0).withColumn("item_quantity", integer_quantity)
    )


def build_subscription_feed(ea_details: DataFrame, price_list: DataFrame) -> DataFrame:
    """Return agreement products with numeric nulls set to 0 and `family_band` added."""
    enriched_products = with_family_band(
        cast_decimals_to_double(ea_details.fillna(0)), price_list
    )
    return enriched_products.select(*ea_details.columns, "family_band")
