"""Line-level pricing and classification, and checks for missing or conflicting list prices."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.lines import support_end, support_has_ended
from coverdesk.functions.numbers import sum_or_zero
from coverdesk.operators.frames import cast_decimals_to_double, drop_null_rows
from coverdesk.plans.pricing import rules
from coverdesk.sources.schemas import SERVICE_CODES
from coverdesk.sources.tables import CUSTOMER_KEY_COLUMNS

_LINE_ID_COLUMNS = (*CUSTOMER_KEY_COLUMNS, "contract_number", "product_id")


def compute_uplift_prices(
    installed_base: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Compute the price of the recommended support upgrade for each line."""
    priced_lines = rules.with_prices(
        installed_base, price_list, [rules.support_prices()]
    )
    output_columns = (
        *_LINE_ID_COLUMNS,
        "contract_type",
        "sntc_sspt_offer_flag",
        "uplift_price",
    )
    return cast_decimals_to_double(
        rules.with_uplift_price(priced_lines).select(*output_columns)
    )


def compute_service_level_prices(
    installed_base: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Price each line by service level and multiplier, using the combined services rule."""
    price_columns = rules.base_price().alias("base_price"), rules.level_price().alias(
        "level_price"
    )
    priced_lines = rules.with_prices(
        installed_base, price_list, [rules.support_prices()]
    )
    return cast_decimals_to_double(
        priced_lines.select(*_LINE_ID_COLUMNS, "service_level", *price_columns)
    )


def summarize_support_end_dates(
    installed_base: DataFrame, run_time: datetime
) -> DataFrame:
    """Count lines by product and raw `ldos` value, adding the parsed date and `ended_flag`."""
    return (
        installed_base.groupBy("product_id", "ldos")
        .count()
        .select(
            "product_id",
            "ldos",
            support_end().alias("support_end"),
            F.when(support_has_ended(run_time), "Y").otherwise("N").alias("ended_flag"),
            F.col("count").alias("line_count"),
        )
    )


def aggregate_by_display_class(
    installed_base: DataFrame, run_time: datetime
) -> DataFrame:
    """Return the line count and total service list price per account and display class."""
    grouped_lines = drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS).groupBy(
        *CUSTOMER_KEY_COLUMNS, rules.display_class(run_time).alias("display_class")
    )
    total_price = sum_or_zero("default_service_list_price_usd").alias(
        "service_list_price"
    )
    return cast_decimals_to_double(
        grouped_lines.agg(F.count("*").alias("line_count"), total_price)
    )


def find_price_gaps(installed_base: DataFrame, price_list: DataFrame) -> DataFrame:
    """Find missing or conflicting prices per installed product and service code, with line counts."""
    required_prices = (
        drop_null_rows(installed_base, "product_id")
        .groupBy("product_id")
        .agg(F.count("*").alias("line_count"))
        .withColumn("service_code", F.explode(F.lit(SERVICE_CODES)))
    )
    price_stats = (
        price_list.unpivot("product_sku", SERVICE_CODES, "service_code", "price")
        .groupBy(F.col("product_sku").alias("product_id"), "service_code")
        .agg(
            F.count("price").alias("prices"),
            F.min("price").alias("low"),
            F.max("price").alias("high"),
        )
    )
    has_conflict = F.col("low") < F.col("high")
    problem = (
        F.when(F.isnull("prices"), "not_listed")
        .when(F.col("prices") == 0, "no_price")
        .when(has_conflict, "conflict")
    )
    gaps = required_prices.join(
        price_stats, ["product_id", "service_code"], "left"
    ).select(
        "product_id",
        "service_code",
        problem.alias("problem"),
        F.when(has_conflict, F.col("low")).alias("min_price"),
        F.when(has_conflict, F.col("high")).alias("max_price"),
        "line_count",
    )
    return cast_decimals_to_double(drop_null_rows(gaps, "problem"))
