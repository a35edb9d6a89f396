"""Detect values that would break a report or be masked when the report fills nulls."""

from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from coverdesk.functions.lines import ANNUALIZED_AMOUNT, is_covered, support_end
from coverdesk.functions.text import is_null_or_not_in, null_to_empty
from coverdesk.operators.frames import drop_null_rows, union_all
from coverdesk.plans.requests.accounts import ACCOUNT_TYPES

COLUMNS_PER_SCAN = 13

# Quantiles reported for line values. The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 4000


def with_failure_reasons(installed_base: DataFrame) -> DataFrame:
    """Add `reasons`: a comma-separated list of failed checks, or '' for a valid line."""
    is_missing_id = null_to_empty("customer_id") == ""
    failure_conditions = {
        "no_account": is_missing_id
        | is_null_or_not_in("account_identifier", ACCOUNT_TYPES),
        "bad_coverage": is_null_or_not_in("coverage", ["COVERED", "NOT COVERED"]),
        "bad_ldos": support_end().isNull(),
        "negative_amount": F.least(
            "asset_list_amount", "default_service_list_price_usd"
        )
        < 0,
    }
    reasons = (
        F.when(condition, reason) for reason, condition in failure_conditions.items()
    )
    return installed_base.withColumn("reasons", F.concat_ws(",", *reasons))


def _build_column_profile_sql(field: StructField) -> str:
    """Build the profiling SQL for one column, computing only aggregates that apply to its type."""
    column = f"`{field.name}`"
    data_type = field.dataType
    nan_as_null = (
        f"nanvl({column}, NULL)"
        if isinstance(data_type, DoubleType | FloatType)
        else column
    )
    blank_count = (
        f"count_if(trim({column}) = '')" if isinstance(data_type, StringType) else "0L"
    )
    zero_count = (
        f"count_if({column} = 0)" if isinstance(data_type, NumericType) else "0L"
    )
    return f"""struct(
        '{field.name}' AS column_name,
        count(*) AS row_count,
        count(*) - count({nan_as_null}) AS null_count,
        {blank_count} AS blank_count,
        {zero_count} AS zero_count
    )"""


def profile_nulls(df: DataFrame, table: str) -> DataFrame:
    """Return one row per column with its counts of nulls (including NaN), blank strings and zeros.

    Columns are profiled in batches. Parquet column pruning still reads each only once, and narrow
    aggregations run several times faster than one that is too wide for code generation.
    """
    profiles = union_all(
        df.agg(
            F.array(
                *(F.expr(_build_column_profile_sql(field)) for field in fields)
            ).alias("columns")
        )
        for fields in batched(df.schema, COLUMNS_PER_SCAN)
    )
    return profiles.select(F.lit(table).alias("table_name"), F.inline("columns"))


def estimate_line_value_quantiles(installed_base: DataFrame) -> DataFrame:
    """Return the range and approximate quantiles of covered lines' annualized values per family."""
    amount = F.col(ANNUALIZED_AMOUNT).cast("double")
    lines = drop_null_rows(installed_base, ANNUALIZED_AMOUNT).where(is_covered())
    summary = lines.groupBy("product_family").agg(
        F.count("*").alias("line_count"),
        F.min(amount).alias("min_amount"),
        F.max(amount).alias("max_amount"),
        F.percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "at"
        ),
    )
    quantiles = {name: F.get("at", index) for index, name in enumerate(QUANTILES)}
    return summary.withColumns(quantiles).drop("at")
