"""Validate the installed base's denormalized contract type fields against the mapping table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.operators.frames import drop_null_rows
from coverdesk.operators.joins import join_aggregates

# Contract type attributes that determine a line's upgrade eligibility and price.
PRICING_FIELDS = (
    "convertsto",
    "sntc_sspt_offer_flag",
    "current_sspt_flag",
    "service_level",
    "multiplier",
    "uplift",
)


def _count_field_values(df: DataFrame) -> DataFrame:
    """Unpivot the pricing fields and count rows per contract type, `field` and `line_value`."""
    string_columns = [F.col(name).cast("string") for name in PRICING_FIELDS]
    return (
        drop_null_rows(df, "contract_type")
        .groupBy("contract_type", *PRICING_FIELDS)
        .count()
        .select("contract_type", "count", *string_columns)
        .unpivot(["contract_type", "count"], None, "field", "line_value")
        .groupBy("contract_type", "field", "line_value")
        .agg(F.sum("count").alias("line_count"))
    )


def find_stale_mapping_values(
    installed_base: DataFrame, contract_types: DataFrame
) -> DataFrame:
    """Return line values, including nulls, that match no mapping row for their contract type."""
    join_keys = "contract_type", "field", "line_value"
    actual = _count_field_values(installed_base)
    expected = _count_field_values(contract_types)
    mapping_counts = contract_types.groupBy("contract_type").agg(
        F.count("*").alias("mapping_rows")
    )
    stale = join_aggregates(actual, expected, join_keys, "left_anti")
    problem = F.when(F.isnull("mapping_rows"), "unknown_type").otherwise("differs")
    return join_aggregates(stale, mapping_counts, ["contract_type"], "left").select(
        *join_keys, problem.alias("problem"), "line_count"
    )
