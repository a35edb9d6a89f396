"""Account scorecards, adoption funnels and enterprise agreement (EA) migration candidates."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.functions.lines import is_covered
from coverdesk.functions.numbers import sum_or_zero
from coverdesk.operators.frames import (
    cast_decimals_to_double,
    drop_null_rows,
    union_all,
)
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS, with_account_keys

ADOPTION_STAGES = (1, 2, 3, 4, 5, 6)


def _any_flag_set(*flag_columns: str) -> Column:
    """Return an aggregate expression that is true if any row has 'Y' in any of `flag_columns`."""
    return F.count_if(F.lit("Y").isin(*map(F.col, flag_columns))) > 0


def build_scorecard(fact_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Build one row per account in any of the seven fact tables, with key metrics from each."""
    metrics_by_table = {
        "installed_base": [F.count("*").alias("line_count")],
        "asset_coverage": [
            sum_or_zero("asset_list_amount", is_covered()).alias("covered_value"),
            sum_or_zero("asset_list_amount").alias("asset_value"),
        ],
        "support_cases": [F.count_distinct("incident_id").alias("incident_count")],
        "telemetry": [F.count_distinct("appliance_id").alias("collector_count")],
        "lifecycle_stages": [F.max("stage").alias("top_stage")],
        "ea_details": [sum_or_zero("list_price").alias("agreement_value")],
        "ea_eligibility": [
            _any_flag_set("existing_ea_cust_id_flag").alias("has_agreement")
        ],
    }
    partial_metrics = union_all(
        drop_null_rows(
            with_account_keys(fact_tables[table], table), *ACCOUNT_KEY_COLUMNS
        )
        .groupBy(*ACCOUNT_KEY_COLUMNS)
        .agg(*aggregates)
        for table, aggregates in metrics_by_table.items()
    )
    metric_columns = partial_metrics.drop(*ACCOUNT_KEY_COLUMNS).columns
    scorecard = partial_metrics.groupBy(*ACCOUNT_KEY_COLUMNS).agg(
        *(F.max(name).alias(name) for name in metric_columns)
    )
    zero_fill_columns = [name for name in metric_columns if name != "top_stage"]
    return cast_decimals_to_double(scorecard.fillna(0, zero_fill_columns).fillna(False))


def build_adoption_funnel(lifecycle_stages: DataFrame) -> DataFrame:
    """Count accounts that are at or have reached each use case stage, with conversion rates."""
    use_case_column = "cx_usecase_name"
    account_keys = ("customer_id", "customer_identifier")
    stage_counts = [
        F.struct(
            F.lit(stage).alias("stage"),
            F.count_if(F.col("furthest") == stage).alias("accounts_at"),
            F.count_if(F.col("furthest") >= stage).alias("accounts_reached"),
        )
        for stage in ADOPTION_STAGES
    ]
    funnel = (
        drop_null_rows(lifecycle_stages, use_case_column, *account_keys)
        .where(F.col("stage").isin(*ADOPTION_STAGES))
        .groupBy(use_case_column, *account_keys)
        .agg(F.max("stage").alias("furthest"))
        .groupBy(use_case_column)
        .agg(F.array(*stage_counts).alias("stages"))
        .select(use_case_column, F.inline("stages"))
    )
    previous_reached = F.lag("accounts_reached").over(
        Window.partitionBy(use_case_column).orderBy("stage")
    )
    return funnel.withColumn(
        "conversion", F.try_divide("accounts_reached", previous_reached)
    )


def find_agreement_candidates(
    ea_eligibility: DataFrame, ea_details: DataFrame
) -> DataFrame:
    """Find eligible account architectures not yet on an EA, with their product and price totals."""
    group_keys = ["account_id", "account_identifier", "architecture"]
    is_eligible = _any_flag_set(
        "ea_mig_elig_cust_id_flag", "ea_mig_elig_cust_name_flag"
    )
    has_agreement = _any_flag_set(
        "existing_ea_cust_id_flag", "existing_ea_cust_name_flag"
    )
    grouped = drop_null_rows(ea_eligibility, *group_keys).groupBy(*group_keys)
    candidates = (
        grouped.agg((is_eligible & ~has_agreement).alias("open"))
        .where("open")
        .drop("open")
    )
    product_totals = ea_details.groupBy(*group_keys).agg(
        F.count_distinct("product_id").alias("product_count"),
        *(
            F.sum(name).alias(name)
            for name in ("item_qty", "list_price", "sspt_list_price")
        ),
    )
    return cast_decimals_to_double(
        candidates.join(product_totals, group_keys, "left").fillna(0)
    )
