"""What accounts have installed, what of it is under contract, and for how long."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.functions.dates import utc_midnight
from coverdesk.functions.lines import (
    ANNUAL_AMOUNT,
    is_covered,
    is_uncovered,
    support_end,
)
from coverdesk.functions.numbers import safe_divide, sum_or_zero
from coverdesk.functions.text import ascii_upper, is_full_match
from coverdesk.operators.frames import (
    cast_decimals_to_double,
    drop_null_rows,
    union_all,
)
from coverdesk.operators.groups import top_n_per_key
from coverdesk.operators.joins import join_aggregates
from coverdesk.sinks.folders import materialize
from coverdesk.sources.tables import CUSTOMER_KEY_COLUMNS

ROLLUP_LEVELS = ("sales_level_2", "business_entity_name", "product_family")


def renewals_by_quarter(installed_base: DataFrame) -> DataFrame:
    """Each account's covered contract value per quarter in which it ends, and the peak quarter."""
    lines = installed_base.withColumnRenamed("contract_line_end_quarter", "quarter")
    quarters = (
        drop_null_rows(lines, *CUSTOMER_KEY_COLUMNS)
        .where(is_covered() & is_full_match("quarter", "[0-9]{4}Q[1-4]"))
        .groupBy(*CUSTOMER_KEY_COLUMNS, "quarter")
        .agg(
            F.count_distinct("contract_number").alias("contract_count"),
            sum_or_zero(ANNUAL_AMOUNT).alias("amount"),
        )
    )
    # However large an account is, the calendar bounds its rows here.
    so_far = Window.partitionBy(*CUSTOMER_KEY_COLUMNS).orderBy("quarter")
    overall = so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    peak = F.min_by("quarter", F.struct(-F.col("amount"), "quarter")).over(overall)
    figures = {
        "running_amount": F.sum("amount").over(so_far),
        "share": safe_divide(F.col("amount"), F.sum("amount").over(overall)),
        "is_peak": F.col("quarter") == peak,
    }
    return cast_decimals_to_double(quarters.withColumns(figures))


def coverage_with_subtotals(installed_base: DataFrame) -> DataFrame:
    """Coverage per segment, entity and family; `depth` says how many of the three apply."""
    sums = {
        "line_count": F.count("*"),
        "asset_value": sum_or_zero("asset_list_amount"),
        "covered_value": sum_or_zero("asset_list_amount", is_covered()),
    }
    added_up = [sum_or_zero(name).alias(name) for name in sums]
    depth = F.lit(len(ROLLUP_LEVELS)) - sum(
        F.grouping(level) for level in ROLLUP_LEVELS
    )
    depths = [
        (*CUSTOMER_KEY_COLUMNS, *ROLLUP_LEVELS[:kept])
        for kept in range(len(ROLLUP_LEVELS) + 1)
    ]
    # With one row per account at every depth, counting distinct accounts is plain counting.
    per_account = (
        installed_base.groupBy(*CUSTOMER_KEY_COLUMNS, *ROLLUP_LEVELS)
        .agg(*(value.alias(name) for name, value in sums.items()))
        .groupingSets(depths, *CUSTOMER_KEY_COLUMNS, *ROLLUP_LEVELS)
        .agg(depth.alias("depth"), *added_up)
    )
    grand_total = installed_base.sparkSession.range(1).select(F.lit(0).alias("depth"))
    is_account = F.isnotnull("customer_id") & F.isnotnull("account_identifier")
    return cast_decimals_to_double(
        union_all([per_account, grand_total])
        .groupBy("depth", *ROLLUP_LEVELS)
        .agg(F.count_if(is_account).alias("account_count"), *added_up)
        .withColumn(
            "coverage_pct",
            100 * safe_divide(F.col("covered_value"), F.col("asset_value")),
        )
    )


def asset_value_by_support_horizon(
    installed_base: DataFrame, run_date: date
) -> DataFrame:
    """Each account's asset value, split by how soon after `run_date` support ends."""
    today, in_1y, in_3y = (
        utc_midnight(F.add_months(F.lit(run_date), n)) for n in (0, 12, 36)
    )
    end = F.col("support_end")
    horizons = {
        "ended_value": end < today,
        "within_1y_value": (end >= today) & (end < in_1y),
        "within_3y_value": (end >= in_1y) & (end < in_3y),
        "later_value": end >= in_3y,
        "unreadable_value": end.isNull(),
    }
    return cast_decimals_to_double(
        drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS)
        .withColumn("support_end", support_end())
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            *(
                sum_or_zero("asset_list_amount", due).alias(name)
                for name, due in horizons.items()
            )
        )
    )


def top_coverage_gaps(installed_base: DataFrame, places: int) -> DataFrame:
    """Each account's uncovered products whose missing service is worth most."""
    products = (
        drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS, "product_id")
        .where(is_uncovered())
        .groupBy(*CUSTOMER_KEY_COLUMNS, "product_id")
        .agg(
            sum_or_zero("default_service_list_price_usd").alias("service_value"),
            sum_or_zero("item_quantity").alias("quantity"),
        )
        .where("service_value > 0")
    )
    best = top_n_per_key(
        products, CUSTOMER_KEY_COLUMNS, [F.desc("service_value"), "product_id"], places
    )
    shown = *CUSTOMER_KEY_COLUMNS, "place", "product_id", "service_value", "quantity"
    return cast_decimals_to_double(best.select(*shown))


def discounts_by_partner(installed_base: DataFrame) -> DataFrame:
    """Each reseller's discount on covered lines, per business entity, beside the market's."""
    entity = "business_entity_name"
    partners = materialize(
        drop_null_rows(installed_base, "contract_line_net_price_usd")
        .where(is_covered() & (F.col("contract_line_list_price_usd") > 0))
        .where(F.trim("channel_partner_name") != "")
        .groupBy(ascii_upper(F.trim("channel_partner_name")).alias("partner"), entity)
        .agg(
            F.count("*").alias("line_count"),
            F.sum("contract_line_list_price_usd").alias("list_value"),
            F.sum("contract_line_net_price_usd").alias("net_value"),
        )
    )
    listed = F.col("list_value")
    given_up = F.col("list_value") - F.col("net_value")
    market = partners.groupBy(entity).agg(
        safe_divide(F.sum(given_up), F.sum(listed)).alias("market")
    )
    compared = join_aggregates(partners, market, [entity]).select(
        *partners.columns,
        (100 * safe_divide(given_up, listed)).alias("discount_pct"),
        (100 * F.col("market")).alias("market_discount_pct"),
    )
    return cast_decimals_to_double(compared)
