"""Annual revenue opportunities by account, by request and overall."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.functions.lines import current_annual_amount, is_appliance, is_covered
from coverdesk.functions.numbers import or_zero, sum_or_zero
from coverdesk.functions.text import normalize_mapping_key
from coverdesk.functions.verdicts import check_non_negative
from coverdesk.operators.frames import cast_decimals_to_double, drop_null_rows
from coverdesk.operators.groups import max_by_weight, top_n_per_key
from coverdesk.operators.joins import lookup_join
from coverdesk.plans.pricing import rules
from coverdesk.plans.reports.attachment import (
    build_links_by_account,
    aggregate_by_request,
)
from coverdesk.sinks.folders import materialize
from coverdesk.sources.tables import CUSTOMER_KEY_COLUMNS, with_account_keys

LEVEL2_CODES = ("l2nbd", "l2swt")
OPPORTUNITY_COLUMNS = ("baseline_usd", "support_usd", "track_usd")


def _to_thousands(usd: Column) -> Column:
    return (usd / 1000).cast("double")


def _estimated_track_price() -> Column:
    return F.col("l2nbd") + F.col("l2swt")


def _incremental_revenue(new_price: Column) -> Column:
    """Return `new_price` minus the current annual amount, or null if the price is null or lower."""
    return F.when(
        new_price >= current_annual_amount(), new_price - current_annual_amount()
    )


def compute_baseline_opportunity(
    installed_base: DataFrame, price_list: DataFrame, run_time: datetime
) -> DataFrame:
    """Sum the basic service price of eligible uncovered lines per account, in thousands of USD."""
    lines = drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS).where(
        rules.is_basic_service_eligible(run_time)
    )
    account_totals = materialize(
        rules.with_prices(lines, price_list, ["snt"])
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(F.count("*").alias("line_count"), sum_or_zero("snt").alias("usd"))
    )
    return account_totals.select(
        *CUSTOMER_KEY_COLUMNS,
        "line_count",
        _to_thousands(F.col("usd")).alias("opportunity_kusd"),
        account_totals.agg(_to_thousands(F.sum("usd"))).scalar().alias("total_kusd"),
    )


def compute_support_opportunity(
    installed_base: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Sum incremental support upgrade revenue per account, excluding lines that would cost less."""
    lines = drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS).where(
        rules.is_support_upgrade_eligible()
    )
    priced_lines = rules.with_uplift_price(
        rules.with_prices(lines, price_list, [rules.support_prices()])
    )
    incremental_revenue = _incremental_revenue(F.col("uplift_price"))
    account_totals = priced_lines.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        F.count(incremental_revenue).alias("line_count"),
        F.bround(F.sum(incremental_revenue), 1).alias("opportunity_usd"),
    )
    return cast_decimals_to_double(account_totals.where("line_count > 0"))


def compute_track_opportunity(
    installed_base: DataFrame, price_list: DataFrame
) -> DataFrame:
    """Sum incremental level 2 track revenue per account, excluding lines that would cost less."""
    lines = drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS).where(
        rules.is_track_eligible()
    )
    return cast_decimals_to_double(
        rules.with_prices(lines, price_list, LEVEL2_CODES)
        .where(_estimated_track_price() >= current_annual_amount())
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(is_appliance()).alias("appliance_lines"),
            F.sum(_estimated_track_price()).alias("estimate_usd"),
            F.sum(current_annual_amount()).alias("current_usd"),
        )
        .withColumn(
            "opportunity_usd", F.bround(F.col("estimate_usd") - F.col("current_usd"), 1)
        )
    )


def _with_all_prices(
    installed_base: DataFrame, price_list: DataFrame, *extra_columns: Column
) -> DataFrame:
    price_columns = "snt", rules.support_prices(), *LEVEL2_CODES, *extra_columns
    lines = rules.with_prices(
        drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS), price_list, price_columns
    )
    return rules.with_uplift_price(lines)


def _opportunity_aggregates(run_time: datetime) -> dict[str, Column]:
    """Build aggregate expressions for the three opportunities; each is null if no line qualifies."""
    revenues = (
        F.when(rules.is_basic_service_eligible(run_time), or_zero("snt")),
        F.when(
            rules.is_support_upgrade_eligible(),
            _incremental_revenue(F.col("uplift_price")),
        ),
        F.when(
            rules.is_track_eligible(), _incremental_revenue(_estimated_track_price())
        ),
    )
    return {
        name: F.sum(revenue).alias(name)
        for name, revenue in zip(OPPORTUNITY_COLUMNS, revenues, strict=True)
    }


def _format_opportunity_totals(totals: DataFrame) -> DataFrame:
    """Round the support and track amounts and add `total_usd`, treating null amounts as 0."""
    rounded = totals.withColumns(
        {name: F.bround(name, 1) for name in ("support_usd", "track_usd")}
    )
    return rounded.withColumn("total_usd", sum(map(or_zero, OPPORTUNITY_COLUMNS)))


def compute_overall_opportunities(
    installed_base: DataFrame, price_list: DataFrame, run_time: datetime
) -> DataFrame:
    """Sum the three opportunities over all accounts in one row; each is null if no line qualifies."""
    totals = _with_all_prices(installed_base, price_list).agg(
        *_opportunity_aggregates(run_time).values()
    )
    return cast_decimals_to_double(_format_opportunity_totals(totals))


def compute_request_opportunities(
    installed_base: DataFrame,
    price_list: DataFrame,
    links: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Sum the three opportunities per request with linked lines; each is null if no line qualifies."""
    lines = with_account_keys(
        _with_all_prices(installed_base, price_list), "installed_base"
    )
    totals = aggregate_by_request(lines, links, _opportunity_aggregates(run_time))
    return cast_decimals_to_double(_format_opportunity_totals(totals))


def rank_accounts_by_opportunity(
    installed_base: DataFrame, price_list: DataFrame, run_time: datetime, top_n: int
) -> DataFrame:
    """Return the `top_n` accounts by total opportunity in each sales segment."""
    # Duplicate price list rows fan out the join. Count each line once when choosing the segment.
    price_row_number = F.row_number().over(
        Window.partitionBy("product_sku").orderBy("snt")
    )
    line_count = F.count_if(or_zero("listing") <= 1).alias("votes")
    totals = (
        _with_all_prices(installed_base, price_list, price_row_number.alias("listing"))
        .groupBy(*CUSTOMER_KEY_COLUMNS, "sales_level_2")
        .agg(line_count, *_opportunity_aggregates(run_time).values())
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            max_by_weight("sales_level_2", "votes").alias("segment"),
            *(F.sum(name).alias(name) for name in OPPORTUNITY_COLUMNS),
        )
    )
    account_totals = _format_opportunity_totals(
        totals.dropna("all", subset=OPPORTUNITY_COLUMNS).fillna(0)
    )
    top_accounts = top_n_per_key(
        account_totals, ["segment"], [F.desc("total_usd"), *CUSTOMER_KEY_COLUMNS], top_n
    )
    output_columns = (
        *CUSTOMER_KEY_COLUMNS,
        "segment",
        "place",
        *OPPORTUNITY_COLUMNS,
        "total_usd",
    )
    return cast_decimals_to_double(top_accounts.select(*output_columns))


def estimate_recommended_service_cost(
    requests: DataFrame,
    installed_base: DataFrame,
    price_list: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Estimate the cost of putting each request's eligible uncovered lines under contract.

    A line is quoted the support upgrade if the line, its band and the price list all allow it,
    and basic service otherwise. Its cost is the unit price times the quantity (1 if null).
    The price list is deduplicated by product, keeping the lowest price. Requests with no eligible
    lines get zeros.
    """
    product_prices = price_list.groupBy("product_sku").agg(
        F.min("snt").alias("basic_price"),
        F.min(F.when(F.col("sspt_yorn") == "Y", F.col("sssnt"))).alias("upgrade_price"),
    )
    eligible_lines = installed_base.where(rules.is_basic_service_eligible(run_time))
    lines = with_account_keys(eligible_lines, "installed_base")
    is_upgrade_eligible = (F.col("eligible") == "Y") & F.col("adjusted_category").isin(
        *rules.UPGRADE_BANDS
    )
    offer = (
        F.when(is_upgrade_eligible & F.isnotnull("upgrade_price"), "upgrade")
        .when(F.isnotnull("basic_price"), "basic")
        .otherwise("unpriced")
    )
    quantity = F.coalesce("item_quantity", F.lit(1))
    aggregates = {
        "line_count": F.count("*"),
        "unpriced_lines": F.count_if(offer == "unpriced"),
        "basic_usd": sum_or_zero(F.col("basic_price") * quantity, offer == "basic"),
        "upgrade_usd": sum_or_zero(
            F.col("upgrade_price") * quantity, offer == "upgrade"
        ),
    }
    priced_lines = rules.with_prices(
        lines, product_prices, ["basic_price", "upgrade_price"]
    )
    totals = aggregate_by_request(
        priced_lines, build_links_by_account(requests), aggregates
    )
    return cast_decimals_to_double(
        requests.select("request_id")
        .join(totals, "request_id", "left")
        .fillna(0)
        .withColumn("total_opportunity_usd", F.col("basic_usd") + F.col("upgrade_usd"))
    )


def compute_expert_care_opportunity(
    installed_base: DataFrame, rates: DataFrame
) -> DataFrame:
    """Compute the expert care opportunity on each account's covered lines, in thousands of USD.

    Each line's annual amount is multiplied by its family's rate, falling back to its band's
    default; lines with neither are excluded. Duplicate rates resolve to the lowest value. Credits
    reduce the total and can make it negative, so the output includes a `sign_check` column.
    """
    family_key = normalize_mapping_key("product_family")
    band_column = "adjusted_category"
    family_rates = rates.groupBy(family_key.alias("family")).agg(
        F.min("rate").alias("own_rate")
    )
    default_rates = (
        rates.where(family_key.isNull())
        .groupBy(band_column)
        .agg(F.min("rate").alias("rate"))
    )
    lines = (
        drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS)
        .where(is_covered())
        .withColumn("family", family_key)
    )
    lines_with_rates = lookup_join(
        lookup_join(lines, family_rates, ["family"], "left"),
        default_rates,
        [band_column],
        "left",
    )
    rate = F.coalesce("own_rate", "rate")
    return (
        lines_with_rates.where(rate.isNotNull())
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            _to_thousands(F.sum(current_annual_amount())).alias("contract_kusd"),
            _to_thousands(F.sum(current_annual_amount() * rate).cast("double")).alias(
                "opportunity_kusd"
            ),
        )
        .withColumn("sign_check", check_non_negative(F.col("opportunity_kusd")))
    )
