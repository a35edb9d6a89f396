"""Summary metrics for each request's report, and the quality table that validates them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.functions import verdicts
from coverdesk.functions.lines import ANNUAL_AMOUNT, current_annual_amount, is_covered
from coverdesk.functions.numbers import (
    or_zero,
    printed_length,
    safe_divide,
    sum_or_zero,
)
from coverdesk.functions.text import is_null_or_not_in
from coverdesk.operators.frames import cast_decimals_to_double, union_all
from coverdesk.operators.groups import max_by_weight
from coverdesk.operators.joins import Lookup
from coverdesk.plans.pricing.rules import is_track_eligible
from coverdesk.plans.reports.attachment import (
    build_request_lookup,
    aggregate_by_request,
)
from coverdesk.plans.requests.accounts import report_key
from coverdesk.sources.tables import ACCOUNT_KEY_COLUMNS, with_account_keys


def _list_price_measures() -> dict[str, Column]:
    return {
        "line_count": F.count("*"),
        "list_price": sum_or_zero("default_service_list_price_usd"),
    }


def _is_upgradable() -> Column:
    return (
        is_track_eligible()
        & is_null_or_not_in("success_track_yorn", ["N"])
        & (or_zero("success_tracks_pricing_l2") > current_annual_amount())
    )


def _upgrade_measures() -> dict[str, Column]:
    """Return sum expressions over upgradable lines; each is null if there are no such lines."""
    amounts = {
        "current": current_annual_amount(),
        "level2": or_zero("success_tracks_pricing_l2"),
    }
    return {
        name: F.sum(F.when(_is_upgradable(), amount))
        for name, amount in amounts.items()
    }


def _integer_value_and_length(name: str) -> tuple[Column, Column]:
    rounded = F.bround(name, 0)
    value = rounded.try_cast("bigint")
    length = printed_length(rounded)
    return value.alias(f"{name}_value"), length.alias(f"{name}_length")


def compute_list_price_totals(installed_base: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the line count and total default service list price per request."""
    lines = with_account_keys(installed_base, "installed_base")
    return cast_decimals_to_double(
        aggregate_by_request(lines, links, _list_price_measures())
    )


def compute_upgrade_value(installed_base: DataFrame, links: DataFrame) -> DataFrame:
    """Compute the current cost and the level 2 track cost of each request's upgradable lines."""
    lines = with_account_keys(installed_base, "installed_base").where(_is_upgradable())
    totals = aggregate_by_request(lines, links, _upgrade_measures())
    return totals.select(
        "request_id",
        *_integer_value_and_length("current"),
        *_integer_value_and_length("level2"),
    )


def _compute_line_metrics(lines: DataFrame, links: DataFrame) -> DataFrame:
    measures = _list_price_measures() | _upgrade_measures()
    quarter = "contract_line_end_quarter"
    per_quarter = aggregate_by_request(
        lines, links, measures | {"renewal": sum_or_zero(ANNUAL_AMOUNT)}, [quarter]
    )
    return per_quarter.groupBy("request_id").agg(
        max_by_weight(quarter, "renewal").alias("major_renewal"),
        *(F.sum(name).alias(name) for name in measures),
    )


def _compute_coverage_metrics(assets: DataFrame, links: DataFrame) -> DataFrame:
    measures = {
        "covered_rows": F.count_if(is_covered()),
        "ib_value": sum_or_zero("asset_list_amount", is_covered()),
        "all_value": sum_or_zero("asset_list_amount"),
    }
    totals = aggregate_by_request(assets, links, measures)
    covered_value = F.col("ib_value")
    total_value = F.col("all_value")
    percentage = F.when(covered_value == 0, 0.0).otherwise(
        100 * safe_divide(covered_value, total_value)
    )
    return totals.where("covered_rows > 0").withColumn("coverage_pct", percentage)


def compute_report_metrics(
    installed_base: DataFrame,
    asset_coverage: DataFrame,
    links: DataFrame,
    request_lookup: Lookup | None = None,
) -> DataFrame:
    """Compute all summary metrics for each request with covered assets, scanning each table once.

    `ib_value` is the covered assets' value and `coverage_pct` their share of total asset value;
    `major_renewal` is the quarter in which the most contract value expires. Unlinked accounts are
    filtered out during the scan; pass `request_lookup` to reuse a lookup already built from `links`.
    """
    request_lookup = request_lookup or build_request_lookup(links)
    lines = request_lookup.thin_out(with_account_keys(installed_base, "installed_base"))
    assets = request_lookup.thin_out(
        with_account_keys(asset_coverage, "asset_coverage")
    )
    line_metrics = _compute_line_metrics(lines, links)
    report_metrics = _compute_coverage_metrics(assets, links).join(
        line_metrics, "request_id", "left"
    )
    upgrade_columns = *_integer_value_and_length("current"), *_integer_value_and_length(
        "level2"
    )
    output_columns = (
        "request_id",
        "ib_value",
        "coverage_pct",
        "major_renewal",
        "list_price",
        *upgrade_columns,
    )
    return cast_decimals_to_double(report_metrics.select(*output_columns))


def build_quality_table(
    report_metrics: DataFrame,
    requests: DataFrame,
    length_limit: int = verdicts.LENGTH_LIMIT,
) -> DataFrame:
    """Run six checks on each `compute_report_metrics` row and add an overall status colour."""
    checks = {
        "ib_value_check": verdicts.verdict_if(
            F.col("ib_value") < 0, verdicts.INCORRECT
        ),
        "coverage_check": verdicts.check_percentage(F.col("coverage_pct")),
        "renewal_check": verdicts.check_not_empty(F.col("major_renewal")),
        "list_price_check": verdicts.check_non_negative(F.col("list_price")),
        "current_length_check": verdicts.check_length(
            F.col("current_length"), length_limit
        ),
        "level2_length_check": verdicts.check_length(
            F.col("level2_length"), length_limit
        ),
    }
    checked = report_metrics.join(requests, "request_id").withColumns(checks)
    colour = verdicts.status_colour(*checks).alias("colour")
    return checked.select("request_id", report_key(), "customer_name", *checks, colour)


def find_unchecked_requests(
    requests: DataFrame,
    installed_base: DataFrame,
    asset_coverage: DataFrame,
    links: DataFrame,
) -> DataFrame:
    """Return requests excluded from the quality table for lack of covered assets, with the reason."""
    lines = with_account_keys(installed_base, "installed_base").select(
        *ACCOUNT_KEY_COLUMNS, F.lit(1).alias("line")
    )
    assets = with_account_keys(asset_coverage, "asset_coverage").select(
        *ACCOUNT_KEY_COLUMNS, "coverage"
    )
    measures = {
        "installed_base_rows": F.count("line"),
        "asset_coverage_rows": F.count_if(F.isnull("line")),
        "covered_rows": F.count_if(is_covered()),
    }
    counts = aggregate_by_request(union_all([lines, assets]), links, measures)
    verdict = (
        F.when(F.col("installed_base_rows") == 0, verdicts.NO_INSTALLED_BASE)
        .when(F.col("asset_coverage_rows") == 0, "No coverage data")
        .otherwise("Nothing covered")
    )
    unchecked = (
        requests.join(counts, "request_id", "left").fillna(0).where("covered_rows = 0")
    )
    output_columns = (
        "request_id",
        "customer_name",
        "installed_base_rows",
        "asset_coverage_rows",
    )
    return unchecked.select(*output_columns, verdict.alias("verdict"))
