"""Entry points for line prices and sales opportunities."""

from collections.abc import Sequence
from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from coverdesk.defaults import RUN_TIME
from coverdesk.operators.frames import frame_from_rows
from coverdesk.plans.pricing import line_prices, opportunities
from coverdesk.plans.reports.attachment import build_links_by_id
from coverdesk.plans.requests.selection import filter_in_process, filter_pending
from coverdesk.sources.schemas import EXPERT_CARE_RATES_SCHEMA
from coverdesk.sources.tables import read_table, read_tables


def _read_lines_and_prices(spark: SparkSession, input_dir: str) -> list[DataFrame]:
    return read_tables(spark, input_dir, "installed_base", "price_list")


def support_uplift(spark: SparkSession, input_dir: str) -> DataFrame:
    """Price the recommended support upgrade for every installed-base line."""
    return line_prices.compute_uplift_prices(*_read_lines_and_prices(spark, input_dir))


def service_level_price(spark: SparkSession, input_dir: str) -> DataFrame:
    """Price every line by its service level and multiplier."""
    return line_prices.compute_service_level_prices(
        *_read_lines_and_prices(spark, input_dir)
    )


def price_list_gaps(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find missing and conflicting prices, with the number of installed lines that they affect."""
    return line_prices.find_price_gaps(*_read_lines_and_prices(spark, input_dir))


def support_end_dates(
    spark: SparkSession, input_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Parse mixed-format last-date-of-support strings and flag products whose support has ended."""
    return line_prices.summarize_support_end_dates(
        read_table(spark, input_dir, "installed_base"), run_time
    )


def display_classes(
    spark: SparkSession, input_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Aggregate account lines by class: covered opportunity, uncovered opportunity or excluded."""
    return line_prices.aggregate_by_display_class(
        read_table(spark, input_dir, "installed_base"), run_time
    )


def baseline_opportunity(
    spark: SparkSession, input_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate basic service revenue from each account's uncovered, still supported products."""
    return opportunities.compute_baseline_opportunity(
        *_read_lines_and_prices(spark, input_dir), run_time
    )


def support_opportunity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate incremental revenue per account from moving covered lines to the support upgrade."""
    return opportunities.compute_support_opportunity(
        *_read_lines_and_prices(spark, input_dir)
    )


def track_opportunity(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate incremental revenue per account from moving covered lines to the level 2 track."""
    return opportunities.compute_track_opportunity(
        *_read_lines_and_prices(spark, input_dir)
    )


def opportunity_ranking(
    spark: SparkSession,
    input_dir: str,
    *,
    run_time: datetime = RUN_TIME,
    places: int = 20
) -> DataFrame:
    """Return the top `places` accounts by total opportunity in each sales segment."""
    return opportunities.rank_accounts_by_opportunity(
        *_read_lines_and_prices(spark, input_dir), run_time, places
    )


def opportunity_totals(
    spark: SparkSession, input_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Sum the basic service, support upgrade and track opportunities over all accounts."""
    return opportunities.compute_overall_opportunities(
        *_read_lines_and_prices(spark, input_dir), run_time
    )


def request_opportunities(
    spark: SparkSession, input_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Compute the three opportunity amounts for each pending request's report."""
    links = build_links_by_id(filter_pending(read_table(spark, input_dir, "requests")))
    return opportunities.compute_request_opportunities(
        *_read_lines_and_prices(spark, input_dir), links, run_time
    )


def recommended_estimate(
    spark: SparkSession, input_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate the total opportunity for each in-process request's coverage report."""
    requests = filter_in_process(read_table(spark, input_dir, "requests"))
    lines, prices = _read_lines_and_prices(spark, input_dir)
    return opportunities.estimate_recommended_service_cost(
        requests, lines, prices, run_time
    )


def expert_care_opportunity(
    spark: SparkSession, input_dir: str, *, percents: Sequence[str] = ()
) -> DataFrame:
    """Estimate each account's expert-care opportunity in thousands of USD, and check its sign.

    Rates are read from the `expert_care_rates` table by default. To replace them, pass per-band
    percentages in `percents`, such as 'High=12.5'.
    """
    rate_overrides = [
        (None, band, Decimal(percent) / 100)
        for band, percent in (entry.split("=") for entry in percents)
    ]
    if rate_overrides:
        rates = frame_from_rows(spark, rate_overrides, EXPERT_CARE_RATES_SCHEMA)
    else:
        rates = read_table(spark, input_dir, "expert_care_rates")
    return opportunities.compute_expert_care_opportunity(
        read_table(spark, input_dir, "installed_base"), rates
    )
