"""Tests for pricing rules and the opportunity queries that use them."""

from itertools import product

from coverdesk.functions.lines import ANNUALIZED_AMOUNT
from coverdesk.plans.pricing import queries, rules
from coverdesk.reference_sql import load_sql
from coverdesk.sources.schemas import SUPPORT_CODES
from tests.builders import (
    parse_timestamp,
    make_asset_line,
    request,
    collect_sorted_rows,
)
from tests.comparison import assert_matches_sql

UPGRADABLE_LINE = {
    "product_id": "P",
    "eligible": "Y",
    "adjusted_category": "High",
    "convertsto": "SSSNT",
    "contract_type": "SNT",
    "sntc_sspt_offer_flag": "SP Base",
}


def test_uplift_matches_sql_for_every_rule_and_missing_price(spark, inputs):
    prices = {code: 100 + index for index, code in enumerate(SUPPORT_CODES)}
    price_list = [
        prices | {"product_sku": f"no {code}", code: None} for code in SUPPORT_CODES
    ]
    offer_contract_types = [
        name for uplifts in rules.OFFER_UPLIFTS.values() for name in uplifts
    ]
    contract_types = [
        *rules.UPLIFT_OVERRIDES,
        *offer_contract_types,
        *rules.STANDARD_UPLIFTS,
        "OTHER",
        None,
    ]
    combinations = product(
        contract_types,
        [*rules.UPGRADABLE_OFFERS, None],
        [*rules.SERVICE_LEVEL_PRICES, None],
        SUPPORT_CODES,
    )
    lines = [
        make_asset_line(
            contract_type=contract_type, sntc_sspt_offer_flag=offer, service_level=level
        )
        | {
            "product_id": f"no {code}",
            "multiplier": 1.25,
            "uplift": "25%",
            "contract_number": n,
        }
        for n, (contract_type, offer, level, code) in enumerate(combinations)
    ]
    input_dir = inputs(installed_base=lines, price_list=price_list)
    assert_matches_sql(
        queries.support_uplift(spark, input_dir), load_sql("support_uplift"), input_dir
    )


def test_opportunities_exclude_losses_and_round_half_to_even(spark, inputs):
    amounts = [("1", 9.75), ("1", 10), ("1", 10.01), ("2", 9.65), ("3", 11)]
    lines = [
        make_asset_line(customer_id, **UPGRADABLE_LINE, **{ANNUALIZED_AMOUNT: usd})
        for customer_id, usd in amounts
    ]
    input_dir = inputs(
        installed_base=lines,
        price_list=[{"product_sku": "P", "sssnt": 10, "l2nbd": 6, "l2swt": 4}],
    )
    for query in (queries.support_opportunity, queries.track_opportunity):
        opportunities = collect_sorted_rows(
            query(spark, input_dir), "customer_id", "line_count", "opportunity_usd"
        )
        assert opportunities == [("1", 2, 0.2), ("2", 1, 0.4)]
    assert collect_sorted_rows(queries.opportunity_totals(spark, input_dir)) == [
        (None, 0.6, 0.6, 1.2)
    ]


def test_baseline_opportunity_excludes_lines_unsupported_at_run_time(spark, inputs):
    input_dir = inputs(
        installed_base=[
            make_asset_line(
                coverage="NOT COVERED", product_id="P", ldos="6/1/2024 0:00"
            )
        ],
        price_list=[{"product_sku": "P", "snt": 500}, {"product_sku": "P", "snt": 250}],
    )
    assert collect_sorted_rows(queries.baseline_opportunity(spark, input_dir)) == [
        ("1", "SAV", 2, 0.75, 0.75)
    ]
    assert (
        collect_sorted_rows(
            queries.baseline_opportunity(
                spark, input_dir, run_time=parse_timestamp("2024-06-02")
            )
        )
        == []
    )


def test_recommended_estimate_prices_each_line_once_at_best_offer(spark, inputs):
    uncovered_line = make_asset_line(coverage="NOT COVERED", **UPGRADABLE_LINE)
    input_dir = inputs(
        requests=[request(1), request(2, "404")],
        installed_base=[
            uncovered_line | {"item_quantity": 2},
            uncovered_line | {"adjusted_category": "Low"},
            uncovered_line | {"product_id": "unlisted"},
            uncovered_line | {"product_type": "CABLE"},
        ],
        price_list=[
            {"product_sku": "P", "sspt_yorn": "Y", "snt": n, "sssnt": 2 * n}
            for n in (10, 12)
        ],
    )
    estimates = collect_sorted_rows(queries.recommended_estimate(spark, input_dir))
    assert estimates == [(1, 3, 1, 10.0, 40.0, 50.0), (2, 0, 0, 0.0, 0.0, 0.0)]


def test_expert_care_uses_custom_rates_and_flags_negative_values(spark, inputs):
    amounts = [("1", "High", 8000), ("1", "Low", 1000), ("2", "High", -400)]
    lines = [
        make_asset_line(customer_id, adjusted_category=band, **{ANNUALIZED_AMOUNT: usd})
        for customer_id, band, usd in amounts
    ]
    input_dir = inputs(installed_base=lines)
    assert collect_sorted_rows(
        queries.expert_care_opportunity(spark, input_dir, percents=["High=12.5"])
    ) == [
        ("1", "SAV", 1, 8.0, 1.0, "Correct"),
        ("2", "SAV", 1, -0.4, -0.05, "Negative Value"),
    ]


def test_expert_care_family_rate_overrides_band_rate(spark, inputs):
    rates = [(" own ", 0.2), ("OWN", 0.3), ("free", 0), ("blank", None), (None, 0.1)]
    common_fields = {"adjusted_category": "High", ANNUALIZED_AMOUNT: 1000}
    input_dir = inputs(
        installed_base=[
            make_asset_line(family, product_family=family, **common_fields)
            for family in ("Own", "free", "blank", "new")
        ],
        expert_care_rates=[
            {"product_family": family, "adjusted_category": "High", "rate": rate}
            for family, rate in rates
        ],
    )
    result_df = queries.expert_care_opportunity(spark, input_dir)
    actual = collect_sorted_rows(result_df, "customer_id", "opportunity_kusd")
    assert dict(actual) == {"Own": 0.2, "free": 0, "blank": 0.1, "new": 0.1}


def test_duplicate_price_list_rows_do_not_affect_segment(spark, inputs):
    priced_line = make_asset_line(
        coverage="NOT COVERED", product_id="P", sales_level_2="East"
    )
    input_dir = inputs(
        installed_base=[
            priced_line,
            make_asset_line(sales_level_2="West"),
            make_asset_line(sales_level_2="West"),
        ],
        price_list=[{"product_sku": "P", "snt": 1}] * 3,
    )
    ranking_df = queries.opportunity_ranking(spark, input_dir)
    assert collect_sorted_rows(ranking_df, "segment", "total_usd") == [("West", 3.0)]
