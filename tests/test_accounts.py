"""Tests for account reports and account matching."""

from collections import defaultdict
from itertools import combinations

from coverdesk.plans.accounts import queries
from tests.builders import (
    make_asset_line,
    request,
    collect_sorted_rows,
    read_stored_rows,
)


def test_similar_accounts_approximates_brute_force_jaccard(spark, sample_dir):
    products_by_account = defaultdict(set)
    for row in read_stored_rows(sample_dir, "installed_base"):
        account = row["customer_id"], row["account_identifier"]
        if None not in (*account, row["product_id"]):
            products_by_account[account].add(row["product_id"])
    expected = {
        (*a, *b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(sorted(products_by_account.items()), 2)
        if min(len(x), len(y)) >= 5 and len(x & y) / len(x | y) >= 0.6
    }
    actual = collect_sorted_rows(queries.similar_accounts(spark, sample_dir))
    assert set(actual) <= expected
    assert len(actual) == len(set(actual)) >= 0.95 * len(expected)


def test_identical_product_sets_match_despite_duplicates_and_nulls(spark, inputs):
    products_by_account = {
        ("10", "SAV"): [*"abcde", "a", None],
        ("9", "GU"): "edcba",
        ("8", "GU"): [*"abcd", None],
        (None, "GU"): "abcde",
        ("7", None): "abcde",
    }
    lines = [
        make_asset_line(*account, product_id=product)
        for account in products_by_account
        for product in products_by_account[account]
    ]
    pairs_df = queries.similar_accounts(spark, inputs(installed_base=lines))
    assert collect_sorted_rows(pairs_df) == [("10", "SAV", "9", "GU", 5, 1.0)]


def test_placeholder_contract_numbers_do_not_link_accounts(spark, inputs):
    customer_contracts = [
        ("9", 1),
        ("10", 1),
        ("10", 2),
        ("11", 2),
        ("11", 0),
        ("12", 0),
        ("13", None),
    ]
    source_dir = inputs(
        installed_base=[
            make_asset_line(customer_id, contract_number=n)
            for customer_id, n in customer_contracts
        ]
    )
    assert collect_sorted_rows(
        queries.account_identity_groups(spark, source_dir).drop("account_identifier")
    ) == [
        ("10", "SAV:10", 3, 2),
        ("11", "SAV:10", 3, 2),
        ("12", "SAV:12", 1, 0),
        ("13", "SAV:13", 1, 0),
        ("9", "SAV:10", 3, 2),
    ]


def test_name_match_uses_min_edit_distance_and_skips_short_names(spark, inputs):
    names = [
        ("1", "Brawen Mills"),
        ("1", "Brawen Mill"),
        ("2", "Brawen Hills"),
        ("3", "Brawen M"),
    ]
    source_dir = inputs(
        requests=[
            request(1, id_type=None, customer_name="BRAWEN-MILLS."),
            request(2, id_type="Name only", customer_name="Brawen Mi"),
            request(3, customer_name="Brawen Mills"),
        ],
        installed_base=[
            make_asset_line(customer_id, customer_name=name)
            for customer_id, name in names
        ],
    )
    matches = collect_sorted_rows(queries.customer_name_match(spark, source_dir))
    assert matches == [(1, "1", "SAV", 0), (1, "2", "SAV", 1)]


def test_rollup_depth_distinguishes_null_keys_from_subtotals(spark, inputs):
    lines = [
        make_asset_line(asset_list_amount=1),
        make_asset_line(None, coverage=None, asset_list_amount=3),
    ]
    rollup_df = queries.coverage_rollup(spark, inputs(installed_base=lines))
    expected_metrics = 1, 2, 4.0, 1.0, 25.0
    assert collect_sorted_rows(rollup_df) == [
        (depth, None, None, None, *expected_metrics) for depth in range(4)
    ]
    empty_input_result = collect_sorted_rows(queries.coverage_rollup(spark, inputs()))
    assert empty_input_result == [(0, None, None, None, 0, 0, 0.0, 0.0, None)]


def test_end_of_support_buckets_start_at_midnight(spark, inputs):
    end_dates = [
        "2024-03-04 23:59:59",
        "3/5/2024 0:00",
        "3/5/2025 0:00",
        "3/5/2027 0:00",
        "soon",
    ]
    lines = [
        make_asset_line(ldos=end_date, asset_list_amount=n)
        for n, end_date in enumerate(end_dates, start=1)
    ]
    exposure_df = queries.end_of_support_exposure(spark, inputs(installed_base=lines))
    assert collect_sorted_rows(exposure_df) == [("1", "SAV", 1.0, 2.0, 3.0, 4.0, 5.0)]
