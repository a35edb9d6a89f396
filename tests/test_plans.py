"""Tests for physical plan properties that determine performance on large tables."""

import re

import pytest

from coverdesk.cli import JOBS
from coverdesk.plans.reports.attachment import (
    build_links_by_account,
    build_request_lookup,
)
from coverdesk.plans.reports.publishing import build_report_rows
from coverdesk.sources.tables import FACT_TABLE_ACCOUNT_KEYS, read_table
from tests.running import get_physical_plan


@pytest.fixture(autouse=True)
def unabridged_plans(configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})


def find_table_scans(df, table):
    return [
        line
        for line in get_physical_plan(df).splitlines()
        if f"/{table}.parquet" in line
    ]


def get_scanned_columns(scan):
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


@pytest.mark.parametrize(
    ("name", "table", "condition"),
    [
        ("pending_requests", "sheet_rows", "GreaterThanOrEqual(modified_at"),
        ("pending_requests", "requests", "IsNull(oa_url)"),
        ("uncovered_lines", "installed_base", "EqualTo(coverage,NOT COVERED)"),
        ("support_opportunity", "installed_base", "EqualTo(eligible,Y)"),
        ("upgrade_eligible_value", "installed_base", "In(adjusted_category"),
    ],
)
def test_filters_are_pushed_down(spark, small_dir, name, table, condition):
    [scan] = find_table_scans(JOBS[name](spark, small_dir), table)
    assert condition in scan.partition("PushedFilters: ")[2]


def test_columns_for_unused_metrics_are_pruned(spark, small_dir):
    [scan] = find_table_scans(JOBS["ib_attributes"](spark, small_dir), "installed_base")
    renewal_columns = {
        "contract_line_end_quarter",
        "annual_extended_contract_line_list_usd_amount",
    }
    assert get_scanned_columns(scan) == {
        "customer_id",
        "account_identifier",
        *renewal_columns,
    }


def test_nested_cell_schema_is_pruned_to_title_and_value(spark, small_dir):
    [scan] = find_table_scans(JOBS["sheet_to_rows"](spark, small_dir), "sheet_rows")
    assert get_scanned_columns(scan) == {
        "row_id",
        "row_no",
        "modified_at",
        "cells",
        "title",
        "value",
    }


@pytest.mark.parametrize(
    "name",
    ["report_qa_table", "opportunity_ranking", "source_row_counts", "coverage_rollup"],
)
def test_installed_base_is_scanned_once(spark, small_dir, name):
    assert len(find_table_scans(JOBS[name](spark, small_dir), "installed_base")) == 1


@pytest.mark.parametrize("table", FACT_TABLE_ACCOUNT_KEYS)
def test_publishing_with_small_request_lookup_avoids_shuffle(spark, small_dir, table):
    request_lookup = build_request_lookup(
        build_links_by_account(read_table(spark, small_dir, "requests"))
    )
    report_df = build_report_rows(
        table, read_table(spark, small_dir, table), request_lookup
    )
    assert not re.search(r"\bExchange", get_physical_plan(report_df))


@pytest.mark.parametrize(
    "name",
    [
        "top_uncovered_products",
        "opportunity_ranking",
        "sheet_to_rows",
        "open_case_backlog",
    ],
)
def test_rankings_apply_window_group_limit_before_shuffle(spark, small_dir, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", get_physical_plan(JOBS[name](spark, small_dir))
    )
