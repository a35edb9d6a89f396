"""Tests that dashboard exports have the expected contents and are overwritten on refresh."""

import csv
from collections import Counter
from pathlib import Path

import pandas as pd

from coverdesk.plans.dashboards import queries
from coverdesk.plans.dashboards.feeds import CASE_EXTRACT_SCHEMA
from coverdesk.sources.csv_files import read_csv
from coverdesk.sources.schemas import BIGINT, DOUBLE, INT, TEXT, TIMESTAMP
from tests.builders import (
    parse_timestamp,
    make_support_case,
    make_asset_line,
    make_reading,
    collect_sorted_rows,
    read_stored_rows,
)


def test_refresh_removes_stale_id_type_partitions(spark, inputs, output):
    initial_dir = inputs(
        support_cases=[
            make_support_case(1, flag="GU"),
            make_support_case(2, flag="CAV"),
        ]
    )
    queries.case_extracts(spark, initial_dir, output_dir=output.path)
    invalid_values = {
        "current_severity_int": 2**31,
        "final_time_to_resolution": float("nan"),
    }
    updated_dir = inputs(
        support_cases=[make_support_case(3, flag="GU", **invalid_values)]
    )
    extracts_df = queries.case_extracts(spark, updated_dir, output_dir=output.path)
    assert [name for name in (output / "case_extracts").names() if "=" in name] == [
        "id_type=GU"
    ]
    assert collect_sorted_rows(
        extracts_df, *invalid_values, "party_name", "closed_date"
    ) == [(0, 0.0, "", None)]
    assert "incident_id" not in extracts_df.columns


def test_device_csv_contains_latest_run_with_unique_headers(spark, inputs, output):
    prices = [
        {
            "product_sku": "P",
            "product_family": "F",
            "adjusted_category": "Mid",
            "sntp": 1.5,
        }
    ]
    for serial in ("old", ' "new", 2'):
        reading = make_reading(
            serial, "2024-03-10 10:30:00.000001", product_id="P", product_family="F"
        )
        source_dir = inputs(telemetry=[reading], price_list=prices)
        result_df = queries.telemetry_datasource(
            spark, source_dir, output_dir=output.path
        )
    csv_dir = (output / "datasources" / "devices").path
    assert collect_sorted_rows(
        read_csv(spark, csv_dir, result_df.schema)
    ) == collect_sorted_rows(result_df)
    [path] = Path(csv_dir).glob("*.csv")
    headers, values = csv.reader(path.read_text().splitlines())
    assert len(set(headers)) == len(values) and ' "new", 2' in values


def test_asset_lines_are_enriched_from_contract_and_price_lookups(spark, inputs):
    stale_fields = {
        "sntc_sspt_offer_flag": "Combined Services",
        "ldos": "4/9/2027 0:00",
    }
    family = {"product_family": "F"}
    source_dir = inputs(
        installed_base=[
            make_asset_line(
                contract_type="SPAR2", product_id="P", **family, **stale_fields
            ),
            {},
        ],
        contract_types=[
            {"contract_type": "SPAR2", "sntc_sspt_offer_flag": "SP Base"},
            {},
        ],
        price_list=[
            {"product_sku": "P", "adjusted_category": "Low", "sssne": 7, **family}
        ],
    )
    columns = "sntc_sspt_offer_flag", "uplift_price", "family_band", "support_end"
    assert collect_sorted_rows(
        queries.installed_base_datasource(spark, source_dir), *columns
    ) == [
        (None, 0.0, None, parse_timestamp("2100-01-01")),
        ("SP Base", 7.0, "Low", parse_timestamp("2027-04-09")),
    ]


def test_extracts_preserve_all_cases_and_only_fill_missing_values(spark, rough_dir):
    defaults_by_type = {TEXT: "", INT: 0, BIGINT: 0, DOUBLE: 0.0, TIMESTAMP: None}

    def fill_missing(value, field):
        return defaults_by_type[field.dataType] if pd.isna(value) else value

    expected = [
        tuple(fill_missing(row[field.name], field) for field in CASE_EXTRACT_SCHEMA)
        for row in read_stored_rows(rough_dir, "support_cases")
    ]
    actual = queries.case_extracts(spark, rough_dir).toArrow().to_pylist()
    assert Counter(tuple(row.values()) for row in actual) == Counter(expected)


def test_installed_base_csv_round_trips(spark, rough_dir, output):
    result_df = queries.installed_base_datasource(
        spark, rough_dir, output_dir=output.path
    )
    stored_df = read_csv(
        spark, (output / "datasources" / "installed_base").path, result_df.schema
    )
    assert collect_sorted_rows(stored_df.fillna("")) == collect_sorted_rows(
        result_df.fillna("")
    )
