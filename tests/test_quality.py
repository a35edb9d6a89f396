"""Test source data quality checks against expected results computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from numbers import Number

import pyarrow.parquet as pq
import pytest

from coverdesk.functions.lines import ANNUALIZED_AMOUNT
from coverdesk.plans.quality import queries
from coverdesk.sources.schemas import SCHEMAS
from coverdesk.sources.tables import (
    FACT_TABLE_ACCOUNT_KEYS,
    SchemaMismatchError,
    read_table,
    get_table_path,
)
from tests.builders import make_asset_line, collect_sorted_rows, read_stored_rows


def test_null_profile_counts_every_column(spark, rough_dir, inputs):
    tables = {
        table: read_stored_rows(rough_dir, table) for table in FACT_TABLE_ACCOUNT_KEYS
    } | {"ea_details": []}
    expected = []
    for table, rows in tables.items():
        for column in SCHEMAS[table].names:
            values = [row[column] for row in rows]
            null_count = sum(value is None or value != value for value in values)
            blank_count = sum(
                isinstance(value, str) and not value.strip(" ") for value in values
            )
            zero_count = sum(
                isinstance(value, Number) and value == 0 for value in values
            )
            expected.append(
                (table, column, len(values), null_count, blank_count, zero_count)
            )
    assert collect_sorted_rows(
        queries.source_null_profile(spark, inputs(**tables))
    ) == sorted(expected)


@pytest.mark.parametrize("tables", ["sample_dir", "rough_dir"])
def test_approx_quantiles_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    amounts_by_family = defaultdict(list)
    for row in read_stored_rows(input_dir, "installed_base"):
        if row["coverage"] == "COVERED" and row[ANNUALIZED_AMOUNT] is not None:
            amounts_by_family[row["product_family"]].append(
                float(row[ANNUALIZED_AMOUNT])
            )
    actual = collect_sorted_rows(queries.approx_line_value_quantiles(spark, input_dir))
    assert len(actual) == len(amounts_by_family)
    for family, count, min_value, max_value, *quantiles in actual:
        values = sorted(amounts_by_family[family])
        assert (count, min_value, max_value) == (len(values), values[0], values[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            ranks = range(
                bisect_left(values, value) + 1, bisect_right(values, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_union_of_accepted_and_quarantined_lines_equals_source(
    spark, rough_dir, output
):
    queries.installed_base_quarantine(spark, rough_dir, output_dir=output.path)
    source_df = read_table(spark, rough_dir, "installed_base")
    accepted_df = (output / "installed_base_accepted").read().select(*source_df.columns)
    quarantined_df = (
        (output / "installed_base_quarantine").read().select(*source_df.columns)
    )
    assert not accepted_df.isEmpty() and not quarantined_df.isEmpty()
    assert collect_sorted_rows(
        accepted_df.union(quarantined_df)
    ) == collect_sorted_rows(source_df)


def test_same_day_loads_are_appended_idempotently(spark, inputs, output):
    for product_id in ("morning", "afternoon", "morning"):
        lines = [
            make_asset_line(product_id=product_id),
            make_asset_line(product_id=product_id, coverage="?"),
        ]
        input_dir = inputs(installed_base=lines)
        quarantined_df = queries.installed_base_quarantine(
            spark, input_dir, output_dir=output.path
        )
        assert collect_sorted_rows(quarantined_df, "product_id", "reasons") == [
            (product_id, "bad_coverage")
        ]
    accepted_df = (output / "installed_base_accepted").read()
    assert collect_sorted_rows(accepted_df, "product_id") == [
        ("afternoon",),
        ("morning",),
    ]


def test_missing_column_raises_schema_mismatch_before_writing(spark, inputs, output):
    input_dir = inputs(installed_base=[{}])
    path = get_table_path(input_dir, "installed_base")
    pq.write_table(pq.read_table(path).drop_columns("ldos"), path)
    with pytest.raises(SchemaMismatchError, match="ldos"):
        queries.installed_base_quarantine(spark, input_dir, output_dir=output.path)
    assert not output.exists()
