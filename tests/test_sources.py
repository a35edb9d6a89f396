"""Tests for source schema validation and CSV reading and writing."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverdesk.plans.dashboards.queries import import_portal_exports
from coverdesk.sources import exports
from coverdesk.sources.csv_files import csv_writer, read_csv
from coverdesk.sources.schemas import SCHEMAS
from coverdesk.sources.tables import (
    SchemaMismatchError,
    read_table,
    read_validated_table,
    get_table_path,
)
from coverdesk.streaming.queries import stream_sheet_upsert
from tests.builders import make_cell, request, collect_sorted_rows, make_sheet_row


@pytest.mark.parametrize("table", SCHEMAS)
def test_declared_schemas_match_sample_tables(spark, small_dir, table):
    parquet_schema = pq.read_schema(get_table_path(small_dir, table))
    assert read_validated_table(spark, small_dir, table).columns == parquet_schema.names


def test_schema_validation_reports_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"customer_id": [1]}), get_table_path(tmp_path, "lifecycle_stages")
    )
    error_pattern = "customer_id should be string but is bigint.*missing"
    with pytest.raises(SchemaMismatchError, match=error_pattern):
        read_validated_table(spark, str(tmp_path), "lifecycle_stages")


def test_catalog_can_be_used_as_input_source(spark, inputs):
    input_dir = inputs(sheet_rows=[make_sheet_row(1, make_cell("Status", "New"))])
    versions_df = read_table(spark, input_dir, "sheet_rows")
    versions_df.write.saveAsTable("default.sheet_rows")
    assert collect_sorted_rows(
        read_validated_table(spark, "catalog:default", "sheet_rows")
    ) == collect_sorted_rows(versions_df)
    assert collect_sorted_rows(
        stream_sheet_upsert(spark, "catalog:default"), "status"
    ) == [("New",)]


def test_csv_round_trip_is_lossless(spark, output):
    # Synthetic edge cases that CSV readers often corrupt.
    values = [
        "007",
        " a ",
        " ",
        "a,b",
        '"',
        '""',
        'say "hi", ok',
        "a\nb",
        "a\r\nb",
        "a\r",
        "\n",
    ]
    values += [
        "\\",
        '\\"',
        "#note",
        "\ttab",
        "Žluť 😀",
        "﻿mark",
        "null",
        "\x00",
        "a\x00b",
    ]
    df = spark.createDataFrame(pa.table({"first": values, "last": values[::-1]}))
    csv_writer(df).save(output.path)
    assert collect_sorted_rows(
        read_csv(spark, output.path, df.schema)
    ) == collect_sorted_rows(df)


def write_exports(export_dir, account_type, line_end="\n", **csv_bodies):
    for export_name in exports.EXPORT_HEADERS:
        path = Path(exports.get_export_path(export_dir, account_type, export_name))
        path.parent.mkdir(parents=True, exist_ok=True)
        header = ",".join(exports.get_export_headers(account_type, export_name))
        path.write_text(
            f"{header}\n{csv_bodies.get(export_name, '')}", newline=line_end
        )
    return str(export_dir)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["unix", "windows"])
def test_import_reads_only_exports_for_requested_account_types(
    spark, inputs, tmp_path, line_end
):
    renewals_csv = '007,"A, B",P1,2021,1.50\n'
    export_dir = write_exports(
        tmp_path / "exports", "GU", line_end, renewals=renewals_csv
    )
    input_dir = inputs(
        requests=[request(1, id_type="GU ID"), request(2, id_type="sav id")]
    )
    imported_df = import_portal_exports(spark, input_dir, export_dir=export_dir)
    assert collect_sorted_rows(imported_df) == [
        ("renewals", "GU", "007", "A, B", "P1", "2021", 1.5)
    ]
    assert (
        collect_sorted_rows(
            import_portal_exports(spark, inputs(), export_dir=export_dir)
        )
        == []
    )


def test_import_fails_on_type_mismatch(spark, inputs, tmp_path):
    export_dir = write_exports(tmp_path / "exports", "SAV", coverage="1,Name,lots\n")
    with pytest.raises(Exception, match="MALFORMED|FAILED_READ_FILE"):
        import_portal_exports(
            spark, inputs(requests=[request(1)]), export_dir=export_dir
        ).collect()
