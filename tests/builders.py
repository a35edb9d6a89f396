"""Builders for small test tables. Each row is a dict, and omitted columns default to null.

All customers, people and serial numbers in the tests are synthetic.
"""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from coverdesk.sources.schemas import SCHEMAS
from coverdesk.sources.tables import get_table_path

parse_timestamp = datetime.fromisoformat


def write_rows(path, table, rows):
    schema = to_arrow_schema(SCHEMAS[table])
    assert {name for row in rows for name in row} <= set(schema.names)
    decimal_columns = {
        field.name for field in schema if pa.types.is_decimal(field.type)
    }
    converted_rows = [
        row
        | {
            name: Decimal(str(row[name]))
            for name in decimal_columns
            if row.get(name) is not None
        }
        for row in rows
    ]
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(converted_rows, schema), path)


def write_tables(folder, tables):
    for table in SCHEMAS:
        write_rows(get_table_path(folder, table), table, tables.get(table, []))
    return str(folder)


def read_stored_rows(folder, table):
    return pq.read_table(get_table_path(folder, table)).to_pylist()


def request(request_id, ids="1", id_type="SAV ID", **columns):
    """Build a pending, in-process request with `ids` in all four ID list columns."""
    return {
        "request_id": request_id,
        "date_created": parse_timestamp("2024-01-10 08:00:00"),
        "modified": parse_timestamp("2024-01-10 08:00:00"),
        "id_type": id_type,
        **dict.fromkeys(["sav_id", "gu_id", "cav_id", "cr_party_id"], ids),
        "status": "Validated",
        "op_status": "In Process",
        "campaign_name": "Spring",
    } | columns


def make_asset_line(
    customer_id="1", account_identifier="SAV", coverage="COVERED", **columns
):
    """Build a row for the installed base or asset coverage table."""
    account = {"customer_id": customer_id, "account_identifier": account_identifier}
    return account | {"coverage": coverage} | columns


def make_reading(serial_number, collected_at, status=None, **columns):
    return {
        "id": "1",
        "account_identifier": "SAV",
        "serial_number": serial_number,
        "collection_date": collected_at and parse_timestamp(collected_at),
        "contract_lines_status": status,
    } | columns


def make_support_case(incident_id, opened_at=None, **columns):
    incident = {
        "incident_id": incident_id,
        "incdt_creation_date": opened_at and parse_timestamp(opened_at),
    }
    return incident | {"flag": "SAV", "id": "1"} | columns


def make_cell(title, value, column_id=None):
    return {"column_id": column_id, "title": title, "type": "TEXT", "value": value}


def make_sheet_row(row_id, *cells, modified="2024-03-04", row_no=None):
    row_no = row_id if row_no is None else row_no
    return {
        "row_id": row_id,
        "row_no": row_no,
        "modified_at": parse_timestamp(modified),
        "cells": list(cells),
    }


def make_in_process_row(row_id, request_id, *cells, analyst="ana", **row_kwargs):
    """Build a sheet row for an in-process request assigned to an analyst."""
    status_cells = make_cell("Status", "Validated"), make_cell(
        "OP Status", "In Process"
    )
    key_cells = make_cell("Request ID", request_id), make_cell("Assigned DA", analyst)
    return make_sheet_row(row_id, *key_cells, *status_cells, *cells, **row_kwargs)


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first. Timestamps are timezone-naive UTC."""

    def strip_timezone(value):
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    records = df.select(*columns or "*").toArrow().to_pylist()
    rows = [tuple(map(strip_timezone, record.values())) for record in records]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_parquet_mtimes(folder):
    """Return the modification time of every Parquet file under a folder, keyed by path."""
    return {
        path: path.stat().st_mtime_ns for path in Path(folder.path).rglob("*.parquet")
    }
