"""Generate a synthetic, deliberately corrupted copy of the sample tables for tests.

The copy simulates production data issues: nulls throughout, duplicate rows, malformed strings,
and hot keys that account for a third of a table's rows.
"""

import random
from datetime import datetime, timedelta
from decimal import Decimal

from coverdesk.sources.schemas import SCHEMAS
from coverdesk.sources.tables import FACT_TABLE_ACCOUNT_KEYS
from tests.builders import read_stored_rows, write_tables

EDGE_CASE_STRINGS = [
    "",
    " ",
    "007",
    "12\n",
    'a "b", c\r\nd\\',
    "Žluť 😀",
    "٣",
    "1.",
    ".5",
    "N/A",
    "-3",
]

# Columns that are never null, or that distinguish duplicates from distinct rows.
PROTECTED_COLUMNS = {
    "requests": {"request_id", "date_created", "modified"},
    "sheet_rows": {"row_id", "row_no", "modified_at"},
    "tracker_calls": {"call_id", "request_id", "called_at"},
    "support_cases": {"incident_id", "flag", "data_extracted_date"},
}
KEY_COLUMNS = {
    "requests": ["request_id"],
    "sheet_rows": ["row_id", "modified_at"],
    "tracker_calls": ["call_id"],
    "support_cases": ["incident_id", "flag", "data_extracted_date"],
}
HOT_KEY = "10000011"
HOT_KEY_VALUES = {
    "requests": {
        "id_type": "GU ID",
        "gu_id": HOT_KEY,
        "assigned_da": "busy@example.com",
    },
    "sheet_rows": {"row_id": 1},
    "installed_base": {"contract_number": 5},
    "support_cases": {
        "current_serial_number": " hot1",
        "tech_name": None,
        "max_severity_int": 3,
        "sr_creation_fy_quarter": "2024Q1",
    },
    "telemetry": {"serial_number": "HOT1 ", "appliance_id": "COL1"},
}


def _corrupt_value(value, rng):
    if isinstance(value, list):
        return [
            _corrupt_value(item, rng)
            for item in value[: rng.choice([0, 9] + [99] * 18)]
        ]
    draw = rng.random()
    if draw < 0.02:
        return None
    if isinstance(value, dict):
        return {name: _corrupt_value(item, rng) for name, item in value.items()}
    if draw > 0.06:
        return value
    if isinstance(value, str):
        return rng.choice(
            [*EDGE_CASE_STRINGS, f" {value}", f"{value}\n", value.lower()]
        )
    if isinstance(value, float):
        return rng.choice([float("nan"), float("inf"), -1.5, 0.0])
    if isinstance(value, int | Decimal):
        return rng.choice([0 * value, -value])
    if isinstance(value, datetime):
        return value - timedelta(microseconds=1)
    return value


def _make_dirty_rows(table, rows, rng):
    hot_key_values = dict(
        zip(FACT_TABLE_ACCOUNT_KEYS.get(table, ()), (HOT_KEY, "GU"))
    ) | HOT_KEY_VALUES.get(table, {})
    protected_columns = PROTECTED_COLUMNS.get(table, set())
    rows = [row | hot_key_values if rng.random() < 1 / 3 else row for row in rows]
    rows = [
        {
            name: value if name in protected_columns else _corrupt_value(value, rng)
            for name, value in row.items()
        }
        for row in rows
    ]
    if table in KEY_COLUMNS:
        rows = list(
            {
                tuple(row[name] for name in KEY_COLUMNS[table]): row for row in rows
            }.values()
        )
    if table != "requests":
        rows += rng.sample(rows, len(rows) // 10)
    return rng.sample(rows, len(rows))


def write_dirty_tables(source_dir, output_dir):
    rng = random.Random(7)
    tables = {
        name: _make_dirty_rows(name, read_stored_rows(source_dir, name), rng)
        for name in SCHEMAS
    }
    return write_tables(output_dir, tables)
