"""Apply tracker updates to a stored copy of the sheet."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.dates import timestamp_literal, format_utc_timestamp
from coverdesk.functions.numbers import or_zero
from coverdesk.functions.text import blank_to_null, null_to_empty
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.plans.sheet.cells import (
    COLUMN_NAMES,
    get_current_rows,
    field_value,
    field_columns,
    deduplicate_by_request,
    request_key,
    upsert_cell,
)
from coverdesk.plans.sheet.layout import build_column_map
from coverdesk.sinks.folders import Folder
from coverdesk.sinks.keyed_table import KeyedTable
from coverdesk.sources.schemas import (
    BOOLEAN,
    CELL_SCHEMA,
    REQUESTS_SCHEMA,
    SHEET_ROWS_SCHEMA,
    TIMESTAMP,
    extend_schema,
)

# Fields populated when a row is inserted, and fields updated when its request is closed.
NEW_ROW_FIELDS = (
    "Request ID",
    "Date Created",
    "Assigned DA",
    "Customer Name",
    "ID TYPE",
    "SAV ID",
    "GU ID",
    "CAV ID",
    "CR Party ID",
    "Status",
)
CLOSING_FIELDS = ("Status", "OP Status", "Assigned DA", "Uploaded Time")

# `modified_at` keeps the source timestamp, which is used to compare pulls. Locally edited rows also
# store the edit time and their original cells. `stand_in` marks a locally inserted placeholder
# row, which is soft-deleted by setting its cells to null.
STORED_ROWS_SCHEMA = extend_schema(
    SHEET_ROWS_SCHEMA,
    edited_at=TIMESTAMP,
    unedited_cells=SHEET_ROWS_SCHEMA["cells"].dataType,
    stand_in=BOOLEAN,
)


def _nullify_columns(df: DataFrame, *names: str) -> DataFrame:
    return df.withColumns(
        {name: F.lit(None).cast(STORED_ROWS_SCHEMA[name].dataType) for name in names}
    )


def _clear_edit_metadata(df: DataFrame) -> DataFrame:
    return _nullify_columns(df, "edited_at", "unedited_cells")


def read_active_rows(table: KeyedTable) -> DataFrame:
    """Read the stored sheet, excluding soft-deleted rows."""
    return table.read().where(F.isnotnull("cells"))


def refresh_sheet_copy(output: Folder, versions: DataFrame) -> KeyedTable:
    """Upsert newer row versions into the stored copy of the sheet and return the table.

    A placeholder row is soft-deleted once a source row has been pulled for the same request.
    """
    table = KeyedTable(output / "sheet", STORED_ROWS_SCHEMA, ["row_id"])
    source_rows = _clear_edit_metadata(get_current_rows(versions, "cells")).withColumn(
        "stand_in", F.lit(False)
    )
    table.upsert_newer(source_rows, "modified_at")
    active_rows = read_active_rows(table).select("*", request_key())
    source_keys = active_rows.where(~F.col("stand_in")).select("request_key").distinct()
    superseded = active_rows.where("stand_in").join(
        source_keys, "request_key", "left_semi"
    )
    if not superseded.isEmpty():
        table.upsert(_nullify_columns(superseded, "cells"))
    return table


def _tracker_field_value(title: str, run_time: datetime) -> Column:
    """Return the expression that populates the given sheet field for a tracker request."""
    if title == "Uploaded Time":
        return format_utc_timestamp(timestamp_literal(run_time))
    if title == "Date Created":
        return format_utc_timestamp("date_created")
    if COLUMN_NAMES.get(title) not in REQUESTS_SCHEMA.names:
        raise ValueError(f"the tracker has no column for the sheet field {title!r}")
    return F.col(COLUMN_NAMES[title]).cast("string")


def _build_blank_cells(sheet: DataFrame, titles: Sequence[str]) -> dict[str, Column]:
    """Map each title to a null-valued cell with the sheet's column id and type."""
    column_map = build_column_map(sheet).where(F.col("title").isin(*titles))
    metadata_by_title = {
        title: rest
        for title, *rest in column_map["title", "column_id", "column_type"].collect()
    }

    def build_blank_cell(title: str) -> Column:
        column_id, column_type = metadata_by_title.get(title, (None, None))
        return F.struct(*map(F.lit, (column_id, title, column_type, None))).cast(
            CELL_SCHEMA
        )

    return {title: build_blank_cell(title) for title in titles}


def append_missing_requests(
    table: KeyedTable, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Append a row for each request missing from the sheet and return a summary of the new rows.

    New rows get negative row ids to avoid collisions with ids from later pulls.
    """
    sheet = read_active_rows(table)
    bounds = or_zero(F.max("row_no")), F.least(F.min("row_id"), F.lit(0))
    [[max_row_no, min_row_id]] = sheet.agg(*bounds).collect()
    existing_keys = sheet.select(request_key()).distinct()
    join_condition = F.col("request_id").cast("string") == F.col("request_key")
    missing_requests = OrderedGroups(requests, [], ["request_id"]).numbered(
        requests.join(existing_keys, join_condition, "left_anti"), "number"
    )
    cells = [
        blank_cell.withField("value", _tracker_field_value(title, run_time))
        for title, blank_cell in _build_blank_cells(sheet, NEW_ROW_FIELDS).items()
    ]
    new_rows = missing_requests.select(
        (min_row_id - F.col("number")).alias("row_id"),
        (max_row_no + F.col("number")).alias("row_no"),
        timestamp_literal(run_time).alias("modified_at"),
        F.filter(F.array(*cells), lambda cell: cell["value"] != "").alias("cells"),
        F.lit(True).alias("stand_in"),
    )
    table.upsert(_clear_edit_metadata(new_rows))
    request_id, *other_fields = (
        blank_to_null(field_value(t)).alias(COLUMN_NAMES[t]) for t in NEW_ROW_FIELDS
    )
    cell_count = F.size("cells").alias("cell_count")
    return table.last_change().select(request_id, "row_no", *other_fields, cell_count)


def update_fields(
    table: KeyedTable, requests: DataFrame, titles: Sequence[str], run_time: datetime
) -> DataFrame:
    """Update the given fields in each request's sheet row and return those fields for all rows.

    Earlier edits are reverted on rows that are no longer the authoritative row for any of these
    requests, so the result does not depend on how pulls were batched across earlier runs.
    """
    sheet = read_active_rows(table)
    request_updates = requests.select(
        F.col("request_id").cast("string").alias("request_key"),
        F.array(
            *(null_to_empty(_tracker_field_value(title, run_time)) for title in titles)
        ).alias("values"),
    )
    deduplicated = deduplicate_by_request(
        sheet.select("row_id", "row_no", request_key())
    )
    row_updates = deduplicated.join(request_updates, "request_key").select(
        "row_id", "values"
    )
    edited_rows = sheet.join(row_updates, "row_id").withColumns(
        {
            "edited_at": timestamp_literal(run_time),
            "unedited_cells": F.coalesce("unedited_cells", "cells"),
        }
    )
    blank_cells = _build_blank_cells(sheet, titles)
    for index, title in enumerate(titles):
        cells = upsert_cell(title, F.get("values", index), blank_cells[title])
        edited_rows = edited_rows.withColumn("cells", cells)
    stale_edits = sheet.where(F.isnotnull("edited_at")).join(
        row_updates, "row_id", "left_anti"
    )
    reverted_rows = _clear_edit_metadata(
        stale_edits.withColumn("cells", F.col("unedited_cells"))
    )
    table.upsert(edited_rows.drop("values").unionByName(reverted_rows))

    is_updated = F.isnotnull("edited_at").alias("updated")
    return read_active_rows(table).select(
        "row_id", request_key(), *field_columns(*titles), is_updated
    )
