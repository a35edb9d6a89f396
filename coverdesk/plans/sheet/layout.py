"""Flatten the sheet into a table and build lookups for its column and row ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.text import strip_decimal_suffix
from coverdesk.operators.frames import drop_null_rows
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.plans.sheet.cells import COLUMN_NAMES, get_current_rows, field_columns

SHEET_ORDER_COLUMNS = ("row_no", "row_id")


def flatten_sheet(versions: DataFrame) -> DataFrame:
    """Return the current sheet with one string column per field."""
    return get_current_rows(versions, *field_columns(*COLUMN_NAMES))


def get_last_rows(df: DataFrame, row_count: int) -> DataFrame:
    """Return the last `row_count` rows of the sheet."""
    return df.orderBy(*map(F.desc, SHEET_ORDER_COLUMNS)).limit(row_count)


def build_column_map(versions: DataFrame) -> DataFrame:
    """Map each title to the column id, type and position of its most recent cell."""
    cells = versions.select("*", F.posexplode("cells").alias("position", "cell"))
    cells = drop_null_rows(
        cells.select("modified_at", "row_id", "position", "cell.*"), "title"
    )
    latest_occurrences = cells.groupBy("title", "column_id", "type").agg(
        F.max(F.struct("modified_at", "row_id", "position")).alias("seen")
    )
    return latest_occurrences.groupBy("title").agg(
        F.max_by("column_id", "seen").alias("column_id"),
        F.max_by("type", "seen").alias("column_type"),
        F.max("seen")["position"].alias("position"),
        F.count_distinct("column_id").alias("id_count"),
        F.count_distinct("type").alias("type_count"),
    )


def build_row_map(versions: DataFrame) -> DataFrame:
    """Assign each row a consecutive zero-based `position`, regardless of gaps in `row_no`."""
    numbered = OrderedGroups(versions, [], SHEET_ORDER_COLUMNS).numbered(
        get_current_rows(versions), "number"
    )
    return numbered.select("row_id", "row_no", (F.col("number") - 1).alias("position"))


def build_tail_request_map(versions: DataFrame, row_count: int) -> DataFrame:
    """Map each request key (the first cell) in the last `row_count` rows to its last row."""
    first_cell = strip_decimal_suffix(F.get("cells.value", 0)).alias("request_key")
    tail = get_last_rows(get_current_rows(versions, first_cell), row_count)
    return (
        drop_null_rows(tail, "request_key")
        .groupBy("request_key")
        .agg(
            F.max(F.struct(*SHEET_ORDER_COLUMNS)).alias("last"),
            F.count("*").alias("row_count"),
        )
        .select("request_key", "last.row_id", "last.row_no", "row_count")
    )
