"""Cell-level change history of the sheet and reconciliation against the tracker."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.text import null_to_empty
from coverdesk.operators.frames import drop_null_rows
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.plans.sheet.cells import (
    get_current_rows,
    field_value,
    deduplicate_by_request,
    request_key,
)


def find_cell_changes(versions: DataFrame) -> DataFrame:
    """Return one row per cell whose value changed since the previous version of its row."""
    cell_data = F.struct(
        F.col("cells.title").alias("title"), F.col("cells.value").alias("value")
    )
    unique_versions = versions.select("row_id", "modified_at", cell_data.alias("new"))
    unique_versions = unique_versions.dropDuplicates(["row_id", "modified_at"])
    history = OrderedGroups(versions, ["row_id"], ["modified_at"])
    version_pairs = drop_null_rows(
        history.previous(unique_versions, F.col("new"), "old"), "old"
    )
    cell_count = F.greatest(F.size("old.value"), F.size("new.value"), F.lit(1))
    cells = version_pairs.withColumn(
        "position", F.explode(F.sequence(F.lit(0), cell_count - 1))
    )
    return cells.select(
        "row_id",
        F.col("modified_at").alias("changed_at"),
        "position",
        F.coalesce(
            F.get("new.title", "position"), F.get("old.title", "position")
        ).alias("title"),
        null_to_empty(F.get("old.value", "position")).alias("old_value"),
        null_to_empty(F.get("new.value", "position")).alias("new_value"),
    ).where(F.col("old_value") != F.col("new_value"))


def find_tracker_drift(versions: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request that differs between sheet and tracker, with its first mismatch."""
    current_rows = get_current_rows(
        versions,
        request_key(),
        field_value("Status").alias("sheet_status"),
        field_value("Assigned DA").alias("sheet_analyst"),
    )
    sheet = deduplicate_by_request(current_rows.where(F.col("request_key") != ""))
    tracker = requests.select(
        F.col("request_id").cast("string").alias("request_key"),
        null_to_empty("status").alias("tracker_status"),
        null_to_empty("assigned_da").alias("tracker_analyst"),
    )
    finding = (
        F.when(F.isnull("sheet_status"), "missing_in_sheet")
        .when(F.isnull("tracker_status"), "missing_in_tracker")
        .when(F.col("sheet_status") != F.col("tracker_status"), "status_differs")
        .when(F.col("sheet_analyst") != F.col("tracker_analyst"), "analyst_differs")
    )
    compared_columns = (
        "sheet_status",
        "tracker_status",
        "sheet_analyst",
        "tracker_analyst",
    )
    joined = sheet.join(tracker, "request_key", "full")
    return drop_null_rows(
        joined.select("request_key", finding.alias("finding"), *compared_columns),
        "finding",
    )
