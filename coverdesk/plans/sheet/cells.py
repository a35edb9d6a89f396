"""Helpers for reading and updating the `cells` array of a sheet row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.functions import ColumnOrName
from coverdesk.functions.text import null_to_empty, strip_decimal_suffix
from coverdesk.operators.groups import last_per_key

# Maps sheet column titles to table column names.
COLUMN_NAMES = {
    "Request ID": "request_id",
    "Date Created": "date_created",
    "Assigned DA": "assigned_da",
    "Customer Name": "customer_name",
    "ID TYPE": "id_type",
    "SAV ID": "sav_id",
    "GU ID": "gu_id",
    "CAV ID": "cav_id",
    "CR Party ID": "cr_party_id",
    "Contract ID": "contract_id",
    "Lvl1": "lvl1",
    "Lvl2 (Region)": "lvl2_region",
    "Status": "status",
    "OP Status": "op_status",
    "Inventory Name": "inventory_name",
    "Appliance ID": "appliance_id",
    "Uploaded Time": "uploaded_time",
    "Notes": "notes",
}


def _place(title: str) -> Column:
    """Return the zero-based index of the last cell with this title, or the array size if absent."""
    reverse_position = F.array_position(F.reverse("cells.title"), title)
    return (F.size("cells.title") - reverse_position).cast("int")


def field_value(title: str) -> Column:
    """Return the value of the last cell with this title, or '' if it is null or missing."""
    return null_to_empty(F.get("cells.value", _place(title)))


def field_columns(*titles: str) -> list[Column]:
    """Return the field value for each title, aliased to its table column name."""
    return [field_value(title).alias(COLUMN_NAMES[title]) for title in titles]


def request_key() -> Column:
    """Return the string key that joins a sheet row to the tracker's request id."""
    return strip_decimal_suffix(field_value("Request ID")).alias("request_key")


def upsert_cell(title: str, value: Column, blank_cell: Column) -> Column:
    """Return `cells` with one field set, appending a cell based on `blank_cell` if missing."""
    index = _place(title)
    cell = F.coalesce(F.get("cells", index), blank_cell).withField("value", value)
    trailing_cells = F.slice("cells", index + 2, F.size("cells"))
    return F.concat(F.slice("cells", 1, index), F.array(cell), trailing_cells)


def get_current_rows(versions: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return `row_id`, `row_no`, `modified_at` and `columns` from each row's latest version.

    Columns are projected before deduplication, so unused cells are never shuffled.
    """
    projected = versions.select("row_id", "row_no", "modified_at", *columns)
    return last_per_key(projected, ["row_id"], ["modified_at"])


def deduplicate_by_request(df: DataFrame) -> DataFrame:
    """Keep the last row in sheet order for each `request_key`, which is the authoritative one."""
    return last_per_key(df, ["request_key"], ["row_no", "row_id"])
