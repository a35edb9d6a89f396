"""CSV exports from the reporting portal, for the two account types it supports.

Each export is a file or directory at `TYPE/NAME` under the export directory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverdesk.operators.frames import conform_to_schema, empty_frame, union_all
from coverdesk.sources.csv_files import read_csv
from coverdesk.sources.schemas import AMOUNT, DOUBLE, TEXT, build_schema

# Maps each account type to its tracker id_type and the ID column header in its exports.
EXPORTED_TYPES = {"SAV": ("SAV ID", "SAV ID"), "GU": ("GU ID", "GU Party ID")}

# For each export, maps the CSV headers after the ID column to output column names.
_LINE_HEADERS = {
    "Customer Name": "account_name",
    "Product ID": "product_id",
    "Instance Shipped Fiscal Year": "shipped_year",
    "Asset List Amount": "amount",
}
EXPORT_HEADERS = {
    "renewals": _LINE_HEADERS,
    "appliances": _LINE_HEADERS,
    "coverage": {"Customer Name": "account_name", "Asset List Amount": "amount"},
    "subscriptions": {
        "Account Name": "account_name",
        "Product ID": "product_id",
        "List Price": "amount",
    },
}

EXPORT_RECORD_SCHEMA = build_schema(
    export_name=TEXT,
    account_type=TEXT,
    account_id=TEXT,
    account_name=TEXT,
    product_id=TEXT,
    shipped_year=TEXT,
    amount=DOUBLE,
)


def get_export_path(export_dir: str, account_type: str, export: str) -> str:
    """Return the path of an export under `export_dir`."""
    return f"{export_dir}/{account_type}/{export}"


def get_export_headers(account_type: str, export: str) -> dict[str, str]:
    """Map all of an export's CSV headers to output column names, in file order."""
    _, id_header = EXPORTED_TYPES[account_type]
    return {id_header: "account_id", **EXPORT_HEADERS[export]}


def _build_file_schema(headers: dict[str, str]) -> StructType:
    """Build the CSV schema. IDs and years are strings to keep leading zeros and avoid a '.0' suffix."""
    return build_schema(
        **{h: AMOUNT if name == "amount" else TEXT for h, name in headers.items()}
    )


def import_exports(export_dir: str, requests: DataFrame) -> DataFrame:
    """Read and union all exports for the account types used in `requests`.

    Files for other account types are not read and do not need to exist.
    """
    spark = requests.sparkSession
    in_use = requests.agg(
        *(
            F.bool_or(F.col("id_type") == id_type).alias(t)
            for t, (id_type, _) in EXPORTED_TYPES.items()
        )
    ).first()

    def read_export(account_type: str, export: str) -> DataFrame:
        headers = get_export_headers(account_type, export)
        path = get_export_path(export_dir, account_type, export)
        df = read_csv(spark, path, _build_file_schema(headers))
        lineage_columns = {
            "export_name": F.lit(export),
            "account_type": F.lit(account_type),
        }
        return df.withColumnsRenamed(headers).withColumns(lineage_columns)

    export_dfs = [
        read_export(t, export)
        for t in EXPORTED_TYPES
        if in_use[t]
        for export in EXPORT_HEADERS
    ]
    return conform_to_schema(
        union_all([empty_frame(spark, EXPORT_RECORD_SCHEMA), *export_dfs]),
        EXPORT_RECORD_SCHEMA,
    )
