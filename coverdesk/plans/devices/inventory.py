"""A persisted inventory table with one row per device, maintained by incremental upserts."""

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.dates import timestamp_literal
from coverdesk.plans.devices.readings import LOAD_ORDER_COLUMNS, get_valid_readings
from coverdesk.sinks.folders import Folder
from coverdesk.sinks.keyed_table import KeyedTable
from coverdesk.sources.schemas import BIGINT, TEXT, TIMESTAMP, build_schema

INVENTORY_SCHEMA = build_schema(
    serial=TEXT,
    first_seen=TIMESTAMP,
    last_seen=TIMESTAMP,
    updated_date=TIMESTAMP,
    contract_number=BIGINT,
    contract_lines_status=TEXT,
)


def get_inventory_table(output_folder: Folder) -> KeyedTable:
    """Return the device inventory table stored under `output_folder`."""
    return KeyedTable(output_folder / "device_inventory", INVENTORY_SCHEMA, ["serial"])


def _aggregate_by_device(entries: DataFrame) -> DataFrame:
    latest = F.max(F.struct("last_seen", *LOAD_ORDER_COLUMNS)).alias("latest")
    devices = entries.groupBy("serial").agg(
        F.min("first_seen").alias("first_seen"), latest
    )
    return devices.select("serial", "first_seen", "latest.*")


def upsert_telemetry_batch(inventory: KeyedTable, telemetry: DataFrame) -> None:
    """Upsert one batch of readings into the inventory.

    Entries are merged using only min and max, so the upsert is idempotent and independent of
    batch order.
    """
    timestamp_columns = [
        F.col("collection_date").alias(name) for name in ("first_seen", "last_seen")
    ]
    entries = get_valid_readings(telemetry).select(
        "serial", *timestamp_columns, *LOAD_ORDER_COLUMNS
    )
    inventory.merge(entries, _aggregate_by_device)


def split_into_batches(
    telemetry: DataFrame, boundaries: Sequence[date]
) -> list[DataFrame]:
    """Split telemetry by load time at ascending `boundaries`; nulls go in the last batch."""
    if not boundaries:
        return [telemetry]
    loaded_at = F.col("updated_date")
    cutoffs = [timestamp_literal(boundary) for boundary in boundaries]
    range_filters = [
        (loaded_at >= start) & (loaded_at < end) for start, end in pairwise(cutoffs)
    ]
    batch_filters = [
        loaded_at < cutoffs[0],
        *range_filters,
        (loaded_at >= cutoffs[-1]) | loaded_at.isNull(),
    ]
    return [telemetry.where(condition) for condition in batch_filters]
