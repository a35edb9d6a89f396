"""Entry points for device and collector queries."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverdesk.defaults import RUN_DATE
from coverdesk.plans.devices import census, inventory, readings
from coverdesk.sinks.folders import resolve_output_folder
from coverdesk.sources.tables import read_table, read_tables

BATCH_BOUNDARIES = (date(2024, 1, 1), date(2024, 2, 1), date(2024, 3, 1))


def active_collector_parties(spark: SparkSession, input_dir: str) -> DataFrame:
    """List, per account, the sites from which a collector has reported."""
    return census.summarize_reporting_sites(read_table(spark, input_dir, "telemetry"))


def telemetry_ib_reconciliation(spark: SparkSession, input_dir: str) -> DataFrame:
    """Reconcile the devices observed in telemetry against the installed base."""
    sources = read_tables(spark, input_dir, "installed_base", "telemetry")
    return census.reconcile_device_counts(*sources)


def approx_distinct_devices(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write a HyperLogLog sketch per product family and month, then estimate distinct devices."""
    sketches = census.build_monthly_sketches(read_table(spark, input_dir, "telemetry"))
    sketch_folder = resolve_output_folder(spark, output_dir) / "device_sketches"
    sketch_folder.replace(sketches.write.format("parquet"))
    return census.estimate_distinct_devices(sketch_folder.read(sketches.schema))


def device_contract_history(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each device's contract state history from its telemetry readings."""
    return readings.build_contract_history(read_table(spark, input_dir, "telemetry"))


def expiring_device_contracts(
    spark: SparkSession,
    input_dir: str,
    *,
    run_date: date = RUN_DATE,
    within_days: int = 90,
) -> DataFrame:
    """List active contracts whose device coverage expires in the next `within_days` days."""
    telemetry = read_table(spark, input_dir, "telemetry")
    return readings.find_expiring_contracts(telemetry, run_date, within_days)


def device_inventory_merge(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    boundaries: Sequence[date] = BATCH_BOUNDARIES,
) -> DataFrame:
    """Upsert telemetry into the device inventory table, in batches split at `boundaries`."""
    table = inventory.get_inventory_table(resolve_output_folder(spark, output_dir))
    for batch in inventory.split_into_batches(
        read_table(spark, input_dir, "telemetry"), boundaries
    ):
        inventory.upsert_telemetry_batch(table, batch)
    return table.read()
