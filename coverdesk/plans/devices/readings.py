"""Clean and deduplicate device readings, and derive contract history and upcoming expirations."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.numbers import sum_or_zero
from coverdesk.functions.text import clean_serial
from coverdesk.operators.frames import cast_decimals_to_double, drop_null_rows
from coverdesk.operators.groups import last_per_key
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.sources.tables import FACT_TABLE_ACCOUNT_KEYS

ACTIVE = "ACTIVE"
CONTRACT_STATE_COLUMNS = ("contract_number", "contract_lines_status")

# A collection can be loaded more than once. Keep the row that sorts last by these columns.
LOAD_ORDER_COLUMNS = ("updated_date", *CONTRACT_STATE_COLUMNS)


def with_serial(telemetry: DataFrame) -> DataFrame:
    """Add `serial`, the cleaned serial number."""
    return telemetry.withColumn("serial", clean_serial("serial_number"))


def get_valid_readings(telemetry: DataFrame) -> DataFrame:
    """Add `serial` and drop readings with a null serial or collection date."""
    return drop_null_rows(with_serial(telemetry), "serial", "collection_date")


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep one row per device and collection, with the most recently loaded contract state."""
    dedup_keys = ["serial", "collection_date"]
    return last_per_key(
        readings.select(*dedup_keys, *LOAD_ORDER_COLUMNS),
        dedup_keys,
        LOAD_ORDER_COLUMNS,
    )


def find_expiring_contracts(
    telemetry: DataFrame, run_date: date, within_days: int
) -> DataFrame:
    """Summarize devices losing coverage in the next `within_days` days, per account and contract.

    Only the latest reading per account and device is used, so renewed devices are excluded.
    """
    account_keys = FACT_TABLE_ACCOUNT_KEYS["telemetry"]
    end_date = F.col("contract_line_end_date")
    device_keys = [*account_keys, "serial"]
    order_by = ["collection_date", *LOAD_ORDER_COLUMNS, end_date, "snt"]
    readings = drop_null_rows(get_valid_readings(telemetry), *account_keys).select(
        *device_keys, *order_by
    )
    is_expiring = F.datediff(end_date, F.lit(run_date)).between(0, within_days)
    return cast_decimals_to_double(
        last_per_key(readings, device_keys, order_by)
        .where((F.col("contract_lines_status") == ACTIVE) & is_expiring)
        .groupBy(*account_keys, "contract_number")
        .agg(
            F.count("*").alias("device_count"),
            F.min(end_date).alias("first_end_date"),
            sum_or_zero("snt").alias("basic_service_usd"),
        )
    )


def build_contract_history(telemetry: DataFrame) -> DataFrame:
    """Build each device's SCD Type 2 contract history; the current period has a null `valid_to`.

    Readings are scanned newest first to tag each with the timestamp of the next state change. All
    readings in a period share that timestamp, so it serves as the period's grouping key.
    """
    age = -F.unix_micros("collection_date")
    readings = get_valid_readings(telemetry)
    newest_first = OrderedGroups(readings.withColumn("age", age), ["serial"], ["age"])
    states = deduplicate_readings(readings).withColumns(
        {"age": age, "state": F.struct(*CONTRACT_STATE_COLUMNS)}
    )

    states = newest_first.sliced(states)
    states = newest_first.previous(states, F.struct("collection_date", "state"), "next")
    changed_at = F.when(
        F.col("next.state") != F.col("state"), F.col("next.collection_date")
    )
    states = newest_first.previous(states, changed_at, "later_change")
    valid_to = F.coalesce(changed_at, "later_change").alias("valid_to")
    return (
        states.groupBy("serial", valid_to, *CONTRACT_STATE_COLUMNS)
        .agg(
            F.min("collection_date").alias("valid_from"),
            F.count("*").alias("reading_count"),
        )
        .select(
            "serial", "valid_from", "valid_to", *CONTRACT_STATE_COLUMNS, "reading_count"
        )
    )
