"""Site and device counts from telemetry, and reconciliation against the installed base."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.dates import utc_month
from coverdesk.functions.numbers import or_zero, sum_or_zero
from coverdesk.operators.frames import (
    cast_decimals_to_double,
    drop_null_rows,
    union_all,
)
from coverdesk.operators.joins import join_aggregates
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.plans.devices.readings import get_valid_readings, with_serial
from coverdesk.sinks.folders import materialize
from coverdesk.sources.tables import CUSTOMER_KEY_COLUMNS, FACT_TABLE_ACCOUNT_KEYS

# Each HyperLogLog sketch has 2 ** 14 registers: about 8 kB at most, with a 0.8% standard error.
SKETCH_PRECISION = 14


def summarize_reporting_sites(telemetry: DataFrame) -> DataFrame:
    """Return each account's reporting parties (sites), collector count and last collection time."""
    account_keys = list(FACT_TABLE_ACCOUNT_KEYS["telemetry"])
    site_collectors = materialize(
        drop_null_rows(telemetry, *account_keys)
        .groupBy(*account_keys, or_zero("party_id").alias("party"), "appliance_id")
        .agg(F.max("collection_date").alias("collection_date"))
    )
    party_lists = OrderedGroups(site_collectors, account_keys, ["party"]).joined_text(
        site_collectors.select(*account_keys, "party").distinct(),
        text=F.col("party").cast("string"),
        separator=",",
        name="party_list",
        sums={"party_count": F.lit(1)},
    )
    collector_stats = site_collectors.groupBy(*account_keys).agg(
        F.count_distinct("appliance_id").alias("collector_count"),
        F.max("collection_date").alias("last_collection"),
    )
    return party_lists.join(collector_stats, account_keys)


def reconcile_device_counts(
    installed_base: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Compare recorded and observed device counts per product for each account with telemetry."""
    product_keys = [*CUSTOMER_KEY_COLUMNS, "product_id"]
    readings = drop_null_rows(
        with_serial(telemetry).withColumnRenamed("id", "customer_id"),
        *CUSTOMER_KEY_COLUMNS
    )
    observed = drop_null_rows(readings, "product_id").groupBy(*product_keys)
    observed = observed.agg(F.count_distinct("serial").alias("seen_devices"))
    recorded = drop_null_rows(installed_base, *product_keys).groupBy(*product_keys)
    recorded = recorded.agg(sum_or_zero("item_quantity").alias("recorded_quantity"))
    recorded = join_aggregates(
        recorded,
        readings.select(*CUSTOMER_KEY_COLUMNS).distinct(),
        CUSTOMER_KEY_COLUMNS,
        "left_semi",
    )
    finding = (
        F.when(F.isnull("recorded_quantity"), "not_on_record")
        .when(F.isnull("seen_devices"), "not_seen")
        .when(F.col("seen_devices") > F.col("recorded_quantity"), "more_seen")
        .when(F.col("seen_devices") < F.col("recorded_quantity"), "fewer_seen")
        .otherwise("equal")
    )
    reconciled = recorded.join(observed, product_keys, "full").withColumn(
        "finding", finding
    )
    return cast_decimals_to_double(reconciled.fillna(0))


def build_monthly_sketches(telemetry: DataFrame) -> DataFrame:
    """Count readings and build a HyperLogLog sketch of serials per product family and month."""
    return (
        drop_null_rows(get_valid_readings(telemetry), "product_family")
        .groupBy("product_family", utc_month("collection_date").alias("month"))
        .agg(
            F.count("*").alias("reading_count"),
            F.hll_sketch_agg("serial", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_distinct_devices(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time (null month) distinct devices per family from the sketches."""
    all_time_sketches = sketches.groupBy("product_family").agg(
        F.sum("reading_count").alias("reading_count"),
        F.hll_union_agg("sketch").alias("sketch"),
    )
    # An unmerged sketch's estimate depends on insertion order. Union each sketch with itself so
    # the estimate depends only on the set of values.
    estimate = F.hll_sketch_estimate(F.hll_union("sketch", "sketch"))
    return (
        union_all([sketches, all_time_sketches])
        .withColumn("approx_devices", estimate)
        .drop("sketch")
    )
