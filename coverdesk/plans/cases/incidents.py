"""Incident statistics, deduplicated because the source has multiple rows per incident."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.functions import ColumnOrName
from coverdesk.functions.dates import utc_date
from coverdesk.functions.numbers import valid_duration
from coverdesk.functions.text import clean_serial, is_null_or_not_in
from coverdesk.operators.frames import drop_null_rows, union_all
from coverdesk.operators.groups import top_n_per_key
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.plans.devices.readings import (
    ACTIVE,
    CONTRACT_STATE_COLUMNS,
    get_valid_readings,
    deduplicate_readings,
)

CASE_GROUP_KEYS = ("sr_creation_fy_quarter", "tech_name", "max_severity_int")


def get_latest_incidents(support_cases: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return each incident's id and `columns` from its latest extract (lowest `flag` on ties)."""
    order_by = F.desc_nulls_last("data_extracted_date"), "flag"
    return top_n_per_key(support_cases, ["incident_id"], order_by, 1).select(
        "incident_id", *columns
    )


def resolution_hours() -> Column:
    """Return the resolution time in hours; null if the incident is open or the value is invalid."""
    return valid_duration(F.col("final_time_to_resolution"))


def _quantile(probability: float) -> Column:
    """Return an aggregate that interpolates a quantile of `hours` from cumulative counts."""
    position = probability * (F.col("timed_count") - 1)
    lower, upper = (
        F.min(F.when(F.col("timed_so_far") > index, F.col("hours")))
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position - F.floor(position))


def compute_resolution_stats(support_cases: DataFrame) -> DataFrame:
    """Compute counts and exact resolution time quantiles per quarter, technology and severity.

    Spark's exact `percentile` holds a whole group in one task's memory. Instead, quantiles are
    derived from cumulative counts of the distinct durations, which can be computed in slices.
    """
    hours = resolution_hours().alias("hours")
    frequencies = (
        get_latest_incidents(support_cases, *CASE_GROUP_KEYS, "closed_date", hours)
        .groupBy(*CASE_GROUP_KEYS, "hours")
        .agg(
            F.count("*").alias("incidents"),
            F.count_if(F.isnull("closed_date")).alias("open"),
        )
    )
    duration_frequency = F.when(F.isnotnull("hours"), F.col("incidents"))
    groups_by_hours = OrderedGroups(
        support_cases.select(*CASE_GROUP_KEYS, hours), CASE_GROUP_KEYS, ["hours"]
    )
    cumulative_counts = groups_by_hours.running_sum(
        frequencies, duration_frequency, "timed_so_far", "timed_count"
    )
    return cumulative_counts.groupBy(*CASE_GROUP_KEYS).agg(
        F.sum("incidents").alias("incident_count"),
        F.sum("open").alias("open_count"),
        F.max("timed_count").alias("timed_count"),
        F.sum(F.col("hours") * F.try_divide(duration_frequency, "timed_count")).alias(
            "mean_hours"
        ),
        _quantile(0.5).alias("median_hours"),
        _quantile(0.9).alias("p90_hours"),
    )


def compute_daily_backlog(support_cases: DataFrame, run_date: date) -> DataFrame:
    """Count opened, closed and still-open incidents per technology and day before `run_date`."""
    incidents = get_latest_incidents(
        support_cases, "tech_name", "incdt_creation_date", "closed_date"
    )
    has_valid_dates = F.coalesce("closed_date", "incdt_creation_date") >= F.col(
        "incdt_creation_date"
    )
    events = incidents.where(has_valid_dates).unpivot(
        "tech_name", ["incdt_creation_date", "closed_date"], "event", "at"
    )
    is_close_event = F.col("event") == "closed_date"
    daily_counts = (
        events.where(utc_date("at") < F.lit(run_date))
        .groupBy("tech_name", utc_date("at").alias("busy_day"))
        .agg(
            F.count_if(~is_close_event).alias("opened"),
            F.count_if(is_close_event).alias("closed"),
        )
    )
    # Window partitions hold at most one row per day. Forward-fill the backlog between event days.
    daily_window = Window.partitionBy("tech_name").orderBy("busy_day")
    intervals = daily_counts.withColumns(
        {
            "backlog": F.sum(F.col("opened") - F.col("closed")).over(daily_window),
            "until": F.date_sub(
                F.coalesce(F.lead("busy_day").over(daily_window), F.lit(run_date)), 1
            ),
        }
    )
    all_days = intervals.withColumn("day", F.explode(F.sequence("busy_day", "until")))
    is_event_day = F.col("day") == F.col("busy_day")
    event_counts = [
        F.when(is_event_day, F.col(name)).otherwise(0).alias(name)
        for name in ("opened", "closed")
    ]
    return all_days.select("tech_name", "day", *event_counts, "backlog")


def find_incidents_on_uncovered_devices(
    support_cases: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Find incidents whose device had no active contract in its latest reading at creation time.

    This is an as-of join: readings and incidents are unioned into one timeline per device, and each
    incident takes the preceding reading. That avoids joining it to all of the device's readings.
    """
    serial = clean_serial("current_serial_number").alias("serial")
    created_at_column = "incdt_creation_date"
    readings = get_valid_readings(telemetry)

    def build_timeline(cases: DataFrame, device_readings: DataFrame) -> DataFrame:
        reading = F.struct(
            F.col("collection_date").alias("seen_at"), *CONTRACT_STATE_COLUMNS
        )
        incident_events = cases.select(
            serial, F.col(created_at_column).alias("at"), "incident_id"
        )
        device_readings = device_readings.select(
            "serial", F.col("collection_date").alias("at"), reading.alias("reading")
        )
        return union_all(
            [drop_null_rows(incident_events, "serial", "at"), device_readings]
        )

    # Readings have a null incident_id, so they sort before incidents with the same timestamp.
    device_groups = OrderedGroups(
        build_timeline(support_cases, readings), ["serial"], ["at", "incident_id"]
    )
    incidents = get_latest_incidents(
        support_cases, "current_serial_number", created_at_column
    )
    events = build_timeline(incidents, deduplicate_readings(readings))
    return (
        drop_null_rows(
            device_groups.previous(events, F.col("reading"), "last"),
            "incident_id",
            "last",
        )
        .select("incident_id", "serial", F.col("at").alias(created_at_column), "last.*")
        .where(is_null_or_not_in("contract_lines_status", [ACTIVE]))
    )
