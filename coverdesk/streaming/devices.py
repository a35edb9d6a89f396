"""Streaming metrics from collector telemetry."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.functions.dates import (
    MICROS_PER_DAY,
    timestamp_literal,
    period_number,
    utc_date,
)
from coverdesk.functions.text import clean_serial
from coverdesk.operators.frames import drop_null_rows, union_all
from coverdesk.operators.joins import fan_out_join
from coverdesk.plans.devices.readings import ACTIVE, get_valid_readings, with_serial
from coverdesk.sinks.append_table import AppendTable
from coverdesk.sinks.folders import materialized
from coverdesk.sinks.keyed_table import KeyedTable
from coverdesk.sources.schemas import BIGINT, DATE, TEXT, TIMESTAMP, build_schema
from coverdesk.streaming.history import EventHistory, deduplicate_events
from coverdesk.streaming.runner import StreamJob

# A collector's reporting session ends after this many days of inactivity.
SESSION_GAP_DAYS = 20

# A reading matches a case if it falls within this many days before or after the case's creation.
MATCH_WINDOW_DAYS = 7

ACCOUNT_DAY_KEY_COLUMNS = ("id", "account_identifier", "day")
DAILY_COUNTS_SCHEMA = build_schema(
    id=TEXT,
    account_identifier=TEXT,
    day=DATE,
    reading_count=BIGINT,
    device_count=BIGINT,
    uncovered_devices=BIGINT,
)
SESSIONS_SCHEMA = build_schema(
    appliance_id=TEXT,
    first_collection=TIMESTAMP,
    last_collection=TIMESTAMP,
    collection_count=BIGINT,
)
MATCHES_SCHEMA = build_schema(
    incident_id=BIGINT,
    serial=TEXT,
    incdt_creation_date=TIMESTAMP,
    collection_date=TIMESTAMP,
    phase=TEXT,
)


def _aggregate_daily_counts(readings: DataFrame) -> DataFrame:
    devices = readings.groupBy(*ACCOUNT_DAY_KEY_COLUMNS, "serial").agg(
        F.count_distinct("collection_date").alias("readings"),
        F.bool_or("active").alias("active"),
    )
    return devices.groupBy(*ACCOUNT_DAY_KEY_COLUMNS).agg(
        F.sum("readings").alias("reading_count"),
        F.count("*").alias("device_count"),
        F.count_if(~F.col("active")).alias("uncovered_devices"),
    )


def update_daily_counts(job: StreamJob, telemetry: DataFrame) -> DataFrame:
    """Update `telemetry_daily`, quarantining readings with a null account key, serial or timestamp.

    Each micro-batch recomputes only the (account, day) pairs it has readings for.
    """
    history = EventHistory(job.output / "telemetry_sightings", "collection_date")
    counts_table = KeyedTable(
        job.output / "telemetry_daily", DAILY_COUNTS_SCHEMA, ACCOUNT_DAY_KEY_COLUMNS
    )
    quarantine_table = AppendTable(job.output / "telemetry_quarantine", "batch")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(
            drop_null_rows(batch_df, "set_aside").select("set_aside.*"), batch_id
        )
        valid_df = batch_df.where(F.isnull("set_aside")).drop("set_aside")
        counts_table.upsert(
            _aggregate_daily_counts(
                history.add(valid_df, batch_id, ACCOUNT_DAY_KEY_COLUMNS)
            ),
            batch_id,
        )

    required_columns = "id", "account_identifier", "serial", "collection_date"
    readings = with_serial(telemetry).select(
        *required_columns,
        utc_date("collection_date").alias("day"),
        F.col("contract_lines_status").eqNullSafe(ACTIVE).alias("active"),
        F.when(
            F.greatest(*map(F.isnull, required_columns)), F.struct(*telemetry.columns)
        ).alias("set_aside"),
    )
    job.drain(readings, process_batch)
    return counts_table.read()


def _is_session_gap(start: Column, end: Column) -> Column:
    return (
        F.unix_micros(end) - F.unix_micros(start) >= SESSION_GAP_DAYS * MICROS_PER_DAY
    )


def _merge_sessions(spells: DataFrame) -> DataFrame:
    """Merge each collector's sessions that are less than `SESSION_GAP_DAYS` apart."""
    session_aggs = [
        F.min("first_collection").alias("first_collection"),
        F.max("last_collection").alias("last_collection"),
        F.sum("collection_count").alias("collection_count"),
    ]
    # Sessions starting in the same gap-sized time bucket always merge. Pre-aggregating them limits
    # the window input to one row per collector and time bucket, even for high-volume collectors.
    time_bucket = period_number(utc_date("first_collection"), SESSION_GAP_DAYS).alias(
        "stretch"
    )
    bucketed_df = spells.groupBy("appliance_id", time_bucket).agg(*session_aggs)
    collector_window = Window.partitionBy("appliance_id").orderBy("stretch")
    previous_end = F.max("last_collection").over(
        collector_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        bucketed_df.withColumn(
            "starts", _is_session_gap(previous_end, F.col("first_collection"))
        )
        .withColumn("spell", F.count_if("starts").over(collector_window))
        .groupBy("appliance_id", "spell")
        .agg(*session_aggs)
    )


def update_collector_sessions(
    job: StreamJob, telemetry: DataFrame, run_time: datetime
) -> DataFrame:
    """Update `collector_spells` and return its sessions with an `ended` flag as of `run_time`.

    Each new collection starts as a single-event session that may extend or bridge existing ones.
    """
    history = EventHistory(job.output / "collections", "collection_date")
    sessions_table = KeyedTable(
        job.output / "collector_spells", SESSIONS_SCHEMA, ["appliance_id"]
    )
    collection_keys = "appliance_id", "collection_date"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_events = history.add_unseen(batch_df, batch_id)
        new_sessions = new_events.select(
            *collection_keys, "collection_date", F.lit(1)
        ).toDF(*SESSIONS_SCHEMA.names)
        sessions_table.merge(new_sessions, _merge_sessions, batch_id)

    job.drain(
        drop_null_rows(telemetry, *collection_keys).select(*collection_keys),
        process_batch,
    )
    has_ended = _is_session_gap(F.col("last_collection"), timestamp_literal(run_time))
    return sessions_table.read().withColumn("ended", has_ended)


def find_new_matches(events: DataFrame) -> DataFrame:
    """Return the matching (case, reading) pairs in which at least one side is new.

    New cases join to all readings. Existing cases join only to a second copy of the new readings.
    """
    week = period_number(utc_date("at"), MATCH_WINDOW_DAYS)
    readings = events.where(F.isnull("incident_id")).select(
        "serial",
        week.alias("week"),
        F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("is_new")))).alias(
            "is_new_case"
        ),
        F.col("at").alias("collection_date"),
    )
    # Adding the week to the join key avoids joining a case to every reading of a long-lived device.
    cases = drop_null_rows(events, "incident_id").select(
        "serial",
        F.explode(F.sequence(week - 1, week + 1)).alias("week"),
        "incident_id",
        F.col("at").alias("incdt_creation_date"),
        F.col("is_new").alias("is_new_case"),
    )
    offset_micros = F.unix_micros("collection_date") - F.unix_micros(
        "incdt_creation_date"
    )
    return (
        fan_out_join(readings, cases, ["serial", "week", "is_new_case"])
        .where(F.abs(offset_micros) <= MATCH_WINDOW_DAYS * MICROS_PER_DAY)
        .withColumn("phase", F.when(offset_micros < 0, "before").otherwise("after"))
        .select(*MATCHES_SCHEMA.names)
    )


def match_cases_to_readings(
    job: StreamJob, support_cases: DataFrame, telemetry: DataFrame
) -> DataFrame:
    """Join cases to their device's readings within the match window and append to `case_readings`.

    Each pair is appended exactly once, by the first micro-batch in which both sides are available.
    """
    history = EventHistory(job.output / "device_events", "at")
    matches_table = AppendTable(job.output / "case_readings", "batch")
    cases = support_cases.select(
        clean_serial("current_serial_number").alias("serial"),
        F.col("incdt_creation_date").alias("at"),
        "incident_id",
    )
    readings = get_valid_readings(telemetry).select(
        "serial", F.col("collection_date").alias("at")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        candidate_events = history.add(
            batch_df, batch_id, ["serial"], MATCH_WINDOW_DAYS
        )
        with materialized(deduplicate_events(candidate_events, batch_id)) as events:
            matches_table.append(find_new_matches(events), batch_id)

    job.drain(
        union_all([drop_null_rows(cases, "serial", "at"), readings]), process_batch
    )
    return matches_table.read(MATCHES_SCHEMA)
