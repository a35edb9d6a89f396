"""Analyst workload: request assignment, turnaround metrics and QA review sampling."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.dates import (
    parse_date,
    utc_date,
    utc_month,
    count_business_days,
)
from coverdesk.functions.text import null_to_empty
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.operators.parallel import run_concurrently
from coverdesk.sinks.folders import materialize

# The maximum in-process requests per analyst, and the segment only the cleared analyst may access.
ANALYST_CAPACITY = 21
RESTRICTED_SEGMENT = "US PS Market Segment"


def _get_free_slots(
    requests: DataFrame, cleared_analyst: str, capacity: int
) -> DataFrame:
    """Return one row per analyst and free slot, numbered from `busy` + 1 to `capacity`."""
    assigned = requests.where(F.col("assigned_da") != "").select(
        F.col("assigned_da").alias("analyst"),
        (F.col("op_status") == "In Process").alias("open"),
    )
    placeholder = requests.sparkSession.range(1).select(
        F.lit(cleared_analyst), F.lit(False)
    )
    workloads = (
        assigned.union(placeholder)
        .groupBy("analyst")
        .agg(F.count_if("open").alias("busy"))
    )
    slot = F.explode(F.sequence(F.col("busy") + 1, F.lit(capacity)))
    return workloads.where(F.col("busy") < capacity).withColumn("slot", slot)


def assign_requests(
    requests: DataFrame,
    cleared_analyst: str,
    capacity: int = ANALYST_CAPACITY,
    restricted_segment: str = RESTRICTED_SEGMENT,
) -> DataFrame:
    """Match unassigned requests to free slots, lowest request id and least busy analyst first.

    Requests in the restricted segment go to `cleared_analyst` only, and take priority for that
    analyst's slots. Requests and slots are numbered separately, then joined on row number.
    """
    unassigned = requests.where(null_to_empty("assigned_da") == "").select(
        "request_id", F.col("lvl2").eqNullSafe(restricted_segment).alias("restricted")
    )
    spark = requests.sparkSession
    free_slots = _get_free_slots(requests, cleared_analyst, capacity)
    unassigned, free_slots = run_concurrently(
        spark, materialize, [unassigned, free_slots]
    )
    is_reserved = (
        F.col("slot") - F.col("busy") <= unassigned.where("restricted").count()
    )
    slots = free_slots.withColumn(
        "restricted", (F.col("analyst") == cleared_analyst) & is_reserved
    )
    sort_keys = {unassigned: ["request_id"], slots: ["slot", "analyst"]}

    def add_row_number(df: DataFrame) -> DataFrame:
        return OrderedGroups(df, ["restricted"], sort_keys[df]).numbered(df, "turn")

    ranked_requests, ranked_slots = run_concurrently(spark, add_row_number, sort_keys)
    return ranked_requests.join(ranked_slots, ["restricted", "turn"], "left").select(
        "request_id",
        "restricted",
        F.isnotnull("analyst").alias("assigned"),
        null_to_empty("analyst").alias("analyst"),
    )


def with_assignments(requests: DataFrame, assignments: DataFrame) -> DataFrame:
    """Fill in `assigned_da` for the requests that `assign_requests` matched to an analyst."""
    assigned = assignments.where("assigned").select("request_id", "analyst")
    joined = requests.join(assigned, "request_id", "left")
    return joined.withColumn("assigned_da", F.coalesce("analyst", "assigned_da")).drop(
        "analyst"
    )


def compute_analyst_workloads(
    requests: DataFrame, run_date: date, capacity: int = ANALYST_CAPACITY
) -> DataFrame:
    """Compute each analyst's in-process count, free slots and longest wait in business days."""
    is_open = F.col("op_status") == "In Process"
    oldest_open_date = F.min(
        F.when(is_open, F.least(utc_date("date_created"), F.lit(run_date)))
    )
    return (
        requests.where(F.col("assigned_da") != "")
        .groupBy("assigned_da")
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(is_open).alias("in_process"),
            F.greatest(capacity - F.count_if(is_open), F.lit(0)).alias("free_slots"),
            count_business_days(oldest_open_date, F.lit(run_date)).alias(
                "longest_wait_days"
            ),
        )
    )


def compute_turnaround(requests: DataFrame) -> DataFrame:
    """Compute business days from creation to completion, per analyst and creation month."""
    request_dates = requests.where(F.col("assigned_da") != "").select(
        "assigned_da",
        utc_month("date_created").alias("month"),
        utc_date("date_created").alias("created"),
        parse_date(F.col("op_complete_date")).alias("completed"),
    )
    days = F.when(
        F.col("completed") >= F.col("created"),
        count_business_days("created", "completed"),
    )
    return request_dates.groupBy("assigned_da", "month").agg(
        F.count("*").alias("request_count"),
        F.count(days).alias("completed_count"),
        F.avg(days).alias("mean_days"),
        F.max(days).alias("max_days"),
    )


def sample_for_review(requests: DataFrame, seed: str, one_in: int) -> DataFrame:
    """Sample 1/`one_in` of each analyst's closed requests, rounded up, with sampling weights.

    Rows are ranked by a hash of the seed and the request id, so the sample is reproducible.
    """
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("request_id").cast("string")), 256
    )
    closed = requests.where(F.col("status") == "Closed").select(
        "request_id", "assigned_da", sample_hash.alias("lot")
    )
    ranked = OrderedGroups(closed, ["assigned_da"], ["lot"]).running_sum(
        closed, F.lit(1), "draw", "stratum_size"
    )
    sample_size = F.ceil(F.col("stratum_size") / one_in)
    return ranked.where(F.col("draw") <= sample_size).select(
        "request_id",
        "assigned_da",
        "stratum_size",
        (F.col("stratum_size") / sample_size).alias("weight"),
    )
