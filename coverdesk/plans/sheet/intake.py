"""Daily incremental pull of changed sheet rows, and the worklist built from them."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.dates import parse_utc_timestamp, utc_date, utc_midnight
from coverdesk.functions.numbers import or_zero
from coverdesk.functions.text import (
    clean_region,
    is_full_match,
    strip_decimal_suffix,
    remove_spaces,
)
from coverdesk.operators.frames import drop_null_rows
from coverdesk.plans.requests.selection import filter_in_process
from coverdesk.plans.sheet.layout import flatten_sheet

# The lookback is one day, extended to cover the weekend on Mondays and Tuesdays (weekdays 0 and 1).
SHORT_LOOKBACK_DAYS = 1
LONG_LOOKBACK_DAYS = 4
LONG_LOOKBACK_WEEKDAYS = (0, 1)

# Maps each worklist array column to its comma-separated source column.
ID_ARRAY_COLUMNS = {
    "sav_list": "sav_id",
    "gu_list": "gu_id",
    "cav_list": "cav_id",
    "cr_list": "cr_party_id",
    "contract_list": "contract_id",
}


def lookback_start(run_date: Column) -> Column:
    """Return the start date of the lookback window for `run_date`."""
    is_long_lookback = F.weekday(run_date).isin(*LONG_LOOKBACK_WEEKDAYS)
    lookback_days = F.when(is_long_lookback, LONG_LOOKBACK_DAYS).otherwise(
        SHORT_LOOKBACK_DAYS
    )
    return F.date_sub(run_date, lookback_days)


def get_changed_rows(versions: DataFrame, run_date: date) -> DataFrame:
    """Return rows changed since the lookback start. The filter is pushed down to the scan."""
    window_start = utc_midnight(lookback_start(F.lit(run_date)))
    return flatten_sheet(versions.where(F.col("modified_at") >= window_start))


def get_in_process_rows(versions: DataFrame, run_date: date) -> DataFrame:
    """Return the changed rows that are in process and assigned to an analyst.

    `request_id` is parsed from the raw `request_text` and is null if that is not a valid number.
    """
    in_process = filter_in_process(get_changed_rows(versions, run_date)).where(
        F.col("assigned_da") != ""
    )
    is_valid_id = is_full_match("request_text", r"[0-9]{1,18}(\.[0-9]+)?")
    return in_process.withColumnRenamed("request_id", "request_text").withColumn(
        "request_id",
        F.when(is_valid_id, strip_decimal_suffix("request_text").try_cast("bigint")),
    )


def find_invalid_rows(in_process: DataFrame) -> DataFrame:
    """Return in-process rows without a valid request id, for the assigned analyst to correct."""
    return in_process.where(F.isnull("request_id")).select(
        "row_id", "assigned_da", "request_text"
    )


def build_worklist(in_process: DataFrame, analyst: str | None = None) -> DataFrame:
    """Return valid rows with cleaned fields and id arrays, optionally filtered by analyst."""
    if analyst is not None:
        in_process = in_process.where(F.col("assigned_da") == analyst)
    id_arrays = [
        F.split(strip_decimal_suffix(remove_spaces(source_column)), ",").alias(name)
        for name, source_column in ID_ARRAY_COLUMNS.items()
    ]
    return drop_null_rows(in_process, "request_id").select(
        "row_id",
        "request_id",
        "assigned_da",
        "id_type",
        *id_arrays,
        clean_region("lvl1").alias("region"),
        parse_utc_timestamp("date_created").alias("date_created"),
    )


def compute_daily_pull_sizes(versions: DataFrame) -> DataFrame:
    """Count the versions and rows a pull would have fetched on each day of the sheet's history."""
    day = utc_date("modified_at").alias("day")
    candidate_run_dates = F.sequence(
        F.date_add("day", 1), F.date_add("day", LONG_LOOKBACK_DAYS)
    )
    pull_sizes = (
        versions.groupBy("row_id", day)
        .agg(F.count_distinct("modified_at").alias("versions"))
        .withColumn("run_date", F.explode(candidate_run_dates))
        .where(lookback_start(F.col("run_date")) <= F.col("day"))
        .groupBy("run_date")
        .agg(
            F.sum("versions").alias("versions"),
            F.count_distinct("row_id").alias("rows"),
        )
    )
    date_range = versions.select(day).agg(
        F.sequence(F.min("day") + 1, F.max("day") + 1).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("run_date"))
    return date_spine.join(pull_sizes, "run_date", "left").select(
        "run_date",
        lookback_start(F.col("run_date")).alias("since_date"),
        or_zero("versions").alias("version_count"),
        or_zero("rows").alias("row_count"),
    )
