"""Entry points for support case queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverdesk.defaults import RUN_DATE
from coverdesk.plans.cases import incidents
from coverdesk.sources.tables import read_table, read_tables


def case_resolution_stats(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count incidents and measure their resolution times by quarter, technology and severity."""
    return incidents.compute_resolution_stats(
        read_table(spark, input_dir, "support_cases")
    )


def open_case_backlog(
    spark: SparkSession, input_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Count open incidents per technology for each day before the run date."""
    return incidents.compute_daily_backlog(
        read_table(spark, input_dir, "support_cases"), run_date
    )


def cases_on_uncovered_devices(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find incidents opened on devices that had no active contract when last seen."""
    sources = read_tables(spark, input_dir, "support_cases", "telemetry")
    return incidents.find_incidents_on_uncovered_devices(*sources)
