"""Time-partitioned event history for streaming jobs that must accept arbitrarily late data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverdesk.functions.dates import period_number, utc_date
from coverdesk.operators.joins import join_aggregates
from coverdesk.sinks.folders import Folder, read_folders
from coverdesk.sources.schemas import BIGINT

PARTITION_DAYS = 28


def deduplicate_events(events: DataFrame, batch_id: int) -> DataFrame:
    """Return one row per event, with `is_new` marking those first seen in this batch."""
    grouped_events = events.groupBy(*events.drop("batch").columns)
    return grouped_events.agg((F.min("batch") == batch_id).alias("is_new"))


@dataclass(frozen=True)
class EventHistory:
    """An append-only log of stream events and their batch IDs, partitioned by event time.

    Without a watermark, Spark's state store would retain every event indefinitely and shuffle all
    duplicates of an event to one task. Here old events cost only storage, duplicates are combined
    before the shuffle, and each batch reads only the partitions relevant to its rows. Replayed or
    partially written batches after a failure are safe because readers deduplicate events.
    """

    folder: Folder
    time_column: str

    def add(
        self,
        events: DataFrame,
        batch_id: int,
        keys: Sequence[str],
        margin_days: int = 0,
    ) -> DataFrame:
        """Append a batch's events and return the matching history, including the `batch` column.

        A stored event matches if it has the same `keys` as an input event. The lookup covers at
        least the input event's day and `margin_days` on either side.
        """
        batch_df = events.distinct().withColumn("batch", F.lit(batch_id).cast(BIGINT))
        writer = batch_df.withColumn("period", self._period()).write.partitionBy(
            "period"
        )
        writer.mode("append").parquet(self.folder.path)

        period_range = F.sequence(self._period(-margin_days), self._period(margin_days))
        lookup_df = events.select(*keys, F.explode(period_range).alias("period"))
        # Safe to collect: the number of periods is bounded by the date range, not the data volume.
        periods = {
            period for [period] in lookup_df.select("period").distinct().collect()
        }
        history_df = self._read(periods, batch_df.schema).withColumn(
            "period", self._period()
        )
        return join_aggregates(
            history_df, lookup_df.distinct(), lookup_df.columns, "left_semi"
        ).drop("period")

    def add_unseen(self, events: DataFrame, batch_id: int) -> DataFrame:
        """Append a batch's events and return the distinct ones not seen in any earlier batch."""
        history_df = self.add(events, batch_id, events.columns)
        return deduplicate_events(history_df, batch_id).where("is_new").drop("is_new")

    def _period(self, offset_days: int = 0) -> Column:
        return period_number(utc_date(self.time_column) + offset_days, PARTITION_DAYS)

    def _read(self, periods: set[int], schema: StructType) -> DataFrame:
        existing_partitions = {f"period={period}" for period in periods}.intersection(
            self.folder.names()
        )
        folders = [self.folder / name for name in sorted(existing_partitions)]
        return read_folders(self.folder.spark, folders, schema)
