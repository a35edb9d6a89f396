"""Read source tables as streams and process them in micro-batches."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from coverdesk.sinks.folders import Folder, read_folders
from coverdesk.sources.schemas import SCHEMAS
from coverdesk.sources.tables import get_catalog_table_name, get_table_path

BatchHandler = Callable[[DataFrame, int], None]

DEFAULT_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that stores its checkpoint in the output folder, next to its output tables.

    `batches` is the approximate number of micro-batches needed to process an entire source.
    """

    output: Folder
    name: str
    batches: int = DEFAULT_BATCHES

    @property
    def _own_files(self) -> Folder:
        return self.output / "streams" / self.name

    def read(self, input_dir: str, table: str, *columns: str) -> DataFrame:
        """Read a source table as a streaming DataFrame, optionally selecting columns.

        A directory source is streamed in place, so later runs pick up new files. Spark can't split
        a single file across micro-batches or detect changes to it, so for a single-file source the
        rows added since the last run are copied into several new landing files.
        """
        if catalog_table := get_catalog_table_name(input_dir, table):
            reader = self.output.spark.readStream.option(
                "maxFilesPerTrigger", MAX_FILES_PER_BATCH
            )
            return (
                reader.table(catalog_table).to(SCHEMAS[table]).select(*columns or "*")
            )
        source = Folder(self.output.spark, get_table_path(input_dir, table))
        source_df = source.read(SCHEMAS[table]).select(*columns or "*")
        stream_source = (
            self._land(source, source_df, table) if source.is_file() else source
        )
        reader = self.output.spark.read.schema(source_df.schema)
        file_count = len(reader.parquet(stream_source.path).inputFiles())
        files_per_batch = min(
            max(math.ceil(file_count / self.batches), 1), MAX_FILES_PER_BATCH
        )
        stream_reader = self.output.spark.readStream.schema(source_df.schema)
        return stream_reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            stream_source.path
        )

    def _land(self, source_file: Folder, source_df: DataFrame, table: str) -> Folder:
        """Write this file version's new rows to the landing area; return a glob of all versions."""
        landing_dir = self._own_files / "landing" / table
        versions = landing_dir.names()
        version = source_file.stamp()
        if version not in versions:
            landed_df = read_folders(
                source_df.sparkSession,
                [landing_dir / v for v in versions],
                source_df.schema,
            )
            new_df = source_df.exceptAll(landed_df) if versions else source_df
            rows_per_file = math.ceil(source_df.count() / self.batches)
            (landing_dir / version).write_once(
                new_df, landing_dir.staging(), maxRecordsPerFile=rows_per_file
            )
        return landing_dir / "*"

    def drain(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Process all data that has arrived since the last run in micro-batches, then return.

        On restart, an incomplete batch is replayed with the same batch ID and rows, so `handler`
        must be idempotent.
        """

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            try:
                handler(batch_df.persist(), batch_id)
            finally:
                batch_df.unpersist()

        writer = stream_df.writeStream.foreachBatch(process_cached_batch)
        writer = writer.option(
            "checkpointLocation", (self._own_files / "checkpoint").path
        )
        writer.trigger(availableNow=True).start().awaitTermination()
