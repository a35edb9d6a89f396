"""Append-only tables partitioned by run."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from coverdesk.operators.frames import empty_frame
from coverdesk.sinks.folders import Folder
from coverdesk.sinks.runs import DatedRun

Run = DatedRun | date | int | str


@dataclass(frozen=True)
class AppendTable:
    """A plain Parquet table with one partition per run.

    Each partition is committed atomically and never overwritten, so repeating or restarting a run
    cannot create duplicates.
    """

    folder: Folder
    run_column: str = "run_date"

    def partition(self, run: Run) -> Folder:
        """Return the partition folder for a run."""
        return self.folder / f"{self.run_column}={run}"

    def runs(self) -> list[str]:
        """List the partition values of all appended runs as strings."""
        parsed_names = (name.partition("=") for name in self.folder.names())
        return [run for column, _, run in parsed_names if column == self.run_column]

    def holds(self, run: Run) -> bool:
        """Return whether the run's partition exists."""
        return self.partition(run).exists()

    def append(self, df: DataFrame, run: Run, keep_empty: bool = False) -> bool:
        """Write the run's partition unless it exists. Return False if skipped as empty."""
        return self.partition(run).write_once(df, self.folder.staging(), keep_empty)

    def read_run(self, run: Run, schema: StructType) -> DataFrame:
        """Read one run's partition, or return an empty DataFrame if it does not exist."""
        if self.holds(run):
            return self.partition(run).read(schema)
        return empty_frame(self.folder.spark, schema)

    def read(self, schema: StructType) -> DataFrame:
        """Read all partitions. Include the run column in `schema` to distinguish runs."""
        if self.folder.exists():
            return self.folder.read(schema).select(*schema.names)
        return empty_frame(self.folder.spark, schema)
