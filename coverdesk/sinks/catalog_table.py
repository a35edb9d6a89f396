"""Parquet tables in Spark's catalog, written with the same atomic renames as plain folders."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from coverdesk.sinks.folders import Folder
from coverdesk.sources.schemas import extend_schema

# Parquet data expands over 10x in memory; a task can sort a split of this size without spilling.
SPLIT_BYTES = 16 * 1024 * 1024
SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"

# Write options that keep row groups small enough for this split size.
SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": SPLIT_BYTES}

_PARTITION_HEADING = "# Partition Information"


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the session's input splits to about `SPLIT_BYTES` per task."""
    previous_value = spark.conf.get(SPLIT_SETTING)
    spark.conf.set(SPLIT_SETTING, SPLIT_BYTES)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_SETTING, previous_value)


@dataclass(frozen=True)
class CatalogTable:
    """A table identified by its qualified name. Reads accept any format; writes require Parquet."""

    spark: SparkSession
    name: str

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Refresh the table and read its current contents."""
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, {"name": self.name})

    @cached_property
    def folder(self) -> Folder:
        """The table's storage location."""
        description = self._sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:name)").collect()
        metadata = {row.col_name: row.data_type for row in description}
        if (
            metadata.get("Provider", "").lower() != "parquet"
            or "Num Buckets" in metadata
        ):
            raise OSError(f"{self.name} is not a plain Parquet table")
        return Folder(self.spark, metadata["Location"])

    def create(self, schema: StructType, **partitions: DataType) -> None:
        """Create the table if it does not exist, adding `partitions` as partition columns."""
        self._sql(
            "CREATE TABLE IF NOT EXISTS IDENTIFIER(:name)"
            f" ({extend_schema(schema, **partitions).toDDL()})"
            f" USING parquet PARTITIONED BY ({', '.join(partitions)})"
        )

    def add_partition(self, values: Mapping[str, object]) -> None:
        """Register a partition already written to the table's folder with the catalog."""
        partition_spec = ", ".join(
            f"{column} = '{value}'" for column, value in values.items()
        )
        self._sql(
            f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS PARTITION ({partition_spec})"
        )

    def partition_columns(self) -> list[str]:
        """Return the partition column names. Unlike `listColumns`, this triggers no Spark job."""
        lines = [
            row.col_name
            for row in self._sql("DESCRIBE TABLE IDENTIFIER(:name)").collect()
        ]
        if _PARTITION_HEADING not in lines:
            return []
        # Skip the section heading and its column header row; an empty line ends the section.
        return list(takewhile(bool, lines[lines.index(_PARTITION_HEADING) + 2 :]))

    def replace(self, df: DataFrame, sort_column: str) -> None:
        """Overwrite the table with `df`, sorting each file by `sort_column`.

        `df` may derive from the table itself. Sorting within partitions avoids a shuffle and
        preserves the input's clustering.
        """
        partition_columns = self.partition_columns()
        writer = df.sortWithinPartitions(*partition_columns, sort_column).write.options(
            **SMALL_ROW_GROUP_OPTIONS
        )
        self.folder.replace(writer.format("parquet").partitionBy(*partition_columns))
        self.spark.catalog.refreshTable(self.name)
