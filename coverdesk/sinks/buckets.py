"""Hash-bucketed storage that lets key lookups scan only the matching buckets."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.sinks.folders import Folder, read_folders, new_scratch_folder

BUCKETS_SETTING = "spark.coverdesk.keyBuckets"
DEFAULT_BUCKETS = 16


def get_bucket_count(spark: SparkSession) -> int:
    """Return the configured number of buckets for new tables."""
    return int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))


@dataclass(frozen=True)
class BucketSpec:
    """Hash partitioning on `keys` into `count` bucket folders."""

    keys: Sequence[str]
    count: int

    def _number(self) -> Column:
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.count))

    def write(self, df: DataFrame, folder: Folder) -> list[str]:
        """Write `df` partitioned by bucket and return the names of the non-empty bucket folders.

        The rebalance hint splits skewed buckets across multiple tasks.
        """
        bucketed = df.withColumn("key_bucket", self._number()).hint(
            "rebalance", "key_bucket"
        )
        bucketed.write.partitionBy("key_bucket").parquet(folder.path)
        return [name for name in folder.names() if name.startswith("key_bucket=")]

    def holding(self, lookup_keys: DataFrame) -> list[str]:
        """Return the names of the bucket folders that `lookup_keys` hash to."""
        return [
            f"key_bucket={n}"
            for [n] in lookup_keys.select(self._number()).distinct().collect()
        ]


class BucketedCopy:
    """A bucketed scratch copy of a large table for repeated key lookups, written on first use."""

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._rows = df
        self._buckets = BucketSpec(keys, get_bucket_count(df.sparkSession))

    @cached_property
    def _folders(self) -> dict[str, Folder]:
        scratch = new_scratch_folder(self._rows.sparkSession)
        return {
            name: scratch / name for name in self._buckets.write(self._rows, scratch)
        }

    def around(self, lookup_keys: DataFrame) -> DataFrame:
        """Read the buckets that `lookup_keys` hash to, including their rows for other keys."""
        folders = [
            self._folders[n]
            for n in self._buckets.holding(lookup_keys)
            if n in self._folders
        ]
        return read_folders(self._rows.sparkSession, folders, self._rows.schema)
