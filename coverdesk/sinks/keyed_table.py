"""Parquet tables with upserts by key."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverdesk.sinks.buckets import BucketSpec, get_bucket_count
from coverdesk.sinks.folders import Folder, materialized, read_folders
from coverdesk.sources.schemas import BIGINT, extend_schema

_LAYOUT_FILE = "_layout.json"

# Maps each bucket to its parts (snapshot and change directories), oldest first.
Parts = dict[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read Parquet table whose upsert cost scales with input size, not table size.

    An upsert writes only its own rows to `change=N`, bucketed by key. Reads return each key's rows
    from the latest change containing it. A key may have multiple rows, but key columns must not be
    null. Key lookups scan only the matching buckets. A bucket with more than `compact_after` parts
    is compacted into `snapshot=N`. Committed directories are immutable, so an interrupted upsert
    leaves the previous state readable. Concurrent writers are not supported.
    """

    folder: Folder
    schema: StructType
    keys: Sequence[str]
    compact_after: int = 24

    def version(self) -> int:
        """Return the version of the latest upsert, or -1 if there is none."""
        name_parts = (name.partition("=") for name in self.folder.names())
        return max(
            (int(version) for prefix, _, version in name_parts if prefix == "change"),
            default=-1,
        )

    def _layout(self) -> tuple[BucketSpec, Parts]:
        """Load the bucket spec and each bucket's parts from the latest layout file."""
        version = self.version()
        if version < 0:
            return BucketSpec(self.keys, get_bucket_count(self.folder.spark)), {}
        snapshot = self.folder / f"snapshot={version}"
        latest_part = (
            snapshot if snapshot.exists() else self.folder / f"change={version}"
        )
        layout = (latest_part / _LAYOUT_FILE).read_json()
        return BucketSpec(self.keys, layout["buckets"]), layout["parts"]

    def _add_part(
        self, name: str, df: DataFrame, bucket_spec: BucketSpec, retained: Parts
    ) -> Parts:
        with (self.folder / name).drafted(self.folder.staging()) as staging_dir:
            parts = retained | {
                b: [*retained.get(b, []), name]
                for b in bucket_spec.write(df, staging_dir)
            }
            (staging_dir / _LAYOUT_FILE).write_json(
                {"buckets": bucket_spec.count, "parts": parts}
            )
        return parts

    def _scan(
        self, parts: Parts, buckets: Iterable[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Read the buckets' base (oldest) parts and later changes, each with a `change` column."""
        spark = self.folder.spark
        bucket_dirs = [
            [self.folder / part / b for part in parts[b]] for b in buckets if b in parts
        ]
        base_df = read_folders(spark, [dirs[0] for dirs in bucket_dirs], self.schema)
        change_dirs = [folder for dirs in bucket_dirs for folder in dirs[1:]]
        change_schema = extend_schema(self.schema, change=BIGINT)
        changes_df = read_folders(
            spark, change_dirs, change_schema, basePath=self.folder.path
        )
        return base_df.withColumn("change", F.lit(-1)), changes_df

    def _latest(self, versions_df: DataFrame) -> DataFrame:
        version_rank = F.rank().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("change"))
        )
        return (
            versions_df.withColumn("_age", version_rank).where("_age = 1").drop("_age")
        )

    def _current(self, parts: Parts, buckets: Sequence[str]) -> DataFrame:
        base_df, changes_df = self._scan(parts, buckets)
        unchanged_df = base_df.join(changes_df, list(self.keys), "left_anti")
        latest_df = (
            self._latest(changes_df)
            if any(len(parts[b]) > 2 for b in buckets)
            else changes_df
        )
        return latest_df.unionByName(unchanged_df).drop("change")

    def read(self) -> DataFrame:
        """Read the current table state. Later upserts don't affect the returned DataFrame."""
        _, parts = self._layout()
        return self._current(parts, list(parts))

    def read_keys(self, lookup_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in `lookup_df`, scanning only their buckets."""
        bucket_spec, parts = self._layout()
        keys_df = lookup_df.select(
            *(F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        )
        base_df, changes_df = self._scan(
            parts, bucket_spec.holding(keys_df) if parts else []
        )
        matched_df = base_df.unionByName(changes_df).join(
            keys_df.distinct(), list(self.keys)
        )
        return self._latest(matched_df).select(*self.schema.names)

    def last_change(self) -> DataFrame:
        """Read the rows written by the latest upsert."""
        change_dir = self.folder / f"change={self.version()}"
        return change_dir.read(self.schema).select(*self.schema.names)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the rows of every existing key in `df` and insert new keys.

        Streaming jobs pass the batch ID as `version` so that replayed batches are skipped.
        """
        current_version = self.version()
        version = current_version + 1 if version is None else version
        if version <= current_version:
            return
        bucket_spec, parts = self._layout()
        conformed_df = df.to(self.schema.toNullable())
        parts = self._add_part(f"change={version}", conformed_df, bucket_spec, parts)
        retained = {
            bucket: names
            for bucket, names in parts.items()
            if len(names) <= self.compact_after
        }
        if buckets_to_compact := sorted(parts.keys() - retained.keys()):
            self._add_part(
                f"snapshot={version}",
                self._current(parts, buckets_to_compact),
                bucket_spec,
                retained,
            )

    def upsert_changed(self, df: DataFrame) -> None:
        """Upsert only new or changed rows. Requires one row per key."""
        value_columns = [name for name in self.schema.names if name not in self.keys]
        self._upsert_unless(
            df, [f"given.`{name}` <=> stored.`{name}`" for name in value_columns]
        )

    def upsert_newer(self, df: DataFrame, time_column: str) -> None:
        """Upsert only rows that are new or newer than the stored row. Requires one row per key."""
        self._upsert_unless(df, [f"given.`{time_column}` <= stored.`{time_column}`"])

    def _upsert_unless(self, df: DataFrame, conditions: Sequence[str]) -> None:
        key_conditions = [f"given.`{key}` = stored.`{key}`" for key in self.keys]
        skip_condition = F.expr(" AND ".join([*key_conditions, *conditions]))
        self.upsert(
            df.alias("given").join(
                self.read().alias("stored"), skip_condition, "left_anti"
            )
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> None:
        """Apply `combine` to `df` and the stored rows with matching keys, then upsert the result.

        `df` is evaluated once and pre-aggregated with `combine`, so `combine` must be safe to use
        for partial aggregation.
        """
        combined_df = combine(df).select(*self.schema.names)
        if self.version() < 0:
            self.upsert(combined_df, version)
            return
        with materialized(combined_df) as updates_df:
            self.upsert(
                combine(updates_df.unionByName(self.read_keys(updates_df))), version
            )
