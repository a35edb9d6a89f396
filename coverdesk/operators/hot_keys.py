"""Detect hot keys that would overload a single task and compute split points for them."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

SLICES_PER_PARTITION = 4
MAX_SLICES = 8192
SAMPLES_PER_SLICE = 32

_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


class SplitPoint(NamedTuple):
    """A slice boundary in a hot key. `point` holds `key_hash` and the sort columns as JSON."""

    key_hash: int
    point: str


def key_hash(keys: Sequence[str]) -> Column:
    """Hash the key columns. If `keys` is empty, all rows get the same hash."""
    return F.xxhash64(F.lit(0), *keys).alias("key_hash")


def _slice_count(df: DataFrame) -> int:
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return min(SLICES_PER_PARTITION * num_partitions, MAX_SLICES)


def count_slices_per_hot_key(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the slice count for each `key_hash` that needs more than one. Scans the keys once."""
    counts = df.groupBy(key_hash(keys)).count()
    avg_slice_size = F.sum("count") / _slice_count(df)
    rows_per_slice = counts.agg(F.greatest(avg_slice_size, F.lit(SAMPLES_PER_SLICE)))
    num_slices = (
        F.ceil(F.col("count") / rows_per_slice.scalar()).cast("int").alias("slices")
    )
    return dict(counts.select("key_hash", num_slices).where("slices > 1").collect())


def compute_split_points(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ()
) -> list[SplitPoint]:
    """Return ascending split points that divide hot keys by `order_by` into similar-sized slices.

    A slice is a fraction of an average shuffle partition; smaller keys are not split. The points
    come from a fixed-size sample and number at most about `MAX_SLICES`. They only affect load
    balancing, so a poor sample hurts performance but never changes the result.
    """
    sample_size = SAMPLES_PER_SLICE * _slice_count(df)
    points = df.select(key_hash(keys), *order_by)
    sample = points.sample(sample_size / max(points.count(), sample_size), seed=0)
    row_number = F.row_number().over(
        Window.partitionBy("key_hash").orderBy(*points.columns)
    )
    boundaries = sample.withColumn("_place", row_number).where(
        F.col("_place") % SAMPLES_PER_SLICE == 0
    )
    point_json = F.to_json(F.struct(*points.columns), _JSON_OPTIONS)
    boundary_rows = boundaries.select("key_hash", "_place", point_json).collect()
    return [SplitPoint(key, point) for key, _, point in sorted(boundary_rows)]


def split_points_to_array(
    split_points: Sequence[SplitPoint], point_type: StructType
) -> Column:
    """Convert split points to a constant array column."""
    points_json = f"[{','.join(split.point for split in split_points)}]"
    return F.from_json(F.lit(points_json), ArrayType(point_type), _JSON_OPTIONS)
