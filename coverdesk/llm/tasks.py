"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded blocks of rows."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 2 << 20
ROW_BYTES = 128

# The columns of an output batch, as arrays or lists in output schema order.
Columns = Sequence[np.ndarray | pa.Array | Sequence]
Group = tuple[tuple, Iterator[tuple]]


def _add_package_to_worker_path(spark: SparkSession) -> None:
    """Add the package to the workers' PYTHONPATH so it can be imported without being installed."""
    environment = spark.sparkContext.environment
    paths = [
        *environment.get("PYTHONPATH", "").split(os.pathsep),
        str(Path(__file__).parents[2]),
    ]
    environment["PYTHONPATH"] = os.pathsep.join(dict.fromkeys(filter(None, paths)))


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Return row slices of about `block_bytes` each, counting `ROW_BYTES` of overhead per row."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + ROW_BYTES
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    boundaries = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches into `blocks` based on the size of their `text` column."""
    return (
        batch[rows] for batch in batches for rows in blocks(batch["text"], block_bytes)
    )


def make_arrow_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], Iterable[pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF. `func` must yield one value per input row, in one or more arrays."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from func(batch)
        pa.default_memory_pool().release_unused()

    _add_package_to_worker_path(spark)
    return F.arrow_udf(process_batches, return_type)


def to_valid_utf8(column: str) -> Column:
    """Convert a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[str], Column]:
    """Create a UDF that applies `func` to blocks of valid UTF-8 texts, treating nulls as empty."""

    def process_blocks(texts: pa.Array) -> Iterator[pa.Array]:
        return (func(texts[block]) for block in blocks(texts, block_bytes))

    udf = make_arrow_udf(spark, process_blocks, return_type)
    return lambda column: udf(to_valid_utf8(column))


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's record batches, producing any number of output rows."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            if len(columns) and len(columns[0]):
                yield pa.record_batch(list(columns), schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    _add_package_to_worker_path(df.sparkSession)
    return df.mapInArrow(process_partition, spark_schema)


def _to_python_values(column: pa.Array) -> Sequence:
    """Convert an Arrow column to Python values, with lists as NumPy arrays."""
    if pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    if column.null_count:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[Iterator[Group]], Iterable[Columns]],
    schema: str,
    order_by: Sequence[str | Column] = (),
) -> DataFrame:
    """Stream each partition's groups to `func` as a key and tuples of the non-key columns.

    Unlike `applyInArrow`, this has almost no per-group overhead. The caller must ensure that no
    group is large. Partitions aren't coalesced because they are compute-heavy for their size.
    """
    num_keys = len(keys)

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        rows = (
            row
            for batch in batches
            for row in zip(*map(_to_python_values, batch.columns))
        )
        groups = groupby(rows, lambda row: row[:num_keys])
        return func(
            (key, (row[num_keys:] for row in group_rows)) for key, group_rows in groups
        )

    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    reordered = df.select(*keys, *(name for name in df.columns if name not in keys))
    grouped = reordered.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys, *order_by
    )
    return map_batches(grouped, process_groups, schema)
