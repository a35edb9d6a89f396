"""Helpers for creating, combining, cleaning and casting DataFrames."""

from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType, StructType


def empty_frame(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognises as empty."""
    null_exprs = [
        f"cast(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(0).selectExpr(*null_exprs).limit(0)


def frame_from_rows(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def row_hash(rows: DataFrame, seed: int = 0) -> Column:
    """Hash all columns, including a null flag for each because Spark's hash skips nulls."""
    return F.expr(
        f"xxhash64({seed}, {', '.join(f'`{c}`, `{c}` IS NULL' for c in rows.columns)})"
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Lazily persist a DataFrame to executor disk and unpersist it on exit.

    No storage memory is used, and partitions on a lost executor are recomputed.
    """
    try:
        yield rows.persist(StorageLevel.DISK_ONLY)
    finally:
        rows.unpersist()


def drop_null_rows(rows: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`. Unlike `dropna`, supports predicate pushdown."""
    return rows.where(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`. Values that cannot be cast become null."""
    return rows.selectExpr(
        *(
            f"try_cast(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def fill_nulls_by_type(rows: DataFrame) -> DataFrame:
    """Fill null and NaN numbers with 0 and null strings with ''. Dates and timestamps stay null."""
    return rows.fillna(0).fillna("")


def cast_decimals_to_double(rows: DataFrame) -> DataFrame:
    """Cast every decimal column to double. Apply this last, after all sums are computed."""
    decimal_cols = [
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    ]
    return rows.withColumns(
        {name: F.expr(f"double(`{name}`)") for name in decimal_cols}
    )
