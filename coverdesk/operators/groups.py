"""Per-group row and value selection, with map-side reduction before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.functions import ColumnOrName


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the first `n` rows per key by `order_by`, with their 1-based rank in `place`.

    Spark also applies the `row_number` limit before the shuffle, for up to 1,000 rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= n)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the last row per key when sorted by `order_by` ascending, nulls first.

    Like `max_by`, this shuffles one row per key and task, but it also allows column pruning.
    """
    return top_n_per_key(df, keys, [F.desc(column) for column in order_by], 1).drop(
        "place"
    )


def max_by_weight(value_col: str, weight_col: str) -> Column:
    """Aggregate to the non-null value with the highest weight, breaking ties by smallest value."""
    sort_key = F.when(F.isnotnull(value_col), F.struct(-F.col(weight_col), value_col))
    return F.min_by(value_col, sort_key)


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return the most frequent non-null value per key, with the distinct count in `variants`.

    Ties go to the smallest value. Keys with only null values get null and 0.
    """
    frequencies = df.groupBy(*keys, value_col).count()
    return frequencies.groupBy(*keys).agg(
        max_by_weight(value_col, "count").alias(value_col),
        F.count(value_col).alias("variants"),
    )
