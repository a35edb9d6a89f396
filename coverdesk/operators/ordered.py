"""Window functions for groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from coverdesk.functions.numbers import or_zero
from coverdesk.operators.hot_keys import (
    SplitPoint,
    compute_split_points,
    key_hash,
    split_points_to_array,
)
from coverdesk.operators.joins import join_aggregates


def _binary_search_steps(
    split_points: Sequence[SplitPoint], point: Column, point_type: StructType
) -> list[Column]:
    """Build an unrolled binary search for `point`. Each step appends one bit to `_slice`.

    Spark generates code for a chain of columns; a loop inside one expression would be interpreted.
    """
    steps = []
    for bit in reversed(range(len(split_points).bit_length())):
        midpoints = split_points_to_array(
            split_points[2**bit - 1 :: 2 ** (bit + 1)], point_type
        )
        in_upper_half = F.when(F.get(midpoints, "_slice") <= point, 1).otherwise(0)
        steps.append(2 * F.col("_slice") + in_upper_half)
    return steps


class OrderedGroups:
    """Skew-resistant windows partitioned by `keys` and sorted by `order_by` ascending.

    A Spark window processes each group in a single task. This class range-partitions hot groups
    into slices, evaluates the window within each slice, and propagates state between slices with
    one summary row per slice. Other groups are not split, and without hot keys the plan is a
    plain window. Empty `keys` give a single global ordering.

    `sample_from` is only used to compute split points, so it can be a cheaper upstream DataFrame,
    such as the table before deduplication. `order_by` must be unique within each group.
    """

    def __init__(
        self, sample_from: DataFrame, keys: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._keys = list(keys)
        self._order = list(order_by)
        self._in_slice = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
        self._over_slices = Window.partitionBy(*keys, "_hot_key").orderBy("_slice")
        self._cuts = compute_split_points(sample_from, keys, order_by)
        self._is_hot = key_hash(keys).isin(
            sorted({split.key_hash for split in self._cuts})
        )
        point = F.struct(key_hash(keys), *order_by)
        self._steps = _binary_search_steps(
            self._cuts, point, sample_from.select(point).schema[0].dataType
        )

    def sliced(self, df: DataFrame) -> DataFrame:
        """Add `_slice`, an index that increases with sort order in hot groups and is otherwise null.

        The other methods call this automatically. Calling it first lets them share one shuffle.
        """
        if "_slice" not in df.columns:
            for step in (F.when(self._is_hot, 0), *self._steps):
                df = df.withColumn("_slice", step)
        return df

    def _with_carried(
        self, df: DataFrame, summary: Column, cross_slice_cols: Mapping[str, Column]
    ) -> DataFrame:
        """Assign slices and add `cross_slice_cols`, windows over the per-slice `_summary`."""
        if not self._cuts:
            return self.sliced(df).withColumns(
                dict.fromkeys(cross_slice_cols, F.lit(None))
            )
        per_slice = (
            self.sliced(df.where(self._is_hot))
            .groupBy(*self._keys, "_slice")
            .agg(
                summary.alias("_summary"),
                F.first(key_hash(self._keys)).alias("_hot_key"),
            )
            .withColumns(dict(cross_slice_cols))
            .drop("_summary", "_hot_key")
        )
        # Safe to broadcast: the split point count is bounded, and each adds at most two slices.
        broadcast_df = F.broadcast(per_slice)
        return join_aggregates(
            self.sliced(df), broadcast_df, [*self._keys, "_slice"], "left"
        )

    def running_sum(
        self, df: DataFrame, value: Column, name: str, total_name: str
    ) -> DataFrame:
        """Add the running sum of `value`, including the current row, and the group total."""
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        cross_slice_cols = {
            "_before": F.sum("_summary").over(self._over_slices.rowsBetween(start, -1)),
            "_overall": F.sum("_summary").over(
                self._over_slices.rowsBetween(start, end)
            ),
        }
        sum_expr = F.sum(or_zero(value))
        sums = {
            name: or_zero("_before")
            + sum_expr.over(self._in_slice.rowsBetween(start, 0)),
            total_name: F.coalesce(
                "_overall", sum_expr.over(self._in_slice.rowsBetween(start, end))
            ),
        }
        with_sums = self._with_carried(df, sum_expr, cross_slice_cols).withColumns(sums)
        return with_sums.select(*df.columns, *sums)

    def numbered(self, df: DataFrame, name: str) -> DataFrame:
        """Add a 1-based row number within each group."""
        return self.running_sum(df, F.lit(1), name, "_size").drop("_size")

    def previous(self, df: DataFrame, value: Column, name: str) -> DataFrame:
        """Add the last non-null `value` before each row in its group, or null if there is none."""
        preceding = (Window.unboundedPreceding, -1)
        summary = F.max_by(value, F.when(value.isNotNull(), F.struct(*self._order)))
        last_before_slice = F.last("_summary", ignorenulls=True).over(
            self._over_slices.rowsBetween(*preceding)
        )
        last_in_slice = F.last(value, ignorenulls=True).over(
            self._in_slice.rowsBetween(*preceding)
        )
        prev_value = F.coalesce(last_in_slice, "_before").alias(name)
        return self._with_carried(df, summary, {"_before": last_before_slice}).select(
            *df.columns, prev_value
        )

    def joined_text(
        self,
        df: DataFrame,
        text: Column,
        separator: str,
        name: str,
        sums: Mapping[str, Column],
    ) -> DataFrame:
        """Return one row per group, concatenating `text` in order and summing each of `sums`.

        Slices are sorted and concatenated in parallel; the final step only combines their results.
        """

        def concat_ordered(fragment: Column, *order_by: str) -> Column:
            fragments = F.sort_array(
                F.collect_list(F.struct(*order_by, fragment.alias("_piece")))
            )
            return F.array_join(fragments["_piece"], separator).alias(name)

        per_slice = (
            self.sliced(df)
            .groupBy(*self._keys, "_slice")
            .agg(
                concat_ordered(text, *self._order),
                *(F.sum(sums[s]).alias(s) for s in sums)
            )
        )
        return per_slice.groupBy(*self._keys).agg(
            concat_ordered(F.col(name), "_slice"), *(F.sum(s).alias(s) for s in sums)
        )
