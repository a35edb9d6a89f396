"""Shard a corpus using best-fit-decreasing bin packing of indivisible groups.

Packing only needs a histogram of group sizes, so the plan is computed on the driver. Spark then
ranks the groups within each size and joins them to the plan.
"""

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.llm.best_fit import Placement, best_fit_decreasing
from coverdesk.llm.corpus import text_or_empty
from coverdesk.operators.frames import frame_from_rows
from coverdesk.operators.joins import join_aggregates, lookup_join
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.sinks.folders import Folder, materialize, release_materialized
from coverdesk.sources.schemas import BIGINT, INT, build_schema

# Sizes are rounded up to this many significant bits. That wastes under 0.05% of a shard and
# limits the histogram to 2,048 entries per doubling of the size, or about 110,000 in total.
SIZE_BITS = 12


def text_size() -> Column:
    """Return the UTF-8 byte length of `text`, plus one for a separator."""
    return F.octet_length(text_or_empty()).cast("bigint") + 1


def text_digest() -> Column:
    """Return the binary SHA-256 digest of `text`, treating null as empty."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def _round_up_size(size: Column) -> Column:
    shift_bits = F.greatest(F.length(F.bin(size)) - SIZE_BITS, F.lit(0))
    significand = F.call_function("shiftright", size - 1, shift_bits) + 1
    return F.call_function("shiftleft", significand, shift_bits)


def _plan_for_shard_count(
    histogram: Sequence[tuple[int, int]], shards: int
) -> list[Placement]:
    """Pack groups into `shards` bins, increasing the capacity from the ideal until they all fit.

    A group larger than the average shard gets its own and is excluded from the ideal capacity.
    """
    total_size = sum(size * count for size, count in histogram)
    remaining_shards = shards
    for size, count in sorted(histogram, reverse=True):
        if size * remaining_shards <= total_size:
            break
        total_size = total_size - size * count
        remaining_shards = remaining_shards - count
    ideal_capacity = -(-total_size // remaining_shards)
    slack = ideal_capacity >> 14
    while True:
        plan = list(best_fit_decreasing(histogram, ideal_capacity + slack))
        if all(placement.bin < shards for placement in plan):
            return plan
        slack += slack // 2 + 1


def _assign_groups_to_shards(groups: DataFrame, plan: Sequence[Placement]) -> DataFrame:
    """Assign each `group` a `shard` by its rank among groups of the same rounded size (`bulk`).

    Each placement covers a consecutive range of ranks. Ranks are split into as many buckets
    (`page`) as there are placements, which allows an equi-join instead of a range join.
    """
    group_counts = Counter()
    placement_counts = Counter(size for size, *_ in plan)
    rank_ranges = []
    for size, count, shard, _ in plan:
        rank_ranges.append(
            (size, group_counts[size] + 1, group_counts[size] + count, shard)
        )
        group_counts[size] += count
    bucket_widths = {
        size: -(-group_counts[size] // placement_counts[size]) for size in group_counts
    }
    plan_rows = [
        (size, bucket, first, last, shard)
        for size, first, last, shard in rank_ranges
        for bucket in range(
            first // bucket_widths[size], last // bucket_widths[size] + 1
        )
    ]
    spark = groups.sparkSession
    range_fields = dict.fromkeys(["bulk", "page", "first", "last"], BIGINT)
    widths_df = frame_from_rows(
        spark, bucket_widths.items(), build_schema(bulk=BIGINT, step=BIGINT)
    )
    ranked = OrderedGroups(groups, ["bulk"], ["draw"]).numbered(groups, "rank")
    bucketed = lookup_join(ranked, widths_df, ["bulk"]).withColumn(
        "page", F.expr("rank DIV step")
    )
    plan_df = frame_from_rows(spark, plan_rows, build_schema(**range_fields, shard=INT))
    candidates = lookup_join(bucketed, plan_df, ["bulk", "page"])
    return candidates.where("rank BETWEEN `first` AND `last`").select("group", "shard")


def with_shards(
    df: DataFrame,
    size: Column,
    group: Column,
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add or replace each row's zero-based `shard` and its contiguous `slot` within that shard.

    Rows with the same `group` share a shard. Pass either `capacity`, to get as few shards of that
    size as best fit finds, or `shards`, to balance sizes across that many shards. An oversized
    group gets its own shard. Null group keys form one group, a size that is null or below 1 counts
    as 1, and duplicate rows each get a slot.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    indexed = materialize(
        df.select(
            F.monotonically_increasing_id().alias("number"),
            F.greatest(size.cast("bigint"), F.lit(1)).alias("size"),
            group.alias("group"),
            F.struct("*").alias("row"),
        )
    )
    agg_exprs = _round_up_size(F.sum("size")).alias("bulk"), F.xxhash64("group").alias(
        "draw"
    )
    groups = materialize(indexed.groupBy("group").agg(*agg_exprs))
    histogram = [tuple(row) for row in groups.groupBy("bulk").count().collect()]
    if shards:
        plan = _plan_for_shard_count(histogram, shards)
    else:
        plan = list(best_fit_decreasing(histogram, capacity))

    sharded = materialize(
        join_aggregates(
            indexed, _assign_groups_to_shards(groups, plan), ["group"]
        ).drop("size", "group")
    )
    release_materialized(indexed, groups)
    ranked = OrderedGroups(sharded, ["shard"], ["number"]).numbered(sharded, "place")
    return ranked.select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        "shard",
        (F.col("place") - 1).alias("slot"),
    )


def write_shards(sharded: DataFrame, output_dir: str) -> None:
    """Write `with_shards` output as Parquet, partitioned by `shard` with files in `slot` order.

    A large shard is written by several tasks.
    """
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    writer = ordered.write.format("parquet").partitionBy("shard")
    Folder(sharded.sparkSession, output_dir).replace(writer)
