"""Equi-joins that maintain parallelism when the join keys are skewed.

Hot keys are expected on the left side. `how` can be 'inner', 'left', 'left_semi' or 'left_anti'.
"""

from collections.abc import Sequence
from copy import copy
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from coverdesk.functions.numbers import or_zero, sum_or_zero
from coverdesk.operators.hot_keys import key_hash, count_slices_per_hot_key
from coverdesk.operators.key_filter import KeyBloomFilter, filter_size_in_words

BROADCAST_BYTES_CONF = "spark.coverdesk.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Target number of rows per block on each side of a many-to-many join.
ROWS_PER_BLOCK = 128

_ROW_OVERHEAD_BYTES = 24
_FIELD_BYTES = 8


def _estimate_variable_bytes(field: StructField) -> Column | None:
    if isinstance(field.dataType, StringType | BinaryType):
        return or_zero(F.octet_length(field.name))
    if isinstance(field.dataType, AtomicType):
        return None
    return or_zero(F.octet_length(F.to_json(field.name)))


def _estimate_size(df: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated in-memory size in bytes.

    Spark's own estimate is unreliable here: it is far too high after a join and too low after an
    explode.
    """
    fixed_bytes = F.lit(_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.schema))
    variable_bytes = [
        size for size in map(_estimate_variable_bytes, df.schema) if size is not None
    ]
    [[count, size]] = df.agg(
        F.count("*"), sum_or_zero(sum(variable_bytes, fixed_bytes))
    ).collect()
    return count, size


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class Lookup:
    """The smaller side of joins with large tables, which may still be too big to broadcast.

    Its size is estimated once and reused across joins. `is_small` is true if the size in bytes is
    within `BROADCAST_BYTES_CONF`, and always false if that setting is 0.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]) -> None:
        self._rows = df
        self._keys = list(keys)
        self._filter_lock = Lock()
        self._count, self._bytes = _estimate_size(df)
        max_bytes = int(
            df.sparkSession.conf.get(BROADCAST_BYTES_CONF, str(DEFAULT_BROADCAST_BYTES))
        )
        self.is_small = max_bytes > 0 and self._bytes <= max_bytes

    @cached_property
    def _filter(self) -> KeyBloomFilter | None:
        num_words = filter_size_in_words(self._rows.sparkSession, self._count)
        return KeyBloomFilter(self._rows, self._keys, num_words) if num_words else None

    def narrowed_to(self, df: DataFrame) -> "Lookup":
        """Return a lookup over `df`, a subset of this one, reusing the original size estimate."""
        subset = copy(self)
        subset._rows = df
        return subset

    def join(self, facts: DataFrame, how: str = "inner") -> DataFrame:
        """Use a broadcast join if the lookup is small, otherwise a salted shuffle join."""
        if self.is_small:
            return facts.join(F.broadcast(self._rows), self._keys, how)
        filtered_facts = (
            self.thin_out(facts) if how in ("inner", "left_semi") else facts
        )
        # A hash join avoids sorting the facts, but each lookup partition must fit in memory.
        fits_in_memory = (
            self._bytes <= DEFAULT_BROADCAST_BYTES * _get_shuffle_partitions(facts) // 4
        )
        strategy = "shuffle_hash" if fits_in_memory else "merge"
        return salted_join(filtered_facts, self._rows, self._keys, how, strategy)

    def thin_out(self, facts: DataFrame) -> DataFrame:
        """Prefilter `facts` for a later join without shuffling them. Unmatched rows may remain."""
        if self.is_small:
            return self.join(facts, "left_semi")
        with self._filter_lock:
            return self._filter.apply(facts) if self._filter else facts


def lookup_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large table to a single-use `Lookup`."""
    return Lookup(lookup, keys).join(facts, how)


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    strategy: str = "merge",
) -> DataFrame:
    """Run a shuffle join, salting each hot key in `facts` in proportion to its row count.

    Only lookup rows for hot keys are replicated. The salt is derived from the source partition ID,
    which spreads out identical rows and, unlike a random number, stays the same when a task is
    retried.
    """
    slice_counts = count_slices_per_hot_key(facts, keys)
    if not slice_counts:
        return facts.join(lookup.hint(strategy), list(keys), how)
    hashed_key = key_hash(keys)
    slices_by_key = F.map_from_arrays(
        F.lit(list(slice_counts)), F.lit(list(slice_counts.values()))
    )
    max_salt = F.when(
        hashed_key.isin(*slice_counts), slices_by_key[hashed_key] - 1
    ).otherwise(0)
    salted_facts = facts.withColumn("_salt", F.spark_partition_id() % (max_salt + 1))
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), max_salt))
    )
    return salted_facts.join(
        replicated_lookup.hint(strategy), [*keys, "_salt"], how
    ).drop("_salt")


def join_aggregates(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join `df` to aggregates grouped by `keys`, using null-safe equality to match `groupBy`.

    Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
    shuffle. A plain join would reuse the aggregation's partitioning and leave a hot key in one
    task; null-safe keys force a cheap reshuffle of the aggregated side.
    """
    key_aliases = {key: f"_group_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(agg_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def fan_out_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    block_size: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """Run a many-to-many inner join of two deduplicated DataFrames.

    AQE sizes partitions by input bytes, so it would leave a small input with a huge output in one
    task. Instead, each side hashes the rows of large keys into blocks, and the join is partitioned
    by block pair. Both inputs are read twice, so they should be materialized.
    """
    tagged_keys = left.select(*keys, F.lit(True).alias("left")).union(
        right.select(*keys, F.lit(False))
    )
    num_partitions = _get_shuffle_partitions(left)
    block_count_exprs = [
        F.least(
            F.ceil(F.count_if(F.col("left") == is_left) / block_size),
            F.lit(num_partitions),
        )
        for is_left in (True, False)
    ]
    block_counts = (
        tagged_keys.groupBy(*keys)
        .agg(*block_count_exprs)
        .toDF(*keys, "_lefts", "_rights")
    )
    large_keys = block_counts.where("_lefts * _rights > 1")
    join_keys = [*keys, "_left", "_right"]

    def partition_by_block(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_counts = join_aggregates(df, large_keys, keys, "left").fillna(
            1, ["_lefts", "_rights"]
        )
        block_id = F.pmod(F.xxhash64(*df.columns), f"{side}s").alias(side)
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.col(f"{other_side}s") - 1)
        ).alias(other_side)
        return with_counts.select(*df.columns, block_id, other_block_ids).repartition(
            num_partitions, *join_keys
        )

    left_blocks = partition_by_block(left, "_left", "_right")
    right_blocks = partition_by_block(right, "_right", "_left")
    joined = left_blocks.join(right_blocks.hint("merge"), join_keys)
    return joined.drop("_left", "_right")
