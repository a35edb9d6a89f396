"""Similarity joins that generate candidate pairs to avoid an all-pairs comparison."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.operators.joins import join_aggregates
from coverdesk.sinks.folders import materialize

# Characters per masked segment. This bounds the number of distinct strings that can match outside
# one segment, however similar the strings are.
SEGMENT_LENGTH = 2

# Probability of missing a pair of sets at the similarity threshold; lower for more similar pairs.
FALSE_NEGATIVE_RATE = 0.01

# Spark disables code generation for a step with more aggregate expressions than this.
_HASHES_PER_STEP = 48
_ITEMS_PER_PART = 100_000

# Buckets with more sets than this are split into blocks, so block pairs can be joined in parallel.
SETS_PER_BLOCK = 500

# In buckets with more sets than this, two sets are paired only if they also share a rare item.
LARGE_BUCKET_THRESHOLD = 16


def _with_masked_keys(df: DataFrame, text_col: str, length: Column) -> DataFrame:
    """Emit a row per segment for the target `length`, with a join `_key` masking that segment."""
    size, start = F.col("_length"), F.col("_start")
    offsets = F.sequence(
        F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(SEGMENT_LENGTH)
    )
    prefix = F.left(text_col, start)
    suffix = F.right(text_col, size - start - SEGMENT_LENGTH)
    segments = df.withColumn("_length", length).withColumn("_start", F.explode(offsets))
    return segments.select(
        text_col, F.xxhash64(size, start, prefix, suffix).alias("_key")
    )


def find_pairs_within_one_edit(
    left: DataFrame, left_col: str, right: DataFrame, right_col: str
) -> DataFrame:
    """Return all distinct pairs from two string columns with a Levenshtein `distance` of 0 or 1.

    A single edit affects one segment and leaves the prefix and suffix intact, so comparing only
    strings that match outside one segment produces no false negatives.
    """
    lengths = F.explode(F.sequence(F.length(left_col) - 1, F.length(left_col) + 1))
    probes = _with_masked_keys(left.select(left_col).distinct(), left_col, lengths)
    index = _with_masked_keys(
        right.select(right_col).distinct(), right_col, F.length(right_col)
    )
    distance = F.levenshtein(left_col, right_col, threshold=1).alias("distance")
    pairs = index.join(probes, "_key").select(left_col, right_col, distance)
    return pairs.where("distance >= 0").distinct()


def _choose_lsh_params(set_count: int, threshold: float) -> tuple[int, int]:
    """Return the number of MinHash LSH bands and the number of hashes per band.

    Random collisions grow quadratically with the number of sets, so larger inputs use longer
    bands, with enough additional bands to maintain `FALSE_NEGATIVE_RATE`.
    """
    band_size = max(4, round(math.log(max(set_count, 1), 6)) - 2)
    collision_prob = min(threshold**band_size, 1 - FALSE_NEGATIVE_RATE)
    return (
        math.ceil(math.log(FALSE_NEGATIVE_RATE) / math.log(1 - collision_prob)),
        band_size,
    )


def _buckets(set_items: DataFrame, num_bands: int, band_size: int) -> DataFrame:
    """Return one row per set and band, hashing the band's MinHash values into an LSH `bucket`."""
    num_steps = math.ceil(num_bands / (_HASHES_PER_STEP // band_size))
    seeded = set_items.withColumn(
        "step", F.explode(F.sequence(F.lit(1), F.lit(num_steps)))
    )
    seeded = seeded.withColumn("draw", F.xxhash64("step", "item"))

    def hash_band(band_idx: int) -> Column:
        seeds = range(band_idx * band_size, (band_idx + 1) * band_size)
        return F.xxhash64(*(F.expr(f"min(xxhash64(draw ^ {seed}))") for seed in seeds))

    signature = F.array(*map(hash_band, range(math.ceil(num_bands / num_steps)))).alias(
        "bands"
    )
    signatures = seeded.groupBy("set", "size", "step").agg(signature)
    return signatures.select("set", "size", F.explode("bands").alias("bucket"))


def _select_rarest_items(
    set_items: DataFrame, target_sets: DataFrame, threshold: float
) -> DataFrame:
    """Select the rarest items of each target set for prefix filtering.

    Enough items are kept that any two sets meeting `threshold` share at least one.
    """
    item_counts = set_items.groupBy("item").agg(F.count("*").alias("holders"))
    items = join_aggregates(
        set_items.join(target_sets, "set", "left_semi"), item_counts, ["item"]
    )
    rank = F.row_number().over(Window.partitionBy("set").orderBy("holders", "item")) - 1
    max_rank = (1 - threshold + 1e-9) * F.col("size")
    return (
        items.withColumn("rarer", rank)
        .where(F.col("rarer") <= max_rank)
        .select("set", "item")
    )


def _split_large_buckets(
    buckets: DataFrame, set_items: DataFrame, threshold: float
) -> DataFrame:
    """Split large buckets by rare items without losing any qualifying pairs.

    Sets with a common subset can hash to the same bucket however much their other items differ.
    """
    large_buckets = materialize(
        buckets.groupBy("bucket").count().where(F.col("count") > LARGE_BUCKET_THRESHOLD)
    )
    large_bucket_sets = buckets.join(large_buckets, "bucket", "left_semi")
    rarest_items = _select_rarest_items(
        set_items, large_bucket_sets.select("set").distinct(), threshold
    )
    by_item = large_bucket_sets.join(rarest_items, "set")
    sub_buckets = by_item.select(
        "set", "size", F.xxhash64("bucket", "item").alias("bucket")
    )
    return materialize(sub_buckets).unionByName(
        buckets.join(large_buckets, "bucket", "left_anti")
    )


def _hash_to_block(member_col: str) -> Column:
    return F.pmod(F.xxhash64(member_col), "blocks")


def _explode_blocks() -> Column:
    return F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))


def _pair_within_buckets(buckets: DataFrame, block_size: int) -> DataFrame:
    """Return pairs of sets with `set_a` < `set_b`, once for each bucket they share."""
    shared_buckets = buckets.groupBy("bucket").count().where("count > 1")
    block_counts = shared_buckets.select(
        "bucket", F.ceil(F.col("count") / block_size).alias("blocks")
    )
    members = join_aggregates(buckets, block_counts, ["bucket"])
    block_id = _hash_to_block("set")
    all_block_ids = _explode_blocks()
    join_keys = ["bucket", "block_a", "block_b"]
    left = members.select("set", "size", "bucket", block_id, all_block_ids).toDF(
        "set_a", "size_a", *join_keys
    )
    right = members.select("set", "size", "bucket", all_block_ids, block_id).toDF(
        "set_b", "size_b", *join_keys
    )
    return (
        left.join(right.hint("merge"), join_keys)
        .where("set_a < set_b")
        .drop(*join_keys)
    )


def find_candidate_pairs(
    set_items: DataFrame,
    set_count: int,
    threshold: float,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return LSH candidate pairs for exact verification, given rows of `set`, `size` and `item`."""
    buckets = materialize(
        _buckets(set_items, *_choose_lsh_params(set_count, threshold))
    )
    pairs = _pair_within_buckets(
        _split_large_buckets(buckets, set_items, threshold), block_size
    )
    size_filter = (
        F.least("size_a", "size_b") / F.greatest("size_a", "size_b") >= threshold
    )
    return pairs.where(size_filter).distinct()


def _find_similar_distinct_sets(
    set_items: DataFrame, set_count: int, threshold: float, block_size: int
) -> DataFrame:
    """Return candidate pairs of distinct sets whose exact Jaccard similarity meets `threshold`."""
    candidates = find_candidate_pairs(set_items, set_count, threshold, block_size)
    items = set_items.select("set", "item")
    similarity = F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))
    return (
        candidates.join(items.toDF("set_a", "item"), "set_a")
        .join(items.toDF("set_b", "item"), ["set_b", "item"])
        .groupBy(*candidates.columns)
        .agg(F.count("*").alias("shared"))
        .select("set_a", "set_b", "shared", similarity.alias("similarity"))
        .where(F.col("similarity") >= threshold)
    )


def _expand_to_owner_pairs(
    set_pairs: DataFrame, owners: DataFrame, block_size: int
) -> DataFrame:
    """Expand set pairs to owner pairs (`a`, `b`), joining owners in blocks to limit skew."""
    block_counts = owners.groupBy("set").agg(
        F.ceil(F.count("*") / block_size).alias("blocks")
    )
    left_owners = join_aggregates(owners, block_counts, ["set"]).select(
        "set", "owner", _hash_to_block("owner")
    )
    return (
        set_pairs.join(block_counts.withColumnRenamed("set", "set_a"), "set_a")
        .withColumn("block", _explode_blocks())
        .join(owners.toDF("set_b", "b"), "set_b")
        .join(left_owners.toDF("set_a", "a", "block").hint("merge"), ["set_a", "block"])
        .where("set_a != set_b OR a < b")
    )


def find_similar_sets(
    df: DataFrame,
    owner_cols: Sequence[str],
    item_col: str,
    threshold: float,
    min_size: int,
    block_size: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Find pairs of owners whose item sets have a Jaccard `similarity` of at least `threshold`.

    Returns the owners as structs, `first` < `second`, and their number of `shared` items. Values
    are exact, but up to about `FALSE_NEGATIVE_RATE` of pairs may be missed. Identical sets are
    never missed: they are deduplicated by a 128-bit digest, so duplicates add no search cost.
    Sets are stored as one row per item throughout, regardless of size.
    """
    owner_items = materialize(
        df.select(*owner_cols, F.col(item_col).alias("item")).distinct()
    )
    digest = F.struct(*(F.bit_xor(F.xxhash64(F.lit(seed), "item")) for seed in (1, 2)))
    owners = owner_items.groupBy(*owner_cols).agg(
        digest.alias("set"), F.count("*").alias("size")
    )
    owners = materialize(owners.where(F.col("size") >= min_size))
    distinct_sets = owners.groupBy("set", "size").agg(
        F.min(F.struct(*owner_cols)).alias("sample")
    )
    set_items = owner_items.join(
        distinct_sets.select("set", "size", "sample.*"), list(owner_cols)
    ).drop(*owner_cols)
    # Co-locate each set's items so its MinHash values are aggregated map-side, before the shuffle.
    salt = F.pmod(F.xxhash64("item"), F.ceil(F.col("size") / _ITEMS_PER_PART))
    set_items = materialize(set_items.repartition("set", salt))

    identical_pairs = distinct_sets.select("set", "set", "size", F.lit(1.0))
    similar_pairs = _find_similar_distinct_sets(
        set_items, owners.count(), threshold, block_size
    )
    set_owners = owners.select("set", F.struct(*owner_cols).alias("owner"))
    pair_cols = F.least("a", "b").alias("first"), F.greatest("a", "b").alias("second")
    return _expand_to_owner_pairs(
        similar_pairs.union(identical_pairs), set_owners, block_size
    ).select(*pair_cols, "shared", "similarity")
