"""Word shingle sets and lossless candidate filtering for Jaccard similarity joins.

Shingles are 64-bit hashes. Two sets with a Jaccard similarity of at least `t` share at least the
fraction `t` of each set's shingles, so they must share one of the rarest (prefix filtering).
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.llm.arrays import (
    Lists,
    hash_strings,
    sizes_to_offsets,
    run_start_mask,
    mix64,
    split_words,
)
from coverdesk.llm.corpus import DOC_KEY, DOC_KEY_SCHEMA
from coverdesk.llm.tasks import (
    ROW_BYTES,
    Columns,
    Group,
    map_batches,
    map_groups,
    iter_text_blocks,
)
from coverdesk.operators.joins import join_aggregates

# A block has at most 2^15 rows, so a shingle's row index fits in two bytes.
_BLOCK_BYTES = ROW_BYTES << 15
_TEXT_BYTES_PER_BUCKET = 8 << 20


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> Lists:
    """Return the distinct hashed shingles of `shingle_size` words for each text.

    A text with fewer words becomes a single shingle. Words are split on ASCII whitespace, and only
    the letters A to Z are lowercased.
    """
    word_ids, vocabulary = split_words(pc.ascii_lower(texts))
    shingles = hashes = hash_strings(vocabulary)[word_ids.values]
    row_indices = word_ids.owners
    remaining = word_ids.offsets[row_indices + 1] - np.arange(len(hashes))
    for shift in range(1, shingle_size):
        extended = mix64(shingles) + np.roll(hashes, -shift)
        shingles = np.where(remaining > shift, extended, shingles)
    is_complete = (remaining >= shingle_size) | run_start_mask(row_indices)
    return Lists(shingles, word_ids.offsets).where(is_complete).distinct()


def _find_singleton_indices(values: np.ndarray) -> np.ndarray:
    """Return the indices of values that occur exactly once, in ascending order of value."""
    order = values.argsort()
    is_run_start = run_start_mask(values[order])
    return order[is_run_start & np.roll(is_run_start, -1)]


def compute_shingle_stats(texts: DataFrame, shingle_size: int) -> DataFrame:
    """Compute each document's shingle count (`size`) and a lower bound on its `private` shingles.

    A private shingle occurs in no other row of the corpus. The bound counts only the half of the
    shingles with an even hash, using truncated hashes: a collision can only lower the count. This
    shuffles eight bytes per two shingles, and only one entry per block for a hot shingle.
    """
    [[text_bytes]] = texts.agg(F.sum(F.octet_length("text"))).collect()
    num_buckets = (text_bytes or 0) // _TEXT_BYTES_PER_BUCKET + 1

    def pack_by_bucket(
        hashes: np.ndarray, values: np.ndarray, bucket_ids: np.ndarray
    ) -> pa.Array:
        offsets = np.append(
            np.searchsorted(hash_to_bucket(hashes), bucket_ids), len(hashes)
        )
        return Lists(values, offsets).to_binary()

    def hash_to_bucket(hashes: np.ndarray) -> np.ndarray:
        return (
            (hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)
        ).view(np.int64)

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        # Send all of a task's rosters (document keys and set sizes) to one bucket. If a retry forms
        # different blocks, the rosters of one attempt still list every row exactly once, and
        # counts without a matching roster only lower the bound.
        roster_bucket = -1 - TaskContext.get().partitionId()
        for block in iter_text_blocks(batches, _BLOCK_BYTES):
            sets = build_shingle_sets(block["text"], shingle_size)
            roster = np.stack(
                [*(block[name].to_numpy() for name in DOC_KEY), sets.sizes]
            ).tobytes()
            block_id = xxhash.xxh3_64_intdigest(roster) >> 1
            yield [roster_bucket], [block_id], [roster], [b""], [b""], [b""]
            sample = sets.where(sets.values & np.uint64(1) == 0)
            singleton_idx = _find_singleton_indices(sample.values)
            singletons = sample.values[singleton_idx]
            shared = np.sort(np.delete(sample.values, singleton_idx))
            shared = shared[run_start_mask(shared)]
            bucket_ids = np.flatnonzero(np.bincount(hash_to_bucket(sample.values)))
            yield (
                bucket_ids,
                np.full(len(bucket_ids), block_id),
                pa.nulls(len(bucket_ids), pa.binary()),
                pack_by_bucket(
                    singletons,
                    sample.owners[singleton_idx].astype(np.uint16),
                    bucket_ids,
                ),
                pack_by_bucket(singletons, singletons.astype(np.uint32), bucket_ids),
                pack_by_bucket(shared, shared.astype(np.uint32), bucket_ids),
            )

    def find_private_shingles(groups: Iterator[Group]) -> Iterator[Columns]:
        for _, rows in groups:
            block_ids, rosters, owners, singletons, shared = zip(*rows, strict=True)
            hashes = np.frombuffer(b"".join(singletons + shared), np.uint32)
            is_private = np.zeros(len(hashes), bool)
            is_private[_find_singleton_indices(hashes)] = True
            offsets = sizes_to_offsets([len(buffer) // 2 for buffer in owners])
            candidates = Lists(np.frombuffer(b"".join(owners), np.uint16), offsets)
            yield block_ids, rosters, candidates.where(
                is_private[: offsets[-1]]
            ).to_binary()

    def count_private_shingles(groups: Iterator[Group]) -> Iterator[Columns]:
        for _, rows in groups:
            rosters, owners = zip(*rows, strict=True)
            row_indices = np.frombuffer(b"".join(owners), np.uint16)
            for roster in filter(None, rosters):
                columns = np.frombuffer(roster, np.int64).reshape(3, -1)
                yield *columns, np.bincount(row_indices, minlength=columns.shape[1])

    block_schema = "block bigint, roster binary, owners binary"
    bucketed = map_batches(
        texts,
        bucket_shingles,
        f"bucket bigint, {block_schema}, single binary, shared binary",
    )
    private = map_groups(bucketed, ["bucket"], find_private_shingles, block_schema)
    return map_groups(
        private,
        ["block"],
        count_private_shingles,
        f"{DOC_KEY_SCHEMA}, size bigint, private bigint",
    )


def assign_initial_regions(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign sets (`node`, `size`, `shingles`) to regions so every similar pair shares a `region`.

    Shingles are ordered from rare to common, and each maps to the region of the lowest node that
    contains it. A set is assigned to the regions of its prefix: the shingles that could be the
    first it shares with a match. Near duplicates map to the same few nodes, so each set is
    replicated to only a few regions.
    """
    numerator, denominator = threshold.as_integer_ratio()
    postings = sets.select("node", "size", F.explode("shingles").alias("shingle"))
    shingle_stats = postings.groupBy("shingle").agg(
        F.ceil(F.log2(F.count("*"))).cast("tinyint").alias("commonness"),
        F.min("node").alias("region"),
    )
    shared_postings = join_aggregates(
        postings, shingle_stats.where("commonness > 0"), ["shingle"]
    )
    shingle_counts = shared_postings.groupBy(
        "node", "size", "commonness", "region"
    ).count()
    suffix_window = Window.partitionBy("node").orderBy(
        F.desc("commonness"), F.desc("region")
    )
    overlaps = shingle_counts.withColumn("overlap", F.sum("count").over(suffix_window))
    max_match_size = F.expr(
        f"max(overlap) * {numerator + denominator} DIV {numerator} - size"
    ).alias("reach")
    assignments = (
        overlaps.where(F.col("overlap") * denominator >= F.col("size") * numerator)
        .groupBy("node", "size", "region")
        .agg(max_match_size)
    )
    region_bounds = assignments.groupBy("region").agg(
        F.min("size").alias("least_size"), F.max("reach").alias("most_reach")
    )
    candidates = join_aggregates(assignments, region_bounds, ["region"])
    size_filter = "reach >= least_size AND size <= most_reach"
    return candidates.where(size_filter).select("region", "node", "size")
