"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Items are hash-partitioned into groups of bounded size, and each group is packed best-fit
decreasing. Nearly full bins are final. Underfull bins become the items of the next level, where
sibling groups are merged and repacked, and so on up a tree of groups.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.llm.arrays import Lists, concat_ranges
from coverdesk.llm.best_fit import best_fit_decreasing
from coverdesk.llm.corpus import text_or_empty
from coverdesk.llm.tasks import (
    Columns,
    Group,
    map_batches,
    map_groups,
    iter_text_blocks,
)
from coverdesk.llm.word_tokenizer import encoder_for
from coverdesk.sinks.folders import materialize

BLOCK_BYTES = 4 << 20
FAN_IN = 8

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_PLACEMENT_SCHEMA = "item bigint, bin bigint, offset bigint, fill bigint, group bigint"


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_tokens: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each text, append `eos_token_id`, and split only if it exceeds `max_tokens`.

    Returns `doc_id`, `piece` (zero-based), `start` (token offset in the document), `length`, and
    `ids` as little-endian uint32 values. Null or empty text yields only the EOS token. Each row is
    a separate document, even if it is a duplicate or has a null id. Other columns are ignored.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def tokenize_block(doc_ids: pa.Array, texts: pa.Array) -> Columns:
        tokens = encoder_for(tokenizer_broadcast.value)(texts)
        ids = np.insert(tokens.values, tokens.offsets[1:], eos_token_id).astype("<u4")
        counts = tokens.sizes // max_tokens + 1
        row_idx = np.repeat(np.arange(len(texts)), counts)
        piece_idx = concat_ranges(np.zeros_like(counts), counts)
        starts = piece_idx * max_tokens
        pieces = Lists(
            ids, np.append(tokens.offsets[row_idx] + row_idx + starts, len(ids))
        )
        return (
            doc_ids.take(row_idx),
            piece_idx,
            starts,
            pieces.sizes,
            pieces.to_binary(),
        )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        return (
            tokenize_block(*block.columns)
            for block in iter_text_blocks(batches, BLOCK_BYTES)
        )

    text = F.make_valid_utf8(text_or_empty()).alias("text")
    return map_batches(
        docs.select(F.col("doc_id").cast("bigint"), text),
        tokenize_batches,
        _PIECE_SCHEMA,
    )


def _pack_groups(items: DataFrame, capacity: int) -> DataFrame:
    """Bin-pack the items in each `group` by `size`. Each bin takes the id of its first `item`."""

    def pack_partition(groups: Iterator[Group]) -> Iterator[Columns]:
        for (group,), rows in groups:
            item_ids, sizes = zip(*rows, strict=True)
            pending_ids, bin_id_by_idx, fills, bins, offsets = (
                iter(item_ids),
                {},
                {},
                [],
                [],
            )
            placements = best_fit_decreasing(Counter(sizes).items(), capacity)
            for size, count, bin_idx, offset in placements:
                first_id, *_ = islice(pending_ids, count)
                bin_id_by_idx.setdefault(bin_idx, first_id)
                fills[bin_idx] = offset + count * size
                bins += [bin_idx] * count
                offsets += range(offset, fills[bin_idx], size)
            bin_ids = [bin_id_by_idx[b] for b in bins]
            bin_fills = [fills[b] for b in bins]
            yield item_ids, bin_ids, offsets, bin_fills, [group] * len(item_ids)

    projected = items.select("group", "item", "size")
    return map_groups(
        projected,
        ["group"],
        pack_partition,
        _PLACEMENT_SCHEMA,
        [F.desc("size"), "item"],
    )


def _pack_by_level(
    items: DataFrame, capacity: int, fill_threshold: float, group_items: int
) -> Iterator[DataFrame]:
    """Yield the placements for each level of the merge tree, from the leaves up.

    Groups are merged only while their items fit in one task. If bins stay underfull because no
    other item fits, merging therefore stops early and those bins become sequences unchanged.
    """
    num_groups = max(1, -(-items.count() // group_items))
    items = items.withColumn("group", F.pmod(F.xxhash64("item"), F.lit(num_groups)))
    while True:
        placements = materialize(_pack_groups(items, capacity))
        yield placements
        if num_groups == 1:
            return
        underfull = placements.where(
            (F.col("offset") == 0) & (F.col("fill") < fill_threshold * capacity)
        )
        num_underfull = underfull.count()
        fan_in = min(FAN_IN, num_groups * group_items // max(num_underfull, 1))
        if num_underfull < 2 or fan_in < 2:
            return
        num_groups = -(-num_groups // fan_in)
        items = underfull.selectExpr(
            "item", "fill AS size", f"`group` DIV {fan_in} AS `group`"
        )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.99,
    group_items: int = 50_000,
) -> DataFrame:
    """Pack rows by `length`, adding or replacing `sequence_id` and a contiguous `offset`.

    A bin is final once its fill ratio reaches `fill_threshold`. Each task packs about
    `group_items` items at a time. Duplicate rows are packed separately. A row longer than
    `capacity` gets its own sequence, and a row without a positive length gets nulls in both
    columns. Sequence ids are arbitrary numbers.
    """
    passthrough_cols = [
        name for name in pieces.columns if name.lower() not in ("sequence_id", "offset")
    ]
    # Materialize the generated row ids so they stay stable across task retries.
    indexed = materialize(
        pieces.select(
            F.monotonically_increasing_id().alias("item"), F.struct("*").alias("row")
        )
    )
    items = indexed.select("item", F.col("row.length").alias("size")).where("size > 0")
    *lower_levels, placements = (
        level.select("item", "bin", "offset")
        for level in _pack_by_level(items, capacity, fill_threshold, group_items)
    )
    for level in reversed(lower_levels):
        placements = level.join(
            placements.toDF("bin", "outer", "shift"), "bin", "left"
        ).selectExpr(
            "item",
            "coalesce(`outer`, bin) AS bin",
            "`offset` + coalesce(shift, 0) AS `offset`",
        )
    return indexed.join(placements, "item", "left").select(
        *(F.col("row")[name].alias(name) for name in passthrough_cols),
        F.col("bin").alias("sequence_id"),
        "offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed `tokenize_into_pieces` output into one row per sequence.

    Returns `sequence_id`, `length`, `ids`, and the `doc_ids` and `offsets` for attention masks.
    The sequence capacity keeps each aggregated row small.
    """
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )
