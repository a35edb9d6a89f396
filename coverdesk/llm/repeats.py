"""Exact substring deduplication using suffix arrays and longest previous factors.

A window is the `min_bytes` bytes at some position of a text. Its anchor (minimizer) is the minimum
hash of its substrings of a quarter of that length, so equal windows have equal anchors, and
adjacent windows usually share one. This partitions the corpus' suffixes into independent groups:

1. Each text is split into runs of windows with the same anchor. Anchors that occur only once
   cannot belong to a duplicate and are dropped.
2. The remaining runs' bytes are shuffled by anchor. Each task sorts their suffixes, and a window
   duplicates an earlier one if its longest previous factor covers the whole window.
3. Skewed anchors are salted across several slices. Each slice's first occurrences (leaders) are
   repartitioned by a 128-bit digest into as many parts, then compared across slices.

Apart from small metadata rows per run, only the bytes around repeated text are shuffled.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coverdesk.llm.arrays import Lists, sizes_to_offsets, concat_ranges, run_start_mask
from coverdesk.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    select_keyed_texts,
    text_or_empty,
    join_on_doc_key,
)
from coverdesk.llm.expressions import let
from coverdesk.llm.suffix_array import SuffixArray
from coverdesk.llm.tasks import (
    Columns,
    Group,
    map_batches,
    map_groups,
    iter_text_blocks,
)
from coverdesk.operators.joins import Lookup, lookup_join
from coverdesk.sinks.folders import materialize, release_materialized

SLICE_BYTES = 512 << 10

# Windows are hashed, and small groups are sorted together, in chunks that fit in a CPU cache.
_CHUNK_SIZE = 1 << 16
_ROWS_PER_BATCH = 10_000
_HASH_BASE = 0x9E3779B97F4A7C15

_RUN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, windows int, anchor bigint, sightings int"
_SPAN_SCHEMA = f"{DOC_KEY_SCHEMA}, start int, end int"

# A mark row holds either a repeated span or a slice's serialized first occurrences for one `part`.
_MARK_SCHEMA = f"{_SPAN_SCHEMA}, part bigint, leaders binary"
_LEADER_DTYPE = np.dtype(
    [("high", "i8"), ("low", "i8"), ("id", "i8"), ("variant", "i4"), ("start", "i4")]
)


@lru_cache(maxsize=1)
def _rolling_hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the powers of the rolling hash base and of its inverse, modulo 2^64."""
    bases = _HASH_BASE, pow(_HASH_BASE, -1, 2**64)
    return tuple(np.cumprod(np.full(count, base, np.uint64)) for base in bases)


def _compute_anchors(
    data: np.ndarray, window_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the anchor of each window in `data` and whether the window ends with its anchor."""
    ngram_size = max(1, window_size // 4)
    powers, inverses = _rolling_hash_powers(_CHUNK_SIZE + window_size)
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    hashes = (prefix_sums[ngram_size:] - prefix_sums[:-ngram_size]) * inverses[
        : len(data) - ngram_size + 1
    ]
    min_hashes = hashes
    covered = 1
    num_ngrams = window_size - ngram_size + 1
    while covered < num_ngrams:
        step = min(covered, num_ngrams - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes, hashes[num_ngrams - 1 :] == min_hashes


def _find_chunk_runs(texts: Lists, chunk_start: int, window_size: int) -> Columns:
    """Return one chunk's runs as columns: row, start, window count, anchor, anchor occurrences."""
    chunk = texts.values[chunk_start : chunk_start + _CHUNK_SIZE + window_size - 1]
    anchors, ends_with_anchor = _compute_anchors(chunk, window_size)
    is_start = run_start_mask(anchors)
    boundaries = (
        np.concatenate([texts.offsets, texts.offsets - window_size + 1]) - chunk_start
    )
    is_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    starts = np.flatnonzero(is_start)
    # In periodic text an anchor recurs within one run, so its windows can duplicate each other.
    recurring_runs = (
        np.searchsorted(starts, np.flatnonzero(ends_with_anchor & ~is_start)) - 1
    )
    occurrences = 1 + np.bincount(recurring_runs, minlength=len(starts))
    rows = np.searchsorted(texts.offsets, chunk_start + starts, "right") - 1
    is_within_text = chunk_start + starts + window_size <= texts.offsets[rows + 1]
    offsets = chunk_start + starts - texts.offsets[rows]
    window_counts = np.diff(starts, append=len(anchors))
    runs = rows, offsets, window_counts, anchors[starts].view(np.int64), occurrences
    return [column[is_within_text] for column in runs]


def _normalize_run_boundaries(
    rows: np.ndarray, starts: np.ndarray, *run_columns: np.ndarray
) -> Columns:
    """Merge runs split at chunk boundaries, then split oversized runs relative to their start.

    This makes a text's runs independent of its position in a block, so duplicate rows produce
    identical runs.
    """
    window_counts, anchors, occurrences = run_columns
    run_starts = np.flatnonzero(run_start_mask(rows) | run_start_mask(anchors))
    merged = Lists(window_counts, np.append(run_starts, len(rows)))
    window_counts = merged.sums(window_counts)
    occurrences = merged.sums(occurrences)
    num_parts = -(-window_counts // _CHUNK_SIZE)
    run_idx = np.repeat(np.arange(len(num_parts)), num_parts)
    offsets = _CHUNK_SIZE * concat_ranges(0 * num_parts, num_parts)
    first_idx = run_starts[run_idx]
    part_sizes = np.minimum(window_counts[run_idx] - offsets, _CHUNK_SIZE)
    return (
        rows[first_idx],
        starts[first_idx] + offsets,
        part_sizes,
        anchors[first_idx],
        occurrences[run_idx],
    )


def _find_anchor_runs(texts: DataFrame, window_size: int) -> DataFrame:
    def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            text_bytes = Lists.from_binary(block["text"])
            chunk_starts = range(
                0, len(text_bytes.values) - window_size + 1, _CHUNK_SIZE
            )
            if chunk_runs := [
                _find_chunk_runs(text_bytes, start, window_size)
                for start in chunk_starts
            ]:
                rows, *run_columns = _normalize_run_boundaries(
                    *map(np.concatenate, zip(*chunk_runs, strict=True))
                )
                yield *(block[name].take(rows) for name in DOC_KEY), *run_columns

    return map_batches(texts, find_runs, _RUN_SCHEMA)


def _find_candidate_pieces(
    texts: DataFrame, window_size: int, slice_bytes: int
) -> DataFrame:
    """Return the bytes of each run with a recurring anchor, assigned to one of its `slices`."""
    anchor_runs = materialize(_find_anchor_runs(texts, window_size))
    runs = anchor_runs.withColumn("size", F.col("windows") + window_size - 1)
    agg_exprs = F.sum("sightings").alias("seen"), F.ceil(
        F.sum("size") / slice_bytes
    ).alias("slices")
    recurring_anchors = materialize(
        runs.groupBy("anchor").agg(*agg_exprs).where("seen > 1").drop("seen")
    )
    salt = F.pmod(F.xxhash64(*DOC_KEY, "start"), "slices").alias("slice")
    run_struct = F.struct("anchor", "slices", salt, "start", "size")
    candidates = lookup_join(runs, recurring_anchors, ["anchor"])
    runs_by_doc = materialize(
        candidates.groupBy(*DOC_KEY).agg(F.collect_set(run_struct).alias("runs"))
    )
    release_materialized(anchor_runs, recurring_anchors)

    def extract_pieces(data: Column) -> Column:
        def with_piece(run: Column) -> Column:
            return run.withField(
                "piece", F.substring(data, run["start"] + 1, run["size"])
            )

        return F.transform("runs", with_piece)

    pieces = F.inline(let(F.col("text").cast("binary"), extract_pieces))
    candidate_texts = Lookup(runs_by_doc.select(*DOC_KEY), DOC_KEY).thin_out(texts)
    return (
        candidate_texts.join(runs_by_doc.hint("merge"), list(DOC_KEY))
        .select(*DOC_KEY, pieces)
        .drop("size")
    )


def _build_span_marks(*columns: Sequence[int]) -> Columns:
    return *columns, *[[None] * len(columns[0])] * 2


def _build_leader_marks(leaders: np.ndarray, anchor: int, num_slices: int) -> Columns:
    partition_keys = leaders["low"] % num_slices ^ anchor
    order = partition_keys.argsort()
    unique_keys, offsets = np.unique(partition_keys[order], return_index=True)
    serialized = Lists(leaders[order], np.append(offsets, len(order))).to_binary()
    return *[[None] * len(unique_keys)] * 4, unique_keys, serialized


def _mark_repeats_in_slice(
    pieces: list[tuple],
    window_size: int,
    keep_first: bool,
    anchor: int = 0,
    num_slices: int = 1,
) -> Iterator[Columns]:
    """Yield the repeated spans in `pieces`, plus their leaders if the anchor has several slices."""
    *locations, contents = zip(*sorted(pieces), strict=True)
    ids, variants, starts = map(np.array, locations)
    distinct = list(dict.fromkeys(contents))
    content_offsets = dict(
        zip(
            distinct, sizes_to_offsets([*map(len, distinct)])[:-1].tolist(), strict=True
        )
    )
    window_counts = np.array([len(content) - window_size + 1 for content in contents])
    data = b"".join(distinct)
    suffixes = concat_ranges(
        np.array([*map(content_offsets.get, contents)]), window_counts
    )
    piece_idx = np.repeat(np.arange(len(pieces)), window_counts)
    positions = concat_ranges(starts, window_counts)

    suffix_array = SuffixArray(data, suffixes, window_size)
    is_repeated = has_earlier_match = (
        suffix_array.longest_previous_factors(window_size) > 0
    )
    if not keep_first:
        is_repeated = has_earlier_match | (
            suffix_array.longest_next_factors(window_size) > 0
        )
    boundaries = np.flatnonzero(run_start_mask(is_repeated) | run_start_mask(piece_idx))
    first_idx = boundaries[is_repeated[boundaries]]
    last_idx = np.append(boundaries[1:], len(piece_idx))[is_repeated[boundaries]] - 1
    parent_idx = piece_idx[first_idx]
    yield _build_span_marks(
        ids[parent_idx],
        variants[parent_idx],
        positions[first_idx],
        positions[last_idx] + window_size,
    )
    if num_slices > 1:
        parent_idx = piece_idx[~has_earlier_match]
        leader_offsets = suffixes[~has_earlier_match].tolist()
        digests = b"".join(
            [
                xxhash.xxh3_128_digest(data[offset : offset + window_size])
                for offset in leader_offsets
            ]
        )
        digest_halves = np.frombuffer(digests, np.int64).reshape(-1, 2).T
        fields = [
            *digest_halves,
            ids[parent_idx],
            variants[parent_idx],
            positions[~has_earlier_match],
        ]
        yield _build_leader_marks(
            np.asarray(np.rec.fromarrays(fields, _LEADER_DTYPE)), anchor, num_slices
        )


def _split_off_extra_duplicates(
    pieces: Iterator[tuple],
) -> tuple[list[tuple], list[tuple]]:
    """Return the first two pieces with the same bytes, and full spans for any further copies.

    `pieces` must be in text order. The suffix array needs only two copies to detect a duplicate.
    """
    copy_counts, retained, spans = Counter(), [], []
    for (*key, start, content), _ in groupby(pieces):
        copy_counts[content] += 1
        if copy_counts[content] > 2:
            spans.append((*key, start, start + len(content)))
        else:
            retained.append((*key, start, content))
    return retained, spans


def _mark_repeats(pieces: DataFrame, window_size: int, keep_first: bool) -> DataFrame:
    def mark_groups(groups: Iterator[Group]) -> Iterator[Columns]:
        piece_buffer = []
        buffered_bytes = 0
        span_buffer = []
        for (anchor, num_slices, _), rows in groups:
            group_pieces, spans = _split_off_extra_duplicates(rows)
            span_buffer += spans
            if len(span_buffer) >= _ROWS_PER_BATCH:
                yield _build_span_marks(*zip(*span_buffer, strict=True))
                span_buffer = []
            if num_slices > 1:
                yield from _mark_repeats_in_slice(
                    group_pieces, window_size, keep_first, anchor, num_slices
                )
                continue
            piece_buffer += group_pieces
            buffered_bytes += sum(len(piece[-1]) for piece in group_pieces)
            if buffered_bytes >= 2 * _CHUNK_SIZE:
                yield from _mark_repeats_in_slice(piece_buffer, window_size, keep_first)
                piece_buffer, buffered_bytes = [], 0
        if span_buffer:
            yield _build_span_marks(*zip(*span_buffer, strict=True))
        if piece_buffer:
            yield from _mark_repeats_in_slice(piece_buffer, window_size, keep_first)

    return map_groups(
        pieces,
        ["anchor", "slices", "slice"],
        mark_groups,
        _MARK_SCHEMA,
        [*DOC_KEY, "start"],
    )


def _find_cross_slice_repeats(
    leaders: DataFrame, window_size: int, keep_first: bool
) -> DataFrame:
    """Return the spans of windows that are first in their own slice but also occur in another.

    Each part is reduced in batches of slices, so only its distinct windows are kept in memory.
    """

    def find_duplicates(groups: Iterator[Group]) -> Iterator[Columns]:
        for _, rows in groups:
            seen = b""
            for payloads in batched((payload for [payload] in rows), _ROWS_PER_BATCH):
                windows = np.frombuffer(b"".join([seen, *payloads]), _LEADER_DTYPE)
                windows = windows[
                    np.lexsort(
                        [windows[name] for name in reversed(_LEADER_DTYPE.names)]
                    )
                ]
                is_first = run_start_mask(windows["high"]) | run_start_mask(
                    windows["low"]
                )
                keep_mask = is_first if keep_first else is_first & np.roll(is_first, -1)
                duplicates = windows[~keep_mask]
                seen = windows[is_first].tobytes()
                yield duplicates["id"], duplicates["variant"], duplicates[
                    "start"
                ], duplicates["start"] + window_size

    return map_groups(
        leaders.select("part", "leaders"), ["part"], find_duplicates, _SPAN_SCHEMA
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge adjacent or overlapping spans and return them as a sorted array per document."""
    doc_window = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    with_gap_flag = spans.withColumn("apart", F.col("start") > prev_max_end)
    with_island_id = with_gap_flag.withColumn(
        "number", F.count_if("apart").over(doc_window)
    )
    span = F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
        "span"
    )
    merged = with_island_id.groupBy(*DOC_KEY, "number").agg(span)
    return merged.groupBy(*DOC_KEY).agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )


def with_repeated_spans(
    docs: DataFrame,
    min_bytes: int = 400,
    keep_first: bool = True,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add `spans`: the maximal repeated byte ranges (`start`, `end`) of the UTF-8 text.

    A byte is repeated if a `min_bytes` window containing it also occurs earlier, ordered by id and
    then offset, or anywhere else if `keep_first` is false. Matches may overlap and be in the same
    document, but never cross document boundaries. Null, empty and short texts have no spans. Null
    ids sort last. Rows with the same id and text count as one document and don't match each other.
    All rows are preserved, and an existing `spans` column is replaced.
    """
    pieces = _find_candidate_pieces(select_keyed_texts(docs), min_bytes, slice_bytes)
    marks = materialize(_mark_repeats(pieces, min_bytes, keep_first))
    cross_slice_spans = _find_cross_slice_repeats(
        marks.where("part IS NOT NULL"), min_bytes, keep_first
    )
    spans = materialize(
        _merge_spans(
            marks.where("part IS NULL")
            .select(*cross_slice_spans.columns)
            .union(cross_slice_spans)
        )
    )
    release_materialized(marks)
    return join_on_doc_key(docs, spans).withColumn(
        "spans", F.coalesce("spans", F.array())
    )


def bytes_outside_spans(
    text: Column, spans: Column, whole_characters: bool = False
) -> Column:
    """Return the bytes of a non-null text that are outside `spans`.

    If `whole_characters` is set, spans are first narrowed to UTF-8 character boundaries.
    """

    def remove_spans(data: Column) -> Column:
        def align_offset(position: Column, direction: int) -> Column:
            def skip_continuation_byte(offset: Column, _: Column) -> Column:
                is_continuation_byte = F.substring(data, offset + 1, 1).between(
                    b"\x80", b"\xbf"
                )
                return offset + direction * is_continuation_byte.cast("int")

            return (
                F.aggregate(F.lit([1, 2, 3]), position, skip_continuation_byte)
                if whole_characters
                else position
            )

        def extract_gap(start: Column, end: Column) -> Column:
            return F.substring(data, start + 1, end - start).cast("string")

        def align_start(span: Column) -> Column:
            return align_offset(span["start"], 1)

        span_ends = F.transform(
            spans,
            lambda span: F.greatest(align_offset(span["end"], -1), align_start(span)),
        )
        gap_ends = F.array_append(F.transform(spans, align_start), F.length(data))
        return F.array_join(
            F.zip_with(F.array_prepend(span_ends, 0), gap_ends, extract_gap), ""
        ).cast("binary")

    return let(text.cast("binary"), remove_spans)


def remove_repeats(
    docs: DataFrame, min_bytes: int = 400, keep_first: bool = True
) -> DataFrame:
    """Remove repeated spans from `text`, preserving all rows and columns.

    See `with_repeated_spans`. Partially repeated characters are kept, and null text stays null.
    """
    wrapped = docs.select("doc_id", "text", F.struct("*").alias("row"))
    deduplicated = bytes_outside_spans(
        text_or_empty(), F.col("spans"), whole_characters=True
    ).cast("string")
    text = F.when(F.size("spans") > 0, deduplicated).otherwise(F.col("text"))
    columns = (text if name == "text" else F.col("row")[name] for name in docs.columns)
    return (
        with_repeated_spans(wrapped, min_bytes, keep_first)
        .select(*columns)
        .toDF(*docs.columns)
    )
