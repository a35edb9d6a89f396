"""Tests for best-fit bin packing and its use in sequence packing and sharding."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from coverdesk.llm import packing, queries, sharding
from coverdesk.llm.best_fit import best_fit_decreasing
from coverdesk.llm.corpus import read_corpus_table
from coverdesk.llm.tokenizing import tokenizer_path
from coverdesk.llm.word_tokenizer import encoder_for
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_bin_fills(sizes, capacity):
    """Return bin fill levels for best-fit decreasing, checking every bin for each item."""
    fills = []
    for size in sorted(sizes, reverse=True):
        candidate_bins = [n for n, fill in enumerate(fills) if fill + size <= capacity]
        if candidate_bins:
            fills[max(candidate_bins, key=fills.__getitem__)] += size
        else:
            fills.append(size)
    return fills


def expected_pieces(rows, tokenizer_name, max_length):
    tokenizer = Tokenizer.from_file(tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), max_length)):
            piece_tokens = ids[start : start + max_length]
            yield doc_id, piece, start, len(piece_tokens), piece_tokens.tobytes()


def validate_and_get_sequence_lengths(packed_rows, capacity):
    """Assert that each sequence is contiguous and within capacity, and return the lengths."""
    pieces_by_sequence = defaultdict(list)
    for row in packed_rows:
        pieces_by_sequence[row.sequence_id].append((row.offset, row.length))
    sequence_lengths = []
    for pieces in pieces_by_sequence.values():
        offsets, lengths = zip(*sorted(pieces))
        *starts, total_length = accumulate(lengths, initial=0)
        assert list(offsets) == starts and total_length <= capacity
        sequence_lengths.append(total_length)
    return sequence_lengths


def validate_and_get_shard_sizes(rows):
    """Assert that shard and slot numbers are contiguous, and return the shard sizes in order."""
    shards = [
        [row for row in rows if row.shard == n]
        for n in range(len({r.shard for r in rows}))
    ]
    assert all(shards)
    assert all(
        sorted(row.slot for row in shard) == list(range(len(shard))) for shard in shards
    )
    return [sum(row.size for row in shard) for shard in shards]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 110), max_size=300))
def test_best_fit_matches_brute_force(sizes):
    fills = Counter()
    for size, count, bin_id, offset in best_fit_decreasing(Counter(sizes).items(), 100):
        assert offset == fills[bin_id]
        fills[bin_id] += size * count
    assert [fills[n] for n in range(len(fills))] == brute_force_bin_fills(sizes, 100)


def test_bin_tree_stays_balanced_on_sorted_input():
    sizes = [(size, 1) for size in range(100_001, 130_001)]
    assert len(list(best_fit_decreasing(sizes, 200_000))) == len(sizes)


def test_word_encoder_matches_reference_tokenizer():
    path = tokenizer_path(queries.WORD_TOKENIZER)
    rng = random.Random(0)
    encode = encoder_for(Path(path).read_text(encoding="utf-8"))
    reference = Tokenizer.from_file(path)
    fragments = [
        *map(chr, range(0x190)),
        *(["a", "e", "th", " ", " ", "'s", "!", "\u0301"] * 60),
    ]
    batches = [[""], [" \n"], ["a" * n for n in range(70)], ["a"], ["你"]]
    for _ in range(3):
        batches.append(["".join(rng.choices(fragments, k=n % 40)) for n in range(900)])
    for texts in batches:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encode(pa.array(texts)).to_arrow().to_pylist() == expected


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def test_packed_token_ids_match_reference_tokenizer(spark, name):
    edge_case_text = "ΟΔΟΣ  İ e\u0301 \u0301a\xa0b\x1cc\x85d It'S 's <|endoftext|>x <|ENDOFTEXT|> 123"
    rows = [
        *EDGE_CASE_ROWS,
        (1, edge_case_text),
        (2, generate_text(1, 30_000)),
        (3, "a " * 63),
        (4, "a " * 64),
    ]
    pieces_df = packing.tokenize_into_pieces(
        with_conflicting_columns(make_documents_df(spark, rows)),
        tokenizer_path(name),
        64,
    )
    expected = list(expected_pieces(rows, name, 64))
    packed_df = packing.pack(pieces_df, 64)
    assert Counter(row[:5] for row in packed_df.collect()) == Counter(expected)
    unpacked = Counter(
        (doc_id, row.ids[4 * start : 4 * end])
        for row in packing.assemble_sequences(packed_df).collect()
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    )
    assert unpacked == Counter((piece[0], piece[4]) for piece in expected)


def test_underfull_bins_are_merged_hierarchically(spark):
    lengths = [random.Random(n).randint(1, 60) for n in range(2000)]
    pieces_df = with_conflicting_columns(
        spark.createDataFrame([[n] for n in lengths], "length bigint")
    )
    packed_rows = packing.pack(pieces_df, 500, group_items=20).collect()
    assert Counter(row.length for row in packed_rows) == Counter(lengths)
    # Without merging, the 100 leaf groups would need about 50% more bins.
    assert (
        len(validate_and_get_sequence_lengths(packed_rows, 500))
        <= 1.05 * sum(lengths) / 500
    )


def test_pack_handles_unmergeable_oversized_and_empty_items(spark):
    lengths = [60] * 100 + [None, 0, 250]
    pieces_df = spark.createDataFrame([[n] for n in lengths], "length int")
    packed_rows = packing.pack(pieces_df, 100, group_items=10).collect()
    assert len({row.sequence_id for row in packed_rows if row.length}) == 101
    assert [row[1:] for row in packed_rows if not row.length] == [(None, None)] * 2


def test_sample_corpus_packing_is_near_optimal(spark, sample_dir):
    rows = (
        read_corpus_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    packed_rows = queries.packed_pieces(spark, sample_dir).collect()
    assert {row[:5] for row in packed_rows} == {
        (*piece[:4], zlib.crc32(piece[4]))
        for piece in expected_pieces(rows, queries.WORD_TOKENIZER, 2048)
    }
    sequence_lengths = validate_and_get_sequence_lengths(packed_rows, 2048)
    assert len(sequence_lengths) <= 1.01 * sum(sequence_lengths) / 2048


def test_sharding_by_capacity_matches_best_fit(spark, no_broadcasts):
    rng = random.Random(1)
    rows = [(rng.choice([None, *range(400)]), rng.randint(1, 90)) for _ in range(900)]
    rows += [(n, 7) for n in range(1000, 2500)] + [(-1, 3)] * 1200
    df = with_conflicting_columns(
        spark.createDataFrame(rows, "family bigint, size bigint")
    )
    actual = sharding.with_shards(
        df, F.col("size"), F.col("family"), capacity=500
    ).collect()
    totals = Counter()
    for family, size in rows:
        totals[family] += size
    assert validate_and_get_shard_sizes(actual) == brute_force_bin_fills(
        totals.values(), 500
    )
    assert len({(row.family, row.shard) for row in actual}) == len(totals)


def test_oversized_group_is_isolated_and_other_shards_stay_balanced(spark, tmp_path):
    rows = [(n, generate_text(n, 5 + n % 90)) for n in range(600)] + EDGE_CASE_ROWS
    rows += [(n, generate_text(0, 3000)) for n in range(1000, 1020)]
    docs_df = make_documents_df(spark, rows).withColumn("size", sharding.text_size())
    sharded_df = sharding.with_shards(
        docs_df, F.col("size"), sharding.text_digest(), shards=5
    )
    sharding.write_shards(sharded_df, f"{tmp_path}/shards")
    stored_rows = spark.read.parquet(f"{tmp_path}/shards").collect()
    largest_size, *other_sizes = validate_and_get_shard_sizes(stored_rows)
    assert Counter((row.doc_id, row.text) for row in stored_rows) == Counter(rows)
    assert largest_size == 20 * (len(generate_text(0, 3000)) + 1)
    assert len(other_sizes) == 4 and max(other_sizes) <= 1.01 * min(other_sizes)


def test_sample_corpus_shards_are_balanced(spark, sample_dir):
    texts = dict(
        row[:2] for row in read_corpus_table(spark, sample_dir, "documents").collect()
    )
    actual = queries.balanced_shards(spark, sample_dir).collect()
    assert sorted(row[:4] for row in actual) == [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in sorted(texts.items())
    ]
    sizes = validate_and_get_shard_sizes(actual)
    assert len(sizes) == 16 and max(sizes) <= 1.01 * min(sizes)
    assert len({(texts[row.doc_id], row.shard) for row in actual}) == len(
        set(texts.values())
    )


def test_accepts_empty_input_and_requires_shard_count_or_capacity(spark):
    docs_df = make_documents_df(spark, [])
    size_col = sharding.text_size()
    group_key = sharding.text_digest()
    assert queries.build_packing_plan(docs_df).collect() == []
    assert sharding.with_shards(docs_df, size_col, group_key, shards=4).collect() == []
    with pytest.raises(ValueError, match="either"):
        sharding.with_shards(docs_df, size_col, group_key)
