"""Tests for suffix arrays and substring deduplication against a sliding-window reference."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coverdesk.llm import queries, repeats
from coverdesk.llm.corpus import read_corpus_table
from coverdesk.llm.suffix_array import SuffixArray
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def brute_force_spans(rows, length, keep_first):
    """Return the repeated byte spans for each distinct row."""
    sorted_rows = sorted(set(rows), key=lambda row: (row[0] is None, row[0] or 0))
    texts = {row: (row[1] or "").encode() for row in sorted_rows}
    counts = Counter(
        t[n : n + length] for t in texts.values() for n in range(len(t) - length + 1)
    )
    seen, spans = set(), {}
    for row, text in texts.items():
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            window = text[start : start + length]
            if window in seen if keep_first else counts[window] > 1:
                removal_mask[start : start + length] = b"x" * length
            seen.add(window)
        spans[row] = [match.span() for match in re.finditer(b"x+", removal_mask)]
    return spans


def assert_spans_match_reference(spark, rows, length, keep_first, **options):
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    actual = repeats.with_repeated_spans(
        docs_df, length, keep_first, **options
    ).collect()
    expected = brute_force_spans(rows, length, keep_first)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    assert [
        row.doc_id for row in actual if row.spans != expected[row.doc_id, row.text]
    ] == []


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.text("ab\0", min_size=12, max_size=60), st.integers(1, 12))
def test_longest_factors_match_brute_force(text, depth):
    windows = [text[n : n + depth] for n in range(len(text) - depth + 1)]
    suffix_array = SuffixArray(text.encode(), np.arange(len(windows)), depth)

    def max_common_prefix_length(window, others):
        return max((len(commonprefix([window, other])) for other in others), default=0)

    assert [windows[n] for n in suffix_array.order] == sorted(windows)
    expected_previous = [
        max_common_prefix_length(window, windows[:n])
        for n, window in enumerate(windows)
    ]
    expected_next = [
        max_common_prefix_length(window, windows[n + 1 :])
        for n, window in enumerate(windows)
    ]
    assert suffix_array.longest_previous_factors().tolist() == expected_previous
    assert suffix_array.longest_next_factors().tolist() == expected_next


@pytest.mark.parametrize("keep_first", [True, False])
@pytest.mark.parametrize(
    ("length", "slice_bytes"), [(40, 1 << 19), (40, 200), (9, 500)]
)
def test_spans_match_brute_force(spark, keep_first, length, slice_bytes):
    rng = random.Random(length)
    passage = generate_text(0, 60)

    def generate_fragment():
        start = rng.randrange(len(passage))
        excerpt = passage[start : start + rng.choice([39, 40, 41, 90, 200])]
        return rng.choice(
            [excerpt, "".join(rng.choices("ab", k=70)), "é" * 30, "xyz" * 20]
        )

    texts = [
        "".join(generate_fragment() for _ in range(rng.randint(1, 5)))
        for _ in range(80)
    ]
    texts += [texts[0], "q" * length, "r" * (length + 1), "uv" * (length // 2 + 2)]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS, (None, passage), (3, texts[3])]
    assert_spans_match_reference(
        spark, rows, length, keep_first, slice_bytes=slice_bytes
    )


def test_matches_do_not_cross_document_boundaries(spark):
    text = generate_text(1, 12)[:60]
    rows = [
        (1, "#" + generate_text(2, 9) + text[:30]),
        (2, text[30:] + generate_text(3, 9)),
        (3, text),
    ]
    spans_df = repeats.with_repeated_spans(
        make_documents_df(spark, rows).coalesce(1), 40, keep_first=False
    )
    assert [row.spans for row in spans_df.collect()] == [[], [], []]


def test_handles_long_texts_and_high_frequency_passage(spark, no_broadcasts):
    long = generate_text(1, 50_000)
    passage = generate_text(2, 30)
    rows = [(0, long + long[70_000:150_000]), (1, "z" * 200_000)]
    rows += [
        (n, generate_text(n, 8) + passage + generate_text(-n, 8))
        for n in range(10, 400)
    ]
    assert_spans_match_reference(spark, rows, 50, True, slice_bytes=10_000)


def test_duplicate_long_row_does_not_match_itself(spark):
    rows = [(1, generate_text(1, 40_000))] * 2
    spans_df = repeats.with_repeated_spans(make_documents_df(spark, rows).coalesce(1))
    assert [row.spans for row in spans_df.collect()] == [[], []]


def test_remove_repeats_preserves_first_occurrence_and_utf8_boundaries(spark):
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    passage = "x" + generate_text(1, 20)
    rows = [
        (1, f"é{passage}é"),
        (2, f"a©{passage}èb"),
        (3, passage),
        (4, None),
        (5, "short"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = repeats.remove_repeats(docs_df, 50)
    assert deduplicated_df.columns == docs_df.columns
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == dict(rows) | {
        2: "a©èb",
        3: "",
    }
    assert {row.spans for row in deduplicated_df.collect()} == {"extra"}


def test_remove_repeats_handles_empty_input(spark):
    assert repeats.remove_repeats(make_documents_df(spark, [])).collect() == []


def test_sample_corpus_digests_match_brute_force(spark, small_dir):
    docs_df = read_corpus_table(spark, small_dir, "documents").select("doc_id", "text")
    expected = set()
    for (doc_id, text), spans in brute_force_spans(
        docs_df.collect(), 400, False
    ).items():
        remaining_bytes = bytearray(text.encode())
        for start, end in reversed(spans):
            del remaining_bytes[start:end]
        size = len(text.encode())
        expected.add(
            (
                doc_id,
                size,
                size - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert set(queries.repeated_bytes(spark, small_dir).collect()) == expected


def test_texts_without_repeats_returns_removed_byte_count_and_remaining_text(
    spark, tmp_path
):
    # In UTF-8, é and © share their last byte, and é and è share their first byte.
    long = generate_text(1, 200)[:400]
    short = generate_text(2, 200)[:399]
    texts = [f"é{long}é", f"a©{long}èb", long, f"<{short}>", f"[{short}]", None]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    result_df = queries.texts_without_repeats(spark, str(tmp_path)).orderBy("doc_id")
    assert result_df.select("n_removed", "has_repeats", "text").collect() == [
        (402, True, "éé"),
        (402, True, "a©èb"),
        (400, True, ""),
        (0, False, texts[3]),
        (0, False, texts[4]),
        (0, False, ""),
    ]
