"""Tests for the Jaccard similarity join, using brute-force pairwise comparison as the reference."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from coverdesk.llm import jaccard_join, queries
from coverdesk.llm.corpus import read_corpus_table
from coverdesk.llm.shingles import build_shingle_sets
from coverdesk.llm.voronoi import RegionJoin, OverlapIndex, assign_voronoi_cells
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def get_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[n : n + width])
        for n in range(max(len(words) - width + 1, bool(words)))
    }


def find_connected_components(sets, threshold):
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
            labels = [labels[a] if label == labels[b] else label for label in labels]
    return labels


def brute_force_jaccard(rows, width, threshold):
    shingle_sets = [get_shingles(text, width) for _, text in rows]
    labels = find_connected_components(shingle_sets, Fraction(str(threshold)))
    row_counts = Counter()
    for (doc_id, _), shingles, label in zip(rows, shingle_sets, labels):
        member_ids = [
            i
            for (i, _), other_label in zip(rows, labels)
            if other_label == label and i is not None
        ]
        row_counts[doc_id, len(shingles), min(member_ids, default=None)] += 1
    return row_counts


def generate_near_duplicates(seed, num_groups, group_size, num_words=90):
    """Generate groups of texts by editing earlier versions, so that similar pairs form chains."""
    rng, texts = random.Random(seed), []
    for group_id in range(num_groups):
        versions = [generate_text(1000 * seed + group_id, num_words, 300).split()]
        for _ in range(group_size - 1):
            edited = list(rng.choice(versions))
            for _ in range(rng.choice([0, 1, 1, 1, 2, 3])):
                position = rng.randrange(len(edited))
                edited[position : position + rng.randint(0, 2)] = [
                    f"e{rng.randrange(40)}"
                ]
            versions.append(edited)
        texts += map(" ".join, versions)
    rng.shuffle(texts)
    return texts


def hash_shingles(texts, width):
    shingle_sets = build_shingle_sets(pa.array(texts), width)
    return np.split(shingle_sets.values, shingle_sets.offsets[1:-1])


@pytest.mark.parametrize("seed", range(12))
def test_region_join_components_match_brute_force(seed):
    texts = generate_near_duplicates(seed, 1 + seed % 6, 150 // (1 + seed % 6))
    threshold = Fraction(9 - seed % 3, 10)
    region = RegionJoin(hash_shingles(texts, 3), range(len(texts)), threshold)
    region.join(np.arange(len(texts)))
    expected = find_connected_components(
        [get_shingles(text, 3) for text in texts], threshold
    )
    assert (
        len(set(zip(region.labels, expected)))
        == len(set(expected))
        == len(set(region.labels))
    )


def test_every_similar_pair_shares_a_voronoi_cell():
    # Sliding windows over one text form a continuum, so similar pairs straddle cell boundaries.
    starts = random.Random(1).sample(range(300), 300)
    overlap_index = OverlapIndex([np.arange(start, start + 100) for start in starts])
    distances = np.array(
        [1 - np.divide(*overlap_index.overlaps(n)) for n in range(300)]
    )
    in_cell = assign_voronoi_cells(distances[:16], 0.1)
    assert len(in_cell) > 3 and 300 < in_cell.sum() < 300 * len(in_cell) / 2
    assert (in_cell.T @ in_cell)[distances <= 0.1].all()


@pytest.mark.parametrize(
    ("width", "threshold", "task_shingles"),
    [(3, 0.9, 10**6), (5, 0.8, 1500), (3, 0.9, 1500)],
)
def test_clusters_match_brute_force(spark, width, threshold, task_shingles):
    texts = [
        *generate_near_duplicates(1, 12, 5),
        *generate_near_duplicates(2, 1, 130),
        *(generate_text(n, 40) for n in range(20)),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    clusters_df = jaccard_join.cluster_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, rows)),
        width,
        threshold,
        task_shingles,
    )
    assert Counter(map(tuple, clusters_df.collect())) == brute_force_jaccard(
        rows, width, threshold
    )


def test_splitting_large_region_across_tasks_preserves_components(spark):
    texts = generate_near_duplicates(3, 4, 60)
    shingles_df = spark.createDataFrame(
        [
            (n, len(s), s.view("i8").tolist())
            for n, s in enumerate(hash_shingles(texts, 3))
        ],
        "node bigint, size bigint, shingles array<bigint>",
    )
    members_df = shingles_df.selectExpr("0L AS region", "node", "size", "node AS label")
    labels = list(range(len(texts)))
    for a, b in (
        jaccard_join.MetricJoin(shingles_df, Fraction(9, 10), 3000)
        .links(members_df)
        .collect()
    ):
        labels = [labels[a] if label == labels[b] else label for label in labels]
    expected = find_connected_components(
        [get_shingles(text, 3) for text in texts], Fraction(9, 10)
    )
    assert len(set(zip(labels, expected))) == len(set(expected)) == len(set(labels))


def test_handles_tokenization_threshold_ties_and_long_texts(spark, no_broadcasts):
    words = [f"t{n}" for n in range(12)]
    long_text = generate_text(5, 100_000)
    texts = [
        *(" ".join(words), " ".join(words[:11]), " ".join(words[3:])),
        *("Two Words", "two\twords\r\n", "two", "two words two", "two\xa0words"),
        *("École", "école", "", " ", long_text, long_text + " and more"),
    ]
    rows = [*enumerate(texts), (None, "TWO"), (None, "lone"), (None, "Lone")]
    actual = jaccard_join.cluster_near_duplicates(
        make_documents_df(spark, rows), 3, 0.9
    ).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard(rows, 3, 0.9)
    assert (1, 9, 0) in actual


def test_deduplication_keeps_one_row_per_cluster(spark):
    text = generate_text(1, 200)
    rows = [
        (3, text),
        (2, text + " tail"),
        (2, text + " tail"),
        (None, text),
        *EDGE_CASE_ROWS,
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    deduplicated_df = jaccard_join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        {rows[1], *EDGE_CASE_ROWS}
    )


def test_empty_table(spark):
    assert (
        jaccard_join.cluster_near_duplicates(make_documents_df(spark, [])).collect()
        == []
    )


def test_sample_corpus_clusters_match_brute_force(spark, small_dir):
    rows = (
        read_corpus_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    actual = queries.near_duplicate_classes(spark, small_dir).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard(rows, 3, 0.9)
