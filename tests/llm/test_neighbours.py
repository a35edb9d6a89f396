"""Tests for nearest-neighbour search, using brute-force search as the reference."""

import numpy as np
import pytest

from coverdesk.llm import neighbours, queries
from coverdesk.llm.corpus import read_corpus_table
from coverdesk.llm.small_world import SmallWorld
from tests.llm.samples import with_conflicting_columns


def make_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    ).coalesce(2)


def brute_force_neighbours(rows, query_ids, k=5):
    ids, vectors = map(np.array, zip(*rows))
    norms = np.linalg.norm(vectors, axis=1)
    scores = {}
    for query_idx in np.flatnonzero(np.isin(ids, query_ids)):
        similarities = (vectors * vectors[query_idx]).sum(axis=1) / (
            norms * norms[query_idx]
        )
        top_k = [n for n in np.lexsort([ids, -similarities]) if n != query_idx][:k]
        scores |= {
            (ids[query_idx], rank, ids[n]): similarities[n]
            for rank, n in enumerate(top_k, 1)
        }
    return scores


def collect_scores(result_df):
    return {row[:3]: row.score for row in result_df.collect()}


@pytest.mark.parametrize("clusters", [0, 3, 60])
def test_single_graph_search_has_high_recall(clusters):
    rng = np.random.default_rng(clusters)
    vectors = rng.normal(size=(3000, 48))
    if clusters:
        vectors = (
            0.01 * vectors + rng.normal(size=(clusters, 48))[np.arange(3000) % clusters]
        )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    graph = SmallWorld.build(vectors[100:], degree=16, beam=64)
    assert [layer.shape for layer in graph.layers] == [(2900, 32), (181, 16), (11, 16)]
    for node, links in enumerate(graph.layers[0].tolist()):
        assert node not in links and len(set(links) - {-1}) == 32 - links.count(-1)
    exact_ids = np.argsort(-vectors[:100] @ vectors[100:].T, axis=1)[:, :5]
    approx_ids = graph.search(vectors[:100], 128)[:, :5]
    assert (
        np.mean([len(set(a) & set(b)) for a, b in zip(exact_ids, approx_ids)]) / 5
        >= 0.97
    )


def test_search_recall_stays_high_with_many_duplicate_vectors():
    vectors = np.random.default_rng(0).normal(size=(1500, 16))
    vectors[::2] = np.eye(16)[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    nearest_ids = SmallWorld.build(vectors, degree=16, beam=64).search(
        vectors[1:400:2], 128
    )[:, 0]
    assert (nearest_ids == np.arange(1, 400, 2)).mean() >= 0.95


def test_merges_shard_results_from_saved_index(spark, tmp_path):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(3000, 32)) * rng.uniform(0.1, 9, (3000, 1))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    embeddings_df = make_embeddings_df(spark, rows)
    neighbours.build_index(embeddings_df, shard_rows=700).write.parquet(
        f"{tmp_path}/index"
    )
    index_df = spark.read.parquet(f"{tmp_path}/index")
    query_df = embeddings_df.where("vec_id % 50 = 0")
    exact_df = neighbours.find_exact_neighbours(index_df, query_df)
    assert index_df.count() == 5
    assert collect_scores(exact_df) == pytest.approx(
        brute_force_neighbours(rows, range(0, 3000, 50)), abs=1e-14
    )
    assert (
        neighbours.recall(
            neighbours.find_nearest_neighbours(index_df, query_df), exact_df
        )
        >= 0.97
    )


def test_skips_invalid_rows_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(1, [1.0, 0.0]), (4, [0.0, 2.0]), (3, [0.0, 2.0]), (2, [-3.0, 4.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        *enumerate(invalid_vectors, 10),
        (None, [1.0, 0.0]),
        (20, [1.0] * 5000),
    ]
    embeddings_df = with_conflicting_columns(make_embeddings_df(spark, rows))
    result_df = neighbours.find_nearest_neighbours(
        neighbours.build_index(embeddings_df, shard_rows=4), embeddings_df
    )
    assert collect_scores(result_df) == pytest.approx(
        brute_force_neighbours(valid_rows, [1, 2, 3, 4])
    )


def test_empty_tables(spark):
    empty_df = make_embeddings_df(spark, [])
    single_row_df = make_embeddings_df(spark, [(1, [1.0])])
    assert (
        neighbours.find_nearest_neighbours(
            neighbours.build_index(empty_df), single_row_df
        ).collect()
        == []
    )
    assert (
        neighbours.find_nearest_neighbours(
            neighbours.build_index(single_row_df), empty_df
        ).collect()
        == []
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    rows = read_corpus_table(spark, sample_dir, "embeddings").collect()
    expected = brute_force_neighbours(
        rows, [row.vec_id for row in rows if row.vec_id % 50 == 0]
    )
    actual = collect_scores(queries.embedding_neighbours(spark, sample_dir))
    assert len(actual) == len(expected) and len(
        actual.keys() & expected.keys()
    ) >= 0.95 * len(expected)
