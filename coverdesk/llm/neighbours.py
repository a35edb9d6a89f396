"""Approximate nearest neighbour search by cosine similarity over sharded small-world graphs.

Each shard has its own graph, and results are merged across shards. Input DataFrames have a bigint
`vec_id` and a numeric array `embedding`. A row is skipped if its id is null, or its vector is null,
zero, or has a null or non-finite component. Identical rows are deduplicated, vectors of different
dimensions are never compared, and other columns are ignored.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.llm.arrays import Lists, sizes_to_offsets, concat_ranges
from coverdesk.llm.small_world import BATCH_SIZE, SmallWorld
from coverdesk.llm.tasks import Columns, Group, map_groups
from coverdesk.operators.frames import union_all
from coverdesk.operators.groups import top_n_per_key
from coverdesk.sinks.folders import materialize

QUERIES_PER_TASK = 20_000

# One row per shard, with arrays stored as little-endian bytes: each node's vector (float64), its
# ids (int64, delimited by `id_offsets`), and each layer's flattened adjacency table (int32).
INDEX_SCHEMA = (
    "shard bigint, dimensions int, degree int, "
    "vectors binary, ids binary, id_offsets binary, layers array<binary>"
)


class _Shard(NamedTuple):
    vectors: np.ndarray
    ids: Lists
    graph: SmallWorld


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _select_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    embedding = F.col("embedding").cast("array<double>")
    is_finite = F.forall(
        embedding, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    valid_df = vectors_df.where(
        F.isnotnull("vec_id") & is_finite & F.exists(embedding, lambda x: x != 0)
    )
    return valid_df.select(
        F.size(embedding).alias("dimensions"),
        F.col("vec_id").cast("bigint"),
        embedding.alias("embedding"),
    ).distinct()


def build_index(
    vectors_df: DataFrame,
    shard_rows: int = 8192,
    degree: int = 16,
    beam_width: int = 64,
) -> DataFrame:
    """Index all valid vectors in shards of about `shard_rows`, returning rows of `INDEX_SCHEMA`.

    Rows are hash-partitioned by id and vector, so clusters of similar vectors are spread across all
    shards. Identical vectors in a shard share a node. The index can be saved and searched later.
    """
    num_shards = max(1, -(-vectors_df.count() // shard_rows))

    def build_shards(groups: Iterator[Group]) -> Iterator[Columns]:
        for (shard_id, dimensions), rows in groups:
            ids, embeddings = zip(*rows, strict=True)
            unique_vectors, node_idx = np.unique(
                np.stack(embeddings), axis=0, return_inverse=True
            )
            permutation = np.random.default_rng(shard_id).permutation(
                len(unique_vectors)
            )
            unique_vectors, node_idx = (
                unique_vectors[permutation],
                np.argsort(permutation)[node_idx],
            )
            graph = SmallWorld.build(_l2_normalize(unique_vectors), degree, beam_width)
            ids_by_node = np.array(ids)[np.argsort(node_idx, kind="stable")]
            buffers = [
                arr.tobytes()
                for arr in (
                    unique_vectors,
                    ids_by_node,
                    sizes_to_offsets(np.bincount(node_idx)),
                )
            ]
            index_row = (
                shard_id,
                dimensions,
                degree,
                *buffers,
                [layer.tobytes() for layer in graph.layers],
            )
            yield [[value] for value in index_row]

    shard_id = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_shards))
    sharded_df = _select_valid_vectors(vectors_df).withColumn("shard", shard_id)
    return materialize(
        map_groups(
            sharded_df, ["shard", "dimensions"], build_shards, INDEX_SCHEMA, ["vec_id"]
        )
    )


def _load_shard(
    dimensions: int,
    degree: int,
    vectors: bytes,
    ids: bytes,
    id_offsets: bytes,
    layers: list[bytes],
) -> _Shard:
    raw_vectors = np.frombuffer(vectors, "<f8").reshape(-1, dimensions)
    adjacency_tables = [
        np.frombuffer(layer, "<i4").reshape(-1, degree if level else 2 * degree)
        for level, layer in enumerate(layers)
    ]
    ids_by_node = Lists(np.frombuffer(ids, "<i8"), np.frombuffer(id_offsets, "<i8"))
    return _Shard(
        raw_vectors,
        ids_by_node,
        SmallWorld(_l2_normalize(raw_vectors), adjacency_tables),
    )


def _rerank_candidates(
    shard: _Shard,
    query_ids: np.ndarray,
    queries: np.ndarray,
    candidates: np.ndarray,
    k: int,
) -> Columns:
    """Return each query's top `k` ids from its row of `candidates`, scored on the raw vectors."""
    query_idx, candidate_idx = np.nonzero(candidates >= 0)
    node_idx = candidates[query_idx, candidate_idx]
    norms = (
        np.linalg.norm(queries, axis=1)[query_idx]
        * np.linalg.norm(shard.vectors, axis=1)[node_idx]
    )
    scores = (queries[query_idx] * shard.vectors[node_idx]).sum(axis=1) / norms
    # A node's ids are sorted and tie on score, so take only the first k, plus one for a self-match.
    id_counts = np.minimum(shard.ids.sizes[node_idx], k + 1)
    ids = shard.ids.values[concat_ranges(shard.ids.offsets[node_idx], id_counts)]
    query_idx = np.repeat(query_idx, id_counts)
    scores = np.repeat(scores, id_counts)
    order = np.lexsort([ids, -scores, query_idx])
    order = order[ids[order] != query_ids[query_idx[order]]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_ids[query_idx[top_k]], ids[top_k], scores[top_k]


def _search_shards(
    index_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    find_candidates: Callable[[SmallWorld, np.ndarray], np.ndarray],
) -> DataFrame:
    """Run `find_candidates` for each query block on every shard and merge the top `k` hits."""
    [[max_shard_id]] = index_df.agg(F.coalesce(F.max("shard"), F.lit(0))).collect()
    num_blocks = max(1, -(-queries_df.count() // QUERIES_PER_TASK))

    def search_groups(groups: Iterator[Group]) -> Iterator[Columns]:
        for (_, dimensions, _), rows in groups:
            (*shard_fields, first_id, _), *query_rows = rows
            if first_id is not None:
                continue
            shard = _load_shard(dimensions, *shard_fields)
            for start in range(0, len(query_rows), BATCH_SIZE):
                *_, ids, vectors = map(
                    np.array, zip(*query_rows[start : start + BATCH_SIZE], strict=True)
                )
                yield _rerank_candidates(
                    shard,
                    ids,
                    vectors,
                    find_candidates(shard.graph, _l2_normalize(vectors)),
                    k,
                )

    replicated_index_df = index_df.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
    )
    replicated_queries_df = (
        _select_valid_vectors(queries_df)
        .withColumn("block", F.pmod(F.hash("vec_id"), F.lit(num_blocks)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(max_shard_id))))
    )
    # The index row has a null `vec_id`, so it sorts before the query rows in its group.
    hits_df = map_groups(
        union_all([replicated_index_df, replicated_queries_df]),
        ["shard", "dimensions", "block"],
        search_groups,
        "query_id bigint, vec_id bigint, score double",
        ["vec_id"],
    )
    top_k_df = top_n_per_key(hits_df, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k_df.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def find_nearest_neighbours(
    index_df: DataFrame, queries_df: DataFrame, k: int = 5, beam_width: int = 128
) -> DataFrame:
    """Find the approximate `k` nearest neighbours of each query.

    Returns `query_id`, a one-based `rank`, `vec_id` and `score`. The score is the exact cosine
    similarity in double precision, and ties go to the smaller id. A query never matches its own id,
    and queries with the same id share one result list. A larger `beam_width` improves recall but
    takes longer.
    """
    search_width = max(beam_width, k + 1)
    return _search_shards(
        index_df,
        queries_df,
        k,
        lambda graph, unit_queries: graph.search(unit_queries, search_width),
    )


def find_exact_neighbours(
    index_df: DataFrame, queries_df: DataFrame, k: int = 5
) -> DataFrame:
    """Run a brute-force equivalent of `find_nearest_neighbours` as ground truth for `recall`."""

    def scan_shard(graph: SmallWorld, unit_queries: np.ndarray) -> np.ndarray:
        return np.argsort(-unit_queries @ graph.vectors.T, axis=1)[:, : 2 * k + 1]

    return _search_shards(index_df, queries_df, k, scan_shard)


def recall(retrieved_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of exact neighbours that were retrieved, or 1 if `exact_df` is empty."""
    join_keys = ["query_id", "vec_id"]
    joined_df = exact_df.select(*join_keys).join(
        retrieved_df.select(*join_keys, "rank"), join_keys, "left"
    )
    [[recall_score]] = joined_df.agg(
        F.try_divide(F.count("rank"), F.count("*"))
    ).collect()
    return 1.0 if recall_score is None else recall_score
