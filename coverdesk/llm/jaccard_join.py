"""Exact n-gram Jaccard self-join, implemented as a recursive metric-space join.

Each region is partitioned into Voronoi cells around its pivots, and boundary documents are
replicated using triangle-inequality windows (see `voronoi.py`). Cells are partitioned recursively:
across the cluster until they fit in a task, then within that task. Only edges that merge separate
components are kept, so a million near-duplicates produce a million edges.

Unrelated texts have a distance of almost 1 from each other and from any pivot, so starting with the
whole corpus as one region would replicate every document into every window. The recursion therefore
starts from the regions assigned by `shingles.py`, which preserve every similar pair.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.llm.arrays import Lists, sizes_to_offsets
from coverdesk.llm.corpus import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    key_columns,
    select_keyed_texts,
    text_or_empty,
)
from coverdesk.llm.shingles import (
    compute_shingle_stats,
    build_shingle_sets,
    assign_initial_regions,
)
from coverdesk.llm.tasks import (
    Columns,
    Group,
    map_batches,
    map_groups,
    iter_text_blocks,
)
from coverdesk.llm.voronoi import PIVOTS, MAX_SPLIT_COST_RATIO, RegionJoin
from coverdesk.operators.frames import union_all
from coverdesk.operators.graph import with_components
from coverdesk.operators.groups import max_by_weight, top_n_per_key
from coverdesk.operators.joins import Lookup, join_aggregates, lookup_join
from coverdesk.sinks.folders import materialize

SHINGLES_PER_TASK = 1_000_000

# Fixed memory overhead per set, measured in shingles.
_SET_OVERHEAD = 50

# Region membership columns. `label` is a node id; members that share one are already connected.
_MEMBER_COLUMNS = ("region", "node", "size", "label")


@dataclass(frozen=True)
class MetricJoin:
    """Distributed phase of the recursive join. `sets` holds the `shingles` of each `node`."""

    sets: DataFrame
    threshold: Fraction
    task_shingles: int

    def _blocks(self, load: Column) -> Column:
        return F.ceil(load / self.task_shingles)

    def _with_shingles(self, members_df: DataFrame) -> DataFrame:
        return lookup_join(
            self.sets.select("node", "shingles"), materialize(members_df), ["node"]
        )

    def _unsettled(self, members_df: DataFrame) -> DataFrame:
        """Return members of multi-component regions, with each region's block count as `blocks`."""
        region_stats_df = members_df.groupBy("region").agg(
            self._blocks(F.sum(F.col("size") + _SET_OVERHEAD)).alias("blocks"),
            (F.min("label") != F.max("label")).alias("mixed"),
        )
        return join_aggregates(
            members_df, region_stats_df.where("mixed").drop("mixed"), ["region"]
        )

    def _placed(self, oversized_df: DataFrame, depth: int) -> DataFrame:
        """Assign each member its `cells` and `new_label`, replicating the pivots to every block.

        This compares the pivots with every member, so they are not assigned to any cell.
        """
        threshold = self.threshold

        def assign_cells(groups: Iterator[Group]) -> Iterator[Columns]:
            for (region, _), rows in groups:
                nodes, sets, sizes, labels, is_pivot = zip(*rows, strict=True)
                indices = np.arange(len(nodes))
                num_pivots = sum(is_pivot)
                block_join = RegionJoin(sets, labels, threshold)
                cell_mask = np.pad(
                    block_join.split(indices, num_pivots)[1].T,
                    [(num_pivots, 0), (0, 0)],
                )
                block_join.join(indices[num_pivots:])
                cells = Lists(
                    np.nonzero(cell_mask)[1], sizes_to_offsets(cell_mask.sum(axis=1))
                ).to_arrow()
                yield [region] * len(
                    nodes
                ), nodes, sizes, labels, block_join.labels, cells

        sampled_df = top_n_per_key(
            oversized_df, ["region"], [F.xxhash64("node", F.lit(depth)), "node"], PIVOTS
        )
        pivots_df = sampled_df.withColumn(
            "block", F.expr("explode(sequence(0, blocks - 1))")
        )
        non_pivots_df = oversized_df.join(sampled_df, ["region", "node"], "left_anti")
        blocks_df = union_all(
            [
                pivots_df,
                non_pivots_df.withColumn("block", F.pmod(F.hash("node"), "blocks")),
            ]
        )
        flagged_df = blocks_df.select(
            *_MEMBER_COLUMNS, "block", F.isnotnull("place").alias("is_pivot")
        )
        schema = ", ".join(f"{name} bigint" for name in (*_MEMBER_COLUMNS, "new_label"))
        return map_groups(
            self._with_shingles(flagged_df),
            ["region", "block"],
            assign_cells,
            f"{schema}, cells array<bigint>",
            [F.desc("is_pivot"), "node"],
        )

    def _tiles(self, members_df: DataFrame) -> DataFrame:
        """Tile unsplit regions into block pairs, skipping pairs within the largest component."""
        load = F.sum(F.col("size") + _SET_OVERHEAD).alias("load")
        component_loads_df = members_df.groupBy("region", "label").agg(load)
        region_stats_df = component_loads_df.groupBy("region").agg(
            max_by_weight("label", "load").alias("crowd"),
            self._blocks(F.max("load")).alias("crowd_blocks"),
            self._blocks(F.sum("load") - F.max("load")).alias("loose_blocks"),
        )
        in_largest = F.col("label") == F.col("crowd")
        block_in_largest = F.col("loose_blocks") + F.pmod(
            F.hash("node"), "crowd_blocks"
        )
        block = F.when(in_largest, block_in_largest).otherwise(
            F.pmod(F.hash("node"), "loose_blocks")
        )
        num_partners = F.col("loose_blocks") + F.when(in_largest, 0).otherwise(
            F.col("crowd_blocks")
        )
        paired_df = join_aggregates(
            members_df, region_stats_df.where("loose_blocks > 0"), ["region"]
        ).withColumn("partner", F.explode(F.sequence(F.lit(0), num_partners - 1)))
        tile_id = F.xxhash64(
            "region", F.least(block, "partner"), F.greatest(block, "partner")
        )
        return (
            paired_df.where(block != F.col("partner"))
            .withColumn("region", tile_id)
            .select(*_MEMBER_COLUMNS)
        )

    @staticmethod
    def _cells(assigned_df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the cell members of regions worth splitting and the members of unsplit regions."""
        members_df = assigned_df.where("size(cells) > 0").withColumn(
            "label", F.col("new_label")
        )
        exploded_df = members_df.withColumn("cell", F.explode("cells"))
        cell_loads_df = exploded_df.groupBy("region", "cell").agg(
            F.sum("size").alias("load"),
            F.sum(F.col("size") / F.size("cells")).alias("share"),
        )
        should_split = F.sum(F.pow("load", 2)) <= MAX_SPLIT_COST_RATIO * F.pow(
            F.sum("share"), 2
        )
        split_regions = Lookup(
            materialize(
                cell_loads_df.groupBy("region")
                .agg(should_split.alias("pays"))
                .where("pays")
            ),
            ["region"],
        )
        subregion_id = F.xxhash64("region", "cell")
        cells_df = split_regions.join(exploded_df, "left_semi").withColumn(
            "region", subregion_id
        )
        return cells_df.select(*_MEMBER_COLUMNS), split_regions.join(
            members_df, "left_anti"
        ).select(*_MEMBER_COLUMNS)

    def _joined_in_tasks(self, members_df: DataFrame) -> DataFrame:
        threshold = self.threshold

        def join_regions(groups: Iterator[Group]) -> Iterator[Columns]:
            for _, rows in groups:
                _, sets, labels = zip(*rows, strict=True)
                region_join = RegionJoin(sets, labels, threshold)
                region_join.join(np.arange(len(sets)))
                changed = region_join.labels != labels
                yield np.array(labels)[changed], region_join.labels[changed]

        shingles_df = self._with_shingles(members_df.select("region", "node", "label"))
        return map_groups(
            shingles_df,
            ["region"],
            join_regions,
            "a bigint, b bigint",
            [F.xxhash64("node")],
        )

    def links(self, members_df: DataFrame) -> DataFrame:
        """Return edges (`a`, `b`) that form the same components as the regions' similar pairs."""
        edge_dfs, leaf_dfs = [], []
        for depth in count():
            members_df = materialize(self._unsettled(members_df))
            leaf_dfs.append(members_df.where("blocks = 1").select(*_MEMBER_COLUMNS))
            oversized_df = members_df.where("blocks > 1")
            if oversized_df.isEmpty():
                return union_all(
                    [*edge_dfs, self._joined_in_tasks(union_all(leaf_dfs))]
                )
            assigned_df = materialize(self._placed(oversized_df, depth))
            edge_dfs.append(
                assigned_df.selectExpr("label AS a", "new_label AS b").where("a != b")
            )
            members_df, unsplit_df = self._cells(assigned_df)
            leaf_dfs.append(self._tiles(unsplit_df))


def _build_shingle_nodes(texts_df: DataFrame, words: int) -> DataFrame:
    """Materialize each keyed text's shingle set with a `node` id and a `digest` of the set."""

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in iter_text_blocks(batches):
            sets = build_shingle_sets(block["text"], words)
            digests = [*map(xxhash.xxh3_128_digest, sets.to_binary().to_pylist())]
            signed_shingles = Lists(sets.values.view(np.int64), sets.offsets).to_arrow()
            yield *(
                block[name] for name in (*DOC_KEY, "doc_id")
            ), sets.sizes, digests, signed_shingles

    schema = f"{DOC_KEY_SCHEMA}, doc_id bigint, size bigint, digest binary, shingles array<bigint>"
    sets_df = map_batches(texts_df, shingle_batches, schema)
    return materialize(sets_df.withColumn("node", F.monotonically_increasing_id()))


def _cluster_documents(
    docs_df: DataFrame, words: int, threshold: float, shingles_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Return shingle statistics for all rows and the cluster of each candidate `DOC_KEY`.

    The second DataFrame holds the cluster's `first` document and the number of `rows` with the key.
    """
    if words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingles need at least one word, and the threshold must be in (0, 1]"
        )
    min_jaccard = Fraction(threshold).limit_denominator(10**6)
    stats_df = materialize(compute_shingle_stats(select_keyed_texts(docs_df), words))
    scaled_max_overlap = (F.col("size") - F.col("private")) * min_jaccard.denominator
    candidates_df = stats_df.where(
        (F.col("size") > 0)
        & (scaled_max_overlap >= F.col("size") * min_jaccard.numerator)
    )
    texts_df = docs_df.select(
        *key_columns(), F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    nodes_df = _build_shingle_nodes(
        lookup_join(texts_df, candidates_df.select(*DOC_KEY), DOC_KEY, "left_semi"),
        words,
    )

    first_doc = F.min(F.struct(*DOC_KEY, "doc_id")).alias("first")
    digests_df = materialize(
        nodes_df.groupBy("digest").agg(F.min("node").alias("node"), first_doc)
    )
    unique_sets_df = lookup_join(
        nodes_df, digests_df.select("node"), ["node"], "left_semi"
    )
    regions_df = assign_initial_regions(unique_sets_df, min_jaccard).withColumn(
        "label", F.col("node")
    )
    edges_df = materialize(
        MetricJoin(nodes_df, min_jaccard, shingles_per_task)
        .links(regions_df)
        .distinct()
    )

    endpoints_df = edges_df.select(F.explode(F.array("a", "b")).alias("node"), "b")
    components_df = (
        with_components(endpoints_df.toDF("node", "hub"), "node", ["hub"])
        .drop("hub")
        .distinct()
    )
    labelled_df = digests_df.join(components_df, "node", "left").select(
        "digest", "first", F.coalesce("component", "node").alias("component")
    )
    canonical_df = labelled_df.groupBy("component").agg(F.min("first").alias("first"))
    clusters_df = join_aggregates(
        labelled_df.drop("first"), canonical_df, ["component"]
    )
    key_counts_df = nodes_df.groupBy(*DOC_KEY, "digest").agg(F.count("*").alias("rows"))
    return stats_df, join_aggregates(key_counts_df, clusters_df, ["digest"]).select(
        *DOC_KEY, "first", "rows"
    )


def cluster_near_duplicates(
    docs_df: DataFrame,
    words: int = 5,
    threshold: float = 0.8,
    shingles_per_task: int = SHINGLES_PER_TASK,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id` (the smallest id in its cluster).

    Clusters are connected components in which two documents match if the Jaccard similarity of
    their `words`-word shingle sets is at least `threshold`. No match is missed. A text that is null
    or has no words matches nothing, not even its duplicates. Duplicate rows get the same result. A
    document with a null id matches like any other, but `component_id` is null only if every id in
    the component is null. Other columns are ignored. Each task joins about `shingles_per_task`
    shingles at a time, and at most twice that.
    """
    stats_df, clusters_df = _cluster_documents(
        docs_df, words, threshold, shingles_per_task
    )
    sizes_df = stats_df.select(*DOC_KEY, F.col("size").alias("n_shingles")).distinct()
    results_df = sizes_df.join(clusters_df, list(DOC_KEY), "left")
    return join_aggregates(
        docs_df.select("doc_id", *key_columns()), results_df, DOC_KEY
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs_df: DataFrame, words: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the full row with the smallest id in each cluster (see `cluster_near_duplicates`).

    Null ids sort last and identical rows are deduplicated. Rows with no words are always kept.
    """
    _, clusters_df = _cluster_documents(docs_df, words, threshold, SHINGLES_PER_TASK)
    is_canonical = F.struct(*DOC_KEY) == F.col("first").dropFields("doc_id")
    duplicate_keys_df = materialize(
        clusters_df.where(~is_canonical | (F.col("rows") > 1)).select(
            *DOC_KEY, is_canonical.alias("leads")
        )
    )
    keyed_df = docs_df.select(*key_columns(), F.struct("*").alias("row"))
    deduped_df = lookup_join(keyed_df, duplicate_keys_df, DOC_KEY, "left_anti")
    if not duplicate_keys_df.where("leads").isEmpty():
        canonical_copies_df = lookup_join(
            keyed_df, duplicate_keys_df.where("leads"), DOC_KEY, "left_semi"
        )
        deduped_df = deduped_df.unionByName(
            canonical_copies_df.dropDuplicates(list(DOC_KEY))
        )
    return deduped_df.select("row.*")
