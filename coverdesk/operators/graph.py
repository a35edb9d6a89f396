"""Graph algorithms over members linked by a shared group, such as accounts on one contract.

The input is always a membership table. Members of a group are never joined pairwise, so the row
count is linear in the group size rather than quadratic.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.operators.frames import union_all
from coverdesk.operators.joins import fan_out_join, join_aggregates
from coverdesk.sinks.folders import materialize, release_materialized


def _replace_with_leaders(
    df: DataFrame, node_col: str, leaders: DataFrame
) -> DataFrame:
    """Replace each node in `node_col` with its leader, if it has one."""
    joined = join_aggregates(df, leaders.toDF(node_col, "_leader"), [node_col], "left")
    return joined.withColumn(node_col, F.coalesce("_leader", node_col)).drop("_leader")


def _elect_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a nearby `leader` that its neighbours are likely to share.

    Each node gets a seeded hash and picks the neighbour with the lowest hash. Its leader is that
    neighbour or that neighbour's own pick, whichever has the lower hash. This contracts a star
    in a single iteration.
    """

    def hash_node(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    adjacency = edges.union(edges.select("b", "a")).toDF("node", "neighbour")
    one_hop = adjacency.groupBy("node").agg(
        F.min_by("neighbour", hash_node("neighbour")).alias("pick")
    )
    two_hop = _replace_with_leaders(
        one_hop.withColumn("onward", F.col("pick")), "onward", one_hop
    )
    leader = F.when(hash_node("pick") < hash_node("onward"), F.col("pick")).otherwise(
        F.col("onward")
    )
    return two_hop.select("node", leader.alias("leader"))


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return edges.where("a != b").select(*endpoints).distinct()


def with_components(
    memberships: DataFrame, member_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add a `component` ID shared by all members that are transitively connected through groups.

    `member_col` must be a non-null bigint column. The ID is an arbitrary member of the connected
    component. Uses randomised contraction (after Bögeholz, Brand and Todor, 2020): each iteration
    merges nodes into their leaders, shrinking the graph by a constant factor, so even a long
    chain converges in a logarithmic number of iterations.
    """
    group_roots = memberships.groupBy(*group_cols).agg(F.min(member_col).alias("a"))
    star_edges = join_aggregates(memberships, group_roots, group_cols).select(
        "a", F.col(member_col).alias("b")
    )
    edges = materialize(_normalize_edges(star_edges))
    leader_maps: list[DataFrame] = []
    while not edges.isEmpty():
        leaders = materialize(_elect_leaders(edges, seed=len(leader_maps)))
        leader_maps.append(leaders)
        contracted = materialize(
            _normalize_edges(
                _replace_with_leaders(
                    _replace_with_leaders(edges, "a", leaders), "b", leaders
                )
            )
        )
        release_materialized(edges)
        edges = contracted
    release_materialized(edges)

    labelled = memberships.withColumn("component", F.col(member_col))
    if not leader_maps:
        return labelled
    # Later mappings are smaller, so composing in reverse keeps all but the last joins cheap.
    final_leaders = leader_maps[-1]
    for leaders in reversed(leader_maps[:-1]):
        final_leaders = _replace_with_leaders(leaders, "leader", final_leaders)
    components = materialize(
        _replace_with_leaders(labelled, "component", final_leaders)
    )
    release_materialized(*leader_maps)
    return components


def find_reachable_members(
    start_members: DataFrame,
    memberships: DataFrame,
    origin_col: str,
    member_cols: Sequence[str],
    group_col: str,
    max_hops: int,
) -> DataFrame:
    """Return the members reachable from each origin within `max_hops`, with their `distance`.

    Members of the same group are one hop apart; starting members are excluded. Runs a breadth-first
    search for all origins at once. Each origin visits a group only once, and large groups are
    expanded across multiple tasks. `memberships` must be deduplicated.
    """
    shared_groups = memberships.groupBy(group_col).count().where("count > 1")
    edges = materialize(
        join_aggregates(memberships, shared_groups, [group_col], "left_semi")
    )
    visit_keys = [origin_col, *member_cols]
    levels = [
        materialize(start_members.select(*visit_keys, F.lit(0).alias("distance")))
    ]
    visited_groups = []
    for distance in range(1, max_hops + 1):
        groups = (
            fan_out_join(levels[-1], edges, member_cols)
            .select(origin_col, group_col)
            .distinct()
        )
        if visited_groups:
            groups = groups.join(
                union_all(visited_groups), [origin_col, group_col], "left_anti"
            )
        visited_groups.append(materialize(groups))
        neighbours = (
            fan_out_join(visited_groups[-1], edges, [group_col])
            .select(*visit_keys)
            .distinct()
        )
        frontier = neighbours.join(union_all(levels), visit_keys, "left_anti")
        levels.append(materialize(frontier.withColumn("distance", F.lit(distance))))
    release_materialized(edges, *visited_groups)
    return union_all(levels).where("distance > 0")
