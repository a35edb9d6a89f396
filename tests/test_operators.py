"""Test generic operators against native Spark or brute-force results, and their skew handling."""

import random
import re
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from coverdesk.operators import graph, groups, joins, key_filter, similarity
from coverdesk.operators.hot_keys import compute_split_points
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.operators.parallel import run_concurrently
from tests.builders import collect_sorted_rows
from tests.running import get_largest_task_share, get_physical_plan

NUM_ROWS = 6000


def make_df(spark, rows, *columns):
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows, strict=True))), names=columns)
    )


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame: a third of the keys are 'hot', a third null, the rest rare."""
    return spark.range(NUM_ROWS, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN NULL ELSE string(id % 500) END AS key",
        "nullif(hash(id) % 50, 7) AS day",
        "id",
        "if(id % 700 < 2, id, NULL) AS rare",
    )


@pytest.fixture
def separate_tasks(configure, no_broadcasts):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )


@pytest.mark.parametrize(
    "keys", [["key"], [], ["id"]], ids=["hot keys", "one group", "no hot key"]
)
def test_ordered_groups_match_native_window_functions(skewed, keys):
    ordered_groups = OrderedGroups(skewed, keys, ["day", "id"])
    actual_df = ordered_groups.running_sum(skewed, F.col("id"), "so_far", "overall")
    actual_df = ordered_groups.previous(actual_df, F.col("rare"), "last_rare")
    window = Window.partitionBy(*keys).orderBy("day", "id")
    expected_df = skewed.select(
        "*",
        F.sum("id").over(window),
        F.sum("id").over(Window.partitionBy(*keys)),
        F.lag("rare").over(window).alias("lagged"),
    )
    expected_df = expected_df.withColumn(
        "lagged", F.last("lagged", ignorenulls=True).over(window)
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_split_points_from_unrelated_data_do_not_affect_results(skewed):
    unrelated_df = skewed.withColumn("id", -F.col("id") + 100)
    numbered_df = OrderedGroups(unrelated_df, [], ["id"]).numbered(skewed, "number")
    assert collect_sorted_rows(numbered_df, "id", "number") == [
        (n, n + 1) for n in range(NUM_ROWS)
    ]


def test_joined_text_preserves_order_across_splits(skewed):
    concatenated_df = OrderedGroups(skewed, ["key"], ["id"]).joined_text(
        skewed, F.col("id").cast("string"), ";", "ids", {"size": F.lit(1)}
    )
    expected = ";".join(map(str, range(0, NUM_ROWS, 3)))
    assert collect_sorted_rows(concatenated_df.where("key = 'hot'")) == [
        ("hot", expected, NUM_ROWS // 3)
    ]


def test_only_hot_keys_get_split_points(skewed):
    assert (
        len({point.key_hash for point in compute_split_points(skewed, ["key"], ["id"])})
        == 2
    )
    assert compute_split_points(skewed.limit(0), ["key"]) == []


@pytest.mark.usefixtures("separate_tasks")
def test_skewed_group_is_distributed_across_tasks(skewed):
    numbered_df = OrderedGroups(skewed, ["key"], ["id"]).numbered(skewed, "number")
    assert get_largest_task_share(numbered_df) < 0.12


@pytest.mark.usefixtures("separate_tasks")
def test_skewed_group_is_split_at_sub_millisecond_precision(spark):
    timestamps_df = spark.range(1000).select("id", F.timestamp_micros("id").alias("at"))
    numbered_df = OrderedGroups(timestamps_df, [], ["at"]).numbered(
        timestamps_df, "number"
    )
    assert get_largest_task_share(numbered_df) < 0.2
    assert numbered_df.where("number != id + 1").isEmpty()


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(spark, skewed, how):
    prices = [("hot", 1), ("hot", 2), ("5", 3), (None, 4), ("x", 5)]
    lookup_df = make_df(spark, prices, "key", "price")
    joined_df = joins.salted_join(skewed, lookup_df, ["key"], how)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        skewed.join(lookup_df, "key", how)
    )


@pytest.mark.usefixtures("separate_tasks")
def test_duplicate_hot_key_rows_are_distributed_across_tasks(spark, skewed):
    lookup_df = make_df(spark, [("hot", 1)], "key", "price")
    joined_df = joins.lookup_join(skewed.select("key"), lookup_df, ["key"], "left")
    assert get_largest_task_share(joined_df) < 0.15


def test_lookup_is_broadcast_only_within_size_threshold(spark, configure):
    configure({joins.BROADCAST_BYTES_CONF: "10000"})

    def is_broadcastable(num_rows, *columns):
        return joins.Lookup(spark.range(num_rows).selectExpr(*columns), []).is_small

    assert is_broadcastable(10, "'short' AS text", "array(id) AS ids")
    assert not is_broadcastable(10, "repeat('long', 500) AS text")
    assert not is_broadcastable(1, "sequence(1, 9999) AS ids")
    assert not is_broadcastable(1, "explode(sequence(1, 999)) AS id")


def test_facts_are_prefiltered_when_lookup_or_key_filter_fits_size_limit(
    spark, skewed, configure
):
    keys_df = spark.range(0, NUM_ROWS, 3)
    assert (
        joins.Lookup(keys_df.union(keys_df), ["id"]).thin_out(skewed).count()
        == NUM_ROWS // 3
    )
    configure({joins.BROADCAST_BYTES_CONF: "10"})
    filtered_df = joins.Lookup(keys_df, ["id"]).thin_out(skewed)
    assert (
        filtered_df.where("id % 3 = 0").count() == NUM_ROWS // 3
        and filtered_df.count() < 0.35 * NUM_ROWS
    )
    assert not re.search(r"\bExchange", get_physical_plan(filtered_df))
    configure({key_filter.FILTER_BYTES_CONF: "100"})
    assert joins.Lookup(keys_df, ["id"]).thin_out(skewed).count() == NUM_ROWS


def test_fan_out_join_distributes_large_output_across_tasks(spark, configure):
    configure({"spark.sql.shuffle.partitions": "32"})
    left_df = spark.range(1500).selectExpr(
        "if(id < 900, -1, nullif(id % 200, 7)) AS key", "id AS a"
    )
    right_df = left_df.withColumnRenamed("a", "b")
    joined_df = joins.fan_out_join(left_df, right_df, ["key"])
    checksum = F.count("*"), F.bit_xor(F.xxhash64("key", "a", "b"))
    assert (
        joined_df.agg(*checksum).first()
        == left_df.join(right_df, "key").agg(*checksum).first()
    )
    assert get_largest_task_share(joined_df) < 0.15


@pytest.mark.usefixtures("no_broadcasts")
def test_join_aggregates_supports_aqe_skew_join(skewed, configure, capsys):
    configure(
        {
            "spark.sql.shuffle.partitions": "64",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        }
    )
    joined_df = joins.join_aggregates(skewed, skewed.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == NUM_ROWS
    joined_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_most_frequent_ignores_nulls_and_breaks_ties_by_value(spark):
    rows = [
        (1, "b"),
        (1, "a"),
        (1, None),
        (1, None),
        (2, None),
        (3, "z"),
        (3, "z"),
        (3, "a"),
    ]
    mode_df = groups.most_frequent(make_df(spark, rows, "key", "name"), ["key"], "name")
    assert collect_sorted_rows(mode_df) == [(1, "a", 2), (2, None, 0), (3, "z", 2)]


def test_connected_components_handle_long_chains_and_large_groups(spark):
    shuffled_ids = random.Random(1).sample(range(300), 300)
    chain = [
        (member, f"link{n + offset}")
        for n, member in enumerate(shuffled_ids)
        for offset in (0, 1)
    ]
    large_group = [(member, "crowd") for member in range(1000, 3000)]
    rows = chain + large_group + large_group[:5] + [(-1, "alone")]
    labelled_df = graph.with_components(
        make_df(spark, rows, "member", "group"), "member", ["group"]
    )
    members_df = labelled_df.groupBy("component").agg(
        F.sort_array(F.collect_set("member")).alias("all")
    )
    assert collect_sorted_rows(members_df, "all") == [
        ([-1],),
        (list(range(300)),),
        (list(range(1000, 3000)),),
    ]


def test_find_reachable_members_returns_shortest_distance_in_cycle(spark):
    memberships = [(n, (n + offset) % 9) for n in range(9) for offset in (0, 1)]
    cycle_df = make_df(spark, memberships, "member", "group")
    seeds_df = make_df(
        spark, [("a", 0), ("b", 0), ("b", 2), ("c", 99)], "origin", "member"
    )
    reachable_df = graph.find_reachable_members(
        seeds_df, cycle_df, "origin", ["member"], "group", 2
    )
    expected_from_a = [("a", 1, 1), ("a", 2, 2), ("a", 7, 2), ("a", 8, 1)]
    expected_from_b = [("b", 1, 1), ("b", 3, 1), ("b", 4, 2), ("b", 7, 2), ("b", 8, 1)]
    assert collect_sorted_rows(reachable_df) == expected_from_a + expected_from_b


def test_large_group_is_expanded_once_across_multiple_tasks(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "16"})
    max_task_shares = []

    def spy_fan_out_join(*args):
        joined_df = joins.fan_out_join(*args)
        if joined_df.count() > 100_000 and args[-1] == ["group"]:
            max_task_shares.append(get_largest_task_share(joined_df))
        return joined_df

    monkeypatch.setattr(graph, "fan_out_join", spy_fan_out_join)
    large_group_df = spark.range(600).selectExpr("id AS member", "1 AS group")
    seeds_df = spark.range(300).selectExpr("id AS origin", "id AS member")
    assert (
        graph.find_reachable_members(
            seeds_df, large_group_df, "origin", ["member"], "group", 2
        ).count()
        == 300 * 599
    )
    assert len(max_task_shares) == 1 and max_task_shares[0] < 0.3


def test_sets_sharing_only_frequent_items_yield_few_candidate_pairs(spark):
    num_sets = 2000
    item_expr = "if(id % 8 < 4, id % 8, id) AS item"
    set_items_df = spark.range(8 * num_sets).selectExpr(
        "id DIV 8 AS set", "8 AS size", item_expr
    )
    assert (
        similarity.find_candidate_pairs(set_items_df, num_sets, 0.6).count() < num_sets
    )


def test_find_pairs_within_one_edit_matches_brute_force(spark):
    rng = random.Random(2)

    def make_words_df(column_name):
        random_words = [
            "".join(rng.choices("ab", k=rng.randint(8, 11))) for _ in range(250)
        ]
        short_words = ["".join(rng.choices("ab", k=n // 4)) for n in range(20)]
        long_word = "abcdefghijklmnopqrstuvwxyz0"
        variants = [
            long_word[:n] + typo + long_word[n + 1 :]
            for n in range(28)
            for typo in ("", "#")
        ]
        return make_df(
            spark,
            [(word,) for word in [*random_words, *short_words, long_word, *variants]],
            column_name,
        )

    left_df = make_words_df("typed")
    right_df = make_words_df("known")
    all_pairs_df = left_df.crossJoin(right_df).withColumn(
        "distance", F.levenshtein("typed", "known")
    )
    actual_df = similarity.find_pairs_within_one_edit(
        left_df, "typed", right_df, "known"
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        all_pairs_df.where("distance <= 1").distinct()
    )


@pytest.mark.parametrize("block_size", [similarity.SETS_PER_BLOCK, 2])
def test_find_similar_sets_has_high_recall_and_no_false_positives(spark, block_size):
    rng = random.Random(3)
    item_pools = [rng.sample(range(200), 12) for _ in range(15)]
    sets = [
        set(rng.sample(rng.choice(item_pools), rng.randint(3, 12))) for _ in range(200)
    ]
    sets += [set(item_pools[0])] * 10
    rows = [(set_id, item) for set_id, items in enumerate(sets) for item in items]
    expected = {
        (a, b, len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in combinations(enumerate(sets), 2)
        if min(len(x), len(y)) >= 5 and len(x & y) / len(x | y) >= 0.6
    }
    df = make_df(spark, rows + rows[:50], "owner", "item")
    pairs_df = similarity.find_similar_sets(df, ["owner"], "item", 0.6, 5, block_size)
    second_owner = F.col("second.owner").alias("other")
    actual = collect_sorted_rows(
        pairs_df, "first.owner", second_owner, "shared", "similarity"
    )
    false_negatives = expected - set(actual)
    assert len(actual) == len(set(actual)) and set(actual) <= expected
    assert len(false_negatives) <= 0.02 * len(expected)
    assert all(jaccard < 1 for *_, jaccard in false_negatives)


def test_parallel_jobs_all_finish_before_an_error_is_raised(spark):
    results = []

    def run_job(divisor):
        results.append(1 / divisor)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, [0, 1, 2])
    assert sorted(results) == [0.5, 1]
