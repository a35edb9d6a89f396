"""Product family recommendations using item-based collaborative filtering.

The model is a cosine similarity matrix over all families. It is stored as a sparse table, with
rows only for pairs of families that co-occur in at least one account.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.numbers import sum_or_zero
from coverdesk.operators.frames import drop_null_rows, union_all
from coverdesk.operators.groups import top_n_per_key
from coverdesk.operators.joins import Lookup, fan_out_join, join_aggregates
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.sinks.folders import materialize, materialized
from coverdesk.sources.tables import CUSTOMER_KEY_COLUMNS

FAMILY_COLUMN = "product_family"

# Minimum number of families an account must own for one to be held out.
MIN_FAMILIES_FOR_HOLDOUT = 3

# Approximate limit on the (account, family) scores aggregated per task, to avoid spilling.
SCORES_PER_TASK = 500_000


def get_owned_families(installed_base: DataFrame) -> DataFrame:
    """Return the distinct (account, product family) pairs."""
    return (
        drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS, FAMILY_COLUMN)
        .select(*CUSTOMER_KEY_COLUMNS, FAMILY_COLUMN)
        .distinct()
    )


def hold_out_one_family(owned_families: DataFrame, is_holdout: Column) -> DataFrame:
    """Remove one family, chosen by hash, from each eligible holdout account for model evaluation."""
    sampling_hash = F.md5(F.concat("customer_id", FAMILY_COLUMN))
    by_account = owned_families.where(is_holdout).groupBy(*CUSTOMER_KEY_COLUMNS)
    holdout = by_account.agg(
        F.min_by(FAMILY_COLUMN, sampling_hash).alias(FAMILY_COLUMN),
        F.count("*").alias("families"),
    )
    holdout = holdout.where(F.col("families") >= MIN_FAMILIES_FOR_HOLDOUT)
    return owned_families.join(
        holdout, [*CUSTOMER_KEY_COLUMNS, FAMILY_COLUMN], "left_anti"
    )


def _compute_cosine_similarities(
    owned_families: DataFrame, owner_counts: DataFrame
) -> DataFrame:
    """Compute the cosine `similarity` of each family and each co-occurring family (`companion`).

    Similarity is based on the accounts that own each family. Self-pairs are included.
    """
    family_pairs = fan_out_join(
        owned_families,
        owned_families.withColumnRenamed(FAMILY_COLUMN, "companion"),
        CUSTOMER_KEY_COLUMNS,
    )
    cooccurrence_counts = family_pairs.groupBy(FAMILY_COLUMN, "companion").count()
    pair_stats = join_aggregates(cooccurrence_counts, owner_counts, [FAMILY_COLUMN])
    pair_stats = join_aggregates(
        pair_stats, owner_counts.toDF("companion", "its_owners"), ["companion"]
    )
    similarity = F.col("count") / (F.sqrt("owners") * F.sqrt("its_owners"))
    return pair_stats.select(
        FAMILY_COLUMN, "companion", "its_owners", similarity.alias("similarity")
    )


def _join_similar_families(
    owned_families: DataFrame, similarities: DataFrame
) -> DataFrame:
    """Join owned families to their similar families, fanning out to far more rows than either input.

    If the similarity table can be broadcast, repartition by account first. Each account's rows are
    then joined, aggregated and ranked in one task, without shuffling the join output.
    """
    similarity_lookup = Lookup(similarities, [FAMILY_COLUMN])
    if not similarity_lookup.is_small:
        return fan_out_join(owned_families, similarities, [FAMILY_COLUMN])
    size_aggregates = sum_or_zero(F.col("its_owners")), F.count_if(
        F.col(FAMILY_COLUMN) == F.col("companion")
    )
    [[joined_row_count, family_count]] = similarities.agg(*size_aggregates).collect()
    max_score_count = min(
        joined_row_count,
        family_count * owned_families.select(*CUSTOMER_KEY_COLUMNS).distinct().count(),
    )
    shuffle_partitions = int(
        owned_families.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return similarity_lookup.join(
        owned_families.repartition(
            max(shuffle_partitions, max_score_count // SCORES_PER_TASK + 1),
            *CUSTOMER_KEY_COLUMNS,
        )
    )


def _recommend_by_similarity(
    owned_families: DataFrame, similarities: DataFrame, top_n: int
) -> DataFrame:
    """Return each account's `top_n` unowned families by total similarity to its owned families."""
    # Round so that floating-point summation order can't break ties; the more popular family wins.
    score = F.round(F.sum("similarity"), 9).alias("score")
    is_owned = F.bool_or(F.col(FAMILY_COLUMN) == F.col("companion")).alias("is_owned")
    candidates = (
        _join_similar_families(owned_families, similarities)
        .groupBy(*CUSTOMER_KEY_COLUMNS, "companion", "its_owners")
        .agg(score, is_owned)
        .where("NOT is_owned")
        .withColumnRenamed("companion", FAMILY_COLUMN)
    )
    top_candidates = top_n_per_key(
        candidates,
        CUSTOMER_KEY_COLUMNS,
        [F.desc("score"), F.desc("its_owners"), FAMILY_COLUMN],
        top_n,
    )
    return top_candidates.select(*CUSTOMER_KEY_COLUMNS, "place", FAMILY_COLUMN, "score")


def _recommend_by_popularity(
    owned_families: DataFrame,
    recommendations: DataFrame,
    owner_counts: DataFrame,
    top_n: int,
) -> DataFrame:
    """Return popular families as a fallback for accounts with fewer than `top_n` recommendations."""
    sort_keys = owner_counts.select(FAMILY_COLUMN, (-F.col("owners")).alias("rarity"))
    popularity_ranks = OrderedGroups(sort_keys, [], ["rarity", FAMILY_COLUMN]).numbered(
        sort_keys, "rank"
    )
    excluded_families = union_all([owned_families, recommendations])
    account_stats = excluded_families.groupBy(*CUSTOMER_KEY_COLUMNS).agg(
        F.count("place").cast("int").alias("filled"), F.count("*").alias("taken")
    )
    # Generate extra candidates so enough remain after excluding owned and recommended families.
    candidate_rank = F.explode(F.sequence(F.lit(1), F.col("taken") + top_n))
    account_ranks = account_stats.where(F.col("filled") < top_n).withColumn(
        "rank", candidate_rank
    )
    candidates = account_ranks.join(popularity_ranks, "rank").join(
        excluded_families, [*CUSTOMER_KEY_COLUMNS, FAMILY_COLUMN], "left_anti"
    )
    return (
        top_n_per_key(candidates, CUSTOMER_KEY_COLUMNS, ["rank"], top_n)
        .withColumn("place", F.col("place") + F.col("filled"))
        .where(F.col("place") <= top_n)
        .select(
            *CUSTOMER_KEY_COLUMNS, "place", FAMILY_COLUMN, F.lit(0.0).alias("score")
        )
    )


def recommend_families(owned_families: DataFrame, top_n: int) -> DataFrame:
    """Recommend the `top_n` highest-scoring unowned families for each account.

    A family's score is the sum of its similarities to the account's owned families. Families that
    never co-occur with those score 0 and rank last, so an account gets fewer than `top_n`
    recommendations only if it has fewer than `top_n` unowned families.
    """
    owned_families = materialize(owned_families)
    owner_counts = materialize(
        owned_families.groupBy(FAMILY_COLUMN).agg(F.count("*").alias("owners"))
    )
    with materialized(
        _compute_cosine_similarities(owned_families, owner_counts)
    ) as similarities:
        recommendations = materialize(
            _recommend_by_similarity(owned_families, similarities, top_n)
        )
    return recommendations.union(
        _recommend_by_popularity(owned_families, recommendations, owner_counts, top_n)
    )
