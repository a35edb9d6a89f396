"""K-means segmentation of accounts by the share of their lines in each business entity."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.operators.frames import drop_null_rows
from coverdesk.operators.joins import join_aggregates, lookup_join
from coverdesk.operators.ordered import OrderedGroups
from coverdesk.sinks.folders import materialize
from coverdesk.sources.schemas import extend_schema
from coverdesk.sources.tables import CUSTOMER_KEY_COLUMNS

ENTITY_COLUMN = "business_entity_name"
ACCOUNTS_PER_TASK = 50_000


def _build_sparse_features(
    line_counts: DataFrame, entities: DataFrame, entity_count: int
) -> DataFrame:
    """Return each account's `line_count` and a sparse `features` vector of its entity shares."""
    entity_indices = OrderedGroups(entities, [], [ENTITY_COLUMN]).numbered(
        entities.select(ENTITY_COLUMN), "axis"
    )
    by_account = lookup_join(
        line_counts, materialize(entity_indices), [ENTITY_COLUMN]
    ).groupBy(*CUSTOMER_KEY_COLUMNS)
    entries = F.sort_array(F.collect_list(F.struct("axis", "lines"))).alias("entries")
    # This struct matches Spark's sparse vector storage format, so it can be read back as VectorUDT.
    vector = F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(entity_count).alias("size"),
        F.expr("transform(entries.axis, axis -> int(axis - 1)) AS indices"),
        F.expr("transform(entries.lines, lines -> lines / line_count) AS values"),
    )
    account_features = by_account.agg(F.sum("lines").alias("line_count"), entries)
    account_features = account_features.select(
        *CUSTOMER_KEY_COLUMNS, "line_count", vector.alias("features")
    )
    return materialize(
        account_features, extend_schema(account_features.schema, features=VectorUDT())
    )


def _assign_segments(line_counts: DataFrame, segment_count: int) -> DataFrame:
    """Compute each account's `line_count` and k-means `segment` from its line counts per entity."""
    entities = materialize(
        line_counts.groupBy(ENTITY_COLUMN).agg(F.count("*").alias("accounts"))
    )
    [[entity_count, max_accounts_per_entity]] = entities.agg(
        F.count("*"), F.max("accounts")
    ).collect()
    if not entity_count:
        return line_counts.selectExpr(
            *CUSTOMER_KEY_COLUMNS, "lines AS line_count", "0 AS segment"
        )
    # Centroid initialization depends on row order. Partition and sort by account key so that the
    # clustering is reproducible regardless of the input's physical layout.
    account_features = (
        _build_sparse_features(line_counts, entities, entity_count)
        .repartition(
            math.ceil(max_accounts_per_entity / ACCOUNTS_PER_TASK) + 1,
            *CUSTOMER_KEY_COLUMNS,
        )
        .sortWithinPartitions(*CUSTOMER_KEY_COLUMNS)
    )
    model = KMeans(k=segment_count, seed=0, tol=1e-2, predictionCol="segment").fit(
        account_features
    )
    return model.transform(account_features).select(
        *CUSTOMER_KEY_COLUMNS, "line_count", "segment"
    )


def compute_segmented_shares(
    installed_base: DataFrame, segment_count: int
) -> DataFrame:
    """Return the `share` per account and entity, with the account's `line_count` and `segment`."""
    lines = drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS, ENTITY_COLUMN)
    line_counts = materialize(
        lines.groupBy(*CUSTOMER_KEY_COLUMNS, ENTITY_COLUMN).agg(
            F.count("*").alias("lines")
        )
    )
    segmented_counts = join_aggregates(
        line_counts, _assign_segments(line_counts, segment_count), CUSTOMER_KEY_COLUMNS
    )
    return materialize(
        segmented_counts.withColumn("share", F.col("lines") / F.col("line_count"))
    )


def segment_profiles(shares: DataFrame) -> DataFrame:
    """Return each segment's `account_count` and centroid, as one `mean_share` row per entity."""
    segment_sizes = shares.groupBy("segment").agg(
        F.count_distinct(*CUSTOMER_KEY_COLUMNS).alias("account_count")
    )
    share_totals = shares.groupBy("segment", ENTITY_COLUMN).agg(
        F.sum("share").alias("shares")
    )
    mean_share = (F.col("shares") / F.col("account_count")).alias("mean_share")
    return join_aggregates(share_totals, segment_sizes, ["segment"]).select(
        "segment", "account_count", ENTITY_COLUMN, mean_share
    )


def compute_centroid_distances(shares: DataFrame, profiles: DataFrame) -> DataFrame:
    """Return each account's segment and its Euclidean `distance` to the segment centroid."""
    mean_share = F.col("mean_share")
    squared_norms = profiles.groupBy("segment").agg(
        F.sum(mean_share**2).alias("everywhere")
    )
    broadcast_norms = F.broadcast(squared_norms)
    accounts = (
        lookup_join(shares, profiles, ["segment", ENTITY_COLUMN])
        .groupBy(*CUSTOMER_KEY_COLUMNS, "line_count", "segment")
        .agg(
            F.sum((F.col("share") - mean_share) ** 2).alias("gaps"),
            F.sum(mean_share**2).alias("owned"),
        )
    )
    # Entities where the account has no lines have share 0, so each adds its squared mean share.
    missing_entity_terms = F.greatest(F.col("everywhere") - F.col("owned"), F.lit(0.0))
    return accounts.join(broadcast_norms, "segment").select(
        *CUSTOMER_KEY_COLUMNS,
        "line_count",
        "segment",
        F.sqrt(F.col("gaps") + missing_entity_terms).alias("distance"),
    )
