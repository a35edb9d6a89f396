"""Entry points that train a model and apply it.

Most predictive jobs exclude a holdout set from training and include it in their output, so the
output can be used to evaluate the model.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.defaults import RUN_TIME
from coverdesk.operators.frames import cast_decimals_to_double, drop_null_rows
from coverdesk.plans.cases.incidents import get_latest_incidents, resolution_hours
from coverdesk.plans.models import predictions, recommendations, segments
from coverdesk.sinks.folders import resolve_output_folder
from coverdesk.sources.tables import CUSTOMER_KEY_COLUMNS, read_table

# Customers whose ID ends in one of these digits (about 20%) form the holdout set. Splitting by
# customer prevents leakage between the training and test data.
HOLDOUT_ID_SUFFIXES = ("3", "8")


def _is_holdout(id_suffixes: Sequence[str] = HOLDOUT_ID_SUFFIXES) -> Column:
    return F.right("customer_id", F.lit(1)).isin(list(id_suffixes))


def coverage_propensity(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Train the coverage propensity model and score the holdout customers' lines."""
    lines = predictions.build_labelled_lines(
        read_table(spark, input_dir, "installed_base")
    )
    lines = lines.select(
        *CUSTOMER_KEY_COLUMNS, "product_id", *predictions.COVERAGE_FEATURES, "covered"
    )
    model = predictions.save_and_reload_model(
        predictions.fit_coverage_model(lines.where(~_is_holdout())),
        resolve_output_folder(spark, output_dir) / "models" / "coverage_propensity",
    )
    return predictions.with_coverage_score(lines.where(_is_holdout()), model)


def likely_coverage_sales(
    spark: SparkSession, input_dir: str, *, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Estimate sales per account, weighting eligible uncovered lines by coverage probability."""
    lines = read_table(spark, input_dir, "installed_base")
    model = predictions.fit_coverage_model(predictions.build_labelled_lines(lines))
    return predictions.estimate_expected_sales(lines, model, run_time)


def case_resolution_model(
    spark: SparkSession, input_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Predict resolution hours for unlabelled incidents and a 20% holdout of labelled ones."""
    cases = read_table(spark, input_dir, "support_cases")
    hours = resolution_hours().alias("actual_hours")
    incidents = get_latest_incidents(cases, *predictions.RESOLUTION_FEATURES, hours)
    is_training = F.isnotnull("actual_hours") & (F.col("incident_id") % 5 != 0)
    model = predictions.save_and_reload_model(
        predictions.fit_resolution_model(incidents.where(is_training)),
        resolve_output_folder(spark, output_dir) / "models" / "case_resolution",
    )
    scored_incidents = predictions.with_predicted_hours(
        incidents.where(~is_training), model
    )
    return scored_incidents.select("incident_id", "actual_hours", "predicted_hours")


def missing_price_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate support upgrade prices for unpriced lines and holdout products (IDs ending in 'A')."""
    lines = drop_null_rows(read_table(spark, input_dir, "installed_base"), "product_id")
    lines = lines.where("default_service_list_price_usd > 0")
    is_holdout = F.col("product_id").endswith("A")
    estimates = predictions.with_estimated_price(
        lines.where(F.isnull("sspt_pricing") | is_holdout),
        priced_lines=lines.where((F.col("sspt_pricing") > 0) & ~is_holdout),
    )
    price_columns = "default_service_list_price_usd", "sspt_pricing", "estimated_price"
    return cast_decimals_to_double(
        estimates.select(*CUSTOMER_KEY_COLUMNS, "product_id", *price_columns)
    )


def account_segments(
    spark: SparkSession,
    input_dir: str,
    *,
    output_dir: str | None = None,
    segment_count: int = 6,
) -> DataFrame:
    """Cluster accounts by business entity shares, and write each segment's size and centroid."""
    shares = segments.compute_segmented_shares(
        read_table(spark, input_dir, "installed_base"), segment_count
    )
    profiles = segments.segment_profiles(shares)
    profiles_folder = resolve_output_folder(spark, output_dir) / "segment_profiles"
    profiles_folder.replace(profiles.write.format("parquet"))
    return segments.compute_centroid_distances(
        shares, profiles_folder.read(profiles.schema)
    )


def family_recommendations(
    spark: SparkSession,
    input_dir: str,
    *,
    places: int = 5,
    held_out_endings: Sequence[str] = HOLDOUT_ID_SUFFIXES,
) -> DataFrame:
    """Recommend the top `places` unowned product families per account by collaborative filtering.

    Accounts whose ID ends in one of `held_out_endings` have one family held out for leave-one-out
    evaluation. Pass an empty sequence to disable the holdout and use all owned families.
    """
    owned_families = recommendations.get_owned_families(
        read_table(spark, input_dir, "installed_base")
    )
    training_data = recommendations.hold_out_one_family(
        owned_families, _is_holdout(held_out_endings)
    )
    return recommendations.recommend_families(training_data, places)
