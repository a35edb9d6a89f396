"""Models that predict line coverage, case resolution time and missing prices."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.lines import is_covered, is_uncovered
from coverdesk.functions.numbers import safe_divide, sum_or_zero
from coverdesk.operators.frames import drop_null_rows, union_all
from coverdesk.operators.joins import lookup_join
from coverdesk.plans.pricing.rules import is_basic_service_eligible
from coverdesk.sinks.folders import Folder, materialize
from coverdesk.sources.tables import CUSTOMER_KEY_COLUMNS

COVERAGE_FEATURES = (
    "product_type",
    "adjusted_category",
    "business_entity_name",
    "sales_level_2",
    "instance_shipped_fiscal_year",
    "ldos_fy",
)
RESOLUTION_FEATURES = (
    "max_severity_int",
    "complexity_descr",
    "initial_problem_code",
    "outage_flag",
    "entry_channel_name",
    "tech_name",
)
MARKUP_FEATURES = ("product_type", "adjusted_category")

# Size of the hashed feature vector. Bounds the model size regardless of feature cardinality.
NUM_HASH_FEATURES = 2**14

# Weight of the global markup when smoothing each product group's markup, in priced lines.
MARKUP_PRIOR_WEIGHT = 5

_TRAINING_PARAMS = {"weightCol": "weight", "regParam": 1e-3, "maxIter": 30, "tol": 1e-4}


def _fit_pipeline(
    estimator: Estimator, training_data: DataFrame, feature_columns: Sequence[str]
) -> PipelineModel:
    """Fit a linear model on hashed categorical features. Null or unseen values have no effect.

    `training_data` is pre-aggregated, with `label` and `weight` columns, so each iteration scans
    the distinct feature combinations instead of the full table. A weak prior on labels 0 and 1
    keeps the fit well defined when the training data is empty or has a single label value.
    """
    labels = training_data.sparkSession.range(2, numPartitions=1).toDF("label")
    prior = labels.withColumn("weight", F.lit(1e-3))
    hasher = FeatureHasher(
        inputCols=list(feature_columns),
        categoricalCols=list(feature_columns),
        outputCol="features",
        numFeatures=NUM_HASH_FEATURES,
    )
    return Pipeline(stages=[hasher, estimator]).fit(
        union_all([materialize(training_data), prior])
    )


def save_and_reload_model(model: PipelineModel, folder: Folder) -> PipelineModel:
    """Save and reload the model, so its scores match those a downstream job would get."""
    folder.replace(model.write())
    return PipelineModel.load(folder.path)


def build_labelled_lines(installed_base: DataFrame) -> DataFrame:
    """Return lines with a customer ID and known coverage status, adding the `covered` label."""
    known_coverage_lines = drop_null_rows(installed_base, "customer_id").where(
        is_covered() | is_uncovered()
    )
    return known_coverage_lines.withColumn("covered", is_covered())


def fit_coverage_model(lines: DataFrame) -> PipelineModel:
    """Fit a logistic regression that predicts coverage from the output of `build_labelled_lines`."""
    label = F.col("covered").cast("double").alias("label")
    training_data = lines.groupBy(*COVERAGE_FEATURES, label).agg(
        F.count("*").alias("weight")
    )
    return _fit_pipeline(
        LogisticRegression(family="binomial", **_TRAINING_PARAMS),
        training_data,
        COVERAGE_FEATURES,
    )


def with_coverage_score(lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `score`, the predicted probability that the line is covered."""
    score = vector_to_array(F.col("probability"))[1].alias("score")
    return model.transform(lines).select(*lines.columns, score)


def estimate_expected_sales(
    installed_base: DataFrame, model: PipelineModel, run_time: datetime
) -> DataFrame:
    """Sum the raw and `score`-weighted service list prices of eligible uncovered lines by account."""
    lines = drop_null_rows(installed_base, *CUSTOMER_KEY_COLUMNS).where(
        is_basic_service_eligible(run_time)
    )
    price = F.col("default_service_list_price_usd")
    return (
        with_coverage_score(lines, model)
        .groupBy(*CUSTOMER_KEY_COLUMNS)
        .agg(
            F.count("*").alias("line_count"),
            sum_or_zero(price).cast("double").alias("service_list_price"),
            sum_or_zero(price * F.col("score")).alias("weighted_usd"),
        )
    )


def fit_resolution_model(incidents: DataFrame) -> PipelineModel:
    """Fit a linear regression on `actual_hours`, log-transformed so that outliers don't dominate."""
    training_data = incidents.groupBy(*RESOLUTION_FEATURES).agg(
        F.avg(F.log1p("actual_hours")).alias("label"), F.count("*").alias("weight")
    )
    return _fit_pipeline(
        LinearRegression(**_TRAINING_PARAMS), training_data, RESOLUTION_FEATURES
    )


def with_predicted_hours(incidents: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_hours`, which is never negative."""
    hours = F.greatest(F.expm1("prediction"), F.lit(0.0)).alias("predicted_hours")
    return model.transform(incidents).select(*incidents.columns, hours)


def with_estimated_price(lines: DataFrame, priced_lines: DataFrame) -> DataFrame:
    """Add `estimated_price`, the service list price times the estimated support upgrade markup.

    The markup is the median over `priced_lines` with the same product type and band, which is
    robust to mistyped prices. Smaller groups are shrunk more strongly towards the global median.
    """
    list_price = F.col("default_service_list_price_usd")
    median_markup = F.percentile_approx(
        safe_divide(F.col("sspt_pricing"), list_price), 0.5
    ).alias("markup")
    markups = materialize(
        priced_lines.groupingSets([MARKUP_FEATURES, ()], *MARKUP_FEATURES).agg(
            median_markup,
            F.count("*").alias("lines"),
            (F.grouping_id() > 0).alias("overall"),
        )
    )
    lines_with_markup = lookup_join(
        lines, markups.where(~F.col("overall")), MARKUP_FEATURES, "left"
    )
    global_markup = F.coalesce(
        markups.where("overall").select("markup").scalar(), F.lit(1.0)
    )
    group_weight = F.col("lines") / (F.col("lines") + MARKUP_PRIOR_WEIGHT)
    smoothed_markup = F.coalesce(
        group_weight * F.col("markup") + (1 - group_weight) * global_markup,
        global_markup,
    )
    return lines_with_markup.select(
        *lines.columns, (list_price * smoothed_markup).alias("estimated_price")
    )
