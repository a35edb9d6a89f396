"""Tests for model accuracy on held-out data and behaviour on edge-case input."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from coverdesk.plans.models import predictions, queries, recommendations
from coverdesk.sources.tables import CUSTOMER_KEY_COLUMNS, read_table, get_table_path
from tests.builders import (
    make_support_case,
    make_asset_line,
    collect_sorted_rows,
    read_stored_rows,
)
from tests.running import NO_BROADCAST_CONF, count_shuffled_rows


def to_pandas(df):
    return df.toArrow().to_pandas()


def roc_auc(scores, labels):
    num_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2
    return u_statistic / (num_positives * (~labels).sum())


def test_coverage_propensity_outperforms_product_type_baseline(
    spark, sample_dir, inputs, output
):
    scored_pdf = to_pandas(
        queries.coverage_propensity(spark, sample_dir, output_dir=output.path)
    )
    lines_pdf = pd.read_parquet(get_table_path(sample_dir, "installed_base")).dropna(
        subset="customer_id"
    )
    lines_pdf = lines_pdf[lines_pdf.coverage.isin(["COVERED", "NOT COVERED"])]
    train_pdf = lines_pdf[~lines_pdf.customer_id.str.endswith(("3", "8"))]
    coverage_rates = (
        (train_pdf.coverage == "COVERED")
        .groupby(train_pdf.product_type.fillna("?"))
        .mean()
    )
    baseline_auc = roc_auc(
        scored_pdf.product_type.fillna("?").map(coverage_rates), scored_pdf.covered
    )
    assert (
        len(scored_pdf) == len(lines_pdf) - len(train_pdf)
        and scored_pdf.score.between(0, 1).all()
    )
    assert roc_auc(scored_pdf.score, scored_pdf.covered) >= baseline_auc + 0.02

    model = PipelineModel.load((output / "models" / "coverage_propensity").path)
    input_dir = inputs(installed_base=[{}, {"product_type": "NEW"}])
    unseen_df = read_table(spark, input_dir, "installed_base")
    assert (
        to_pandas(predictions.with_coverage_score(unseen_df, model))
        .score.between(0, 1)
        .all()
    )


def test_likely_sales_favour_products_with_high_coverage_rates(spark, inputs):
    def make_uncovered_line(customer_id, product_type, price=100):
        fields = {"product_type": product_type, "default_service_list_price_usd": price}
        return make_asset_line(customer_id, coverage="NOT COVERED", **fields)

    other_lines = [
        make_asset_line("9", product_type="CHASSIS"),
        make_uncovered_line("9", "FAN", None),
    ] * 20
    lines = [
        make_uncovered_line("1", "CHASSIS"),
        make_uncovered_line("1", "CABLE"),
        make_uncovered_line("2", "FAN"),
        {},
    ]
    sales_df = queries.likely_coverage_sales(
        spark, inputs(installed_base=other_lines + lines)
    )
    assert collect_sorted_rows(sales_df) == [
        ("1", "SAV", 1, 100.0, pytest.approx(100 * 20 / 21, abs=2)),
        ("2", "SAV", 1, 100.0, pytest.approx(0, abs=2)),
        ("9", "SAV", 20, 0.0, 0.0),
    ]


def test_case_resolution_model_outperforms_mean_baseline(spark, sample_dir):
    predictions_pdf = to_pandas(queries.case_resolution_model(spark, sample_dir))
    cases_pdf = pd.read_parquet(get_table_path(sample_dir, "support_cases"))
    incidents_pdf = cases_pdf.sort_values(
        ["data_extracted_date", "flag"], ascending=[False, True]
    )
    incidents_pdf = incidents_pdf.drop_duplicates("incident_id")
    train_mask = (incidents_pdf.final_time_to_resolution >= 0) & (
        incidents_pdf.incident_id % 5 > 0
    )
    train_pdf = incidents_pdf[train_mask]
    assert sorted(predictions_pdf.incident_id) == sorted(
        incidents_pdf[~train_mask].incident_id
    )
    assert (predictions_pdf.predicted_hours >= 0).all()
    y_true = np.log1p(predictions_pdf.actual_hours)
    y_pred = np.log1p(predictions_pdf.predicted_hours)
    train_mean = np.log1p(train_pdf.final_time_to_resolution).mean()
    assert ((y_true - y_pred) ** 2).mean() <= 0.8**2 * (
        (y_true - train_mean) ** 2
    ).mean()


def test_most_estimated_prices_are_within_ten_percent(spark, sample_dir):
    estimates_pdf = to_pandas(queries.missing_price_model(spark, sample_dir))
    labelled_pdf = estimates_pdf[estimates_pdf.sspt_pricing > 0]
    assert len(labelled_pdf) >= 100 and labelled_pdf.product_id.str.endswith("A").all()
    assert (estimates_pdf.estimated_price > 0).all()
    assert (
        (labelled_pdf.estimated_price / labelled_pdf.sspt_pricing - 1).abs() <= 0.1
    ).mean() >= 0.5


def test_models_handle_empty_training_data(spark, inputs):
    held_out_line = make_asset_line(
        "13", product_id="A", default_service_list_price_usd=4, sspt_pricing=99
    )
    cases = [make_support_case(5, final_time_to_resolution=9.0)]
    input_dir = inputs(installed_base=[held_out_line], support_cases=cases)
    assert collect_sorted_rows(
        queries.coverage_propensity(spark, input_dir), "score"
    ) == [(pytest.approx(0.5),)]
    assert collect_sorted_rows(
        queries.missing_price_model(spark, input_dir), "estimated_price"
    ) == [(4.0,)]
    [(_, _, hours)] = collect_sorted_rows(
        queries.case_resolution_model(spark, input_dir)
    )
    assert 0 <= hours < 1
    assert collect_sorted_rows(queries.account_segments(spark, input_dir)) == []
    assert collect_sorted_rows(queries.family_recommendations(spark, input_dir)) == []


def test_predictions_stay_in_range_on_dirty_data(spark, rough_dir):
    scores = to_pandas(queries.coverage_propensity(spark, rough_dir)).score
    hours = to_pandas(queries.case_resolution_model(spark, rough_dir)).predicted_hours
    prices = to_pandas(queries.missing_price_model(spark, rough_dir)).estimated_price
    assert min(map(len, (scores, hours, prices))) > 0
    assert scores.between(0, 1).all()
    assert hours.between(0, np.inf, inclusive="left").all()
    assert prices.between(0, np.inf, inclusive="neither").all()


def test_segments_have_low_inertia_exact_distances_and_ignore_row_order(
    spark, sample_dir, inputs, output
):
    segments_df = queries.account_segments(spark, sample_dir, output_dir=output.path)
    lines_pdf = pd.read_parquet(get_table_path(sample_dir, "installed_base"))
    account_keys = [lines_pdf[name] for name in CUSTOMER_KEY_COLUMNS]
    entity_shares = pd.crosstab(
        account_keys, lines_pdf.business_entity_name, normalize="index"
    )
    result_pdf = (
        to_pandas(segments_df).set_index(list(CUSTOMER_KEY_COLUMNS)).sort_index()
    )
    assert result_pdf.index.equals(entity_shares.index) and set(
        result_pdf.segment
    ) <= set(range(6))
    centroid_offsets = entity_shares - entity_shares.groupby(
        result_pdf.segment
    ).transform("mean")
    np.testing.assert_allclose(
        result_pdf.distance, np.linalg.norm(centroid_offsets, axis=1), atol=1e-7
    )
    assert (result_pdf.distance**2).sum() <= 0.55 * (
        (entity_shares - entity_shares.mean()) ** 2
    ).sum().sum()
    segment_sizes = dict(
        collect_sorted_rows(
            (output / "segment_profiles").read(), "segment", "account_count"
        )
    )
    assert segment_sizes == Counter(result_pdf.segment)

    reversed_dir = inputs(
        installed_base=read_stored_rows(sample_dir, "installed_base")[::-1]
    )
    rerun_df = queries.account_segments(spark, reversed_dir)
    assert collect_sorted_rows(rerun_df.drop("distance")) == collect_sorted_rows(
        segments_df.drop("distance")
    )


def test_accounts_with_equal_entity_shares_get_same_segment(spark, inputs):
    lines = [
        make_asset_line(customer_id, business_entity_name="Routing")
        for customer_id in "112"
    ]
    segments_df = queries.account_segments(spark, inputs(installed_base=lines))
    assert collect_sorted_rows(segments_df) == [
        ("1", "SAV", 2, 0, 0.0),
        ("2", "SAV", 1, 0, 0.0),
    ]


def test_each_entity_is_a_separate_feature(spark, inputs):
    # All accounts have a small share of 90 common entities; only four rare ones distinguish them.
    common_entities = [f"common {n}" for n in range(90)]
    lines = [
        make_asset_line(str(account), business_entity_name=entity)
        for account in range(120)
        for entity in common_entities + [f"rare {account % 4}"] * 60
    ]
    actual = collect_sorted_rows(
        queries.account_segments(spark, inputs(installed_base=lines))
    )
    assert (
        len({(int(row[0]) % 4, row[3]) for row in actual})
        == len({row[3] for row in actual})
        == 4
    )
    assert max(row[4] for row in actual) < 1e-6


def test_price_model_learns_markup_for_minority_product_types(spark, inputs):
    def make_line(product_type, price, product_id="P"):
        prices = {"default_service_list_price_usd": 100, "sspt_pricing": price}
        return make_asset_line(
            product_type,
            product_id=product_id,
            product_type=product_type,
            adjusted_category="Mid",
            **prices,
        )

    lines = (
        [make_line("big", 120)] * 3000
        + [make_line("small", 200)] * 200
        + [make_line("tiny", 900)]
    )
    lines += [
        make_line(product_type, None)
        for product_type in ("big", "small", "tiny", "unseen")
    ]
    estimates_df = queries.missing_price_model(spark, inputs(installed_base=lines))
    expected = {"big": 120, "small": 198, "tiny": 250, "unseen": 120}
    actual = dict(collect_sorted_rows(estimates_df, "customer_id", "estimated_price"))
    assert actual == pytest.approx(expected, abs=1)


def test_recommendations_recover_held_out_families_in_large_catalog(spark, inputs):
    lines = [
        make_asset_line(f"{bundle}{suffix}", product_family=f"{bundle}-{member}")
        for bundle in range(400)
        for suffix in "0138"
        for member in range(5)
    ]
    recommended_df = queries.family_recommendations(spark, inputs(installed_base=lines))
    top_families = dict(
        collect_sorted_rows(
            recommended_df.where("place = 1 AND score > 0"),
            "customer_id",
            "product_family",
        )
    )
    assert len(top_families) == 800 and recommended_df.count() == 1600 * 5
    assert all(
        family.startswith(f"{customer_id[:-1]}-")
        for customer_id, family in top_families.items()
    )


def test_recommendation_hit_rate_exceeds_popularity_baseline(spark, sample_dir):
    train_families, held_out = defaultdict(set), {}
    for row in read_stored_rows(sample_dir, "installed_base"):
        if None not in (
            row["customer_id"],
            row["account_identifier"],
            row["product_family"],
        ):
            train_families[row["customer_id"], row["account_identifier"]].add(
                row["product_family"]
            )
    for (customer_id, id_type), families in train_families.items():
        if len(families) >= 3 and customer_id.endswith(("3", "8")):
            family_by_hash = {
                hashlib.md5((customer_id + name).encode()).hexdigest(): name
                for name in families
            }
            held_out[customer_id, id_type] = family_by_hash[min(family_by_hash)]
            families.remove(held_out[customer_id, id_type])

    recommended = defaultdict(dict)
    for customer_id, id_type, _, family, score in collect_sorted_rows(
        queries.family_recommendations(spark, sample_dir)
    ):
        recommended[customer_id, id_type][family] = score
    assert recommended.keys() == train_families.keys()
    for account, scores in recommended.items():
        assert len(scores) == 5 and not train_families[account] & scores.keys()
        assert list(scores.values()) == sorted(scores.values(), reverse=True)

    account_counts = Counter(
        family for families in train_families.values() for family in families
    )
    popular = sorted(
        account_counts, key=lambda family: (-account_counts[family], family)
    )
    baseline_hits = sum(
        f in [p for p in popular if p not in train_families[a]][:5]
        for a, f in held_out.items()
    )
    hits = sum(family in recommended[account] for account, family in held_out.items())
    assert len(held_out) >= 50 and hits >= max(1.5 * baseline_hits, len(held_out) / 4)


def test_owned_families_are_recommended_only_to_held_out_accounts(spark, inputs):
    lines = [
        make_asset_line(customer_id, product_family=family)
        for customer_id in "13"
        for family in "abc"
    ]
    input_dir = inputs(installed_base=lines)
    assert collect_sorted_rows(
        queries.family_recommendations(spark, input_dir), "customer_id"
    ) == [("3",)]
    assert (
        collect_sorted_rows(
            queries.family_recommendations(spark, input_dir, held_out_endings=[])
        )
        == []
    )


def test_recommends_all_unowned_families_when_within_limit(spark, inputs):
    families = {"1": "abcd", "2": "abc", "3": "ab", "4": "a"}
    lines = [
        make_asset_line(customer_id, product_family=family)
        for customer_id in families
        for family in families[customer_id]
    ]
    input_dir = inputs(installed_base=lines)
    owned_df = recommendations.get_owned_families(
        read_table(spark, input_dir, "installed_base")
    )
    recommended_df = recommendations.recommend_families(owned_df, 2)
    expected = [
        ("2", 1, "d"),
        ("3", 1, "c"),
        ("3", 2, "d"),
        ("4", 1, "b"),
        ("4", 2, "c"),
    ]
    assert (
        collect_sorted_rows(recommended_df, "customer_id", "place", "product_family")
        == expected
    )


def test_recommendation_scores_are_summed_without_being_shuffled(spark, configure):
    num_accounts, num_families, results = 2000, 60, []
    owned_df = spark.range(0, 3 * num_accounts, 1, 1).selectExpr(
        "string(id DIV 3) AS customer_id",
        "'GU' AS account_identifier",
        f"string(pmod(hash(id), {num_families})) AS product_family",
    )

    def collect_recommendations():
        results.append(
            collect_sorted_rows(
                recommendations.recommend_families(owned_df.distinct(), 2)
            )
        )

    assert (
        0
        < count_shuffled_rows(spark, collect_recommendations)
        < num_accounts * num_families / 2
    )
    configure(NO_BROADCAST_CONF)
    collect_recommendations()
    assert len(results[0]) == 2 * num_accounts and results[0] == results[1]
