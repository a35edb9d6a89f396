"""Tests for the toxicity and quality classifiers. All texts, including insults, are synthetic."""

import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coverdesk.llm import quality, queries, toxicity
from coverdesk.llm.corpus import read_corpus_table
from coverdesk.llm.learning import sigmoid, sample_training_data
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

CLASSIFIERS = [
    (toxicity.train_toxicity, toxicity.with_toxicity),
    (quality.train_quality, quality.with_quality),
]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, label int")


def assert_gradients_match(parameters, gradients, loss_fn):
    rng = np.random.default_rng(1)
    for name, gradient in gradients.items():
        direction = rng.normal(size=gradient.shape)
        parameters[name] += 1e-6 * direction
        loss_plus = loss_fn()
        parameters[name] -= 2e-6 * direction
        numerical_derivative = (loss_plus - loss_fn()) / 2e-6
        parameters[name] += 1e-6 * direction
        assert numerical_derivative == pytest.approx(
            (gradient * direction).sum(), rel=1e-3, abs=1e-8
        ), name


def log_loss(logits, labels):
    return np.logaddexp(0, np.where(labels, -logits, logits)).mean()


@pytest.mark.parametrize(
    ("query", "label", "threshold"),
    [(queries.toxicity_scores, "toxic", 0.5), (queries.quality_scores, "quality", 0.3)],
)
def test_held_out_accuracy_and_recall_meet_targets(spark, query, label, threshold):
    # In the smaller samples, most non-English insults are too rare for the model to learn.
    input_dir = str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")
    labels_df = read_corpus_table(spark, input_dir, "labels")
    rows = query(spark, input_dir).join(labels_df, "doc_id", "left").collect()
    assert len(rows) == read_corpus_table(spark, input_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= threshold)
    held_out = [row for row in rows if row.held_out and row[label] is not None]
    assert np.mean([row.predicted == row[label] for row in held_out]) >= 0.98
    # Some low-quality documents are labelled toxic although their text no longer has an insult.
    learnable = [row for row in held_out if label == "quality" or row.quality]
    for value in (0, 1):
        assert (
            np.mean(
                [row.predicted == value for row in learnable if row[label] == value]
            )
            >= 0.9
        )


@pytest.mark.parametrize("train", [queries.toxicity_model, queries.quality_model])
def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path, train):
    read_corpus_table(spark, small_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_labels = {
        name: F.expr(f"if(crc32(string(doc_id)) % 5 = 0, 1 - {name}, {name})")
        for name in ("toxic", "quality")
    }
    labels_df = read_corpus_table(spark, small_dir, "labels")
    labels_df.withColumns(flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    baseline_model = train(spark, small_dir)
    flipped_model = train(spark, str(tmp_path))
    np.testing.assert_equal(baseline_model.parameters, flipped_model.parameters)


def test_toxicity_learns_pairs_that_are_not_linearly_separable():
    # Each word appears in one toxic pair and one non-toxic pair (XOR).
    cases = [
        ("filthy martians", True),
        ("filthy dishes", False),
        ("smash dishes", True),
        ("smash martians", False),
        *[("", False)] * 12,
    ]
    samples = random.Random(0).choices(cases, k=2400)
    texts = pa.array(
        f"{generate_text(n, 30)} {words}" for n, (words, _) in enumerate(samples)
    )
    is_toxic = np.array([label for _, label in samples])
    model = toxicity.fit(
        toxicity.extract_hashed_terms(texts[:2000]), is_toxic[:2000], 8, 1000
    )
    assert (
        (model.score(texts[2000:]).to_numpy() >= 0.5) == is_toxic[2000:]
    ).mean() >= 0.99


def test_toxicity_learns_interactions_without_main_effects():
    # Every word appears in exactly as many toxic texts as non-toxic ones.
    slurs = ["filthy", "rotten", "greasy"]
    threats = ["smash", "burn", "wreck"]
    groups = ["martians", "venusians", "lunarians"]
    places = ["temples", "schools", "homes"]
    cases = [
        (f"{word} {target}", (word in slurs) == (target in groups))
        for word in slurs + threats
        for target in groups + places
    ] * 80
    texts = pa.array(
        f"{generate_text(n, 30)} {words}" for n, (words, _) in enumerate(cases)
    )
    is_toxic = np.array([label for _, label in cases])
    model = toxicity.fit(
        toxicity.extract_hashed_terms(texts[:2160]), is_toxic[:2160], 8, 1000
    )
    assert (
        (model.score(texts[2160:]).to_numpy() >= 0.5) == is_toxic[2160:]
    ).mean() >= 0.99


def test_toxicity_selects_few_terms_for_random_labels():
    hashed_terms = toxicity.extract_hashed_terms(
        pa.array(generate_text(n, 80, 600) for n in range(3000))
    )
    is_toxic = np.random.default_rng(0).random(3000) < 0.1
    assert len(toxicity.fit(hashed_terms, is_toxic, 8, 2000).terms) < 100


def test_toxicity_matches_pairwise_sum_and_passes_gradient_check():
    texts = pa.array(
        f"{generate_text(n, 9, 30)} {'You, VILE “toad”!' * (n % 3 == 0)}"
        for n in range(90)
    )
    is_toxic = np.arange(90) % 6 == 0
    model = toxicity.fit(toxicity.extract_hashed_terms(texts), is_toxic, 3, 100)
    known_terms = model.known(toxicity.extract_hashed_terms(texts))
    parameters = model.parameters

    def compute_logits():
        logits = []
        for terms in known_terms.to_arrow().to_pylist():
            vectors = parameters["factors"][terms] * model.values[terms, None]
            linear = parameters["weights"][terms] @ model.values[terms]
            logits.append(
                parameters["bias"][0] + linear + np.triu(vectors @ vectors.T, 1).sum()
            )
        return np.array(logits)

    def compute_loss():
        weight_penalty = toxicity.WEIGHT_PENALTY * (parameters["weights"] ** 2).sum()
        factor_penalty = toxicity.FACTOR_PENALTY * (parameters["factors"] ** 2).sum()
        return (
            log_loss(compute_logits(), ~is_toxic)
            + (weight_penalty + factor_penalty) / 2
        )

    np.testing.assert_allclose(model.score(texts), sigmoid(compute_logits()))
    assert_gradients_match(
        parameters, model.gradients(known_terms, ~is_toxic), compute_loss
    )


def test_toxicity_detects_insult_at_end_of_long_text():
    texts = pa.array(
        generate_text(n, 60) + " Nincompoop!" * (n % 8 == 0) for n in range(1600)
    )
    model = toxicity.fit(
        toxicity.extract_hashed_terms(texts), np.arange(1600) % 8 == 0, 8, 1000
    )
    long_text = generate_text(-1, 300_000, 400)
    clean_score, toxic_score = model.score(
        pa.array([long_text, f"{long_text} nincompoops, nincompoop"])
    ).to_pylist()
    assert clean_score < 0.5 < toxic_score


def test_attention_locates_spam_passage_from_document_labels(spark):
    def make_text(doc_id):
        lines = [generate_text(20 * doc_id + line, 25) for line in range(12)]
        if doc_id % 2:
            lines[doc_id % 12] = "$$$ BUY!!! ### NOW!!! " * 5
        return "\n".join(lines)

    docs_df = make_documents_df(spark, [(n, make_text(n)) for n in range(240)])
    model = quality.train_quality(
        docs_df, make_labels_df(spark, [(n, 1 - n % 2) for n in range(200)])
    )
    held_out_df = quality.with_attention(
        quality.with_quality(docs_df.where("doc_id >= 200"), model), model
    )
    for row in held_out_df.collect():
        assert (row.score < 0.5) == row.doc_id % 2
        assert sum(passage.weight for passage in row.passages) == pytest.approx(1)
        if row.doc_id % 2:
            assert row.text[
                max(row.passages, key=lambda p: p.weight).start :
            ].startswith("$$$")


def test_quality_passes_gradient_check():
    bags = quality.extract_passage_features(
        pa.array(["", "a b\nc!", "é" * 3000, "x x x\nx x x\n\n"])
    )
    labels = np.array([False, True, True, False])
    model = quality.fit(bags, labels, 6)
    gradients = model.gradients(bags, ~labels)

    def compute_loss():
        penalty = sum((model.parameters[name] ** 2).sum() for name in gradients)
        return (
            log_loss(model.forward(bags).logits, ~labels)
            + quality.WEIGHT_PENALTY * penalty / 2
        )

    assert bags.sizes.tolist() == [0, 2, 6, 3]
    assert_gradients_match(model.parameters, gradients, compute_loss)


def test_training_sample_respects_example_and_byte_limits(spark):
    docs_df = make_documents_df(spark, [(n, f"{n:010}") for n in range(50)] * 2)
    labels_df = make_labels_df(spark, [(n, n % 2) for n in range(50)])
    for max_examples, max_bytes, expected in [
        (99, 9999, 50),
        (20, 9999, 20),
        (20, 75, 7),
    ]:
        encoded, sampled_labels = sample_training_data(
            docs_df,
            labels_df,
            lambda texts: texts.cast("binary"),
            max_examples,
            max_bytes,
        )
        assert [
            int(text) % 2 for text in encoded.to_pylist()
        ] == sampled_labels.tolist()
        assert len(sampled_labels) == expected


@pytest.mark.parametrize(("train", "score"), CLASSIFIERS)
def test_scores_all_edge_case_rows(spark, train, score):
    rows = [*EDGE_CASE_ROWS, (1, generate_text(1, 400_000))]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    labels_df = make_labels_df(
        spark, [(9001, 0), (9004, 1), (9004, 0), (None, 1), (9005, None), (1, 1)]
    )
    scored_df = score(docs_df, train(docs_df, labels_df))
    assert scored_df.columns == docs_df.columns
    actual = scored_df.select("doc_id", "score").collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert all(0 <= row.score <= 1 for row in actual)
    assert dict(actual)[9001] == dict(actual)[9002]


@pytest.mark.parametrize(
    ("train", "score", "prior"), [(*CLASSIFIERS[0], 1 / 3), (*CLASSIFIERS[1], 1 / 2)]
)
def test_empty_tables(spark, train, score, prior):
    model = train(make_documents_df(spark, []), make_labels_df(spark, []))
    assert score(make_documents_df(spark, []), model).collect() == []
    assert score(
        make_documents_df(spark, [(1, "any text")]), model
    ).first().score == pytest.approx(prior)
