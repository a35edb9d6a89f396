"""Tests for each corpus pipeline stage. All injected texts, including toxic ones, are synthetic."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from coverdesk.llm.corpus import SCHEMAS, read_corpus_table
from coverdesk.sinks.folders import materialize
from tests.llm.samples import EDGE_CASE_ROWS, with_conflicting_columns


def make_corpus_df(spark, rows):
    corpus_rows = [
        (doc_id, text, None, "web", text and len(text) or None) for doc_id, text in rows
    ]
    return spark.createDataFrame(corpus_rows, SCHEMAS["documents"]).coalesce(2)


@pytest.fixture(scope="module")
def clean_texts(spark, sample_dir):
    labels_df = read_corpus_table(spark, sample_dir, "labels").where(
        "quality = 1 AND toxic = 0"
    )
    docs_df = read_corpus_table(spark, sample_dir, "documents").join(
        labels_df, "doc_id"
    )
    longest_df = (
        docs_df.groupBy("lang").agg(F.max_by("text", "n_chars")).orderBy("lang")
    )
    return [text[:3000] for _, text in longest_df.collect()]


def test_each_stage_removes_only_targeted_content(spark, sample_dir, clean_texts):
    first, second, third, fourth = clean_texts
    passage = " ".join(second.split(" ")[100:160])
    rows = [
        (1, first),
        (2, second),
        (3, f"{fourth} stupid worthless idiot"),
        (4, " ".join(f"{word}###" for word in fourth.split())),
        (5, first),
        (6, first.replace(" ", " changed ", 2)),
        (7, f"{third}\n{passage}"),
    ]
    docs_df, retained_ids = make_corpus_df(spark, rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        assert docs_df.dtypes == make_corpus_df(spark, []).dtypes
        retained_ids[name] = sorted(row.doc_id for row in docs_df.collect())
    assert list(retained_ids.values()) == [
        [1, 2, 4, 5, 6, 7],
        [1, 2, 5, 6, 7],
        [1, 2, 7],
        [1, 2, 7],
    ]
    assert sorted(docs_df.select("doc_id", "text", "n_chars").collect()) == [
        (doc_id, text, len(text)) for doc_id, text in [*rows[:2], (7, f"{third}\n")]
    ]


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_empty_input(spark, small_dir, name, stage):
    docs_df = with_conflicting_columns(make_corpus_df(spark, EDGE_CASE_ROWS))
    result_df = stage(spark, docs_df, small_dir)
    output_ids = Counter(row.doc_id for row in result_df.collect())
    input_ids = Counter(i for i, _ in EDGE_CASE_ROWS)
    assert name == "packing" or result_df.columns == docs_df.columns
    if name == "quality":
        assert output_ids <= input_ids - Counter([9001, 9002, None])
    else:
        assert output_ids == input_ids - Counter(
            [9004] if name == "near_duplicates" else []
        )
    assert stage(spark, make_corpus_df(spark, []), small_dir).collect() == []


def test_full_pipeline_packs_only_clean_documents(spark, sample_dir):
    packed_df = (
        corpus_pipeline.run(spark, sample_dir)
        .where("piece = 0")
        .select("doc_id", "piece")
    )
    labelled_df = read_corpus_table(spark, sample_dir, "labels").join(
        packed_df, "doc_id", "left"
    )
    is_clean = F.expr("quality = 1 AND toxic = 0")
    retention_df = labelled_df.groupBy(is_clean).agg(F.count("piece") / F.count("*"))
    retention_rates = dict(retention_df.collect())
    assert retention_rates[True] > 0.8 and retention_rates[False] < 0.03
