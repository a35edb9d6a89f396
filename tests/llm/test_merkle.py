"""Tests for Merkle tree fingerprints."""

import pytest
from pyspark.sql import functions as F

from coverdesk.llm.merkle import (
    tree_similarity,
    locate_edits,
    build_merkle_tree,
    with_fingerprints,
)
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def test_root_hashes_match_if_and_only_if_texts_match(spark):
    long_text = "\n".join(generate_text(n, 12) for n in range(30_000))
    texts = [
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "a.b",
        "a..b",
        "a.\nb",
        "a\r\nb",
        "\n",
        ".",
    ]
    rows = [
        *enumerate([*texts, long_text, long_text, long_text[:-1] + "?"]),
        *EDGE_CASE_ROWS,
    ]
    fingerprints_df = with_fingerprints(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    pairs = fingerprints_df.select(
        F.hash(F.nvl("text", F.lit(""))), "fingerprint"
    ).collect()
    assert len(pairs) == len(rows)
    distinct_count = len({text or "" for _, text in rows})
    assert (
        len(set(pairs))
        == len({fingerprint for _, fingerprint in pairs})
        == distinct_count
    )


def test_plan_has_no_python_udfs_or_shuffles(spark, capsys):
    with_fingerprints(
        spark.range(3).selectExpr("id AS doc_id", "string(id) AS text")
    ).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Exchange"))


def test_similarity_is_fraction_of_shared_sentences(spark):
    cases = [
        ("A. B. C. D.", "A. B. C. D.", 1),
        ("A. B. C. D.", "A. B. C. X.", 3 / 6),
        ("A.\nB.", "B.\nA.", 2 / 3),
        ("A. B.", "X. Y.", 0),
        (None, "", 1),
        ("", "\n", 0),
    ]
    pairs_df = spark.createDataFrame([case[:2] for case in cases], "a string, b string")
    actual = pairs_df.select(
        tree_similarity(build_merkle_tree(F.col("a")), build_merkle_tree(F.col("b")))
    ).collect()
    assert [value for [value] in actual] == pytest.approx([case[2] for case in cases])


def test_tree_diff_locates_edits(spark):
    lines = [generate_text(n, 15) for n in range(200)]
    edited = [*lines[:20], "inserted", *lines[20:150], "rewritten", *lines[151:]]
    old_rows = [(1, "\n".join(lines)), (2, "same"), (3, "gone"), (None, "a\nb")]
    new_rows = [(1, "\n".join(edited)), (2, "same"), (2, "same"), (None, "a\nc")]
    before_df, after_df = (
        with_fingerprints(make_documents_df(spark, rows))
        for rows in (old_rows, new_rows)
    )
    assert set(locate_edits(before_df, after_df).drop("section").collect()) == {
        (1, "added", 20),
        (1, "removed", 150),
        (1, "added", 151),
        (3, "removed", 0),
        (None, "removed", 1),
        (None, "added", 1),
    }
    section_hashes = [
        {s.hash for s in df.first().tree.sections} for df in (before_df, after_df)
    ]
    assert (
        len(section_hashes[0]) > 15 and len(section_hashes[0] - section_hashes[1]) <= 3
    )


def test_empty_tables(spark):
    empty_df = with_fingerprints(make_documents_df(spark, []))
    assert empty_df.collect() == [] and locate_edits(empty_df, empty_df).collect() == []
