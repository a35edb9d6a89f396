"""Tests that the exact deduplication queries match their brute-force reference SQL."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coverdesk.llm import queries
from coverdesk.reference_sql import load_sql
from tests.comparison import assert_same_table
from tests.llm.samples import generate_text


def generate_boundary_texts() -> list[str | None]:
    """Generate synthetic texts on both sides of the 400-byte and 0.9 similarity thresholds."""
    long = generate_text(1, 200)[:400]
    short = generate_text(2, 200)[:399]
    other = generate_text(3, 200)[:400]
    passages = [
        f"<{long}>",
        f"[{long}{other}]",
        f"{other}|{long}",
        f"<{short}>",
        f"[{short}]",
    ]
    words = [f"x{number}" for number in range(102)]
    similar_texts = [" ".join(words[:count]) for count in (102, 92, 83, 74)]
    return [
        None,
        "",
        " \t",
        "One two",
        "one\vTWO",
        "É",
        "é",
        "你" * 135,
        *passages,
        *similar_texts,
    ]


@pytest.fixture(scope="module")
def corpus_dir(sample_dir, tmp_path_factory):
    sample_texts = pq.read_table(Path(sample_dir, "documents.parquet"))[
        "text"
    ].to_pylist()
    texts = sample_texts + generate_boundary_texts()
    output_dir = tmp_path_factory.mktemp("corpus")
    documents = pa.table({"doc_id": range(len(texts)), "text": texts})
    pq.write_table(documents, output_dir / "documents.parquet")
    return str(output_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_classes,
        queries.repeated_bytes,
        queries.texts_without_repeats,
    ],
)
def test_matches_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(load_sql(query.__name__)).to_arrow_table()
    assert_same_table(query(spark, corpus_dir).toArrow(), expected)
