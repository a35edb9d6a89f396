"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output, and the input directory, which holds the
labelled documents used to train the two classifiers. All stages except the last preserve their
input columns, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.llm import queries
from coverdesk.llm.corpus import read_corpus_table
from coverdesk.llm.jaccard_join import drop_near_duplicates
from coverdesk.llm.quality import with_quality
from coverdesk.llm.repeats import remove_repeats
from coverdesk.llm.toxicity import with_toxicity
from coverdesk.sinks.folders import materialize, release_materialized

# About 50 words, assuming four letters plus a space per word.
MIN_REPEAT_BYTES = 250


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    return docs.select("text", F.struct("*").alias("row"))


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop likely toxic documents. Rows are scored independently; null text is treated as empty."""
    scored_df = with_toxicity(
        _wrap_rows_in_struct(docs), queries.toxicity_model(spark, sf_dir)
    )
    return scored_df.where(F.col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents below the quality threshold, including those with null or empty text."""
    scored_df = with_quality(
        _wrap_rows_in_struct(docs), queries.quality_model(spark, sf_dir)
    )
    return scored_df.where(F.col("score") >= queries.QUALITY_THRESHOLD).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate group, by lowest id. Texts with no words are retained."""
    return drop_near_duplicates(docs, words=5, threshold=0.8)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate long passages, keeping the first occurrence. Rows left empty are retained."""
    return remove_repeats(docs, MIN_REPEAT_BYTES).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's chunks into training sequences. Null or empty text yields only the EOS id."""
    return queries.build_packing_plan(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each as Parquet in the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        previous_df = docs
        docs = materialize(stage(spark, docs, sf_dir))
        if stage_index:
            release_materialized(previous_df)
    return docs
