"""Corpus table schemas and a composite document key that handles duplicate and null ids."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.operators.joins import lookup_join
from coverdesk.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
    "pages": "page_id bigint, url string, html string",
}

# The document key is never null and sorts by id, nulls last. `key_variant` is a hash of the text
# that disambiguates rows sharing an id. Rows with the same id and text count as one document.
DOC_KEY = ("key_id", "key_variant")
DOC_KEY_SCHEMA = "key_id bigint, key_variant int"
NULL_ID = 2**63 - 1


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read one of the corpus tables with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(get_table_path(input_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column, replacing null with an empty string."""
    return F.coalesce(F.col(column), F.lit(""))


def key_columns() -> list[Column]:
    """Derive the `DOC_KEY` columns from `doc_id` and `text`."""
    return [
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NULL_ID)).alias("key_id"),
        F.hash(text_or_empty()).alias("key_variant"),
    ]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `DOC_KEY` columns and `text`, replacing null text with an empty string."""
    return docs.select(*key_columns(), text_or_empty().alias("text"))


def join_on_doc_key(docs: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left join documents to `lookup_df`, which must have at most one row per `DOC_KEY`.

    Added columns are null for unmatched documents and replace existing columns of the same name.
    """
    new_cols = [name for name in lookup_df.columns if name not in DOC_KEY]
    doc_cols = [name for name in docs.columns if name.lower() not in new_cols]
    keyed_df = docs.select(*key_columns(), F.struct("*").alias("document"))
    joined_df = lookup_join(keyed_df, lookup_df, DOC_KEY, "left")
    return joined_df.select(
        *(F.col("document")[name].alias(name) for name in doc_cols), *new_cols
    )
