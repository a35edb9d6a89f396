"""Queries that run each corpus operator on a full table, replacing large outputs with digests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.llm import bpe, jaccard_join, neighbours, packing, repeats, sharding
from coverdesk.llm.corpus import read_corpus_table, text_or_empty
from coverdesk.llm.extraction import with_main_text
from coverdesk.llm.learning import is_held_out
from coverdesk.llm.quality import QualityModel, train_quality, with_quality
from coverdesk.llm.tokenizing import tokenizer_path
from coverdesk.llm.toxicity import ToxicityModel, train_toxicity, with_toxicity

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return read_corpus_table(spark, input_dir, "documents").select("doc_id", "text")


def _read_training_labels(
    spark: SparkSession, input_dir: str, label_col: str
) -> DataFrame:
    labels = read_corpus_table(spark, input_dir, "labels")
    return labels.where(~is_held_out()).select(
        "doc_id", F.col(label_col).alias("label")
    )


def toxicity_model(spark: SparkSession, input_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, excluding held-out labels."""
    return train_toxicity(
        _read_documents(spark, input_dir),
        _read_training_labels(spark, input_dir, "toxic"),
    )


def quality_model(spark: SparkSession, input_dir: str) -> QualityModel:
    """Train a quality model on the corpus, excluding held-out labels."""
    labels = _read_training_labels(spark, input_dir, "quality")
    return train_quality(_read_documents(spark, input_dir), labels)


def _select_predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def toxicity_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and held-out flag."""
    scored = with_toxicity(
        _read_documents(spark, input_dir), toxicity_model(spark, input_dir)
    )
    return _select_predictions(scored, TOXICITY_THRESHOLD)


def quality_scores(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return each document's probability of high quality, predicted label and held-out flag."""
    scored = with_quality(
        _read_documents(spark, input_dir), quality_model(spark, input_dir)
    )
    return _select_predictions(scored, QUALITY_THRESHOLD)


def bpe_round_trip(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenizer_file = tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    # to_json produces comma-separated ids without creating a string for each one.
    joined_ids = F.btrim(F.to_json("tokens.ids"), F.lit("[]"))
    return bpe.with_round_trip(
        _read_documents(spark, input_dir), tokenizer_file
    ).select(
        "doc_id",
        F.size("tokens.ids").cast("bigint").alias("n_tokens"),
        F.sha2(joined_ids, 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_classes(
    spark: SparkSession, input_dir: str, *, words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its near-duplicate cluster."""
    return jaccard_join.cluster_near_duplicates(
        _read_documents(spark, input_dir), words, threshold
    )


def embedding_neighbours(
    spark: SparkSession, input_dir: str, *, every: int = 50, count: int = 5
) -> DataFrame:
    """Search all embeddings for the nearest neighbours of those with ids divisible by `every`."""
    vectors = read_corpus_table(spark, input_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % every == 0)
    return neighbours.find_nearest_neighbours(
        neighbours.build_index(vectors), queries, count
    )


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's training sequence and offset, with a CRC-32 of its token ids."""
    tokenizer_file = tokenizer_path(WORD_TOKENIZER, tokenizer_dir)
    pieces = packing.tokenize_into_pieces(docs, tokenizer_file, SEQUENCE_TOKENS)
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces(
    spark: SparkSession, input_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, returning one row per document piece."""
    return build_packing_plan(_read_documents(spark, input_dir), tokenizer_dir)


def texts_without_repeats(
    spark: SparkSession, input_dir: str, *, min_bytes: int = 400
) -> DataFrame:
    """Remove every occurrence of each repeated passage and report per-document removal counts.

    `n_bytes` is the size before removal; null text is treated as empty. The counts and digest are
    byte-exact, while `text` keeps partially repeated characters so it remains valid UTF-8.
    """
    with_spans = repeats.with_repeated_spans(
        _read_documents(spark, input_dir), min_bytes, keep_first=False
    )
    removed_bytes = F.aggregate(
        "spans", F.lit(0), lambda acc, span: acc + span["end"] - span["start"]
    )
    has_repeats = F.size("spans") > 0
    deduplicated = repeats.bytes_outside_spans(
        text_or_empty(), F.col("spans"), whole_characters=True
    )
    return with_spans.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("bigint").alias("n_bytes"),
        removed_bytes.cast("bigint").alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2(repeats.bytes_outside_spans(text_or_empty(), F.col("spans")), 256).alias(
            "kept_sha256"
        ),
        has_repeats.alias("has_repeats"),
        F.when(has_repeats, deduplicated.cast("string"))
        .otherwise(text_or_empty())
        .alias("text"),
    )


def repeated_bytes(
    spark: SparkSession, input_dir: str, *, min_bytes: int = 400
) -> DataFrame:
    """Return each document's repeated byte count and a digest of its remaining bytes."""
    return texts_without_repeats(spark, input_dir, min_bytes=min_bytes).drop(
        "has_repeats", "text"
    )


def balanced_shards(
    spark: SparkSession, input_dir: str, *, shards: int = 16
) -> DataFrame:
    """Assign each document a shard and slot, balancing bytes and co-locating identical texts."""
    doc_metadata = _read_documents(spark, input_dir).select(
        "doc_id",
        sharding.text_size().alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        sharding.text_digest().alias("group"),
    )
    return sharding.with_shards(
        doc_metadata, F.col("size"), F.col("group"), shards=shards
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_texts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    extracted = with_main_text(read_corpus_table(spark, input_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )
