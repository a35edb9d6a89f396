"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Null and empty texts, null IDs, a duplicate row, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n "),
    (None, "a text without an id"),
    (None, None),
    (9004, "the same row twice"),
    (9004, "the same row twice"),
    (9005, "one id"),
    (9005, "two texts"),
    (-7, "naïve café 你好 🙂\x00"),
]

# Column names that the operators use for output or intermediate results.
CONFLICTING_COLUMNS = (
    "score ids spans tree fingerprint key_id key_variant row document node size region item bin "
    "group shard slot offset label draw anchor start count length"
).split()


def generate_text(seed: int, num_words: int, vocab_size: int = 5000) -> str:
    """Generate sentences of random words."""
    rng = random.Random(seed)
    words = (f"w{rng.randrange(vocab_size)}" for _ in range(num_words))
    return " ".join(word + "." * (rng.random() < 0.1) for word in words)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with at most three partitions."""
    return spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CONFLICTING_COLUMNS`, plus a column with a dot in its name."""
    missing_columns = [
        name for name in (*CONFLICTING_COLUMNS, "odd.name") if name not in df.columns
    ]
    return df.withColumns(dict.fromkeys(missing_columns, F.lit("extra")))
