"""A Bloom filter on join keys, used to drop unmatched rows before the shuffle."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coverdesk.sinks.folders import materialize

FILTER_BYTES_CONF = "spark.coverdesk.filterBytes"
DEFAULT_FILTER_BYTES = 64 * 1024 * 1024

# Each key sets four bits in one 64-bit word. The false positive rate is under 1% at _KEYS_PER_WORD
# and over 50% at _MAX_KEYS_PER_WORD, where the filter is no longer worth its cost.
_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_KEYS_PER_WORD = 32
_WORDS_PER_ROW = 64


def filter_size_in_words(spark: SparkSession, key_count: int) -> int:
    """Return the filter size in words, capped by `FILTER_BYTES_CONF`, or 0 if it would not help."""
    max_words = int(spark.conf.get(FILTER_BYTES_CONF, str(DEFAULT_FILTER_BYTES))) // 8
    words = min(key_count // _KEYS_PER_WORD + 1, max_words)
    return words if key_count <= _MAX_KEYS_PER_WORD * words else 0


class KeyBloomFilter:
    """A blocked Bloom filter of `words` 64-bit words. Only the bit array is broadcast."""

    def __init__(self, df: DataFrame, keys: Sequence[str], words: int) -> None:
        self._types = df.select(*keys).dtypes
        self._word = F.pmod(F.xxhash64(F.lit(1), *keys), F.lit(words))
        self._row = F.floor(self._word / _WORDS_PER_ROW)
        self._place = (self._word % _WORDS_PER_ROW).cast("int")
        positions = (
            F.shiftright(F.hash(*keys), 6 * n).bitwiseAND(63)
            for n in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
            for pos in positions
        )
        self._mask = reduce(Column.bitwiseOR, bits)

        by_word = df.groupBy(self._row.alias("_row"), self._place.alias("place"))
        by_row = by_word.agg(F.bit_or(self._mask).alias("bits")).groupBy("_row")
        sparse_df = by_row.agg(
            F.expr("map_from_entries(collect_list(struct(place, bits))) AS m")
        )
        dense_expr = f"transform(sequence(0, {_WORDS_PER_ROW - 1}), n -> coalesce(m[n], 0)) AS _words"
        self._bits = F.broadcast(materialize(sparse_df.selectExpr("_row", dense_expr)))

    def apply(self, df: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus any false positives.

        If the key types differ, `df` is returned unfiltered because the hashes would not match.
        """
        if not set(self._types) <= set(df.dtypes):
            return df
        might_contain = (
            F.get("_words", self._place).bitwiseAND(self._mask) == self._mask
        )
        return df.join(
            self._bits, (self._row == F.col("_row")) & might_contain, "left_semi"
        )
