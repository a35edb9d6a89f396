"""Lossless CSV I/O that preserves leading and trailing whitespace, commas, quotes and newlines."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a CSV writer whose output has a header row and round-trips through `read_csv`."""
    return df.write.format("csv").options(**_CSV_OPTIONS, lineSep="\n")


def _detect_line_separator(spark: SparkSession, path: str) -> str:
    """Detect the header's line ending. Spark's auto-detection would rewrite newlines in values."""
    headers = spark.read.text(path, lineSep="\n").take(1)
    return "\r\n" if headers and headers[0].value.endswith("\r") else "\n"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV with an explicit schema. Empty fields are read as null.

    A header mismatch or malformed value fails the job instead of producing nulls. Multiline CSV
    is not splittable, so Spark reads each file in a single task. Deliver large exports as
    multiple files.
    """
    strict_options = {"multiLine": True, "enforceSchema": False, "mode": "FAILFAST"}
    reader = spark.read.options(
        **_CSV_OPTIONS, **strict_options, lineSep=_detect_line_separator(spark, path)
    )
    return reader.csv(path, schema)
