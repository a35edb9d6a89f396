"""Data quality verdicts and the checks shared across reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRECT = "Correct"
INCORRECT = "Incorrect"
NEGATIVE = "Negative Value"
EMPTY = "Empty Value"
TOO_LONG = "Big value"
HEADER_OVERFLOW = "QA Package Info"
NO_INSTALLED_BASE = "No IB data"

# Dashboard tiles truncate values that reach this many characters.
LENGTH_LIMIT = 8


def verdict_if(failed: Column, verdict: str) -> Column:
    """Return `verdict` if `failed` is true, 'Correct' if it is false, and null if it is null."""
    return F.when(failed, verdict).when(~failed, CORRECT)


def check_non_negative(amount: Column) -> Column:
    """Flag a negative amount."""
    return verdict_if(amount < 0, NEGATIVE)


def check_percentage(percentage: Column) -> Column:
    """Flag a percentage that is null or outside the range 0 to 100."""
    return verdict_if(percentage.isNull() | ~percentage.between(0, 100), INCORRECT)


def check_not_empty(text: Column) -> Column:
    """Flag text that is null or empty."""
    return verdict_if(text.isNull() | (text == ""), EMPTY)


def check_length(length: Column, limit: int = LENGTH_LIMIT) -> Column:
    """Flag a length at or above the limit."""
    return verdict_if(length >= limit, TOO_LONG)


def status_colour(*check_cols: str) -> Column:
    """Return 'red' if any of the check columns reports a failure, otherwise 'green'."""
    any_failed = F.greatest(
        F.lit(False), *(F.col(name) != CORRECT for name in check_cols)
    )
    return F.when(any_failed, "red").otherwise("green")
