"""Numeric expressions. Monetary amounts stay decimal until job output, so sums are exact."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverdesk.functions import ColumnOrName


def or_zero(amount: ColumnOrName) -> Column:
    """Replace null with 0."""
    return F.coalesce(amount, F.lit(0))


def sum_or_zero(amount: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `amount` over the rows matching `where`. Return 0 if there are no values to sum."""
    return or_zero(F.sum(amount if where is None else F.when(where, or_zero(amount))))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles. Return null if `denominator` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def printed_length(value: Column) -> Column:
    """Return the string length of an integer, including any minus sign."""
    return F.length(value.cast("decimal(38,0)").cast("string"))


def valid_duration(duration: Column) -> Column:
    """Return the duration if it is finite and non-negative, otherwise null."""
    return F.when((duration >= 0) & (duration < float("inf")), duration)
