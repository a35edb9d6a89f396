"""Expressions for cleaning and validating manually entered text."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverdesk.functions import ColumnOrName


def is_full_match(text: ColumnOrName, pattern: str) -> Column:
    """Check if the entire string, including any trailing newline, matches the pattern."""
    return F.regexp_like(text, F.lit(rf"\A(?:{pattern})\z"))


def is_digits(text: ColumnOrName) -> Column:
    """Check if the string consists of one or more ASCII digits."""
    return is_full_match(text, "[0-9]+")


def is_null_or_not_in(col_name: str, values: Iterable[str]) -> Column:
    """Check if the column value is not in `values`. Unlike `NOT IN`, this is true for null."""
    return F.isnull(col_name) | ~F.col(col_name).isin(*values)


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace an empty string with null."""
    return F.nullif(text, F.lit(""))


def remove_spaces(text: ColumnOrName) -> Column:
    """Remove all spaces from the string."""
    return F.replace(text, F.lit(" "))


def strip_decimal_suffix(text: ColumnOrName) -> Column:
    """Truncate the string at the first '.', removing the '.0' that spreadsheets add to numbers."""
    return F.substring_index(text, ".", 1)


def entry_count(comma_list: ColumnOrName) -> Column:
    """Count comma-separated entries. Empty entries are included, so null and '' count as one."""
    return F.size(F.split(null_to_empty(comma_list), ","))


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def clean_region(text: ColumnOrName) -> Column:
    """Extract the region from a sales level like 'WEST__-Field': drop '_', cut at the first '-'."""
    return F.substring_index(F.replace(text, F.lit("_")), "-", 1)


def clean_serial(text: ColumnOrName) -> Column:
    """Trim and uppercase a serial number. Return null for the placeholders '' and 'N/A'."""
    serial = F.upper(F.trim(text))
    return F.when(~serial.isin("", "N/A"), serial)


def clean_name(text: ColumnOrName) -> Column:
    """Normalize a company name by keeping only ASCII letters and digits, in lowercase."""
    return F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", ""))


def normalize_mapping_key(text: ColumnOrName) -> Column:
    """Trim and uppercase a code for lookup in a manually maintained mapping."""
    return F.upper(F.trim(text))
