"""Date and timestamp expressions. All use UTC, regardless of the session time zone."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverdesk.functions import ColumnOrName
from coverdesk.functions.text import is_full_match, strip_decimal_suffix

MICROS_PER_DAY = 86_400_000_000

# Sentinel value for missing dates in published tables.
MISSING_DATE = "3500-01-01"

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = "[0-9]{2}:[0-9]{2}:[0-9]{2}"
_REFERENCE_MONDAY = date(1970, 1, 5)


def timestamp_literal(value: date | datetime) -> Column:
    """Build a timestamp literal. Dates map to midnight and naive datetimes are treated as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time.min)
    return F.lit(value.replace(tzinfo=value.tzinfo or UTC).isoformat()).cast(
        "timestamp"
    )


def _to_utc_ntz(timestamp: ColumnOrName) -> Column:
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return _to_utc_ntz(timestamp).cast("date")


def utc_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_date(timestamp), "month")


def format_utc_timestamp(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC."""
    return strip_decimal_suffix(_to_utc_ntz(timestamp).cast("string"))


def utc_midnight(date_col: ColumnOrName) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_micros(F.unix_date(date_col) * MICROS_PER_DAY)


def period_number(date_col: ColumnOrName, period_days: int) -> Column:
    """Return the index of the date's tumbling `period_days` window, counted from the Unix epoch."""
    return F.floor(F.unix_date(date_col) / period_days)


def parse_date(text: Column) -> Column:
    """Strictly parse a 'yyyy-MM-dd' date. Return null for other formats and invalid dates."""
    return F.when(is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def parse_utc_timestamp(text: ColumnOrName) -> Column:
    """Strictly parse a 'yyyy-MM-dd HH:mm:ss' UTC timestamp. Return null for any other input."""
    matched = F.regexp_extract(text, rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z", 0)
    return F.concat(matched, F.lit("Z")).try_cast("timestamp")


def fill_missing_date(date_col: Column) -> Column:
    """Cast a date or timestamp to a string for publishing, replacing null with `MISSING_DATE`."""
    return F.coalesce(date_col.cast("string"), F.lit(MISSING_DATE))


def count_business_days(start_date: ColumnOrName, end_date: ColumnOrName) -> Column:
    """Count weekdays (Monday to Friday) from `start_date` (exclusive) to `end_date` (inclusive)."""

    def business_day_index(date_col: ColumnOrName) -> Column:
        weeks = F.floor(F.datediff(date_col, F.lit(_REFERENCE_MONDAY)) / 7)
        return weeks * 5 + F.least(F.weekday(date_col), F.lit(4))

    return (business_day_index(end_date) - business_day_index(start_date)).cast("int")
