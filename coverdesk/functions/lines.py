"""Column expressions for installed-base lines: coverage, amounts and end-of-support dates."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from coverdesk.functions.dates import timestamp_literal, parse_utc_timestamp
from coverdesk.functions.numbers import or_zero
from coverdesk.functions.text import null_to_empty

ANNUAL_AMOUNT = "annual_extended_contract_line_list_usd_amount"
ANNUALIZED_AMOUNT = "annualized_extended_contract_line_list_usd_amount"

# Placeholders that exports use for an unannounced last date of support, and their sentinel date.
NO_END_MARKERS = ("", "nan", "NaT", "None")
NO_END_DATE = date(2100, 1, 1)

# Product id substrings that identify a network management appliance.
APPLIANCE_MARKERS = ("DN1-HW-APL", "DN2-HW-APL")


def is_covered() -> Column:
    """Check if the row is under contract. Unrecognized values are neither covered nor uncovered."""
    return F.col("coverage") == "COVERED"


def is_uncovered() -> Column:
    """Check if the row is explicitly marked as not under contract."""
    return F.col("coverage") == "NOT COVERED"


def is_appliance() -> Column:
    """Check if the line's product is a network management appliance."""
    return F.greatest(
        *(F.col("product_id").contains(marker) for marker in APPLIANCE_MARKERS)
    )


def current_annual_amount() -> Column:
    """Return the line's current annualized contract amount, or 0 if null."""
    return or_zero(ANNUALIZED_AMOUNT)


def support_end() -> Column:
    """Parse `ldos` (last date of support) as a timestamp. Return null if it is unparseable.

    Accepts 'yyyy-MM-dd HH:mm:ss' or 'M-d-yyyy 0:00', with '-' or '/' as the date separator.
    """
    text = F.replace("ldos", F.lit("/"), F.lit("-"))
    month_first_pattern = r"\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4}) 0:00\z"
    year_first_text = F.regexp_replace(text, month_first_pattern, "$3-$1-$2 00:00:00Z")
    return (
        F.when(
            null_to_empty("ldos").isin(*NO_END_MARKERS), timestamp_literal(NO_END_DATE)
        )
        .when(text.rlike(month_first_pattern), year_first_text.try_cast("timestamp"))
        .otherwise(parse_utc_timestamp(text))
    )


def support_has_ended(run_time: datetime) -> Column:
    """Check if support ended before `run_time`. Unparseable dates are treated as ended."""
    return F.coalesce(support_end() < timestamp_literal(run_time), F.lit(True))
