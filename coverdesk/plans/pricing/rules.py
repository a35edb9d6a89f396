"""Business rules for offer eligibility and list pricing."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coverdesk.functions.lines import is_covered, is_uncovered, support_has_ended
from coverdesk.functions.numbers import or_zero
from coverdesk.functions.text import is_null_or_not_in
from coverdesk.operators.joins import lookup_join
from coverdesk.sources.schemas import SUPPORT_CODES

# Product types for which basic service isn't sold.
UNSERVICED_PRODUCT_TYPES = ("APPLIANCE", "CABLE", "APPSWIND", "POWER", "DOC")

# Product bands for which upgrades are offered.
UPGRADE_BANDS = ("High", "Mid")

# Offer groups eligible for the support upgrade.
COMBINED_SERVICES = "Combined Services"
UPGRADABLE_OFFERS = (
    COMBINED_SERVICES,
    "Partner Support",
    "Smartnet Total Care",
    "SP Base",
    "TELEPRESENCE CUSTOMERS",
)

# Contract types that are already on a track.
TRACK_CONTRACT_TYPES = (
    "L1NB3 L1NB5 L1NBD L1SWT L24H3 L24H5 L24HR L2NB3 L2NB5 L2NBD L2SWT".split()
)

# The price column for each service level of a combined services contract.
SERVICE_LEVEL_PRICES = {
    "24x7x2": "sss2p",
    "24x7x2OS": "ssc2p",
    "24x7x4": "sssnp",
    "24x7x4OS": "ssc4p",
    "8x5x4": "sssne",
    "8x5x4OS": "ssc4s",
    "NBD": "sssnt",
    "8x5xNDBOS": "sscs",
    "DR 24x7x4OS": "ssdr7",
    "DR 8x5xNDBOS": "ssdr5",
    "SNTC NO RMA": "sssw",
}

# The next three mappings give each contract type's upgrade price column and an optional fallback
# for null prices. These overrides take precedence in every offer group.
UPLIFT_OVERRIDES = {
    "LSNT": ("sssnt",),
    "PSRT": ("sssnt",),
    "PSUP": ("sssnp", "sssnt"),
    "PSUT": ("sssnt",),
    "SNC": ("sssnc",),
    "SNCO": ("ssnco", "sssnt"),
}
# Rules that apply only within a specific offer group.
OFFER_UPLIFTS = {
    "SP Base": {
        "SBAR1": ("sssnt",),
        "SPAR1": ("sssnt",),
        "SPAR2": ("sssne", "sssnt"),
        "SPAR3": ("sssnp", "sssnt"),
        "SPAR4": ("sss2p", "sssnt"),
        "SPC2P": ("ssc2p", "sssnt"),
        "SPC4P": ("ssc4p",),
        "SPCS": ("sscs", "sssnt"),
    },
    "TELEPRESENCE CUSTOMERS": {
        "ECDN": ("sssnt",),
        "ECDO": ("sscs",),
    },
}
# Default rules for every offer group except combined services, which is priced by service level.
STANDARD_UPLIFTS = {
    "3C4P": ("ssc4p", "sssnt"),
    "3SNT": ("sssnt",),
    "3SNTP": ("sssnp",),
    "5SNT": ("sssnt",),
    "5SNTP": ("sssnp",),
    "C2P": ("ssc2p", "sssnt"),
    "C4P": ("ssc4p", "sssnt"),
    "C4S": ("ssc4p", "sssnt"),
    "CS": ("sscs", "sssnt"),
    "ECMU": ("ecmus",),
    "S2P": ("sss2p", "sssnt"),
    "SNT": ("sssnt",),
    "SNTE": ("sssne", "sssnt"),
    "SNTP": ("sssnp", "sssnt"),
    "SW": ("sssnt", "sssw"),
    "UCSD5": ("ssdr5", "sssnt"),
    "UCSD7": ("ssdr7", "sssnt"),
}


def with_prices(
    df: DataFrame, price_list: DataFrame, columns: Iterable[Column | str]
) -> DataFrame:
    """Left join the price list `columns` on `product_id`. Duplicate price list rows fan out."""
    prices = price_list.select(F.col("product_sku").alias("product_id"), *columns)
    return lookup_join(df, prices, ["product_id"], "left")


def is_basic_service_eligible(run_time: datetime) -> Column:
    """Return whether a line is uncovered and still eligible for a basic service contract."""
    is_serviceable_type = is_null_or_not_in("product_type", UNSERVICED_PRODUCT_TYPES)
    return is_uncovered() & is_serviceable_type & ~support_has_ended(run_time)


def is_support_upgrade_eligible() -> Column:
    """Return whether a line's contract is eligible for the support upgrade."""
    return (
        is_covered()
        & (F.col("eligible") == "Y")
        & F.col("adjusted_category").isin(*UPGRADE_BANDS)
        & F.isnotnull("convertsto")
        & F.col("sntc_sspt_offer_flag").isin(*UPGRADABLE_OFFERS)
    )


def is_track_eligible() -> Column:
    """Return whether a line's contract is eligible to move to a track."""
    return (
        is_covered()
        & F.isnotnull("product_id")
        & F.col("adjusted_category").isin(*UPGRADE_BANDS)
        & is_null_or_not_in("contract_type", TRACK_CONTRACT_TYPES)
    )


def support_prices() -> Column:
    """Build an array of support upgrade prices in `SUPPORT_CODES` order, for `with_prices`.

    The pricing rules index into this array. An equivalent 40-branch CASE WHEN expression would
    generate a method too large for the JVM to JIT-compile.
    """
    return F.array(*SUPPORT_CODES).alias("support_prices")


def _price_indices(rules: Mapping[str, Sequence[str]], key_column: str) -> Column:
    """Look up the `support_prices` indices for the value of `key_column`; null if no rule matches."""
    indices_by_key = {
        key: [SUPPORT_CODES.index(code) for code in codes]
        for key, codes in rules.items()
    }
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(indices_by_key)), "map<string, array<int>>"),
        key_column,
    )


def _price_at(indices: Column, position: int) -> Column:
    return F.get("support_prices", F.get(indices, position))


def base_price() -> Column:
    """Return the list price for a line's service level, or 0 if the level is unmapped."""
    codes_by_level = {level: [code] for level, code in SERVICE_LEVEL_PRICES.items()}
    price = _price_at(_price_indices(codes_by_level, "service_level"), 0)
    return F.when(F.col("service_level").isin(*codes_by_level), price).otherwise(0)


def level_price() -> Column:
    """Return the base price times `multiplier`, or 0 if either of them or `uplift` is null."""
    return or_zero(F.when(F.isnotnull("uplift"), base_price() * F.col("multiplier")))


def with_uplift_price(priced_lines: DataFrame) -> DataFrame:
    """Add `uplift_price`, the annual price of the recommended support upgrade (0 if there is none)."""
    offer = F.col("sntc_sspt_offer_flag")
    is_combined = offer.eqNullSafe(COMBINED_SERVICES)
    offer_indices = [
        F.when(offer == name, _price_indices(uplifts, "contract_type"))
        for name, uplifts in OFFER_UPLIFTS.items()
    ]
    price_indices = F.coalesce(
        _price_indices(UPLIFT_OVERRIDES, "contract_type"),
        *offer_indices,
        F.when(~is_combined, _price_indices(STANDARD_UPLIFTS, "contract_type")),
    )
    rule = F.col("_rule")
    list_price = F.coalesce(_price_at(rule, 0), _price_at(rule, 1), F.lit(0))
    price = F.when(rule.isNull() & is_combined, level_price()).otherwise(list_price)
    return (
        priced_lines.withColumn("_rule", price_indices)
        .withColumn("uplift_price", price)
        .drop("_rule")
    )


def display_class(run_time: datetime) -> Column:
    """Return a line's category on the upgrade dashboard."""
    is_eligible = F.col("eligible") == "Y"
    is_lapsed = is_uncovered() & is_null_or_not_in(
        "covered_line_status", ["TERMINATED"]
    )
    return (
        F.when(is_eligible & is_covered(), "Covered Opportunity")
        .when(
            is_eligible & is_lapsed & support_has_ended(run_time),
            "Uncovered Opportunity",
        )
        .otherwise("Uncovered IB to be Excluded")
    )
