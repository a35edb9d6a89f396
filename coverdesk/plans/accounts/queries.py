"""Entry points for account queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from coverdesk.defaults import RUN_DATE
from coverdesk.plans.accounts import identity, portfolio, standing
from coverdesk.sources.tables import FACT_TABLE_ACCOUNT_KEYS, read_table, read_tables


def account_scorecard(spark: SparkSession, input_dir: str) -> DataFrame:
    """Aggregate all seven fact tables into one row per account."""
    return standing.build_scorecard(
        {
            table: read_table(spark, input_dir, table)
            for table in FACT_TABLE_ACCOUNT_KEYS
        }
    )


def lifecycle_funnel(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count the accounts that reach each adoption stage of each use case."""
    return standing.build_adoption_funnel(
        read_table(spark, input_dir, "lifecycle_stages")
    )


def ea_migration_candidates(spark: SparkSession, input_dir: str) -> DataFrame:
    """Find account architectures eligible for enterprise agreement migration, with their value."""
    sources = read_tables(spark, input_dir, "ea_eligibility", "ea_details")
    return standing.find_agreement_candidates(*sources)


def renewal_calendar(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the contract value due for renewal per account and quarter."""
    return portfolio.renewals_by_quarter(read_table(spark, input_dir, "installed_base"))


def coverage_rollup(spark: SparkSession, input_dir: str) -> DataFrame:
    """Break down coverage by segment, business entity and product family, with subtotals."""
    return portfolio.coverage_with_subtotals(
        read_table(spark, input_dir, "installed_base")
    )


def end_of_support_exposure(
    spark: SparkSession, input_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Break down each account's asset value by time to end of support."""
    return portfolio.asset_value_by_support_horizon(
        read_table(spark, input_dir, "installed_base"), run_date
    )


def top_uncovered_products(
    spark: SparkSession, input_dir: str, *, places: int = 5
) -> DataFrame:
    """List each account's top uncovered products, ranked by service list value."""
    return portfolio.top_coverage_gaps(
        read_table(spark, input_dir, "installed_base"), places
    )


def partner_discounts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare each reseller's discount with the market's, per business entity."""
    return portfolio.discounts_by_partner(
        read_table(spark, input_dir, "installed_base")
    )


def account_identity_groups(spark: SparkSession, input_dir: str) -> DataFrame:
    """Resolve accounts of all types into customer families based on shared contracts."""
    return identity.resolve_account_families(
        read_table(spark, input_dir, "installed_base")
    )


def related_account_reach(
    spark: SparkSession, input_dir: str, *, max_steps: int = 3
) -> DataFrame:
    """Suggest accounts that a validated request may have omitted, based on shared contracts."""
    requests, installed_base = read_tables(
        spark, input_dir, "requests", "installed_base"
    )
    return identity.find_linked_accounts(
        requests.where("status = 'Validated'"), installed_base, max_steps
    )


def similar_accounts(
    spark: SparkSession,
    input_dir: str,
    *,
    threshold: float = 0.6,
    min_products: int = 5
) -> DataFrame:
    """Find likely duplicate accounts based on the similarity of their product sets."""
    installed_base = read_table(spark, input_dir, "installed_base")
    return identity.find_similar_accounts(installed_base, threshold, min_products)


def customer_name_match(spark: SparkSession, input_dir: str) -> DataFrame:
    """Suggest accounts by name (edit distance <= 1) for requests without a valid id type."""
    return identity.match_accounts_by_name(
        *read_tables(spark, input_dir, "requests", "installed_base")
    )
