"""Report queries for a dataset. They use the latest silver snapshots unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from registry_lake.plans import gold
from registry_lake.reports import companies, details, partners
from registry_lake.sources.datasets import (
    read_current_companies,
    read_current_partners,
    read_current_silver,
    read_layer,
)
from registry_lake.storage.results import resolve_output_folder


def company_partner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold's underlying detail: one row per company-partner pair, plus one per company without partners."""
    return details.join_company_partners(*read_current_silver(spark, data_dir))


def company_dossiers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    page_size: int = 100,
) -> DataFrame:
    """Export each company with its nested partner list as JSON, paginated to keep very large companies readable."""
    pages = details.paginate_dossiers(*read_current_silver(spark, data_dir), page_size)
    return details.export_json(
        pages, resolve_output_folder(spark, output_dir, "dossiers")
    )


def target_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate companies, targets, foreign participation and capital by size and legal nature, with subtotals."""
    return companies.market_rollup(
        gold.companies(*read_current_silver(spark, data_dir))
    )


def top_targets_by_capital(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """Build a lead list of the top ``count`` target companies by capital for each legal nature."""
    return companies.top_targets(
        gold.companies(*read_current_silver(spark, data_dir)), count
    )


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, salt: str = "audit:"
) -> DataFrame:
    """Return a deterministic sample of companies, stratified by both report flags, for manual review."""
    return companies.stratified_sample(
        gold.companies(*read_current_silver(spark, data_dir)), per_stratum, salt
    )


def capital_outliers(
    spark: SparkSession, data_dir: str, factor: int = 100
) -> DataFrame:
    """Flag companies whose capital is so far above their peer group's median that it is likely a data entry error."""
    return companies.capital_outliers(read_current_companies(spark, data_dir), factor)


def foreign_partners_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track and rank foreign participation by country across all snapshots."""
    return partners.foreign_by_country(*read_layer(spark, data_dir, "silver"))


def partner_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company count, target count and total capital for each partner in multiple companies."""
    return partners.portfolios(*read_current_silver(spark, data_dir))


def partner_entry_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the current partners by entry month, with trailing 12-month and running totals."""
    return partners.entry_trend(read_current_partners(spark, data_dir))


def partner_age_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share and median tenure of individual partners by company size and age band."""
    return partners.age_distribution(*read_current_silver(spark, data_dir))


def representative_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the partners, companies and foreign countries for each legal representative."""
    return partners.representative_reach(read_current_partners(spark, data_dir))
