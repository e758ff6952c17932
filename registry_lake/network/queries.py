"""Network queries on a dataset. Queries read the latest silver snapshots unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from registry_lake.network import fronts, groups, identity, names, ownership
from registry_lake.sources.datasets import (
    read_current_companies,
    read_current_partners,
    read_current_silver,
    read_table,
)


def shared_partner_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sister companies: pairs that share at least two partners."""
    return groups.find_sister_companies(read_current_partners(spark, data_dir))


def economic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies connected directly or transitively by shared partners or ownership."""
    return groups.find_connected_groups(*read_current_silver(spark, data_dir))


def ultimate_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace ownership chains to the root companies, which no other company owns."""
    return ownership.find_ultimate_owners(read_current_partners(spark, data_dir))


def indirect_foreign_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag companies that have a foreign partner, either directly or anywhere up their ownership chain."""
    return ownership.foreign_exposure(*read_current_silver(spark, data_dir))


def ownership_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find circular ownership: companies that own themselves, directly or indirectly."""
    return ownership.find_ownership_cycles(read_current_partners(spark, data_dir))


def ownership_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Rank companies by influence using PageRank, with rank flowing from owned companies to their owners."""
    return ownership.compute_ownership_pagerank(
        read_current_partners(spark, data_dir), iterations, damping
    )


def partner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partner spelling variants across all snapshots: near-duplicate names with the same document."""
    return names.find_spelling_variants(read_table(spark, data_dir, "silver_socios"))


def similar_company_names(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Find companies with near-duplicate legal names: duplicate registrations, coincidental matches and imitations."""
    return names.find_similar_company_names(
        read_current_companies(spark, data_dir), threshold
    )


def partner_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable partner id to every bronze partner row, handling masked documents, missing values and corrupted names."""
    return identity.resolve_partners(read_table(spark, data_dir, "bronze_socios"))


def shell_company_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each company from 0 to 1 for shell company risk and list the signals it triggered."""
    return fronts.score_shell_companies(
        read_current_companies(spark, data_dir),
        read_table(spark, data_dir, "silver_socios"),
    )
