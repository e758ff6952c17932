"""History queries on a dataset."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from registry_lake.history import changes, versions
from registry_lake.operators.snapshots import snapshot_at
from registry_lake.sources.datasets import read_layer, read_table

DEFAULT_AS_OF = datetime(2024, 6, 15)


def snapshot_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime | None = DEFAULT_AS_OF
) -> DataFrame:
    """Return the company snapshot as of a timestamp, or the latest snapshot if it is None."""
    return snapshot_at(read_table(spark, data_dir, "silver_empresas"), as_of)


def company_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies added, removed or changed between consecutive silver snapshots."""
    return changes.build_change_feed(read_table(spark, data_dir, "silver_empresas"))


def size_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count company size label transitions, including registry entries and exits, between consecutive snapshots."""
    return changes.count_size_transitions(
        read_table(spark, data_dir, "silver_empresas")
    )


def target_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies whose target status changed between snapshots, with the cause."""
    return changes.target_changes(*read_layer(spark, data_dir, "silver"))


def partner_membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive membership periods from the snapshots: when each partner joined, left and rejoined a company."""
    return changes.build_membership_periods(
        read_table(spark, data_dir, "silver_socios")
    )


def company_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 company history from the bronze loads, with version numbers and validity periods."""
    return versions.build_company_versions(
        read_table(spark, data_dir, "bronze_empresas")
    )


def partner_company_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bronze partner row to the latest company record as of its load timestamp."""
    return versions.join_partners_to_companies_as_of(
        *read_layer(spark, data_dir, "bronze")
    )
