"""Data quality queries for a dataset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from registry_lake.operators.dedup import union_by_name
from registry_lake.quality import extracts, layers
from registry_lake.schemas import (
    COMPANY_FIELDS,
    COMPANY_KEY,
    COMPANY_LAYOUT,
    LOAD_ORDER,
    LOAD_TIMESTAMP,
    PARTNER_FIELDS,
    PARTNER_KEY,
)
from registry_lake.sources.datasets import read_current_partners, read_layer, read_table
from registry_lake.storage.results import resolve_output_folder, publish


def _union_with_table_name(**dfs_by_table: DataFrame) -> DataFrame:
    return union_by_name(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in dfs_by_table.items()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of the raw extracts: nulls, distinct values, lengths and the most frequent value."""
    companies, partners = read_layer(spark, data_dir, "raw")
    return _union_with_table_name(
        raw_empresas=extracts.profile_columns(companies, COMPANY_LAYOUT.fields),
        raw_socios=extracts.profile_columns(partners, PARTNER_FIELDS),
    )


def conversion_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw codes, amounts and dates that would silently become null in bronze."""
    return extracts.find_failed_conversions(*read_layer(spark, data_dir, "raw"))


def text_cleaning_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the data lost to ASCII normalization in each partner column."""
    return extracts.measure_cleaning_loss(read_table(spark, data_dir, "raw_socios"))


def partner_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect partner files with misaligned columns, which would cause all their partners to be flagged as foreign."""
    return extracts.check_layout(read_table(spark, data_dir, "raw_socios"))


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null and duplicate keys within each bronze load, since Parquet does not enforce key constraints."""
    companies, partners = read_layer(spark, data_dir, "bronze")
    violations = _union_with_table_name(
        bronze_empresas=layers.find_key_violations(companies, COMPANY_KEY),
        bronze_socios=layers.find_key_violations(partners, PARTNER_KEY),
    )
    return violations.select(
        "table_name", LOAD_TIMESTAMP, *PARTNER_KEY, "violation", "row_count"
    )


def silver_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every bronze row excluded from silver, and return its lineage and rejection reason."""
    companies, partners = read_layer(spark, data_dir, "bronze")
    rejects = _union_with_table_name(
        bronze_empresas=layers.find_rejected_companies(companies),
        bronze_socios=layers.find_rejected_partners(partners),
    )
    published = publish(
        rejects, resolve_output_folder(spark, output_dir, "silver-rejects")
    )
    return published.select("table_name", *LOAD_ORDER, "cnpj", "reason")


def mask_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find partners of the same company that silver deduplicates because their masked tax IDs collide."""
    return layers.find_key_collisions(read_table(spark, data_dir, "bronze_socios"))


def orphan_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the partners that gold drops because their company is missing from the same snapshot."""
    return layers.find_orphan_partners(*read_layer(spark, data_dir, "silver"))


def country_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current partners' country values that set the foreign flag, and mark likely false positives."""
    return layers.profile_foreign_countries(read_current_partners(spark, data_dir))


def stale_silver_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that are stale in silver because it keeps the oldest record and a later one differs."""
    return layers.find_outdated_companies(
        read_table(spark, data_dir, "bronze_empresas")
    )


def missed_foreign_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that lack the foreign flag only because their foreign partners have no tax ID."""
    return layers.find_missing_foreign_flags(*read_layer(spark, data_dir, "bronze"))


def load_null_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bronze load's per-column null rate with that of the preceding loads."""
    companies, partners = read_layer(spark, data_dir, "bronze")
    return _union_with_table_name(
        bronze_empresas=layers.measure_null_drift(companies, COMPANY_FIELDS),
        bronze_socios=layers.measure_null_drift(partners, PARTNER_FIELDS),
    )
