"""Approximate queries on a dataset. Reusable sketches are written to ``output_dir``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from registry_lake.estimates import sketches
from registry_lake.functions.columns import filled
from registry_lake.functions.text import clean_columns, strip_mask
from registry_lake.operators import bloom
from registry_lake.schemas import PARTNER_KEY, SNAPSHOT_TIMESTAMP
from registry_lake.sources.datasets import read_table
from registry_lake.storage.results import resolve_output_folder, publish


def approx_distinct_partners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct company and partner counts per month and overall from persisted monthly sketches."""
    sketches_df = sketches.build_monthly_sketches(
        read_table(spark, data_dir, "raw_socios")
    )
    return sketches.estimate_distinct_counts(
        publish(
            sketches_df, resolve_output_folder(spark, output_dir, "monthly-sketches")
        )
    )


def approx_capital_quantiles(
    spark: SparkSession,
    data_dir: str,
    percentiles: Sequence[int] = (10, 25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate the distribution of share capital for each size label in each snapshot."""
    companies = read_table(spark, data_dir, "silver_empresas")
    return sketches.capital_quantiles(
        companies, [SNAPSHOT_TIMESTAMP, "porte_descricao"], percentiles
    )


def frequent_partner_keys(
    spark: SparkSession, data_dir: str, min_support: float = 0.002
) -> DataFrame:
    """Find hot keys in the partner extracts: large companies, placeholder documents and frequent representatives."""
    partners = read_table(spark, data_dir, "raw_socios")
    return sketches.frequent_values(
        partners, [*PARTNER_KEY, "representante_legal"], min_support
    )


def known_partner_screen(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Identify incoming partner keys that are definitely new, using only a persisted Bloom filter of silver keys."""
    bloom_filter = bloom.build_bloom_filter(
        read_table(spark, data_dir, "silver_socios"), PARTNER_KEY
    )
    persisted_filter = publish(
        bloom_filter, resolve_output_folder(spark, output_dir, "known-partners")
    )
    incoming_df = (
        read_table(spark, data_dir, "bronze_socios")
        .filter(filled(*PARTNER_KEY))
        .select(*PARTNER_KEY)
    )
    return bloom.probe_bloom_filter(
        clean_columns(incoming_df, strip_mask, ["documento_socio"]).distinct(),
        persisted_filter,
    )
