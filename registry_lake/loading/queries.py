"""Queries that run pipeline stages on a dataset and return their output.

Queries that write take the lake's root directory as ``output_dir``, and create a new lake if it is omitted.
With ``strict``, an invalid archive or a value that cannot be cast fails the load. Each stage logs its row counts.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from registry_lake.loading import imports, recovery, runs, stages
from registry_lake.loading.reconciliation import expected_counts
from registry_lake.operators.dedup import union_by_name
from registry_lake.plans import bronze, gold, silver
from registry_lake.schemas import COMPANY_KEY, LAYOUTS, LOAD_TIMESTAMP, MONTH
from registry_lake.session import run_concurrently
from registry_lake.sources.datasets import read_current_silver, read_layer, read_table
from registry_lake.storage.lake import Lake, declare, describe
from registry_lake.storage.monthly import run_name
from registry_lake.storage.results import resolve_output_folder

# The default run timestamp is fixed so that runs are reproducible.
DEFAULT_TIMESTAMP = datetime(2025, 1, 15, 12)


def _create_lake(spark: SparkSession, output_dir: str | None) -> Lake:
    return Lake(spark, resolve_output_folder(spark, output_dir, "lake"))


def bronze_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: datetime = DEFAULT_TIMESTAMP,
    strict: bool = False,
) -> DataFrame:
    """Load the zipped company extracts into bronze, trimming and casting values, and return the loaded rows."""
    lake = _create_lake(spark, output_dir)
    runs.run_archives(
        spark, data_dir, lake.root, stamp, only=["bronze_companies"], strict=strict
    )
    return lake.bronze_companies.snapshot(stamp)


def bronze_partners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: datetime = DEFAULT_TIMESTAMP,
    strict: bool = False,
) -> DataFrame:
    """Load the zipped partner extracts into bronze, deduplicated by company and document, and return the loaded rows."""
    lake = _create_lake(spark, output_dir)
    runs.run_archives(
        spark, data_dir, lake.root, stamp, only=["bronze_partners"], strict=strict
    )
    return lake.bronze_partners.snapshot(stamp)


def bronze_quarantine(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: datetime = DEFAULT_TIMESTAMP,
) -> DataFrame:
    """Load company and partner archives into bronze, and return the quarantined records in their raw form."""
    lake = _create_lake(spark, output_dir)
    runs.run_archives(
        spark, data_dir, lake.root, stamp, only=["bronze_companies", "bronze_partners"]
    )
    return union_by_name(
        lake.quarantined_records(layout.kind).read_load(run_name(stamp))
        for layout in LAYOUTS
    )


def silver_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: datetime = DEFAULT_TIMESTAMP,
) -> DataFrame:
    """Write and return a silver snapshot with each company's oldest complete bronze row."""
    lake = _create_lake(spark, output_dir)
    stages.build_silver_companies(
        lake, read_table(spark, data_dir, "bronze_empresas"), stamp
    )
    return lake.silver_companies.snapshot(stamp)


def silver_partners(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: datetime = DEFAULT_TIMESTAMP,
) -> DataFrame:
    """Write and return a silver snapshot with the oldest complete bronze row per company and unmasked document."""
    lake = _create_lake(spark, output_dir)
    stages.build_silver_partners(
        lake, read_table(spark, data_dir, "bronze_socios"), stamp
    )
    return lake.silver_partners.snapshot(stamp)


def gold_companies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: datetime = DEFAULT_TIMESTAMP,
) -> DataFrame:
    """Write and return each current company's partner count, foreign partner flag and target flag."""
    lake = _create_lake(spark, output_dir)
    stages.build_gold(lake, *read_current_silver(spark, data_dir), stamp)
    return lake.gold_companies.snapshot(stamp)


def gold_all_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gold metrics by joining across all snapshots, to reconcile with a warehouse that used the same join."""
    return gold.aggregate_across_snapshots(*read_layer(spark, data_dir, "silver"))


def company_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the final report from raw records, applying all three layers' rules in a single plan with no writes."""
    companies, partners = map(
        bronze.stamp_on_receipt, read_layer(spark, data_dir, "raw")
    )
    return gold.report(
        gold.companies(
            silver.companies(bronze.companies(companies)),
            silver.partners(bronze.partners(partners)),
        )
    )


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stage's expected input, eligible and output row counts for a run over the raw records."""
    return expected_counts(
        *map(bronze.stamp_on_receipt, read_layer(spark, data_dir, "raw"))
    )


def registry_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: datetime = DEFAULT_TIMESTAMP,
    strict: bool = False,
) -> DataFrame:
    """Run all five stages on the delivered archives, and return the run's gold snapshot."""
    lake = _create_lake(spark, output_dir)
    runs.run_archives(spark, data_dir, lake.root, stamp, strict=strict)
    return lake.gold_companies.snapshot(stamp)


def registry_restart(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stamp: datetime = DEFAULT_TIMESTAMP,
) -> DataFrame:
    """Interrupt a run mid-write, resume it, and return gold metrics with each company's row count per upstream table."""
    lake = _create_lake(spark, output_dir)
    recovery.simulate_crash_recovery(lake, *read_layer(spark, data_dir, "raw"), stamp)
    return recovery.count_gold_source_rows(lake)


def registry_monthly_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill the raw records month by month, and return every month's gold snapshot."""
    lake = _create_lake(spark, output_dir)
    runs.backfill(lake, *read_layer(spark, data_dir, "raw"))
    return lake.gold_companies.read().select(
        MONTH, "cnpj", "total_socios", "flag_socio_estrangeiro", "doc_alvo"
    )


def layer_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    prefix: str | None = None,
) -> DataFrame:
    """Import bronze and silver history into a lake, register its five tables in the catalog, and describe their columns.

    Layer names in the catalog start with ``prefix``, which defaults to a value unique to this lake.
    """
    lake = _create_lake(spark, output_dir)
    prefix = lake.catalog_prefix if prefix is None else prefix
    history = [
        *read_layer(spark, data_dir, "bronze"),
        *read_layer(spark, data_dir, "silver"),
    ]
    writers = [imports.import_history] * 2 + [imports.append_loads] * 2
    run_concurrently(spark, *map(partial, writers, lake.tables, history))
    for table in lake.tables:
        declare(table, prefix)
    return union_by_name(describe(table, prefix) for table in lake.tables)


def month_partitioned_write(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the bronze partner loads to a month-partitioned table, and list its partitions."""
    table = _create_lake(spark, output_dir).bronze_partners
    imports.import_history(table, read_table(spark, data_dir, "bronze_socios"))
    return imports.partition_summary(table)


def atomic_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append company loads, rejecting any with null keys, and report the input and stored row counts per load."""
    table = _create_lake(spark, output_dir).bronze_companies
    load_results = imports.append_valid_loads(
        table, read_table(spark, data_dir, "bronze_empresas"), COMPANY_KEY
    )
    stored_counts = (
        table.read().groupBy(LOAD_TIMESTAMP).agg(count("*").alias("rows_stored"))
    )
    return load_results.join(stored_counts, LOAD_TIMESTAMP, "left").fillna(
        {"rows_stored": 0}
    )
