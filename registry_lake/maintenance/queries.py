"""Maintenance queries. Each stores its table in ``output_dir`` and initialises it from the dataset's silver layer."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from registry_lake.functions.stamps import timestamp_literal
from registry_lake.loading.imports import append_loads, import_history
from registry_lake.loading.queries import DEFAULT_TIMESTAMP
from registry_lake.loading.runs import rebuild
from registry_lake.maintenance import merges, rollback
from registry_lake.maintenance.retention import retain_month_end_snapshots
from registry_lake.operators.dedup import union_by_name
from registry_lake.plans import gold
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import (
    COMPANY_ATTRIBUTES,
    COMPANY_KEY,
    GOLD_COMPANIES,
    LOAD_TIMESTAMP,
    PARTNER_FIELDS,
    PARTNER_KEY,
    SNAPSHOT_TIMESTAMP,
)
from registry_lake.session import run_concurrently
from registry_lake.sources.datasets import (
    read_current_companies,
    read_current_partners,
    read_current_silver,
    read_layer,
    read_table,
)
from registry_lake.storage.keyed import VERSION
from registry_lake.storage.lake import Lake
from registry_lake.storage.monthly import MonthlyTable, run_name
from registry_lake.storage.results import resolve_output_folder

# Default timestamp of the run that rebuilds the snapshots after a load is rolled back.
CORRECTION_TIMESTAMP = datetime(2025, 1, 16, 12)


def insert_if_absent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert newly loaded partners whose key does not exist yet, and return the table with an ``inserted`` flag."""
    initial_df = read_current_partners(spark, data_dir).select(*PARTNER_FIELDS)
    table = merges.get_or_create_table(
        resolve_output_folder(spark, output_dir, "partners"), initial_df, PARTNER_KEY
    )
    merges.insert_new_partners(
        table, read_table(spark, data_dir, "bronze_socios"), rules
    )
    inserted = (col(VERSION) == table.version()).alias("inserted")
    return table.read(with_version=True).select(
        *PARTNER_KEY, "nome_socio", "data_entrada_sociedade", "pais", inserted
    )


def company_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Upsert each company's latest record from the new loads, and return the table with each row's merge action."""
    initial_df = read_current_companies(spark, data_dir).select(
        "cnpj", *COMPANY_ATTRIBUTES
    )
    table = merges.get_or_create_table(
        resolve_output_folder(spark, output_dir, "companies"), initial_df, COMPANY_KEY
    )
    actions = merges.upsert_companies(
        table, read_table(spark, data_dir, "bronze_empresas"), rules
    )
    return table.read().join(actions, "cnpj", "left").fillna({"action": "untouched"})


def partner_roster_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Replace each reloaded company's partners, deleting those no longer listed, and return their merge actions."""
    initial_df = read_current_partners(spark, data_dir).select(
        *PARTNER_KEY, *merges.ROSTER_ATTRIBUTES
    )
    table = merges.get_or_create_table(
        resolve_output_folder(spark, output_dir, "rosters"), initial_df, PARTNER_KEY
    )
    return merges.replace_rosters(
        table, read_table(spark, data_dir, "bronze_socios"), rules
    )


def gold_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Update gold only for companies that gained partners, and return their previous and new metrics."""
    folder = resolve_output_folder(spark, output_dir, "gold-refresh")
    companies, partners = read_current_silver(spark, data_dir)
    company_metrics = gold.companies(companies, partners, rules).select(
        *GOLD_COMPANIES.fields, "cod_porte"
    )
    gold_table, partner_table = run_concurrently(
        spark,
        lambda: merges.get_or_create_table(
            f"{folder}/gold", company_metrics, COMPANY_KEY
        ),
        lambda: merges.get_or_create_table(
            f"{folder}/partners", partners.select(*PARTNER_KEY, "pais"), PARTNER_KEY
        ),
    )
    changes = merges.refresh_gold(
        gold_table, partner_table, read_table(spark, data_dir, "bronze_socios"), rules
    )
    return changes.select(
        "cnpj",
        *(name for new, old in merges.GOLD_METRICS.items() for name in (old, new)),
    )


def snapshot_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the silver partner history, retain only each month's last snapshot, and count the remaining rows."""
    table = Lake(
        spark, resolve_output_folder(spark, output_dir, "lake")
    ).silver_partners
    append_loads(table, read_table(spark, data_dir, "silver_socios"))
    retention_report = retain_month_end_snapshots(table)
    remaining_counts = (
        table.read().groupBy(SNAPSHOT_TIMESTAMP).agg(count("*").alias("rows_after"))
    )
    return retention_report.join(remaining_counts, SNAPSHOT_TIMESTAMP, "left").fillna(
        {"rows_after": 0}
    )


def load_rollback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load: datetime | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build a lake from the bronze history, roll back one load (the earliest by default), and return the gold diff.

    That load is written to separate files, as in a normal run, so that the rollback frees them.
    """
    lake = Lake(spark, resolve_output_folder(spark, output_dir, "lake"))
    history = read_layer(spark, data_dir, "bronze")
    load = (
        load
        or union_by_name(df.select(LOAD_TIMESTAMP) for df in history)
        .agg(F.min(LOAD_TIMESTAMP))
        .first()[0]
    )

    def write_history(table: MonthlyTable, df: DataFrame) -> None:
        if load:
            table.append(
                df.filter(col(LOAD_TIMESTAMP) == timestamp_literal(load)),
                run_name(load),
            )
        import_history(table, df)

    run_concurrently(
        spark,
        *(partial(write_history, table, df) for table, df in zip(lake.tables, history)),
    )
    rebuild(lake, DEFAULT_TIMESTAMP, rules)
    if load:
        rollback.roll_back_load(lake, load, CORRECTION_TIMESTAMP, rules)
    return rollback.diff_gold_snapshots(
        *map(lake.gold_companies.snapshot, (DEFAULT_TIMESTAMP, CORRECTION_TIMESTAMP))
    )
