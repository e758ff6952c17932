"""Crash recovery simulation: interrupt a run mid-write, resume it, and reconcile the stored row counts."""

from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, xxhash64

from registry_lake.errors import RunStopped
from registry_lake.loading.runs import run_records
from registry_lake.operators.dedup import union_by_name
from registry_lake.storage.lake import Lake
from registry_lake.storage.monthly import MonthlyTable


class FaultInjectingTable(MonthlyTable):
    """A table that fails after writing about half of the rows.

    This simulates a crash during Spark's commit, which leaves partial output, whereas a failed task leaves none.
    """

    def write_files(self, rows: DataFrame, load_name: str) -> None:
        """Write a subset of the rows, then raise ``RunStopped``."""
        super().write_files(rows.filter(xxhash64(*rows.columns) < 0), load_name)
        raise RunStopped(
            f"Stopped while writing load {load_name} of {self.spec.stage}."
        )


def simulate_crash_recovery(
    lake: Lake, companies: DataFrame, partners: DataFrame, stamp: datetime
) -> None:
    """Interrupt a run during the silver partners write, resume it, then rerun it to exercise idempotency."""
    failing_lake = Lake(lake.spark, lake.root)
    failing_lake.silver_partners = FaultInjectingTable(
        lake.spark, lake.silver_partners.path, lake.silver_partners.spec
    )
    with suppress(RunStopped):
        run_records(failing_lake, companies, partners, stamp)
    run_records(lake, companies, partners, stamp)
    run_records(lake, companies, partners, stamp)


def count_gold_source_rows(lake: Lake) -> DataFrame:
    """Return each gold row's metrics, with the row count for its ``cnpj`` in each bronze and silver table."""
    tables = {
        "bronze_company_rows": lake.bronze_companies,
        "bronze_partner_rows": lake.bronze_partners,
        "silver_company_rows": lake.silver_companies,
        "silver_partner_rows": lake.silver_partners,
    }
    source_rows = union_by_name(
        table.read().select("cnpj", lit(1).alias(name))
        for name, table in tables.items()
    )
    counts = source_rows.groupBy("cnpj").agg(
        *(count(name).alias(name) for name in tables)
    )
    gold_metrics = lake.gold_companies.read().select(
        "cnpj", "total_socios", "flag_socio_estrangeiro", "doc_alvo"
    )
    return gold_metrics.join(counts, "cnpj", "left").fillna(0, list(tables))
