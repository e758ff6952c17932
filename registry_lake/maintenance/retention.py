"""Snapshot retention: keep only the last snapshot of each month."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from registry_lake.schemas import MONTH
from registry_lake.storage.monthly import MonthlyTable
from registry_lake.storage.scratch import materialize


def retain_month_end_snapshots(table: MonthlyTable) -> DataFrame:
    """Expire all but the latest snapshot of each month.

    Retained rows are never moved or rewritten, so an interruption cannot lose them, and months with a single
    snapshot are untouched. Returns one row per snapshot found, with its ``kept`` flag and ``rows_before`` count.
    """
    timestamp_col = col(table.spec.stamp)
    snapshots = (
        table.read().groupBy(timestamp_col, MONTH).agg(count("*").alias("rows_before"))
    )
    is_latest = timestamp_col == F.max(timestamp_col).over(Window.partitionBy(MONTH))
    retention_report = materialize(
        snapshots.select(timestamp_col, MONTH, is_latest.alias("kept"), "rows_before")
    )
    for (expired_timestamp,) in (
        retention_report.filter(~col("kept")).select(timestamp_col).collect()
    ):
        table.retire(expired_timestamp)
    return retention_report
