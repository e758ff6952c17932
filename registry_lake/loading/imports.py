"""Import already timestamped rows into a lake table."""

import logging
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if

from registry_lake.functions.columns import filled
from registry_lake.functions.stamps import month_end, month_start
from registry_lake.operators.skew import lookup_join
from registry_lake.schemas import MONTH
from registry_lake.storage.monthly import MonthlyTable, run_name
from registry_lake.storage.scratch import Scratch

log = logging.getLogger(__name__)


def import_history(table: MonthlyTable, rows: DataFrame) -> int:
    """Append historical rows, skipping timestamps that are already in the table or were removed by retention.

    Uses a single write, even if every row has a different timestamp.
    """
    finished_loads = table.finished_loads()
    rows = table.without_retired(rows)
    if finished_loads:
        rows = lookup_join(
            rows,
            table.read().select(table.spec.stamp).distinct(),
            [table.spec.stamp],
            "left_anti",
        )
    import_count = sum(load.startswith("history_") for load in finished_loads)
    if import_count and rows.isEmpty():
        return 0
    return table.append(rows, f"history_{import_count}")


def append_loads(table: MonthlyTable, rows: DataFrame) -> None:
    """Append each snapshot as a separate load, oldest first, so that retention can delete its files.

    Uses one write per timestamp, which suits snapshots: there is one per run, and each is as large as the registry.
    """
    with Scratch(table.spark) as scratch:
        for stamp, snapshot in scratch.split(
            rows, col(table.spec.stamp).cast("string")
        ).items():
            table.append(snapshot, run_name(datetime.fromisoformat(stamp)))


def append_valid_loads(
    table: MonthlyTable, rows: DataFrame, required_columns: Sequence[str]
) -> DataFrame:
    """Append each load atomically, rejecting the entire load if any required column contains a null.

    Returns one row per load, with its ``rows_offered``, its ``null_keys``, and whether it was ``accepted``.
    """
    timestamp_col = table.spec.stamp
    is_accepted = col("accepted")
    load_results, totals = Scratch(table.spark).save_counted(
        rows.groupBy(timestamp_col)
        .agg(
            count("*").alias("rows_offered"),
            count_if(~filled(*required_columns)).alias("null_keys"),
        )
        .withColumn("accepted", col("null_keys") == 0),
        refused=count_if(~is_accepted),
        null_keys=F.sum("null_keys"),
    )
    if totals["refused"]:
        column_names = " or ".join(required_columns)
        log.warning(
            "%d loads are refused, because %d rows lack %s.",
            totals["refused"],
            totals["null_keys"],
            column_names,
        )
    import_history(
        table,
        lookup_join(
            rows,
            load_results.filter(~is_accepted).select(timestamp_col),
            [timestamp_col],
            "left_anti",
        ),
    )
    return load_results


def partition_summary(table: MonthlyTable) -> DataFrame:
    """Return the bounds, row and load counts, and first and last timestamps of each non-empty month partition."""
    timestamp_col = table.spec.stamp
    return (
        table.read()
        .groupBy(MONTH)
        .agg(
            month_start(F.min(timestamp_col)).alias("month_start"),
            month_end(F.min(timestamp_col)).alias("month_end"),
            count("*").alias("row_count"),
            count_distinct(timestamp_col).alias("loads"),
            F.min(timestamp_col).alias("first_stamp"),
            F.max(timestamp_col).alias("last_stamp"),
        )
    )
