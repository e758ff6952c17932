"""Point-in-time lookups and snapshot comparisons for tables that store a full snapshot per run."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from registry_lake.functions.stamps import timestamp_literal
from registry_lake.schemas import SNAPSHOT_TIMESTAMP
from registry_lake.storage.scratch import broadcast_if_small


def get_latest_timestamp(
    df: DataFrame,
    timestamp_col: str = SNAPSHOT_TIMESTAMP,
    as_of: datetime | None = None,
) -> datetime | None:
    """Return the latest timestamp, at or before ``as_of`` if given, or None if there is none."""
    if as_of is not None:
        df = df.filter(col(timestamp_col) <= timestamp_literal(as_of))
    return df.agg(F.max(timestamp_col)).first()[0]


def snapshot_at(
    df: DataFrame,
    as_of: datetime | None = None,
    timestamp_col: str = SNAPSHOT_TIMESTAMP,
) -> DataFrame:
    """Return the snapshot that was current at ``as_of``, or the latest snapshot by default."""
    return df.filter(
        col(timestamp_col)
        == timestamp_literal(get_latest_timestamp(df, timestamp_col, as_of))
    )


def snapshot_calendar(df: DataFrame) -> DataFrame:
    """Return each snapshot's timestamp, 1-based ``snapshot_no``, ``later_snapshots`` count and ``next_stamp``."""
    window = Window.orderBy(SNAPSHOT_TIMESTAMP)
    calendar_cols = {
        "snapshot_no": row_number().over(window),
        "later_snapshots": count("*").over(Window.partitionBy())
        - row_number().over(window),
        "next_stamp": lead(SNAPSHOT_TIMESTAMP).over(window),
    }
    return broadcast_if_small(
        df.select(SNAPSHOT_TIMESTAMP).distinct().withColumns(calendar_cols)
    )


def snapshot_transitions(
    df: DataFrame, key: Sequence[str], value_cols: Sequence[str], calendar: DataFrame
) -> DataFrame:
    """Pair each key's values across consecutive snapshots, using one scan and one shuffle.

    Returns the key, the later snapshot's timestamp, and the structs ``old`` and ``new``. A struct is null if the
    key is absent from its snapshot. Keys must be unique within a snapshot, which keeps window partitions small.
    """
    key_window = Window.partitionBy(*key).orderBy("snapshot_no")
    snapshot_no = col("snapshot_no")
    state = struct(*value_cols)
    windowed = df.join(calendar, SNAPSHOT_TIMESTAMP).withColumns(
        {
            "before": when(
                lag(snapshot_no).over(key_window) == snapshot_no - 1,
                lag(state).over(key_window),
            ),
            "stays": lead(snapshot_no).over(key_window).eqNullSafe(snapshot_no + 1),
        }
    )

    def build_transition(timestamp_col: str, old: Column, new: Column) -> Column:
        return struct(
            col(timestamp_col).alias(SNAPSHOT_TIMESTAMP),
            old.alias("old"),
            new.alias("new"),
        )

    upsert = when(
        snapshot_no > 1, build_transition(SNAPSHOT_TIMESTAMP, col("before"), state)
    )
    deletion = when(~col("stays"), build_transition("next_stamp", state, lit(None)))
    return windowed.select(*key, inline(array(upsert, deletion))).filter(
        col(SNAPSHOT_TIMESTAMP).isNotNull()
    )
