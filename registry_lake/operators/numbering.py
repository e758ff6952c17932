"""Row numbering for groups that are too large for a single window partition.

Each group is split into sorted runs, each written by one task. A row's number is its position in its run plus the
total length of the preceding runs, so the window function only processes one summary row per run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from registry_lake.storage.scratch import materialize

RUN = "_run"
_SERIAL = "_serial"
_OFFSET = "_shift"


class Numbering:
    """Assign row numbers within groups.

    ``rows`` must have a ``RUN`` column that orders the runs of a group, and each run's rows must be contiguous and
    sorted within one partition. The rows are materialized eagerly so that recomputing a lost task cannot renumber them.
    """

    def __init__(self, rows: DataFrame, group: Sequence[str]):
        self._run_key = [*group, RUN]
        self._rows = materialize(
            rows.withColumn(_SERIAL, monotonically_increasing_id())
        )
        runs = self._rows.groupBy(*self._run_key).agg(
            F.max(_SERIAL).alias("last"), count("*").alias("length")
        )
        group_window = Window.partitionBy(*group)
        self.runs = runs.select(
            *self._run_key,
            (F.sum("length").over(group_window.orderBy(RUN)) - col("last")).alias(
                _OFFSET
            ),
            F.sum("length").over(group_window).alias("group_size"),
        )

    @classmethod
    def sorted_by(
        cls, rows: DataFrame, group: Sequence[str], order_by: Sequence[str]
    ) -> "Numbering":
        """Number rows by the ``order_by`` columns. Range partitioning splits large groups into evenly sized runs."""
        sorted_rows = rows.repartitionByRange(*group, *order_by).sortWithinPartitions(
            *group, *order_by
        )
        return cls(sorted_rows.withColumn(RUN, spark_partition_id()), group)

    def numbered(self, runs: DataFrame | None = None) -> DataFrame:
        """Return the rows with their 1-based ``row_no`` and their ``group_size``.

        To add group-level attributes, join them to ``self.runs`` and pass the result as ``runs``. They are then
        joined to the rows on the run key, which avoids shuffling a whole group into one partition.
        """
        joined = self._rows.join(self.runs if runs is None else runs, self._run_key)
        return joined.withColumn("row_no", col(_SERIAL) + col(_OFFSET)).drop(
            RUN, _SERIAL, _OFFSET
        )
