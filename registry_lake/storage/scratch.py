"""Intermediate results materialized as Parquet in the cluster's shared checkpoint folder.

A materialized result survives executor loss, truncates the lineage of an iterative job, and has a known size,
so Spark broadcasts it only when it is actually small.
"""

import tempfile
import uuid
from collections import Counter
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from registry_lake.errors import RegistryError
from registry_lake.storage.files import Folder
from registry_lake.storage.tally import MetricsCollector

BROADCAST_ROWS = 100_000
_PROCESS_ID = uuid.uuid4().hex


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RegistryError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="registry-lake-"))
    return sc.getCheckpointDir()


def _application_scratch(spark: SparkSession) -> Folder:
    """Get or create the application's scratch folder, which is deleted on exit."""
    shared_root = Folder(spark, shared_folder(spark))
    name = f"scratch-{spark.sparkContext.applicationId}-{_PROCESS_ID}"
    folder = Folder(spark, shared_root.child(name))
    if not folder.exists():
        folder.create()
        shared_root.remove_own_at_exit(name)
    return folder


class Scratch:
    """Temporary storage for a job's intermediate results.

    Results are deleted when the application ends or, when used as a context manager, when the block exits.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = _application_scratch(spark)
        self._names: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *exc_info) -> None:
        self.keep_last(0)

    def new_path(self) -> str:
        """Allocate a unique scratch path without creating it."""
        self._names.append(uuid.uuid4().hex)
        return self._folder.child(self._names[-1])

    def save(self, rows: DataFrame, **options) -> DataFrame:
        """Materialize a DataFrame as Parquet with the given writer options, and read it back."""
        path = self.new_path()
        rows.write.options(**options).option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        ).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def save_counted(
        self, rows: DataFrame, **aggregates: Column
    ) -> tuple[DataFrame, Counter]:
        """Like ``save``, but also return the given aggregates and the row count (under the key ``rows``)."""
        metrics = MetricsCollector()
        materialized_df = self.save(
            metrics.watch(rows, rows=F.count("*"), **aggregates)
        )
        return materialized_df, metrics.totals()

    def split(self, rows: DataFrame, partition_col: Column) -> dict[str, DataFrame]:
        """Split rows into one DataFrame per partition value, such as a month or load, in a single pass.

        This avoids the full scan per value that repeated filtering would need. The result is sorted by key.
        """
        folder = Folder(self._spark, self.new_path())
        rows.withColumn("part", partition_col).write.partitionBy("part").parquet(
            folder.uri
        )
        paths = {
            unquote(name.removeprefix("part=")): folder.child(name)
            for name in folder.glob("part=*")
        }
        return {
            value: self._spark.read.schema(rows.schema).parquet(paths[value])
            for value in sorted(paths)
        }

    def keep_last_part(self, partition_value: str) -> None:
        """Delete one partition of the second-to-last split, so an iterative job retains only its other partitions."""
        for name in self._names[-2:-1]:
            self._folder.remove_own(f"{name}/part={partition_value}")

    def keep_last(self, count: int) -> None:
        """Delete all but the latest ``count`` results to limit storage use in iterative jobs."""
        while len(self._names) > count:
            self._folder.remove_own(self._names.pop(0))


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so it can be reused without recomputation."""
    return Scratch(rows.sparkSession).save(rows)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize narrow rows, such as one per load, and add a broadcast hint if within ``BROADCAST_ROWS``."""
    materialized_df, totals = Scratch(rows.sparkSession).save_counted(rows)
    return (
        broadcast(materialized_df)
        if totals["rows"] <= BROADCAST_ROWS
        else materialized_df
    )
