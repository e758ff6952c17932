"""Base class for streaming jobs and a helper for reading dataset tables as streams."""

import math
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from registry_lake.sources.datasets import read_table, table_path
from registry_lake.storage.files import Folder, escape_glob

ALL_COLUMNS = ("*",)
BATCHES = 3
BATCH_BYTES_SETTING = "spark.registry_lake.maxBatchBytes"
_DEFAULT_BATCH_BYTES = 16 << 30
_MIN_ROWS_PER_TASK = 10_000


class StreamJob(ABC):
    """Base class for streaming jobs that store their checkpoint and output tables in one folder.

    On restart, Spark replays the unfinished micro-batch with the same batch ID. Writes are idempotent on that ID:
    completed writes are skipped, so no rows are lost or duplicated.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``store``."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's output tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the latest micro-batch."""

    def start(self, *streams: DataFrame, **trigger) -> StreamingQuery:
        """Start or resume the job with a trigger, such as ``processingTime="1 minute"``."""
        writer = (
            self.prepare(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.store)
        )
        checkpoint = f"{self.folder}/checkpoints/{type(self).__name__}"
        return writer.trigger(**trigger).start(checkpointLocation=checkpoint)

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, stop, and return the result."""
        self.start(*streams, availableNow=True).awaitTermination()
        return self.result()


def table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    folder: str,
    columns: Sequence[str] = ALL_COLUMNS,
    batches: int = BATCHES,
) -> DataFrame:
    """Stream the given table columns in roughly ``batches`` micro-batches, or more if needed to fit the size limit.

    The file source cannot split a file across batches, so each call first splits new files into smaller ones under
    ``folder``. A separate staging stream does this and tracks processed files in its checkpoint. Files may be added
    between calls.
    """
    source = Folder(spark, table_path(data_dir, name))
    staging = Folder(spark, f"{folder}/inbox/{name}")
    table_df = read_table(spark, data_dir, name)
    max_batch_bytes = int(
        spark.conf.get(BATCH_BYTES_SETTING, str(_DEFAULT_BATCH_BYTES))
    )
    rows_per_batch = table_df.count() / max(batches, source.size("") / max_batch_bytes)
    files_per_batch = min(
        spark.sparkContext.defaultParallelism, 1 + rows_per_batch // _MIN_ROWS_PER_TASK
    )

    # By default, the file source ignores files more than a week older than the newest file it has seen.
    read_options = {"maxFileAge": "36500d"}
    # Passing a glob pattern allows the table path to be either a file or a directory.
    source_stream = (
        spark.readStream.options(**read_options)
        .schema(table_df.schema)
        .parquet(escape_glob(source.uri) + "{}")
    )
    staging_writer = source_stream.select(*columns).writeStream.options(
        checkpointLocation=staging.child("checkpoint"),
        maxRecordsPerFile=math.ceil(rows_per_batch / files_per_batch),
    )
    staging_writer.trigger(availableNow=True).start(
        staging.child("pieces"), "parquet"
    ).awaitTermination()

    target_batch_bytes = staging.size("pieces") / batches * (1 + 0.25 / files_per_batch)
    reader = spark.readStream.options(
        **read_options,
        maxBytesPerTrigger=max(min(int(target_batch_bytes), max_batch_bytes), 1),
    )
    return reader.schema(table_df.select(*columns).schema).parquet(
        staging.child("pieces")
    )
