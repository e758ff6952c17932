"""Streaming jobs that monitor incoming partner records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, col, count, count_if, lag, window

from registry_lake.functions.columns import filled
from registry_lake.functions.stamps import minutes_interval, time_bucket
from registry_lake.operators.skew import salted_join
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.storage.keyed import KeyedTable
from registry_lake.storage.scratch import materialize
from registry_lake.streaming.jobs import StreamJob


class HourlyMonitor(StreamJob):
    """Counts records per hourly tumbling window and flags windows with too many incomplete or foreign records.

    The streaming state is only one small row per hour, so all windows can stay open for late data.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        max_incomplete: float = 0.1,
        max_foreign: float = 0.5,
        rules: Rules = DEFAULT_RULES,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.max_incomplete = max_incomplete
        self.max_foreign = max_foreign
        schema = "window_start timestamp_ntz, records bigint, incomplete bigint, foreign_records bigint"
        self.table = KeyedTable(spark, f"{folder}/hours", schema, ["window_start"])

    def prepare(self, records: DataFrame) -> DataFrame:
        hourly_counts = records.groupBy(window("received_at", "1 hour")).agg(
            count("*").alias("records"),
            count_if(~filled(*self.rules.required_partner_fields)).alias("incomplete"),
            count_if(self.rules.is_foreign(col("pais"))).alias("foreign_records"),
        )
        return hourly_counts.withColumn("window_start", col("window.start"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.table.version():
            self.table.write(batch_df, batch_id)
        else:
            # A replayed batch must still be evaluated, or Spark will not commit its state updates.
            batch_df.write.format("noop").mode("append").save()

    def result(self) -> DataFrame:
        incomplete_ratio, foreign_ratio = (
            col(name) / col("records") for name in ("incomplete", "foreign_records")
        )
        return self.table.read().withColumn(
            "alarm",
            (incomplete_ratio > self.max_incomplete)
            | (foreign_ratio > self.max_foreign),
        )


_BURST_KEY = ("source_file", "slot", "word")


def _extent_aggregates() -> list[Column]:
    agg_funcs = {
        "started_at": F.min,
        "ended_at": F.max,
        "records": F.sum,
        "first_pos": F.min,
        "last_pos": F.max,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _merge_bursts(bursts: DataFrame, key: tuple[str, ...] = _BURST_KEY) -> DataFrame:
    return bursts.groupBy(*key).agg(bit_or("bits").alias("bits"), *_extent_aggregates())


class DeliverySessions(StreamJob):
    """Sessionizes each file's records into deliveries separated by gaps longer than ``gap_minutes``.

    Such a gap cannot occur within a time bucket of that length, so records are pre-aggregated per file and bucket,
    with their positions stored in a bitmap of 64-bit words. Sessions are built from consecutive aggregates, and late
    data can merge two sessions.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_minutes: int = 30):
        super().__init__(spark, folder)
        self.gap_minutes = gap_minutes
        schema = (
            "source_file string, slot bigint, word bigint, bits bigint, started_at timestamp_ntz, "
            "ended_at timestamp_ntz, records bigint, first_pos bigint, last_pos bigint"
        )
        self.table = KeyedTable(
            spark, f"{folder}/bursts", schema, _BURST_KEY, _merge_bursts
        )

    def prepare(self, records: DataFrame) -> DataFrame:
        return records.withColumn(
            "slot", time_bucket(col("received_at"), self.gap_minutes)
        ).selectExpr(
            "source_file",
            "slot",
            "shiftright(source_pos, 6) AS word",
            "shiftleft(1L, int(source_pos & 63)) AS bits",
            "received_at AS started_at",
            "received_at AS ended_at",
            "1L AS records",
            "source_pos AS first_pos",
            "source_pos AS last_pos",
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.write(_merge_bursts(batch_df), batch_id)

    def result(self) -> DataFrame:
        bursts = materialize(self.table.read())
        file_window = Window.partitionBy("source_file").orderBy("slot")
        exceeds_gap = col("started_at") > lag("ended_at").over(
            file_window
        ) + minutes_interval(self.gap_minutes)
        deliveries = (
            _merge_bursts(bursts, ("source_file", "slot"))
            .withColumn("paused", exceeds_gap)
            .select(
                "source_file",
                "slot",
                count_if("paused").over(file_window).alias("delivery"),
            )
        )
        position_bitmaps = _merge_bursts(
            salted_join(bursts, deliveries, ["source_file", "slot"]),
            ("source_file", "delivery", "word"),
        )
        return (
            position_bitmaps.groupBy("source_file", "delivery")
            .agg(F.sum(bit_count("bits")).alias("positions"), *_extent_aggregates())
            .select(
                "source_file",
                "started_at",
                "ended_at",
                "records",
                "positions",
                "first_pos",
                "last_pos",
            )
        )
