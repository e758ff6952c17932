"""Streaming jobs that append to the bronze tables. Each job uses the lake root as its folder."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    count,
    count_distinct,
    explode,
    lit,
    regexp_count,
    sequence,
    transform,
)

from registry_lake.loading.stages import load_archives
from registry_lake.operators.dedup import union_by_name
from registry_lake.plans import bronze
from registry_lake.schemas import (
    COMPANY_LAYOUT,
    LAYOUTS,
    LOAD_TIMESTAMP,
    PARTNER_LAYOUT,
    schema_of,
)
from registry_lake.session import run_concurrently
from registry_lake.storage.keyed import KeyedTable
from registry_lake.storage.lake import Lake
from registry_lake.streaming.jobs import StreamJob


class CompanyIngest(StreamJob):
    """Cleans and casts raw company records, and appends each batch to bronze as one load."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.table = Lake(spark, folder).bronze_companies

    def prepare(self, records_df: DataFrame) -> DataFrame:
        return bronze.companies(bronze.stamp_on_receipt(records_df))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(batch_df, f"records_{batch_id}")

    def result(self) -> DataFrame:
        return self.table.read()


class ArchiveIngest(StreamJob):
    """Loads archives into bronze, using arrival time as the load timestamp, and tracks them in a manifest table.

    Invalid archives and records are quarantined without failing the job.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.lake = Lake(spark, folder)
        schema = f"{schema_of('archive_id', 'archive_name')}, kind string, {schema_of(LOAD_TIMESTAMP)}"
        self.register = KeyedTable(
            spark, f"{folder}/received_archives", schema, ["archive_id"]
        )

    def prepare(self, archives_df: DataFrame) -> DataFrame:
        return archives_df

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        load_tasks = [
            partial(
                load_archives, self.lake, batch_df, layout, f"archives_{batch_id}", None
            )
            for layout in LAYOUTS
        ]
        run_concurrently(self.spark, *load_tasks)
        self.register.write(bronze.stamp_on_receipt(batch_df), batch_id)

    def result(self) -> DataFrame:
        """Return each archive with its row count and distinct company count in bronze."""
        tables = {
            COMPANY_LAYOUT.kind: self.lake.bronze_companies,
            PARTNER_LAYOUT.kind: self.lake.bronze_partners,
        }
        bronze_df = union_by_name(
            table.read().withColumn("kind", lit(kind)) for kind, table in tables.items()
        )
        # Archive names and member paths can both contain slashes, so try each slash as the separator.
        depths = sequence(lit(1), regexp_count("source_file", lit("/")))
        prefixes = transform(
            depths,
            lambda depth: call_function(
                "substring_index", "source_file", lit("/"), depth
            ),
        )
        join_keys = ["archive_name", "kind", LOAD_TIMESTAMP]
        counts_df = (
            bronze_df.withColumn("archive_name", explode(prefixes))
            .groupBy(*join_keys)
            .agg(
                count("*").alias("rows_stored"),
                count_distinct("cnpj").alias("companies"),
            )
        )
        summary_df = self.register.read().join(counts_df, join_keys, "left").fillna(0)
        return summary_df.select(
            "archive_id", "kind", LOAD_TIMESTAMP, "rows_stored", "companies"
        )
