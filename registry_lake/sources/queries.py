"""Queries over delivered archives, extract files and databases."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from registry_lake.errors import RunStopped
from registry_lake.loading.queries import DEFAULT_TIMESTAMP
from registry_lake.operators.skew import salted_join
from registry_lake.schemas import (
    COMPANY_ATTRIBUTES,
    COMPANY_LAYOUT,
    LAYOUTS,
    LOAD_TIMESTAMP,
    LINEAGE_COLUMNS,
    PARTNER_KEY,
    PARTNER_LAYOUT,
    SILVER_COMPANIES,
    SNAPSHOT_TIMESTAMP,
    Layout,
)
from registry_lake.sources import archives, delimited
from registry_lake.sources import database as jdbc
from registry_lake.sources.database import Database
from registry_lake.sources.datasets import read_current_silver, read_table
from registry_lake.storage.results import resolve_output_folder, publish
from registry_lake.storage.scratch import Scratch, materialize

_QUERY_COLUMNS = jdbc.quote_columns(["cnpj", *COMPANY_ATTRIBUTES, LOAD_TIMESTAMP])
COMPANY_QUERY = f"SELECT {_QUERY_COLUMNS} FROM bronze_empresas"


def unpack_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract all archives and return a manifest of the files with their sizes and checksums.

    Files are written to ``landing`` in the output directory, and the report of unreadable archives to ``unreadable``.
    """
    target_dir = resolve_output_folder(spark, output_dir, "unpacked")
    manifest_df, unreadable_df = archives.unpack(
        read_table(spark, data_dir, "zip_archives"), f"{target_dir}/landing"
    )
    publish(unreadable_df, f"{target_dir}/unreadable")
    return manifest_df.drop("landed_path")


def zip_member_scan(
    spark: SparkSession, data_dir: str, layout: Layout = PARTNER_LAYOUT
) -> DataFrame:
    """Read one layout's uncleaned records directly from the archives, using the raw table schema."""
    delivery = archives.parse_archives(
        read_table(spark, data_dir, "zip_archives"), layout, Scratch(spark)
    )
    return delivery.records.select(*layout.fields, *LINEAGE_COLUMNS, "received_at")


def landing_folder_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    layout: Layout = COMPANY_LAYOUT,
) -> DataFrame:
    """Extract one layout's archives and read the files as raw records with lineage to their source archive."""
    landing = f"{resolve_output_folder(spark, output_dir, 'unpacked')}/landing"
    archives_df = read_table(spark, data_dir, "zip_archives").filter(
        col("kind") == layout.kind
    )
    manifest_df, _ = archives.unpack(archives_df, landing)
    records_df = materialize(
        delimited.filter_loadable(archives.read_unpacked(spark, landing, layout))
    )
    joined_df = salted_join(
        records_df,
        manifest_df.withColumnRenamed("landed_path", "source_file"),
        ["source_file"],
    )
    return joined_df.select(*layout.fields, "archive_id", "member_path", "source_pos")


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each archive before loading, reporting its readability, its contents and whether it is a duplicate."""
    return archives.audit(read_table(spark, data_dir, "zip_archives"))


def _read_extract_lines(
    spark: SparkSession, data_dir: str, extract_dir: str | None, *layouts: Layout
) -> DataFrame:
    if extract_dir:
        return delimited.filter_record_lines(
            delimited.read_lines(spark, extract_dir, layouts), layouts
        )
    return delimited.filter_record_lines(
        read_table(spark, data_dir, "csv_lines"), layouts
    ).distinct()


def _scan(lines_df: DataFrame, layout: Layout, output_dir: str | None) -> DataFrame:
    records_df = materialize(delimited.parse_records(lines_df, layout))
    quarantined_df = delimited.quarantined(records_df).select(*delimited.DEFECT_COLUMNS)
    publish(
        quarantined_df,
        resolve_output_folder(
            lines_df.sparkSession, output_dir, f"quarantined-{layout.kind}"
        ),
    )
    return delimited.filter_loadable(records_df).select(
        *layout.fields, *LINEAGE_COLUMNS
    )


def csv_company_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Parse company CSV extracts into named string columns and quarantine lines that cannot be loaded.

    Reads the files under ``extract_dir`` if given, otherwise the dataset.
    """
    lines_df = _read_extract_lines(spark, data_dir, extract_dir, COMPANY_LAYOUT)
    return _scan(lines_df, COMPANY_LAYOUT, output_dir).drop("unused_field")


def csv_partner_scan(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Parse partner CSV extracts into named string columns and quarantine lines that cannot be loaded.

    Reads the files under ``extract_dir`` if given, otherwise the dataset.
    """
    return _scan(
        _read_extract_lines(spark, data_dir, extract_dir, PARTNER_LAYOUT),
        PARTNER_LAYOUT,
        output_dir,
    )


def csv_line_defects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Write and return the malformed lines of CSV extracts with their defect type, so they can be repaired."""
    lines_df = delimited.split_fields(
        _read_extract_lines(spark, data_dir, extract_dir, *LAYOUTS), LAYOUTS
    )
    defects_df = lines_df.filter(col("defect").isNotNull()).select(
        *delimited.DEFECT_COLUMNS
    )
    return publish(defects_df, resolve_output_folder(spark, output_dir, "line-defects"))


def database_query_scan(
    spark: SparkSession,
    data_dir: str,
    database: Database | None = None,
    query: str = COMPANY_QUERY,
    split_column: str | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Load the bronze companies into a database, then read the result of ``query`` in parallel.

    The read is partitioned by ``predicates``, by ranges of ``split_column``, or by an automatically chosen column.
    """
    database = database or Database.from_session(spark)
    table = "bronze_empresas"
    key = [*LINEAGE_COLUMNS, LOAD_TIMESTAMP]
    df = read_table(spark, data_dir, table)
    jdbc.create_table(database, table, df, key)
    jdbc.insert_missing(
        database,
        table,
        df,
        key,
        jdbc.key_range_predicates(df, LINEAGE_COLUMNS, database.connections),
    )
    return jdbc.read_query(spark, database, query, split_column, predicates)


def database_batch_sink(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> DataFrame:
    """Write the silver partners to a database and return the resulting table.

    Writes the oldest snapshot first, then the full history, skipping rows whose keys already exist.
    """
    database = database or Database.from_session(spark)
    table = "silver_socios"
    key = [*PARTNER_KEY, SNAPSHOT_TIMESTAMP]
    history_df = read_table(spark, data_dir, table)
    oldest_df = history_df.filter(
        col(SNAPSHOT_TIMESTAMP) == history_df.agg(F.min(SNAPSHOT_TIMESTAMP)).scalar()
    )
    predicates = jdbc.key_range_predicates(
        history_df, PARTNER_KEY, database.connections
    )
    jdbc.create_table(database, table, history_df, key)
    for batch_df in (oldest_df, history_df):
        jdbc.insert_missing(database, table, batch_df, key, predicates)
    return jdbc.read_ranges(spark, database, table, predicates)
