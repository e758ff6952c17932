"""Dataset readers. A dataset is a directory with one Parquet file or directory, ``<name>.parquet``, per input table."""

from pyspark.sql import DataFrame, SparkSession

from registry_lake import schemas
from registry_lake.operators.snapshots import snapshot_at
from registry_lake.schemas import LINEAGE_COLUMNS, schema_of
from registry_lake.session import run_concurrently

_ARRIVAL_SCHEMA = schema_of(*LINEAGE_COLUMNS, "received_at")

TABLES = {
    "zip_archives": "archive_id bigint, archive_name string, kind string, received_at timestamp_ntz, zip_bytes binary",
    "csv_lines": f"{schema_of(*LINEAGE_COLUMNS)}, line_bytes binary",
    "raw_empresas": f"{schemas.COMPANY_LAYOUT.schema}, {_ARRIVAL_SCHEMA}",
    "raw_socios": f"{schemas.PARTNER_LAYOUT.schema}, {_ARRIVAL_SCHEMA}",
    "bronze_empresas": schema_of(*schemas.BRONZE_COMPANIES.columns),
    "bronze_socios": schema_of(*schemas.BRONZE_PARTNERS.columns),
    "silver_empresas": schema_of(*schemas.SILVER_COMPANIES.columns),
    "silver_socios": schema_of(*schemas.SILVER_PARTNERS.columns),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a full table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def read_current_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest silver company snapshot."""
    return snapshot_at(read_table(spark, data_dir, "silver_empresas"))


def read_current_partners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the latest silver partner snapshot."""
    return snapshot_at(read_table(spark, data_dir, "silver_socios"))


def read_current_silver(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read the latest silver company and partner snapshots."""
    return run_concurrently(
        spark,
        lambda: read_current_companies(spark, data_dir),
        lambda: read_current_partners(spark, data_dir),
    )


def read_layer(spark: SparkSession, data_dir: str, layer: str) -> list[DataFrame]:
    """Read the full history of the company and partner tables in the raw, bronze or silver layer."""
    return [
        read_table(spark, data_dir, f"{layer}_{kind}")
        for kind in ("empresas", "socios")
    ]
