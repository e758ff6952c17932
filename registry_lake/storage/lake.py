"""The lake's bronze, silver and gold tables, and their registration in the Spark catalog."""

import hashlib
import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, inline, lit, struct

from registry_lake import schemas
from registry_lake.schemas import COLUMNS, MONTH, TableSpec
from registry_lake.storage.files import escape_glob
from registry_lake.storage.monthly import MonthlyTable, run_name


class Lake:
    """The five medallion tables under ``root``. Each is created in storage on its first load."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.bronze_companies = self._table(schemas.BRONZE_COMPANIES)
        self.bronze_partners = self._table(schemas.BRONZE_PARTNERS)
        self.silver_companies = self._table(schemas.SILVER_COMPANIES)
        self.silver_partners = self._table(schemas.SILVER_PARTNERS)
        self.gold_companies = self._table(schemas.GOLD_COMPANIES)

    @property
    def tables(self) -> list[MonthlyTable]:
        """The medallion tables, in the order a pipeline run writes them."""
        return [
            self.bronze_companies,
            self.bronze_partners,
            self.silver_companies,
            self.silver_partners,
            self.gold_companies,
        ]

    @property
    def catalog_prefix(self) -> str:
        """A prefix for catalog database names, unique to this lake's root path."""
        return f"lake_{hashlib.sha256(self.root.encode()).hexdigest()[:12]}_"

    def faulty_archives(self, kind: str) -> MonthlyTable:
        """Return the quarantine table for invalid archives of the given kind."""
        return self._table(schemas.QUARANTINED_ARCHIVES, f"{kind}_")

    def quarantined_records(self, kind: str) -> MonthlyTable:
        """Return the quarantine table for rejected records of the given kind."""
        return self._table(schemas.QUARANTINED_RECORDS, f"{kind}_")

    def _table(self, spec: TableSpec, prefix: str = "") -> MonthlyTable:
        return MonthlyTable(
            self.spark, f"{self.root}/{spec.layer}/{prefix}{spec.name}", spec
        )


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def catalog_name(table: MonthlyTable, prefix: str = "") -> str:
    """Return the table's qualified SQL name. A database prefix lets several lakes share one catalog."""
    return f"`{prefix}{table.spec.layer}`.`{table.spec.name}`"


def declare(table: MonthlyTable, prefix: str = "") -> None:
    """Register a table and its comments in the catalog. Subsequent calls add any new monthly partitions.

    The catalog table reads every file. The view with the ``_committed`` suffix matches ``MonthlyTable.read``.
    """
    spark = table.spark
    spec = table.spec
    table_name = catalog_name(table, prefix)
    columns_ddl = ", ".join(
        f"{column} {COLUMNS[column][0]} COMMENT {_quote_literal(COLUMNS[column][1])}"
        for column in (*spec.columns, MONTH)
    )
    table.create()
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS `{prefix}{spec.layer}` LOCATION {_quote_literal(table.path.rpartition('/')[0])}"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table_name} ({columns_ddl}) USING parquet PARTITIONED BY ({MONTH}) "
        f"LOCATION {_quote_literal(table.path)} COMMENT {_quote_literal(spec.comment)}"
    )
    if partitions_ddl := " ".join(
        f"PARTITION ({MONTH} = {_quote_literal(month)})" for month in table.months()
    ):
        spark.sql(f"ALTER TABLE {table_name} ADD IF NOT EXISTS {partitions_ddl}")
    spark.catalog.refreshTable(table_name)
    spark.sql(
        f"CREATE OR REPLACE VIEW {table_name.removesuffix('`')}_committed` AS {_committed_rows_sql(table, table_name)}"
    )


def _committed_rows_sql(table: MonthlyTable, table_name: str) -> str:
    """Build a query for committed rows, excluding soft-deleted timestamps. Markers are read at query time."""
    markers_table = f"text.`{escape_glob(table.marker_path).replace('`', '``')}`"
    load_name_sql = "substring_index(value, '.', 1)"
    run_name_sql = f"rpad(translate(string({table.spec.stamp}), ' -:.', 'T'), {len(run_name(datetime.max))}, '0')"
    return f"""
        SELECT * FROM {table_name}
        WHERE substring_index(_metadata.file_name, '-', 1)
            IN (SELECT {load_name_sql} FROM {markers_table} WHERE value LIKE '%.finished')
        AND {run_name_sql} NOT IN (SELECT {load_name_sql} FROM {markers_table} WHERE value LIKE '%.retired')
    """


def describe(table: MonthlyTable, prefix: str = "") -> DataFrame:
    """Return one row per column of a registered table, with its catalog metadata and non-null count."""
    spark = table.spark
    table_name = catalog_name(table, prefix)
    table_metadata = json.loads(
        spark.sql(f"DESCRIBE TABLE EXTENDED {table_name} AS JSON").first()[0]
    )
    df = spark.table(table_name)
    column_profiles = [
        struct(
            lit(table.spec.layer).alias("layer"),
            lit(table.spec.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(ordinal).alias("ordinal"),
            lit(field.dataType.simpleString()).alias("data_type"),
            lit(field.name in table_metadata["partition_columns"]).alias(
                "is_partition"
            ),
            count(field.name).alias("filled_rows"),
            lit(field.metadata["comment"]).alias("column_comment"),
        )
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    return df.agg(array(*column_profiles).alias("columns")).select(inline("columns"))
