"""Helpers for building test inputs and comparing results."""

import io
import zipfile
from collections import Counter
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import registry_lake
from registry_lake.operators.skew import ROWS_PER_TASK_SETTING
from registry_lake.sources.datasets import TABLES, table_path

LARGE_DATA_SETTINGS = {
    ROWS_PER_TASK_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SQL_FILES = {
    path.stem: path
    for path in sorted(Path(registry_lake.__file__).parent.glob("*/sql/*.sql"))
}


def write_dataset(data_dir, **tables):
    """Write all input tables as Parquet. Omitted tables are empty and omitted columns are null."""
    for name, schema in TABLES.items():
        arrow_table = pa.Table.from_pylist(
            tables.get(name, []), to_arrow_schema(StructType.fromDDL(schema))
        )
        pq.write_table(arrow_table, table_path(data_dir, name))
    return str(data_dir)


def table_rows(data_dir, name):
    """Read a dataset table as a list of dicts."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def newest(rows):
    """Return the rows of the latest silver snapshot."""
    latest_timestamp = max(row["data_processamento"] for row in rows)
    return [row for row in rows if row["data_processamento"] == latest_timestamp]


def _normalize_value(value):
    if isinstance(value, float):
        return float(f"{value:.9g}") if abs(value) > 1e-12 else 0.0
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def to_multiset(rows):
    """Convert a DataFrame or iterable to a multiset of rows, rounding floats to nine significant digits."""
    return Counter(
        map(_normalize_value, rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_matches_sql(actual_df, query_name, data_dir):
    """Assert that a DataFrame's columns and rows match the named SQL query run on the dataset in DuckDB."""
    with duckdb.connect() as connection:
        for table in TABLES:
            connection.read_parquet(table_path(data_dir, table)).create_view(table)
        expected = connection.sql(SQL_FILES[query_name].read_text(encoding="utf-8"))
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    """Build a ZIP archive in memory from a mapping of file names to text, encoded as Latin-1."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def make_archive_rows(*archives):
    """Build archive table rows from (kind, bytes) pairs, with IDs starting at 1."""
    return [
        {
            "archive_id": archive_id,
            "archive_name": f"{kind}{archive_id}.zip",
            "kind": kind,
            "received_at": datetime(2025, 1 + archive_id % 2, 11),
            "zip_bytes": content,
        }
        for archive_id, (kind, content) in enumerate(archives, start=1)
    ]


def data_files(folder):
    """Map each Parquet file under a folder to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def count_scanned_rows(df):
    """Return the file scan's output row count, before downstream filters. The plan must have no shuffles."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )
