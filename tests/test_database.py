"""Tests for JDBC reads and writes against an embedded database."""

from dataclasses import replace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, spark_partition_id

from registry_lake.errors import RunStopped
from registry_lake.sources import database as jdbc
from registry_lake.sources import queries
from registry_lake.sources.datasets import read_table
from tests.helpers import to_multiset

KEY = ["company", "document"]


@pytest.fixture
def rows(spark):
    values = [
        ("1" if number % 2 else str(number), f"{number:04d}", number or None)
        for number in range(400)
    ]
    edge_cases = [("", "", -5), ("it's", "é", 7), ("1", "x", 1)]
    return spark.createDataFrame(
        values + edge_cases, "company string, document string, amount int"
    )


@pytest.fixture
def database(spark, rows):
    database = jdbc.Database.embedded(spark)
    jdbc.create_table(database, "stakes", rows, KEY)
    return database


@pytest.mark.parametrize("connections", [1, 3, 16])
def test_partitioned_read_returns_each_row_once(spark, database, rows, connections):
    jdbc.append(database, "stakes", rows, KEY)
    query = """SELECT * FROM stakes WHERE "company" <> '2'"""
    result_df = jdbc.read_query(
        spark, replace(database, connections=connections), query, "amount"
    )
    assert result_df.rdd.getNumPartitions() == connections
    assert to_multiset(result_df) == to_multiset(rows.filter("company <> '2'"))


def test_key_ranges_balance_skewed_data(spark, database, rows):
    jdbc.append(database, "stakes", rows, KEY)
    stored_df = jdbc.read_ranges(
        spark, database, "stakes", jdbc.key_range_predicates(rows, KEY, 8)
    )
    assert to_multiset(stored_df) == to_multiset(rows)
    assert (
        max(
            row["count"]
            for row in stored_df.groupBy(spark_partition_id()).count().collect()
        )
        < rows.count() / 6
    )


@pytest.mark.parametrize("columns", ["*", '"data_ingestao"', '"cnpj"', "COUNT(*) AS n"])
def test_partitioned_read_matches_single_partition_read(
    spark, awkward, database, columns
):
    query = f"SELECT {columns} FROM bronze_empresas"
    single_partition_df = queries.database_query_scan(
        spark, awkward, replace(database, connections=1), query
    )
    partitioned_df = jdbc.read_query(spark, database, query)
    assert (
        to_multiset(partitioned_df) == to_multiset(single_partition_df)
        and single_partition_df.rdd.getNumPartitions() == 1
    )


def test_default_company_query_is_read_in_parallel(spark, sample, database):
    result_df = queries.database_query_scan(spark, sample, database)
    assert (
        max(
            row["count"]
            for row in result_df.groupBy(spark_partition_id()).count().collect()
        )
        < result_df.count() / 2
    )
    predicates = ['"natureza_juridica" IS NULL', '"natureza_juridica" IS NOT NULL']
    assert to_multiset(
        jdbc.read_query(spark, database, queries.COMPANY_QUERY, predicates=predicates)
    ) == to_multiset(result_df)
    assert (
        len(
            jdbc.key_range_predicates(
                read_table(spark, sample, "bronze_empresas"), ["source_file"], 8
            )
        )
        > 3
    )


@pytest.mark.parametrize("column", ["code", "name", "note"])
def test_string_only_result_is_read_in_parallel(spark, database, column):
    edge_cases = [None, "", " ", "it's", "é\n", "日本", "9" * 40_000]
    names = [
        *(f"{number * 7919 % 1000:03d} LTDA" for number in range(400)),
        *edge_cases,
    ]
    values = [(f"BR-000{number:03d}", name, None) for number, name in enumerate(names)]
    texts_df = spark.createDataFrame(values, "code string, name string, note string")
    jdbc.create_table(database, "texts", texts_df, ["code"])
    jdbc.append(database, "texts", texts_df, ["code"])
    result_df = jdbc.read_query(spark, database, f'SELECT "{column}" FROM texts')
    assert to_multiset(result_df) == to_multiset(texts_df.select(column))
    max_partition_rows = max(
        row["count"]
        for row in result_df.groupBy(spark_partition_id()).count().collect()
    )
    assert (
        max_partition_rows == len(names)
        if column == "note"
        else max_partition_rows < len(names) / 6
    )


def test_interrupted_insert_keeps_committed_batches(spark, database, rows, monkeypatch):
    monkeypatch.setattr(jdbc, "BATCH_ROWS", 150)
    serial_db = replace(database, connections=1)
    predicates = jdbc.key_range_predicates(rows, KEY, 2)
    committed_counts = []

    def stop_after_first_commit():
        committed_counts.append(
            jdbc.read_ranges(spark, database, "stakes", predicates).count()
        )
        if len(committed_counts) == 1:
            raise RunStopped

    with pytest.raises(RunStopped):
        jdbc.insert_missing(
            serial_db, "stakes", rows, KEY, predicates, stop_after_first_commit
        )
    assert (
        jdbc.insert_missing(
            serial_db, "stakes", rows, KEY, predicates, stop_after_first_commit
        )
        == 253
    )
    assert committed_counts == [150, 300, 403]


def test_insert_recovers_from_task_retry_after_commit(
    spark, database, rows, monkeypatch
):
    original_append = jdbc.append

    def commit_some_rows_twice(*args):
        monkeypatch.undo()
        for _ in range(2):
            original_append(database, "stakes", rows.filter("amount < 50"), KEY)

    monkeypatch.setattr(jdbc, "append", commit_some_rows_twice)
    predicates = jdbc.key_range_predicates(rows, KEY, 2)
    jdbc.insert_missing(database, "stakes", rows, KEY, predicates)
    assert to_multiset(
        jdbc.read_ranges(spark, database, "stakes", predicates)
    ) == to_multiset(rows)


def test_non_retryable_database_errors_propagate(spark, database, rows):
    with pytest.raises(Py4JJavaError, match="cannot accept a NULL"):
        jdbc.insert_missing(
            database,
            "stakes",
            rows.withColumn("company", lit(None).cast("int")),
            KEY[1:],
            ["1 = 1"],
        )
    with pytest.raises((Py4JJavaError, PySparkException)):
        jdbc.read_query(spark, database, "SELECT * FROM missing", "amount")
