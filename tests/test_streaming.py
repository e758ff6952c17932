"""Tests that streams recover from crashes and that results are independent of batching and arrival order."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from registry_lake.errors import RunStopped
from registry_lake.plans import gold, silver
from registry_lake.rules import Rules
from registry_lake.sources.datasets import TABLES, read_layer, read_table, table_path
from registry_lake.storage.keyed import KeyedTable
from registry_lake.storage.monthly import MonthlyTable
from registry_lake.streaming import queries
from registry_lake.streaming.alerts import UnmatchedPartners
from registry_lake.streaming.current import LiveReport
from registry_lake.streaming.jobs import BATCH_BYTES_SETTING, table_stream
from registry_lake.streaming.monitors import DeliverySessions
from tests.helpers import SQL_FILES, assert_matches_sql, to_multiset, count_scanned_rows

NOON = datetime(2024, 10, 12, 12)


def run_with_crash_and_restart(query, spark, data_dir, job_dir, monkeypatch):
    """Crash the query after the second micro-batch's first write, before Spark commits the batch, then restart it."""
    original_write = KeyedTable.write
    original_write_files = MonthlyTable.write_files

    def write_then_crash(table, df, version):
        written_df = original_write(table, df, version)
        if version == 1:
            raise RunStopped
        return written_df

    def write_files_then_crash(table, df, load_id):
        original_write_files(table, df, load_id)
        if load_id.endswith("_1"):
            raise RunStopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="RunStopped"
    ):
        patch.setattr(KeyedTable, "write", write_then_crash)
        patch.setattr(MonthlyTable, "write_files", write_files_then_crash)
        query(spark, data_dir, str(job_dir))
    result_df = query(spark, data_dir, str(job_dir))
    assert sorted(
        path.name for path in job_dir.glob("checkpoints/*/commits/[0-9]")
    ) == ["0", "1", "2"]
    return result_df


@pytest.mark.parametrize(
    "name", [name for name in SQL_FILES if name.startswith("stream_")]
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    spark, awkward, tmp_path, monkeypatch, name
):
    result_df = run_with_crash_and_restart(
        getattr(queries, name), spark, awkward, tmp_path, monkeypatch
    )
    assert_matches_sql(result_df, name, awkward)


def test_archives_are_ingested_exactly_once_after_crash(
    spark, sample, tmp_path, monkeypatch
):
    resumed_df = run_with_crash_and_restart(
        queries.stream_archive_ingest, spark, sample, tmp_path, monkeypatch
    )
    assert to_multiset(resumed_df) == to_multiset(
        queries.stream_archive_ingest(spark, sample)
    )


@pytest.mark.parametrize(
    "name", [name for name in dir(queries) if name.startswith("stream_")]
)
def test_file_added_to_single_file_source_is_processed_exactly_once(
    spark, awkward, tmp_path, name
):
    def write_part_and_run(part_index):
        for table_name in TABLES:
            arrow_table = pq.read_table(table_path(awkward, table_name))
            table_dir = Path(table_path(tmp_path, table_name))
            split_index = (
                len(arrow_table)
                if table_name.startswith("silver")
                else len(arrow_table) * 3 // 4
            )
            table_dir.mkdir(exist_ok=True)
            pq.write_table(
                [arrow_table[:split_index], arrow_table[split_index:]][part_index],
                table_dir / f"{part_index}.parquet",
            )
        return query(spark, str(tmp_path), f"{tmp_path}/job")

    query = getattr(queries, name)
    write_part_and_run(0)
    assert len(list(tmp_path.glob("job/checkpoints/*/commits/[0-9]"))) > 1
    if name in SQL_FILES:
        assert_matches_sql(write_part_and_run(1), name, awkward)
    else:
        assert to_multiset(write_part_and_run(1)) == to_multiset(query(spark, awkward))


def test_micro_batches_respect_byte_limit(spark, sample, settings, tmp_path):
    settings({BATCH_BYTES_SETTING: "40000"})
    row_counts = []
    stream_df = table_stream(spark, sample, "raw_socios", str(tmp_path), batches=1)
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, _: row_counts.append(batch_df.count())
    ).trigger(availableNow=True)
    writer.start(checkpointLocation=f"{tmp_path}/checkpoint").awaitTermination()
    source_path = Path(table_path(sample, "raw_socios"))
    assert (
        sum(row_counts) == pq.read_table(source_path).num_rows
        and max(row_counts) / sum(row_counts) <= 41_000 / source_path.stat().st_size
    )


def test_stream_and_batch_reports_match_with_custom_rules(spark, awkward):
    rules = Rules(
        required_partner_fields=("cnpj",),
        newest_wins=True,
        domestic_countries=("PERU",),
        target_size="01",
    )
    companies_df, partners_df = read_layer(spark, awkward, "bronze")
    batch_report_df = gold.report(
        gold.companies(
            silver.companies(companies_df, rules),
            silver.partners(partners_df, rules),
            rules,
        )
    )
    default_report_df = gold.report(
        gold.companies(silver.companies(companies_df), silver.partners(partners_df))
    )
    assert (
        to_multiset(queries.stream_company_report(spark, awkward, rules=rules))
        == to_multiset(batch_report_df)
        != to_multiset(default_report_df)
    )


def test_bucket_pruning_limits_state_scan_for_small_batch(spark, tmp_path):
    timestamp_columns = {
        name: lit(NOON).cast("timestamp_ntz")
        for name in ("received_at", "data_ingestao")
    }
    state_df = spark.range(0, 200_000, 1, 2).selectExpr(
        "'1' AS cnpj",
        "string(id) AS documento_socio",
        "'f' AS source_file",
        "id AS source_pos",
        "id % 100 AS slot",
    )
    state_df = state_df.withColumns({**timestamp_columns, "foreign": lit(0)})
    batch_df = state_df.filter("source_pos IN (7, 70001)")
    for table in (
        LiveReport(spark, str(tmp_path)).partners,
        UnmatchedPartners(spark, str(tmp_path)).unmatched,
    ):
        table.write(state_df)
        pruned_df = table.read(buckets=table.buckets_of(batch_df, margin=1))
        assert count_scanned_rows(pruned_df) <= 20_000
        assert to_multiset(batch_df.select(*table.columns)) <= to_multiset(pruned_df)


def test_report_is_independent_of_batch_size_and_arrival_order(
    spark, awkward, tmp_path
):
    table_names = ["bronze_empresas", "bronze_socios"]
    for name, num_files in zip(table_names, (5, 20), strict=True):
        read_table(spark, awkward, name).repartition(num_files).write.parquet(
            table_path(str(tmp_path), name)
        )
    job = LiveReport(spark, f"{tmp_path}/job")
    result_df = job.catch_up(
        *(
            table_stream(spark, str(tmp_path), name, job.folder, batches=20)
            for name in table_names
        )
    )
    assert job.report.version() >= 19
    assert_matches_sql(result_df, "stream_company_report", awkward)


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends rows to a job's source directories, runs the job and returns its sorted result."""

    def append_and_run(job, **tables):
        for name, rows in tables.items():
            spark.createDataFrame(rows, TABLES[name]).coalesce(1).write.mode(
                "append"
            ).parquet(f"{tmp_path}/{name}")
        streams = [
            spark.readStream.schema(TABLES[name]).parquet(f"{tmp_path}/{name}")
            for name in tables
        ]
        return sorted(job.catch_up(*streams).collect())

    return append_and_run


def make_stream_record(position, **time_offset):
    return {
        "cnpj": "1",
        "source_file": "f",
        "source_pos": position,
        "received_at": NOON + timedelta(**time_offset),
    }


def test_late_record_merges_two_delivery_sessions(spark, tmp_path, arrive):
    job = DeliverySessions(spark, f"{tmp_path}/job")
    assert (
        len(
            arrive(
                job,
                raw_socios=[make_stream_record(-1), make_stream_record(63, hours=1)],
            )
        )
        == 2
    )
    merged_sessions = arrive(job, raw_socios=[make_stream_record(63, minutes=30)])
    assert merged_sessions == [("f", NOON, NOON + timedelta(hours=1), 3, 2, -1, 63)]


def test_late_company_matches_partners_within_inclusive_time_window(
    spark, tmp_path, arrive
):
    job = UnmatchedPartners(spark, f"{tmp_path}/job")
    partners = [
        make_stream_record(1, hours=-72, microseconds=-1),
        make_stream_record(2, hours=-72),
        make_stream_record(3, hours=72),
    ]
    assert len(arrive(job, raw_empresas=[], raw_socios=partners)) == 3
    unmatched_rows = arrive(
        job,
        raw_empresas=[make_stream_record(1)],
        raw_socios=[make_stream_record(4, hours=72, microseconds=1), partners[1]],
    )
    assert [row.source_pos for row in unmatched_rows] == [1, 4]


def test_late_partner_with_earlier_source_position_clears_foreign_flag(
    spark, tmp_path, arrive
):
    def make_bronze_record(position, **fields):
        return {
            "cnpj": "1",
            "source_file": "f",
            "source_pos": position,
            "data_ingestao": NOON,
            **fields,
        }

    job = LiveReport(spark, f"{tmp_path}/job")
    company = make_bronze_record(1, razao_social="A", natureza_juridica=2062)
    foreign_partner = make_bronze_record(
        2, nome_socio="B", documento_socio="7", pais="PERU"
    )
    assert arrive(job, bronze_empresas=[], bronze_socios=[foreign_partner]) == []
    assert arrive(job, bronze_empresas=[company], bronze_socios=[]) == [
        ("1", 1, True, False)
    ]
    earlier_record = {**foreign_partner, "source_pos": 1, "pais": "BRA"}
    assert arrive(job, bronze_empresas=[], bronze_socios=[earlier_record]) == [
        ("1", 1, False, False)
    ]
