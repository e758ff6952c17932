"""Tests for layer tables, keyed tables, the catalog and scratch storage."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import (
    assert_true,
    col,
    lit,
    make_dt_interval,
    spark_partition_id,
    when,
)

from registry_lake.errors import InputChangedError, RegistryError, RunStopped
from registry_lake.functions.stamps import timestamp_literal
from registry_lake.loading import queries as loading
from registry_lake.loading.imports import (
    append_loads,
    append_valid_loads,
    import_history,
)
from registry_lake.loading.recovery import FaultInjectingTable
from registry_lake.maintenance import queries as maintenance
from registry_lake.maintenance.merges import (
    ROSTER_ATTRIBUTES,
    get_or_create_table,
    upsert_companies,
)
from registry_lake.maintenance.retention import retain_month_end_snapshots
from registry_lake.maintenance.rollback import roll_back_load
from registry_lake.operators.snapshots import snapshot_at
from registry_lake.plans import gold
from registry_lake.rules import Rules
from registry_lake.schemas import (
    BRONZE_COMPANIES,
    COLUMNS,
    GOLD_COMPANIES,
    PARTNER_KEY,
    SILVER_PARTNERS,
    schema_of,
)
from registry_lake.sources.datasets import read_current_companies, read_table
from registry_lake.storage.keyed import DELETED, KeyedTable
from registry_lake.storage.lake import Lake
from registry_lake.storage.monthly import MonthlyTable
from registry_lake.storage.results import publish, read_published
from registry_lake.storage.scratch import Scratch, shared_folder
from tests.awkward import LOAD_TIMESTAMPS, SNAPSHOT_TIMESTAMPS
from tests.helpers import assert_matches_sql, to_multiset, data_files, table_rows


@pytest.fixture
def history(spark, awkward):
    return read_table(spark, awkward, "silver_socios")


@pytest.fixture
def table(spark, tmp_path):
    return MonthlyTable(spark, str(tmp_path), SILVER_PARTNERS)


@pytest.fixture
def new_process(monkeypatch):
    """Return a function that simulates a new process by clearing the record of written files."""
    return lambda: monkeypatch.setattr("registry_lake.storage.monthly._OWN_FILES", {})


def inject_task_failure(df):
    return df.repartition(4).filter(assert_true(spark_partition_id() < 3).isNull())


def test_failed_append_leaves_no_data_and_can_be_retried(table, history, tmp_path):
    with pytest.raises(PySparkException):
        table.append(inject_task_failure(history), "first")
    assert table.read().isEmpty()
    assert not list(tmp_path.glob("load_month=*/*.parquet"))
    assert table.append(history, "first") == history.count()
    assert table.append(history, "first") == 0
    assert table.append(history, "first_again") == history.count()
    assert to_multiset(table.read().drop("load_month")) == to_multiset(
        history.collect() * 2
    )


def test_orphaned_staging_files_are_not_committed(table, history, tmp_path):
    staging_path = f"{tmp_path}/_temporary/0/task_1_0001_m_000000"
    MonthlyTable(table.spark, staging_path, table.spec).append(history, "first")
    table.append(history, "first")
    assert to_multiset(table.read().drop("load_month")) == to_multiset(history)


def test_partial_load_recovery_preserves_duplicates_and_rejects_changed_input(
    spark, table, history
):
    duplicated_df = history.union(history)
    with pytest.raises(RunStopped):
        FaultInjectingTable(spark, table.path, table.spec).append(duplicated_df, "torn")
    with pytest.raises(InputChangedError):
        table.append(duplicated_df.withColumn("pais", lit("other")), "torn")
    table.append(duplicated_df, "torn")
    assert to_multiset(
        spark.read.parquet(table.path).drop("load_month")
    ) == to_multiset(duplicated_df)


def test_single_month_read_prunes_other_partitions(table, history, tmp_path):
    import_history(table, history)
    for path in tmp_path.glob("load_month=2024_06/*.parquet"):
        path.write_bytes(b"made-up bytes that no reader could open")
    april_df = history.filter("month(data_processamento) = 4")
    for df in (table.read("2024_04"), table.read().filter("load_month = '2024_04'")):
        assert to_multiset(df.drop("load_month")) == to_multiset(april_df)


def test_incremental_import_adds_new_snapshots_without_overwriting_partitions(
    table, history
):
    import_history(table, history.filter("day(data_processamento) < 18"))
    assert (
        import_history(table, history)
        == history.filter("day(data_processamento) >= 18").count()
    )
    assert import_history(table, history) == 0
    assert to_multiset(table.read().drop("load_month")) == to_multiset(history)


@pytest.mark.parametrize("store", [import_history, append_loads])
def test_reads_snapshot_as_of_timestamp(table, history, store):
    store(table, history)
    for as_of, snapshot_ts in {
        None: SNAPSHOT_TIMESTAMPS[3],
        SNAPSHOT_TIMESTAMPS[2]: SNAPSHOT_TIMESTAMPS[2],
        datetime(2024, 5, 9): SNAPSHOT_TIMESTAMPS[1],
    }.items():
        expected = to_multiset(
            row for row in history.collect() if row.data_processamento == snapshot_ts
        )
        assert (
            to_multiset(table.snapshot(as_of).drop("load_month"))
            == to_multiset(snapshot_at(history, as_of))
            == expected
        )
    assert table.snapshot(datetime(2024, 4, 1)).isEmpty()
    assert snapshot_at(history, datetime(2024, 4, 1)).isEmpty()


def test_retention_deletes_only_expired_files_from_current_run(
    spark, table, history, tmp_path
):
    append_loads(table, history)
    files_before = data_files(tmp_path)
    retained_timestamps = {
        row.data_processamento
        for row in retain_month_end_snapshots(table).filter("kept").collect()
    }
    assert retained_timestamps == {
        SNAPSHOT_TIMESTAMPS[0],
        datetime(2024, 5, 20),
        SNAPSHOT_TIMESTAMPS[3],
    }
    files_after = data_files(tmp_path)
    assert files_after.items() < files_before.items()
    expected = [
        row
        for row in history.collect()
        if row.data_processamento in retained_timestamps
    ]
    assert to_multiset(
        spark.read.parquet(table.path).drop("load_month")
    ) == to_multiset(expected)
    assert retain_month_end_snapshots(table).filter("NOT kept").isEmpty()
    assert data_files(tmp_path) == files_after


@pytest.mark.parametrize("store, expired", [(append_loads, 2), (import_history, 0)])
def test_retention_preserves_files_from_previous_runs(
    spark, table, history, tmp_path, new_process, store, expired
):
    store(MonthlyTable(spark, table.path, table.spec), history)
    new_process()
    files_before = data_files(tmp_path)
    retention_df = retain_month_end_snapshots(table)
    assert table.read().count() == sum(
        row.rows_before for row in retention_df.filter("kept").collect()
    )
    assert data_files(tmp_path) == files_before
    assert len(table.expired_files()) == expired


def test_resumed_retention_matches_uninterrupted_run(spark, awkward, history, tmp_path):
    append_loads(Lake(spark, f"{tmp_path}/stopped").silver_partners, history)
    for name in ("stopped", "unbroken"):
        retention_df = maintenance.snapshot_retention(
            spark, awkward, f"{tmp_path}/{name}"
        )
        assert_matches_sql(retention_df, "snapshot_retention", awkward)
    resumed_df, uninterrupted_df = (
        spark.read.parquet(f"{tmp_path}/{name}/silver/socios")
        for name in ("stopped", "unbroken")
    )
    assert (
        to_multiset(resumed_df) == to_multiset(uninterrupted_df)
        and resumed_df.count() < history.count()
    )


def test_committed_view_matches_table_read(
    spark, awkward, history, tmp_path, new_process
):
    loading.layer_tables(spark, awkward, f"{tmp_path}/a lake", prefix="view_")
    new_process()
    table = Lake(spark, f"{tmp_path}/a lake").silver_partners
    retain_month_end_snapshots(table)
    with pytest.raises(RunStopped):
        FaultInjectingTable(spark, table.path, table.spec).append(history, "torn")
    spark.catalog.refreshTable("view_silver.socios")
    assert to_multiset(spark.table("view_silver.socios_committed")) == to_multiset(
        table.read()
    )
    assert (
        spark.read.parquet(*table.expired_files()).count()
        == history.count() - table.read().count()
        > 0
    )
    assert spark.table("view_gold.empresas_committed").isEmpty()


def test_append_valid_loads_job_count_is_independent_of_timestamp_count(
    spark, tmp_path
):
    def count_spark_jobs(num_timestamps):
        load_ts = timestamp_literal(datetime(2024, 1, 31, 23)) + make_dt_interval(
            mins=(col("id") % num_timestamps).cast("int")
        )
        null_columns = {
            name: lit(None).cast(COLUMNS[name][0]) for name in BRONZE_COMPANIES.fields
        }
        cnpj = when(col("id") % 5 > 0, col("id").cast("string"))
        df = spark.range(1000).withColumns(
            {**null_columns, "cnpj": cnpj, "data_ingestao": load_ts}
        )
        table = MonthlyTable(spark, f"{tmp_path}/{num_timestamps}", BRONZE_COMPANIES)
        spark.sparkContext.setLocalProperty(
            "spark.jobGroup.id", f"{num_timestamps} stamps"
        )
        append_valid_loads(table, df, ["cnpj"])
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert table.read().count() == 800
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(
                f"{num_timestamps} stamps"
            )
        )

    assert 0 < count_spark_jobs(5) == count_spark_jobs(1000) < 10


def test_rollback_is_resumable_and_idempotent(spark, awkward, tmp_path, monkeypatch):
    original_retire = MonthlyTable.retire

    def retire_then_crash(table, timestamp):
        original_retire(table, timestamp)
        raise RunStopped

    with monkeypatch.context() as patch, pytest.raises(RunStopped):
        patch.setattr(MonthlyTable, "retire", retire_then_crash)
        maintenance.load_rollback(spark, awkward, str(tmp_path))
    first_run_files = {
        **data_files(tmp_path / "silver"),
        **data_files(tmp_path / "gold"),
    }
    assert_matches_sql(
        maintenance.load_rollback(spark, awkward, str(tmp_path)),
        "load_rollback",
        awkward,
    )
    files_after_resume = data_files(tmp_path)
    assert first_run_files.items() < files_after_resume.items()
    for entity in ("empresas", "socios"):
        remaining_df = read_table(spark, awkward, f"bronze_{entity}").filter(
            col("data_ingestao") > timestamp_literal(min(LOAD_TIMESTAMPS))
        )
        assert to_multiset(
            spark.read.parquet(f"{tmp_path}/bronze/{entity}").drop("load_month")
        ) == to_multiset(remaining_df)
    assert_matches_sql(
        maintenance.load_rollback(spark, awkward, str(tmp_path)),
        "load_rollback",
        awkward,
    )
    assert data_files(tmp_path) == files_after_resume
    with pytest.raises(RegistryError, match="already used"):
        roll_back_load(
            Lake(spark, str(tmp_path)),
            max(LOAD_TIMESTAMPS),
            maintenance.CORRECTION_TIMESTAMP,
        )


def test_rolling_back_the_only_load_removes_all_companies(spark, awkward, dataset):
    first_load = {
        name: [
            row
            for row in table_rows(awkward, name)
            if row["data_ingestao"] == min(LOAD_TIMESTAMPS)
        ]
        for name in ("bronze_empresas", "bronze_socios")
    }
    outcomes = {
        row[1:]
        for row in maintenance.load_rollback(spark, dataset(**first_load)).collect()
    }
    assert outcomes == {("removed", None, None, None, None, None)}


def test_merges_apply_custom_rules(spark, awkward):
    rules = Rules(
        required_partner_fields=("cnpj", "documento_socio", "pais"),
        domestic_countries=("PERU",),
    )
    partners_df = maintenance.insert_if_absent(spark, awkward, rules=rules)
    assert (
        not partners_df.filter("inserted").isEmpty()
        and partners_df.filter("inserted AND pais IS NULL").isEmpty()
    )
    compared_columns = ["cnpj", "total_socios", "flag_socio_estrangeiro"]
    rebuilt_df = gold.companies(
        read_current_companies(spark, awkward), partners_df, rules
    ).select(*compared_columns)
    refreshed_rows = to_multiset(
        maintenance.gold_incremental_refresh(spark, awkward, rules=rules).select(
            *compared_columns
        )
    )
    assert refreshed_rows and refreshed_rows <= to_multiset(rebuilt_df)


def test_catalog_registration_records_metadata_and_is_idempotent(
    spark, awkward, tmp_path
):
    catalog_rows = loading.layer_tables(
        spark, awkward, str(tmp_path), prefix=""
    ).collect()
    assert to_multiset(
        loading.layer_tables(spark, awkward, str(tmp_path), prefix="")
    ) == to_multiset(catalog_rows)
    for row in catalog_rows:
        assert (
            row.column_comment
            and spark.catalog.getTable(f"{row.layer}.{row.table_name}").description
        )
        assert row.is_partition == (row.column_name == "load_month")
        if row.layer == "gold":
            assert row.filled_rows == 0
            continue
        name = f"{row.layer}_{row.table_name}"
        columns = [*read_table(spark, awkward, name).dtypes, ("load_month", "string")]
        assert (row.column_name, row.data_type) == columns[row.ordinal - 1]
        assert row.filled_rows == sum(
            record.get(row.column_name, "") is not None
            for record in table_rows(awkward, name)
        )


def test_keyed_table_matches_dict_model_across_compactions(spark, tmp_path):
    rng, expected = random.Random(1), {}
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], max_folders=3
    )
    for version in range(12):
        keys = rng.sample([None, *range(8)], 5) if version else range(5000)
        rows = [(key, version, rng.random() < 0.3) for key in keys]
        table.write(
            spark.createDataFrame(
                rows, f"key int, value int, {DELETED} boolean"
            ).coalesce(1)
        )
        expected.update(
            {key: None if deleted else value for key, value, deleted in rows}
        )
        assert to_multiset(table.read()) == to_multiset(
            item for item in expected.items() if item[1] is not None
        )
    assert len(list(tmp_path.iterdir())) <= 6
    assert list(
        tmp_path.glob("v-0-0-*")
    ), "small changes must not rewrite the large first version"


def test_keyed_table_ignores_failed_and_replayed_writes(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id bigint", ["id"])
    table.write(spark.range(2))
    with pytest.raises(PySparkException):
        table.write(inject_task_failure(spark.range(100)))
    assert (
        to_multiset(table.write(spark.range(50), version=0))
        == to_multiset(table.read())
        == to_multiset([(0,), (1,)])
    )


@pytest.mark.parametrize(
    "query, changes",
    [
        (maintenance.insert_if_absent, "inserted"),
        (maintenance.company_upsert, "action IN ('inserted', 'updated')"),
        (
            maintenance.partner_roster_merge,
            "action IN ('inserted', 'updated', 'deleted')",
        ),
        (maintenance.gold_incremental_refresh, "true"),
    ],
)
def test_merges_are_idempotent(spark, awkward, tmp_path, query, changes):
    assert not query(spark, awkward, str(tmp_path)).filter(changes).isEmpty()
    assert query(spark, awkward, str(tmp_path)).filter(changes).isEmpty()


def test_incremental_upserts_match_bulk_upsert(spark, awkward, tmp_path):
    expected_df = maintenance.company_upsert(spark, awkward).drop("action")
    table = get_or_create_table(
        str(tmp_path),
        read_current_companies(spark, awkward).select(*expected_df.columns),
        ["cnpj"],
    )
    bronze_df = read_table(spark, awkward, "bronze_empresas")
    for load_ts in LOAD_TIMESTAMPS:
        upsert_companies(
            table,
            bronze_df.filter(bronze_df.data_ingestao == timestamp_literal(load_ts)),
        )
    assert to_multiset(table.read()) == to_multiset(expected_df)


def test_roster_merge_persists_exactly_the_non_deleted_rows(spark, awkward, tmp_path):
    result_df = maintenance.partner_roster_merge(spark, awkward, str(tmp_path))
    table = KeyedTable(
        spark, str(tmp_path), schema_of(*PARTNER_KEY, *ROSTER_ATTRIBUTES), PARTNER_KEY
    )
    assert to_multiset(table.read()) == to_multiset(
        result_df.filter("action <> 'deleted'").drop("action")
    )


def test_gold_refresh_matches_full_rebuild_after_crash_between_table_writes(
    spark, awkward, tmp_path, monkeypatch
):
    original_write = KeyedTable.write

    def crash_before_gold_write(table, df):
        if "doc_alvo" in table.columns and table.version() == 0:
            raise RunStopped
        return original_write(table, df)

    with monkeypatch.context() as patch, pytest.raises(RunStopped):
        patch.setattr(KeyedTable, "write", crash_before_gold_write)
        maintenance.gold_incremental_refresh(spark, awkward, str(tmp_path))
    changed_df = maintenance.gold_incremental_refresh(spark, awkward, str(tmp_path))
    assert_matches_sql(changed_df, "gold_incremental_refresh", awkward)
    stored_df = KeyedTable(
        spark, f"{tmp_path}/gold", schema_of(*GOLD_COMPANIES.fields), ["cnpj"]
    ).read()
    rebuilt_df = gold.companies(
        read_current_companies(spark, awkward),
        maintenance.insert_if_absent(spark, awkward),
    )
    assert to_multiset(stored_df) == to_multiset(
        rebuilt_df.select(*GOLD_COMPANIES.fields)
    )


def test_scratch_writes_to_shared_folder_and_cleans_up_on_exit(spark):
    with Scratch(spark) as scratch:
        saved_path = Path(
            scratch.save(spark.range(3).coalesce(1))
            .inputFiles()[0]
            .removeprefix("file:")
        )
        assert saved_path.exists() and saved_path.is_relative_to(
            shared_folder(spark).removeprefix("file:")
        )
    assert not saved_path.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RegistryError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=cluster_context))


def test_publish_preserves_previous_versions(spark, tmp_path):
    with pytest.raises(RegistryError):
        read_published(spark, str(tmp_path))
    first_version_df = publish(spark.range(1), str(tmp_path))
    publish(spark.range(2), str(tmp_path))
    assert (first_version_df.count(), read_published(spark, str(tmp_path)).count()) == (
        1,
        2,
    )
