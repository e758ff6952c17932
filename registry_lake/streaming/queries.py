"""Queries that run a streaming job over a dataset's tables in micro-batches and return the final result.

Each job stores its checkpoint and tables in ``output_dir``. Rerunning with the same directory resumes from the
checkpoint and processes any files added since the last run.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import ARRIVAL_ORDER, PARTNER_KEY
from registry_lake.session import SHUFFLE_PARTITIONS, clone_session, run_concurrently
from registry_lake.sources.datasets import read_current_silver
from registry_lake.storage.results import resolve_output_folder
from registry_lake.streaming.alerts import ForeignPartnerAlerts, UnmatchedPartners
from registry_lake.streaming.current import (
    EarliestPartners,
    LiveReport,
    LatestCompanies,
)
from registry_lake.streaming.ingest import ArchiveIngest, CompanyIngest
from registry_lake.streaming.jobs import ALL_COLUMNS, StreamJob, table_stream
from registry_lake.streaming.monitors import DeliverySessions, HourlyMonitor

_SCREENING_COLUMNS = (*PARTNER_KEY, "nome_socio", "pais", *ARRIVAL_ORDER)


def _run_stream_job(
    job: StreamJob, data_dir: str, **columns_by_table: Sequence[str]
) -> DataFrame:
    """Stream the given columns of each named table through the job."""
    stream_factories = [
        partial(
            table_stream, job.spark, data_dir, name, job.folder, columns_by_table[name]
        )
        for name in columns_by_table
    ]
    return job.catch_up(*run_concurrently(job.spark, *stream_factories))


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each incoming archive into bronze exactly once and return row and company counts per archive."""
    return _run_stream_job(
        ArchiveIngest(spark, resolve_output_folder(spark, output_dir, "lake")),
        data_dir,
        zip_archives=ALL_COLUMNS,
    )


def stream_bronze_companies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and cast incoming company records, append them to bronze exactly once, and return the bronze table."""
    return _run_stream_job(
        CompanyIngest(spark, resolve_output_folder(spark, output_dir, "lake")),
        data_dir,
        raw_empresas=ALL_COLUMNS,
    )


def stream_partner_dedup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean and deduplicate partner records by company and document, keeping the earliest even if it arrives late."""
    return _run_stream_job(
        EarliestPartners(spark, resolve_output_folder(spark, output_dir, "stream")),
        data_dir,
        raw_socios=ALL_COLUMNS,
    )


def stream_company_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming company records, keeping the most recently received record for each company."""
    return _run_stream_job(
        LatestCompanies(spark, resolve_output_folder(spark, output_dir, "stream")),
        data_dir,
        raw_empresas=ALL_COLUMNS,
    )


def stream_company_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Incrementally update the final report from the bronze company and partner streams."""
    job = LiveReport(spark, resolve_output_folder(spark, output_dir, "stream"), rules)
    return _run_stream_job(
        job, data_dir, bronze_empresas=ALL_COLUMNS, bronze_socios=ALL_COLUMNS
    )


def stream_load_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Monitor hourly partner record volume and missing required fields, and flag hours that exceed a threshold."""
    # Each state store partition writes files on every batch, and the hourly state would fit in a single partition.
    monitor_spark = clone_session(spark, {SHUFFLE_PARTITIONS: "4"})
    folder = resolve_output_folder(spark, output_dir, "stream")
    _run_stream_job(
        HourlyMonitor(monitor_spark, folder, rules=rules),
        data_dir,
        raw_socios=_SCREENING_COLUMNS,
    )
    return HourlyMonitor(spark, folder).result()


def stream_delivery_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each file's incoming records to show completion times, gaps and duplicate deliveries."""
    job = DeliverySessions(spark, resolve_output_folder(spark, output_dir, "stream"))
    return _run_stream_job(job, data_dir, raw_socios=ARRIVAL_ORDER)


def stream_foreign_partner_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Emit one alert for each incoming foreign partner of a current company that had no foreign partners."""
    job = ForeignPartnerAlerts(
        spark, resolve_output_folder(spark, output_dir, "stream"), rules
    )
    job.watch(*read_current_silver(spark, data_dir))
    return _run_stream_job(job, data_dir, raw_socios=_SCREENING_COLUMNS)


def stream_unmatched_partners(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return partner records with no matching company record received within three days of them."""
    job = UnmatchedPartners(spark, resolve_output_folder(spark, output_dir, "stream"))
    return _run_stream_job(
        job,
        data_dir,
        raw_empresas=("cnpj", "received_at"),
        raw_socios=("cnpj", *ARRIVAL_ORDER),
    )
