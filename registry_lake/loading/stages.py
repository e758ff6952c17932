"""The five pipeline stages. Each can run independently, fails fast, and is a no-op if its load has already finished."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from registry_lake.errors import InvalidArchivesError, TypeConversionError
from registry_lake.functions.stamps import timestamp_literal
from registry_lake.plans import bronze, gold, silver
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import (
    COMPANY_KEY,
    COMPANY_LAYOUT,
    LOAD_TIMESTAMP,
    PARTNER_KEY,
    Layout,
)
from registry_lake.session import run_concurrently
from registry_lake.sources.archives import UNRECOGNISED, ParsedArchives, parse_archives
from registry_lake.storage.lake import Lake
from registry_lake.storage.monthly import MonthlyTable, run_name
from registry_lake.storage.scratch import Scratch
from registry_lake.storage.tally import MetricsCollector

log = logging.getLogger(__name__)

Plan = Callable[[DataFrame, MetricsCollector], DataFrame]


@dataclass(frozen=True)
class StageReport:
    """Metrics for a stage run. ``rows_offered`` is counted after filtering, ``rows_written`` after deduplication."""

    stage: str
    rows_read: int = 0
    rows_offered: int = 0
    rows_written: int = 0
    unconvertible_values: int = 0
    quarantined_records: int = 0
    faulty_archives: int = 0
    already_done: bool = False


def _run_stage(
    table: MonthlyTable, load: str, rows: DataFrame, plan: Plan, **initial_counts: int
) -> StageReport:
    """Apply ``plan`` to the rows and append the result. The collected metrics are added to ``initial_counts``."""
    if table.has_finished(load):
        return StageReport(table.spec.stage, already_done=True)
    counts = Counter(initial_counts)
    if rows.isEmpty():
        table.skip(load)
    else:
        metrics = MetricsCollector()
        counts["rows_written"] = table.append(
            plan(metrics.watch(rows, rows_read=F.count("*")), metrics), load
        )
        counts.update(metrics.totals())
    report = StageReport(table.spec.stage, **counts)
    log.info("Load %s: %s", load, report)
    return report


def _track_offered_rows(rows: DataFrame, metrics: MetricsCollector) -> DataFrame:
    return metrics.watch(rows, rows_offered=F.count("*"))


def _count_populated_numerics() -> Column:
    """Count non-null codes and amounts. The decrease after type conversion is the number of unconvertible values."""
    return sum(F.count(name) for name in bronze.COMPANY_CONVERSIONS)


def _raise_on_invalid_archives(parsed: ParsedArchives, kind: str) -> None:
    if not parsed.archive_count:
        raise InvalidArchivesError(f"The delivery has no archive of kind {kind}.")
    if parsed.fault_count:
        examples = ", ".join(
            f"{row.archive_name} ({row.fault})" for row in parsed.faults.take(5)
        )
        raise InvalidArchivesError(
            f"{parsed.fault_count} archives cannot be loaded, among them {examples}."
        )


def _raise_on_unconvertible(companies: DataFrame) -> None:
    before, after = (
        rows.agg(_count_populated_numerics()).first()[0]
        for rows in (companies, bronze.companies(companies))
    )
    if before > after:
        raise TypeConversionError(
            f"{before - after} codes or amounts cannot be converted."
        )


def _company_plan(rows: DataFrame, metrics: MetricsCollector) -> DataFrame:
    typed = bronze.companies(
        metrics.watch(
            rows,
            rows_offered=F.count("*"),
            unconvertible_values=_count_populated_numerics(),
        )
    )
    return metrics.watch(typed, unconvertible_values=-_count_populated_numerics())


def _partner_plan(
    rows: DataFrame, metrics: MetricsCollector, within: Sequence[str] = ()
) -> DataFrame:
    return bronze.partners(_track_offered_rows(rows, metrics), within=within)


def load_company_records(lake: Lake, records: DataFrame, load: str) -> StageReport:
    """Trim and cast timestamped company records, and append them to bronze."""
    return _run_stage(lake.bronze_companies, load, records, _company_plan)


def load_partner_records(lake: Lake, records: DataFrame, load: str) -> StageReport:
    """Deduplicate timestamped partner records by company and document, and append them to bronze."""
    return _run_stage(lake.bronze_partners, load, records, _partner_plan)


def _write_quarantine(
    lake: Lake, parsed: ParsedArchives, kind: str, load: str, stamp: Column
) -> None:
    outputs = [
        (lake.faulty_archives(kind), parsed.faults, parsed.fault_count),
        (lake.quarantined_records(kind), parsed.quarantined, parsed.quarantined_count),
    ]
    appends = [
        partial(table.append, rows.withColumn(LOAD_TIMESTAMP, stamp), load)
        for table, rows, count in outputs
        if count
    ]
    run_concurrently(lake.spark, *appends)
    if appends:
        counts = (parsed.fault_count, parsed.quarantined_count)
        log.warning(
            "Load %s of %s set aside %d archives and %d records.", load, kind, *counts
        )


def quarantine_unrecognised(
    lake: Lake, archives: DataFrame, stamp: datetime, strict: bool = False
) -> None:
    """Quarantine archives whose kind cannot be inferred from their name. If ``strict``, raise an error instead."""
    unrecognised = archives.filter(col("kind") == UNRECOGNISED)
    if examples := ", ".join(row.archive_name for row in unrecognised.take(5)):
        if strict:
            raise InvalidArchivesError(
                f"Some archives are of no known kind, among them {examples}."
            )
        faults = unrecognised.withColumns(
            {"fault": col("kind"), LOAD_TIMESTAMP: timestamp_literal(stamp)}
        )
        lake.faulty_archives(UNRECOGNISED).append(faults, run_name(stamp))
        log.warning(
            "Archives of no known kind were set aside, among them %s.", examples
        )


def load_archives(
    lake: Lake,
    archives: DataFrame,
    layout: Layout,
    load: str,
    stamp: datetime | None,
    strict: bool = False,
) -> StageReport:
    """Load the archives of one kind into their bronze table, and quarantine invalid archives and records.

    Without a ``stamp``, each archive uses its ``received_at`` as the load timestamp and is deduplicated separately.
    If ``strict``, the whole load fails on an invalid archive, an unconvertible value, or no archives of this kind.
    """
    if layout.kind == COMPANY_LAYOUT.kind:
        table, plan = lake.bronze_companies, _company_plan
    else:
        table = lake.bronze_partners
        plan = partial(_partner_plan, within=() if stamp else ["archive_id"])
    if table.has_finished(load):
        return StageReport(table.spec.stage, already_done=True)
    with Scratch(lake.spark) as scratch:
        parsed = parse_archives(archives, layout, scratch)
        if strict:
            _raise_on_invalid_archives(parsed, layout.kind)
        elif stamp and not parsed.archive_count:
            log.warning("Load %s has no archive of kind %s.", load, layout.kind)
        if strict and table is lake.bronze_companies:
            _raise_on_unconvertible(parsed.records)
        load_timestamp = timestamp_literal(stamp) if stamp else col("received_at")
        _write_quarantine(lake, parsed, layout.kind, load, load_timestamp)
        return _run_stage(
            table,
            load,
            parsed.records.withColumn(LOAD_TIMESTAMP, load_timestamp),
            plan,
            rows_read=parsed.quarantined_count,
            quarantined_records=parsed.quarantined_count,
            faulty_archives=parsed.fault_count,
        )


def _build_silver(
    table: MonthlyTable,
    history: DataFrame,
    filter_eligible: Callable,
    key: Sequence[str],
    stamp: datetime,
    rules: Rules,
) -> StageReport:
    def plan(rows: DataFrame, metrics: MetricsCollector) -> DataFrame:
        deduplicated = silver.deduplicate(
            _track_offered_rows(filter_eligible(rows, rules), metrics), key, rules
        )
        return deduplicated.withColumn(table.spec.stamp, timestamp_literal(stamp))

    return _run_stage(table, run_name(stamp), history, plan)


def build_silver_companies(
    lake: Lake, history: DataFrame, stamp: datetime, rules: Rules = DEFAULT_RULES
) -> StageReport:
    """Append a silver company snapshot, built from the full bronze history."""
    return _build_silver(
        lake.silver_companies,
        history,
        silver.eligible_companies,
        COMPANY_KEY,
        stamp,
        rules,
    )


def build_silver_partners(
    lake: Lake, history: DataFrame, stamp: datetime, rules: Rules = DEFAULT_RULES
) -> StageReport:
    """Append a silver partner snapshot, built from the full bronze history."""
    return _build_silver(
        lake.silver_partners,
        history,
        silver.eligible_partners,
        PARTNER_KEY,
        stamp,
        rules,
    )


def build_gold(
    lake: Lake,
    companies: DataFrame,
    partners: DataFrame,
    stamp: datetime,
    rules: Rules = DEFAULT_RULES,
) -> StageReport:
    """Append a gold snapshot, built from one snapshot of each silver table."""
    table = lake.gold_companies

    def plan(rows: DataFrame, metrics: MetricsCollector) -> DataFrame:
        gold_df = gold.companies(
            rows, metrics.watch(partners, rows_read=F.count("*")), rules
        )
        return _track_offered_rows(gold_df, metrics).withColumn(
            table.spec.stamp, timestamp_literal(stamp)
        )

    return _run_stage(table, run_name(stamp), companies, plan)
