"""Pipeline orchestration: run the five stages in order with a shared run timestamp.

Company and partner stages are independent until gold, so they run concurrently. To resume an interrupted run,
start it again with the same timestamp.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from registry_lake.errors import IncompleteStageError
from registry_lake.functions.stamps import month_label
from registry_lake.loading import stages
from registry_lake.loading.stages import StageReport
from registry_lake.plans.bronze import stamp_on_receipt
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import LAYOUTS, Layout
from registry_lake.session import run_concurrently
from registry_lake.sources.archives import list_archives
from registry_lake.sources.datasets import read_table, table_path
from registry_lake.storage.files import Folder
from registry_lake.storage.lake import Lake
from registry_lake.storage.monthly import MonthlyTable, run_name
from registry_lake.storage.scratch import Scratch

STAGES = (
    "bronze_companies",
    "bronze_partners",
    "silver_companies",
    "silver_partners",
    "gold_companies",
)

Stage = Callable[[], StageReport]


def _require_complete(
    table: MonthlyTable, stamp: datetime, fed_by: MonthlyTable | None = None
) -> MonthlyTable:
    """Return the table if it is complete as of ``stamp``, otherwise raise ``IncompleteStageError``.

    A table is incomplete if it has never been loaded, if its latest run was interrupted, or if this run has started
    loading the upstream table ``fed_by`` but has not yet loaded the table itself.
    """
    current_run = run_name(stamp)
    finished_loads = table.finished_loads()
    expected_loads = finished_loads | table.unfinished_loads()
    if fed_by and (
        fed_by.has_finished(current_run) or current_run in fed_by.unfinished_loads()
    ):
        expected_loads.add(current_run)
    runs_to_date = sorted(load for load in expected_loads if load <= current_run)
    if not (finished_loads or table.retired_loads()) or (
        runs_to_date and runs_to_date[-1] not in finished_loads
    ):
        raise IncompleteStageError(
            f"The stage {table.spec.stage} has not finished; run it first."
        )
    return table


def _run(
    lake: Lake,
    stamp: datetime,
    bronze_stages: Sequence[Stage],
    rules: Rules,
    only: Collection[str],
) -> list[StageReport]:
    def run_silver_companies() -> StageReport:
        return stages.build_silver_companies(
            lake, _require_complete(lake.bronze_companies, stamp).read(), stamp, rules
        )

    def run_silver_partners() -> StageReport:
        return stages.build_silver_partners(
            lake, _require_complete(lake.bronze_partners, stamp).read(), stamp, rules
        )

    def run_gold_companies() -> StageReport:
        companies = _require_complete(
            lake.silver_companies, stamp, fed_by=lake.bronze_companies
        ).snapshot(stamp)
        partners = _require_complete(
            lake.silver_partners, stamp, fed_by=lake.bronze_partners
        ).snapshot(stamp)
        return stages.build_gold(lake, companies, partners, stamp, rules)

    def run_sequentially(*names: str) -> list[StageReport]:
        return [stages_by_name[name]() for name in names if name in only]

    stages_by_name = dict(
        [
            *zip(STAGES, bronze_stages),
            *zip(
                STAGES[2:],
                [run_silver_companies, run_silver_partners, run_gold_companies],
            ),
        ]
    )
    company_reports, partner_reports = run_concurrently(
        lake.spark,
        partial(run_sequentially, "bronze_companies", "silver_companies"),
        partial(run_sequentially, "bronze_partners", "silver_partners"),
    )
    reports = [*company_reports, *partner_reports, *run_sequentially("gold_companies")]
    return sorted(reports, key=lambda report: STAGES.index(report.stage))


def run_archives(
    spark: SparkSession,
    input_dir: str,
    lake_dir: str,
    stamp: datetime,
    only: Collection[str] = STAGES,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
    layouts: Sequence[Layout] = LAYOUTS,
) -> list[StageReport]:
    """Run all five stages on a delivery, or just those in ``only``, and return a report per stage.

    ``input_dir`` is either a dataset with a ``zip_archives`` table or a directory of ZIP files. ``layouts`` holds the
    company layout followed by the partner layout.
    """
    lake = Lake(spark, lake_dir)
    if Folder(spark, table_path(input_dir, "zip_archives")).exists():
        archives = read_table(spark, input_dir, "zip_archives")
    else:
        archives = list_archives(spark, input_dir, layouts)
        stages.quarantine_unrecognised(lake, archives, stamp, strict)
    return run_archive_list(lake, archives, stamp, only, strict, rules, layouts)


def run_archive_list(
    lake: Lake,
    archives: DataFrame,
    stamp: datetime,
    only: Collection[str] = STAGES,
    strict: bool = False,
    rules: Rules = DEFAULT_RULES,
    layouts: Sequence[Layout] = LAYOUTS,
) -> list[StageReport]:
    """Like ``run_archives``, but takes a DataFrame of archives, such as one returned by ``resolve_archives``."""
    bronze_stages = [
        partial(
            stages.load_archives, lake, archives, layout, run_name(stamp), stamp, strict
        )
        for layout in layouts
    ]
    return _run(lake, stamp, bronze_stages, rules, only)


def rebuild(
    lake: Lake, stamp: datetime, rules: Rules = DEFAULT_RULES
) -> list[StageReport]:
    """Build silver and gold snapshots from the existing bronze data."""
    return _run(lake, stamp, [], rules, STAGES[2:])


def run_records(
    lake: Lake,
    companies: DataFrame,
    partners: DataFrame,
    stamp: datetime,
    only: Collection[str] = STAGES,
    rules: Rules = DEFAULT_RULES,
) -> list[StageReport]:
    """Run the stages on already parsed records that have a ``received_at`` column."""
    bronze_stages = [
        partial(
            stages.load_company_records,
            lake,
            stamp_on_receipt(companies),
            run_name(stamp),
        ),
        partial(
            stages.load_partner_records,
            lake,
            stamp_on_receipt(partners),
            run_name(stamp),
        ),
    ]
    return _run(lake, stamp, bronze_stages, rules, only)


def _end_of_month(month: str) -> datetime:
    next_month_start = (datetime.strptime(month, "%Y_%m") + timedelta(days=31)).replace(
        day=1
    )
    return next_month_start - timedelta(microseconds=1)


def backfill(
    lake: Lake, companies: DataFrame, partners: DataFrame, rules: Rules = DEFAULT_RULES
) -> dict[str, list[StageReport]]:
    """Run the pipeline once per calendar month of ``received_at``, oldest first, and return the reports by month.

    Each run is timestamped with the last instant of its month, so rerunning the backfill adds only new months.
    For the same reason, the input should contain only complete months.
    """
    month = month_label(col("received_at"))
    with Scratch(lake.spark) as scratch:
        companies_by_month, partners_by_month = run_concurrently(
            lake.spark,
            partial(scratch.split, companies, month),
            partial(scratch.split, partners, month),
        )
        return {
            label: run_records(
                lake,
                companies_by_month.get(label, companies.limit(0)),
                partners_by_month.get(label, partners.limit(0)),
                _end_of_month(label),
                rules=rules,
            )
            for label in sorted({*companies_by_month, *partners_by_month})
        }
