"""Roll back a bad load. Silver keeps the earliest record, so later loads alone would never correct it."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from registry_lake.errors import RegistryError
from registry_lake.functions.stamps import timestamp_literal
from registry_lake.loading.runs import rebuild
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import GOLD_COMPANIES, LOAD_TIMESTAMP
from registry_lake.storage.lake import Lake
from registry_lake.storage.monthly import run_name

log = logging.getLogger(__name__)


def roll_back_load(
    lake: Lake, load: datetime, run_timestamp: datetime, rules: Rules = DEFAULT_RULES
) -> dict[str, int]:
    """Remove a load from both bronze tables, and append corrected silver and gold snapshots at a new ``run_timestamp``.

    Returns the number of rows removed from each table. Other loads and earlier snapshots are unaffected. The
    rollback is idempotent: rerunning completes an interrupted rollback and is a no-op after a finished one.
    """
    tables = (lake.bronze_companies, lake.bronze_partners)
    in_load = col(LOAD_TIMESTAMP) == timestamp_literal(load)
    removed_counts = {
        table.spec.stage: table.read(f"{load:%Y_%m}").filter(in_load).count()
        for table in tables
    }
    if any(removed_counts.values()) and any(
        table.has_finished(run_name(run_timestamp)) for table in lake.tables
    ):
        raise RegistryError(
            f"A run has already used the stamp {run_timestamp}. The corrected snapshots need a new one."
        )
    for table in tables:
        table.retire(load)
    log.info("Load %s is withdrawn: %s", load, removed_counts)
    rebuild(lake, run_timestamp, rules)
    return removed_counts


def diff_gold_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each company in ``before`` with its ``action`` (removed, unchanged or changed) and ``after`` metrics."""
    metrics = struct(*GOLD_COMPANIES.fields[1:])
    old = before.select("cnpj", metrics.alias("old"))
    new = after.select("cnpj", metrics.alias("new"))
    action = expr(
        "CASE WHEN new IS NULL THEN 'removed' WHEN new = old THEN 'unchanged' ELSE 'changed' END"
    )
    return old.join(new, "cnpj", "left").select("cnpj", action.alias("action"), "new.*")
