"""Pre-ingestion validation: a delivery is loaded only if both archive kinds are present and every archive is valid.

Without this check, a failed download would produce a plausible report in which no company has partners.
"""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if

from registry_lake.errors import InvalidArchivesError
from registry_lake.loading.runs import run_archive_list
from registry_lake.loading.stages import StageReport
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import LAYOUTS, Layout
from registry_lake.sources.archives import get_statuses
from registry_lake.storage.lake import Lake
from registry_lake.storage.results import publish
from registry_lake.storage.scratch import Scratch

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ValidationResult:
    """A delivery's file count per kind (``files``), and the kind, name and status of each invalid file (``faults``)."""

    files: Mapping[str, int]
    faults: DataFrame
    fault_count: int

    def complaints(self) -> list[str]:
        """Return the validation error messages, or an empty list if the delivery is valid."""
        errors = [
            f"no file of kind {kind} is named"
            for kind, count in self.files.items()
            if not count
        ]
        if self.fault_count:
            examples = ", ".join(
                f"{row.archive_name} ({row.status})" for row in self.faults.take(5)
            )
            errors.append(f"{self.fault_count} files are faulty, among them {examples}")
        return errors


class DeliveryRejectedError(InvalidArchivesError):
    """Raised when a delivery fails validation. ``inspection`` holds the validation result."""

    def __init__(self, validation: ValidationResult):
        super().__init__(
            f"The delivery is refused: {'; '.join(validation.complaints())}."
        )
        self.inspection = validation


def validate_archives(
    archives: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> ValidationResult:
    """Read every archive in full and flag those that are missing, empty or corrupt, or have no members or records."""
    statuses = archives.join(get_statuses(archives, layouts), "archive_id").select(
        "kind", "archive_name", "status"
    )
    is_invalid = col("status") != "ok"
    counts_by_kind = {
        layout.kind: count_if(col("kind") == layout.kind) for layout in layouts
    }
    saved_statuses, totals = Scratch(archives.sparkSession).save_counted(
        statuses, faulty=count_if(is_invalid), **counts_by_kind
    )
    return ValidationResult(
        {kind: totals[kind] for kind in counts_by_kind},
        saved_statuses.filter(is_invalid),
        totals["faulty"],
    )


def admit(
    lake: Lake,
    archives: DataFrame,
    stamp: datetime,
    rules: Rules = DEFAULT_RULES,
    **options,
) -> tuple[ValidationResult, list[StageReport]]:
    """Validate a delivery and run all five stages, passing ``options`` to ``run_archive_list``.

    An invalid delivery raises ``DeliveryRejectedError`` and leaves all layers unchanged. Any invalid files are
    listed in the lake's ``refused`` directory.
    """
    validation = validate_archives(archives, options.get("layouts", LAYOUTS))
    if validation.fault_count:
        publish(validation.faults, f"{lake.root}/refused")
        log.warning(
            "The %d faulty files are listed in %s/refused.",
            validation.fault_count,
            lake.root,
        )
    if validation.fault_count or not all(validation.files.values()):
        raise DeliveryRejectedError(validation)
    return validation, run_archive_list(lake, archives, stamp, rules=rules, **options)
