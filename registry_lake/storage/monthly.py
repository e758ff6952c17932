"""Append-only lake tables, partitioned by month.

A table is a plain Parquet folder with ``load_month=yyyy_MM`` partitions. Two conventions make loads atomic and
idempotent: data files are prefixed with the load name, and a marker in ``_loads`` commits the load. Readers
open only the files of committed loads, and can read a single load or month without scanning the rest.
Loads must be written sequentially, never concurrently.
"""

import re
import secrets
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, substring_index

from registry_lake.errors import InputChangedError
from registry_lake.functions.stamps import month_label, timestamp_literal
from registry_lake.operators.snapshots import get_latest_timestamp
from registry_lake.schemas import MONTH, TableSpec, schema_of
from registry_lake.storage.files import Folder
from registry_lake.storage.tally import MetricsCollector

_RUN_NAME_FORMAT = "%Y%m%dT%H%M%S%f"
# Files written by this process, keyed by table path and load name. No other table files are ever deleted.
_OWN_FILES: dict[tuple[str, str], list[str]] = {}


def run_name(timestamp: datetime) -> str:
    """Format a run timestamp as a load name. The names sort chronologically."""
    return timestamp.strftime(_RUN_NAME_FORMAT)


class MonthlyTable:
    """A lake table partitioned by month. Load names may contain letters, digits and internal underscores."""

    def __init__(self, spark: SparkSession, path: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self.path = self._folder.uri
        self.marker_path = self._folder.child("_loads")

    def create(self) -> None:
        """Create the table and marker folders if they do not exist."""
        Folder(self.spark, self.marker_path).create()

    def append(self, df: DataFrame, load_name: str) -> int:
        """Append a load unless it is already committed, and return the number of rows written.

        If a previous attempt left a partial write, only the missing rows are appended.
        """
        if self.has_finished(load_name):
            return 0
        df = df.select(
            *self.spec.columns, month_label(col(self.spec.stamp)).alias(MONTH)
        )
        self._mark(load_name, "started")
        if existing_files := set(self.files_of(load_name)):
            df = self._missing_rows(df, load_name)
        metrics = MetricsCollector()
        self.write_files(metrics.watch(df, rows=count("*")), load_name)
        _OWN_FILES[self.path, load_name] = [
            name for name in self.files_of(load_name) if name not in existing_files
        ]
        self._mark(load_name, "finished")
        return metrics.totals()["rows"]

    def write_files(self, df: DataFrame, load_name: str) -> None:
        """Write a load's data files. Readers ignore them until the load is committed."""
        options = {
            "mapreduce.output.basename": load_name,
            # Use a unique staging folder so that files left by a killed write are not committed.
            "mapreduce.job.application.attempt.id": secrets.randbits(31),
        }
        df.write.mode("append").options(**options).partitionBy(MONTH).parquet(self.path)

    def skip(self, load_name: str) -> None:
        """Commit an empty load."""
        if self.files_of(load_name):
            raise InputChangedError(load_name, self.path)
        self._mark(load_name, "finished")

    def has_finished(self, load_name: str) -> bool:
        """Return whether the load is committed."""
        return self._folder.exists(f"_loads/{load_name}.finished")

    def finished_loads(self) -> set[str]:
        """Return the loads visible to readers: committed and not soft-deleted."""
        return self._marked("finished") - self.retired_loads()

    def retired_loads(self) -> set[str]:
        """Return the load names of soft-deleted timestamps."""
        return self._marked("retired")

    def unfinished_loads(self) -> set[str]:
        """Return the loads that are in progress or were interrupted."""
        return self._marked("started") - self._marked("finished")

    def files_of(self, load_name: str) -> list[str]:
        """List a load's data files, relative to the table path."""
        return self._folder.glob(f"{MONTH}=*/{load_name}-*")

    def months(self) -> list[str]:
        """List the table's partition values, oldest first."""
        return [
            name.removeprefix(f"{MONTH}=") for name in self._folder.glob(f"{MONTH}=*")
        ]

    def read(self, month: str | None = None) -> DataFrame:
        """Read all committed loads. If ``month`` is given, only that partition is listed and read."""
        # Exclude loads that commit during file listing, since only some of their files may have been listed.
        committed_loads = self.finished_loads()
        df = self._read_files("*", month)
        if excluded_loads := self._marked("started") - committed_loads:
            df = df.filter(
                ~substring_index(col("_metadata.file_name"), "-", 1).isin(
                    sorted(excluded_loads)
                )
            )
        return self.without_retired(df)

    def without_retired(self, df: DataFrame) -> DataFrame:
        """Filter out rows whose timestamp has been soft-deleted from this table."""
        retired = [
            timestamp_literal(datetime.strptime(name, _RUN_NAME_FORMAT))
            for name in self.retired_loads()
        ]
        return df.filter(~col(self.spec.stamp).isin(retired)) if retired else df

    def read_load(self, load_name: str) -> DataFrame:
        """Read a single load. The result is empty unless the load is committed."""
        return self._read_files(
            load_name if load_name in self.finished_loads() else None
        )

    def snapshot(self, as_of: datetime | None = None) -> DataFrame:
        """Return the rows with the latest timestamp at or before ``as_of``, or the latest overall if omitted.

        A committed run with no rows yields an empty snapshot instead of falling back to the previous run.
        """
        committed = self.finished_loads()
        timestamp = (
            as_of
            if as_of and run_name(as_of) in committed
            else self._newest_stamp(as_of)
        )
        run_times = [
            datetime.strptime(name, _RUN_NAME_FORMAT)
            for name in committed
            if re.fullmatch(r"\d{8}T\d{12}", name)
        ]
        timestamp = max(
            (ts for ts in (timestamp, *run_times) if ts and ts <= (as_of or ts)),
            default=None,
        )
        if timestamp is None:
            return self._read_files(None)
        if run_name(timestamp) in committed:
            return self._read_files(run_name(timestamp), f"{timestamp:%Y_%m}")
        return self.read(f"{timestamp:%Y_%m}").filter(
            col(self.spec.stamp) == timestamp_literal(timestamp)
        )

    def retire(self, timestamp: datetime) -> None:
        """Atomically soft-delete the rows with the given timestamp, without rewriting or affecting other rows.

        The data files are deleted only if this process wrote them. The library never deletes files from earlier
        runs; ``expired_files`` lists them for external cleanup.
        """
        load_name = run_name(timestamp)
        self._mark(load_name, "retired")
        for name in _OWN_FILES.pop((self.path, load_name), []):
            self._folder.remove_own(name)

    def expired_files(self) -> list[str]:
        """List the files that contain only soft-deleted rows."""
        return [
            self._folder.child(name)
            for load in sorted(self.retired_loads())
            for name in self.files_of(load)
        ]

    def _mark(self, load_name: str, state: str) -> None:
        """Write a state marker. The file contains its own name because Spark SQL ignores empty files."""
        if not self._folder.exists(f"_loads/{load_name}.{state}"):
            self._folder.write(
                f"_loads/{load_name}.{state}", f"{load_name}.{state}".encode()
            )

    def _marked(self, state: str) -> set[str]:
        markers = self._folder.glob(f"_loads/*.{state}")
        return {
            name.removeprefix("_loads/").removesuffix(f".{state}") for name in markers
        }

    def _read_files(self, load_name: str | None, month: str | None = None) -> DataFrame:
        """Read a load's data files. Pass ``*`` for all loads, or None for an empty DataFrame."""
        reader = self.spark.read.schema(schema_of(*self.spec.columns, MONTH))
        partition = f"{MONTH}={month}" if month else ""
        if not (load_name and self._folder.exists(partition)):
            return reader.parquet()
        return reader.option("basePath", self.path).parquet(
            self._folder.child(partition), pathGlobFilter=f"{load_name}-*"
        )

    def _newest_stamp(self, as_of: datetime | None) -> datetime | None:
        months = [
            month
            for month in self.months()
            if as_of is None or month <= f"{as_of:%Y_%m}"
        ]
        for month in reversed(months):
            if timestamp := get_latest_timestamp(
                self.read(month), self.spec.stamp, as_of
            ):
                return timestamp
        return None

    def _missing_rows(self, df: DataFrame, load_name: str) -> DataFrame:
        existing_df = self._read_files(load_name)
        if not existing_df.exceptAll(df).isEmpty():
            raise InputChangedError(load_name, self.path)
        return df.exceptAll(existing_df)
