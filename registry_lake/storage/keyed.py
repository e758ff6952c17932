"""A merge-on-read Parquet table whose upserts and deletes cost in proportion to the size of the change.

Each version writes only its changed rows to a new folder, and readers merge the folders by key. A folder is
committed once it has Spark's ``_SUCCESS`` marker, so an interrupted write leaves the table unchanged, and
rewriting a version is a no-op. Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, explode, expr, lit, pmod, sequence

from registry_lake.operators.dedup import first_per_key
from registry_lake.storage.files import Folder

VERSION = "_version"
DELETED = "_deleted"
_BUCKET = "_bucket"
_NUM_BUCKETS = 1 << 16
_MAX_RANGES = 64
_PAGE_ROWS = 1000

Transform = Callable[[DataFrame], DataFrame]


class _Part(NamedTuple):
    """A committed folder containing versions ``first`` through ``last``."""

    first: int
    last: int
    name: str


class KeyedTable:
    """A versioned table with one row per key.

    By default, the latest version of a key replaces earlier ones, and a row with ``DELETED`` set to true is a
    tombstone for its key. Alternatively, ``combine`` aggregates rows of the table's schema to one per key. It
    must produce the same result regardless of how the rows are split across calls.

    ``bucket`` is an integer expression that must have the same value for all rows of a key. When set, files are
    sorted by it, so a read that filters on buckets can skip the Parquet pages of other buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        combine: Transform | None = None,
        max_folders: int = 16,
        bucket: Column | None = None,
    ):
        self.key = list(key)
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = (
            f"{schema}, {VERSION} bigint, {DELETED} boolean, {_BUCKET} bigint"
        )
        self.columns = self._read_parts([]).columns[:-3]
        self._bucket = (
            None if bucket is None else pmod(bucket.cast("bigint"), lit(_NUM_BUCKETS))
        )
        self._combine = combine
        self._max_folders = max_folders
        self._own_folders: set[str] = set()

    def version(self) -> int:
        """Return the latest committed version, or -1 for a new table."""
        return max((part.last for part in self._parts()), default=-1)

    def read(
        self,
        key_filter: Transform | None = None,
        before: int | None = None,
        with_version: bool = False,
        buckets: Column | None = None,
    ) -> DataFrame:
        """Return the current rows, optionally with the version that last updated each one.

        ``key_filter`` filters rows by key before the folders are merged, so excluded rows are not shuffled.
        ``buckets`` is a predicate from ``buckets_of`` that is pushed down to the scan. ``before`` excludes the
        given version, provided it is the latest.
        """
        parts = [
            part for part in self._parts() if before is None or part.first < before
        ]
        current_df = self._resolve(parts, key_filter, buckets).filter(~col(DELETED))
        return current_df.select(*self.columns, *([VERSION] if with_version else []))

    def buckets_of(self, df: DataFrame, margin: int = 0) -> Column:
        """Build a predicate matching the buckets in ``df``, plus ``margin`` buckets on either side.

        The number of ranges is capped. If necessary, ranges are merged across the smallest gaps.
        """
        expanded_buckets = explode(
            sequence(self._bucket - margin, self._bucket + margin)
        ).alias("bucket")
        arrow_table = (
            df.select(expanded_buckets)
            .select(pmod("bucket", lit(_NUM_BUCKETS)))
            .distinct()
            .toArrow()
        )
        bucket_ids = np.sort(arrow_table.column(0).to_numpy())
        gaps = np.diff(bucket_ids)
        top_gap_indices = np.sort(np.argsort(-gaps)[: _MAX_RANGES - 1])
        ranges = [
            ids
            for ids in np.split(
                bucket_ids, top_gap_indices[gaps[top_gap_indices] > 1] + 1
            )
            if len(ids)
        ]
        return expr(
            " OR ".join(f"{_BUCKET} BETWEEN {ids[0]} AND {ids[-1]}" for ids in ranges)
            or "false"
        )

    def write(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Write ``df`` as the next version and return the stored rows. Keys must be unique.

        Streaming jobs pass the batch ID as ``version`` to make batch replays idempotent.
        """
        parts = self._parts()
        latest_version = parts[-1].last if parts else -1
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            if len(parts) >= self._max_folders:
                self._compact(parts)
            is_deleted = col(DELETED) if DELETED in df.columns else lit(False)
            versioned_df = df.withColumns(
                {VERSION: lit(version).cast("bigint"), DELETED: is_deleted}
            )
            parts = [self._write_part(versioned_df, version, version)]
        written_df = self._read_parts(
            [part for part in parts if part.first == part.last == version]
        )
        return written_df.filter(~col(DELETED)).select(*self.columns)

    def _parts(self) -> list[_Part]:
        """List the committed folders not superseded by compaction, oldest first."""
        names = [
            marker.partition("/")[0] for marker in self._folder.glob("v-*/_SUCCESS")
        ]
        committed_parts = [
            _Part(*map(int, name.split("-")[1:3]), name) for name in names
        ]
        active_parts: list[_Part] = []
        for part in sorted(committed_parts, key=lambda part: (part.first, -part.last)):
            if not active_parts or part.last > active_parts[-1].last:
                active_parts.append(part)
        return active_parts

    def _read_parts(self, parts: list[_Part]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            *(self._folder.child(part.name) for part in parts)
        )

    def _resolve(
        self,
        parts: list[_Part],
        key_filter: Transform | None = None,
        buckets: Column | None = None,
    ) -> DataFrame:
        df = (
            self._read_parts(parts)
            if buckets is None
            else self._read_parts(parts).filter(buckets)
        )
        df = key_filter(df) if key_filter else df
        if len(parts) <= 1:
            return df
        if self._combine is None:
            return first_per_key(df, self.key, [desc(VERSION)])
        combined_df = self._combine(df.select(*self.columns))
        return combined_df.withColumns(
            {VERSION: lit(parts[-1].last).cast("bigint"), DELETED: lit(False)}
        )

    def _write_part(
        self, df: DataFrame, first_version: int, last_version: int
    ) -> _Part:
        part = _Part(
            first_version,
            last_version,
            f"v-{first_version}-{last_version}-{uuid.uuid4().hex}",
        )
        self._own_folders.add(part.name)
        df = df.select(*self.columns, VERSION, DELETED)
        writer = df.write
        if self._bucket is not None:
            sorted_df = df.withColumn(_BUCKET, self._bucket).sortWithinPartitions(
                _BUCKET
            )
            writer = sorted_df.write.option("parquet.page.row.count.limit", _PAGE_ROWS)
        writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        ).parquet(self._folder.child(part.name))
        return part

    def _compact(self, parts: list[_Part]) -> None:
        """Compact the most recent folders into one.

        An older folder is included only once the newer ones total at least half its size, so a large table is
        not rewritten for a few small changes. Superseded folders written by this instance are deleted at the
        next compaction, which gives in-flight reads time to finish.
        """
        for name in self._own_folders - {part.name for part in parts}:
            self._folder.remove_own(name)
            self._own_folders.remove(name)
        sizes = [self._folder.size(part.name) for part in parts]
        start = len(parts) // 2
        while start > 0 and sizes[start - 1] <= 2 * sum(sizes[start:]):
            start -= 1
        merged_df = self._resolve(parts[start:])
        self._write_part(
            merged_df if start else merged_df.filter(~col(DELETED)),
            parts[start].first,
            parts[-1].last,
        )
