"""Read records from source ZIP archives.

An archives DataFrame has archive_id, archive_name, kind and received_at, plus either the content in ``zip_bytes``
or its path in ``zip_path``. A compressed member is not splittable, so it is decompressed once by a single task. That
task only chunks it into blocks of records, which are then shuffled and parsed in parallel across the cluster.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    posexplode_outer,
    shiftrightunsigned,
    timestamp_millis,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from registry_lake.operators.skew import lookup_join, salted_join
from registry_lake.schemas import LAYOUTS, LINEAGE_COLUMNS, Layout
from registry_lake.session import get_shuffle_partitions
from registry_lake.sources import delimited, zip_tasks
from registry_lake.storage.files import Folder, glob_files
from registry_lake.storage.scratch import Scratch, materialize

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(zip_tasks)

UNRECOGNISED = "unrecognised"

_ARCHIVE_SCHEMA = (
    "archive_id bigint, archive_name string, received_at timestamp_ntz, fault string"
)
_METADATA_SCHEMA = (
    f"{_ARCHIVE_SCHEMA}, data_members int, digest binary, member_path string"
)
_MEMBER_SCHEMA = (
    f"{_METADATA_SCHEMA}, zip_path string, packed binary, number int, data_start bigint, "
    "compress_type int, compress_size bigint, file_size bigint, CRC bigint"
)
_BLOCK_SCHEMA = "first_pos bigint, records array<binary>"
_MANIFEST_SCHEMA = "archive_id bigint, member_path string, byte_count bigint, sha256 string, landed_path string"


def _archives_from_files(
    spark: SparkSession, files: Iterable[tuple[str, str, str, int | None]]
) -> DataFrame:
    """Build an archives DataFrame from (name, kind, path, modification time in epoch milliseconds) tuples."""
    schema = pa.schema(
        {
            "name": pa.string(),
            "kind": pa.string(),
            "zip_path": pa.string(),
            "changed": pa.int64(),
        }
    )
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, file)) for file in files], schema)
    )
    return df.select(
        shiftrightunsigned(xxhash64("name", "kind"), 1).alias("archive_id"),
        col("name").alias("archive_name"),
        "kind",
        timestamp_millis("changed").cast("timestamp_ntz").alias("received_at"),
        "zip_path",
    )


def list_archives(
    spark: SparkSession, input_dir: str, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """List the ZIP files under a directory, including empty ones.

    Archives are referenced by path, so the row size limit does not apply to them. ``kind`` is inferred from the
    file name prefix, as in ``Empresas0.zip``, and defaults to "unrecognised".
    """

    def infer_kind(name: str) -> str:
        file_name = name.rpartition("/")[2].lower()
        return next(
            (layout.kind for layout in layouts if file_name.startswith(layout.kind)),
            UNRECOGNISED,
        )

    root = Folder(spark, input_dir)
    files = [
        (name, mtime)
        for name, mtime in root.walk().items()
        if name.lower().endswith(".zip")
    ]
    return _archives_from_files(
        spark,
        ((name, infer_kind(name), root.child(name), mtime) for name, mtime in files),
    )


def resolve_archives(
    spark: SparkSession, patterns_by_kind: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Resolve each kind's paths or glob patterns to an archives DataFrame, regardless of file naming conventions.

    A path or pattern with no matches still produces one archive row, which is later reported as missing.
    """
    files = {
        (path, kind, path, mtime)
        for kind, patterns in patterns_by_kind.items()
        for pattern in patterns
        for path, mtime in (
            glob_files(spark, pattern) or {Folder(spark, pattern).uri: None}
        ).items()
    }
    return _archives_from_files(spark, sorted(files, key=lambda file: file[:2]))


def _map_rows(df: DataFrame, row_func: Callable, schema: str) -> DataFrame:
    if "zip_path" not in df.columns:
        df = df.withColumn("zip_path", lit(None).cast("string"))
    output_schema = StructType.fromDDL(schema)
    return df.mapInArrow(
        partial(zip_tasks.for_each_row, row_func, to_arrow_schema(output_schema)),
        output_schema,
    )


def _repartition_members(df: DataFrame, archives: DataFrame) -> DataFrame:
    if "zip_bytes" in archives.columns:
        return df.hint("rebalance", "archive_id", "data_start")
    # Repartition explicitly: Spark sizes tasks by input bytes, and a path reference is small even for a large member.
    return df.repartition(
        get_shuffle_partitions(archives.sparkSession), "archive_id", "data_start"
    )


def members(
    archives: DataFrame,
    layouts: Sequence[Layout] | None = None,
    with_digest: bool = False,
) -> DataFrame:
    """List the archive members matching ``layouts``, or all files if it is None, repartitioned across tasks.

    The result also has one metadata row per archive, with a null ``member_path``.
    """
    suffixes = (
        None if layouts is None else {layout.kind: layout.suffix for layout in layouts}
    )
    archive_members = _map_rows(
        archives, partial(zip_tasks.list_members, suffixes, with_digest), _MEMBER_SCHEMA
    )
    return _repartition_members(archive_members, archives)


def _explode_blocks(blocks: DataFrame) -> DataFrame:
    """Rebalance blocks across tasks and explode them to one row per record. Rows without a block are preserved."""
    return (
        blocks.hint("rebalance", "source_file", "first_pos")
        .select("*", posexplode_outer("records").alias("offset", "line_bytes"))
        .withColumn("source_pos", col("first_pos") + col("offset"))
        .drop("first_pos", "records", "offset")
    )


def _read_blocks(
    archives: DataFrame, layouts: Sequence[Layout], with_digest: bool = False
) -> DataFrame:
    """Read blocks of records. Rows without a block hold archive metadata or report a corrupt member."""
    blocks = _map_rows(
        members(archives, layouts, with_digest),
        zip_tasks.read_member,
        f"{_METADATA_SCHEMA}, {_BLOCK_SCHEMA}",
    )
    return blocks.withColumn(
        "source_file", concat_ws("/", "archive_name", "member_path")
    ).drop("member_path")


def read_unpacked(spark: SparkSession, landing_dir: str, layout: Layout) -> DataFrame:
    """Read and parse the extracted files matching a layout under a landing directory.

    Unlike ``delimited.read_lines``, this supports multiline quoted fields, so each file is streamed by a single task.
    """
    files = spark.read.load(
        landing_dir,
        format="binaryFile",
        pathGlobFilter=f"*{layout.suffix}",
        recursiveFileLookup=True,
    )
    paths = files.select(col("path").alias("source_file"))
    blocks = _map_rows(
        paths, zip_tasks.read_unpacked, f"source_file string, {_BLOCK_SCHEMA}"
    )
    return delimited.parse_records(_explode_blocks(blocks), layout)


@dataclass(frozen=True)
class ParsedArchives:
    """Result of parsing archives of one kind: loadable records, quarantined records, archive errors and counts."""

    records: DataFrame
    quarantined: DataFrame
    faults: DataFrame
    quarantined_count: int
    fault_count: int
    archive_count: int


def parse_archives(
    archives: DataFrame, layout: Layout, scratch: Scratch
) -> ParsedArchives:
    """Decompress and parse a layout's archives once into scratch storage. Failed archives yield no records."""
    lines = _explode_blocks(
        _read_blocks(archives.where(col("kind") == layout.kind), [layout])
    ).drop("digest")
    parsed, counts = scratch.save_counted(
        delimited.parse_records(lines, layout),
        archives=count("data_members"),
        quarantined=count("line_text"),
        faults=count("fault"),
        damaged_members=F.expr("count_if(fault IS NOT NULL AND data_members IS NULL)"),
    )
    errors = parsed.where(col("fault").isNotNull()).select(
        "archive_id", "archive_name", "received_at", "fault"
    )
    records = parsed.where(col("source_pos").isNotNull()).drop(
        "archive_name", "fault", "data_members"
    )
    if counts["damaged_members"]:
        # A checksum mismatch is only detected at the end of a member, so drop the records its archive already emitted.
        errors = errors.distinct()
        records = lookup_join(
            records,
            errors.select("archive_id"),
            ["archive_id"],
            "left_anti",
            salt_by=LINEAGE_COLUMNS,
        )
        counts["faults"], counts["quarantined"] = (
            errors.count(),
            delimited.quarantined(records).count(),
        )
    return ParsedArchives(
        records=delimited.filter_loadable(records),
        quarantined=delimited.quarantined(records),
        faults=errors,
        quarantined_count=counts["quarantined"],
        fault_count=counts["faults"],
        archive_count=counts["archives"],
    )


def get_statuses(archives: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return the same ``status`` as ``audit`` for each ``archive_id``, without parsing any records."""
    status = coalesce(F.max("fault"), when(count("first_pos") > 0, "ok"), lit("empty"))
    return (
        _read_blocks(archives, layouts)
        .groupBy("archive_id")
        .agg(status.alias("status"))
    )


def audit(archives: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Return each archive's status, record counts and, for a duplicate, the lowest archive ID with the same digest."""
    metadata_cols = ("fault", "data_members", "digest")
    agg_exprs = {
        "records": count("source_pos"),
        "short_records": count_if(col("defect") == "too_short"),
        "long_records": count_if(col("defect") == "too_long"),
    }
    summaries = materialize(
        delimited.split_fields(
            _explode_blocks(_read_blocks(archives, layouts, with_digest=True)), layouts
        )
        .groupBy("archive_id", *metadata_cols)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy("archive_id")
        .agg(
            *(F.max(name).alias(name) for name in metadata_cols),
            *(F.sum(name).alias(name) for name in agg_exprs),
        )
    )
    originals = summaries.groupBy("digest").agg(F.min("archive_id").alias("original"))
    return salted_join(summaries, originals, ["digest"], "left").select(
        "archive_id",
        coalesce("fault", when(col("records") > 0, "ok"), lit("empty")).alias("status"),
        *(
            F.expr(f"if(fault IS NULL, {name}, 0) AS {name}")
            for name in ("data_members", *agg_exprs)
        ),
        when(col("original") < col("archive_id"), col("original")).alias(
            "duplicate_of"
        ),
    )


def unpack(archives: DataFrame, landing_dir: str) -> tuple[DataFrame, DataFrame]:
    """Extract all files from the archives into a landing directory.

    Returns the manifest of extracted files and the unreadable archives. Reruns are idempotent because a file's name
    depends only on its archive and its position there. Members are distributed across tasks, and all checksums are
    verified before any file is written, so either all of an archive's files are extracted or none are.
    """
    folder = Folder(archives.sparkSession, landing_dir)
    folder.create()
    with Scratch(archives.sparkSession) as scratch:
        verified = scratch.save(
            _map_rows(members(archives), zip_tasks.verify_member, _MEMBER_SCHEMA)
        )
        failed = verified.where("fault <> 'missing_member'").select(
            "archive_id", "archive_name", "fault"
        )
        unreadable = materialize(failed.distinct())
        files = verified.where("member_path IS NOT NULL")
        valid_files = lookup_join(
            files,
            unreadable.select("archive_id"),
            ["archive_id"],
            "left_anti",
            salt_by=["number"],
        )
        manifest = _map_rows(
            _repartition_members(valid_files, archives),
            partial(zip_tasks.extract_member, folder.uri),
            _MANIFEST_SCHEMA,
        )
        return materialize(manifest), unreadable
