"""Parallel JDBC reads and idempotent JDBC writes."""

import logging
import threading
from bisect import bisect_right
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing, contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import partial
from itertools import accumulate, takewhile
from os.path import commonprefix
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, count, desc, xxhash64
from pyspark.sql.types import StructField

from registry_lake.functions.columns import all_of
from registry_lake.functions.text import matches_fully
from registry_lake.session import run_concurrently
from registry_lake.storage.files import escape_glob
from registry_lake.storage.scratch import Scratch
from registry_lake.storage.tally import MetricsCollector

log = logging.getLogger(__name__)

BATCH_ROWS = 10_000
SETTINGS_PREFIX = "spark.registry_lake.jdbc."

_SQL_TYPES = {
    "int": "INTEGER",
    "timestamp_ntz": "TIMESTAMP",
    "double": "DOUBLE PRECISION",
}
_TEXT_KEY_SQL_TYPE = "VARCHAR(32672)"
_DUPLICATE_KEY_SQLSTATE = "23505"
_MAX_WRITE_ATTEMPTS = 3
_SAMPLE_KEYS_PER_PARTITION = 100
_PLAIN_TEXT_PATTERN = "[0-9A-Za-z ./:=_'-]{1,1000}"
_TEXT_PREFIX_LENGTH = 200
_SPLITTABLE_TYPES = ("smallint", "int", "bigint", "decimal", "date", "timestamp_ntz")
# Suppress the log file in the working directory, enlarge the page cache and skip disk syncs.
_DERBY_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "10000",
    "derby.system.durability": "test",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings, including the maximum number of connections per job.

    ``properties`` holds the credentials and is passed to Spark's JDBC source.
    """

    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> "Database":
        """Return the database configured by ``spark.registry_lake.jdbc.*``, falling back to an embedded one."""
        settings = {
            name.removeprefix(SETTINGS_PREFIX): value
            for name, value in spark.conf.getAll.items()
            if name.startswith(SETTINGS_PREFIX)
        }
        connections = int(settings.pop("connections", cls.connections))
        return (
            cls(settings.pop("url"), settings, connections)
            if "url" in settings
            else cls.embedded(spark)
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Return a temporary Derby database in scratch space. Requires local mode, as only this process can open it."""
        for name, value in _DERBY_SETTINGS.items():
            spark._jvm.System.setProperty(name, value)
        scheme, _, path = Scratch(spark).new_path().partition(":")
        return cls(
            f"jdbc:derby:{'directory' if scheme == 'file' else 'memory'}:{path};create=true"
        )

    @property
    def text_type(self) -> str:
        """The database's SQL type for unbounded text."""
        return (
            "CLOB"
            if self.url.startswith(("jdbc:derby", "jdbc:db2", "jdbc:h2"))
            else "TEXT"
        )

    def reader(self, spark: SparkSession) -> DataFrameReader:
        """Return a reader that fetches in batches and reads timestamps as ``timestamp_ntz``."""
        return spark.read.options(
            **self.properties, preferTimestampNTZ=True, fetchsize=BATCH_ROWS
        )

    @contextmanager
    def connect(self, spark: SparkSession) -> Iterator:
        """Open a JDBC connection for statements that Spark's reader and writer cannot issue."""
        properties = spark._jvm.java.util.Properties()
        properties.putAll(dict(self.properties))
        with closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        ) as connection:
            yield connection


def quote_columns(columns: Sequence[str]) -> str:
    """Return a comma-separated SQL column list, quoted the same way as Spark."""
    return ", ".join(f'"{name}"' for name in columns)


def create_table(
    database: Database, table: str, template_df: DataFrame, key: Sequence[str]
) -> None:
    """Create a table with the schema of ``template_df`` and the given primary key, if it does not exist."""

    def build_column_ddl(column: StructField) -> str:
        data_type = column.dataType.simpleString()
        text_type = _TEXT_KEY_SQL_TYPE if column.name in key else database.text_type
        sql_type = (
            text_type
            if data_type == "string"
            else _SQL_TYPES.get(data_type, data_type.upper())
        )
        return f'"{column.name}" {sql_type}' + (
            " NOT NULL" if column.name in key else ""
        )

    columns = ", ".join(build_column_ddl(column) for column in template_df.schema)
    with database.connect(template_df.sparkSession) as connection, closing(
        connection.createStatement()
    ) as statement:
        try:
            statement.execute(f"SELECT 1 FROM {table} WHERE 1 = 0")
        except Py4JJavaError:
            statement.execute(
                f"CREATE TABLE {table} ({columns}, PRIMARY KEY ({quote_columns(key)}))"
            )


def append(
    database: Database,
    table: str,
    rows: DataFrame,
    key: Sequence[str],
    on_commit: Callable[[], None] | None = None,
) -> int:
    """Insert rows in parallel, up to the connection limit, and return the row count.

    Rows are staged as files of at most ``BATCH_ROWS``, one per transaction, sorted by key to avoid random index
    writes. No new transaction starts after an error in the database or in ``on_commit``.
    """
    stop_event = threading.Event()
    metrics = MetricsCollector()

    def write_batch(file: str) -> None:
        batch_df = (
            rows.sparkSession.read.schema(rows.schema)
            .parquet(escape_glob(unquote(file)))
            .coalesce(1)
        )
        batch_df.write.options(**database.properties, batchsize=BATCH_ROWS).jdbc(
            database.url, table, mode="append"
        )
        if on_commit:
            on_commit()

    def write_batches(files: Sequence[str]) -> None:
        try:
            for file in takewhile(lambda _: not stop_event.is_set(), files):
                write_batch(file)
        except BaseException:
            stop_event.set()
            raise

    with Scratch(rows.sparkSession) as scratch:
        sorted_df = rows.repartition(*key).sortWithinPartitions(*key)
        files = scratch.save(
            metrics.watch(sorted_df, rows=count("*")), maxRecordsPerFile=BATCH_ROWS
        ).inputFiles()
        if row_count := metrics.totals()["rows"]:
            file_groups = [
                sorted(files)[i :: database.connections]
                for i in range(database.connections)
            ]
            run_concurrently(
                rows.sparkSession,
                *(partial(write_batches, group) for group in file_groups),
            )
    return row_count


def _sql_literal(value: object) -> str:
    """Format a value as a SQL literal, using dialect-independent JDBC escapes for dates and timestamps."""
    if isinstance(value, str):
        return "'" + value.replace("'", "''") + "'"
    if isinstance(value, date):
        return f"{{{'ts' if isinstance(value, datetime) else 'd'} '{value}'}}"
    return str(value)


def _range_predicates(
    expressions: Sequence[str], boundaries: Iterable[Sequence]
) -> list[str]:
    """Build one predicate per range. Each excludes all earlier ranges, so they are disjoint under any collation."""

    def build_less_than(terms: Sequence[str], boundary: Sequence) -> str:
        term, value = terms[0], _sql_literal(boundary[0])
        if len(terms) == 1:
            return f"({term} < {value})"
        return f"({term} <= {value} AND ({term} < {value} OR {build_less_than(terms[1:], boundary[1:])}))"

    upper_bounds = [
        *(
            build_less_than(expressions, boundary)
            for boundary in sorted(set(boundaries))
        ),
        "(1 = 1)",
    ]
    return [
        " AND NOT ".join([bound, *reversed(upper_bounds[:i])])
        for i, bound in enumerate(upper_bounds)
    ]


def _quantiles(values: Iterable, num_partitions: int) -> list:
    sorted_values = sorted(values)
    return [
        sorted_values[len(sorted_values) * i // num_partitions]
        for i in range(1, num_partitions)
        if sorted_values
    ]


def key_range_predicates(
    rows: DataFrame, key: Sequence[str], num_partitions: int
) -> list[str]:
    """Sample ``rows`` to build predicates that partition a table into balanced ranges of its non-null key columns.

    Boundaries use the full composite key, so even a single very large company is spread across partitions. Only
    values that are portable across SQL dialects become boundaries. Every row matches exactly one predicate.
    """
    is_portable = all_of(
        matches_fully(col(name).cast("string"), _PLAIN_TEXT_PATTERN) for name in key
    )
    sample = (
        rows.select(*key)
        .filter(is_portable)
        .orderBy(xxhash64(*key))
        .take(num_partitions * _SAMPLE_KEYS_PER_PARTITION)
    )
    return _range_predicates(
        [quote_columns([name]) for name in key], _quantiles(sample, num_partitions)
    )


def _nullable_range_predicates(expression: str, boundaries: Iterable) -> list[str]:
    first, *rest = _range_predicates([expression], zip(boundaries))
    return [f"{expression} IS NULL OR {first}", *rest]


def _query_bounds(
    spark: SparkSession, database: Database, source: str, expression: str
) -> tuple:
    bounds_query = f"(SELECT MIN({expression}) AS lowest, MAX({expression}) AS highest FROM {source}) query_ends"
    return database.reader(spark).jdbc(database.url, bounds_query).first()


def _text_partition_predicates(
    spark: SparkSession, database: Database, source: str, column: str
) -> list[str]:
    """Build balanced range predicates for a text column from prefix counts computed in the database.

    Prefixes extend two characters past the common prefix of all rows. They can be compared even when the full
    value is a large object (LOB) that cannot.
    """
    bounds = _query_bounds(
        spark, database, source, f"CAST({column} AS VARCHAR({_TEXT_PREFIX_LENGTH}))"
    )
    prefix_expr = f"CAST({column} AS VARCHAR({len(commonprefix([bound or '' for bound in bounds])) + 2}))"
    prefix_query = f"(SELECT {prefix_expr} AS beginning FROM {source}) query_beginnings"
    count_query = f"(SELECT beginning, COUNT(*) AS total FROM {prefix_query} GROUP BY beginning) query_counts"
    counts_df = (
        database.reader(spark)
        .jdbc(database.url, count_query)
        .toDF("beginning", "total")
    )
    portable_df = counts_df.filter(matches_fully(col("beginning"), _PLAIN_TEXT_PATTERN))
    num_partitions = database.connections
    top_prefixes = sorted(
        portable_df.orderBy(desc("total"), xxhash64("beginning")).take(
            num_partitions * _SAMPLE_KEYS_PER_PARTITION
        )
    )
    cumulative = list(accumulate(row.total for row in top_prefixes))
    indices = [
        bisect_right(cumulative, cumulative[-1] * i // num_partitions)
        for i in range(1, num_partitions)
        if cumulative
    ]
    return _nullable_range_predicates(
        prefix_expr, (top_prefixes[i].beginning for i in indices)
    )


def _partition_predicates(
    spark: SparkSession, database: Database, source: str, split_column: str | None
) -> list[str]:
    """Build partition predicates that cover every value of one column, including null.

    An explicit ``split_column`` is divided into equal-width ranges between its min and max. Otherwise, the column
    with the highest cardinality in the first rows is used. Its distribution is unknown, so half the boundaries are
    evenly spaced and half are quantiles of those rows. Text is used only if no exact numeric, date or timestamp
    column exists.
    """
    source_df = database.reader(spark).jdbc(database.url, source)
    num_partitions = database.connections
    boundaries = []
    if split_column is None:
        splittable_columns = [
            name
            for name, data_type in source_df.dtypes
            if data_type.startswith(_SPLITTABLE_TYPES)
        ]
        candidate_columns = splittable_columns or [
            name for name, data_type in source_df.dtypes if data_type == "string"
        ]
        if not candidate_columns:
            log.warning(
                "The query has no exact number, date or text to slice by; give predicates for a parallel read."
            )
            return _range_predicates([], [])
        sample = source_df.select(*candidate_columns).take(
            num_partitions * _SAMPLE_KEYS_PER_PARTITION
        )
        values = {
            name: [row[name] for row in sample if row[name] is not None]
            for name in candidate_columns
        }
        split_column = max(candidate_columns, key=lambda name: len(set(values[name])))
        if not splittable_columns:
            return _text_partition_predicates(
                spark, database, source, quote_columns([split_column])
            )
        boundaries = _quantiles(values[split_column], num_partitions // 2 + 1)
    column = quote_columns([split_column])
    num_uniform_ranges = num_partitions - len(boundaries)
    lower, upper = _query_bounds(spark, database, source, column)
    if lower is not None:
        boundaries += [
            lower + (upper - lower) * i // num_uniform_ranges
            for i in range(1, num_uniform_ranges)
        ]
    return _nullable_range_predicates(column, boundaries)


def read_query(
    spark: SparkSession,
    database: Database,
    query: str,
    split_column: str | None = None,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Push a query down to the database and read its result in parallel, returning each row exactly once.

    The read is partitioned by ``predicates``, of which each row must match exactly one, or by ranges of
    ``split_column``, a uniformly distributed numeric, date or timestamp column of the result. If neither is given,
    a partition column is chosen automatically.
    """
    source = f"({query}) query_result"
    return read_ranges(
        spark,
        database,
        source,
        predicates or _partition_predicates(spark, database, source, split_column),
    )


def read_ranges(
    spark: SparkSession, database: Database, table: str, predicates: Sequence[str]
) -> DataFrame:
    """Read a table with one partition per predicate."""
    return database.reader(spark).jdbc(database.url, table, predicates=list(predicates))


def insert_missing(
    database: Database,
    table: str,
    rows: DataFrame,
    key: Sequence[str],
    predicates: Sequence[str],
    on_commit: Callable[[], None] | None = None,
) -> int:
    """Insert rows whose key is not yet in the table and return their count. ``rows`` must be unique by key.

    The write is idempotent, so an interrupted run can be repeated. If an executor is lost just after committing,
    its retried task hits a duplicate key error. The write then resumes, inserting and counting only the rows that
    are still missing. Any other database error is raised.
    """
    for attempts_left in reversed(range(_MAX_WRITE_ATTEMPTS)):
        existing_keys_df = read_ranges(
            rows.sparkSession, database, table, predicates
        ).select(*key)
        try:
            return append(
                database,
                table,
                rows.join(existing_keys_df, list(key), "left_anti"),
                key,
                on_commit,
            )
        except Py4JJavaError as error:
            if not (
                attempts_left and _is_duplicate_key_error(rows.sparkSession, error)
            ):
                raise


def _is_duplicate_key_error(spark: SparkSession, error: Py4JJavaError) -> bool:
    sql_error_cls = spark._jvm.Class.forName("java.sql.SQLException")
    cause = error.java_exception
    while cause is not None and not (
        sql_error_cls.isInstance(cause)
        and cause.getSQLState() == _DUPLICATE_KEY_SQLSTATE
    ):
        cause = cause.getCause()
    return cause is not None
