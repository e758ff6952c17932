"""Salted joins that distribute the rows of hot keys across multiple tasks.

Spark's adaptive skew handling needs a shuffle directly under both sides of a join, so it does not help when
one side is aggregated by the join key, which is the usual case here. These joins salt the hot keys instead.
The choice of salted keys affects only partitioning, never the result.

The salt is a hash of the row's content, so a retried task sends the row to the same partition. Identical rows
get the same salt, so inputs that may contain many duplicates should include a column that distinguishes them.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from registry_lake.session import get_shuffle_partitions
from registry_lake.storage.scratch import BROADCAST_ROWS, Scratch

ROWS_PER_TASK_SETTING = "spark.registry_lake.hotKeyRows"
_ROWS_PER_TASK = 50_000
_PROBES_PER_TASK = 50
_HASH = "_key_hash"
_WIDTH = "_key_width"
_TASKS = "_key_tasks"
_SALT = "_salt"
_OTHER_SALT = "_other_salt"

# Lookup tables mapping key hashes to salt counts, applied in order. The last one contains every hot key.
HotKeys = list[DataFrame]


def hot_keys(
    rows: DataFrame,
    key: Sequence[str],
    paired: bool = False,
    row_count: int | None = None,
) -> HotKeys:
    """Estimate from a sample which keys have too many rows for one task. The number of hot keys is unbounded.

    Set ``paired`` when the work is quadratic in the rows per key. ``row_count`` is an upper bound on the rows
    per key; sampling is skipped if that many rows fit in one task.
    """
    rows_per_task = int(
        rows.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(_ROWS_PER_TASK))
    )
    if paired:
        rows_per_task = math.isqrt(rows_per_task)
    if row_count is not None and row_count <= rows_per_task:
        return []
    fraction = min(1.0, _PROBES_PER_TASK / rows_per_task)
    threshold = rows_per_task * fraction
    sampled_keys = rows.select(xxhash64(*key).alias(_HASH)).sample(
        fraction=fraction, seed=1
    )
    scratch = Scratch(rows.sparkSession)
    frequent_keys, metrics = scratch.save_counted(
        sampled_keys.groupBy(_HASH).count().filter(col("count") > threshold)
    )
    max_salts = lit(4 * get_shuffle_partitions(rows.sparkSession))
    columns = _HASH, least(max_salts, ceil(2 * col("count") / threshold)).cast(
        "int"
    ).alias(_WIDTH)
    if metrics["rows"] <= BROADCAST_ROWS:
        return [broadcast(frequent_keys.select(*columns))] if metrics["rows"] else []
    hottest_keys = scratch.save(
        frequent_keys.orderBy(desc("count")).limit(BROADCAST_ROWS)
    )
    return [broadcast(hottest_keys.select(*columns)), frequent_keys.select(*columns)]


def _with_salt_counts(
    rows: DataFrame, key: Sequence[str], hot: HotKeys, salt_by: Sequence[str]
) -> DataFrame:
    """Add the number of salts for each row's key, which is 1 unless the key is hot."""
    row_hash = xxhash64(lit(_TASKS), *salt_by)
    rows = rows.withColumn(_TASKS, lit(1))
    for lookup in hot:
        # Rows already matched by the broadcast lookup use a row hash, so they do not skew the next shuffle join.
        keyed = rows.withColumn(
            _HASH, when(col(_TASKS) == 1, xxhash64(*key)).otherwise(row_hash)
        )
        rows = (
            keyed.join(lookup, _HASH, "left")
            .withColumn(_TASKS, coalesce(_WIDTH, _TASKS))
            .drop(_HASH, _WIDTH)
        )
    return rows


def _salt_hot_keys(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    hot: HotKeys,
    salt_by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Assign a salt to each row of a hot key, and replicate the rows of ``other`` across all salts of their key."""
    salt_count = col(_TASKS)
    salt_by = salt_by or rows.columns
    row_salt = pmod(F.hash(*salt_by), salt_count)
    all_salts = explode(sequence(lit(0), salt_count - 1))
    return (
        _with_salt_counts(rows, key, hot, salt_by)
        .withColumn(_SALT, row_salt)
        .drop(_TASKS),
        _with_salt_counts(other, key, hot, other.columns)
        .withColumn(_SALT, all_salts)
        .drop(_TASKS),
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join potentially skewed ``rows`` to a ``lookup`` that has few rows per key.

    ``how`` is inner, left, left_semi or left_anti. Detecting hot keys takes an extra pass over the key columns
    of ``rows``; if ``rows`` is expensive to compute, pass the ``hot_keys`` of its source as ``hot``. The salt is
    derived from the ``salt_by`` columns, or from all columns by default.
    """
    hot = hot_keys(rows, key) if hot is None else hot
    if not hot:
        return rows.join(lookup, list(key), how)
    rows, lookup = _salt_hot_keys(rows, lookup, key, hot, salt_by)
    return rows.join(lookup, [*key, _SALT], how).drop(_SALT)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Materialize and count a narrow lookup, then use a broadcast join if it is small, or else ``salted_join``."""
    saved_lookup, metrics = Scratch(rows.sparkSession).save_counted(lookup)
    if metrics["rows"] <= BROADCAST_ROWS:
        return rows.join(broadcast(saved_lookup), list(key), how)
    return salted_join(rows, saved_lookup, key, how, salt_by=salt_by)


def grid_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    left_hot: HotKeys,
    right_hot: HotKeys,
) -> DataFrame:
    """Inner join two DataFrames that may have hot keys on either or both sides."""
    if not right_hot:
        return salted_join(left, right, key, hot=left_hot)
    if left_hot:
        left, right = (
            df.withColumnRenamed(_SALT, _OTHER_SALT)
            for df in _salt_hot_keys(left, right, key, left_hot)
        )
    right, left = _salt_hot_keys(right, left, key, right_hot)
    salt_cols = [_SALT, _OTHER_SALT] if left_hot else [_SALT]
    return left.join(right, [*key, *salt_cols]).drop(*salt_cols)


def pair_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], hot: HotKeys | None = None
) -> DataFrame:
    """Perform a many-to-many inner join, salting the keys that would produce many output pairs."""
    hot = hot_keys(left, key, paired=True) if hot is None else hot
    if not hot:
        return left.join(right, list(key))
    num_partitions = get_shuffle_partitions(left.sparkSession)
    # Repartition explicitly: Spark sizes tasks by input and would coalesce small partitions with large outputs.
    left, right = (
        df.repartition(num_partitions, *key, _SALT)
        for df in _salt_hot_keys(left, right, key, hot)
    )
    return left.join(right, [*key, _SALT]).drop(_SALT)
