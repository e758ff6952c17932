"""Helpers for deduplicating and filtering rows by key, and for unioning DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str | Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key in the given order, with a 1-based row number in ``place``.

    Spark applies the limit within each task before the shuffle (for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so even a hot key sends few rows to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= n)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key in the given order. Null keys are treated as equal."""
    return top_n_per_key(rows, key, order_by, 1).drop("place")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key in the given order."""
    return first_per_key(rows, key, [desc(name) for name in order_by])


def filter_by_keys(
    rows: DataFrame, other: DataFrame, key: Sequence[str], how: str = "left_semi"
) -> DataFrame:
    """Return the rows whose key is present in ``other`` (or absent, for left_anti), using a null-safe join."""
    other_keys = other.select(*(col(name).alias(f"_their_{name}") for name in key))
    return rows.join(
        other_keys, [col(name).eqNullSafe(col(f"_their_{name}")) for name in key], how
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
