"""Helpers for multi-column predicates and aggregations."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, when


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with AND."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine any number of conditions with OR."""
    return reduce(operator.or_, conditions, lit(False))


def filled(*columns: str) -> Column:
    """Check that all the columns are non-null. Empty strings count as non-null."""
    return all_of(col(name).isNotNull() for name in columns)


def non_empty(*columns: str) -> Column:
    """Return a filter condition for rows where all the columns are non-null and non-empty."""
    return all_of(col(name) != "" for name in columns)


def differing_fields(old: Column, new: Column, fields: Iterable[str]) -> Column:
    """Return the comma-separated names of the fields that differ between two structs, using null-safe equality."""
    return concat_ws(
        ",", *(when(~old[name].eqNullSafe(new[name]), name) for name in fields)
    )


def sum_money(column: str) -> Column:
    """Sum monetary amounts exactly, as decimal(38,2)."""
    return F.sum(col(column).cast("decimal(38,2)"))


def sum_where(condition: Column, amount: Column) -> Column:
    """Sum ``amount`` over the rows that match ``condition``, returning 0 if none match."""
    return coalesce(F.sum(when(condition, amount)), lit(0))
