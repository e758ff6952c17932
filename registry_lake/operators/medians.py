"""Exact medians computed without collecting all of a group's values in one partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx, when

from registry_lake.operators.skew import lookup_join

_ACCURACY = 10_000


def medians_from_histogram(
    histogram: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row count (``rows``), ``lower_median`` and ``upper_median``.

    ``histogram`` holds the ``count`` per group and value, and should have few distinct values per group. Null
    values count towards ``rows`` but are excluded from the medians.
    """
    group_window = Window.partitionBy(*group_cols)
    weight = when(col(value_col).isNotNull(), col("count"))
    cumulative = histogram.withColumns(
        {
            "reached": F.sum(weight).over(group_window.orderBy(value_col)),
            "total": F.sum(weight).over(group_window),
        }
    )
    return cumulative.groupBy(*group_cols).agg(
        F.sum("count").alias("rows"),
        F.min(when(2 * col("reached") >= col("total"), col(value_col))).alias(
            "lower_median"
        ),
        F.min(when(2 * col("reached") > col("total"), col(value_col))).alias(
            "upper_median"
        ),
    )


def lower_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's row count (``rows``) and exact ``lower_median``, regardless of value cardinality.

    A quantile sketch has a bounded rank error, so two approximate quantiles bound the median. Values outside
    the bounds are only counted. Excluding ties, those inside make up less than 0.1% of the group.
    The group and value columns must not contain nulls.
    """
    margin = 3 / _ACCURACY
    numeric_value = col(value_col).cast("double")
    df = df.select(*group_cols, value_col)
    quantiles = percentile_approx(
        numeric_value, [0.5 - margin, 0.5 + margin], _ACCURACY
    )
    bounds = df.groupBy(*group_cols).agg(quantiles.alias("ends"))
    side = (
        when(numeric_value < col("ends")[0], -1)
        .when(numeric_value > col("ends")[1], 1)
        .otherwise(0)
    )
    histogram = (
        lookup_join(df.groupBy(*group_cols, value_col).count(), bounds, group_cols)
        .groupBy(
            *group_cols,
            side.alias("side"),
            when(side == 0, col(value_col)).alias("inside"),
        )
        .agg(F.sum("count").alias("count"), F.min(value_col).alias(value_col))
    )
    return medians_from_histogram(histogram, group_cols, value_col).drop("upper_median")
