"""Distinct counts, quantiles and frequent values computed from bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    posexplode,
    when,
    xxhash64,
)

from registry_lake.functions.columns import filled
from registry_lake.functions.conversions import MONEY
from registry_lake.functions.stamps import month_label
from registry_lake.schemas import PARTNER_IDENTITY

# 2**14 registers: 8 kB per sketch, and a standard error of 0.8%.
_LOG_REGISTERS = 14
_QUANTILE_ACCURACY = 1_000
# Amounts below this have at most 15 digits, so they round-trip through a double without losing precision.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def build_monthly_sketches(partners: DataFrame) -> DataFrame:
    """Compute the record count and HyperLogLog sketches of companies and partners per ``received_at`` month."""

    def build_hll_sketch(*columns: str) -> Column:
        # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
        return hll_sketch_agg(
            when(filled(*columns), xxhash64(*columns)), _LOG_REGISTERS
        )

    return partners.groupBy(month_label(col("received_at")).alias("period")).agg(
        count("*").alias("records"),
        build_hll_sketch("cnpj").alias("companies"),
        build_hll_sketch(*PARTNER_IDENTITY).alias("partners"),
    )


def estimate_distinct_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct counts per month, plus a row with period "all" for the union of the monthly sketches."""
    sketch_cols = ["companies", "partners"]
    overall_df = sketches_df.agg(
        lit("all"), coalesce(F.sum("records"), lit(0)), *map(hll_union_agg, sketch_cols)
    )
    return sketches_df.union(overall_df).withColumns(
        {name: hll_sketch_estimate(name) for name in sketch_cols}
    )


def capital_quantiles(
    companies: DataFrame, group_cols: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Estimate share capital percentiles per group. Each is a value from the group with at most 0.1% rank error.

    The sketch uses doubles, so the rare estimate that is too large to represent exactly is joined back to the
    group's large amounts to recover the decimal value.
    """
    capital = col("capital_social")
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates_df = (
        companies.groupBy(*group_cols)
        .agg(
            count("*").alias("companies"),
            percentile_approx(
                capital.cast("double"), probabilities, _QUANTILE_ACCURACY
            ).alias("estimates"),
        )
        .select(
            *group_cols, "companies", posexplode("estimates").alias("place", "estimate")
        )
    )
    large_amounts_df = (
        companies.filter(
            (capital >= _MAX_EXACT_DOUBLE_AMOUNT)
            | (capital <= -_MAX_EXACT_DOUBLE_AMOUNT)
        )
        .groupBy(*group_cols, capital.cast("double").alias("estimate"))
        .agg(F.min(capital).alias("amount"))
    )
    return estimates_df.join(
        large_amounts_df, [*group_cols, "estimate"], "left"
    ).select(
        *group_cols,
        lit(list(percentiles))[col("place")].alias("pct"),
        "companies",
        coalesce("amount", col("estimate").try_cast(MONEY)).alias("capital_social"),
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return exact counts of the values that make up at least ``min_support`` of a string column's non-null values.

    The first pass keeps ``2 / min_support`` counters per column, which guarantees no false negatives (Karp, Shenker
    and Papadimitriou, 2003). The second counts only those candidates, so neither pass shuffles all distinct values.
    """
    join_keys = ["field_name", "field_value"]
    freq_items_df = (
        df.freqItems(list(columns), min_support / 2)
        .toDF(*columns)
        .unpivot([], list(columns), *join_keys)
    )
    candidates_df = freq_items_df.select(
        "field_name",
        explode("field_value").alias("field_value"),
        lit(True).alias("kept"),
    )
    values_df = df.unpivot([], list(columns), *join_keys).filter(filled("field_value"))
    # The number of counters bounds the broadcast size. Non-candidates are grouped under null to get the column total.
    counts_df = (
        values_df.join(broadcast(candidates_df), join_keys, "left")
        .groupBy(
            "field_name", when(col("kept"), col("field_value")).alias("field_value")
        )
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "filled_rows",
            F.sum("estimated_rows").over(Window.partitionBy("field_name")),
        )
    )
    return counts_df.filter(
        filled("field_value")
        & (col("estimated_rows") / col("filled_rows") >= min_support)
    )
