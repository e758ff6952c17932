"""Data quality audits of raw extracts.

Most audits compute value counts first, so that each check or cleaning function runs once per distinct value.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    length,
    lit,
    struct,
    when,
)

from registry_lake.functions.columns import any_of, sum_where
from registry_lake.functions.conversions import parse_date
from registry_lake.functions.text import matches_fully, to_ascii, trim_space
from registry_lake.plans.bronze import COMPANY_CONVERSIONS, ENTRY_DATE
from registry_lake.schemas import PARTNER_FIELDS


def _value_counts(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``field_name`` and ``value``. Every field gets a row for null, even if its count is 0."""
    unpivoted = records.unpivot([], list(fields), "field_name", "value").withColumn(
        "rows", lit(1)
    )
    null_placeholders = records.sparkSession.range(0, 1, numPartitions=1).select(
        explode(lit(list(fields))), lit(None).cast("string"), lit(0)
    )
    return (
        unpivoted.union(null_placeholders)
        .groupBy("field_name", "value")
        .agg(F.sum("rows").alias("rows"))
    )


def profile_columns(records: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Profile each string field: row, null and exact distinct counts, length range and most frequent value."""
    value, row_count = col("value"), col("rows")
    most_frequent = F.min(when(value.isNotNull(), struct(-row_count, value, row_count)))
    return (
        _value_counts(records, fields)
        .groupBy("field_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_where(value.isNull(), row_count).alias("null_count"),
            count(value).alias("distinct_count"),
            F.min(length(value)).alias("min_length"),
            F.max(length(value)).alias("max_length"),
            most_frequent["value"].alias("top_value"),
            coalesce(most_frequent["rows"], lit(0)).alias("top_count"),
        )
    )


def measure_cleaning_loss(partners: DataFrame) -> DataFrame:
    """Count the values that ASCII cleaning changes, empties or merges in each partner string field."""
    value = col("value")
    cleaned = col("cleaned")
    row_count = col("rows")
    metric_exprs = {
        "filled": sum_where(value.isNotNull(), row_count),
        "changed": sum_where(cleaned != value, row_count),
        "emptied": sum_where((cleaned != value) & (cleaned == ""), row_count),
        "characters_lost": sum_where(
            cleaned != value, row_count * (length(value) - length(cleaned))
        ),
        "distinct_before": count(value),
    }
    return (
        _value_counts(partners, [name for name in PARTNER_FIELDS if name != ENTRY_DATE])
        .withColumn("cleaned", to_ascii(value))
        .groupBy("field_name")
        .agg(
            *(expr.alias(name) for name, expr in metric_exprs.items()),
            count_distinct(cleaned).alias("distinct_after")
        )
    )


def find_failed_conversions(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Return each distinct code, amount or date that bronze parses to null, with its count and first receipt time."""
    value = col("raw_value")
    converted = {
        name: convert(trim_space(value))
        for name, convert in COMPANY_CONVERSIONS.items()
    }
    converted[ENTRY_DATE] = parse_date(value)
    conversion_failed = any_of(
        (col("field_name") == name) & result.isNull()
        for name, result in converted.items()
    )
    return (
        companies.unpivot(
            "received_at", list(COMPANY_CONVERSIONS), "field_name", "raw_value"
        )
        .union(partners.unpivot("received_at", ENTRY_DATE, "field_name", "raw_value"))
        .filter(value.isNotNull() & conversion_failed)
        .groupBy("field_name", "raw_value")
        .agg(
            count("*").alias("row_count"), F.min("received_at").alias("first_received")
        )
    )


def check_layout(partners: DataFrame) -> DataFrame:
    """Count format violations per source file, and flag a file as suspect if most records fail any one check."""
    violations = {
        "odd_cnpj": ~matches_fully(col("cnpj"), "[0-9]{8}"),
        "odd_type": ~col("tipo_socio").isin("1", "2", "3"),
        "odd_age_band": ~matches_fully(col("faixa_etaria"), "[0-9]"),
        "masked_country": col("pais").rlike(r"\*{3}[0-9]{6}\*{2}"),
    }
    return (
        partners.groupBy("source_file")
        .agg(
            count("*").alias("records"),
            *(count_if(condition).alias(name) for name, condition in violations.items())
        )
        .withColumn("suspect", 2 * greatest(*violations) > col("records"))
    )
