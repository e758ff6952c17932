"""Compute each stage's expected row counts from a run's input, without writing any data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from registry_lake.functions.columns import filled
from registry_lake.functions.text import strip_mask
from registry_lake.operators.dedup import union_by_name
from registry_lake.plans import bronze
from registry_lake.rules import DEFAULT_RULES, Rules

# Maps each stage to the aggregate columns that supply its rows_read, rows_offered and rows_written.
_STAGE_TOTALS = {
    "bronze_companies": ("raw_companies", "raw_companies", "raw_companies"),
    "bronze_partners": ("raw_partners", "raw_partners", "bronze_partners"),
    "silver_companies": ("raw_companies", "eligible_companies", "silver_companies"),
    "silver_partners": ("bronze_partners", "eligible_partners", "silver_partners"),
    "gold_companies": ("silver_rows", "silver_companies", "silver_companies"),
}


def _funnel_counts(
    df: DataFrame, key_columns: list, required_columns: tuple[str, ...]
) -> DataFrame:
    """Return one row counting all rows, eligible rows (required columns populated) and distinct eligible keys."""
    counts_by_key = df.groupBy(*key_columns).agg(
        count("*").alias("rows"), count_if(filled(*required_columns)).alias("eligible")
    )
    return counts_by_key.agg(
        F.sum("rows"), F.sum("eligible"), count_if(col("eligible") > 0)
    )


def expected_counts(
    companies: DataFrame, partners: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row of expected counts per stage for a run over the given timestamped records."""
    partner_key = ["cnpj", strip_mask(col("documento_socio"))]
    company_funnel = _funnel_counts(
        bronze.companies(companies), ["cnpj"], rules.required_company_fields
    )
    partner_funnel = _funnel_counts(
        bronze.partners(partners), partner_key, rules.required_partner_fields
    )
    counts = union_by_name(
        [
            company_funnel.toDF(
                "raw_companies", "eligible_companies", "silver_companies"
            ),
            partner_funnel.toDF(
                "bronze_partners", "eligible_partners", "silver_partners"
            ),
            partners.agg(count("*").alias("raw_partners")),
        ]
    )
    totals = counts.fillna(0).agg(*(F.sum(name).alias(name) for name in counts.columns))
    row_type = "struct<stage string, rows_read bigint, rows_offered bigint, rows_written bigint>"
    stage_structs = [
        struct(lit(stage), *columns).cast(row_type)
        for stage, columns in _STAGE_TOTALS.items()
    ]
    silver_rows = col("silver_companies") + col("silver_partners")
    return totals.withColumn("silver_rows", silver_rows).select(
        inline(array(*stage_structs))
    )
