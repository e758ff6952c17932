"""Data quality audits of the bronze and silver tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    min_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from registry_lake.functions.columns import differing_fields, filled
from registry_lake.functions.text import matches_fully, squeeze_name, strip_mask
from registry_lake.operators.dedup import union_by_name
from registry_lake.plans import gold, silver
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import (
    COMPANY_ATTRIBUTES,
    LOAD_ORDER,
    LOAD_TIMESTAMP,
    PARTNER_KEY,
    SNAPSHOT_TIMESTAMP,
)

_NULL_REASONS = {
    "razao_social": "null_name",
    "nome_socio": "null_name",
    "natureza_juridica": "null_nature",
    "documento_socio": "null_document",
}


def find_key_violations(
    df: DataFrame, key: Sequence[str], timestamp_col: str = LOAD_TIMESTAMP
) -> DataFrame:
    """Return the null or duplicate keys that would violate a primary key on ``key`` and ``timestamp_col``."""
    violation = when(~filled(timestamp_col, *key), "null_key").when(
        col("count") > 1, "repeated_key"
    )
    key_counts = df.groupBy(timestamp_col, *key).count()
    return key_counts.filter(violation.isNotNull()).select(
        timestamp_col,
        *key,
        violation.alias("violation"),
        col("count").alias("row_count"),
    )


def _find_rejected_rows(
    bronze: DataFrame, accepted: DataFrame, required_fields: Sequence[str]
) -> DataFrame:
    """Find rejected rows with an anti-join on ``LOAD_ORDER``, which is unique, so duplicate keys cause no skew."""
    null_reasons = [
        when(col(name).isNull(), _NULL_REASONS.get(name, f"null_{name}"))
        for name in required_fields
    ]
    rejected = bronze.join(accepted.select(*LOAD_ORDER), list(LOAD_ORDER), "left_anti")
    return rejected.withColumn("reason", coalesce(*null_reasons, lit("superseded")))


def find_rejected_companies(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the bronze company rows excluded from silver, with all columns and a rejection ``reason``."""
    return _find_rejected_rows(
        bronze, silver.companies(bronze, rules), rules.required_company_fields
    )


def find_rejected_partners(
    bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the bronze partner rows excluded from silver, with all columns and a rejection ``reason``."""
    return _find_rejected_rows(
        bronze, silver.partners(bronze, rules), rules.required_partner_fields
    )


def find_key_collisions(bronze_partners: DataFrame) -> DataFrame:
    """Return the silver partner keys that map to multiple names or multiple masked documents."""
    variants = (
        silver.eligible_partners(
            bronze_partners.withColumn("form", col("documento_socio"))
        )
        .groupBy(*PARTNER_KEY, "nome_socio", "form")
        .agg(count("*").alias("rows"), F.min(struct(*LOAD_ORDER)).alias("first"))
    )
    return (
        variants.groupBy(*PARTNER_KEY)
        .agg(
            count_distinct("nome_socio").alias("name_count"),
            count_distinct("form").alias("form_count"),
            F.sum("rows").alias("row_count"),
            min_by("nome_socio", "first").alias("kept_name"),
        )
        .filter((col("name_count") > 1) | (col("form_count") > 1))
    )


def find_orphan_partners(
    company_history: DataFrame, partner_history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return, per snapshot, each cnpj with partners but no company row, and when the company was last present."""
    snapshot_ts = col(SNAPSHOT_TIMESTAMP)
    partner_counts = partner_history.groupBy(snapshot_ts, "cnpj").agg(
        count("*").alias("partners"),
        count_if(rules.is_foreign(col("pais"))).alias("foreign_partners"),
    )
    company_keys = company_history.select(
        snapshot_ts, "cnpj", snapshot_ts.alias("last_listed")
    )
    return (
        union_by_name([partner_counts, company_keys])
        .withColumn(
            "last_listed",
            F.max("last_listed").over(Window.partitionBy("cnpj").orderBy(snapshot_ts)),
        )
        .filter(
            col("partners").isNotNull() & ~col("last_listed").eqNullSafe(snapshot_ts)
        )
    )


def profile_foreign_countries(
    partners: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Categorize each country value treated as foreign, and count its uses and the foreign flags it alone causes."""
    country = col("pais")
    country_counts = (
        partners.filter(rules.is_foreign(country)).groupBy("cnpj", "pais").count()
    )
    sole_cause_flags = country_counts.groupBy("cnpj").agg(
        F.min(country).alias("pais"), (count("*") == 1).alias("alone")
    )
    category = (
        when(country == "", "empty")
        .when(matches_fully(country, "[0-9]+"), "numeric")
        .when(squeeze_name(country).isin(*rules.domestic_countries), "domestic_variant")
        .otherwise("other")
    )
    return (
        union_by_name([country_counts, sole_cause_flags])
        .groupBy("pais")
        .agg(
            category.alias("category"),
            F.sum("count").alias("partners"),
            count("count").alias("companies"),
            count_if("alone").alias("sole_cause"),
        )
    )


def find_outdated_companies(bronze_companies: DataFrame) -> DataFrame:
    """Return companies whose earliest eligible row, which silver keeps by default, differs from their latest."""
    record = struct(*LOAD_ORDER, *COMPANY_ATTRIBUTES)
    earliest, latest = col("kept"), col("newest")
    return (
        silver.eligible_companies(bronze_companies)
        .groupBy("cnpj")
        .agg(F.min(record).alias("kept"), F.max(record).alias("newest"))
        .select(
            "cnpj",
            earliest[LOAD_TIMESTAMP].alias("kept_load"),
            latest[LOAD_TIMESTAMP].alias("newest_load"),
            differing_fields(earliest, latest, COMPANY_ATTRIBUTES).alias(
                "outdated_fields"
            ),
            earliest["cod_porte"].alias("kept_size"),
            latest["cod_porte"].alias("newest_size"),
        )
        .filter(col("outdated_fields") != "")
    )


def find_missing_foreign_flags(
    bronze_companies: DataFrame,
    bronze_partners: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return companies without the foreign flag whose named foreign partners silver drops for lacking a document."""
    dropped_partners = bronze_partners.filter(
        filled("nome_socio") & ~filled("documento_socio")
    )
    country = strip_mask(col("pais"))
    foreign_counts = (
        dropped_partners.filter(rules.is_foreign(country))
        .groupBy("cnpj")
        .agg(
            count_distinct("nome_socio").alias("dropped_partners"),
            F.min(country).alias("first_country"),
        )
    )
    gold_companies = gold.companies(
        silver.companies(bronze_companies, rules),
        silver.partners(bronze_partners, rules),
        rules,
    )
    unflagged = gold_companies.filter(~col("flag_socio_estrangeiro")).select(
        "cnpj", "razao_social", "total_socios"
    )
    return unflagged.join(foreign_counts, "cnpj")


def measure_null_drift(bronze: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compare each field's null rate per load with its null rate across all earlier loads.

    ``z_score`` is the difference between the two rates in standard errors. It is null if there is no earlier
    load or the standard error is zero.
    """
    load_counts = bronze.groupBy(LOAD_TIMESTAMP).agg(
        count("*").alias("row_count"),
        *(count_if(~filled(name)).alias(name) for name in fields),
    )
    prior_window = (
        Window.partitionBy("field_name")
        .orderBy(LOAD_TIMESTAMP)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    null_count = col("null_count")
    row_count = col("row_count")
    prior_null_count = F.sum(null_count).over(prior_window)
    prior_row_count = F.sum(row_count).over(prior_window)
    pooled_rate = (null_count + prior_null_count) / (row_count + prior_row_count)
    standard_error = sqrt(
        pooled_rate * (1 - pooled_rate) * (1 / row_count + 1 / prior_row_count)
    )
    return load_counts.unpivot(
        [LOAD_TIMESTAMP, "row_count"], list(fields), "field_name", "null_count"
    ).withColumns(
        {
            "null_share": null_count / row_count,
            "earlier_share": prior_null_count / prior_row_count,
            "z_score": try_divide(
                null_count / row_count - prior_null_count / prior_row_count,
                standard_error,
            ),
        }
    )
