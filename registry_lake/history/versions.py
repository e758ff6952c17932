"""Company version history across bronze loads.

Companies are first deduplicated to one row per load, so window partition size is bounded by the number of loads.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lead, lit, struct

from registry_lake.functions.columns import filled
from registry_lake.operators.dedup import first_per_key, union_by_name
from registry_lake.operators.skew import salted_join
from registry_lake.rules import DEFAULT_RULES
from registry_lake.schemas import (
    COMPANY_ATTRIBUTES,
    LOAD_ORDER,
    LOAD_TIMESTAMP,
    LINEAGE_COLUMNS,
    PARTNER_KEY,
)

_COMPANY_LOAD_KEY = ("cnpj", LOAD_TIMESTAMP)


def build_company_versions(bronze_companies: DataFrame) -> DataFrame:
    """Return one SCD Type 2 row per period of unchanged company attributes. The latest has a null ``valid_to``."""
    company_window = Window.partitionBy("cnpj").orderBy(LOAD_TIMESTAMP)
    attributes = struct(*COMPANY_ATTRIBUTES)
    valid_df = bronze_companies.filter(filled(*DEFAULT_RULES.required_company_fields))
    return (
        first_per_key(valid_df, _COMPANY_LOAD_KEY, LINEAGE_COLUMNS)
        .withColumn(
            "starts_version",
            ~attributes.eqNullSafe(lag(attributes).over(company_window)),
        )
        .withColumn(
            "version_no", count_if("starts_version").over(company_window).cast("int")
        )
        .groupBy("cnpj", "version_no", *COMPANY_ATTRIBUTES)
        .agg(
            F.min(LOAD_TIMESTAMP).alias("valid_from"),
            lead(F.min(LOAD_TIMESTAMP))
            .over(Window.partitionBy("cnpj").orderBy("version_no"))
            .alias("valid_to"),
            count("*").alias("loads"),
        )
    )


def join_partners_to_companies_as_of(
    bronze_companies: DataFrame, bronze_partners: DataFrame
) -> DataFrame:
    """Left-join each partner row to the latest company record loaded at or before its own load timestamp.

    The as-of lookup is computed once per company and load, then equi-joined to the partners.
    """
    company_struct = struct(
        col(LOAD_TIMESTAMP).alias("company_loaded_at"),
        "razao_social",
        "capital_social",
        "cod_porte",
    )
    companies = first_per_key(
        bronze_companies, _COMPANY_LOAD_KEY, LINEAGE_COLUMNS
    ).select(*_COMPANY_LOAD_KEY, company_struct.alias("known"))
    partners = bronze_partners.select(*LOAD_ORDER, *PARTNER_KEY)
    lookup_keys_df = (
        partners.select(*_COMPANY_LOAD_KEY).distinct().withColumn("asked", lit(True))
    )
    as_of_df = (
        union_by_name([companies, lookup_keys_df])
        .withColumn(
            "known",
            F.max("known").over(Window.partitionBy("cnpj").orderBy(LOAD_TIMESTAMP)),
        )
        .filter("asked")
    )
    return salted_join(partners, as_of_df, _COMPANY_LOAD_KEY, "left").select(
        *partners.columns, "known.*"
    )
