"""Gold layer: compute each company's partner count, foreign partner flag and target flag.

Partners are aggregated to one row per company before any join, so companies with very many partners do not
cause join skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from registry_lake.rules import DEFAULT_RULES, Rules


def aggregate_partners(partners: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count the partner rows per cnpj and flag whether any partner is foreign."""
    return partners.groupBy("cnpj").agg(
        count("*").alias("total_socios"),
        (count_if(rules.is_foreign(col("pais"))) > 0).alias("flag_socio_estrangeiro"),
    )


def _with_partner_totals(
    silver_companies: DataFrame, partners: DataFrame, rules: Rules
) -> DataFrame:
    joined = silver_companies.join(aggregate_partners(partners, rules), "cnpj", "left")
    return joined.fillna({"total_socios": 0, "flag_socio_estrangeiro": False})


def companies(
    silver_companies: DataFrame,
    silver_partners: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Add the three gold metrics to one snapshot's companies. Partners with no matching company are ignored."""
    return _with_partner_totals(silver_companies, silver_partners, rules).withColumns(
        {
            "total_socios": col("total_socios").cast("int"),
            "doc_alvo": rules.is_target(col("cod_porte"), col("total_socios")),
        }
    )


def report(gold_companies: DataFrame) -> DataFrame:
    """Select the four columns of the business report."""
    return gold_companies.select(
        "cnpj",
        col("total_socios").alias("qtde_socios"),
        "flag_socio_estrangeiro",
        "doc_alvo",
    )


def aggregate_across_snapshots(
    company_history: DataFrame, partner_history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the metrics as if all company snapshots were joined to all partner snapshots on cnpj alone.

    That join counts each partner row once per company row. Multiplying the two row counts gives the same
    result without the many-to-many join.
    """
    group_cols = ["cnpj", "razao_social", "capital_social"]
    version_counts = company_history.groupBy(*group_cols).count()
    return _with_partner_totals(version_counts, partner_history, rules).select(
        *group_cols,
        (col("count") * col("total_socios")).alias("total_socios"),
        "flag_socio_estrangeiro"
    )
