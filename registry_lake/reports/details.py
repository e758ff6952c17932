"""Flat and nested detail reports of companies and their partners."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
)

from registry_lake.operators.dedup import union_by_name
from registry_lake.operators.numbering import Numbering
from registry_lake.operators.skew import salted_join
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import PARTNER_IDENTITY
from registry_lake.storage.results import new_version_path


def join_company_partners(
    companies: DataFrame, partners: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Left join companies to their partners.

    An outer join cannot split a skewed company's partners across tasks, so this unions a salted inner join
    with the companies that have no partners.
    """
    companies = companies.select("cnpj", "razao_social", "porte_descricao")
    partners = partners.select(
        "cnpj", *PARTNER_IDENTITY, "data_entrada_sociedade", "pais"
    )
    unmatched_companies = companies.join(
        partners.select("cnpj").distinct(), "cnpj", "left_anti"
    )
    joined = union_by_name(
        [unmatched_companies, salted_join(partners, companies, ["cnpj"])]
    )
    return joined.withColumn("foreign_partner", rules.is_foreign(col("pais")))


def paginate_dossiers(
    companies: DataFrame, partners: DataFrame, page_size: int
) -> DataFrame:
    """Paginate each company's partners, sorted by tax ID. A company without partners gets one empty page.

    A task never holds more of a company's rows than one sorted run from ``Numbering`` or one page.
    """
    companies = companies.select("cnpj", "razao_social", "capital_social")
    partner_cols = [*PARTNER_IDENTITY, "pais"]
    numbering = Numbering.sorted_by(
        partners.select("cnpj", *partner_cols), ["cnpj"], ["documento_socio"]
    )
    page_no = floor((col("row_no") - 1) / page_size) + 1
    pages = (
        numbering.numbered(numbering.runs.join(companies, "cnpj"))
        .groupBy(*companies.columns, "group_size", page_no.alias("page_no"))
        .agg(sort_array(collect_list(struct(*partner_cols))).alias("partners"))
    )
    return union_by_name(
        [pages, companies.join(numbering.runs, "cnpj", "left_anti")]
    ).select(
        "cnpj",
        coalesce("page_no", lit(1)).cast("int").alias("page_no"),
        "razao_social",
        "capital_social",
        coalesce("group_size", lit(0)).cast("int").alias("total_socios"),
        coalesce("partners", array()).alias("partners"),
    )


def export_json(df: DataFrame, output_dir: str) -> DataFrame:
    """Write UTF-8 JSON Lines, keeping null fields, and return a DataFrame that reads the exported files."""
    path = new_version_path(output_dir)
    df.write.json(path, encoding="UTF-8", ignoreNullFields=False)
    return df.sparkSession.read.json(path, df.schema, mode="FAILFAST")
