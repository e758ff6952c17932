"""Reports about partners and their representatives."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    month,
    rank,
    struct,
    when,
    year,
)

from registry_lake.functions.columns import sum_money, non_empty
from registry_lake.functions.stamps import month_start
from registry_lake.operators.medians import medians_from_histogram
from registry_lake.operators.skew import salted_join
from registry_lake.plans import gold
from registry_lake.rules import (
    DEFAULT_RULES,
    NO_REPRESENTATIVE,
    PERSONAL_PARTNER,
    Rules,
)
from registry_lake.schemas import (
    PARTNER_IDENTITY,
    PARTNER_KEY,
    REPRESENTATIVE_IDENTITY,
    SNAPSHOT_TIMESTAMP,
)


def foreign_by_country(
    company_history: DataFrame, partner_history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute partner and company counts, total capital, company share and rank per snapshot and foreign country."""
    join_keys = [SNAPSHOT_TIMESTAMP, "cnpj"]
    partner_counts = (
        partner_history.filter(rules.is_foreign(col("pais")))
        .groupBy(*join_keys, "pais")
        .count()
    )
    country_totals = (
        partner_counts.join(company_history, join_keys)
        .groupBy(SNAPSHOT_TIMESTAMP, "pais")
        .agg(
            F.sum("count").alias("partners"),
            count("*").alias("companies"),
            sum_money("capital_social").alias("total_capital"),
        )
    )
    snapshot_totals = company_history.groupBy(SNAPSHOT_TIMESTAMP).agg(
        count("*").alias("listed")
    )
    return country_totals.join(snapshot_totals, SNAPSHOT_TIMESTAMP).select(
        *country_totals.columns,
        (col("companies") / col("listed")).alias("company_share"),
        rank()
        .over(Window.partitionBy(SNAPSHOT_TIMESTAMP).orderBy(desc("companies")))
        .alias("country_rank"),
    )


def portfolios(
    companies: DataFrame, partners: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Summarize the holdings of each partner, keyed by tax ID and name, in at least two of the given companies."""
    holdings = partners.filter(non_empty(*PARTNER_IDENTITY)).select(
        "cnpj", *PARTNER_IDENTITY, "data_entrada_sociedade"
    )
    company_metrics = gold.companies(companies, partners, rules).select(
        "cnpj", "capital_social", "doc_alvo"
    )
    return (
        salted_join(holdings, company_metrics, ["cnpj"])
        .groupBy(*PARTNER_IDENTITY)
        .agg(
            count("*").alias("companies"),
            count_if("doc_alvo").alias("targets"),
            sum_money("capital_social").alias("total_capital"),
            F.min(struct(-col("capital_social"), "cnpj"))["cnpj"].alias("largest_cnpj"),
            F.min("data_entrada_sociedade").alias("first_entry"),
        )
        .filter(col("companies") >= 2)
    )


def entry_trend(partners: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count a snapshot's partners by entry month, with trailing 12-month and running totals.

    The unpartitioned window processes only one row per calendar month.
    """
    entry_date = col("data_entrada_sociedade")
    month_window = Window.orderBy(year("entry_month") * 12 + month("entry_month"))
    return (
        partners.filter(entry_date <= col(SNAPSHOT_TIMESTAMP).cast("date"))
        .groupBy(month_start(entry_date).alias("entry_month"))
        .agg(
            count("*").alias("entries"),
            count_distinct("cnpj").alias("companies"),
            count_if(rules.is_foreign(col("pais"))).alias("foreign_entries"),
        )
        .withColumns(
            {
                "entries_12m": F.sum("entries").over(month_window.rangeBetween(-11, 0)),
                "entries_to_date": F.sum("entries").over(month_window),
            }
        )
    )


def age_distribution(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Compute the count, share and median tenure of individual partners per size label and age band.

    Tenure is measured in whole days, so its cardinality is low enough to compute exact medians from a histogram.
    """
    group_cols = ["porte_descricao", "faixa_etaria"]
    tenure_days = datediff(
        col(SNAPSHOT_TIMESTAMP).cast("date"), "data_entrada_sociedade"
    )
    individuals = partners.filter(
        (col("tipo_socio") == PERSONAL_PARTNER) & col("faixa_etaria").isNotNull()
    )
    tenures = individuals.select(
        *PARTNER_KEY,
        "faixa_etaria",
        when(tenure_days >= 0, tenure_days).alias("tenure"),
    )
    joined = salted_join(tenures, companies.select("cnpj", "porte_descricao"), ["cnpj"])
    return medians_from_histogram(
        joined.groupBy(*group_cols, "tenure").count(), group_cols, "tenure"
    ).select(
        *group_cols,
        col("rows").alias("partners"),
        (col("rows") / F.sum("rows").over(Window.partitionBy("porte_descricao"))).alias(
            "share"
        ),
        ((col("lower_median") + col("upper_median")) / 2).alias("median_tenure_days"),
    )


def represented_partners(partners: DataFrame) -> DataFrame:
    """Return the partner rows whose legal representative is neither empty nor a placeholder."""
    return partners.filter(
        non_empty(*REPRESENTATIVE_IDENTITY)
        & (col("representante_legal") != NO_REPRESENTATIVE)
    )


def representative_reach(
    partners: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the partners, companies and foreign countries for each legal representative."""
    key_cols = list(REPRESENTATIVE_IDENTITY)
    represented = represented_partners(partners)
    totals = represented.groupBy(*key_cols).agg(
        count("*").alias("partners"), count_distinct("cnpj").alias("companies")
    )
    foreign_totals = (
        represented.filter(rules.is_foreign(col("pais")))
        .groupBy(*key_cols, "pais")
        .count()
        .groupBy(*key_cols)
        .agg(
            F.sum("count").alias("foreign_partners"),
            count("*").alias("foreign_countries"),
            F.min(struct(-col("count"), "pais"))["pais"].alias("main_country"),
        )
    )
    return totals.join(foreign_totals, key_cols, "left").fillna(
        {"foreign_partners": 0, "foreign_countries": 0}
    )
