"""Company reports. ``company_metrics`` is the output of ``plans.gold.companies``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count_if,
    desc,
    grouping_id,
    least,
    lit,
    sha2,
)

from registry_lake.functions.columns import sum_money
from registry_lake.operators.dedup import top_n_per_key
from registry_lake.operators.medians import lower_medians
from registry_lake.operators.skew import lookup_join
from registry_lake.storage.scratch import materialize

PEER_GROUP = ("natureza_juridica", "porte_descricao")


def market_rollup(company_metrics: DataFrame) -> DataFrame:
    """Aggregate company metrics by size label and legal nature, with subtotals for each and a grand total.

    The cube runs on the finest-grain aggregates, so each company is aggregated only once.
    """
    dimensions = ["porte_descricao", "natureza_juridica"]
    agg_exprs = {
        "companies": F.count("*"),
        "partners": F.sum("total_socios"),
        "targets": count_if("doc_alvo"),
        "with_foreign": count_if("flag_socio_estrangeiro"),
        "total_capital": sum_money("capital_social"),
    }
    grain = lit(["size_nature", "size", "nature", "all"])[grouping_id()]
    return (
        company_metrics.groupBy(*dimensions)
        .agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .cube(*dimensions)
        .agg(grain.alias("grain"), *(F.sum(name).alias(name) for name in agg_exprs))
        .select("grain", *dimensions, *agg_exprs)
    )


def top_targets(company_metrics: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` target companies by capital for each legal nature.

    Ties are broken by partner count descending, then by cnpj ascending.
    """
    order_by = [desc("capital_social"), desc("total_socios"), "cnpj"]
    return top_n_per_key(
        company_metrics.filter("doc_alvo"), ["natureza_juridica"], order_by, count
    ).select(
        "natureza_juridica",
        "place",
        "cnpj",
        "razao_social",
        "capital_social",
        "total_socios",
        "flag_socio_estrangeiro",
    )


def stratified_sample(
    company_metrics: DataFrame, per_stratum: int, salt: str
) -> DataFrame:
    """Sample up to ``per_stratum`` companies from each combination of the two flags, with sampling weights.

    Rows are selected by a hash of the salt and cnpj, so the sample is deterministic. Change the salt to resample.
    """
    flag_cols = ["flag_socio_estrangeiro", "doc_alvo"]
    company_metrics = materialize(company_metrics.select("cnpj", *flag_cols))
    sampled = top_n_per_key(
        company_metrics, flag_cols, [sha2(concat(lit(salt), "cnpj"), 256)], per_stratum
    )
    sizes = company_metrics.groupBy(*flag_cols).agg(F.count("*").alias("stratum_size"))
    weight = col("stratum_size") / least("stratum_size", lit(per_stratum))
    # Safe to broadcast: two flags produce at most four strata.
    return sampled.join(broadcast(sizes), flag_cols).select(
        "cnpj", *flag_cols, "stratum_size", weight.alias("weight")
    )


def compare_capital_to_peers(companies: DataFrame, min_peers: int = 10) -> DataFrame:
    """Compare each company with positive capital to the lower median for its legal nature and size label."""
    with_capital = companies.filter(col("capital_social") > 0).select(
        "cnpj", *PEER_GROUP, "capital_social"
    )
    medians = lower_medians(with_capital, PEER_GROUP, "capital_social").filter(
        col("rows") >= min_peers
    )
    return lookup_join(with_capital, medians, PEER_GROUP).select(
        *with_capital.columns,
        col("rows").alias("peers"),
        col("lower_median").alias("peer_median"),
        (col("capital_social").cast("double") / col("lower_median")).alias(
            "times_median"
        ),
    )


def capital_outliers(companies: DataFrame, factor: int) -> DataFrame:
    """Return the companies whose declared capital exceeds ``factor`` times their peer group's median."""
    return compare_capital_to_peers(companies).filter(
        col("capital_social") > factor * col("peer_median")
    )
