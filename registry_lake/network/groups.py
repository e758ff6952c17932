"""Company grouping by shared partners and ownership."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count

from registry_lake.functions.columns import sum_money, non_empty
from registry_lake.network.ownership import ownership_links
from registry_lake.operators.components import connected_components
from registry_lake.operators.overlap import find_overlapping_sets
from registry_lake.operators.skew import salted_join
from registry_lake.schemas import PARTNER_IDENTITY
from registry_lake.storage.scratch import materialize


def find_sister_companies(partners: DataFrame) -> DataFrame:
    """Return company pairs that share at least two partners, with the Jaccard ``overlap`` of their partner sets."""
    pairs = find_overlapping_sets(
        partners.filter(non_empty(*PARTNER_IDENTITY)), "cnpj", PARTNER_IDENTITY
    )
    return pairs.select(
        col("holder_a").alias("cnpj_a"),
        col("holder_b").alias("cnpj_b"),
        col("shared").alias("shared_partners"),
        col("size_a").alias("partners_a"),
        col("size_b").alias("partners_b"),
        (col("shared") / (col("size_a") + col("size_b") - col("shared"))).alias(
            "overlap"
        ),
    )


def find_connected_groups(companies: DataFrame, partners: DataFrame) -> DataFrame:
    """Group ``companies`` by shared partners and ownership, returning each one's group id, size and total capital.

    Each of a partner's companies is linked to the one with the lowest cnpj. This yields the same connected
    components as linking every pair, with only one edge per row.
    """
    company_ids = companies.select("cnpj")
    partner_rows = partners.select("cnpj", "tipo_socio", *PARTNER_IDENTITY)
    partner_rows = materialize(
        salted_join(partner_rows, company_ids, ["cnpj"], "left_semi")
    )
    identified = partner_rows.filter(non_empty(*PARTNER_IDENTITY))
    hubs = identified.groupBy(*PARTNER_IDENTITY).agg(
        F.min("cnpj").alias("hub"), count("*").alias("companies")
    )
    partner_edges = salted_join(
        identified, hubs.filter(col("companies") > 1), PARTNER_IDENTITY
    ).select("cnpj", "hub")
    ownership_edges = salted_join(
        ownership_links(partner_rows),
        company_ids.toDF("owner_cnpj"),
        ["owner_cnpj"],
        "left_semi",
    )

    components = connected_components(partner_edges.union(ownership_edges)).toDF(
        "cnpj", "group_id"
    )
    members = companies.join(components, "cnpj", "left").withColumn(
        "group_id", coalesce("group_id", "cnpj")
    )
    members = materialize(members.select("cnpj", "group_id", "capital_social"))
    totals = members.groupBy("group_id").agg(
        count("*").alias("group_size"),
        sum_money("capital_social").alias("group_capital"),
    )
    return salted_join(members, totals, ["group_id"]).select("cnpj", *totals.columns)
