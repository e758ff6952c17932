"""Ownership graph analysis. A company owns another if it is one of its corporate partners."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, substring

from registry_lake.functions.text import matches_fully
from registry_lake.operators.pagerank import pagerank
from registry_lake.operators.paths import (
    shortest_paths,
    nearest_origin,
    strongly_connected_components,
)
from registry_lake.rules import CORPORATE_PARTNER, DEFAULT_RULES, Rules
from registry_lake.storage.scratch import materialize


def ownership_links(partners: DataFrame) -> DataFrame:
    """Return the distinct (``cnpj``, ``owner_cnpj``) pairs, including self-ownership.

    A company's cnpj is the first eight digits of its full 14-digit tax id.
    """
    is_corporate = (col("tipo_socio") == CORPORATE_PARTNER) & matches_fully(
        col("documento_socio"), "[0-9]{14}"
    )
    return (
        partners.filter(is_corporate)
        .select("cnpj", substring("documento_socio", 1, 8).alias("owner_cnpj"))
        .distinct()
    )


def _intercompany_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("cnpj") != col("owner_cnpj")).toDF("node", "upstream")


def find_ultimate_owners(partners: DataFrame) -> DataFrame:
    """Pair each owned company with each of its root (unowned) owners and the ``depth`` of the shortest path to it."""
    edges = materialize(_intercompany_edges(ownership_links(partners)))
    roots = (
        edges.select("upstream").distinct().subtract(edges.select("node").distinct())
    )
    paths = shortest_paths(edges, roots).filter(col("distance") > 0)
    return paths.select("node", "origin", col("distance").cast("int")).toDF(
        "cnpj", "owner_cnpj", "depth"
    )


def foreign_exposure(
    companies: DataFrame, partners: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """For each company, find the nearest company with a foreign partner (itself or an ancestor) and the ``hops`` to it."""
    directly_exposed = (
        partners.filter(rules.is_foreign(col("pais"))).select("cnpj").distinct()
    )
    nearest = nearest_origin(
        _intercompany_edges(ownership_links(partners)), directly_exposed
    )
    return companies.join(
        nearest.withColumnRenamed("node", "cnpj"), "cnpj", "left"
    ).select(
        "cnpj",
        col("origin").isNotNull().alias("exposed"),
        col("distance").cast("int").alias("hops"),
        col("origin").alias("via_cnpj"),
    )


def find_ownership_cycles(partners: DataFrame) -> DataFrame:
    """Return each company that owns itself, directly or indirectly, with its strongly connected component's id and size."""
    edges = materialize(ownership_links(partners))
    components = strongly_connected_components(
        _intercompany_edges(edges)
    ).withColumnRenamed("node", "cnpj")
    return components.join(
        edges.filter(col("cnpj") == col("owner_cnpj")), "cnpj", "full"
    ).select(
        "cnpj",
        coalesce("component", "cnpj").alias("ring_id"),
        coalesce("size", lit(1)).alias("ring_size"),
        col("owner_cnpj").isNotNull().alias("owns_itself"),
    )


def compute_ownership_pagerank(
    partners: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return the PageRank and number of direct holdings of each company in the graph. Rank flows towards owners."""
    edges = materialize(_intercompany_edges(ownership_links(partners)))
    scores = pagerank(edges.toDF("node", "target"), iterations, damping).toDF(
        "cnpj", "score"
    )
    holdings = edges.groupBy("upstream").count().toDF("cnpj", "direct_holdings")
    return scores.join(holdings, "cnpj", "left").fillna({"direct_holdings": 0})
