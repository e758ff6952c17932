"""Connected components of an undirected graph.

Uses the alternating large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
Beyond" (2014). The edge count never grows and the number of iterations is polylogarithmic, so the algorithm scales
to long chains and very large components. Converged components are excluded from later iterations, which avoids
reshuffling and rewriting the many small ones until the slowest one converges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    when,
)

from registry_lake.operators.dedup import union_by_name
from registry_lake.operators.skew import hot_keys, salted_join
from registry_lake.storage.scratch import Scratch
from registry_lake.storage.tally import MetricsCollector

_OPEN, _SETTLED = "open", "settled"


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``: the smallest node it is connected to.

    The smallest node of each component has no row of its own in the result.
    """
    spark = input_edges.sparkSession
    scratch = Scratch(input_edges.sparkSession)
    oriented = input_edges.select(
        greatest(*input_edges.columns).alias("node"),
        least(*input_edges.columns).alias("parent"),
    )
    edges = (
        oriented.filter("node <> parent")
        .distinct()
        .selectExpr("*", "true AS moved", "true AS open")
    )
    converged = [spark.createDataFrame([], edges.schema).limit(0)]
    while True:
        metrics = MetricsCollector()
        observed = metrics.watch(edges, open=count_if("open"), moved=count_if("moved"))
        parts = scratch.split(observed, when(col("open"), _OPEN).otherwise(_SETTLED))
        totals = metrics.totals()
        scratch.keep_last_part(_OPEN)
        if not totals["moved"]:
            return union_by_name([*converged, *parts.values()]).select(
                "node", col("parent").alias("component")
            )
        edges = _contract_edges(parts.pop(_OPEN), totals["open"])
        converged += parts.values()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("lowest"))


def _active_parents(edges: DataFrame) -> DataFrame:
    """Return the nodes that have a parent or just gained a child, each with its ``lowest`` parent, if any.

    Each iteration moves an edge to or from the centre of every star that is not yet a complete component, so any
    other parent is the centre of a converged component.
    """
    new_parents = edges.filter("moved").select(col("parent").alias("node"))
    return _min_parents(union_by_name([edges, new_parents])).selectExpr(
        "node AS parent", "lowest", "true AS open"
    )


def _contract_edges(edges: DataFrame, edge_count: int) -> DataFrame:
    """Repoint each edge to its parent's lowest parent (large-star), then link each node's parents to the lowest (small-star)."""
    parent, lowest = col("parent"), col("lowest")
    skewed_keys = hot_keys(
        edges.select(explode(array("node", parent)).alias("end")),
        ["end"],
        row_count=edge_count,
    )
    large_star_edges = salted_join(
        edges.select("node", parent),
        _active_parents(edges),
        ["parent"],
        "left",
        skewed_keys,
    ).select(
        "node",
        coalesce(lowest, parent).alias("parent"),
        lowest.isNotNull().alias("moved"),
        "open",
    )
    return (
        salted_join(
            large_star_edges, _min_parents(large_star_edges), ["node"], hot=skewed_keys
        )
        .groupBy(
            when(parent == lowest, col("node")).otherwise(parent).alias("node"),
            lowest.alias("parent"),
        )
        .agg(
            bool_or(col("moved") | (parent != lowest)).alias("moved"),
            (count("open") > 0).alias("open"),
        )
    )
