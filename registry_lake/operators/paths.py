"""Reachability in a directed graph: shortest paths and strongly connected components.

``links`` has the string columns ``node`` and ``upstream``. In each iteration, a node receives the labels (origin
and distance) of its upstream nodes. If an upstream node has a single link of its own, the node's link bypasses
it (pointer jumping), and links with nothing left to propagate are dropped. Chains and trees therefore converge
in a logarithmic number of iterations, without the growth in links that a transitive closure would cause.

A long series of forks that all rejoin would take one iteration per fork. So after a set number of iterations,
links also bypass any fork whose in-degree and out-degree are small enough to bound the number of new links.
Labels of nodes with no remaining links are final and are not rewritten in later iterations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    expr,
    least,
    lit,
    substr,
    when,
    xxhash64,
)

from registry_lake.operators.dedup import first_per_key, union_by_name, top_n_per_key
from registry_lake.operators.skew import HotKeys, grid_join, hot_keys, salted_join
from registry_lake.storage.scratch import Scratch
from registry_lake.storage.tally import MetricsCollector

# Longer than any shortest path. Caps link distances, which would otherwise keep growing around a cycle.
_INFINITE_DISTANCE = 2**60
_ROUNDS_BEFORE_FORK_EXPANSION = 8
_LINKS_PER_FORK = 512


def shortest_paths(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the shortest ``distance`` from each ``origin`` to each ``node`` it reaches, including itself."""
    return _reached_nodes(
        _propagate(links, _seed_origins(origins), [col("distance")], best_only=False)
    )


def nearest_origin(links: DataFrame, origins: DataFrame) -> DataFrame:
    """Like ``shortest_paths``, but keep only each node's nearest origin, breaking ties by the smallest origin."""
    return _reached_nodes(
        _propagate(
            links,
            _seed_origins(origins),
            [col("distance"), col("origin")],
            best_only=True,
        )
    )


def _seed_origins(nodes: DataFrame) -> DataFrame:
    return nodes.toDF("node").withColumn("origin", col("node"))


def _reached_nodes(state: DataFrame) -> DataFrame:
    return state.filter(col("origin").isNotNull()).select("node", "origin", "distance")


def _propagate(
    links: DataFrame, seeds: DataFrame, order_by: Sequence[Column], best_only: bool
) -> DataFrame:
    """Propagate labels downstream until they converge.

    The state holds labels, which have an ``origin``, and the remaining links, which have an ``upstream``.
    Each node keeps its first label by ``order_by``: overall if ``best_only`` is set, otherwise per origin.
    """
    scratch = Scratch(links.sparkSession)
    is_label = col("origin").isNotNull()
    dedup_key = ["node", "upstream"] if best_only else ["node", "upstream", "origin"]
    dedup_order = [when(~is_label, col("distance")), *order_by, col("fresh")]
    metric_exprs = {
        "links": count("upstream"),
        "findings": count("origin"),
        "fresh": count_if("fresh"),
    }
    initial = union_by_name([seeds, links]).withColumns(
        {"distance": (~is_label).cast("bigint"), "fresh": is_label}
    )
    state, metrics = scratch.save_counted(initial, **metric_exprs)
    settled_parts: list[DataFrame] = []
    while metrics["links"] and metrics["fresh"]:
        labels = state.filter(is_label).withColumn("fresh", lit(False))
        active_links = state.filter(~is_label)
        node_stats = _node_link_stats(active_links)
        hot = hot_keys(labels, ["node"], row_count=metrics["findings"])
        next_hops = (
            _next_hops_via_forks(active_links, node_stats)
            if len(settled_parts) >= _ROUNDS_BEFORE_FORK_EXPANSION
            else _next_hops_via_single_links(node_stats)
        )
        existing_labels = salted_join(
            labels, node_stats.select("node", "width"), ["node"], "left", hot
        )
        candidates = [
            existing_labels.withColumn("settled", col("width").isNull()).drop("width"),
            _follow_links(
                active_links, labels, next_hops, metrics["links"], hot
            ).withColumn("settled", lit(False)),
        ]
        collector = MetricsCollector()
        deduplicated = collector.watch(
            first_per_key(union_by_name(candidates), dedup_key, dedup_order),
            **metric_exprs,
        )
        parts = scratch.split(deduplicated, expr("if(settled, 'settled', 'open')"))
        settled, state = (
            parts.get(status, initial.limit(0)).drop("settled")
            for status in ("settled", "open")
        )
        settled_parts.append(settled)
        metrics = collector.totals()
        scratch.keep_last_part("open")
    return union_by_name([*settled_parts, state])


def _node_link_stats(links: DataFrame) -> DataFrame:
    """Count each node's upstream links (``width``) and downstream links (``followers``).

    Also returns the minimum ``upstream`` and ``distance`` over the node's upstream links.
    """
    endpoints = links.selectExpr(
        "stack(2, node, upstream, distance, upstream, NULL, NULL) AS (node, upstream, distance)"
    )
    return endpoints.groupBy("node").agg(
        count("upstream").alias("width"),
        count_if(col("upstream").isNull()).alias("followers"),
        *(F.min(name).alias(name) for name in ("upstream", "distance")),
    )


def _next_hops_via_single_links(node_stats: DataFrame) -> DataFrame:
    """Return each node's next hop: its upstream node if it has exactly one, or itself if it has several."""
    return node_stats.filter("width > 0").selectExpr(
        "node",
        "if(width = 1, upstream, node) AS upstream",
        "if(width = 1, distance, 0) AS distance",
    )


def _next_hops_via_forks(links: DataFrame, node_stats: DataFrame) -> DataFrame:
    """Like ``_next_hops_via_single_links``, but also expand forks that yield at most ``_LINKS_PER_FORK`` links."""
    capped_links = top_n_per_key(links, ["node"], ["upstream"], _LINKS_PER_FORK)
    forks = node_stats.join(
        capped_links.groupBy("node").agg(
            expr("collect_list((upstream, distance)) AS own")
        ),
        "node",
    )
    can_bypass = f"width = 1 OR width * followers <= {_LINKS_PER_FORK}"
    return forks.selectExpr(
        "node",
        f"inline(if({can_bypass}, own, array(struct(node AS upstream, 0L AS distance))))",
    )


def _follow_links(
    links: DataFrame,
    labels: DataFrame,
    next_hops: DataFrame,
    link_count: int,
    label_hot_keys: HotKeys,
) -> DataFrame:
    """Replace each link with the labels and next hops of its upstream node."""
    messages = union_by_name([labels.drop("fresh"), next_hops]).withColumnsRenamed(
        {"node": "via", "distance": "further"}
    )
    receivers = links.select("node", col("upstream").alias("via"), "distance")
    return grid_join(
        receivers,
        messages,
        ["via"],
        hot_keys(receivers, ["via"], row_count=link_count),
        label_hot_keys,
    ).select(
        "node",
        "origin",
        "upstream",
        least(col("distance") + col("further"), lit(_INFINITE_DISTANCE)).alias(
            "distance"
        ),
        col("origin").isNotNull().alias("fresh"),
    )


def strongly_connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` in a multi-node component, with the ``component`` id (its smallest member) and ``size``.

    Nodes are ranked randomly and labelled with their best-ranked ancestor and descendant. If these are the same
    node, the labelled node belongs to its component. Members of a component share both labels, so links between
    nodes with different labels are removed, and the remaining graph is ranked again.
    """
    scratch = Scratch(links.sparkSession)
    is_settled = col("above") == col("below")
    settled_parts: list[DataFrame] = []
    while True:
        labels, metrics = scratch.save_counted(
            _reachability_labels(links, seed=len(settled_parts)),
            unsettled=count_if(~is_settled),
        )
        settled_parts.append(labels.filter(is_settled))
        if not metrics["unsettled"]:
            break
        unsettled = labels.filter(~is_settled)
        labelled_links = salted_join(links, unsettled, ["node"])
        upstream_labels = unsettled.toDF("upstream", "upstream_above", "upstream_below")
        joined = salted_join(
            labelled_links,
            upstream_labels,
            ["upstream"],
            hot=hot_keys(links, ["upstream"]),
        )
        links = scratch.save(
            joined.filter("above = upstream_above AND below = upstream_below").select(
                "node", "upstream"
            )
        )
    members = union_by_name(settled_parts)
    components = members.groupBy("above").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return salted_join(members, components.filter("size > 1"), ["above"]).select(
        "node", "component", "size"
    )


def _reachability_labels(links: DataFrame, seed: int) -> DataFrame:
    """Label each node with its best-ranked ancestor (``above``) and descendant (``below``).

    Both are computed in one propagation over tagged forward and reversed copies of the graph. A node with no
    remaining links in one of the directions cannot be on a cycle and is omitted.
    """

    def tag_links(tag: str, node_col: str, upstream_col: str) -> DataFrame:
        return links.select(
            concat(lit(tag), node_col).alias("node"),
            concat(lit(tag), upstream_col).alias("upstream"),
        )

    def max_for_tag(tag: str, column: str) -> Column:
        return F.max(when(col("node").startswith(tag), col(column)))

    tagged_links = tag_links("a", "node", "upstream").union(
        tag_links("b", "upstream", "node")
    )
    untagged_node = substr("node", lit(2))
    seeds = tagged_links.select("node", untagged_node.alias("origin")).distinct()
    state = _propagate(
        tagged_links,
        seeds,
        [xxhash64("origin", lit(seed)), col("origin")],
        best_only=True,
    )
    return (
        state.groupBy(untagged_node.alias("node"))
        .agg(
            max_for_tag("a", "origin").alias("above"),
            max_for_tag("b", "origin").alias("below"),
            (
                max_for_tag("a", "upstream").isNotNull()
                & max_for_tag("b", "upstream").isNotNull()
            ).alias("enclosed"),
        )
        .filter("enclosed")
        .drop("enclosed")
    )
