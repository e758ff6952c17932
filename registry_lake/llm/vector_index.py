"""A flat proximity graph index over any number of vectors, built and searched per shard.

Each node is assigned to its two nearest clusters; the nearest is its home cluster. Large clusters are split into
multiple shards. A graph is built per shard with robust pruning, and each node's two adjacency lists are merged to
connect the shards. Each node then searches its nearest clusters, starting from their medoids. When a match has a
different home cluster, the query is forwarded there. This repeats until there are no new clusters to search.

Each link is counted once: by its lower node, in the higher node's home cluster. Tasks return counts and a spanning
forest instead of all matching pairs. Members of a clump (a group of near-duplicates larger than a shard) are known
to be linked, so they issue no queries. They are still indexed, and rank higher than any node that finds them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, count, explode, expr

from registry_lake.llm import vector_graph
from registry_lake.llm.arrays import SpanningForest, to_list_array, to_matrix
from registry_lake.llm.tasks import Batches, map_batches, numbers, split_batches
from registry_lake.llm.vector_clusters import Clumps, nearest_clusters, unit
from registry_lake.operators.dedup import union_by_name
from registry_lake.operators.skew import lookup_join
from registry_lake.session import get_shuffle_partitions
from registry_lake.storage.scratch import Scratch

_CLUSTER_KEY = ["length", "cluster"]
_SHARD_KEY = [*_CLUSTER_KEY, "shard"]
_SEARCH_RESULT_SCHEMA = pa.schema(
    dict.fromkeys(["node", "links", "joins", "cluster", "entry"], pa.int64())
)

# Maps each vector length to its cluster codebooks and near-duplicate clumps.
RoutingModels = dict[int, tuple[list[np.ndarray], Clumps]]


@dataclass(frozen=True)
class GraphSettings:
    """Graph construction and search parameters.

    A shard has up to about ``shard_size`` nodes, each with up to ``degree`` edges; ``alpha`` is the pruning factor.
    Each node searches its ``probes`` nearest clusters with a beam width of ``beam``.
    """

    shard_size: int = 4096
    degree: int = 24
    alpha: float = 1.2
    probes: int = 3
    beam: int = 16


def batch_by_length(batches: Batches) -> Batches:
    """Split the input into small batches of equal-length vectors."""
    for batch in split_batches(batches, "vector", 1 << 18):
        lengths = batch["length"].to_numpy()
        yield from (batch.filter(lengths == length) for length in np.unique(lengths))


def _route_nodes(
    nodes: DataFrame, routing_models: RoutingModels, probes: int
) -> DataFrame:
    """Add each node's nearest clusters (``route``) and near-duplicate group (``clump``)."""
    broadcast_models = nodes.sparkSession.sparkContext.broadcast(routing_models)

    def route_batches(batches: Batches) -> Batches:
        for batch in batch_by_length(batches):
            unit_vectors = unit(to_matrix(batch["vector"]))
            codebooks, clumps = broadcast_models.value.get(
                unit_vectors.shape[1], ([], Clumps([], 1.0))
            )
            routed = batch.append_column(
                "route",
                to_list_array(
                    nearest_clusters(unit_vectors, codebooks, max(probes, 2))
                ),
            )
            yield routed.append_column("clump", pa.array(clumps.numbers(unit_vectors)))

    schema = "node long, copies long, length int, vector array<double>, route array<long>, clump long"
    return map_batches(
        nodes.select("node", "copies", "length", "vector"), route_batches, schema
    )


def _find_node_indices(nodes: np.ndarray, target_nodes: np.ndarray) -> np.ndarray:
    """Return the index of each target node in a shard's sorted nodes, or -1 if it is absent."""
    indices = np.searchsorted(nodes, target_nodes) % len(nodes)
    return np.where(nodes[indices] == target_nodes, indices, -1)


def _build_shard(members: pa.Table, settings: GraphSettings) -> pa.Table:
    members = members.sort_by("node")
    neighbours = vector_graph.build_graph(
        unit(to_matrix(members["vector"])), settings.degree, settings.alpha
    )
    return pa.table(
        {
            "node": members["node"],
            "neighbours": to_list_array(members["node"].to_numpy()[neighbours]),
        }
    )


def _build_search_results(**columns: np.ndarray) -> pa.Table:
    nulls = pa.nulls(len(columns["node"]), pa.int64())
    return pa.table(
        {name: columns.get(name, nulls) for name in _SEARCH_RESULT_SCHEMA.names},
        _SEARCH_RESULT_SCHEMA,
    )


def _forward_to_home_clusters(
    matches: np.ndarray,
    lower_nodes: np.ndarray,
    higher_nodes: np.ndarray,
    home_clusters: np.ndarray,
    current_cluster: int,
) -> list[pa.Table]:
    """Forward each pair's lower node to the higher node's home cluster, unless that is the current cluster.

    The higher node is used as the search entry point.
    """
    tables = []
    for cluster in np.setdiff1d(home_clusters[matches.any(axis=0)], current_cluster):
        cluster_matches = matches[:, home_clusters == cluster]
        has_match = cluster_matches.any(axis=1)
        entry_points = higher_nodes[home_clusters == cluster][
            cluster_matches[has_match].argmax(axis=1)
        ]
        tables.append(
            _build_search_results(
                node=lower_nodes[has_match],
                cluster=np.full(len(entry_points), cluster),
                entry=entry_points,
            )
        )
    return tables


def _search_shard(
    members: pa.Table, queries: pa.Table, threshold: float, beam_width: int
) -> pa.Table:
    """Return a shard's link counts (``links``), spanning forest edges (``joins``) and forwarded queries (``cluster``)."""
    if not len(members) or not len(queries):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    members, current_cluster = members.sort_by("node"), members["cluster"][0].as_py()
    nodes, copies, home_clusters, clumps = numbers(
        members, "node", "copies", "home", "clump"
    )
    ranks = np.where(clumps < 0, nodes, np.iinfo(np.int64).max)
    adjacency_lists = members["neighbours"].combine_chunks()
    sources = np.repeat(
        np.arange(len(nodes)), adjacency_lists.value_lengths().to_numpy()
    )
    targets = _find_node_indices(nodes, adjacency_lists.flatten().to_numpy())
    neighbours = vector_graph.build_adjacency(
        sources[targets >= 0], targets[targets >= 0], len(nodes)
    )
    search = vector_graph.ShardSearch(
        unit(to_matrix(members["vector"])), neighbours, threshold, beam_width
    )

    tables = []
    forest = SpanningForest()
    link_counts = np.zeros(len(nodes), np.int64)
    for batch in queries.sort_by("node").to_batches(vector_graph.BATCH_SIZE):
        query_nodes, query_copies, query_home_clusters, entry_points = numbers(
            batch, "node", "copies", "home", "entry"
        )
        matches = search.within_range(
            unit(to_matrix(batch["vector"])), _find_node_indices(nodes, entry_points)
        )
        higher_matches = matches & (query_nodes[:, None] < ranks)
        lower_matches = matches & (query_nodes[:, None] > ranks)
        tables += _forward_to_home_clusters(
            higher_matches, query_nodes, nodes, home_clusters, current_cluster
        ) + _forward_to_home_clusters(
            lower_matches.T, nodes, query_nodes, query_home_clusters, current_cluster
        )
        query_indices, member_indices = np.nonzero(
            higher_matches & (home_clusters == current_cluster)
        )
        forest.add(query_nodes[query_indices], nodes[member_indices])
        np.add.at(link_counts, member_indices, query_copies[query_indices])
        query_link_counts = np.bincount(
            query_indices, copies[member_indices], len(query_nodes)
        ).astype(np.int64)
        tables.append(
            _build_search_results(
                node=query_nodes[query_link_counts > 0],
                links=query_link_counts[query_link_counts > 0],
            )
        )
    linked_nodes, roots = forest.links()
    tables += [
        _build_search_results(
            node=nodes[link_counts > 0], links=link_counts[link_counts > 0]
        ),
        _build_search_results(node=linked_nodes, joins=roots),
    ]
    return pa.concat_tables(tables)


class VectorIndex:
    """A graph index over ``nodes``: distinct vectors with columns ``node`` (ID), ``copies``, ``length`` and ``vector``.

    The graph and all search results are materialised in ``scratch``.
    """

    def __init__(
        self,
        nodes: DataFrame,
        routing_models: RoutingModels,
        settings: GraphSettings,
        scratch: Scratch,
    ):
        self._settings = settings
        self._scratch = scratch
        self._tasks = get_shuffle_partitions(nodes.sparkSession)
        self._nodes = scratch.save(
            _route_nodes(nodes, routing_models, settings.probes)
        ).withColumn("home", col("route")[0])
        members = self._nodes.withColumn(
            "cluster", explode(F.slice("route", 1, 2))
        ).drop("route")
        shard_counts = members.groupBy(*_CLUSTER_KEY).agg(
            ceil(count("*") / settings.shard_size).alias("shards")
        )
        self._shards = scratch.save(shard_counts)
        sharded_nodes = lookup_join(members, self._shards, _CLUSTER_KEY).withColumn(
            "shard", expr("pmod(xxhash64(node), shards)")
        )
        # Repartition explicitly: Spark sizes tasks by input size and would coalesce small but expensive shards.
        by_shard = (
            sharded_nodes.select(*_SHARD_KEY, "node", "vector")
            .repartition(self._tasks, *_SHARD_KEY)
            .groupBy(*_SHARD_KEY)
        )
        adjacency_lists = by_shard.applyInArrow(
            lambda shard: _build_shard(shard, settings),
            "node long, neighbours array<long>",
        )
        merged_adjacency = adjacency_lists.groupBy("node").agg(
            expr(
                "sort_array(array_remove(array_distinct(flatten(collect_list(neighbours))), node)) AS neighbours"
            )
        )
        self._graph = scratch.save(
            sharded_nodes.join(merged_adjacency, "node").drop("shards")
        )

    def _visit(self, queries: DataFrame, threshold: float) -> DataFrame:
        """Search all shards of the queried clusters.

        To handle skew, queries are salted into buckets (``party``) and each cluster is replicated once per bucket.
        """
        bucket_counts = queries.groupBy(*_CLUSTER_KEY).agg(
            ceil(count("*") / self._settings.shard_size).alias("parties")
        )
        cluster_splits = bucket_counts.join(self._shards, _CLUSTER_KEY)
        task_key = [*_SHARD_KEY, "party"]
        beam_width = self._settings.beam
        replicated_graph = lookup_join(
            self._graph, cluster_splits, _CLUSTER_KEY
        ).selectExpr("*", "explode(sequence(0, parties - 1)) AS party")
        salted_queries = lookup_join(queries, cluster_splits, _CLUSTER_KEY).selectExpr(
            "*",
            "pmod(xxhash64(node), parties) AS party",
            "explode(sequence(0, shards - 1)) AS shard",
        )
        grouped_members, grouped_queries = (
            df.repartition(self._tasks, *task_key).groupBy(*task_key)
            for df in (replicated_graph, salted_queries)
        )
        schema = ", ".join(f"{name} long" for name in _SEARCH_RESULT_SCHEMA.names)
        return grouped_members.cogroup(grouped_queries).applyInArrow(
            lambda shard, query_bucket: _search_shard(
                shard, query_bucket, threshold, beam_width
            ),
            schema,
        )

    def _within_clumps(self) -> DataFrame:
        """Return each clump member's link count within its clump (``links``) and the clump's lowest node (``joins``)."""
        members = self._nodes.filter("clump >= 0")
        clump_key = ["length", "clump"]
        totals = members.groupBy(*clump_key).agg(
            F.sum("copies").alias("total"), F.min("node").alias("joins")
        )
        # Safe to broadcast: there are fewer clumps than sampled vectors.
        return members.join(broadcast(totals), clump_key).selectExpr(
            "node", "total - copies AS links", "joins"
        )

    def self_join(self, threshold: float) -> tuple[DataFrame, DataFrame]:
        """Return link counts per linked node, weighted by ``copies``, and edges spanning the connected components."""
        query_nodes = self._nodes.filter("clump < 0")
        queries = query_nodes.selectExpr(
            "*", "explode(route) AS cluster", "node AS entry"
        ).drop("route")
        visited, results, has_pending = [], [], True
        while has_pending:
            visited.append(queries.select("node", "cluster"))
            results.append(self._scratch.save(self._visit(queries, threshold)))
            forwarded = (
                results[-1].filter("cluster IS NOT NULL").groupBy("node", "cluster")
            )
            unvisited = forwarded.agg(F.min("entry").alias("entry")).join(
                union_by_name(visited), ["node", "cluster"], "left_anti"
            )
            queries, totals = self._scratch.save_counted(
                unvisited.join(self._nodes.drop("route"), "node")
            )
            has_pending = totals["rows"] > 0
        all_results = union_by_name([*results, self._within_clumps()])
        link_counts = (
            all_results.filter("links IS NOT NULL")
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        return link_counts, all_results.filter("joins IS NOT NULL").select(
            "node", "joins"
        )
