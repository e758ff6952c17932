"""Near-duplicate detection for embeddings by cosine similarity, using a proximity graph with recall validation.

Identical vectors are deduplicated into one node, and ``vector_index`` links similar nodes. Every link is verified in
double precision, so there are no false positives. False negatives are possible, so recall is estimated against
brute-force ground truth for a bounded sample of nodes. If it is too low, the search is retried with more probes and
a wider beam.
"""

import logging
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
    xxhash64,
)

from registry_lake.errors import RegistryError
from registry_lake.llm.arrays import to_matrix
from registry_lake.llm.documents import bounded_sample
from registry_lake.llm.tasks import Batches, map_batches
from registry_lake.llm.vector_clusters import Clumps, fit_codebooks, unit
from registry_lake.llm.vector_index import (
    GraphSettings,
    RoutingModels,
    VectorIndex,
    batch_by_length,
)
from registry_lake.operators.components import connected_components
from registry_lake.operators.skew import lookup_join
from registry_lake.storage.scratch import Scratch

_LOG = logging.getLogger(__name__)
_MAX_ATTEMPTS = 4
_VALID_VECTOR_PREDICATE = "forall(vector, x -> coalesce(abs(x) < double('infinity'), false)) AND exists(vector, x -> x <> 0)"

Sample = dict[int, tuple[np.ndarray, np.ndarray]]


def _sample_nodes(nodes: DataFrame, sample_size: int, node_count: int) -> Sample:
    """Sample nodes and return their ids and unit vectors, keyed by vector dimension."""
    table = bounded_sample(nodes, "key", sample_size, node_count).toArrow()
    dims = table["length"].to_numpy()
    groups = {int(dim): table.filter(dims == dim) for dim in np.unique(dims)}
    return {
        dim: (group["node"].to_numpy(), unit(to_matrix(group["vector"])))
        for dim, group in groups.items()
    }


def _fit_routing_models(
    sample: Sample, threshold: float, samples_per_shard: float
) -> RoutingModels:
    """Fit codebooks and clumps for each vector dimension.

    The cluster count is chosen so that an average cluster fills half a shard, with each node assigned to two clusters.
    """
    return {
        dim: (
            fit_codebooks(
                unit_vectors, 4 * len(unit_vectors) / samples_per_shard, threshold
            ),
            Clumps.fit(unit_vectors, threshold, samples_per_shard),
        )
        for dim, (_, unit_vectors) in sample.items()
    }


def _count_exact_links(nodes: DataFrame, sample: Sample, threshold: float) -> DataFrame:
    """Count the ``expected`` links of each sampled ``node`` by brute force, omitting nodes with no links."""
    sample_bc = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_links(batches: Batches) -> Batches:
        counts_by_dim = {
            dim: np.zeros(len(sample_ids), np.int64)
            for dim, (sample_ids, _) in sample_bc.value.items()
        }
        for batch in batch_by_length(batches):
            if (dim := batch["length"][0].as_py()) in counts_by_dim:
                sample_ids, vectors = sample_bc.value[dim]
                sample_idx, batch_idx = np.nonzero(
                    vectors @ unit(to_matrix(batch["vector"])).T >= threshold
                )
                not_self = sample_ids[sample_idx] != batch["node"].to_numpy()[batch_idx]
                np.add.at(
                    counts_by_dim[dim],
                    sample_idx[not_self],
                    batch["copies"].to_numpy()[batch_idx[not_self]],
                )
        for dim, expected in counts_by_dim.items():
            yield pa.record_batch(
                {
                    "node": sample_bc.value[dim][0][expected > 0],
                    "expected": expected[expected > 0],
                }
            )

    partial_counts = map_batches(
        nodes.drop("key", "least_id"), count_links, "node long, expected long"
    )
    return partial_counts.groupBy("node").agg(F.sum("expected").alias("expected"))


def _estimate_recall(ground_truth: DataFrame, link_counts: DataFrame) -> float:
    """Return the lower of micro-averaged (per-link) and macro-averaged (per-node) recall.

    The macro average prevents a large near-duplicate group from masking missed isolated pairs.
    """
    joined = ground_truth.join(link_counts, "node", "left").fillna(0)
    recall = joined.selectExpr(
        "least(sum(links) / sum(expected), avg(links / expected))"
    ).first()[0]
    return 1.0 if recall is None else recall


def _assign_components(
    nodes: DataFrame, link_counts: DataFrame, forest: DataFrame
) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each ``key`` that has a link or an exact duplicate."""
    linked_nodes = nodes.join(link_counts, "node", "left").filter(
        "links IS NOT NULL OR copies > 1"
    )
    assignments = linked_nodes.join(
        connected_components(forest), "node", "left"
    ).selectExpr(
        "key",
        "least_id",
        "coalesce(links, 0) + copies - 1 AS n_links",
        "coalesce(component, node) AS component",
    )
    component_ids = assignments.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    return lookup_join(assignments, component_ids, ["component"]).select(
        "key", "n_links", "component_id"
    )


def near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    min_recall: float = 0.97,
    sample_size: int = 5000,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Find near-duplicates by linking rows whose ``embedding`` cosine similarity is at least ``threshold``.

    Returns one row per input row, with ``vec_id``, ``n_links`` (the number of directly linked rows), ``component_id``
    (the minimum id in the connected component), ``kept`` (whether the row has that id) and the estimated ``recall``.
    Up to ``sample_size`` distinct vectors are collected to the driver to fit the clusters and estimate recall. Raises
    ``RegistryError`` if the search does not reach ``min_recall``.

    Vectors that are null, empty or all zero, or contain a null or non-finite element, are never linked. Neither are
    vectors of different dimensions. Duplicate rows link to each other and get the same result. ``component_id`` is
    null only if every id in the component is null. Other columns are ignored, and empty input returns no rows.
    """
    vectors = embeddings.select(
        "vec_id", col("embedding").cast("array<double>").alias("vector")
    )
    digest = struct(
        xxhash64("vector").alias("low"),
        xxhash64(size("vector"), "vector").alias("high"),
    )
    keyed_vectors = vectors.withColumn(
        "key", when(expr(_VALID_VECTOR_PREDICATE), digest)
    )
    distinct_vectors = (
        keyed_vectors.filter("key IS NOT NULL")
        .groupBy("key", "vector")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("least_id"))
        .withColumns({"node": monotonically_increasing_id(), "length": size("vector")})
    )
    with Scratch(embeddings.sparkSession) as scratch:
        nodes, totals = scratch.save_counted(distinct_vectors)
        sample = _sample_nodes(nodes, sample_size, totals["rows"])
        routing_models = _fit_routing_models(
            sample,
            threshold,
            settings.shard_size / max(totals["rows"] / sample_size, 1),
        )
        ground_truth = scratch.save(_count_exact_links(nodes, sample, threshold))
        for _ in range(_MAX_ATTEMPTS):
            link_counts, forest = VectorIndex(
                nodes, routing_models, settings, scratch
            ).self_join(threshold)
            recall = _estimate_recall(ground_truth, link_counts)
            _LOG.info(
                "The graph search with %s has a recall of %.4f.", settings, recall
            )
            if recall >= min_recall:
                break
            settings = replace(
                settings, probes=3 * settings.probes, beam=2 * settings.beam
            )
        else:
            raise RegistryError(
                f"The search reached a recall of only {recall:.3f}. Raise the graph's degree."
            )
        components = _assign_components(nodes, link_counts, forest)
        with_components = lookup_join(
            keyed_vectors.select("vec_id", "key"), components, ["key"], "left"
        )
    component_id = coalesce("component_id", "vec_id")
    return with_components.select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        lit(recall).alias("recall"),
    )
