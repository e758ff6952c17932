"""PageRank with a fixed number of iterations.

Each iteration distributes some teleport weight uniformly over all nodes, which then propagates along the links
just like the initial weight. It is therefore enough to propagate one unit of weight per node and take a weighted
sum of the results of each step. This avoids a global aggregation between iterations, and each iteration only
processes the nodes that still receive weight.
"""

from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, when

from registry_lake.operators.dedup import union_by_name
from registry_lake.operators.skew import hot_keys, salted_join
from registry_lake.storage.scratch import Scratch

_CHECKPOINT_INTERVAL = 5


def pagerank(links: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``, given distinct links from ``node`` to ``target``.

    Dangling nodes distribute their weight uniformly over all nodes. Scores sum to 1.
    """
    scratch = Scratch(links.sparkSession)
    hot = hot_keys(links, ["node"])
    link_weights = links.groupBy("node").agg((damping / count("*")).alias("share"))
    # Filter nulls here so that a step has the same plan wherever it is used and Spark can reuse its shuffle.
    weighted_links = scratch.save(
        salted_join(links, link_weights, ["node"], hot=hot)
    ).filter(col("target").isNotNull())
    nodes = weighted_links.select(
        explode(array("node", "target")).alias("node")
    ).distinct()
    frontier, metrics = scratch.save_counted(
        nodes.withColumns({"weight": lit(1.0), "step": lit(0)})
    )
    checkpoints = [frontier]
    weight_by_step = Counter({"0": max(metrics["rows"], 1)})

    for first_step in range(1, iterations + 1, _CHECKPOINT_INTERVAL):
        steps = range(
            first_step, min(first_step + _CHECKPOINT_INTERVAL, iterations + 1)
        )
        step_results = []
        for step in steps:
            messages = salted_join(weighted_links, frontier, ["node"], hot=hot)
            frontier = messages.groupBy(col("target").alias("node")).agg(
                expr("sum(weight * share) AS weight")
            )
            step_results.append(frontier.withColumn("step", lit(step)))
        weight_sums = {
            str(step): F.sum(when(col("step") == step, col("weight"))) for step in steps
        }
        checkpoint, metrics = scratch.save_counted(
            union_by_name(step_results), **weight_sums
        )
        checkpoints.append(checkpoint)
        weight_by_step.update(metrics)
        frontier = checkpoint.filter(col("step") == steps[-1])

    coefficients = _teleport_weights(
        [weight_by_step[str(step)] for step in range(iterations + 1)]
    )
    contribution = col("weight") * lit(coefficients)[col("step")]
    return (
        union_by_name(checkpoints)
        .groupBy("node")
        .agg(F.sum(contribution).alias("score"))
    )


def _teleport_weights(weight_by_step: list[float]) -> list[float]:
    """Return each iteration's per-node teleport weight, latest first, chosen so that the scores sum to 1."""
    coefficients: list[float] = []
    for _ in weight_by_step:
        propagated_weight = sum(
            coefficient * weight
            for coefficient, weight in zip(coefficients, weight_by_step[1:])
        )
        coefficients.insert(0, (1 - propagated_weight) / weight_by_step[0])
    return coefficients
