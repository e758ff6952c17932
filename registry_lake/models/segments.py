"""Cluster companies by capital and partner count.

``company_metrics`` is the output of ``plans.gold.companies``. Both features are log-transformed and standardised
so that neither dominates. The scaler is part of the model, so new companies map to the same feature space.
"""

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, try_divide, var_pop, when

from registry_lake.models.common import constant_model, deduplicate_with_weights

_FEATURE_EXPRESSIONS = {
    "capital_z": "log1p(greatest(capital_social, 0))",
    "partners_z": "log1p(total_socios)",
}


def _fit_scaler(company_metrics: DataFrame) -> SQLTransformer:
    stats = company_metrics.selectExpr(
        *(
            f"array(avg({expr}), stddev_pop({expr}))"
            for expr in _FEATURE_EXPRESSIONS.values()
        )
    ).first()
    columns = [
        f"({expr} - {mean!r}D) / {stddev!r}D AS {name}" if stddev else f"0D AS {name}"
        for (name, expr), (mean, stddev) in zip(_FEATURE_EXPRESSIONS.items(), stats)
    ]
    return SQLTransformer(statement=f"SELECT *, {', '.join(columns)} FROM __THIS__")


def train(company_metrics: DataFrame, max_segments: int = 6) -> PipelineModel:
    """Fit the scaler and a k-means model with at most ``max_segments`` clusters."""
    scaler = _fit_scaler(company_metrics)
    points = deduplicate_with_weights(
        scaler.transform(company_metrics), list(_FEATURE_EXPRESSIONS)
    )
    if len(points.take(2)) < 2:
        return PipelineModel([scaler, *constant_model("0").stages])
    assembler = VectorAssembler(
        inputCols=list(_FEATURE_EXPRESSIONS), outputCol="features"
    )
    kmeans = KMeans(
        k=max_segments, weightCol="weight", predictionCol="predicted", tol=0.01, seed=1
    )
    return PipelineModel([scaler, assembler, kmeans.fit(assembler.transform(points))])


def score(model: PipelineModel, company_metrics: DataFrame) -> DataFrame:
    """Return each company's scaled features and the ``segment`` with the nearest centroid."""
    return model.transform(company_metrics).select(
        "cnpj", *_FEATURE_EXPRESSIONS, col("predicted").alias("segment")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the within-cluster sum of squares as a fraction of the total sum of squares."""
    sum_of_squares = (
        count("*") * sum(var_pop(feature) for feature in _FEATURE_EXPRESSIONS)
    ).alias("spread")
    rollup_df = scored.rollup("segment").agg(sum_of_squares)
    within_ss, total_ss = (
        F.sum(when(col("segment").isNull() == is_total, col("spread")))
        for is_total in (False, True)
    )
    return rollup_df.agg(
        count("segment").alias("segments"),
        try_divide(within_ss, total_ss).alias("spread_within"),
    )
