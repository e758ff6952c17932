"""Estimate the order of magnitude of a company's share capital from its codes and the last word of its name."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, log10, percentile_approx

from registry_lake.models.common import (
    constant_model,
    fit_token_model,
    filter_split,
    tokenize_name,
    tokens,
    deduplicate_with_weights,
    with_split,
    word_from_end,
)


def _build_examples(companies: DataFrame) -> DataFrame:
    features = tokens(
        size=col("cod_porte"),
        nature=col("natureza_juridica"),
        size_and_nature=concat_ws("/", "cod_porte", "natureza_juridica"),
        role=col("qualificacao_responsavel"),
        form=word_from_end(tokenize_name(col("razao_social")), 1),
    )
    # log10 returns null for non-positive capital, which leaves those companies unlabelled.
    return with_split(companies, log10("capital_social")).withColumn("tokens", features)


def train(companies: DataFrame) -> PipelineModel:
    """Fit a single-pass ridge regression on the training split of companies with positive capital."""
    examples = deduplicate_with_weights(
        filter_split(_build_examples(companies), "train")
    )
    if examples.isEmpty():
        return constant_model("0D")
    estimator = LinearRegression(
        predictionCol="predicted",
        regParam=0.005,
        standardization=False,
        solver="normal",
    )
    return fit_token_model(examples, estimator, width=1 << 10)


def score(model: PipelineModel, companies: DataFrame) -> DataFrame:
    """Return each company's split, actual capital and ``predicted_log_capital`` (base 10)."""
    scored = model.transform(_build_examples(companies))
    return scored.select(
        "cnpj",
        "split",
        "capital_social",
        col("predicted").alias("predicted_log_capital"),
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the test mean absolute error of the model and of a baseline that predicts the median training label."""
    label = log10("capital_social")
    median = filter_split(scored, "train").agg(percentile_approx(label, 0.5)).scalar()
    return (
        filter_split(scored, "test")
        .withColumn("median", median)
        .agg(
            count("*").alias("test_rows"),
            avg(F.abs(col("predicted_log_capital") - label)).alias("error"),
            avg(F.abs(col("median") - label)).alias("baseline_error"),
        )
    )
