"""Predict a company's size code from its capital, legal nature and partners.

``company_metrics`` is the output of ``plans.gold.companies``.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, log10, log2, when

from registry_lake.models.common import (
    accuracy,
    fit_classifier,
    filter_split,
    tokens,
    with_split,
)
from registry_lake.rules import SIZE_LABELS


def _build_examples(company_metrics: DataFrame) -> DataFrame:
    # Bucket capital at two granularities, so the model can fall back on coarse buckets where fine ones are sparse.
    log_capital = log10("capital_social")
    features = tokens(
        capital=floor(log_capital),
        shifted_capital=floor(log_capital + 0.5),
        fine_capital=floor(log_capital * 4),
        partners=floor(log2(col("total_socios") + 1) * 2),
        nature=col("natureza_juridica"),
        foreign=col("flag_socio_estrangeiro"),
    )
    size_code = col("cod_porte")
    return with_split(
        company_metrics, when(size_code.isin(*SIZE_LABELS), size_code)
    ).withColumn("tokens", features)


def train(company_metrics: DataFrame) -> PipelineModel:
    """Fit a classifier on the training split of companies with a valid size code."""
    return fit_classifier(
        filter_split(_build_examples(company_metrics), "train"),
        width=1 << 11,
        fallback="'01'",
    )


def score(model: PipelineModel, company_metrics: DataFrame) -> DataFrame:
    """Return each company's split, actual size code and ``predicted_size``."""
    scored = model.transform(_build_examples(company_metrics))
    return scored.select(
        "cnpj", "split", "cod_porte", col("predicted").alias("predicted_size")
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the test accuracy of the model and of the majority-class baseline."""
    return accuracy(scored, "cod_porte", "predicted_size")
