"""Predict a company's legal nature from its name alone."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat

from registry_lake.models.common import (
    accuracy,
    fit_classifier,
    filter_split,
    tokenize_name,
    tokens,
    with_split,
    word_from_end,
)


def _build_examples(companies: DataFrame) -> DataFrame:
    words = col("words")
    features = concat(
        words,
        tokens(last=word_from_end(words, 1), next_to_last=word_from_end(words, 2)),
    )
    labelled = with_split(companies, col("natureza_juridica").cast("string"))
    return labelled.withColumn("words", tokenize_name(col("razao_social"))).withColumn(
        "tokens", features
    )


def train(companies: DataFrame) -> PipelineModel:
    """Fit a classifier on the training split of named companies with a known legal nature."""
    return fit_classifier(
        filter_split(_build_examples(companies), "train"),
        width=1 << 12,
        fallback="CAST(NULL AS string)",
    )


def score(model: PipelineModel, companies: DataFrame) -> DataFrame:
    """Return each named company's split, actual legal nature code and ``predicted_nature``."""
    scored = model.transform(_build_examples(companies))
    return scored.select(
        "cnpj",
        "split",
        "natureza_juridica",
        col("predicted").cast("int").alias("predicted_nature"),
    )


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the test accuracy of the model and of the majority-class baseline."""
    return accuracy(scored, "natureza_juridica", "predicted_nature")
