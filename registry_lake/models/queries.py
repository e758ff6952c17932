"""Queries that train a model on a dataset and return its predictions.

Each saves the model and its evaluation to ``output_dir``, from which ``common.load_model`` can load the model.
"""

from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from registry_lake.functions.columns import filled
from registry_lake.models import (
    capital,
    legal_nature,
    partner_exit,
    segments,
    size_code,
)
from registry_lake.models.common import filter_split, save_model
from registry_lake.operators.dedup import first_per_key
from registry_lake.plans import gold
from registry_lake.schemas import (
    COMPANY_FIELDS,
    COMPANY_KEY,
    LOAD_ORDER,
    PARTNER_KEY,
    REPRESENTATIVE_IDENTITY,
)
from registry_lake.sources.datasets import read_current_silver, read_table
from registry_lake.storage.results import resolve_output_folder
from registry_lake.storage.scratch import materialize


def _train_and_score(
    kind: ModuleType, companies: DataFrame, output_dir: str | None
) -> DataFrame:
    companies = materialize(companies)
    model = kind.train(companies)
    scored = materialize(kind.score(model, companies))
    save_model(
        model,
        kind.evaluate(scored),
        resolve_output_folder(companies.sparkSession, output_dir, "model"),
    )
    return scored


def _load_company_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.companies(*read_current_silver(spark, data_dir)).drop(
        "razao_social", "porte_descricao", "doc_alvo"
    )


def _load_first_company_records(
    spark: SparkSession, data_dir: str, *required: str
) -> DataFrame:
    records = read_table(spark, data_dir, "bronze_empresas").filter(filled(*required))
    return first_per_key(records, COMPANY_KEY, LOAD_ORDER).select(*COMPANY_FIELDS)


def size_code_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every current company's size code, so the target rule can apply where the code is missing or invalid."""
    return _train_and_score(
        size_code, _load_company_metrics(spark, data_dir), output_dir
    )


def legal_nature_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict legal nature from the name, to recover bronze companies that silver drops because it is missing."""
    return _train_and_score(
        legal_nature,
        _load_first_company_records(spark, data_dir, "cnpj", "razao_social"),
        output_dir,
    )


def capital_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate every bronze company's share capital, as an alternative to silver's default of zero."""
    return _train_and_score(
        capital, _load_first_company_records(spark, data_dir, "cnpj"), output_dir
    )


def company_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster the current companies into six segments by capital and partner count."""
    return _train_and_score(
        segments, _load_company_metrics(spark, data_dir), output_dir
    )


def partner_exit_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the exit score and actual outcome for each partner in the second-latest snapshot."""
    history = read_table(spark, data_dir, "silver_socios").drop(
        "nome_socio", *REPRESENTATIVE_IDENTITY
    )
    labelled = materialize(partner_exit.with_exit_labels(history))
    model = partner_exit.train(labelled)
    test_predictions = partner_exit.score(model, filter_split(labelled, "test"))
    scored = materialize(test_predictions.select(*PARTNER_KEY, "exited", "exit_score"))
    save_model(
        model,
        partner_exit.evaluate(scored),
        resolve_output_folder(spark, output_dir, "model"),
    )
    return scored
