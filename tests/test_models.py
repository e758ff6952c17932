"""Test that models beat their baselines on the holdout set, have no label leakage, and can be reloaded."""

import math
import statistics
from collections import defaultdict
from decimal import Decimal

import pytest

from registry_lake.models import (
    capital,
    legal_nature,
    partner_exit,
    queries,
    segments,
    size_code,
)
from registry_lake.models.common import load_evaluation, load_model
from registry_lake.plans import gold
from registry_lake.sources.datasets import (
    read_current_partners,
    read_current_silver,
    read_table,
)
from tests.helpers import to_multiset, newest, table_rows


def filter_split(rows, split):
    return [row for row in rows if row.split == split]


def modify_holdout_rows(rows, overrides):
    return [
        {**row, **overrides} if (row["cnpj"] or "").endswith(("0", "1")) else row
        for row in rows
    ]


def assert_accuracy_gain(rows, min_gain, evaluation):
    majority_class = statistics.mode(row[2] for row in filter_split(rows, "train"))
    accuracy = statistics.mean(row[3] == row[2] for row in filter_split(rows, "test"))
    baseline = statistics.mean(
        majority_class == row[2] for row in filter_split(rows, "test")
    )
    assert accuracy >= baseline + min_gain
    assert (evaluation["accuracy"], evaluation["baseline_accuracy"]) == pytest.approx(
        (accuracy, baseline)
    )
    assert {row[3] for row in rows} <= {row[2] for row in filter_split(rows, "train")}


def collect_predictions(scored_df):
    return {row.cnpj: row[-1] for row in scored_df.collect()}


def test_size_code_model(spark, sample, dataset, tmp_path):
    scored_df = queries.size_code_model(spark, sample, str(tmp_path))
    assert_accuracy_gain(
        scored_df.collect(), 0.10, load_evaluation(spark, str(tmp_path))
    )
    gold_df = gold.companies(*read_current_silver(spark, sample))
    assert to_multiset(
        size_code.score(load_model(spark, str(tmp_path)), gold_df)
    ) == to_multiset(scored_df)

    label_overrides = {"cod_porte": "04", "porte_descricao": "Grande Porte"}
    companies = modify_holdout_rows(
        table_rows(sample, "silver_empresas"), label_overrides
    )
    modified_dir = dataset(
        silver_empresas=companies, silver_socios=table_rows(sample, "silver_socios")
    )
    assert collect_predictions(
        queries.size_code_model(spark, modified_dir)
    ) == collect_predictions(scored_df)


def test_legal_nature_model(spark, sample, dataset, tmp_path):
    scored_df = queries.legal_nature_model(spark, sample, str(tmp_path))
    assert_accuracy_gain(
        scored_df.collect(), 0.15, load_evaluation(spark, str(tmp_path))
    )
    # Synthetic company names that are not in the training data.
    unseen_df = spark.createDataFrame(
        [
            ("a", "NOVA PADARIA LTDA", None),
            ("b", "nova padaria eireli", None),
            ("c", "NOVA PADARIA EIRELI", None),
        ],
        "cnpj string, razao_social string, natureza_juridica int",
    )
    assert collect_predictions(
        legal_nature.score(load_model(spark, str(tmp_path)), unseen_df)
    ) == {"a": 2062, "b": 2305, "c": 2305}

    companies = modify_holdout_rows(
        table_rows(sample, "bronze_empresas"), {"natureza_juridica": 1}
    )
    assert collect_predictions(
        queries.legal_nature_model(spark, dataset(bronze_empresas=companies))
    ) == collect_predictions(scored_df)


def test_capital_model(spark, sample, dataset, tmp_path):
    scored_df = queries.capital_model(spark, sample, str(tmp_path))
    rows = scored_df.collect()
    median = statistics.median(
        math.log10(row.capital_social) for row in filter_split(rows, "train")
    )
    holdout = [
        (math.log10(row.capital_social), row.predicted_log_capital)
        for row in filter_split(rows, "test")
    ]
    mae = statistics.mean(abs(label - predicted) for label, predicted in holdout)
    assert mae <= 0.85 * statistics.mean(abs(label - median) for label, _ in holdout)
    assert load_evaluation(spark, str(tmp_path))["error"] == pytest.approx(mae)
    all_loads_df = capital.score(
        load_model(spark, str(tmp_path)), read_table(spark, sample, "bronze_empresas")
    )
    assert to_multiset(scored_df) <= to_multiset(all_loads_df)

    companies = modify_holdout_rows(
        table_rows(sample, "bronze_empresas"), {"capital_social": Decimal(1)}
    )
    rescored_df = queries.capital_model(spark, dataset(bronze_empresas=companies))
    assert collect_predictions(rescored_df) == pytest.approx(
        collect_predictions(scored_df), rel=1e-9
    )


def test_partner_exit_model(spark, sample, dataset, tmp_path):
    rows = queries.partner_exit_model(spark, sample, str(tmp_path)).collect()
    positive_scores, negative_scores = (
        [row.exit_score for row in rows if row.exited == label]
        for label in (True, False)
    )
    auc = statistics.fmean(
        (pos > neg) + (pos == neg) / 2
        for pos in positive_scores
        for neg in negative_scores
    )
    assert auc >= 0.56
    assert load_evaluation(spark, str(tmp_path))["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )
    current_scores_df = partner_exit.score(
        load_model(spark, str(tmp_path)), read_current_partners(spark, sample)
    )
    assert all(0 < row.exit_score < 1 for row in current_scores_df.collect())

    history = table_rows(sample, "silver_socios")
    retained_partner = newest(history)[0]
    earlier_rows = [
        row
        for row in history
        if row["data_processamento"] < retained_partner["data_processamento"]
    ]
    rescored_rows = queries.partner_exit_model(
        spark, dataset(silver_socios=[*earlier_rows, retained_partner])
    ).collect()
    assert {row[:2]: row.exit_score for row in rescored_rows} == pytest.approx(
        {row[:2]: row.exit_score for row in rows}
    )


def test_partner_exit_auc_improves_with_more_history(spark, large_sample, tmp_path):
    queries.partner_exit_model(spark, large_sample, str(tmp_path))
    assert load_evaluation(spark, str(tmp_path))["area_under_roc"] >= 0.62


def test_company_segments(spark, sample, tmp_path):
    scored_df = queries.company_segments(spark, sample, str(tmp_path))
    gold_df = gold.companies(*read_current_silver(spark, sample))
    rows = scored_df.join(gold_df, "cnpj").collect()
    for feature_col, source_col in (
        ("capital_z", "capital_social"),
        ("partners_z", "total_socios"),
    ):
        log_values = [math.log1p(max(row[source_col], 0)) for row in rows]
        mean, stddev = statistics.mean(log_values), statistics.pstdev(log_values)
        assert [row[feature_col] for row in rows] == pytest.approx(
            [(value - mean) / stddev for value in log_values]
        )
    coordinates = defaultdict(list)
    for row in rows:
        for feature_col in ("capital_z", "partners_z"):
            coordinates[row.segment, feature_col].append(row[feature_col])
    within_variance = sum(
        len(values) * statistics.pvariance(values) for values in coordinates.values()
    ) / (2 * len(rows))
    assert {row.segment for row in rows} <= set(range(6))
    assert within_variance <= 0.35
    assert load_evaluation(spark, str(tmp_path))["spread_within"] == pytest.approx(
        within_variance
    )
    subset_df = gold_df.orderBy("cnpj").limit(5)
    assert to_multiset(
        segments.score(load_model(spark, str(tmp_path)), subset_df)
    ) == to_multiset(scored_df.orderBy("cnpj").limit(5))


MODELS = [
    "size_code_model",
    "legal_nature_model",
    "capital_model",
    "partner_exit_model",
    "company_segments",
]


@pytest.mark.parametrize("name", MODELS)
def test_edge_case_rows_get_finite_predictions(spark, awkward, name):
    rows = getattr(queries, name)(spark, awkward).collect()
    assert rows and all(math.isfinite(float(row[-1])) for row in rows)


@pytest.mark.parametrize(
    "cnpj, expected",
    [("00000010", ["01", None, 0, 0.5, 0]), ("00000012", ["04", 2046, 3, 0.5, 0])],
)
def test_single_company_dataset_gets_fallback_predictions(
    spark, sample, dataset, cnpj, expected
):
    labels = {
        "cnpj": cnpj,
        "cod_porte": "04",
        "natureza_juridica": 2046,
        "capital_social": Decimal(1000),
    }
    partner_by_snapshot = {
        row["data_processamento"]: row for row in table_rows(sample, "silver_socios")
    }
    data_dir = dataset(
        bronze_empresas=[
            {**table_rows(sample, "bronze_empresas")[0], **labels, "razao_social": ""}
        ],
        silver_empresas=[{**table_rows(sample, "silver_empresas")[0], **labels}],
        silver_socios=[
            {**row, "cnpj": cnpj, "documento_socio": "1"}
            for row in partner_by_snapshot.values()
        ],
    )
    assert [
        getattr(queries, name)(spark, data_dir).first()[-1] for name in MODELS
    ] == expected
