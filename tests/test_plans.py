"""Test the physical plan properties that performance at scale depends on."""

import re

import pytest

from registry_lake.history.queries import company_change_feed, partner_membership_spells
from registry_lake.loading.queries import company_report
from registry_lake.plans import gold, silver
from registry_lake.reports.queries import top_targets_by_capital
from registry_lake.sources.datasets import read_current_silver, read_table


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def capture_plan(df):
        df.explain()
        return capsys.readouterr().out

    return capture_plan


def test_report_avoids_python_udfs_and_prunes_columns(spark, sample, plan_of):
    plan = plan_of(company_report(spark, sample))
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") <= 4
    assert "PushedFilters: [IsNotNull(cnpj), IsNotNull(documento_socio)]" in plan
    read_schemas = " ".join(re.findall(r"ReadSchema: (\S+)", plan))
    assert (
        "pais" in read_schemas
        and "capital_social" not in read_schemas
        and "representante_legal" not in read_schemas
    )


def test_window_group_limit_is_applied_before_shuffle(spark, sample, plan_of):
    for df in (
        silver.partners(read_table(spark, sample, "bronze_socios")),
        top_targets_by_capital(spark, sample),
    ):
        assert re.search(
            r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan_of(df)
        )


def test_gold_aggregates_partners_before_join_and_pushes_down_filters(
    spark, sample, plan_of
):
    plan = plan_of(gold.companies(*read_current_silver(spark, sample)))
    assert plan.index("Join") < plan.index("partial_count")
    assert plan.count("EqualTo(data_processamento,") == 2


@pytest.mark.parametrize("query", [company_change_feed, partner_membership_spells])
def test_snapshots_are_compared_in_one_scan_and_one_shuffle(
    spark, sample, plan_of, query
):
    plan = plan_of(query(spark, sample))
    assert plan.count("Exchange hashpartitioning") == 1
    assert len(re.findall(r"silver_\w+\.parquet", plan)) == 1
