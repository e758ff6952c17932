"""Tests that approximate results stay within their error bounds relative to the exact results."""

from collections import Counter, defaultdict

import pytest

from registry_lake.estimates import queries
from registry_lake.estimates.sketches import estimate_distinct_counts, frequent_values
from registry_lake.operators import bloom
from registry_lake.storage.results import read_published
from tests.helpers import to_multiset, table_rows


def test_approx_distinct_counts_are_within_tolerance(spark, folder, tmp_path):
    records_by_period = defaultdict(list)
    for record in table_rows(folder, "raw_socios"):
        for period in ("all", f"{record['received_at']:%Y_%m}"):
            records_by_period[period].append(record)
    rows = queries.approx_distinct_partners(spark, folder, str(tmp_path)).collect()
    assert sorted(row.period for row in rows) == sorted(records_by_period)
    for row in rows:
        records = records_by_period[row.period]
        partners = {
            (record["documento_socio"], record["nome_socio"]) for record in records
        }
        exact_counts = len({record["cnpj"] for record in records} - {None}), sum(
            None not in pair for pair in partners
        )
        assert row.records == len(records)
        assert (row.companies, row.partners) == pytest.approx(exact_counts, rel=0.03)
    assert to_multiset(
        estimate_distinct_counts(read_published(spark, str(tmp_path)))
    ) == to_multiset(rows)


def test_approx_quantiles_are_within_rank_tolerance(spark, folder):
    groups = defaultdict(list)
    for company in table_rows(folder, "silver_empresas"):
        groups[company["data_processamento"], company["porte_descricao"]].append(
            company["capital_social"]
        )
    rows = sorted(queries.approx_capital_quantiles(spark, folder).collect())
    assert [row[:3] for row in rows] == [
        (*group, pct) for group in sorted(groups) for pct in (10, 25, 50, 75, 90, 99)
    ]
    assert rows == sorted(rows, key=lambda row: (row[:2], row.capital_social))
    for row in rows:
        amounts = groups[row[:2]]
        assert row.companies == len(amounts) and row.capital_social in amounts
        assert 100 * sum(amount <= row.capital_social for amount in amounts) >= (
            row.pct - 1
        ) * len(amounts)
        assert 100 * sum(amount < row.capital_social for amount in amounts) <= (
            row.pct + 1
        ) * len(amounts)


def test_frequent_keys_match_exact_counts(spark, folder):
    expected = []
    for column in ("cnpj", "documento_socio", "representante_legal"):
        counts = Counter(
            record[column]
            for record in table_rows(folder, "raw_socios")
            if record[column] is not None
        )
        total = counts.total()
        expected += [
            (column, value, count, total)
            for value, count in counts.items()
            if 500 * count >= total
        ]
    assert to_multiset(queries.frequent_partner_keys(spark, folder)) == to_multiset(
        expected
    )


def test_frequent_values_includes_value_at_threshold_and_ignores_nulls(spark):
    df = spark.range(1_000_000).selectExpr(
        "CASE WHEN id % 5000 = 0 THEN 'frequent' WHEN id % 10 = 0 THEN string(id) END AS field"
    )
    assert to_multiset(frequent_values(df, ["field"], 0.002)) == to_multiset(
        [("field", "frequent", 200, 100_000)]
    )


def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, folder, tmp_path
):
    known_keys = {
        (row["cnpj"], row["documento_socio"])
        for row in table_rows(folder, "silver_socios")
    }
    bronze_keys = {
        (row["cnpj"], row["documento_socio"])
        for row in table_rows(folder, "bronze_socios")
    }
    incoming_keys = {
        (key[0], key[1].replace("*", "").strip())
        for key in bronze_keys
        if None not in key
    }
    screened_df = queries.known_partner_screen(spark, folder, str(tmp_path))
    rows = screened_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(incoming_keys)
    positive_keys = {row[:2] for row in rows if row.maybe_known}
    assert incoming_keys & known_keys <= positive_keys
    assert len(positive_keys - known_keys) <= 0.02 * len(incoming_keys - known_keys)
    assert to_multiset(
        bloom.probe_bloom_filter(
            screened_df.drop("maybe_known"), read_published(spark, str(tmp_path))
        )
    ) == to_multiset(rows)
