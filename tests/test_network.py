"""Tests for network jobs that have no reference SQL. All people and companies are fictional."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from registry_lake.network import queries
from registry_lake.schemas import LOAD_ORDER
from tests.helpers import newest, table_rows

APRIL = datetime(2024, 4, 15)
MAY = datetime(2024, 5, 15)


def company(cnpj, name="SHOP", capital=1000):
    defaults = {
        "natureza_juridica": 2062,
        "porte_descricao": "Microempresa",
        "data_processamento": MAY,
    }
    return {
        "cnpj": cnpj,
        "razao_social": name,
        "capital_social": Decimal(capital),
        **defaults,
    }


def assert_finds_similar_names(spark, data_dir):
    trigrams = {}
    for row in newest(table_rows(data_dir, "silver_empresas")):
        if (
            len(normalized := re.sub("[^A-Za-z0-9]", "", row["razao_social"]).upper())
            >= 3
        ):
            trigrams[row["cnpj"]] = {
                normalized[i : i + 3] for i in range(len(normalized) - 2)
            }
    similarities = (
        ((a, b), len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    expected = {
        pair: similarity for pair, similarity in similarities if similarity >= 0.8
    }
    rows = queries.similar_company_names(spark, data_dir).collect()
    actual = {(a, b): similarity for a, b, similarity in rows}
    assert len(actual) == len(rows) >= 0.97 * len(expected) > 0
    assert actual.items() <= expected.items()
    assert all(
        pair in actual for pair, similarity in expected.items() if similarity == 1
    )


def test_similar_names_on_sample_data(spark, sample):
    assert_finds_similar_names(spark, sample)


def test_similar_names_at_threshold_and_with_duplicates(spark, dataset, as_if_large):
    rng = random.Random(1)
    base_names = ["".join(rng.choices("ABCDEFGHIJ0123", k=22)) for _ in range(300)]
    edge_cases = [
        "",
        "É!",
        "AB",
        "ABC",
        "a-b c",
        "ABABAB",
        "BABA",
        base_names[0] * 200,
        *[base_names[1].lower()] * 30,
    ]
    names = base_names + [base_name[:18] for base_name in base_names] + edge_cases
    assert_finds_similar_names(
        spark,
        dataset(
            silver_empresas=[company(str(n), name) for n, name in enumerate(names)]
        ),
    )


def test_similar_names_with_common_prefix(spark, dataset):
    rng = random.Random(1)
    suffixes = [
        "".join(rng.choices("ABCDEFG", k=rng.randint(2, 9))) for _ in range(700)
    ]
    companies = [
        company(str(n), f"CONDOMINIO DO EDIFICIO RESIDENCIAL {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    assert_finds_similar_names(spark, dataset(silver_empresas=companies))


def test_ownership_rank_scores_holding_company_highest(spark, dataset):
    stakes = [
        (1, "00000009000100"),
        (1, "00000009000200"),
        (2, "00000009000100"),
        (9, "00000009000100"),
        (3, "123456"),
    ]
    rows = [
        {
            "cnpj": f"{owned_id:08d}",
            "tipo_socio": "1",
            "documento_socio": document,
            "data_processamento": MAY,
        }
        for owned_id, document in stakes
    ]
    first, second, holding = (
        queries.ownership_rank(spark, dataset(silver_socios=rows))
        .orderBy("cnpj")
        .collect()
    )
    assert (first.direct_holdings, second.direct_holdings, holding.direct_holdings) == (
        0,
        0,
        2,
    )
    assert (first.score, second.score, holding.score) == pytest.approx(
        (1 / 4.7, 1 / 4.7, 2.7 / 4.7), abs=1e-4
    )


# Entity resolution ground truth: each distinct partner's (company, document, name) records.
PEOPLE = {
    "joao": [
        ("1", "***111111**", "JOAO ANTONIO CONCEICAO"),
        ("2", "111111", "Joo  Antnio Conceio"),
        ("3", "***111111**", "JOAO ANTONIO CONSEICAO"),
        ("1", "***111111**", None),
        ("2", "***", "JOAO ANTONIO CONCEICAO"),
        ("9", None, "JOAO ANTONIO CONCEICAO"),
    ],
    "same digits as joao": [("4", "***111111**", "MARTA PRADO LINS")],
    "first rui": [
        ("1", "***222222**", "RUI BRANDT"),
        ("1", "***999999**", "RUI BRANDT"),
    ],
    "second rui": [("2", "***333333**", "RUI BRANDT")],
    "either rui": [("7", None, "RUI BRANDT")],
    "ana": [("1", "***444444**", "ANA")],
    "eva": [("2", "***444444**", "EVA")],
    "foreigner": [("1", None, "KIM NORTHWOOD"), ("5", "***999999**", "Kim Northwood")],
    "holding": [("1", "12345678000199", "HOLDING SA"), (None, "12345678000270", None)],
    "nobody": [("1", None, "")],
    "another nobody": [("1", None, "")],
}


def make_partner_record(position, cnpj, document, name, ingested_at=APRIL, label=""):
    lineage = {
        "source_file": label,
        "source_pos": position,
        "data_ingestao": ingested_at,
    }
    return {"cnpj": cnpj, "documento_socio": document, "nome_socio": name, **lineage}


def test_partner_ids_are_unique_and_stable_across_loads(spark, dataset):
    def resolve_ids(rows):
        ids = defaultdict(set)
        for row in queries.partner_identity_resolution(
            spark, dataset(bronze_socios=rows)
        ).collect():
            ids[row.source_file].add(row.partner_id)
        return ids

    rows = [
        make_partner_record(position, *row, label=label)
        for label in PEOPLE
        for position, row in enumerate(PEOPLE[label])
    ]
    ids = resolve_ids(rows)
    assert all(len(partner_ids) == 1 for partner_ids in ids.values())
    assert len(set.union(*ids.values()) - {None}) == len(PEOPLE)
    typos = [
        make_partner_record(
            n, "8", "111111", f"MARTA PRADO LIN{n}", MAY, "same digits as joao"
        )
        for n in range(4)
    ]
    new_partners = [
        make_partner_record(
            1, "2", "***555555**", "JOAO ANTONIO CONCEICAO", MAY, "another joao"
        ),
        make_partner_record(1, "5", "***666666**", "KIM NORTHWOOD", MAY, "another kim"),
        make_partner_record(
            1, "1", "***111111**", "PEDRO VASQUES", MAY, "a third with those digits"
        ),
    ]
    later_ids = resolve_ids(typos + new_partners + rows)
    assert ids.items() < later_ids.items() and len(
        set.union(*later_ids.values())
    ) == len(PEOPLE) + len(new_partners)


def test_partner_ids_agree_with_manual_reviews(spark, large_sample):
    ids = {
        row[:3]: row.partner_id
        for row in queries.partner_identity_resolution(spark, large_sample).collect()
    }
    confusion_matrix = Counter()
    for review in table_rows(large_sample, "partner_reviews"):
        id_a, id_b = (
            ids.get(tuple(review[f"{name}_{side}"] for name in LOAD_ORDER))
            for side in "ab"
        )
        if id_a and id_b:
            confusion_matrix[review["same_partner"], id_a == id_b] += 1
    assert confusion_matrix[True, True] >= max(
        49 * confusion_matrix[False, True], 5 * confusion_matrix[True, False]
    )


def test_confirmed_shell_companies_tend_to_score_higher(spark, large_sample):
    scores = {
        row.cnpj: row.shell_score
        for row in queries.shell_company_scores(spark, large_sample).collect()
    }
    inspections = [
        row
        for row in table_rows(large_sample, "company_inspections")
        if row["cnpj"] in scores
    ]
    shell_scores, other_scores = (
        [scores[row["cnpj"]] for row in inspections if row["is_front"] is label]
        for label in (True, False)
    )
    assert (
        np.sign(np.subtract.outer(shell_scores, other_scores)).mean() + 1
    ) / 2 > 0.78


def test_every_row_is_resolved_once(spark, awkward, as_if_large):
    rows = queries.partner_identity_resolution(spark, awkward).collect()
    assert (
        len(rows)
        == len({row[:3] for row in rows})
        == len(table_rows(awkward, "bronze_socios"))
    )
    assert all(row.partner_id and row.matched_by for row in rows)


def test_each_shell_company_indicator_raises_score(spark, dataset):
    def make_partner_rows(cnpj, document, timestamps=(APRIL, MAY), **fields):
        base_row = {
            "cnpj": cnpj,
            "documento_socio": document,
            "nome_socio": "SOMEONE",
            "tipo_socio": "1",
            **fields,
        }
        return [
            {**base_row, "data_processamento": timestamp} for timestamp in timestamps
        ]

    representative = {
        "representante_legal": "***777777**",
        "nome_representante": "AGENT",
    }
    partners = make_partner_rows("00000001", "00000002000100") + make_partner_rows(
        "00000002", "00000001000100"
    )
    partners += (
        make_partner_rows("churning", "1", [APRIL])
        + make_partner_rows("churning", "2", [MAY])
        + make_partner_rows("newcomer", "3", [MAY])
    )
    for i in range(40):
        partners += make_partner_rows(f"straw {i}", "555555") + make_partner_rows(
            f"client {i}", f"9{i}", **representative
        )
    partners += make_partner_rows("00000001", "555555")
    expected = {
        "00000001": "mass_partner,circular_ownership",
        "00000002": "circular_ownership",
        "straw 0": "mass_partner",
        "client 0": "mass_representative",
        "churning": "fast_turnover",
        **dict.fromkeys(["newcomer", "a", "b", "c", "d"], ""),
    }
    companies = [*map(company, expected), company("inflated", capital=10**7)]
    rows = queries.shell_company_scores(
        spark, dataset(silver_empresas=companies, silver_socios=partners)
    ).collect()
    assert {row.cnpj: row.reasons for row in rows} == {
        **expected,
        "inflated": "odd_capital",
    }
    assert all(
        0 <= row.shell_score <= 1 and (row.shell_score > 0) == bool(row.reasons)
        for row in rows
    )
    assert max(rows, key=lambda row: row.shell_score).cnpj == "00000001"
