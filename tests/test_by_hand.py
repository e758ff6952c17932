"""Small test cases with hand-computed results, to catch logic errors shared by a query and its reference SQL.

All companies and people here are fictional.
"""

import hashlib
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from registry_lake.cli import available_queries
from tests.helpers import to_multiset, write_dataset

APR, MAY, JUN = (datetime(2024, month, 20) for month in (4, 5, 6))
JUL, AUG, SEP = (datetime(2024, month, 1) for month in (7, 8, 9))
A, B, C, D, X = (f"0000000{digit}" for digit in (1, 2, 3, 4, 9))
MICRO, MEDIUM = "Microempresa", "Médio Porte"
AGENT = {"representante_legal": "***777777**", "nome_representante": "AGENT"}


def rows(columns, *values):
    return [dict(zip(columns.split(), row)) for row in values]


def numbered(records):
    return [
        {"source_file": "f", "source_pos": position, **record}
        for position, record in enumerate(records, start=1)
    ]


def company(stamp, cnpj, capital, size_code, name="SHOP", nature=2062):
    columns = "data_processamento cnpj capital_social cod_porte porte_descricao razao_social natureza_juridica"
    return rows(
        columns,
        (
            stamp,
            cnpj,
            Decimal(capital),
            size_code,
            MEDIUM if size_code == "03" else MICRO,
            name,
            nature,
        ),
    )[0]


def partner(stamp, cnpj, document, name, country=None, entry=None, **overrides):
    defaults = (
        {"tipo_socio": "1", "faixa_etaria": "0"}
        if len(document) == 14
        else {"tipo_socio": "2", "faixa_etaria": "4"}
    )
    columns = (
        "data_processamento cnpj documento_socio nome_socio pais data_entrada_sociedade"
    )
    return {
        **rows(columns, (stamp, cnpj, document, name, country, entry))[0],
        **defaults,
        **overrides,
    }


REGISTRY = {
    "silver_empresas": [
        *(
            company(APR, A, 100, "01"),
            company(APR, B, 50, "03"),
            company(APR, X, 5, "01"),
        ),
        *(company(MAY, A, 100, "03"), company(MAY, B, 50, "03")),
        *(
            company(JUN, A, 200, "03", "NEW"),
            company(JUN, B, 50, "03"),
            company(JUN, C, -10, "01", nature=2046),
        ),
    ],
    "silver_socios": [
        *(partner(APR, A, "111", "Ana  Lima"), partner(APR, A, "222", "KIM", "PERU")),
        *(partner(APR, B, "111", "ANA LIMO"), partner(APR, B, "333", "RUI")),
        *(
            partner(MAY, A, "111", "ANA LIMA"),
            partner(MAY, A, "222", "KIM", "BRA"),
            partner(MAY, B, "333", "RUI"),
        ),
        partner(JUN, A, "111", "ANA LIMA", "BRASIL", date(2024, 6, 10)),
        partner(JUN, A, "222", "KIM", "PERU", date(2023, 7, 1), **AGENT),
        partner(JUN, B, "111", "ANA LIMA", "Brasil", date(2023, 6, 30), **AGENT),
        partner(
            JUN, B, "222", "KIM", "PERU", date(2024, 6, 21), faixa_etaria="5", **AGENT
        ),
        partner(JUN, X, "444", "EVA", "105"),
    ],
    "bronze_empresas": numbered(
        rows(
            "data_ingestao cnpj razao_social natureza_juridica cod_porte",
            (JUL, A, "OLD", 2062, "01"),
            (JUL, A, "TWIN", 2062, "02"),
            (JUL, None, "NO ID", 2062, "01"),
            (AUG, A, "OLD", 2062, "01"),
            (SEP, A, "NEW", 2062, None),
            (SEP, B, "NO NATURE", None, "03"),
        )
    ),
    "bronze_socios": numbered(
        rows(
            "data_ingestao cnpj documento_socio nome_socio pais",
            (JUL, A, "***111**", "ANA", "BRA"),
            (JUL, B, "222", None, "BRA"),
            (SEP, A, "111", "EVA", "PERU"),
            (SEP, A, None, "KIM", "CHILE"),
        )
    ),
    "raw_empresas": numbered(
        rows(
            "received_at cnpj natureza_juridica capital_social",
            (AUG, "é", " 2062\xa0", "1.000,50"),
            (JUL, "ab", "206-2", "1.000,50"),
            (JUL, None, None, "1,005"),
        )
    ),
    "raw_socios": numbered(
        rows(
            "received_at cnpj tipo_socio nome_socio pais data_entrada_sociedade",
            (JUL, A, "2", " JOÃO", "***123456**", "20240229"),
            (JUL, f"{A} ", "4", "JOO", "x***123456**", "20230229"),
            (JUL, None, None, "É", "BRA", "2024-01-31"),
        )
    ),
    "csv_lines": rows(
        "source_file source_pos line_bytes",
        ("a.EMPRECSV", 1, b'1;"A;""B""";2062;49;1,5;01;'),
        *[("a.EMPRECSV", 2, b"2;\xc9")] * 2,
        ("a.EMPRECSV", 3, b'3;5" PIPES'),
        ("a.SOCIOCSV", 1, b";" * 11),
        ("a.SOCIOCSV", 2, b"1;2;ANA"),
        ("a.TXT", 1, b"ignored"),
    ),
}
OWNERSHIP = {
    "silver_empresas": [company(JUN, cnpj, 10, "01") for cnpj in (A, B, C, D)],
    "silver_socios": [
        *(
            partner(JUN, owned, f"{owner}000100", owner)
            for owned, owner in ((A, B), (B, A), (B, X), (C, A), (D, D))
        ),
        partner(JUN, X, "111", "KIM", "PERU"),
    ],
}
RELOAD = {
    "silver_empresas": [
        company(JUN, A, 0, "03"),
        company(JUN, B, 0, "01"),
        company(JUN, C, 5, "01"),
    ],
    "silver_socios": [
        partner(JUN, *row)
        for row in ((A, "111", "ANA"), (B, "222", "RUI"), (C, "333", "KIM", "PERU"))
    ],
    "bronze_empresas": numbered(
        rows(
            "data_ingestao cnpj razao_social natureza_juridica cod_porte",
            *((AUG, A, "SHOP", 2062, None), (JUL, A, "OLDER", 2062, "03")),
            *((JUL, B, "SHOP", 2062, "01"), (JUL, D, "FOUNDED", 2046, "02")),
        )
    ),
    "bronze_socios": numbered(
        rows(
            "data_ingestao cnpj documento_socio nome_socio pais",
            *(
                (JUL, A, "*444*", "EVA", "*BRA*"),
                (AUG, A, "555", "LEE", "CHILE"),
                (AUG, B, "*222*", "RUY", None),
            ),
        )
    ),
    "raw_empresas": numbered(
        rows(
            "received_at cnpj razao_social natureza_juridica capital_social cod_porte",
            *(
                (AUG, A, "LATER", "2062", "1.000,5", None),
                (JUL, f" {A}", "AÇÃO\xa0", "2062", "1,005", "03"),
            ),
        )
    ),
    "raw_socios": numbered(
        rows(
            "received_at cnpj documento_socio nome_socio pais",
            *(
                (AUG, A, "*7*", "JOAO", "CHILE"),
                (JUL, A, "*7* ", "JOÃO", "*BRA*"),
                (AUG, A, "8", "LEE", None),
            ),
            (JUL, C, "9", None, "PERU"),
        )
    ),
}
MANY_COMPANIES = {
    "silver_empresas": [
        company(JUN, str(number), [10, 20][number % 2], "01") for number in range(27)
    ]
    + [
        company(JUN, "rich", 2001, "01"),
        company(JUN, "borderline", 2000, "01"),
        company(JUN, "unfunded", 0, "01"),
    ]
}
CNPJ_BY_SAMPLE_HASH = {
    hashlib.sha256(f"audit:{row['cnpj']}".encode()).digest(): row["cnpj"]
    for row in MANY_COMPANIES["silver_empresas"]
}

# Query name -> (input tables, expected rows, optional filter that limits a large result to the relevant rows).
CASES = {
    "column_profile": (
        REGISTRY,
        [("raw_empresas", "cnpj", 3, 1, 2, 1, 2, "ab", 1)],
        "top_value = 'ab'",
    ),
    "conversion_failures": (
        REGISTRY,
        [
            ("capital_social", "1.000,50", 2, JUL),
            ("natureza_juridica", "206-2", 1, JUL),
            ("data_entrada_sociedade", "20230229", 1, JUL),
        ],
    ),
    "text_cleaning_loss": (
        REGISTRY,
        [("cnpj", 2, 1, 0, 1, 2, 1), ("nome_socio", 3, 2, 1, 3, 3, 2)],
        "changed > 0",
    ),
    "partner_layout_check": (REGISTRY, [("f", 3, 1, 1, 0, 2, True)]),
    "constraint_audit": (
        REGISTRY,
        [
            ("bronze_empresas", JUL, A, None, "repeated_key", 2),
            ("bronze_empresas", JUL, None, None, "null_key", 1),
            ("bronze_socios", SEP, A, None, "null_key", 1),
        ],
    ),
    "silver_rejects": (
        REGISTRY,
        [
            ("bronze_empresas", JUL, "f", 2, A, "superseded"),
            ("bronze_empresas", JUL, "f", 3, None, "null_cnpj"),
            ("bronze_empresas", AUG, "f", 4, A, "superseded"),
            ("bronze_empresas", SEP, "f", 5, A, "superseded"),
            ("bronze_empresas", SEP, "f", 6, B, "null_nature"),
            ("bronze_socios", JUL, "f", 2, B, "null_name"),
            ("bronze_socios", SEP, "f", 3, A, "superseded"),
            ("bronze_socios", SEP, "f", 4, A, "null_document"),
        ],
    ),
    "mask_collisions": (REGISTRY, [(A, "111", 2, 2, 2, "ANA")]),
    "orphan_partners": (REGISTRY, [(JUN, X, 1, 1, APR)]),
    "country_value_audit": (
        REGISTRY,
        [
            ("PERU", "other", 2, 2, 1),
            ("Brasil", "domestic_variant", 1, 1, 0),
            ("105", "numeric", 1, 1, 1),
        ],
    ),
    "stale_silver_companies": (
        REGISTRY,
        [(A, JUL, SEP, "razao_social,cod_porte", "01", None)],
    ),
    "missed_foreign_flags": (REGISTRY, [(A, "OLD", 1, 1, "CHILE")]),
    "load_null_drift": (
        REGISTRY,
        [
            ("bronze_socios", JUL, 2, "documento_socio", 0, 0.0, None, None),
            (
                "bronze_socios",
                SEP,
                2,
                "documento_socio",
                1,
                0.5,
                0.0,
                0.5 / (3 / 16) ** 0.5,
            ),
        ],
        "field_name = 'documento_socio'",
    ),
    "snapshot_as_of": (
        REGISTRY,
        [
            (A, "SHOP", 2062, 100, "03", MEDIUM, MAY),
            (B, "SHOP", 2062, 50, "03", MEDIUM, MAY),
        ],
    ),
    "company_change_feed": (
        REGISTRY,
        [
            (MAY, A, "changed", "cod_porte", 100, 100, "01", "03"),
            (MAY, X, "removed", None, 5, None, "01", None),
            (JUN, A, "changed", "razao_social,capital_social", 100, 200, "03", "03"),
            (JUN, C, "added", None, None, -10, None, "01"),
        ],
    ),
    "size_migration": (
        REGISTRY,
        [
            *(
                (MAY, MICRO, MEDIUM, 1, 0.5),
                (MAY, MICRO, None, 1, 0.5),
                (MAY, MEDIUM, MEDIUM, 1, 1.0),
            ),
            *((JUN, MEDIUM, MEDIUM, 2, 1.0), (JUN, None, MICRO, 1, 1.0)),
        ],
    ),
    "target_transitions": (
        REGISTRY,
        [
            (MAY, A, "gained", "size", 2, 2),
            (MAY, B, "lost", "partners", 2, 1),
            (JUN, B, "gained", "partners", 1, 2),
        ],
    ),
    "partner_membership_spells": (
        REGISTRY,
        [
            *(
                (A, "111", APR, JUN, None, 3, "ANA LIMA"),
                (A, "222", APR, JUN, None, 3, "KIM"),
            ),
            *(
                (B, "111", APR, APR, MAY, 1, "ANA LIMO"),
                (B, "111", JUN, JUN, None, 1, "ANA LIMA"),
            ),
            *(
                (B, "222", JUN, JUN, None, 1, "KIM"),
                (B, "333", APR, MAY, JUN, 2, "RUI"),
            ),
            (X, "444", JUN, JUN, None, 1, "EVA"),
        ],
    ),
    "company_version_history": (
        REGISTRY,
        [
            (A, 1, "OLD", 2062, None, "01", JUL, SEP, 2),
            (A, 2, "NEW", 2062, None, None, SEP, None, 1),
        ],
    ),
    "partner_company_as_of": (
        REGISTRY,
        [
            (JUL, "f", 1, A, "***111**", JUL, "OLD", None, "01"),
            (JUL, "f", 2, B, "222", None, None, None, None),
            (SEP, "f", 3, A, "111", SEP, "NEW", None, None),
            (SEP, "f", 4, A, None, SEP, "NEW", None, None),
        ],
    ),
    "company_partner_join": (
        REGISTRY,
        [
            (A, "NEW", MEDIUM, "111", "ANA LIMA", date(2024, 6, 10), "BRASIL", False),
            (A, "NEW", MEDIUM, "222", "KIM", date(2023, 7, 1), "PERU", True),
            (B, "SHOP", MEDIUM, "111", "ANA LIMA", date(2023, 6, 30), "Brasil", True),
            (B, "SHOP", MEDIUM, "222", "KIM", date(2024, 6, 21), "PERU", True),
            (C, "SHOP", MICRO, None, None, None, None, None),
        ],
    ),
    "company_dossiers": (
        REGISTRY,
        [
            (
                A,
                1,
                "NEW",
                200,
                2,
                [("111", "ANA LIMA", "BRASIL"), ("222", "KIM", "PERU")],
            ),
            (
                B,
                1,
                "SHOP",
                50,
                2,
                [("111", "ANA LIMA", "Brasil"), ("222", "KIM", "PERU")],
            ),
            (C, 1, "SHOP", -10, 0, []),
        ],
    ),
    "target_rollup": (
        REGISTRY,
        [
            *(
                ("size_nature", MEDIUM, 2062, 2, 4, 2, 2, 250),
                ("size_nature", MICRO, 2046, 1, 0, 0, 0, -10),
            ),
            *(
                ("size", MEDIUM, None, 2, 4, 2, 2, 250),
                ("size", MICRO, None, 1, 0, 0, 0, -10),
            ),
            *(
                ("nature", None, 2062, 2, 4, 2, 2, 250),
                ("nature", None, 2046, 1, 0, 0, 0, -10),
            ),
            ("all", None, None, 3, 4, 2, 2, 240),
        ],
    ),
    "top_targets_by_capital": (
        REGISTRY,
        [(2062, 1, A, "NEW", 200, 2, True), (2062, 2, B, "SHOP", 50, 2, True)],
    ),
    "audit_sample": (
        MANY_COMPANIES,
        [
            (CNPJ_BY_SAMPLE_HASH[digest], False, False, 30, 1.2)
            for digest in sorted(CNPJ_BY_SAMPLE_HASH)[:25]
        ],
    ),
    "capital_outliers": (MANY_COMPANIES, [("rich", 2062, MICRO, 2001, 29, 20, 100.05)]),
    "foreign_partners_by_country": (
        REGISTRY,
        [
            (APR, "PERU", 1, 1, 100, 1 / 3, 1),
            (JUN, "PERU", 2, 2, 250, 2 / 3, 1),
            (JUN, "Brasil", 1, 1, 50, 1 / 3, 2),
        ],
    ),
    "partner_portfolios": (
        REGISTRY,
        [
            ("111", "ANA LIMA", 2, 2, 250, A, date(2023, 6, 30)),
            ("222", "KIM", 2, 2, 250, A, date(2023, 7, 1)),
        ],
    ),
    "partner_entry_trend": (
        REGISTRY,
        [
            (date(2023, 6, 1), 1, 1, 1, 1, 1),
            (date(2023, 7, 1), 1, 1, 1, 2, 2),
            (date(2024, 6, 1), 1, 1, 0, 2, 3),
        ],
    ),
    "partner_age_mix": (
        REGISTRY,
        [(MEDIUM, "4", 3, 0.75, 355.0), (MEDIUM, "5", 1, 0.25, None)],
    ),
    "representative_reach": (REGISTRY, [("***777777**", "AGENT", 3, 2, 3, 2, "PERU")]),
    "gold_all_snapshots": (
        REGISTRY,
        [
            *(
                (A, "SHOP", 100, 12, True),
                (A, "NEW", 200, 6, True),
                (B, "SHOP", 50, 15, True),
            ),
            *((C, "SHOP", -10, 0, False), (X, "SHOP", 5, 1, True)),
        ],
    ),
    "atomic_append": (
        REGISTRY,
        [(JUL, 3, 1, False, 0), (AUG, 1, 0, True, 1), (SEP, 2, 0, True, 2)],
    ),
    "month_partitioned_write": (
        REGISTRY,
        [
            ("2024_07", date(2024, 7, 1), date(2024, 8, 1), 2, 1, JUL, JUL),
            ("2024_09", date(2024, 9, 1), date(2024, 10, 1), 2, 1, SEP, SEP),
        ],
    ),
    "load_rollback": (REGISTRY, [(A, "changed", "OLD", 0, 1, True, False)]),
    "snapshot_retention": (
        {
            "silver_socios": [
                partner(timestamp, A, "111", "ANA")
                for timestamp in (MAY, JUN.replace(day=1), JUN)
            ]
        },
        [
            (MAY, "2024_05", True, 1, 1),
            (JUN.replace(day=1), "2024_06", False, 1, 0),
            (JUN, "2024_06", True, 1, 1),
        ],
    ),
    "insert_if_absent": (
        RELOAD,
        [
            *(
                (A, "111", "ANA", None, None, False),
                (B, "222", "RUI", None, None, False),
            ),
            *(
                (A, "444", "EVA", None, "BRA", True),
                (A, "555", "LEE", None, "CHILE", True),
            ),
            (C, "333", "KIM", None, "PERU", False),
        ],
    ),
    "company_upsert": (
        RELOAD,
        [
            *(
                (A, "SHOP", 2062, 0, None, "updated"),
                (B, "SHOP", 2062, 0, "01", "unchanged"),
            ),
            *(
                (C, "SHOP", 2062, 5, "01", "untouched"),
                (D, "FOUNDED", 2046, 0, "02", "inserted"),
            ),
        ],
    ),
    "partner_roster_merge": (
        RELOAD,
        [
            *(
                (A, "111", "ANA", None, None, "deleted"),
                (A, "555", "LEE", None, "CHILE", "inserted"),
            ),
            *(
                (B, "222", "RUY", None, None, "updated"),
                (C, "333", "KIM", None, "PERU", "untouched"),
            ),
        ],
    ),
    "gold_incremental_refresh": (RELOAD, [(A, 1, 3, False, True, False, True)]),
    "company_report": (RELOAD, [(A, 2, False, True)]),
    "registry_monthly_runs": (
        RELOAD,
        [("2024_07", A, 1, False, False), ("2024_08", A, 2, False, True)],
    ),
    "stream_bronze_companies": (
        RELOAD,
        [
            (A, "LATER", 2062, None, None, None, "f", 1, AUG, "2024_08"),
            (A, "AÇÃO", 2062, None, Decimal("1.01"), "03", "f", 2, JUL, "2024_07"),
        ],
    ),
    "stream_company_upsert": (RELOAD, [(A, "LATER", None, JUL, AUG)]),
    "stream_partner_dedup": (
        RELOAD,
        [
            (
                A,
                None,
                "JOO",
                "*7*",
                None,
                None,
                None,
                "*BRA*",
                None,
                None,
                None,
                "f",
                2,
                JUL,
            )
        ],
        "nome_socio LIKE 'JO%'",
    ),
    "stream_load_monitor": (RELOAD, [(JUL, 2, 1, 2, True), (AUG, 2, 0, 1, False)]),
    "stream_foreign_partner_alerts": (RELOAD, [(A, "7", "SHOP", "CHILE", AUG)]),
    "csv_company_scan": (
        REGISTRY,
        [
            ("1", 'A;"B"', "2062", "49", "1,5", "01", "a.EMPRECSV", 1),
            ("2", "É", *[None] * 4, "a.EMPRECSV", 2),
        ],
    ),
    "csv_partner_scan": (REGISTRY, [("1", "2", "ANA", *[None] * 8, "a.SOCIOCSV", 2)]),
    "csv_line_defects": (
        REGISTRY,
        [
            ("a.EMPRECSV", 2, "too_short", 2, "2;É"),
            ("a.EMPRECSV", 3, "bad_quoting", None, '3;5" PIPES'),
            ("a.SOCIOCSV", 1, "too_long", 12, ";" * 11),
            ("a.SOCIOCSV", 2, "too_short", 3, "1;2;ANA"),
        ],
    ),
    "shared_partner_pairs": (REGISTRY, [(A, B, 2, 2, 2, 1.0)]),
    "partner_name_variants": (
        REGISTRY,
        [
            ("111", "ANA LIMA", "ANA LIMO", 1),
            ("111", "ANA LIMA", "Ana  Lima", 0),
            ("111", "ANA LIMO", "Ana  Lima", 1),
        ],
    ),
    "economic_groups": (
        OWNERSHIP,
        [(A, A, 3, 30), (B, A, 3, 30), (C, A, 3, 30), (D, D, 1, 10)],
    ),
    "ultimate_owners": (OWNERSHIP, [(B, X, 1), (A, X, 2), (C, X, 3)]),
    "indirect_foreign_partners": (
        OWNERSHIP,
        [(A, True, 2, X), (B, True, 1, X), (C, True, 3, X), (D, False, None, None)],
    ),
    "ownership_cycles": (
        OWNERSHIP,
        [(A, A, 2, False), (B, A, 2, False), (D, D, 1, True)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently, since scheduling overhead dominates on such small inputs."""

    def run_query(name, folder):
        tables, _, *condition = CASES[name]
        result_df = available_queries()[name](
            spark.newSession(), write_dataset(folder, **tables)
        )
        return to_multiset(result_df.filter(*condition) if condition else result_df)

    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(run_query, name, tmp_path_factory.mktemp(name))
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_query_returns_expected_rows(results, name):
    assert results[name].result() == to_multiset(CASES[name][1])
