"""Edge-case dataset generator. Small value pools produce frequent nulls, ties, duplicates and boundary values.

All names, IDs and corrupted strings are synthetic.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from registry_lake.rules import SIZE_LABELS, UNKNOWN_SIZE
from tests.helpers import make_archive_rows, make_zip

COMPANIES = [f"{number:08d}" for number in range(60)]
HOT_CNPJ = COMPANIES[3]
CORPORATE_DOCUMENTS = [
    f"{cnpj}000{branch}55" for cnpj in COMPANIES[:25] for branch in (1, 2)
]
NAMES = [
    "AÇÃO LTDA",
    "ação ltda",
    "",
    'A "B"; C\\',
    "TWO\r\nLINES",
    "NULL",
    "LONG " * 900,
]
PEOPLE = ["ANA LUZ", "ana  luz", "ANA LUS", "RUI", ""]
SIZES = ["03", "03", "03", "01", "3", "", None]
COUNTRIES = [
    "BRASIL",
    "BRASIL",
    "BRASIL",
    "BRA",
    "BRA",
    None,
    None,
    None,
    "Brasil",
    "CHILE",
    "105",
    "",
]
AMOUNTS = [
    Decimal(text)
    for text in (
        "0",
        "-5",
        "0.01",
        "10",
        "10",
        "10",
        "1000",
        "1000.01",
        "999999999999999999.99",
    )
]
DAYS = [
    None,
    date.min,
    date(2023, 6, 30),
    date(2023, 7, 1),
    date(2024, 6, 28),
    date(2024, 6, 29),
    date.max,
]
LOAD_TIMESTAMPS = [
    datetime(2024, 7, 15),
    datetime(2024, 8, 31, 23, 59, 59, 999999),
    datetime(2024, 9, 1),
    datetime(2024, 9, 8),
]
SNAPSHOT_TIMESTAMPS = [
    datetime(2024, 4, 7),
    datetime(2024, 5, 1),
    datetime(2024, 6, 15),
    datetime(2024, 6, 28, 19, 0, 0, 250),
]
ARRIVAL_TIMESTAMPS = [
    datetime(2024, 9, 5)
    + timedelta(hours=hours, minutes=minutes, microseconds=microseconds)
    for hours in (0, 72, 144, 623, 2000)
    for minutes, microseconds in ((0, 0), (30, 0), (60, 1))
]

RAW_COMPANY = {
    "cnpj": [*COMPANIES, f"\xa0{HOT_CNPJ} \x1f", "", " ", None],
    "razao_social": [*NAMES, "\tPADDED\x85", None],
    "natureza_juridica": [
        "2062",
        "2062",
        " +2046\xa0",
        "-0",
        "206-2",
        "2147483648",
        "20.0",
        " ",
        None,
    ],
    "qualificacao_responsavel": ["49", "x", None],
    "capital_social": [
        "1000,50",
        "0001,005",
        "-1,005",
        "1500.75",
        "1.000,50",
        "1e3",
        "9" * 19,
        "NaN",
        None,
    ],
    "cod_porte": [*SIZES, " 03\t"],
    "unused_field": [None],
}
BRONZE_COMPANY = {
    "cnpj": [*COMPANIES, *COMPANIES, "", None],
    "razao_social": [NAMES[0]] * 8 + [*NAMES, None],
    "natureza_juridica": [2062] * 6 + [2046, None],
    "qualificacao_responsavel": [49, None],
    "capital_social": [Decimal(10)] * 6 + [*AMOUNTS, None],
    "cod_porte": SIZES,
}
SILVER_COMPANY = {
    "cnpj": [*COMPANIES, ""],
    "razao_social": [NAMES[0]] * 8 + NAMES,
    "natureza_juridica": [2062] * 6 + [2046],
    "capital_social": AMOUNTS,
    "cod_porte": SIZES,
}
SILVER_PARTNER = {
    "cnpj": [*COMPANIES, ""],
    "tipo_socio": ["1", "1", "1", "2", "2", "3", None],
    "nome_socio": [PEOPLE[0]] * 5 + PEOPLE,
    "documento_socio": ["111111", "222222", "333333", "000000", "", "1234567890123x"]
    * 8
    + CORPORATE_DOCUMENTS,
    "codigo_qualificacao_socio": ["22", "22", "49", None],
    "data_entrada_sociedade": DAYS,
    "faixa_etaria": ["4", "", "10", None],
    "pais": COUNTRIES,
    "representante_legal": ["***000000**", "***777777**", "777777", "", None],
    "nome_representante": ["EVA", "", None],
    "qualificacao_representante": ["00", None],
}
BRONZE_PARTNER = {
    **SILVER_PARTNER,
    "cnpj": [*COMPANIES[:50], "", None],
    "nome_socio": [PEOPLE[0]] * 5 + [*PEOPLE, None],
    "documento_socio": [
        "***111111**",
        "111111",
        "* 222222 *",
        "***333333**",
        "***",
        "",
        CORPORATE_DOCUMENTS[0],
        None,
    ],
    "pais": [*COUNTRIES, "*BRA*", "***"],
}
RAW_PARTNER = {
    **BRONZE_PARTNER,
    "cnpj": [*COMPANIES, f"\xa0{HOT_CNPJ} ", f"{HOT_CNPJ}\n", "É", None],
    "nome_socio": [*PEOPLE, " JOÃO", "Ã", "\U0001f600", None],
    "documento_socio": [*BRONZE_PARTNER["documento_socio"], "\t***111111** "],
    "data_entrada_sociedade": [
        "20200229",
        "2020-01-02",
        "20210229",
        "00000101",
        "00010101",
        " 20200101",
        "2020",
        None,
    ],
    "pais": [*COUNTRIES, " *BRA*\x85", "x***123456**", "BRÁ"],
}


def _generate_rows(rng, pools, count):
    return [
        {name: rng.choice(values) for name, values in pools.items()}
        for _ in range(count)
    ]


def _deduplicate(rows, *key_columns):
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _generate_records(rng, pools, count, timestamp_column, timestamps):
    lineage_pools = {
        "source_file": ["a", "B", "é"],
        "source_pos": range(1, 140),
        timestamp_column: timestamps,
    }
    return _deduplicate(
        _generate_rows(rng, {**pools, **lineage_pools}, count), *lineage_pools
    )


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=20) + [rows[0]] * 30
    return rng.sample(rows, len(rows))


def _generate_record_text(rng, num_fields, line_breaks):
    fragments = [
        "",
        "",
        "00000001",
        "2062",
        "1,5",
        "20200101",
        "É ",
        "NA",
        ";",
        '"',
        "\\",
        "\0",
        "#",
        *line_breaks,
    ]
    fields = [
        "".join(rng.choices(fragments, k=rng.choice([1, 1, 3])))
        for _ in range(num_fields)
    ]
    special_chars = {";", '"', "\r", "\n"}
    return ";".join(
        (
            '"' + field.replace('"', '""') + '"'
            if special_chars & set(field) or rng.random() < 0.5
            else field
        )
        for field in fields
    )


def _generate_lines(rng):
    rows = []
    for file_name, num_fields in (
        ("a.EMPRECSV", 7),
        ("b.SOCIOCSV", 11),
        ("c.emprecsv", 7),
    ):
        for position in range(1, 120):
            text = _generate_record_text(
                rng,
                rng.choice([num_fields] * 4 + [1, num_fields - 1, num_fields + 1]),
                [],
            )
            fuzzed_text = rng.choice(
                [text] * 6 + [text[: len(text) // 2], text + '"', 'x"' + text, "", " "]
            )
            content = None if position % 40 == 0 else fuzzed_text.encode("latin-1")
            rows.append(
                {
                    "source_file": file_name,
                    "source_pos": position,
                    "line_bytes": content,
                }
            )
    return _with_duplicates(rng, rows)


def _generate_archives(rng):
    def generate_csv(num_fields):
        field_counts = rng.choices(
            [num_fields] * 5 + [1, num_fields - 1, num_fields + 1], k=60
        )
        records = [
            _generate_record_text(rng, count, ["\n", "\r\n", "\n\n"])
            for count in field_counts
        ]
        return (
            "".join(
                record + rng.choice(["\n", "\r\n", "\n\r\n"]) for record in records[1:]
            )
            + records[0]
        )

    companies_zip = make_zip(
        {
            "x.EMPRECSV": generate_csv(7),
            "sub/": "",
            "sub/x.EMPRECSV": generate_csv(7),
            "y.SOCIOCSV": generate_csv(11),
        }
    )
    partners_zip = make_zip(
        {
            "é.SOCIOCSV": generate_csv(11),
            "Z.SOCIOCSV": generate_csv(11),
            "LEIAME.TXT": "notes",
        }
    )
    return make_archive_rows(
        ("empresas", companies_zip),
        ("socios", partners_zip),
        ("socios", partners_zip),
        ("socios", companies_zip),
        ("outros", companies_zip),
        ("empresas", None),
        ("socios", None),
        ("empresas", companies_zip[:-30]),
        ("socios", b"not an archive"),
        ("socios", b""),
        ("empresas", make_zip({})),
        ("empresas", make_zip({"x.emprecsv": generate_csv(7)})),
        ("socios", make_zip({"empty.SOCIOCSV": "", "blank.SOCIOCSV": "\n\r\n"})),
    )


def generate_edge_case_tables(seed):
    """Generate all eight input tables, with unique keys only where the table definitions require them."""
    rng = random.Random(seed)
    snapshot_pool = {"data_processamento": SNAPSHOT_TIMESTAMPS}
    companies = _deduplicate(
        _generate_rows(rng, {**SILVER_COMPANY, **snapshot_pool}, 450),
        "cnpj",
        *snapshot_pool,
    )
    hot_key_pools = {
        **SILVER_PARTNER,
        "cnpj": [HOT_CNPJ],
        "documento_socio": [f"{number:06d}" for number in range(400)],
    }
    partners = _generate_rows(
        rng, {**SILVER_PARTNER, **snapshot_pool}, 800
    ) + _generate_rows(rng, {**hot_key_pools, **snapshot_pool}, 1400)
    partners += _generate_rows(
        rng, {**SILVER_PARTNER, "data_processamento": [datetime(2024, 5, 20)]}, 40
    )
    return {
        "zip_archives": _generate_archives(rng),
        "csv_lines": _generate_lines(rng),
        "raw_empresas": _with_duplicates(
            rng,
            _generate_records(
                rng, RAW_COMPANY, 200, "received_at", ARRIVAL_TIMESTAMPS[:-3]
            ),
        ),
        "raw_socios": _with_duplicates(
            rng,
            _generate_records(rng, RAW_PARTNER, 400, "received_at", ARRIVAL_TIMESTAMPS),
        ),
        "bronze_empresas": _generate_records(
            rng, BRONZE_COMPANY, 250, "data_ingestao", LOAD_TIMESTAMPS
        ),
        "bronze_socios": _generate_records(
            rng, BRONZE_PARTNER, 400, "data_ingestao", LOAD_TIMESTAMPS
        ),
        "silver_empresas": [
            {**row, "porte_descricao": SIZE_LABELS.get(row["cod_porte"], UNKNOWN_SIZE)}
            for row in companies
        ],
        "silver_socios": _deduplicate(
            partners, "cnpj", "documento_socio", *snapshot_pool
        ),
    }
