"""Record layouts of the source extracts and definitions of the lake tables.

Data columns keep the registry's Portuguese names. ``COLUMNS`` maps each column to its stored type and description.
"""

from dataclasses import dataclass

COLUMNS = {
    "cnpj": ("string", "Company id of eight digits; leading zeros matter"),
    "razao_social": ("string", "Legal name of the company"),
    "natureza_juridica": ("int", "Code of the company's legal form"),
    "qualificacao_responsavel": (
        "int",
        "Role code of the person who answers for the company",
    ),
    "capital_social": ("decimal(20,2)", "Declared share capital"),
    "cod_porte": ("string", "Size code, normally 01 to 04"),
    "porte_descricao": ("string", "Label of the size code"),
    "tipo_socio": ("string", "Kind of partner: 1 company, 2 person, 3 foreigner"),
    "nome_socio": ("string", "Name of the partner, reduced to ASCII"),
    "documento_socio": (
        "string",
        "Tax id of the partner; a person's shows only six digits",
    ),
    "codigo_qualificacao_socio": ("string", "Role code of the partner"),
    "data_entrada_sociedade": ("date", "Day on which the partner joined"),
    "faixa_etaria": ("string", "Age band 1 to 9; 0 for companies"),
    "pais": ("string", "Country of the partner"),
    "representante_legal": (
        "string",
        "Masked tax id of the partner's legal representative",
    ),
    "nome_representante": ("string", "Name of the legal representative"),
    "qualificacao_representante": ("string", "Role code of the legal representative"),
    "total_socios": ("int", "Number of partners"),
    "flag_socio_estrangeiro": ("boolean", "Whether any partner is from abroad"),
    "doc_alvo": ("boolean", "Whether the company meets the target rule"),
    "source_file": ("string", "File that the record came from"),
    "source_pos": ("bigint", "Number of the record in its file, from 1"),
    "received_at": ("timestamp_ntz", "When the record or archive was received"),
    "data_ingestao": ("timestamp_ntz", "Stamp of the bronze load"),
    "data_processamento": ("timestamp_ntz", "Stamp of the silver snapshot"),
    "data_analise": ("timestamp_ntz", "Stamp of the gold snapshot"),
    "load_month": ("string", "Calendar month of the row's stamp, as yyyy_MM"),
    "archive_id": ("bigint", "Id of the delivered archive"),
    "archive_name": ("string", "File name of the delivered archive"),
    "fault": ("string", "Why the archive gave no records"),
    "defect": ("string", "What is wrong with the record"),
    "field_count": (
        "int",
        "Number of fields in the record; null if its quoting is broken",
    ),
    "line_text": ("string", "The record as delivered"),
}

MONTH = "load_month"
LOAD_TIMESTAMP = "data_ingestao"
SNAPSHOT_TIMESTAMP = "data_processamento"

LINEAGE_COLUMNS = ("source_file", "source_pos")
LOAD_ORDER = (LOAD_TIMESTAMP, *LINEAGE_COLUMNS)
ARRIVAL_ORDER = ("received_at", *LINEAGE_COLUMNS)

COMPANY_KEY = ("cnpj",)
PARTNER_KEY = ("cnpj", "documento_socio")
PARTNER_IDENTITY = ("documento_socio", "nome_socio")
REPRESENTATIVE_IDENTITY = ("representante_legal", "nome_representante")
COMPANY_ATTRIBUTES = (
    "razao_social",
    "natureza_juridica",
    "capital_social",
    "cod_porte",
)

# The fields of the two extracts, in file order.
COMPANY_FIELDS = (
    "cnpj",
    "razao_social",
    "natureza_juridica",
    "qualificacao_responsavel",
    "capital_social",
    "cod_porte",
)
PARTNER_FIELDS = (
    "cnpj",
    "tipo_socio",
    "nome_socio",
    "documento_socio",
    "codigo_qualificacao_socio",
    "data_entrada_sociedade",
    "faixa_etaria",
    "pais",
    "representante_legal",
    "nome_representante",
    "qualificacao_representante",
)


def schema_of(*columns: str) -> str:
    """Build a DDL schema string for the given columns, using their stored types."""
    return ", ".join(f"{name} {COLUMNS[name][0]}" for name in columns)


@dataclass(frozen=True)
class Layout:
    """Record layout of a headerless extract file.

    ``fields`` lists the field names in file order. Empty fields and values in ``null_tokens`` are parsed as null.
    """

    kind: str
    suffix: str
    fields: tuple[str, ...]
    null_tokens: tuple[str, ...] = ()

    @property
    def schema(self) -> str:
        """The DDL schema of a raw record, with every field typed as string."""
        return ", ".join(f"{name} string" for name in self.fields)


COMPANY_LAYOUT = Layout("empresas", ".EMPRECSV", (*COMPANY_FIELDS, "unused_field"))
PARTNER_LAYOUT = Layout("socios", ".SOCIOCSV", PARTNER_FIELDS)
LAYOUTS = (COMPANY_LAYOUT, PARTNER_LAYOUT)


@dataclass(frozen=True)
class TableSpec:
    """Definition of a lake table, partitioned by the calendar month of the timestamp column named by ``stamp``."""

    layer: str
    name: str
    fields: tuple[str, ...]
    stamp: str
    comment: str

    @property
    def columns(self) -> tuple[str, ...]:
        """The columns that a writer must supply, excluding the derived month partition column."""
        return (*self.fields, self.stamp)

    @property
    def stage(self) -> str:
        """The name of the pipeline stage that populates a bronze, silver or gold table."""
        return f"{self.layer}_{'companies' if self.name == COMPANY_LAYOUT.kind else 'partners'}"


BRONZE_COMPANIES = TableSpec(
    "bronze",
    "empresas",
    (*COMPANY_FIELDS, *LINEAGE_COLUMNS),
    LOAD_TIMESTAMP,
    "Every company record of every load, trimmed and typed",
)
BRONZE_PARTNERS = TableSpec(
    "bronze",
    "socios",
    (*PARTNER_FIELDS, *LINEAGE_COLUMNS),
    LOAD_TIMESTAMP,
    "The partner records of every load, reduced to ASCII",
)
SILVER_COMPANIES = TableSpec(
    "silver",
    "empresas",
    ("cnpj", *COMPANY_ATTRIBUTES, "porte_descricao"),
    SNAPSHOT_TIMESTAMP,
    "Snapshots with one complete row per company",
)
SILVER_PARTNERS = TableSpec(
    "silver",
    "socios",
    PARTNER_FIELDS,
    SNAPSHOT_TIMESTAMP,
    "Snapshots with one row per company and unmasked partner document",
)
GOLD_COMPANIES = TableSpec(
    "gold",
    "empresas",
    (
        "cnpj",
        "razao_social",
        "capital_social",
        "total_socios",
        "flag_socio_estrangeiro",
        "doc_alvo",
    ),
    "data_analise",
    "Snapshots of each company's partner count, foreign flag and target flag",
)
QUARANTINED_ARCHIVES = TableSpec(
    "quarantine",
    "archives",
    ("archive_id", "archive_name", "fault"),
    LOAD_TIMESTAMP,
    "Archives that could not be read or lack their data member",
)
QUARANTINED_RECORDS = TableSpec(
    "quarantine",
    "records",
    (*LINEAGE_COLUMNS, "defect", "field_count", "line_text"),
    LOAD_TIMESTAMP,
    "Records that do not fit their layout",
)
