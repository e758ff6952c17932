"""Bronze layer: clean raw records and cast their fields. Other columns pass through unchanged."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from registry_lake.functions.conversions import parse_date, parse_int, parse_money
from registry_lake.functions.text import clean_columns, to_ascii, trim_space
from registry_lake.operators.dedup import first_per_key
from registry_lake.schemas import (
    COMPANY_FIELDS,
    LOAD_ORDER,
    LOAD_TIMESTAMP,
    PARTNER_FIELDS,
    PARTNER_KEY,
)

COMPANY_CONVERSIONS = {
    "natureza_juridica": parse_int,
    "qualificacao_responsavel": parse_int,
    "capital_social": parse_money,
}
ENTRY_DATE = "data_entrada_sociedade"


def stamp_on_receipt(records: DataFrame) -> DataFrame:
    """Use ``received_at`` as the load timestamp, so that the layers preserve arrival order."""
    return records.withColumnRenamed("received_at", LOAD_TIMESTAMP)


def companies(records: DataFrame) -> DataFrame:
    """Trim and cast company fields. Duplicates and records with null ids are kept."""
    trimmed = clean_columns(records.drop("unused_field"), trim_space, COMPANY_FIELDS)
    return trimmed.withColumns(
        {name: convert(col(name)) for name, convert in COMPANY_CONVERSIONS.items()}
    )


def partners(
    records: DataFrame, order_by: Sequence[str] = LOAD_ORDER, within: Sequence[str] = ()
) -> DataFrame:
    """Keep the first record per cleaned company and document key, convert its text to ASCII and parse its date.

    ``within`` lists columns that identify a load, so that each load is deduplicated separately. Only the key
    is cleaned before deduplication, to avoid processing records that are then dropped.
    """
    deduplicated = first_per_key(
        clean_columns(records, to_ascii, PARTNER_KEY), [*within, *PARTNER_KEY], order_by
    )
    text_cols = [
        name for name in PARTNER_FIELDS if name not in (*PARTNER_KEY, ENTRY_DATE)
    ]
    return clean_columns(deduplicated, to_ascii, text_cols).withColumn(
        ENTRY_DATE, parse_date(col(ENTRY_DATE))
    )
