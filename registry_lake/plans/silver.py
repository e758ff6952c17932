"""Silver layer: deduplicate the full bronze history to one complete row per company and per company-partner pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from registry_lake.functions.columns import filled
from registry_lake.functions.text import clean_columns, strip_mask
from registry_lake.operators.dedup import first_per_key, last_per_key
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import COMPANY_KEY, LOAD_ORDER, PARTNER_KEY


def eligible_companies(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep company rows that have the required fields, default null capital to 0 and add the size label."""
    return bronze.filter(filled(*rules.required_company_fields)).withColumns(
        {
            "capital_social": coalesce("capital_social", lit(0)),
            "porte_descricao": rules.size_label(col("cod_porte")),
        }
    )


def eligible_partners(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Keep partner rows that have the required fields, and strip masking asterisks from document and country."""
    return clean_columns(
        bronze.filter(filled(*rules.required_partner_fields)),
        strip_mask,
        ["documento_socio", "pais"],
    )


def deduplicate(
    df: DataFrame, key: Sequence[str], rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Keep the earliest row per key in load order, or the latest if ``rules.newest_wins`` is set."""
    return (last_per_key if rules.newest_wins else first_per_key)(df, key, LOAD_ORDER)


def companies(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one eligible row per company."""
    return deduplicate(eligible_companies(bronze, rules), COMPANY_KEY, rules)


def partners(bronze: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return one eligible partner row per company and unmasked document."""
    return deduplicate(eligible_partners(bronze, rules), PARTNER_KEY, rules)
