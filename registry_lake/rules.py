"""Configuration for the registry's business rules and the column expressions that apply them."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, map_from_arrays, try_element_at

# The registry's size codes and their labels, and the country values that mean Brazil.
SIZE_LABELS = {
    "01": "Microempresa",
    "02": "Pequeno Porte",
    "03": "Médio Porte",
    "04": "Grande Porte",
}
UNKNOWN_SIZE = "Desconhecido"
DOMESTIC_COUNTRIES = ("BRASIL", "BRA")

# Placeholder tax IDs that do not identify a real partner or representative.
PLACEHOLDER_DOCUMENTS = ("", "000000", "999999")
NO_REPRESENTATIVE = "***000000**"

CORPORATE_PARTNER = "1"
PERSONAL_PARTNER = "2"


@dataclass(frozen=True)
class Rules:
    """Business rules for silver validation and deduplication, and for the gold flags.

    Deduplication keeps the oldest record per company or partner by default; set ``newest_wins`` to prefer later loads.
    A target company has the size code ``target_size`` and at least ``target_min_partners`` partners.
    """

    required_company_fields: tuple[str, ...] = (
        "cnpj",
        "razao_social",
        "natureza_juridica",
    )
    required_partner_fields: tuple[str, ...] = ("cnpj", "nome_socio", "documento_socio")
    newest_wins: bool = False
    size_labels: Mapping[str, str] = field(default_factory=SIZE_LABELS.copy)
    domestic_countries: tuple[str, ...] = DOMESTIC_COUNTRIES
    target_size: str = "03"
    target_min_partners: int = 2

    def size_label(self, size_code: Column) -> Column:
        """Map a size code to its label, falling back to ``UNKNOWN_SIZE`` for unknown and null codes."""
        label_map = map_from_arrays(
            lit(list(self.size_labels)), lit(list(self.size_labels.values()))
        )
        return coalesce(try_element_at(label_map, size_code), lit(UNKNOWN_SIZE))

    def is_foreign(self, country: Column) -> Column:
        """Return whether the country has no exact match in ``domestic_countries``, or null for a null country."""
        return ~country.isin(*self.domestic_countries)

    def has_target_size(self, size_code: Column) -> Column:
        """Return whether the size code equals ``target_size``. The result is never null."""
        return size_code.eqNullSafe(self.target_size)

    def has_target_partners(self, partner_count: Column) -> Column:
        """Return whether the partner count is at least ``target_min_partners``."""
        return partner_count >= self.target_min_partners

    def is_target(self, size_code: Column, partner_count: Column) -> Column:
        """Return whether a company with this size code and partner count is a target."""
        return self.has_target_size(size_code) & self.has_target_partners(partner_count)


DEFAULT_RULES = Rules()
