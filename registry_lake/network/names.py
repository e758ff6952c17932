"""Fuzzy matching of partner and company names."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, length, lit

from registry_lake.functions.columns import non_empty
from registry_lake.functions.text import normalize_alphanumeric, squeeze_name
from registry_lake.operators.near_texts import find_near_pairs
from registry_lake.operators.similar_texts import find_similar_pairs
from registry_lake.operators.skew import hot_keys, pair_join
from registry_lake.rules import PLACEHOLDER_DOCUMENTS
from registry_lake.schemas import PARTNER_IDENTITY
from registry_lake.storage.scratch import Scratch, materialize


def find_spelling_variants(partners: DataFrame) -> DataFrame:
    """Return name pairs that share a non-placeholder document and are within two edits, ignoring case and spacing."""
    is_valid = non_empty("nome_socio") & ~col("documento_socio").isin(
        *PLACEHOLDER_DOCUMENTS
    )
    names = (
        partners.filter(is_valid)
        .select(*PARTNER_IDENTITY)
        .distinct()
        .toDF("group", "id")
    )
    pairs = find_near_pairs(
        materialize(names.withColumn("text", squeeze_name(col("id"))))
    )
    return pairs.toDF("documento_socio", "name_a", "name_b", "distance")


def find_similar_company_names(companies: DataFrame, threshold: float) -> DataFrame:
    """Return company pairs whose names have similar trigram sets, ignoring case, spaces and punctuation.

    Names are deduplicated before the similarity search, and the matches are then joined back to their companies.
    """
    normalized = companies.select(
        "cnpj", normalize_alphanumeric(col("razao_social")).alias("text")
    )
    normalized, totals = Scratch(companies.sparkSession).save_counted(normalized)
    eligible_companies = normalized.filter(length("text") >= 3)
    names = eligible_companies.groupBy("text").count()
    exact_matches = names.filter(col("count") > 1).select("text", "text", lit(1.0))
    pairs = materialize(
        find_similar_pairs(names, totals["rows"], threshold).union(exact_matches)
    )

    skewed_keys = hot_keys(eligible_companies, ["text"], paired=True)
    for side in "ab":
        pairs = pair_join(
            eligible_companies.toDF(side, f"text_{side}"),
            pairs,
            [f"text_{side}"],
            skewed_keys,
        )
    unique_pairs = pairs.filter(
        (col("text_a") != col("text_b")) | (col("a") < col("b"))
    )
    return unique_pairs.select(
        least("a", "b").alias("cnpj_a"),
        greatest("a", "b").alias("cnpj_b"),
        "similarity",
    )
