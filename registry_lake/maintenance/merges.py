"""Merge new bronze loads into current-state tables.

Each merge computes its changes first and writes only those, as a single version of a keyed table. This makes
it atomic and idempotent.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from registry_lake.operators.dedup import first_per_key, filter_by_keys
from registry_lake.operators.skew import hot_keys, salted_join
from registry_lake.plans import gold, silver
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import (
    COMPANY_ATTRIBUTES,
    LOAD_TIMESTAMP,
    LINEAGE_COLUMNS,
    PARTNER_KEY,
    schema_of,
)
from registry_lake.storage.keyed import DELETED, KeyedTable
from registry_lake.storage.scratch import materialize

ROSTER_ATTRIBUTES = ("nome_socio", "codigo_qualificacao_socio", "pais")
GOLD_METRICS = {
    "total_socios": "old_total",
    "flag_socio_estrangeiro": "old_foreign",
    "doc_alvo": "old_target",
}


def get_or_create_table(path: str, df: DataFrame, key: Sequence[str]) -> KeyedTable:
    """Return the keyed table at ``path``. If it does not exist, write ``df`` as version 0."""
    table = KeyedTable(df.sparkSession, path, schema_of(*df.columns), key)
    if table.version() < 0:
        table.write(df)
    return table


def _pack_attributes(
    df: DataFrame, key: Sequence[str], attributes: Sequence[str], struct_name: str
) -> DataFrame:
    return df.select(*key, struct(*attributes).alias(struct_name))


def _merge_action() -> Column:
    old, new = col("old"), col("new")
    insert_or_delete = when(old.isNull(), "inserted").when(new.isNull(), "deleted")
    return insert_or_delete.when(old == new, "unchanged").otherwise("updated")


def find_new_partners(
    table: KeyedTable, bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the earliest complete bronze row for each partner key that is not in the table."""
    return filter_by_keys(
        silver.partners(bronze, rules), table.read(), table.key, "left_anti"
    )


def insert_new_partners(
    table: KeyedTable, bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Insert and return the partners with new keys. Existing rows are never updated."""
    return table.write(find_new_partners(table, bronze, rules))


def upsert_companies(
    table: KeyedTable, bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Upsert the latest complete bronze row for each company.

    Returns each incoming cnpj's ``action``: inserted, updated or unchanged.
    """
    incoming = _pack_attributes(
        silver.companies(bronze, replace(rules, newest_wins=True)),
        table.key,
        COMPANY_ATTRIBUTES,
        "new",
    )
    joined = incoming.join(
        _pack_attributes(table.read(), table.key, COMPANY_ATTRIBUTES, "old"),
        table.key,
        "left",
    )
    merged = materialize(
        joined.select(*table.key, "new.*", _merge_action().alias("action"))
    )
    table.write(merged.filter(col("action") != "unchanged"))
    return merged.select(*table.key, "action")


def replace_rosters(
    table: KeyedTable, bronze: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Replace the partner list of each reloaded company with the list in its latest load.

    Returns every existing or new partner with its ``action``: inserted, deleted, updated, unchanged, or
    untouched if its company was not reloaded.
    """
    incoming = silver.eligible_partners(bronze, rules).select(
        *PARTNER_KEY, *ROSTER_ATTRIBUTES, LOAD_TIMESTAMP, *LINEAGE_COLUMNS
    )
    existing = table.read()
    reloads = materialize(
        incoming.groupBy("cnpj").agg(F.max(LOAD_TIMESTAMP).alias("reloaded_at"))
    )
    skewed_keys = hot_keys(
        incoming.select("cnpj").union(existing.select("cnpj")), ["cnpj"]
    )
    latest = salted_join(incoming, reloads, ["cnpj"], hot=skewed_keys).filter(
        col(LOAD_TIMESTAMP) == col("reloaded_at")
    )
    new = _pack_attributes(
        first_per_key(latest, PARTNER_KEY, LINEAGE_COLUMNS),
        PARTNER_KEY,
        ROSTER_ATTRIBUTES,
        "new",
    )
    old = salted_join(
        _pack_attributes(existing, PARTNER_KEY, ROSTER_ATTRIBUTES, "old"),
        reloads,
        ["cnpj"],
        "left",
        skewed_keys,
    )
    is_untouched = col("new").isNull() & col("reloaded_at").isNull()
    merged = materialize(
        old.join(new, list(PARTNER_KEY), "full")
        .withColumn("kept", coalesce("new", "old"))
        .select(
            *PARTNER_KEY,
            "kept.*",
            when(is_untouched, "untouched").otherwise(_merge_action()).alias("action")
        )
    )
    changes = merged.filter(col("action").isin("inserted", "updated", "deleted"))
    table.write(changes.withColumn(DELETED, col("action") == "deleted"))
    return merged


def refresh_gold(
    gold_table: KeyedTable,
    partner_table: KeyedTable,
    bronze: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Insert new partners, and update the gold rows of companies whose partner count increased.

    Only companies present in the loads are recomputed. Recomputing, rather than incrementing the stored count,
    keeps a retry correct even if the first attempt failed between the two table writes. Returns the changed gold
    rows with both their previous and new metrics.
    """
    insert_new_partners(partner_table, bronze, rules)
    affected_keys = materialize(bronze.select("cnpj").distinct())
    affected_partners = salted_join(
        partner_table.read().select(*PARTNER_KEY, "pais"),
        affected_keys,
        ["cnpj"],
        "left_semi",
    )
    recomputed = gold.companies(
        gold_table.read().withColumnsRenamed(GOLD_METRICS), affected_partners, rules
    )
    changes = materialize(recomputed.filter(col("total_socios") > col("old_total")))
    gold_table.write(changes)
    return changes
