"""Entity resolution that assigns each partner a stable id across companies and loads.

Match rules are applied from strongest to weakest, and ``matched_by`` records which one resolved a row:

- company_id: a corporate partner resolves to the company in its 14-digit document, regardless of branch or name.
- document_and_name: a person is identified by the unmasked document digits and a name. Different people can
  share those digits, so names must also match, allowing for up to two typos or dropped accented letters.
- same_company: a row with no document takes the id of the only partner with that name in the same company.
  A row with no name takes the id of the company's first partner with that document.
- unique_name: a row with no document takes the id of the only identified partner with that name in any company.
- name_only: rows sharing a name that matches no identified partner (typical of foreigners) resolve to one partner.
- unmatched: any other row gets an id scoped to its company, or to the row itself if it has no name or document.

The last four rules are point-in-time: they only use data available as of the row's own load. An id is a hash of the
partner's earliest-loaded spelling, so later loads can change an id only by merging two partners, and never split one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    inline,
    least,
    length,
    lit,
    nullif,
    right,
    sha2,
    struct,
    substring,
    translate,
    when,
)

from registry_lake.functions.columns import filled
from registry_lake.functions.text import (
    normalize_alphanumeric,
    matches_fully,
    strip_mask,
)
from registry_lake.operators.components import connected_components
from registry_lake.operators.dedup import top_n_per_key
from registry_lake.operators.near_texts import find_near_pairs
from registry_lake.operators.skew import hot_keys, salted_join
from registry_lake.rules import PLACEHOLDER_DOCUMENTS
from registry_lake.schemas import LOAD_ORDER, LOAD_TIMESTAMP, PARTNER_IDENTITY
from registry_lake.storage.scratch import materialize

_ID_LENGTH = 24
_LETTERS_PER_EDIT = 5
_MIN_NAME_KEY_LENGTH = 5
_RECORD_COLUMNS = (*LOAD_ORDER, "cnpj", *PARTNER_IDENTITY)


def _concat_key(prefix: str, *columns: str) -> Column:
    """Concatenate the prefix and columns into a single key, or return null if any column is null."""
    return when(filled(*columns), concat_ws("\n", lit(prefix), *columns))


def _hash_id(key: Column) -> Column:
    return substring(sha2(key, 256), 1, _ID_LENGTH)


def _name_match_key(name: Column) -> Column:
    """Remove the letters that can be accented in Portuguese, keeping the full name if the result is too short."""
    consonants = translate(name, "AEIOUC", "")
    return when(length(consonants) >= _MIN_NAME_KEY_LENGTH, consonants).otherwise(name)


def _with_match_fields(bronze_partners: DataFrame) -> DataFrame:
    """Derive the matching fields, normalizing a placeholder ``document`` or an empty ``name`` to null."""
    document = strip_mask(col("documento_socio"))
    return bronze_partners.select(
        *_RECORD_COLUMNS,
        when(~document.isin(*PLACEHOLDER_DOCUMENTS), document).alias("document"),
        nullif(normalize_alphanumeric(col("nome_socio")), lit("")).alias("name"),
    ).withColumns(
        {
            "outline": _name_match_key(col("name")),
            "corporate": matches_fully(col("document"), "[0-9]{14}"),
        }
    )


def _assign_person_ids(records: DataFrame) -> DataFrame:
    """Assign a ``person_id`` to each non-corporate ``document`` and ``name`` pair."""
    # Node ids sort by first load time, so a component's minimum node is its earliest spelling.
    first_load = F.min(LOAD_TIMESTAMP).cast("string")
    spellings = materialize(
        records.filter(filled("document", "name") & ~col("corporate"))
        .groupBy("document", "name", "outline")
        .agg(
            concat_ws(
                " ", first_load, _hash_id(_concat_key("person", "document", "name"))
            ).alias("node")
        )
    )
    texts = spellings.select(
        "document", struct("node", length("name").alias("letters")), "name"
    )
    typo_pairs = find_near_pairs(texts.toDF("group", "id", "text")).filter(
        col("distance") * _LETTERS_PER_EDIT <= least("id_a.letters", "id_b.letters")
    )
    earliest = spellings.groupBy("document", "outline").agg(
        F.min("node").alias("earliest")
    )
    accent_pairs = salted_join(spellings, earliest, ["document", "outline"]).select(
        "node", "earliest"
    )
    components = connected_components(
        accent_pairs.union(typo_pairs.select("id_a.node", "id_b.node"))
    )
    person_id = right(coalesce("component", "node"), lit(_ID_LENGTH))
    return spellings.join(components, "node", "left").select(
        "document", "name", person_id.alias("person_id")
    )


def _first_identity_per_match_key(candidates: DataFrame) -> DataFrame:
    """Return each match key's first partner id and the load interval [``since``, ``until``) in which it is the only match."""
    first_seen = candidates.groupBy("clue", "mark").agg(
        F.min(struct(*LOAD_ORDER, "partner_id")).alias("first")
    )
    return (
        top_n_per_key(first_seen, ["clue"], ["first"], 2)
        .groupBy("clue")
        .agg(
            struct(
                F.min("first")["partner_id"].alias("partner_id"),
                F.min("first")[LOAD_TIMESTAMP].alias("since"),
                expr(f"max(if(place = 2, first.{LOAD_TIMESTAMP}, NULL)) AS until"),
            ).alias("bearer")
        )
    )


def _resolve_by_context(unresolved: DataFrame, identified: DataFrame) -> DataFrame:
    """Assign ids to rows with a missing document or name by matching them against identified rows."""
    company_keys = [
        _concat_key("name at company", "cnpj", "outline"),
        _concat_key("document at company", "cnpj", "document"),
    ]
    name_key = _concat_key("name", "name")
    unresolved = materialize(
        unresolved.select(
            *_RECORD_COLUMNS,
            coalesce(*company_keys).alias("local"),
            name_key.alias("name"),
        )
    )
    lookup_keys = unresolved.select(
        explode(array("local", "name")).alias("clue")
    ).distinct()
    # Distinguish partners with the same name by document, because later loads can merge ids but not documents.
    document = when(col("corporate"), col("partner_id")).otherwise(col("document"))
    key_discriminators = zip([*company_keys, name_key], [document, lit(""), document])
    key_structs = (
        struct(key.alias("clue"), discriminator.alias("mark"))
        for key, discriminator in key_discriminators
    )
    candidates = identified.select(
        inline(array(*key_structs)), "partner_id", *LOAD_ORDER
    )
    lookup = materialize(
        _first_identity_per_match_key(
            salted_join(candidates, lookup_keys, ["clue"], "left_semi")
        )
    )

    def unique_match_id(match_col: str) -> Column:
        is_unique = f"{match_col}.since <= {LOAD_TIMESTAMP} AND coalesce({LOAD_TIMESTAMP} < {match_col}.until, true)"
        return when(expr(is_unique), col(f"{match_col}.partner_id"))

    company_matches = salted_join(
        unresolved, lookup.toDF("local", "colleague"), ["local"], "left"
    )
    matches = salted_join(
        company_matches,
        lookup.toDF("name", "namesake"),
        ["name"],
        "left",
        hot_keys(unresolved, ["name"]),
    )
    is_known_name = (col("namesake.since") <= col(LOAD_TIMESTAMP)).eqNullSafe(True)
    id_by_rule = {
        "same_company": unique_match_id("colleague"),
        "unique_name": unique_match_id("namesake"),
        "name_only": when(~is_known_name, _hash_id(col("name"))),
        "unmatched": _hash_id(coalesce("local", _concat_key("row", *LOAD_ORDER))),
    }
    matched_by = coalesce(
        *(when(partner_id.isNotNull(), rule) for rule, partner_id in id_by_rule.items())
    )
    return matches.select(
        *_RECORD_COLUMNS,
        coalesce(*id_by_rule.values()).alias("partner_id"),
        matched_by.alias("matched_by"),
    )


def resolve_partners(bronze_partners: DataFrame) -> DataFrame:
    """Return each bronze partner row's lineage, company, document and name with its ``partner_id`` and ``matched_by``."""
    records = materialize(_with_match_fields(bronze_partners))
    company_id = _hash_id(substring("document", 1, 8))
    with_ids = materialize(
        salted_join(
            records, _assign_person_ids(records), ["document", "name"], "left"
        ).withColumns(
            {
                "partner_id": when(col("corporate"), company_id).otherwise(
                    col("person_id")
                ),
                "matched_by": when(col("corporate"), "company_id").otherwise(
                    "document_and_name"
                ),
            }
        )
    )
    identified = with_ids.filter(filled("partner_id"))
    inferred = _resolve_by_context(with_ids.filter(~filled("partner_id")), identified)
    return identified.select(*inferred.columns).union(inferred)
