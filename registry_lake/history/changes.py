"""Change detection between consecutive silver snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by, row_number, when

from registry_lake.functions.columns import differing_fields
from registry_lake.operators.dedup import union_by_name
from registry_lake.operators.snapshots import snapshot_calendar, snapshot_transitions
from registry_lake.rules import DEFAULT_RULES, Rules
from registry_lake.schemas import (
    COMPANY_ATTRIBUTES,
    COMPANY_KEY,
    PARTNER_KEY,
    SNAPSHOT_TIMESTAMP,
)


def build_change_feed(company_history: DataFrame) -> DataFrame:
    """Return one row per company added, removed or changed in each snapshot, with the changed field names."""
    old, new = col("old"), col("new")
    transitions_df = snapshot_transitions(
        company_history,
        COMPANY_KEY,
        COMPANY_ATTRIBUTES,
        snapshot_calendar(company_history),
    )
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return transitions_df.filter(~old.eqNullSafe(new)).select(
        SNAPSHOT_TIMESTAMP,
        "cnpj",
        change_type.alias("change_type"),
        when(
            change_type == "changed", differing_fields(old, new, COMPANY_ATTRIBUTES)
        ).alias("changed_fields"),
        old["capital_social"].alias("old_capital"),
        new["capital_social"].alias("new_capital"),
        old["cod_porte"].alias("old_size"),
        new["cod_porte"].alias("new_size"),
    )


def count_size_transitions(company_history: DataFrame) -> DataFrame:
    """Count companies per snapshot and (old, new) size label pair. A null label means the company is absent."""
    transitions_df = snapshot_transitions(
        company_history,
        COMPANY_KEY,
        ["porte_descricao"],
        snapshot_calendar(company_history),
    )
    label_cols = [
        col(f"{side}.porte_descricao").alias(f"{side}_label") for side in ("old", "new")
    ]
    counts_df = transitions_df.groupBy(SNAPSHOT_TIMESTAMP, *label_cols).agg(
        count("*").alias("companies")
    )
    old_label_window = Window.partitionBy(SNAPSHOT_TIMESTAMP, "old_label")
    return counts_df.withColumn(
        "share", col("companies") / F.sum("companies").over(old_label_window)
    )


def target_changes(
    company_history: DataFrame, partner_history: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per change in a company's target status, with the condition that caused it."""
    combined_df = union_by_name(
        [
            company_history.select(
                SNAPSHOT_TIMESTAMP,
                "cnpj",
                rules.has_target_size(col("cod_porte")).alias("sized"),
            ),
            partner_history.select(SNAPSHOT_TIMESTAMP, "cnpj", lit(1).alias("partner")),
        ]
    )
    # "sized" is null for a cnpj that is missing from the company snapshot.
    status_df = combined_df.groupBy(SNAPSHOT_TIMESTAMP, "cnpj").agg(
        F.max("sized").alias("sized"), count("partner").alias("count")
    )
    transitions_df = snapshot_transitions(
        status_df, COMPANY_KEY, ["sized", "count"], snapshot_calendar(company_history)
    )

    def get_partner_count(side: str) -> Column:
        return coalesce(f"{side}.count", lit(0))

    def is_target(side: str) -> Column:
        return col(f"{side}.sized").eqNullSafe(True) & rules.has_target_partners(
            get_partner_count(side)
        )

    size_changed = col("old.sized") != col("new.sized")
    partners_changed = rules.has_target_partners(
        get_partner_count("old")
    ) != rules.has_target_partners(get_partner_count("new"))
    cause = (
        when(size_changed.isNull(), "listing")
        .when(size_changed & partners_changed, "both")
        .when(size_changed, "size")
        .otherwise("partners")
    )
    return transitions_df.filter(is_target("old") != is_target("new")).select(
        SNAPSHOT_TIMESTAMP,
        "cnpj",
        when(is_target("new"), "gained").otherwise("lost").alias("direction"),
        cause.alias("cause"),
        get_partner_count("old").alias("old_partners"),
        get_partner_count("new").alias("new_partners"),
    )


def build_membership_periods(partner_history: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a partner belonged to a company."""
    snapshot_no = col("snapshot_no")
    # Gaps and islands: the number of snapshots missed so far is constant within a period and grows with each gap.
    island_id = snapshot_no - row_number().over(
        Window.partitionBy(*PARTNER_KEY).orderBy(snapshot_no)
    )
    return (
        partner_history.join(snapshot_calendar(partner_history), SNAPSHOT_TIMESTAMP)
        .withColumn("missed", island_id)
        .groupBy(*PARTNER_KEY, "missed")
        .agg(
            F.min(SNAPSHOT_TIMESTAMP).alias("first_seen"),
            F.max(SNAPSHOT_TIMESTAMP).alias("last_seen"),
            max_by("next_stamp", snapshot_no).alias("left_at"),
            count("*").cast("int").alias("snapshots"),
            max_by("nome_socio", snapshot_no).alias("nome_socio"),
        )
        .drop("missed")
    )
