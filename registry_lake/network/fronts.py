"""Shell company risk scoring.

Five risk signals are each scaled from 0 to 1, and the score is their weighted sum. The weights are set by hand and
validated against inspectors' findings, not fitted to them. The score ranks companies for review and is not a probability.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    greatest,
    least,
    lit,
    log10,
    when,
)

from registry_lake.functions.columns import non_empty
from registry_lake.network.ownership import find_ownership_cycles
from registry_lake.operators.dedup import union_by_name
from registry_lake.operators.skew import salted_join
from registry_lake.operators.snapshots import (
    snapshot_at,
    snapshot_calendar,
    snapshot_transitions,
)
from registry_lake.reports.companies import compare_capital_to_peers
from registry_lake.reports.partners import represented_partners
from registry_lake.schemas import (
    PARTNER_IDENTITY,
    PARTNER_KEY,
    REPRESENTATIVE_IDENTITY,
    SNAPSHOT_TIMESTAMP,
)
from registry_lake.session import run_concurrently

WEIGHTS = {
    "mass_partner": 0.25,
    "mass_representative": 0.15,
    "circular_ownership": 0.25,
    "odd_capital": 0.15,
    "fast_turnover": 0.20,
}


def _max_companies_served(
    rows: DataFrame, identity_cols: Sequence[str], name: str
) -> DataFrame:
    """Return, per company, the maximum number of companies served by any one of its partners or representatives."""
    links = rows.select("cnpj", *identity_cols).distinct()
    company_counts = links.groupBy(*identity_cols).count()
    return (
        salted_join(links, company_counts, identity_cols)
        .groupBy("cnpj")
        .agg(F.max("count").alias(name))
    )


def _partner_turnover(partner_history: DataFrame) -> DataFrame:
    """Return, per company, the fraction of partners that joined or left between consecutive snapshots.

    Transitions where the entire partner list appears or disappears are treated as extract gaps and excluded.
    """
    transitions = snapshot_transitions(
        partner_history,
        PARTNER_KEY,
        ["documento_socio"],
        snapshot_calendar(partner_history),
    )
    partner_counts = transitions.groupBy("cnpj", SNAPSHOT_TIMESTAMP).agg(
        count("old").alias("before"),
        count("new").alias("after"),
        count("*").alias("either"),
    )
    change_count = 2 * col("either") - col("before") - col("after")
    valid_transitions = partner_counts.filter((col("before") > 0) & (col("after") > 0))
    return valid_transitions.groupBy("cnpj").agg(
        (F.sum(change_count) / F.sum("either")).alias("partner_turnover")
    )


def _scale_and_clip(value: Column, lower: float, upper: float) -> Column:
    """Scale linearly from [lower, upper] to [0, 1], clipping values outside the range. Null maps to 0."""
    return least(greatest((value - lower) / (upper - lower), lit(0.0)), lit(1.0))


def _risk_signals() -> dict[str, Column]:
    """Build the signals. Reach scales from about 3 to 50 companies, and capital from 10x to 1,000x off the peer median."""
    capital_deviation = _scale_and_clip(F.abs(log10("times_median")), 1, 3)
    return {
        "mass_partner": _scale_and_clip(log10("partner_reach"), 0.5, 1.7),
        "mass_representative": _scale_and_clip(log10("representative_reach"), 0.5, 1.7),
        "circular_ownership": (col("ring_size") > 0).cast("double"),
        "odd_capital": when(col("capital_social") < 0, 1.0).otherwise(
            capital_deviation
        ),
        "fast_turnover": _scale_and_clip(col("partner_turnover"), 0.2, 0.6),
    }


def score_shell_companies(
    companies: DataFrame,
    partner_history: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
) -> DataFrame:
    """Return each company's ``shell_score``, its ``reasons`` (signals of at least 0.5) and the underlying metrics."""
    partners = snapshot_at(partner_history)
    metric_dfs = run_concurrently(
        companies.sparkSession,
        partial(
            _max_companies_served,
            partners.filter(non_empty(*PARTNER_IDENTITY)),
            PARTNER_IDENTITY,
            "partner_reach",
        ),
        partial(
            _max_companies_served,
            represented_partners(partners),
            REPRESENTATIVE_IDENTITY,
            "representative_reach",
        ),
        lambda: find_ownership_cycles(partners).select("cnpj", "ring_size"),
        lambda: compare_capital_to_peers(companies).select("cnpj", "times_median"),
        partial(_partner_turnover, partner_history),
    )
    metric_cols = [df.columns[1] for df in metric_dfs]
    metrics = (
        union_by_name(metric_dfs)
        .groupBy("cnpj")
        .agg(*(F.max(name).alias(name) for name in metric_cols))
    )
    signals = _risk_signals()
    return (
        companies.join(metrics, "cnpj", "left")
        .fillna(0, [name for name in metric_cols if name != "times_median"])
        .select(
            "cnpj",
            "razao_social",
            sum(weight * signals[name] for name, weight in weights.items()).alias(
                "shell_score"
            ),
            concat_ws(
                ",", *(when(signals[name] >= 0.5, name) for name in weights)
            ).alias("reasons"),
            *metric_cols,
        )
    )
