"""URL filtering with allow and block rules, falling back to link-based host reputation when no rule matches.

The rules seed two personalised PageRanks over the host link graph. Trust propagates from allowed hosts along their
outbound links. Distrust propagates in reverse, from blocked hosts to the hosts that link to them, so a host is never
penalised for its inbound links. See Gyöngyi et al., "Combating Web Spam with TrustRank" (2004), and Krishnan and Raj,
"Web Spam Detection with Anti-Trust Rank" (2006). All transformations run in the JVM.
"""

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
    struct,
    translate,
    when,
)

from registry_lake.operators.dedup import union_by_name
from registry_lake.operators.skew import hot_keys, lookup_join, salted_join
from registry_lake.storage.scratch import Scratch, materialize

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_LINKED_HOST_PATTERN = (
    r"""(?i)<a(?=\s)[^<>]*?\shref\s*+=\s*+["']?\s*+(?:https?:)?//([^/?#"'\s<>]+)"""
)


class Rule(NamedTuple):
    """An allow or block rule for a host and its subdomains, limited to paths with the prefix ``path``."""

    verdict: str
    host: str
    path: str = "/"


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_host(url: Column) -> Column:
    """Extract the host between the first ``://`` and the next ``/``, ``?`` or ``#``, lowercasing ASCII letters.

    Returns an empty string if the URL is null or has no ``://``.
    """
    return _lower_ascii(
        regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 1)
    )


def extract_path(url: Column) -> Column:
    """Extract the path without its query or fragment, or an empty string if the URL is null or has no ``://``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH_PATTERN, 2)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """Return the ``rule`` and ``verdict`` of the longest matching rule. Block rules take precedence on ties."""
    if invalid_verdicts := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(
            f"A rule's verdict is {ALLOW} or {BLOCK}, not {', '.join(sorted(invalid_verdicts))}."
        )
    dotted_host = concat(lit("."), host)
    match_exprs = [
        when(
            dotted_host.endswith(_lower_ascii(lit(f".{rule.host}")))
            & path.startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict == ALLOW,
                rule.host,
            ),
        )
    ]
    return coalesce(
        *match_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )


def extract_host_links(pages: DataFrame) -> DataFrame:
    """Extract distinct ``(host, target)`` links from each page's ``url`` and ``html``, excluding same-host links."""
    targets = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN), 1))
    links = pages.select(
        extract_host(col("url")).alias("host"), explode(targets).alias("target")
    )
    return (
        links.withColumn("target", _lower_ascii(col("target")))
        .filter("host NOT IN ('', target)")
        .distinct()
    )


def build_seeds_from_rules(
    pages: DataFrame, links: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Compute seed ``trust`` and ``distrust`` per ``host`` as the fractions of its pages that rules allow and block.

    A link target with no crawled pages is evaluated on its root path.
    """
    url = col("url")
    crawled_urls = pages.select(
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        lit(True).alias("crawled"),
    )
    linked_urls = links.select("target", lit("/"), lit(False))
    verdict = _match_longest_rule(col("host"), col("path"), rules)["verdict"]

    def verdict_rate(target_verdict: str) -> Column:
        indicator = col("verdict").eqNullSafe(target_verdict).cast("double")
        return coalesce(avg(when(col("crawled"), indicator)), avg(indicator))

    url_verdicts = (
        crawled_urls.union(linked_urls)
        .filter("host <> ''")
        .withColumn("verdict", verdict)
    )
    return url_verdicts.groupBy("host").agg(
        verdict_rate(ALLOW).alias("trust"), verdict_rate(BLOCK).alias("distrust")
    )


def propagate_trust(
    links: DataFrame, seeds: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Propagate seed scores over distinct links and return ``trust`` and ``distrust`` for each ``host`` reached.

    In each iteration, a host multiplies the weight it just received by ``damping`` and splits it evenly among its
    neighbours. A host's score is its total weight over all iterations. The scores are personalised PageRanks scaled
    so that a full-weight seed starts at 1, which keeps thresholds independent of the number of hosts.
    """
    join_keys = ["walk", "host"]
    edges = links.selectExpr(
        "stack(2, 'trust', host, target, 'distrust', target, host) AS (walk, host, next)"
    )
    seed_weights = seeds.selectExpr(
        "host",
        "stack(2, 'trust', double(trust), 'distrust', double(distrust)) AS (walk, weight)",
    )
    with Scratch(links.sparkSession) as scratch:
        skewed_keys = hot_keys(edges, join_keys)
        edge_weights = edges.groupBy(*join_keys).agg(
            (damping / count("*")).alias("share")
        )
        transitions = scratch.save(
            salted_join(edges, edge_weights, join_keys, hot=skewed_keys)
        )
        frontiers = [
            scratch.save(
                seed_weights.filter("weight > 0")
                .groupBy(*join_keys)
                .agg(F.max("weight").alias("weight"))
            )
        ]
        for _ in range(iterations):
            contributions = salted_join(
                transitions, frontiers[-1], join_keys, hot=skewed_keys
            ).groupBy("walk", col("next").alias("host"))
            frontier, totals = scratch.save_counted(
                contributions.agg(expr("sum(weight * share) AS weight"))
            )
            if not totals["rows"]:
                break
            frontiers.append(frontier)
        agg_exprs = (
            expr(f"sum(if(walk = '{walk}', weight, 0)) AS {walk}")
            for walk in ("trust", "distrust")
        )
        return materialize(union_by_name(frontiers).groupBy("host").agg(*agg_exprs))


def classify_pages(
    pages: DataFrame,
    rules: Sequence[Rule],
    seeds: DataFrame | None = None,
    threshold: float = 0.4,
    damping: float = 0.85,
    iterations: int = 20,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust`` to rows with ``url`` and ``html``.

    The longest matching rule sets the verdict. If none matches, ``rule`` is null and the page is blocked when its
    host's distrust exceeds its trust by at least ``threshold``. Rules are inlined into the query plan, so pass large
    host lists as ``seeds`` instead, with columns ``host``, ``trust`` and ``distrust``.

    A URL that is null or has no ``://`` gets an empty host and path, and is allowed. Null HTML yields no links.
    Duplicate pages are all classified, but their links are counted once.
    """
    links = materialize(extract_host_links(pages))
    seed_scores = build_seeds_from_rules(pages, links, rules)
    seed_scores = (
        seed_scores
        if seeds is None
        else seed_scores.unionByName(seeds.select(*seed_scores.columns))
    )
    scores = propagate_trust(links, seed_scores, damping, iterations)

    base_pages = pages.drop("host", "path", "rule", "verdict", "trust", "distrust")
    url = col("url")
    parsed_pages = base_pages.select(
        struct("*").alias("page"),
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    trust, distrust = (
        coalesce(col_name, lit(0.0)) for col_name in ("trust", "distrust")
    )
    rule_match = _match_longest_rule(col("host"), col("path"), rules)
    return lookup_join(
        parsed_pages, scores, ["host"], "left", salt_by=["page.url"]
    ).select(
        "page.*",
        "host",
        "path",
        rule_match["rule"].alias("rule"),
        coalesce(
            rule_match["verdict"],
            when(distrust - trust >= threshold, BLOCK).otherwise(ALLOW),
        ).alias("verdict"),
        trust.alias("trust"),
        distrust.alias("distrust"),
    )
