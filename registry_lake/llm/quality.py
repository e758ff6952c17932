"""Document quality scoring with hierarchical empirical Bayes, combining text evidence with a site-level prior.

The corpus has an overall rate of good documents. Each host's rate is drawn around the corpus rate, and each path's
rate around its host's. The variance at each level is estimated from the corpus by the method of moments, as in
Jewell's hierarchical credibility model (1975). Sites with few documents are therefore shrunk towards their parent, as
are all sites when there is no between-site variance. A document's prior is its path's leave-one-out posterior.

Classifier probabilities act as soft labels, so unlabelled documents also contribute. Texts are scanned once; the rest
is grouped aggregation over a few numeric columns and a lookup join that tolerates skew from very large sites.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    exp,
    expr,
    greatest,
    lit,
    log,
    regexp_extract,
)

from registry_lake.llm.quality_classifier import QualityClassifier
from registry_lake.llm.url_filter import extract_host, extract_path
from registry_lake.operators.skew import lookup_join
from registry_lake.storage.scratch import materialize

# Prior strength is a document pseudo-count of at least 1. This maximum applies when there is no between-site variance.
_MAX_PRIOR_STRENGTH = 1e6


def extract_host_and_section(url: Column) -> tuple[Column, Column]:
    """Return a URL's host and the first directory in its path."""
    return extract_host(url), regexp_extract(extract_path(url), "^/([^/]*)/", 1)


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _estimate_prior_strength(
    group_stats: DataFrame, parent_keys: Sequence[str], variance: float
) -> float:
    """Estimate the parent mean's document pseudo-count from the between-group variance in excess of sampling noise."""
    parent_stats = group_stats.groupBy(*parent_keys).agg(
        expr("sum(good * good / size) - pow(sum(good), 2) / sum(size) AS scatter"),
        expr("count(*) - 1 AS freedom"),
        expr("sum(size) - sum(size * size) / sum(size) AS weight"),
    )
    sum_of_squares, dof, weight = parent_stats.agg(
        F.sum("scatter"), F.sum("freedom"), F.sum("weight")
    ).first()
    if not dof or sum_of_squares <= dof * variance:
        return _MAX_PRIOR_STRENGTH
    return min(
        max(variance * weight / (sum_of_squares - dof * variance) - 1, 1.0),
        _MAX_PRIOR_STRENGTH,
    )


def score(
    docs: DataFrame, classifier: QualityClassifier, host: Column, path: Column
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, ``path``, ``evidence``, ``host_quality``, ``path_quality`` and ``score``.

    ``score`` is the posterior probability that the document is good. Rows with a null or empty host belong to no site
    and use the corpus prior. Null paths and texts are treated as empty strings, and duplicate rows are counted
    separately.
    """
    site_cols = (coalesce(column.cast("string"), lit("")) for column in (host, path))
    scored_docs = docs.select(
        "doc_id", *site_cols, classifier.evidence(docs.sparkSession)
    )
    scored_docs = materialize(scored_docs.toDF("doc_id", "host", "path", "evidence"))
    doc_prob = _sigmoid(col("evidence") + classifier.log_odds)
    totals = scored_docs.groupBy("host", "path").agg(
        F.sum(doc_prob).alias("good"), count("*").cast("double").alias("size")
    )
    totals = materialize(totals)
    num_good, num_docs = totals.agg(F.sum("good"), F.sum("size")).first()
    mean = ((num_good or 0) + 1) / ((num_docs or 0) + 2)

    path_stats = totals.filter("host <> ''")
    path_strength = _estimate_prior_strength(path_stats, ["host"], mean * (1 - mean))

    def downweight(value: Column, path_size: Column) -> Column:
        """Limit a path's contribution to its host, since even a large path is one draw from the host distribution."""
        return value * path_strength / (path_size + path_strength)

    num_good, num_docs = col("good"), col("size")
    host_stats = path_stats.groupBy("host").agg(
        F.sum(downweight(num_good, num_docs)), F.sum(downweight(num_docs, num_docs))
    )
    host_stats = materialize(host_stats.toDF("host", "good", "size"))
    host_strength = _estimate_prior_strength(
        host_stats.withColumn("corpus", lit(True)), ["corpus"], mean * (1 - mean)
    )
    site_stats = lookup_join(
        path_stats, host_stats.toDF("host", "host_good", "host_size"), ["host"]
    )

    num_other_good = greatest(num_good - doc_prob, lit(0))
    num_other_docs = num_docs - 1
    host_good = (
        col("host_good")
        - downweight(num_good, num_docs)
        + downweight(num_other_good, num_other_docs)
    )
    host_size = (
        col("host_size")
        - downweight(num_docs, num_docs)
        + downweight(num_other_docs, num_other_docs)
    )
    host_quality = coalesce(
        (host_good + host_strength * mean) / (host_size + host_strength), lit(mean)
    )
    path_quality = coalesce(
        (num_other_good + path_strength * host_quality)
        / (num_other_docs + path_strength),
        lit(mean),
    )
    docs_with_priors = lookup_join(
        scored_docs, site_stats, ["host", "path"], "left"
    ).select(
        *scored_docs.columns,
        host_quality.alias("host_quality"),
        path_quality.alias("path_quality")
    )
    prior_odds = expr(
        "greatest(path_quality, 1e-12) / greatest(1 - path_quality, 1e-12)"
    )
    return docs_with_priors.withColumn(
        "score", _sigmoid(col("evidence") + log(prior_odds))
    )
