"""Tests for quality scoring: classifier accuracy on held-out documents and shrinkage of site priors."""

import pytest
from pyspark.sql.functions import col, lit

from registry_lake.llm import quality, quality_classifier, queries
from tests.helpers import table_rows
from tests.llm.corpus import (
    with_extra_columns,
    make_df,
    edge_case_documents,
    random_text,
)

LABEL_SCHEMA = "doc_id long, quality int"


class StubClassifier:
    """Classifier stub that parses each document's text as its numeric evidence value."""

    log_odds = 0.0

    def evidence(self, spark):
        return col("text").cast("double")


def score_borderline_documents(spark, site_counts):
    """Return one scored borderline document per site, given each site's counts of clearly good and bad documents."""
    rows = [
        (doc_id, text, *site)
        for site, (n_good, n_bad) in site_counts.items()
        for doc_id, text in enumerate(["0"] + ["20"] * n_good + ["-20"] * n_bad)
    ]
    docs_df = make_df(
        spark, rows, "doc_id long, text string, site string, folder string"
    )
    scored_df = quality.score(docs_df, StubClassifier(), col("site"), col("folder"))
    return {
        (row.host, row.path): row for row in scored_df.filter("doc_id = 0").collect()
    }


def test_sparse_sites_shrink_towards_parent_prior(spark, as_if_large):
    site_counts = {
        ("good", "a"): (95, 5),
        ("good", "b"): (85, 15),
        ("good", "new"): (0, 0),
        ("bad", "a"): (5, 95),
        ("bad", "b"): (15, 85),
        ("bad", "new"): (0, 0),
        ("mixed", "news"): (70, 30),
        ("mixed", "forum"): (30, 70),
        ("small", None): (2, 0),
        ("lone", "a"): (0, 0),
        (None, "a"): (0, 2),
    }
    scores = {
        site: row.score
        for site, row in score_borderline_documents(spark, site_counts).items()
    }
    assert scores["lone", "a"] == pytest.approx(0.5) and scores[
        "", "a"
    ] == pytest.approx(0.5)
    assert 0.5 < scores["small", ""] < scores["good", "b"] < scores["good", "a"] < 0.95
    assert scores["bad", "new"] < 0.25 and scores["good", "new"] > 0.75
    assert 0.3 < scores["mixed", "forum"] < 0.4 and 0.6 < scores["mixed", "news"] < 0.7


def test_sites_differing_only_by_sampling_noise_get_corpus_prior(spark):
    site_counts = {
        (f"host {i}", path): (7 + i % 3, 3 - i % 3) for i in range(9) for path in "ab"
    }
    scores = [
        row.score for row in score_borderline_documents(spark, site_counts).values()
    ]
    assert max(scores) - min(scores) < 0.001


def test_extracts_host_and_first_directory_from_url(spark):
    urls_df = make_df(
        spark,
        enumerate(["http://A.org/news/1?x", "http://a.org/page", None]),
        "number int, url string",
    )
    sites_df = urls_df.orderBy("number").select(
        *quality.extract_host_and_section(col("url"))
    )
    assert list(map(tuple, sites_df.collect())) == [
        ("a.org", "news"),
        ("a.org", ""),
        ("", ""),
    ]


def test_edge_case_rows_are_scored(spark):
    # The low-quality texts are synthetic.
    texts = [
        random_text(doc_id, 80) if doc_id % 3 else f"{random_text(doc_id, 1)}!! " * 60
        for doc_id in range(90)
    ]
    rows = [
        *enumerate(texts),
        *edge_case_documents(),
        (500, random_text("long", 150_000)),
        (501, "junk!! " * 70),
    ]
    docs_df = with_extra_columns(make_df(spark, rows))
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(90)]
    labels += [(1, 1), (2, 0), (None, 0), (9000, 0), (9001, None)]
    classifier = quality_classifier.train(
        docs_df,
        with_extra_columns(make_df(spark, labels, LABEL_SCHEMA)),
        max_examples=70,
    )
    scored_rows = quality.score(docs_df, classifier, lit(None), col("path")).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    assert scores[9000] == scores[9001] and scores[501] < 0.5
    assert all((scores[doc_id] > 0.5) == (doc_id % 3 > 0) for doc_id in range(90))


@pytest.mark.parametrize(("marks", "at_least"), [([], 0.5), ([(1, 1)], 0.55)])
def test_falls_back_to_prior_without_both_classes(spark, marks, at_least):
    docs_df = make_df(spark, [(1, "a"), (2, None)])
    classifier = quality_classifier.train(docs_df, make_df(spark, marks, LABEL_SCHEMA))
    first, second = quality.score(docs_df, classifier, lit("host"), lit("")).collect()
    assert first.evidence == 0 and first.score == second.score >= at_least


def test_query_is_accurate_on_held_out_documents(spark, large_sample):
    true_labels = {
        row["doc_id"]: row["quality"] for row in table_rows(large_sample, "labels")
    }
    scored_rows = queries.quality_scores(spark, large_sample).collect()
    is_correct = [
        row.kept == true_labels[row.doc_id]
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    ]
    assert sum(is_correct) >= 0.97 * len(is_correct) > 500
