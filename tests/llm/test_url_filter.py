"""Tests for URL rules against a Python reference, and trust/distrust propagation against matrix powers. All hosts are fictitious."""

import random
import re

import numpy as np
import pytest

from registry_lake.llm import queries, url_filter
from registry_lake.llm.url_filter import ALLOW, BLOCK, Rule
from tests.helpers import to_multiset, table_rows
from tests.llm.corpus import with_extra_columns, make_df

PAGE_SCHEMA = "page_id long, url string, html string"


def reference_verdict(url):
    _, separator, rest = (url or "").partition("://")
    host = re.split("[/?#]", rest)[0]
    path = re.split("[?#]", rest[len(host) :])[0]
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (rule.host + rule.path, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        *max(
            matching_rules,
            key=lambda candidate: len(candidate[0]),
            default=(None, None),
        ),
    )


def select_verdicts(classified_df):
    return classified_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )


def test_edge_case_urls_match_python_reference(spark):
    urls = [
        *(
            None,
            "",
            "no scheme/en/",
            "://",
            "x:///en/",
            "http://com",
            "http://com/",
            "http://a.com?q=/en/",
        ),
        *(
            "HTTP://WWW.Example.COM/en/a",
            "http://m.www.example.com/en/",
            "http://awww.example.com/en/#x",
        ),
        *(
            "http://badexample.com/en/",
            "http://example.com/EN/",
            "http://example.com/en",
            "http://a.net/es/?x#y",
        ),
        *("http://a.net:80/fr/", "http://user@a.net/fr/", "http://É.NET/fr/\nx"),
        *("a://b.org/c://d.com/", "x://internet/es/"),
        "http://a.com/" + "long/" * 100_000,
    ]
    rows = [
        (i % 5 or None, url, None if i % 2 else "<a " * 50_000)
        for i, url in enumerate(urls)
    ] * 2
    classified_df = url_filter.classify_pages(
        with_extra_columns(make_df(spark, rows, PAGE_SCHEMA)), queries.URL_RULES
    )
    assert to_multiset(select_verdicts(classified_df)) == to_multiset(
        (page_id, *reference_verdict(url)) for page_id, url, _ in rows
    )
    assert {row.verdict for row in classified_df.filter("host = ''").collect()} == {
        ALLOW
    }


def test_extracts_only_anchor_links_to_other_hosts(spark):
    html = """<a href="https://B.test/x"> <A class=x HREF = 'http://c.test'> <a href=//d.test/> <a href="/local">
        <a href="http://a.test/self"> <img src="http://e.test/"> <a data-href="http://f.test"> <a href="//b.test">"""
    links_df = url_filter.extract_host_links(
        make_df(spark, [(1, "http://a.test/", html), (2, None, html)], PAGE_SCHEMA)
    )
    assert to_multiset(links_df) == to_multiset(
        ("a.test", f"{name}.test") for name in "bcd"
    )


def test_hosts_linking_to_blocked_hosts_are_blocked_unless_trusted(spark, monkeypatch):
    monkeypatch.setattr("registry_lake.operators.skew.BROADCAST_ROWS", 2)
    links = {
        "library": ["watchdog"],
        "watchdog": ["scam"],
        "doorway": ["spam"],
        "feeder": ["doorway"],
        "spam": ["victim"],
        "victim": [],
        "listed": [],
    }
    rows = [
        (
            1,
            f"http://{host}.test/",
            "".join(f'<a href="http://{target}.test/">' for target in targets),
        )
        for host, targets in links.items()
    ]
    rules = [
        Rule(ALLOW, "library.test"),
        Rule(BLOCK, "spam.test"),
        Rule(BLOCK, "scam.test"),
    ]
    seeds_df = make_df(
        spark, [("listed.test", 0, 1)], "host string, trust double, distrust double"
    )
    classified_rows = url_filter.classify_pages(
        with_extra_columns(make_df(spark, rows, PAGE_SCHEMA)), rules, seeds_df
    ).collect()
    blocked_hosts = {row.host for row in classified_rows if row.verdict == BLOCK}
    assert blocked_hosts == {"spam.test", "doorway.test", "feeder.test", "listed.test"}
    assert {row.host for row in classified_rows if row.rule} == {
        "library.test",
        "spam.test",
    }


def test_propagation_matches_matrix_powers(spark, as_if_large):
    rng, n_hosts = random.Random(1), 30
    links = {
        (rng.choice([0, rng.randrange(n_hosts)]), rng.randrange(1, n_hosts))
        for _ in range(90)
    }
    seeds = {
        "trust": np.eye(n_hosts)[0] + np.eye(n_hosts)[3] / 2,
        "distrust": np.eye(n_hosts)[7],
    }
    adjacency = np.zeros((n_hosts, n_hosts))
    adjacency[tuple(zip(*links))] = 1
    expected = []
    for score_name, edges in (("trust", adjacency), ("distrust", adjacency.T)):
        transition = 0.85 * edges / np.maximum(edges.sum(axis=1, keepdims=True), 1)
        expected.append(
            sum(
                seeds[score_name] @ np.linalg.matrix_power(transition, power)
                for power in range(5)
            )
        )
    actual_df = url_filter.propagate_trust(
        make_df(spark, links, "host int, target int"),
        make_df(
            spark,
            zip(range(n_hosts), *seeds.values()),
            "host int, trust double, distrust double",
        ),
        iterations=4,
    )
    scores = np.zeros((n_hosts, 2))
    for host, *host_scores in actual_df.collect():
        scores[host] = host_scores
    assert scores == pytest.approx(np.column_stack(expected))


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="deny"):
        url_filter.classify_pages(
            make_df(spark, [], PAGE_SCHEMA), [Rule("deny", "test")]
        )


def test_query_matches_python_reference(spark, sample):
    expected = [
        (page["page_id"], *reference_verdict(page["url"]))
        for page in table_rows(sample, "pages")
    ]
    assert to_multiset(
        select_verdicts(queries.url_verdicts(spark, sample))
    ) == to_multiset(expected)
