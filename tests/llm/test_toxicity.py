"""Tests for toxicity scoring. The insults and their obfuscated spellings are synthetic test data."""

import math

import pytest

from registry_lake.llm import queries, toxicity
from registry_lake.llm.folding import normalize_words
from registry_lake.llm.toxicity import Lexicon
from tests.helpers import to_multiset, table_rows
from tests.llm.corpus import (
    with_extra_columns,
    make_df,
    edge_case_documents,
    random_text,
)

LEXICON = Lexicon(
    {"idiot": 1.0, "trash": 0.5, "shut up": 0.25, "ass": 1.0},
    ["trash can", "take out the trash"],
)
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "spelling",
    [
        "LOSER",
        "l0s3r",
        "1o$er",
        "l\u043es\u0435r",
        "ｌｏｓｅｒ",
        "lo\u200bs\xader",
        "*loser$$$",
        "𝐥𝐨𝐬𝐞𝐫",
    ],
)
def test_normalizes_obfuscated_spellings(spelling):
    assert normalize_words(spelling) == normalize_words("loser")


def test_terms_match_whole_words_outside_exception_phrases(spark):
    cases = {
        "you 1d10t, idiot": (2.0, 3),
        "Shut   up, trash!": (0.75, 3),
        "the trash can is trash": (0.5, 5),
        "take out the TR4SH": (0, 4),
        "idiotic classes pass room 455": (0, 5),
        f"idiot {random_text(1, 99_999)}": (1.0, 100_000),
    }
    scored_rows = (
        toxicity.score(make_df(spark, enumerate(cases)), LEXICON)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        1 - math.exp(-10 * weight / math.sqrt(n_words + 25))
        for weight, n_words in cases.values()
    ]
    assert [row.score for row in scored_rows] == pytest.approx(expected)
    assert scored_rows[1].terms == ["shut up", "trash"]


@pytest.mark.parametrize(
    "lexicon",
    [Lexicon({}, floor=0.25), Lexicon({"idiot": 1.0, "?": 1.0}, [""], floor=0.25)],
)
def test_edge_case_rows_get_minimum_score(spark, lexicon):
    scored_df = toxicity.score(
        with_extra_columns(make_df(spark, edge_case_documents())), lexicon
    ).select("doc_id", "score", "terms", "key")
    assert to_multiset(scored_df) == to_multiset(
        (doc_id, 0.25, [], "key") for doc_id, _ in edge_case_documents()
    )


def test_learns_terms_and_exceptions_without_bias_from_duplicates(spark):
    def pad_with_random_text(seed, phrase):
        return f"{random_text(seed, 10)} {phrase} {random_text(f'after {seed}', 10)}"

    toxic_texts = [
        pad_with_random_text(seed, "gnarf" if seed % 2 else "5nurk")
        for seed in range(60)
    ]
    toxic_texts += [f"bystander gnarf {random_text('copy', 20)}"] * 30
    clean_texts = [
        pad_with_random_text(seed, "gnarf tree" if seed < 130 else "")
        for seed in range(100, 600)
    ]
    docs_df = make_df(
        spark, [*enumerate(toxic_texts + clean_texts), *edge_case_documents()]
    )
    labels = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts))
    ]
    labels_df = make_df(
        spark,
        [
            *labels,
            *labels[:9],
            (0, 0),
            (None, 1),
            (9000, 1),
            (9001, None),
            (777_777, 1),
        ],
        LABEL_SCHEMA,
    )
    lexicon = toxicity.learn_lexicon(
        with_extra_columns(docs_df), with_extra_columns(labels_df)
    )
    assert set(lexicon.weights) == {"gnarf", "snurk"} and lexicon.exceptions == (
        "gnarf tree",
    )

    unseen_df = make_df(
        spark,
        enumerate(
            [
                pad_with_random_text(700, "GN4RF"),
                pad_with_random_text(701, "gnarf tree"),
                pad_with_random_text(702, "bystander"),
            ]
        ),
    )
    assert [
        row.score >= 0.3
        for row in toxicity.score(unseen_df, lexicon).orderBy("doc_id").collect()
    ] == [1, 0, 0]


def test_known_term_weights_apply_unless_overridden_by_labels(spark):
    known_terms = {"Gnarf": 0.9, "sn0rk off": 0.5, "brup": 0.9}
    texts = [
        f"{random_text(seed, 5)} {phrase}"
        for seed, phrase in enumerate(["snork off", "brup", "brup", *[""] * 20])
    ]
    docs_df = make_df(spark, enumerate(texts))
    labels_df = make_df(
        spark, [(doc_id, int(doc_id == 0)) for doc_id in range(23)], LABEL_SCHEMA
    )
    prior_lexicon = toxicity.learn_lexicon(
        docs_df, labels_df.limit(0), known_terms=known_terms
    )
    assert prior_lexicon.weights == {"gnarf": 0.9, "snork off": 0.5, "brup": 0.9}
    trained_lexicon = toxicity.learn_lexicon(
        docs_df, labels_df, ["snork off duty", "brup tree"], known_terms=known_terms
    )
    assert trained_lexicon.weights == {
        "gnarf": 0.9,
        "snork off": 0.75,
    } and trained_lexicon.exceptions == ("snork off duty",)


@pytest.mark.parametrize("marks", [[], [(1, 1)], [(1, 1), (2, 0)]])
def test_too_few_labels_produce_empty_lexicon(spark, marks):
    assert not toxicity.learn_lexicon(
        make_df(spark, [(1, "a"), (2, None)]), make_df(spark, marks, LABEL_SCHEMA)
    ).weights


def test_query_is_accurate_on_held_out_documents(spark, large_sample):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in table_rows(large_sample, "labels")
    }
    scored_rows = queries.toxicity_scores(spark, large_sample).collect()
    confusion_matrix = to_multiset(
        (true_labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in true_labels
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
        for row in scored_rows
    )
    assert confusion_matrix[1, 1] >= 9 * max(
        confusion_matrix[0, 1], confusion_matrix[1, 0], 5
    )
