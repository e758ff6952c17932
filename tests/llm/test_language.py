"""Tests for language identification: parity with a reference naive Bayes, and accuracy on held-out documents."""

import math
import statistics
import zlib
from collections import Counter

import pytest

from registry_lake.errors import RegistryError
from registry_lake.llm import language, queries
from tests.helpers import to_multiset, table_rows
from tests.llm.corpus import (
    with_extra_columns,
    make_df,
    edge_case_documents,
    random_text,
)

SCHEMA = "doc_id long, text string, lang string"
# Two synthetic test languages.
SYLLABLES = {"aa": "ba ko mi tu ñe", "bb": "ba zu wy tu öl"}
EXAMPLES = [
    (doc_id, random_text(doc_id, 40, SYLLABLES[lang]), lang)
    for doc_id, lang in enumerate(["aa"] * 6 + ["bb"] * 4)
]


@pytest.fixture(scope="module")
def model(spark):
    return language.train(
        with_extra_columns(
            make_df(spark, [*EXAMPLES, (None, "ko ko ko", None)], SCHEMA)
        )
    )


def ngrams(text):
    padded_words = [f" {word} " for word in text.lower().split()]
    all_ngrams = (
        word[start : start + size]
        for word in padded_words
        for size in range(1, 5)
        for start in range(len(word) - size + 1)
    )
    return [ngram for ngram in all_ngrams if ngram != " "]


def plain_posterior(text):
    counts_by_lang = {
        lang: Counter(ngrams(" ".join(row[1] for row in EXAMPLES if row[2] == lang)))
        for lang in SYLLABLES
    }
    known_ngrams = [
        ngram
        for ngram in ngrams(text)
        if any(ngram in counts for counts in counts_by_lang.values())
    ]
    joint_scores = {
        lang: sum(row[2] == lang for row in EXAMPLES)
        * math.prod(
            (counts[ngram] + 0.1) / (counts.total() + 0.1 * 2**18)
            for ngram in known_ngrams
        )
        for lang, counts in counts_by_lang.items()
    }
    return max(joint_scores, key=joint_scores.get), pytest.approx(
        max(joint_scores.values()) / sum(joint_scores.values()), abs=1e-4
    )


def test_scores_match_reference_naive_bayes(spark, model):
    texts = ["ba", "TU", "batu tuba", "ba tu ba", "BAÑE", "zu", "q"]
    predictions = (
        language.identify_language(make_df(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.score) for row in predictions] == list(
        map(plain_posterior, texts)
    )


def test_handles_edge_case_rows_and_scores_long_texts_in_full(spark, model):
    mostly_bb = f"{random_text(1, 20_000, SYLLABLES['aa'])} {random_text(2, 60_000, SYLLABLES['bb'])}"
    rows = [*edge_case_documents(), (1, mostly_bb), (2, "ko" * 100_000), (3, "\u0301")]
    predictions = language.identify_language(
        with_extra_columns(make_df(spark, rows)), model
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (
            (row.lang_pred in SYLLABLES and 0.5 <= row.score <= 1)
            if has_letter
            else row.lang_pred == "und"
        )
    assert {
        row.doc_id: row.lang_pred for row in predictions if row.doc_id in (1, 2)
    } == {1: "bb", 2: "aa"}


def test_tie_picks_first_language_and_untrained_model_returns_und(spark):
    docs = make_df(spark, [(1, "same", "zz"), (2, "same", "aa")], SCHEMA)
    assert to_multiset(
        language.identify_language(docs, language.train(docs)).select(
            "lang_pred", "score"
        )
    ) == to_multiset([("aa", 0.5)] * 2)
    untrained_model = language.train(docs.limit(0))
    assert to_multiset(
        language.identify_language(docs, untrained_model).select("lang_pred", "score")
    ) == to_multiset([("und", 0.0)] * 2)
    with pytest.raises(RegistryError, match="2 languages"):
        language.train(docs, max_languages=1)


def test_filter_returns_matching_rows_unchanged(spark, model):
    docs = with_extra_columns(
        make_df(
            spark,
            [(1, "komi ñeko"), (2, "zuwy ölzu"), (3, "1234"), (4, None), (5, "q")],
        )
    )
    assert to_multiset(language.filter_by_language(docs, model)) == to_multiset(
        docs.filter("doc_id < 3")
    )
    assert to_multiset(
        language.filter_by_language(docs, model, languages=["bb"])
    ) == to_multiset(docs.filter("doc_id = 2"))


def test_fit_is_mean_log_likelihood_ratio_to_uniform_baseline(spark, model):
    texts = ["komi ñeko", "ba q ba", "q"]
    counts = Counter(
        ngrams(" ".join(text for _, text, lang in EXAMPLES if lang == "aa"))
    )
    uniform_count = (counts.total() + 0.1 * 2**18) / 2**18
    expected = [
        statistics.fmean(
            math.log((counts[ngram] + 0.1) / uniform_count) for ngram in ngrams(text)
        )
        for text in texts
    ]
    predictions = (
        language.identify_language(
            make_df(spark, enumerate([*texts, None, "12"])), model
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.fit for row in predictions] == pytest.approx(
        [*expected, 0, 0], abs=1e-4
    )


def test_rejects_unknown_script_despite_high_posterior(spark):
    docs = make_df(
        spark,
        enumerate(
            ["komi ñeko tuba", "привет", "это совсем другой язык", "これは別の言語です"]
        ),
    )
    single_language_model = language.train(make_df(spark, EXAMPLES[:6], SCHEMA))
    assert to_multiset(
        language.identify_language(docs, single_language_model).select("score")
    ) == {(1.0,): 4}
    assert to_multiset(
        language.filter_by_language(docs, single_language_model)
    ) == to_multiset(docs.filter("doc_id = 0"))


def test_query_is_accurate_on_held_out_documents(spark, sample):
    labels = {doc["doc_id"]: doc["lang"] for doc in table_rows(sample, "documents")}
    predictions = queries.document_languages(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in predictions
    )
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert len(predictions) == len(labels) and sum(is_correct) >= 0.98 * len(is_correct)
