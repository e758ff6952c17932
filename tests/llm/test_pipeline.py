"""Tests for the corpus pipeline and for running every query on empty tables."""

import inspect
import zlib

import pytest

import corpus_pipeline
from registry_lake.llm import queries
from registry_lake.llm.tables import read_table
from registry_lake.storage.scratch import materialize
from tests.helpers import to_multiset, table_rows
from tests.llm.corpus import with_extra_columns, random_text, write_corpus

QUERIES = [
    func
    for _, func in inspect.getmembers(queries, inspect.isfunction)
    if func.__module__ == queries.__name__
]


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = random_text("passage", 51)
    benchmark_text = random_text("item", 20)
    original = random_text("original", 3000)
    texts = {
        1: random_text("clean", 200),
        2: None,
        3: "12345 !!!",
        4: original,
        5: original,
        6: f"{original} more",
        7: f"{random_text(7, 150)} [{passage}]",
        8: f"({passage}) {random_text(8, 150)}",
        9: f"{random_text(9, 100)} {benchmark_text}",
        10: random_text("long", 60_000),
        11: "",
        None: random_text("no id", 50),
    }
    documents = [
        (doc_id, text, None if doc_id == 7 else "xx", None, None)
        for doc_id, text in texts.items()
    ]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*documents, documents[0]],
        benchmark=[(1, benchmark_text), (None, None)],
    )
    docs_df = input_df = with_extra_columns(read_table(spark, corpus_dir, "documents"))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        assert docs_df.dtypes == input_df.dtypes
        stage_outputs.append(docs_df.select("doc_id", "text", "n_chars").collect())

    expected_ids = (
        [1, 1, 4, 5, 6, 7, 8, 9, 10],
        [1, 4, 7, 8, 9, 10],
        [1, 4, 7, 8, 9, 10],
        [1, 4, 7, 8, 10],
    )
    assert [to_multiset(row.doc_id for row in rows) for rows in stage_outputs] == [
        to_multiset([None, *ids]) for ids in expected_ids
    ]
    expected_texts = {
        **texts,
        7: f"{random_text(7, 150)} []",
        8: f"() {random_text(8, 150)}",
    }
    assert all(
        row.text == expected_texts[row.doc_id] and row.n_chars == len(row.text)
        for row in stage_outputs[-1]
    )
    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus_dir).collect()
    assert len(token_rows) == 6 and all(
        row.round_trip and row.n_tokens == len(row.ids) > 0 for row in token_rows
    )


def test_language_filter_handles_unlabeled_corpus(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=[(1, random_text(1, 30)), (2, "日本語"), (3, "12 !"), (4, None)],
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1, 2]


def test_pipeline_removes_duplicates_and_retains_most_documents(spark, sample):
    texts = {doc["doc_id"]: doc["text"] for doc in table_rows(sample, "documents")}
    output_rows = (
        corpus_pipeline.run(spark, sample).select("doc_id", "round_trip").collect()
    )
    assert (
        len({texts[row.doc_id] for row in output_rows})
        == len(output_rows)
        > 0.8 * len(texts)
    )
    assert all(row.round_trip for row in output_rows)


@pytest.mark.parametrize(
    "query", [*QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", [queries.toxicity_scores, queries.document_languages])
def test_held_out_labels_do_not_leak_into_predictions(spark, sample, tmp_path, query):
    def is_held_out(row):
        return zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2

    doc_rows = table_rows(sample, "documents")
    label_rows = table_rows(sample, "labels")
    documents = [
        (
            doc["doc_id"],
            doc["text"],
            "zz" if is_held_out(doc) else doc["lang"],
            "elsewhere",
        )
        for doc in doc_rows
    ]
    labels = [
        (row["doc_id"], None, 1 - row["toxic"] if is_held_out(row) else row["toxic"])
        for row in label_rows
    ]
    assert to_multiset(
        query(spark, write_corpus(tmp_path, documents=documents, labels=labels))
    ) == to_multiset(query(spark, sample))
