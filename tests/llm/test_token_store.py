"""Tests for the ORC token store against full-text encoding with the tokenizer library."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from registry_lake.llm import queries, word_encoder
from registry_lake.llm.tables import WORD_TOKENIZER, tokenizer_file
from registry_lake.llm.token_store import read_shards, read_tokens, write_tokens
from tests.helpers import to_multiset, count_scanned_rows, table_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    with_extra_columns,
    make_df,
    edge_case_documents,
    random_text,
)


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(tokenizer_file(WORD_TOKENIZER)))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@given(
    st.lists(
        st.text() | st.text(" \n\x1c\xa0'sSΣİ\u0301\u1100\u1161a1."),
        min_size=1,
        max_size=5,
    )
)
@settings(deadline=None, max_examples=150)
def test_word_cache_preserves_token_ids(encode, texts):
    encoder = word_encoder.shared_encoder(
        tokenizer_file(WORD_TOKENIZER).read_text(encoding="utf-8")
    )
    assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_full_cache_preserves_token_ids(encode, monkeypatch):
    monkeypatch.setattr(word_encoder, "_MEMORY_BYTES", 3000)
    encoder = word_encoder.WordEncoder(
        tokenizer_file(WORD_TOKENIZER).read_text(encoding="utf-8")
    )
    for seed in range(12):
        texts = [
            random_text(seed % 5, 40),
            random_text(seed, 5),
            *EDGE_CASE_TEXTS[1 : seed + 1],
        ]
        assert encode_texts(encoder, texts) == list(map(encode, texts))


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_json = tokenizer_file("byte_bpe_50k.json").read_text(encoding="utf-8")
    texts = ["a  b\n\nc ", *EDGE_CASE_TEXTS[1:]]
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        texts, add_special_tokens=False
    )
    assert encode_texts(word_encoder.WordEncoder(tokenizer_json), texts) == [
        encoding.ids for encoding in expected
    ]


def test_edge_case_rows_are_stored_sorted_with_contiguous_offsets(
    spark, as_if_large, encode, tmp_path
):
    rows = [
        *edge_case_documents(),
        (7, random_text(0, 200_000)),
        *((doc_id, random_text(doc_id, 20)) for doc_id in range(100, 160)),
    ]
    write_tokens(
        with_extra_columns(make_df(spark, rows)),
        str(tmp_path),
        tokenizer_file(WORD_TOKENIZER),
        end_id=1,
    )
    stored_rows = read_tokens(spark, str(tmp_path)).orderBy("start").collect()

    assert to_multiset((row.doc_id, row.ids) for row in stored_rows) == to_multiset(
        (doc_id, [*encode(text), 1]) for doc_id, text in rows
    )
    assert [row.doc_id for row in stored_rows] == [
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start + row.n_tokens for row in stored_rows] == np.cumsum(
        [len(row.ids) for row in stored_rows]
    ).tolist()
    files = [
        orc.ORCFile(path) for path in sorted(Path(tmp_path, "tokens").glob("*.orc"))
    ]
    assert [
        doc_id for file in files for doc_id in file.read()["doc_id"].to_pylist()
    ] == [row.doc_id for row in stored_rows]
    assert len(files) == read_shards(spark, str(tmp_path)).count() > 4
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(
            make_df(spark, rows[:1]),
            str(tmp_path),
            tokenizer_file(WORD_TOKENIZER),
            end_id=1,
        )


def test_stripes_are_read_in_parallel_and_indexes_skip_rows(spark, settings, tmp_path):
    settings({"spark.sql.shuffle.partitions": "1"})
    docs_df = make_df(spark, [(2 * i, random_text(i, 8)) for i in range(12_000)])
    write_tokens(
        docs_df,
        str(tmp_path),
        tokenizer_file(WORD_TOKENIZER),
        end_id=1,
        stripe_bytes=1 << 16,
    )
    (path,) = Path(tmp_path, "tokens").glob("*.orc")
    file = orc.ORCFile(path)
    assert (
        file.nstripes > 2
        and file.row_index_stride == 1000
        and file.file_version == "0.12"
    )

    stored_df = spark.read.orc(str(path))
    assert 0 < count_scanned_rows(stored_df.filter("doc_id = 9000")) <= 1024
    assert count_scanned_rows(stored_df.filter("doc_id = 9001")) == 0
    assert count_scanned_rows(stored_df.filter("doc_id BETWEEN 3000 AND 5000")) < 3000
    lookup_df = read_tokens(spark, str(tmp_path)).filter("doc_id = 9000")
    assert (
        "EqualTo(doc_id,9000)"
        in lookup_df._jdf.queryExecution().executedPlan().toString()
    )

    settings({"spark.sql.files.maxPartitionBytes": str(path.stat().st_size // 4)})
    partition_counts = (
        spark.read.orc(str(path))
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        len(partition_counts) > 2
        and sum(row["count"] for row in partition_counts) == 12_000
    )


def test_query_matches_reference_tokenizer(spark, sample, encode):
    expected, start = [], 0
    for doc in sorted(table_rows(sample, "documents"), key=lambda doc: doc["doc_id"]):
        ids = np.array([*encode(doc["text"]), 1], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert to_multiset(queries.stored_token_ids(spark, sample)) == to_multiset(expected)
