"""Tests for byte-level BPE: parity with tiktoken on unchunked text, and lossless round trips."""

import base64
import hashlib

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from registry_lake.llm import queries
from registry_lake.llm.byte_bpe import PATTERN, ByteBpe, split_into_chunks
from registry_lake.llm.tables import BYTE_RANKS, tokenizer_file
from tests.helpers import to_multiset, table_rows
from tests.llm.corpus import (
    with_extra_columns,
    make_df,
    edge_case_documents,
    random_text,
)


@pytest.fixture(scope="module")
def library():
    lines = map(bytes.split, tokenizer_file(BYTE_RANKS).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "plain", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def codec(spark):
    return ByteBpe(spark, tokenizer_file(BYTE_RANKS))


@given(st.text() | st.text(" \n\t\x1c\x85\xa0'sltre1²_.,。語\u0301"), st.integers(1, 4))
@settings(deadline=None, max_examples=500)
def test_chunking_does_not_split_pattern_matches(library, text, chunk_size):
    chunks = list(split_into_chunks(text, chunk_size))
    assert [
        match for chunk in chunks for match in regex.findall(PATTERN, chunk)
    ] == regex.findall(PATTERN, text)
    assert [
        token for chunk in chunks for token in library.encode_ordinary(chunk)
    ] == library.encode_ordinary(text)


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(spark, codec, library):
    long_texts = [
        random_text(1, 100_000),
        "語句、" * 40_000,
        "ab" * 150_000 + " it's  over",
        "x" + " " * 300_000 + "y",
    ]
    rows = [*edge_case_documents(), *enumerate(long_texts)]
    docs = with_extra_columns(make_df(spark, rows))
    expected = [
        (doc_id, library.encode_ordinary(text or ""), (text or "").encode(), "rank")
        for doc_id, text in rows
    ]
    for decoded_df in (codec.decode(codec.encode(docs)), codec.round_trip(docs)):
        assert to_multiset(
            decoded_df.select("doc_id", "ids", "decoded", "rank")
        ) == to_multiset(expected)


def test_whitespace_exceeding_tiktoken_limit_round_trips(spark, codec):
    decoded_df = codec.decode(
        codec.encode(make_df(spark, [(1, "a" + " " * 1_500_000 + "b")]))
    )
    assert decoded_df.selectExpr("decoded = binary(text)").first()[0]


def test_decode_returns_raw_bytes_or_null(spark, codec, library):
    partial_utf8_ids = [library.encode_single_token(b"\xc3")]
    rows = enumerate([partial_utf8_ids, [], None, [5, None], [60_000], [-1]])
    decoded_df = codec.decode(
        make_df(spark, rows, "number int, ids array<int>")
    ).orderBy("number")
    assert [row.decoded for row in decoded_df.collect()] == [
        b"\xc3",
        b"",
        None,
        None,
        None,
        None,
    ]


def test_query_matches_tiktoken(spark, sample, library):
    def build_expected_row(doc):
        ids = library.encode_ordinary(doc["text"] or "")
        digests = (
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc["text"] or "")
        )
        return doc["doc_id"], len(ids), *digests

    assert to_multiset(queries.byte_bpe_round_trip(spark, sample)) == to_multiset(
        map(build_expected_row, table_rows(sample, "documents"))
    )
