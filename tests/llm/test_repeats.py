"""Tests for repeated passage removal against a brute-force substring count."""

import hashlib
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from registry_lake.llm import queries, repeats
from registry_lake.llm.suffix_sample import SuffixSample
from tests.helpers import to_multiset, table_rows
from tests.llm.corpus import (
    with_extra_columns,
    make_df,
    edge_case_documents,
    random_text,
)


def brute_force(texts, length):
    """Yield each text's repeated byte spans and the bytes left after removing them."""
    encoded = [(text or "").encode() for text in texts]
    hashes_per_text = [
        [hash(text[start : start + length]) for start in range(len(text) - length + 1)]
        for text in encoded
    ]
    counts = Counter(
        window_hash for hashes in hashes_per_text for window_hash in hashes
    )
    for text, hashes in zip(encoded, hashes_per_text):
        repeat_mask = bytearray(len(text))
        for start, window_hash in enumerate(hashes):
            if counts[window_hash] > 1:
                repeat_mask[start : start + length] = b"\1" * length
        spans = [match.span() for match in re.finditer(b"\1+", repeat_mask)]
        yield spans, bytes(
            byte for byte, is_repeated in zip(text, repeat_mask) if not is_repeated
        )


def assert_matches_brute_force(docs_df, rows, length, gap=None):
    actual_df = repeats.remove_spans(repeats.find_repeats(docs_df, length, gap)).select(
        "doc_id", "spans", "kept"
    )
    expected = brute_force([text for _, text in rows], length)
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected)
    )


def test_edge_cases_match_brute_force(spark, as_if_large):
    passage = random_text("passage", 200)
    long_text = random_text("long", 30_000)
    texts = [
        *(
            f"{delimiter}{random_text(size, 99)[:size]}{delimiter}"
            for size in (399, 400, 401)
            for delimiter in "<>"
        ),
        *(
            f"{random_text(i, 9)} {passage[i : 900 - 3 * i]} {random_text(-i, 9)}"
            for i in range(1, 40)
        ),
        random_text("halves", 99)[:250],
        random_text("halves", 99)[250:500],
        random_text("halves", 99)[:500],
        f"{random_text('inside', 70)} and again {random_text('inside', 70)}",
        random_text("left", 99)[:400] + random_text("right", 99)[:400],
        "!" + random_text("left", 99)[:400] + "!" + random_text("right", 99)[:400],
        "z" * 400,
        "y" * 401,
        "ab" * 3000,
        "é" * 300 + "語" * 200,
        long_text,
        long_text[65_000:66_000]
        + "|"
        + long_text[130_900:131_400]
        + "|"
        + long_text[-400:],
    ]
    rows = [*enumerate(texts), *edge_case_documents()]
    assert_matches_brute_force(with_extra_columns(make_df(spark, rows)), rows, 400)


@pytest.mark.parametrize(("length", "gap"), [(1, None), (13, 7), (24, 2), (57, 9)])
def test_small_alphabet_texts_match_brute_force(spark, length, gap):
    rng = random.Random(length)
    source_text = "".join(rng.choices("ab", k=1500))

    def sample_fragment():
        start = rng.randrange(len(source_text))
        return source_text[
            start : start + rng.randint(length // 2, 2 * length)
        ] + rng.choice(["", "a", "bb", "c"])

    rows = [
        (doc_id, "".join(sample_fragment() for _ in range(rng.randrange(5))))
        for doc_id in range(60)
    ] + [(60, "d")]
    assert_matches_brute_force(make_df(spark, rows), rows, length, gap)


def test_periodic_text_yields_few_suffixes_and_matches_brute_force(spark):
    rng = random.Random(1)

    def make_periodic_text():
        return rng.choice(
            ["a", "ab", "aab", "word ", random_text(rng.random(), 1)]
        ) * rng.choice([3, 20, 60, 2000])

    rows = [
        (doc_id, "".join(make_periodic_text() for _ in range(6)))
        for doc_id in range(40)
    ] + [(40, "q" * 200_000 + "end")]
    batch = pa.record_batch(
        {
            "row": [doc_id for doc_id, _ in rows],
            "text": [text.encode() for _, text in rows],
        }
    )
    assert (
        sum(map(len, SuffixSample(50, 10).suffixes(iter([batch]))))
        < sum(len(text) for _, text in rows) / 50
    )
    assert_matches_brute_force(make_df(spark, rows), rows, 50)


def test_offsets_double_and_stay_in_bounds():
    assert SuffixSample(400, 80).offsets == [80, 160]
    assert SuffixSample(400, 16).offsets == [16, 32, 64, 128, 129]


def test_rejects_gap_larger_than_half_the_length(spark):
    with pytest.raises(ValueError, match="half"):
        repeats.find_repeats(make_df(spark, []), 400, gap=201)


def test_removing_repeats_preserves_valid_utf8_and_columns(spark):
    shared = random_text("shared", 12)
    rows = [
        (1, f"one é{shared}é!"),
        (2, f"two ũ{shared}è?"),
        (3, f"{shared}\n"),
        (4, None),
        (5, " "),
        (None, "alone"),
    ]
    docs_df = with_extra_columns(make_df(spark, rows))
    cleaned_df = repeats.remove_repeated_spans(docs_df, 40)
    assert cleaned_df.columns == docs_df.columns
    expected = [(1, "one !"), (2, "two ?"), (4, None), (5, " "), (None, "alone")]
    assert to_multiset(
        cleaned_df.select("doc_id", "text", "spans", "kept")
    ) == to_multiset((*row, "spans", "kept") for row in expected)


def test_query_matches_brute_force(spark, sample):
    docs = table_rows(sample, "documents")
    expected = []
    for doc, (spans, remaining_bytes) in zip(
        docs, brute_force([doc["text"] for doc in docs], 400)
    ):
        n_bytes = len((doc["text"] or "").encode())
        expected.append(
            (
                doc["doc_id"],
                n_bytes,
                n_bytes - len(remaining_bytes),
                len(spans),
                hashlib.sha256(remaining_bytes).hexdigest(),
            )
        )
    assert to_multiset(queries.repeated_passages(spark, sample)) == to_multiset(
        expected
    )
