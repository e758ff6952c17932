"""Tests for SimHash near-duplicate detection against brute-force pairwise comparison."""

import random
import re
import string
from collections import Counter
from itertools import combinations, combinations_with_replacement

import pytest
import xxhash

from registry_lake.llm import queries, simhash
from registry_lake.operators.skew import ROWS_PER_TASK_SETTING
from tests.helpers import to_multiset, table_rows
from tests.llm.corpus import (
    with_extra_columns,
    components,
    make_df,
    min_component_ids,
    edge_case_documents,
    random_text,
)

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER_ASCII))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def near_pairs(fingerprints, max_distance):
    pairs = combinations(enumerate(fingerprints), 2)
    return [
        (i, j)
        for (i, left), (j, right) in pairs
        if ((left ^ right) % 2**64).bit_count() <= max_distance
    ]


def brute_force(rows):
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [reference_fingerprint(text) for _, text in rows]
    return list(
        zip(ids, fingerprints, min_component_ids(ids, near_pairs(fingerprints, 4)))
    )


@pytest.fixture(scope="module")
def rows():
    original = random_text("original", 600).split()
    edited = [
        " ".join([*original[:i], "EDIT", *original[i + 1 :]]) for i in range(0, 600, 20)
    ]
    texts = [
        *edited,
        *[random_text("copied", 50)] * 40,
        random_text("long", 60_000),
        "One Two",
        "one\ttwo",
        "É",
        "é",
    ]
    return [
        *enumerate(texts),
        *edge_case_documents(),
        (None, random_text("copied", 50)),
    ]


def test_edge_cases_match_brute_force(spark, as_if_large, rows):
    actual = simhash.find_near_duplicates(
        with_extra_columns(make_df(spark, rows))
    ).collect()
    assert to_multiset(
        (doc_id, fp % 2**64, component_id) for doc_id, fp, component_id in actual
    ) == to_multiset(brute_force(rows))
    assert len({row.component_id for row in actual if row.doc_id in range(30)}) < 10


def test_deduplication_keeps_one_row_per_component(spark, rows):
    docs_df = with_extra_columns(make_df(spark, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    roots = components(
        len(rows), near_pairs([reference_fingerprint(text) for _, text in rows], 4)
    )
    component_id_by_root = {
        root: component_id
        for root, (_, _, component_id) in zip(roots, brute_force(rows))
    }
    retained_indices = [
        rows.index((row.doc_id, row.text)) for row in deduplicated_df.collect()
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset((roots[i], rows[i][0]) for i in retained_indices) == to_multiset(
        component_id_by_root.items()
    )


@pytest.mark.parametrize(("distance", "block_size"), [(4, 512), (4, 2), (1, 3), (7, 4)])
def test_join_finds_all_pairs_within_hamming_distance(
    spark, settings, distance, block_size
):
    settings({ROWS_PER_TASK_SETTING: "9"} if block_size == 2 else {})
    rng, fingerprints = random.Random(distance), set()
    for i in range(400):
        base = rng.getrandbits(64)
        bit_positions = (
            range(64)
            if i % 8
            else rng.choice([range(12), range(52, 64), range(16, 28)])
        )
        for _ in range(1 if i % 8 else 6):
            flipped = rng.sample(bit_positions, distance + rng.randrange(2))
            fingerprints |= {
                base - 2**63,
                (base ^ sum(1 << bit for bit in flipped)) - 2**63,
            }
    fingerprints = sorted(fingerprints)
    roots = components(len(fingerprints), near_pairs(fingerprints, distance))
    actual_df = simhash.group_fingerprints(
        make_df(spark, zip(fingerprints), "fingerprint long"), distance, block_size
    )
    assert to_multiset(actual_df) == to_multiset(
        (fp, fingerprints[root])
        for fp, root in zip(fingerprints, roots)
        if fp != fingerprints[root]
    )


@pytest.mark.parametrize("distance", [0, 2, 4, 6])
def test_finds_pairs_for_every_distribution_of_bit_flips_across_segments(
    spark, distance
):
    varied_segments, exact_segment = simhash._segment_layout(distance)
    segments = [tuple(bits.tolist()) for bits in (*varied_segments, exact_segment)]
    rng = random.Random(distance)
    pairs = []
    assert sum(segments, ()) == tuple(range(64))
    for distribution in [*combinations_with_replacement(segments, distance)] * 20:
        flipped = [
            bit
            for bits, count in Counter(distribution).items()
            for bit in rng.sample(bits, count)
        ]
        base = rng.getrandbits(64)
        pairs.append(
            sorted([base - 2**63, (base ^ sum(1 << bit for bit in flipped)) - 2**63])
        )
    actual_df = simhash.group_fingerprints(
        make_df(spark, zip(sum(pairs, [])), "fingerprint long"), distance
    )
    assert to_multiset(actual_df) == to_multiset(
        (high, low) for low, high in pairs if low != high
    )


def test_query_matches_brute_force(spark, sample):
    expected = brute_force(
        [(doc["doc_id"], doc["text"]) for doc in table_rows(sample, "documents")]
    )
    assert to_multiset(queries.simhash_duplicates(spark, sample)) == to_multiset(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )
