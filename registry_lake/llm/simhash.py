"""Detect near-duplicate documents using 64-bit SimHash and a join on deletion-variant signatures.

Fingerprints within Hamming distance k are split into k // 2 + 1 segments, so at least one segment differs by at most
one bit. Such segments match either exactly or after replacing the differing bit with a wildcard. An equi-join on the
segments and their single-wildcard variants therefore finds every candidate pair, which is then verified by popcount.

If k is even, the last segment needs no variants: when all other segments differ by two bits, it must match exactly.
It can then be narrower and the others wider, which reduces false-positive candidates. See Qin et al., "GPH:
Similarity Search in Hamming Space" (2018).

Exact duplicates share a fingerprint and are searched once. Fingerprints with the same segment are grouped into
bounded-size blocks, so a hot segment is spread across tasks and the index grows only with the distinct segments.
Each task emits a spanning forest of its matches instead of every matching pair.
"""

import re
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    inline,
    lit,
    struct,
    xxhash64,
)

from registry_lake.llm.arrays import SpanningForest
from registry_lake.llm.documents import row_key, text_bytes
from registry_lake.llm.tasks import Batches, apply_arrow_udf, map_batches
from registry_lake.operators.components import connected_components
from registry_lake.operators.dedup import first_per_key
from registry_lake.operators.skew import hot_keys, lookup_join, pair_join
from registry_lake.storage.scratch import Scratch, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
_SIGNATURE_KEY = ("first", "wildcard", "variant")
_CHUNK_BYTES = 1 << 18
_WHITE_SPACE = re.compile(rb"\s")


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    votes, num_shingles, words, start = np.zeros(64, np.int64), 0, [], 0
    while start < len(text):
        separator = _WHITE_SPACE.search(text, start + _CHUNK_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        shingles = map(
            b" ".join, zip(*(words[offset:] for offset in range(shingle_words)))
        )
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
        votes += (
            np.unpackbits(hashes.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles, words, start = (
            num_shingles + len(hashes),
            words[len(hashes) :],
            end,
        )
    if not num_shingles:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(
        np.packbits(2 * votes > num_shingles, bitorder="little").tobytes(), "little"
    )


def add_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash ``fingerprint`` of ``text``: a long with the bits set in more than half of its shingle hashes.

    Text is split on ASCII whitespace and only A-Z is lowercased. Shingles, including duplicates, are space-joined and
    hashed with XXH64. A text with too few words forms a single shingle, and a text with no words has fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        fingerprints = np.array(
            [_compute_fingerprint(text, shingle_words) for text in texts.to_pylist()],
            np.uint64,
        )
        return pa.array(fingerprints.view(np.int64))

    return docs.withColumn(
        "fingerprint",
        apply_arrow_udf(docs.sparkSession, fingerprint_batch, text_bytes(), "long"),
    )


def _segment_layout(max_distance: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the bit positions of the wildcard segments and the exact-match segment, sized to minimize collisions."""
    bits = np.arange(64)
    num_wildcard_segments = (max_distance + 1) // 2
    if not num_wildcard_segments:
        return [], bits

    def estimate_collision_rate(split: int) -> float:
        return 2.0 ** (split - 64) + sum(
            (1 + len(seg)) / 2 ** len(seg)
            for seg in np.array_split(bits[:split], num_wildcard_segments)
        )

    split = (
        64
        if max_distance % 2
        else min(range(num_wildcard_segments, 64), key=estimate_collision_rate)
    )
    return np.array_split(bits[:split], num_wildcard_segments), bits[split:]


def _segments(max_distance: int) -> Column:
    """Return an expression that generates one row per segment with its first bit, variant count and bitmask."""
    wildcard_segments, exact_segment = _segment_layout(max_distance)
    structs = [
        struct(
            lit(int(bits[0])).alias("first"),
            lit(0 if bits is exact_segment else len(bits)).alias("variants"),
            lit(int(np.bitwise_or.reduce(1 << bits))).cast("long").alias("mask"),
        )
        for bits in (*wildcard_segments, exact_segment)
        if len(bits)
    ]
    return inline(array(*structs))


def _build_blocks(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Group distinct fingerprints into blocks by segment value, with the bitwise AND and OR of each block."""
    segment_key = ["first", "variants", "value"]
    segments = fingerprints.select("fingerprint", _segments(max_distance)).withColumn(
        "value", expr("fingerprint & mask")
    )
    block_counts = segments.groupBy(*segment_key).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    joined = lookup_join(
        segments, block_counts.filter("blocks > 1"), segment_key, "left"
    )
    return joined.groupBy(
        *segment_key,
        expr("pmod(xxhash64(fingerprint), coalesce(blocks, 1))").alias("block"),
    ).agg(
        collect_list("fingerprint").alias("members"),
        bit_and("fingerprint").alias("in_all"),
        bit_or("fingerprint").alias("in_any"),
    )


def _build_signatures(blocks: DataFrame, deleted_bit: int, prefix: str) -> DataFrame:
    """Generate each block's exact signature (wildcard -1) and a wildcard variant per bit equal to ``deleted_bit``.

    Segments that differ by one bit have a 0 and a 1 at that position, so each join side needs only half the variants.
    """
    exploded = blocks.selectExpr("*", "explode(sequence(-1, variants - 1)) AS wildcard")
    return exploded.filter(
        f"if(wildcard < 0, true, getbit(value, first + wildcard) = {deleted_bit})"
    ).select(
        "first",
        "wildcard",
        expr("if(wildcard < 0, value, value & ~shiftleft(1L, first + wildcard))").alias(
            "variant"
        ),
        *(
            col(name).alias(f"{prefix}_{name}")
            for name in ("block", "members", "in_all", "in_any")
        ),
    )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    forest = SpanningForest()
    for batch in batches:
        for left_block, right_block in zip(batch["a_members"], batch["b_members"]):
            left = left_block.values.to_numpy()
            right = right_block.values.to_numpy()
            left_idx, right_idx = np.nonzero(
                np.bitwise_count((left[:, None] ^ right).view(np.uint64))
                <= max_distance
            )
            is_distinct = left[left_idx] != right[right_idx]
            forest.add(left[left_idx[is_distinct]], right[right_idx[is_distinct]])
    yield pa.record_batch(list(forest.links()), names=["a", "b"])


def group_fingerprints(
    df: DataFrame, max_distance: int = MAX_DISTANCE, block_size: int = 512
) -> DataFrame:
    """Map each ``fingerprint`` to its ``group``, the minimum fingerprint in its connected component.

    Edges connect fingerprints within Hamming distance ``max_distance``. Each group's minimum has no output row.
    """
    with Scratch(df.sparkSession) as scratch:
        fingerprints = df.select("fingerprint").distinct()
        blocks, stats = scratch.save_counted(
            _build_blocks(fingerprints, max_distance, block_size),
            last_block=F.max("block"),
        )
        left = _build_signatures(blocks, 0, "a")
        right = _build_signatures(blocks, 1, "b")
        skewed_keys = hot_keys(
            left, _SIGNATURE_KEY, paired=True, row_count=stats["last_block"] + 1
        )
        block_pairs = pair_join(left, right, _SIGNATURE_KEY, skewed_keys)
        dedup_filter = "wildcard >= 0 OR a_block < b_block OR (a_block = b_block AND size(a_members) > 1)"
        distance_prefilter = f"bit_count((a_in_all & ~b_in_any) | (b_in_all & ~a_in_any)) <= {max_distance}"
        candidates = (
            block_pairs.filter(dedup_filter)
            .filter(distance_prefilter)
            .select("a_members", "b_members")
        )
        edges = map_batches(
            candidates,
            partial(_verify_candidates, max_distance=max_distance),
            "a long, b long",
        )
        return connected_components(edges).toDF("fingerprint", "group")


def _assign_groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    keyed_docs = add_fingerprints(
        docs.select(row_key().alias("key"), "text"), shingle_words
    )
    fingerprints = materialize(keyed_docs.drop("text"))
    joined = lookup_join(
        fingerprints,
        group_fingerprints(fingerprints, max_distance),
        ["fingerprint"],
        "left",
    )
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the minimum ``doc_id`` in its component).

    Null, empty and blank texts have fingerprint 0 and are matched like any other text. Duplicate rows are preserved.
    Rows with a null ID still belong to a component, but ``component_id`` is null only if all of its IDs are null.
    """
    grouped = _assign_groups(docs, shingle_words, max_distance).withColumn(
        "doc_id", col("key.id")
    )
    components = grouped.groupBy("group").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    labeled = lookup_join(
        grouped, components.filter("size > 1").drop("size"), ["group"], "left"
    )
    return labeled.select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one unmodified row per connected component, choosing the lowest ``doc_id``.

    Null IDs sort last. Ties between rows with the same ID, including duplicate rows, are broken by hash.
    """
    sort_key = struct(col("key.id").isNull().alias("unnamed"), "key")
    best_keys = (
        _assign_groups(docs, shingle_words, max_distance)
        .groupBy("group")
        .agg(F.min(sort_key).alias("best"))
    )
    # Cast the key to string so both sides have the same type and the join can reuse the deduplication shuffle.
    keyed_docs = docs.select(
        row_key().cast("string").alias("key"), struct("*").alias("doc")
    )
    deduplicated = first_per_key(
        keyed_docs, ["key"], [xxhash64(col("doc").dropFields("text").cast("string"))]
    )
    return deduplicated.join(
        best_keys.selectExpr("string(best.key) AS key"), "key", "left_semi"
    ).select("doc.*")
