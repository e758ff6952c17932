"""Find pairs of texts with similar trigram sets using locality-sensitive hashing (LSH).

Texts share a bucket when they match on a band of MinHash values, as texts with equal sets always do. This is the
only step that can cause false negatives. A prefix filter prunes the oversized buckets caused by common wording,
a bitmap filter removes nearly all false positives, and the remaining pairs are scored by exact Jaccard similarity.
"""

import math

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    row_number,
    size,
    xxhash64,
)

from registry_lake.operators import minhash
from registry_lake.operators.skew import hot_keys, pair_join, salted_join
from registry_lake.storage.scratch import Scratch, materialize

# Pickle by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(minhash)

# False negative rate for a pair exactly at the threshold. It drops quickly as similarity increases.
MISS_RATE = 0.005
MAX_BUCKET_SIZE = 1_000
_PROBES_PER_BUCKET = 20
# Typical similarity between unrelated names.
_BACKGROUND_SIMILARITY = 0.15
_ENTRY_COLUMNS = ("id", "size", "low_bits", "high_bits")


def choose_lsh_params(text_count: int, threshold: float) -> tuple[int, int]:
    """Return the number of bands and the number of hashes per band.

    Band size grows with the number of texts, so that each text collides with only a few unrelated ones.
    """
    hashes_per_band = max(
        4, math.floor(math.log(max(text_count, 1), 1 / _BACKGROUND_SIMILARITY))
    )
    band_match_probability = min(threshold**hashes_per_band, 1 - MISS_RATE)
    return math.ceil(math.log(MISS_RATE, 1 - band_match_probability)), hashes_per_band


def find_similar_pairs(
    texts: DataFrame,
    text_count: int,
    threshold: float,
    max_bucket_size: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return ``text_a``, ``text_b`` and ``similarity`` once for each pair at or above the threshold.

    ``texts`` has up to ``text_count`` rows, each with a distinct ``text`` of at least three uppercase ASCII letters
    or digits. Buckets above roughly ``max_bucket_size`` texts are prefix-filtered, which does not affect the result.
    """
    signatures = materialize(
        _with_signatures(texts, choose_lsh_params(text_count, threshold))
    )
    entries = signatures.select(explode("buckets").alias("bucket"), *_ENTRY_COLUMNS)
    # Each differing bit implies a trigram that occurs in only one of the two texts.
    hamming_distance = expr(
        "bit_count(low_bits ^ other_low_bits) + bit_count(high_bits ^ other_high_bits)"
    )
    candidates = (
        _candidate_pairs(entries, signatures, threshold, max_bucket_size)
        .filter(
            hamming_distance
            <= _max_difference_ratio(threshold) * (col("size") + col("other_size"))
        )
        .filter(col("id") != col("other_id"))
        .select(
            least("id", "other_id").alias("id_a"),
            greatest("id", "other_id").alias("id_b"),
        )
        .distinct()
    )
    for side in "ab":
        trigram_sets = signatures.select(
            *(
                col(name).alias(f"{name}_{side}")
                for name in ("id", "text", "size", "trigrams")
            )
        )
        candidates = candidates.join(trigram_sets, f"id_{side}")
    intersection_size = size(array_intersect("trigrams_a", "trigrams_b"))
    similarity = intersection_size / (col("size_a") + col("size_b") - intersection_size)
    return candidates.filter(similarity >= threshold).select(
        "text_a", "text_b", similarity.alias("similarity")
    )


def _max_difference_ratio(threshold: float) -> float:
    """Return the maximum ratio of symmetric difference to combined size for similar sets, plus a rounding margin."""
    return (1 - threshold) / (1 + threshold) + 1e-9


def _with_signatures(texts: DataFrame, lsh_params: tuple[int, int]) -> DataFrame:
    """Return each text with an ``id``, its signatures and its trigram count (``size``)."""
    compute_signatures = minhash.signatures

    @arrow_udf(minhash.SCHEMA)
    def signature_udf(batch: pa.Array) -> pa.Array:
        return compute_signatures(batch, *lsh_params)

    signatures = texts.select("text", signature_udf("text").alias("signature")).select(
        "text", "signature.*"
    )
    return signatures.withColumns(
        {"id": monotonically_increasing_id(), "size": size("trigrams")}
    )


def _alias_as_other(entries: DataFrame) -> DataFrame:
    # Force a sort-merge join: Spark underestimates the number of exploded entries and might broadcast them.
    return entries.select(
        "bucket", *(col(name).alias(f"other_{name}") for name in _ENTRY_COLUMNS)
    ).hint("merge")


def _candidate_pairs(
    entries: DataFrame, signatures: DataFrame, threshold: float, max_bucket_size: int
) -> DataFrame:
    """Generate candidate pairs by self-joining on bucket, with prefix filtering for oversized buckets."""
    fraction = min(1.0, _PROBES_PER_BUCKET / max_bucket_size)
    sample_counts = (
        entries.select("bucket")
        .sample(fraction=fraction, seed=1)
        .groupBy("bucket")
        .count()
    )
    oversized_buckets, metrics = Scratch(entries.sparkSession).save_counted(
        sample_counts.filter(col("count") > max_bucket_size * fraction)
    )
    if not metrics["rows"]:
        return entries.join(_alias_as_other(entries), "bucket")
    hot = hot_keys(entries, ["bucket"])
    regular, oversized = (
        salted_join(entries, oversized_buckets, ["bucket"], how, hot)
        for how in ("left_anti", "left_semi")
    )
    return regular.join(_alias_as_other(regular), "bucket").union(
        _prefix_filter_candidates(oversized, signatures, threshold)
    )


def _prefix_filter_candidates(
    entries: DataFrame, signatures: DataFrame, threshold: float
) -> DataFrame:
    """Return the candidate pairs from oversized buckets that pass the prefix filter.

    With trigrams sorted by ascending frequency, two sets with similarity of at least t share a trigram within the
    first (1 - t) / (1 + t) of the smaller set and the first 1 - t of the larger (Xiao et al., "Efficient
    Similarity Joins for Near Duplicate Detection", 2008).
    """
    entries = materialize(entries)
    matched_signatures = signatures.join(entries, "id", "left_semi")
    trigrams = materialize(
        matched_signatures.select("id", explode("trigrams").alias("trigram"))
    )
    # There are only 36**3 possible trigrams, which bounds the size of the broadcast and of each window partition.
    frequencies = broadcast(trigrams.groupBy("trigram").count())
    text_window = Window.partitionBy("id")
    relative_rank = (
        row_number().over(text_window.orderBy("count", "trigram")) - 1
    ) / count("*").over(text_window)
    ranked = trigrams.join(frequencies, "trigram").withColumn("depth", relative_rank)
    prefixes = ranked.filter(
        col("depth") <= _max_difference_ratio(threshold) * (1 + threshold)
    ).join(entries, "id")
    prefix_index = materialize(
        prefixes.select(
            xxhash64("bucket", "trigram").alias("bucket"), *_ENTRY_COLUMNS, "depth"
        )
    )
    return pair_join(
        prefix_index.drop("depth"),
        _alias_as_other(
            prefix_index.filter(col("depth") <= _max_difference_ratio(threshold))
        ),
        ["bucket"],
    )
