"""Remove long duplicate substrings from a corpus using a suffix array built by prefix doubling.

1. Sample suffixes. A sparse suffix array is sufficient because ``suffix_sample`` selects the same suffixes in every
   occurrence of a repeat.
2. Rank each suffix by its leading bytes. Each step pairs its rank with the rank of the suffix at an increasing offset,
   sorts the pairs and reranks, doubling the compared prefix length. A suffix is discarded once its rank is unique,
   and doubling stops at the length threshold. See Manber and Myers, "Suffix Arrays" (1993), and, for discarding,
   Dementiev et al., "Better External Memory Suffix Array Construction" (2008).
3. Locate repeats from the suffixes that remain tied. An exact check within each rank group finds their byte
   boundaries by excluding substrings that extend beyond the shared text.

To handle skew, pairs are aggregated before sorting and Spark splits the joins that assign the new ranks, so even a
passage shared by a third of all documents does not end up in a single task. Bytes are compared by 64-bit hash, so an
incorrect result requires a hash collision within a rank group.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from registry_lake.llm.arrays import lengths_to_offsets, concat_ranges
from registry_lake.llm.documents import text_bytes
from registry_lake.llm.suffix_sample import SuffixSample, hash_ranges
from registry_lake.llm.tasks import Batches, apply_arrow_udf, map_batches, split_batches
from registry_lake.storage.scratch import Scratch, materialize

MIN_LENGTH = 400
_SPANS_TYPE = "array<struct<begin: long, end: long>>"
_RANGES_PER_BATCH = 1024
_MARKS_PER_SLICE = 1 << 16
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete a step's shuffle files once its result is written, without waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _rerank(suffixes: DataFrame, keys: DataFrame, scratch: Scratch) -> DataFrame:
    """Drop suffixes with a unique key and assign the rest a new ``rank`` in key order."""
    tied_keys = keys.groupBy(*keys.columns).count().filter("count > 1").drop("count")
    ranks = scratch.save(
        tied_keys.orderBy(*keys.columns).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    ranked = scratch.save(
        suffixes.join(ranks, keys.columns)
        .drop(*keys.columns)
        .withColumnRenamed("place", "rank")
    )
    scratch.keep_last(1)
    return ranked


def _find_tied_suffixes(
    texts: DataFrame, sample: SuffixSample, scratch: Scratch
) -> DataFrame:
    """Return the sampled suffixes that remain tied after prefix doubling, with their final ``rank``."""
    # Sampling twice is cheaper than materializing the sample, since most suffixes are unique in the first round.
    initial_ranks = map_batches(texts, sample.first_ranks, "rank long")
    suffixes = _rerank(
        map_batches(texts, sample.suffixes, sample.schema), initial_ranks, scratch
    )
    for step in range(len(sample.offsets)):
        right = suffixes.select(
            "row", col("position").alias("partner"), col("rank").alias("rank_ahead")
        )
        left = suffixes.withColumn("partner", col("position") + col(f"offset_{step}"))
        pairs = scratch.save(
            left.join(right, ["row", "partner"]).drop("partner", f"offset_{step}")
        )
        suffixes = _rerank(pairs, pairs.select("rank", "rank_ahead"), scratch)
    return suffixes


def _hash_substrings(batches: Batches, min_length: int) -> Batches:
    """Hash every ``min_length``-byte substring in each text's ``stretches``, emitting one row per substring."""
    for batch in split_batches(batches, "text"):
        texts = batch["text"].to_pylist()
        data = b"".join(texts)
        offsets = lengths_to_offsets(list(map(len, texts)))
        row_ids = batch["row"].to_numpy()
        range_to_doc = np.repeat(
            np.arange(len(texts)), batch["stretches"].value_lengths().to_numpy()
        )
        ranks, range_starts, counts, is_duplicate = (
            field.to_numpy(zero_copy_only=False)
            for field in batch["stretches"].flatten().flatten()
        )
        for chunk_start in range(0, len(range_to_doc), _RANGES_PER_BATCH):
            chunk = slice(chunk_start, chunk_start + _RANGES_PER_BATCH)
            range_idx = chunk_start + np.repeat(
                np.arange(len(counts[chunk])), counts[chunk]
            )
            starts = concat_ranges(range_starts[chunk], counts[chunk])
            doc_idx = range_to_doc[range_idx]
            yield pa.record_batch(
                {
                    "rank": ranks[range_idx],
                    "digest": hash_ranges(
                        data,
                        offsets[doc_idx] + starts,
                        offsets[doc_idx] + starts + min_length,
                    ),
                    "copied": is_duplicate[range_idx],
                    "row": row_ids[doc_idx],
                    "first": starts.astype(np.int32),
                }
            )


def _find_unique_substrings(
    ranges: DataFrame, texts: DataFrame, min_length: int, scratch: Scratch
) -> DataFrame:
    """Return the ``row`` and ``first`` byte offset of substrings that occur only once despite having a tied suffix.

    Identical ranges are checked once. A rank group is skipped if all its ranges are duplicates, as inside a repeat.
    """
    first_occurrence = F.min(struct("row", "first", "strings")).alias("place")
    deduplicated = ranges.groupBy("rank", "stretch").agg(
        first_occurrence, (count("*") > 1).alias("copied")
    )
    variants = scratch.save(deduplicated.select("rank", "place.*", "copied"))
    candidates = variants.join(
        scratch.save(variants.filter("NOT copied").select("rank").distinct()), "rank"
    )
    by_row = candidates.groupBy("row").agg(
        expr("collect_list(struct(rank, first, strings, copied)) AS stretches")
    )
    schema = "rank long, digest long, copied boolean, row long, first int"
    # Materialize first so the full-corpus shuffle is cleaned up before the substring shuffle starts.
    candidate_texts = scratch.save(texts.join(by_row, "row"), compression="zstd")
    substrings = map_batches(
        candidate_texts, partial(_hash_substrings, min_length=min_length), schema
    )
    substring_stats = substrings.groupBy("rank", "digest").agg(
        expr("count(*) > 1 OR any(copied) AS shared"),
        F.min("row").alias("row"),
        F.min("first").alias("first"),
    )
    return scratch.save(substring_stats.filter("NOT shared").select("row", "first"))


def _covered_spans(marks: pa.ListArray, min_length: int) -> pa.ListArray:
    """Merge runs of substrings, weighted +1 (included) or -1 (excluded), into maximal covered spans."""
    starts, counts, signs = (
        field.to_numpy().astype(np.int64) for field in marks.flatten().flatten()
    )
    # Put the document index in the high 32 bits so a single sweep-line pass handles all documents.
    starts += np.repeat(np.arange(len(marks)), marks.value_lengths().to_numpy()) << 32
    points, point_idx = np.unique(
        np.concatenate([starts, starts + counts]), return_inverse=True
    )
    covered_idx = np.flatnonzero(
        np.cumsum(np.bincount(point_idx, np.concatenate([signs, -signs]))) > 0
    )
    begins = points[covered_idx]
    ends = points[covered_idx + 1] - 1 + min_length
    gap_idx = np.flatnonzero(begins[1:] > ends[:-1])
    begins = np.concatenate([begins[:1], begins[gap_idx + 1]])
    ends = np.concatenate([ends[gap_idx], ends[-1:]])
    spans = pa.StructArray.from_arrays(
        [begins & 0xFFFFFFFF, ends & 0xFFFFFFFF], ["begin", "end"]
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(np.bincount(begins >> 32, minlength=len(marks))).astype(
            np.int32
        ),
        spans,
    )


def find_repeats(
    docs: DataFrame, min_length: int = MIN_LENGTH, gap: int | None = None
) -> DataFrame:
    """Add a ``spans`` column with the maximal byte ranges covered by duplicate ``min_length``-byte substrings.

    Each span is a half-open range from ``begin`` to ``end``. Duplicates may occur in the same text and may overlap,
    but never cross document boundaries. All occurrences are marked, including the first, so duplicate rows are marked
    in full. Null, empty and short texts have no spans. ``doc_id`` is ignored.

    ``gap`` is the maximum distance between sampled suffixes and the initial prefix length for doubling. It defaults
    to a fifth of ``min_length`` and affects only performance, not the result.
    """
    sample = SuffixSample(min_length, max(min_length // 5, 1) if gap is None else gap)
    if not 1 <= sample.gap <= (min_length + 1) // 2:
        raise ValueError(
            "min_length must be positive, and gap between 1 and half of it."
        )
    spark = docs.sparkSession
    indexed_docs = docs.drop("spans").select(
        monotonically_increasing_id().alias("row"), struct("*").alias("doc")
    )
    with _eager_shuffle_cleanup(spark), Scratch(spark) as scratch:
        # Materialize the row IDs so they cannot change if a lost task is recomputed.
        saved_docs = Scratch(spark).save(indexed_docs, compression="zstd")
        texts = (
            saved_docs.select("row", "doc.text")
            .select("row", text_bytes())
            .filter(length("text") >= min_length)
        )
        tied_suffixes = _find_tied_suffixes(texts, sample, scratch)
        ranges = tied_suffixes.filter("strings > 0").withColumn(
            "first", col("position") - col("lead")
        )
        exclusions = _find_unique_substrings(
            ranges, texts, min_length, scratch
        ).selectExpr("*", "1", "-1")
        marks = ranges.selectExpr("row", "first", "strings", "1 AS sign").union(
            exclusions
        )
        marks_by_row = marks.groupBy("row").agg(
            expr("collect_list(struct(first, strings, sign)) AS marks")
        )
        compute_spans = partial(_covered_spans, min_length=min_length)
        spans_col = apply_arrow_udf(
            spark, compute_spans, col("marks"), _SPANS_TYPE, _MARKS_PER_SLICE
        )
        spans = materialize(
            marks_by_row.select("row", spans_col.alias("spans")).filter(
                "size(spans) > 0"
            )
        )
    # Each partition's spans are much smaller than its texts, and a shuffle hash join avoids sorting the texts.
    joined = saved_docs.join(spans.hint("shuffle_hash"), "row", "left")
    return joined.select(
        "doc.*", coalesce("spans", array().cast(_SPANS_TYPE)).alias("spans")
    )


def _remove_spans_batch(rows: pa.StructArray, whole_characters: bool) -> pa.Array:
    def strip_spans(text: bytes, spans: list[dict]) -> bytes:
        begins = [0, *(span["end"] for span in spans)]
        ends = [*(span["begin"] for span in spans), len(text)]
        segments = [text[begin:end] for begin, end in zip(begins, ends)]
        if whole_characters and spans:
            segments = [
                segment.decode(errors="ignore").encode() for segment in segments
            ]
        return b"".join(segments)

    return pa.array(
        map(
            strip_spans, rows.field("text").to_pylist(), rows.field("spans").to_pylist()
        ),
        pa.binary(),
    )


def remove_spans(rows: DataFrame, whole_characters: bool = False) -> DataFrame:
    """Add a ``kept`` column with the bytes of ``text`` that fall outside ``spans``.

    If ``whole_characters`` is set, characters split by a span are removed entirely so the result is valid UTF-8.
    """
    func = partial(_remove_spans_batch, whole_characters=whole_characters)
    return rows.withColumn(
        "kept",
        apply_arrow_udf(
            rows.sparkSession, func, struct(text_bytes(), "spans"), "binary"
        ),
    )


def remove_repeated_spans(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Remove repeated spans from ``text``, returning the same columns as the input.

    Rows reduced to whitespace are dropped. Rows without repeats, including null and empty texts, are unchanged.
    """
    nested = docs.select(struct("*").withField("text", lit("")).alias("others"), "text")
    deduplicated = remove_spans(find_repeats(nested, min_length), whole_characters=True)
    is_unchanged = size("spans") == 0
    remaining_text = col("kept").cast("string")
    cleaned = col("others").withField(
        "text", when(is_unchanged, col("text")).otherwise(remaining_text)
    )
    return (
        deduplicated.filter(is_unchanged | remaining_text.rlike(r"\S"))
        .select(cleaned.alias("doc"))
        .select("doc.*")
    )
