"""Detect benchmark contamination in documents, either verbatim or with substituted numbers, names and units.

Benchmark items and documents are converted to templates and split into token windows, which are joined on their hash.
Matches with the same offset between document position and item position form an alignment. Its slot mapping must be
consistent: a name or unit repeated in the item must always have the same replacement, and distinct values must stay
distinct. Numbers are unconstrained, since equal numbers in a question are often coincidental.

A size-bounded Bloom filter discards nearly all windows that match no item, so the corpus is scanned once with little
shuffling. The benchmark can be any size, and no group is larger than one item. Phrases common to many items are only
looked up for candidate pairs found through other windows, which avoids joining all those items to every document that
contains the phrase.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    least,
    lit,
    sort_array,
    struct,
)

from registry_lake.llm import templates
from registry_lake.llm.arrays import lengths_to_offsets
from registry_lake.llm.documents import row_key, sanitized_text
from registry_lake.llm.tasks import Batches, map_batches, numbers, split_batches
from registry_lake.llm.templates import Slot, Tokens
from registry_lake.operators.skew import lookup_join
from registry_lake.storage.scratch import BROADCAST_ROWS, Scratch, materialize

_WINDOW_SCHEMA = "key struct<id: long, digest: long>, literal boolean, hash long, place int, width int, size int, "
_WINDOW_SCHEMA += "slots array<long>"
_WINDOW_KEY = ["hash", "literal", "width"]
# A window shared by more items than this is a common phrase. This affects performance only, never the result.
_COMMON_PHRASE_ITEM_THRESHOLD = 8
_MAX_BLOOM_WORDS = 1 << 22
_SLICE_BYTES = 1 << 18


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for deciding whether a document contains a benchmark item.

    Each window has ``window`` tokens, of which at least ``min_words`` are not placeholders. A shorter item forms a
    single window, but items under ``shortest_item`` tokens are too generic to match. Matching windows must cover
    ``min_coverage`` of the item, or match ``min_quote`` of its tokens verbatim. At least a ``min_consistency``
    fraction of an alignment's distinct replacements must be conflict-free.
    """

    window: int = 8
    shortest_item: int = 5
    min_words: int = 3
    min_coverage: float = 0.6
    min_quote: int = 13
    min_consistency: float = 0.8

    def met_by(self, token_count: Column) -> Column:
        """Check whether the covered token count meets the thresholds, given the ``size`` and ``literal`` columns."""
        return (token_count / col("size") >= self.min_coverage) | (
            col("literal") & (token_count >= self.min_quote)
        )


def _bloom_positions(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Bloom filter word index and two-bit mask for each hash."""
    bit_masks = (np.uint64(1) << (hashes >> 58)) | (np.uint64(1) << (hashes >> 52 & 63))
    return (hashes & (num_words - 1)).view(np.int64), bit_masks


def _build_bloom_filter(windows: DataFrame, count: int) -> np.ndarray:
    num_words = min(1 << (4 * count).bit_length(), _MAX_BLOOM_WORDS)
    mask_sql = "shiftleft(1L, int(hash >>> 58)) | shiftleft(1L, int(hash >>> 52 & 63))"
    word_masks = windows.groupBy(expr(f"hash & {num_words - 1} AS word")).agg(
        expr(f"bit_or({mask_sql}) AS bits")
    )
    word_indices, bit_masks = numbers(word_masks.toArrow(), "word", "bits")
    bloom = np.zeros(num_words, np.int64)
    bloom[word_indices] = bit_masks
    return bloom.view(np.uint64)


def _window_columns(
    tokens: Tokens, starts: np.ndarray, width: int
) -> dict[str, np.ndarray | pa.Array]:
    """Build columns for each window's position, width, text length in tokens, and name and unit slot values."""
    text_bounds = np.searchsorted(
        tokens.rows, [tokens.rows[starts], tokens.rows[starts] + 1]
    )
    token_indices = starts[:, None] + np.arange(width)
    is_name_or_unit = tokens.slots[token_indices] >= Slot.NAME
    offsets = lengths_to_offsets(is_name_or_unit.sum(axis=1)).astype(np.int32)
    return {
        "place": (starts - text_bounds[0]).astype(np.int32),
        "width": np.full(len(starts), width, np.int32),
        "size": (text_bounds[1] - text_bounds[0]).astype(np.int32),
        "slots": pa.ListArray.from_arrays(
            offsets, tokens.values[token_indices][is_name_or_unit].view(np.int64)
        ),
    }


def _extract_windows(
    batches: Batches,
    widths: Sequence[int],
    min_words: int,
    bloom: Broadcast | None = None,
) -> Batches:
    """Yield the template and literal token windows of each text, applying the Bloom filter if one is given."""
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        raw_tokens = templates.tokenize(batch["text"].to_pylist())
        for is_literal, transform in (
            (False, templates.as_template),
            (True, templates.as_wording),
        ):
            tokens = transform(raw_tokens)
            for width, hashes in templates.window_hashes(tokens, widths):
                is_candidate = tokens.rows[: len(hashes)] == tokens.rows[width - 1 :]
                if bloom is not None:
                    word_indices, bit_masks = _bloom_positions(hashes, len(bloom.value))
                    is_candidate &= (
                        bloom.value.take(word_indices) & bit_masks == bit_masks
                    )
                starts = np.flatnonzero(is_candidate)
                word_counts = (
                    tokens.slots[starts[:, None] + np.arange(width)] == Slot.WORD
                ).sum(axis=1)
                if len(starts := starts[word_counts >= min_words]):
                    yield pa.record_batch(
                        {
                            "key": batch["key"].take(tokens.rows[starts]),
                            "literal": np.full(len(starts), is_literal),
                            "hash": hashes[starts].view(np.int64),
                            **_window_columns(tokens, starts, width),
                        }
                    )


def _flag_deferred_windows(
    index: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Flag an item's common phrases as ``deferred`` if their combined coverage cannot meet the criteria."""
    phrases = index.groupBy(*_WINDOW_KEY).agg(
        (count_distinct("item") > _COMMON_PHRASE_ITEM_THRESHOLD).alias("stock")
    )
    window_spec = Window.partitionBy("item", "literal", "stock")
    gap = col("item_place") - lag("item_place").over(window_spec.orderBy("item_place"))
    flagged = lookup_join(
        index, phrases.filter("stock"), _WINDOW_KEY, "left"
    ).withColumn("gain", least("width", gap))
    is_deferred = col("stock").isNotNull() & ~criteria.met_by(
        F.sum("gain").over(window_spec)
    )
    return flagged.select(*index.columns, is_deferred.alias("deferred"))


def _find_matching_windows(
    docs: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Join document windows to item windows, skipping document-item pairs that share only deferred windows."""
    items = benchmark.select(
        row_key("item_id").alias("key"), sanitized_text()
    ).distinct()
    extract = partial(_extract_windows, min_words=criteria.min_words)
    scratch = Scratch(docs.sparkSession)
    widths = range(min(criteria.shortest_item, criteria.window), criteria.window + 1)
    item_windows = map_batches(
        items, partial(extract, widths=widths), _WINDOW_SCHEMA
    ).filter(f"width = least(size, {criteria.window})")
    index = scratch.save(
        item_windows.withColumnsRenamed(
            {"key": "item", "place": "item_place", "slots": "item_slots"}
        )
    )
    index, index_stats = scratch.save_counted(
        _flag_deferred_windows(index, criteria),
        narrowest=F.min("width"),
        deferred=count_if("deferred"),
    )
    scratch.keep_last(1)
    bloom = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(index, index_stats["rows"])
    )
    widths = range(index_stats["narrowest"] or criteria.window, criteria.window + 1)
    texts = docs.select(row_key().alias("key"), sanitized_text())
    doc_windows = map_batches(
        texts, partial(extract, widths=widths, bloom=bloom), _WINDOW_SCHEMA
    ).drop("size")
    index = broadcast(index) if index_stats["rows"] <= BROADCAST_ROWS else index
    if not index_stats["deferred"]:
        return doc_windows.join(index, _WINDOW_KEY)
    doc_windows = scratch.save(doc_windows)
    matches = doc_windows.join(index.filter("NOT deferred"), _WINDOW_KEY)
    deferred = (
        matches.select("key", "item", "literal")
        .distinct()
        .join(index.filter("deferred"), ["item", "literal"])
    )
    return matches.unionByName(doc_windows.join(deferred, ["key", *_WINDOW_KEY]))


def _match_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    pair_keys = ["key", "item", "literal", "size"]
    alignments = (
        _find_matching_windows(docs, benchmark, criteria)
        .groupBy(*pair_keys, expr("place - item_place AS shift"))
        .agg(
            expr(
                "array_distinct(flatten(collect_set(sequence(item_place, item_place + width - 1)))) AS places"
            ),
            expr(
                "array_distinct(flatten(collect_set(arrays_zip(item_slots, slots)))) AS replacements"
            ),
        )
    )
    one_to_one_sql = "least(size(array_distinct(replacements.item_slots)), size(array_distinct(replacements.slots)))"
    consistent = alignments.filter(
        f"{one_to_one_sql} >= {criteria.min_consistency} * size(replacements)"
    )
    token_counts = (
        consistent.select(*pair_keys, explode("places"))
        .distinct()
        .groupBy(*pair_keys)
        .count()
    )
    matches = token_counts.filter(criteria.met_by(col("count"))).withColumn(
        "coverage", col("count") / col("size")
    )
    best_matches = matches.groupBy("key", "item").agg(
        F.max(struct("coverage", "literal")).alias("best")
    )
    return best_matches.select(
        "key",
        col("item.id").alias("item_id"),
        "best.coverage",
        expr("best.literal AS verbatim"),
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return matching ``doc_id`` and ``item_id`` pairs, with the item's ``coverage`` and a ``verbatim`` flag.

    ``benchmark`` must have ``item_id`` and ``text`` columns. Duplicate rows on either side produce a single pair.
    """
    matches = _match_benchmark_items(docs, benchmark, criteria)
    return materialize(
        matches.select(col("key.id").alias("doc_id"), "item_id", "coverage", "verbatim")
    )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Add ``contaminated``, the sorted ``item_ids`` found in each ``text``, and their maximum ``coverage``.

    Null and empty texts never match, as documents or as items, and an empty benchmark flags nothing. An item with a
    null id still flags the document but is omitted from ``item_ids``. Rows with a duplicate or null ``doc_id`` are
    each evaluated on their own text.
    """
    doc_matches = (
        _match_benchmark_items(docs, benchmark, criteria)
        .groupBy("key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
        )
    )
    keyed_docs = docs.drop("contaminated", "item_ids", "coverage").select(
        row_key().alias("key"), struct("*").alias("doc")
    )
    return keyed_docs.join(materialize(doc_matches), "key", "left").select(
        "doc.*",
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("coverage", lit(0.0)).alias("coverage"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    keyed_docs = docs.select(row_key().alias("key"), struct("*").alias("doc"))
    contaminated_keys = (
        _match_benchmark_items(docs, benchmark, criteria).select("key").distinct()
    )
    return lookup_join(
        keyed_docs, contaminated_keys, ["key"], "left_anti", salt_by=["key"]
    ).select("doc.*")
