"""Edit-distance self-join that finds all pairs of texts within two edits, in groups of any size.

Texts are deduplicated first and compared only within buckets. A small group is a single bucket. Oversized buckets
are split using the pigeonhole principle from Li et al., "Pass-Join" (2011): two edits leave one of three segments
unchanged, so matching texts share a segment at nearly the same position. After that segment is removed, the
remainders are still within two edits, so buckets that are still oversized can be split again.

A split is kept only if the comparisons it saves outweigh the cost of its rows. Texts that are all near-duplicates of
each other cannot be separated, so they are compared directly in a join that distributes them across many tasks.
"""

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    regexp_extract_all,
    reverse,
    sequence,
    sha2,
    substr,
    unhex,
    xxhash64,
    zip_with,
)

from registry_lake.operators import edits
from registry_lake.operators.dedup import union_by_name
from registry_lake.operators.skew import hot_keys, lookup_join, pair_join, salted_join
from registry_lake.storage.scratch import Scratch

# Pickle by value so the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(edits)

MAX_EDITS = 2
MAX_BUCKET_SIZE = 100
# Above this length, ``edits`` computes the same distances faster than Spark's ``levenshtein``.
_LONG_TEXT_LENGTH = 200
_ENTRY_COLUMNS = ("bucket", "group", "spelling", "text", "anchor")


def find_near_pairs(texts: DataFrame, bucket_size: int = MAX_BUCKET_SIZE) -> DataFrame:
    """Return the ``group``, ids (``id_a`` < ``id_b``) and edit ``distance`` of each pair within ``MAX_EDITS``.

    ``texts`` must have the columns ``group``, ``id`` and ``text``, and is scanned several times. ``bucket_size``
    only affects performance, not the result.
    """
    scratch = Scratch(texts.sparkSession)
    hashed = texts.withColumn("spelling", unhex(sha2("text", 256)))
    distinct_texts = hashed.groupBy("group", "spelling", "text").count()
    exact_matches = distinct_texts.filter("count > 1").select(
        "group", "spelling", "spelling", lit(0)
    )
    near_matches = _find_near_spellings(
        distinct_texts.drop("count"), bucket_size, scratch
    )
    pairs = scratch.save(near_matches.union(exact_matches))

    skewed_keys = hot_keys(hashed, ["group", "spelling"], paired=True)
    for side in "ab":
        id_lookup = hashed.select("group", "spelling", "id").toDF(
            "group", f"spelling_{side}", side
        )
        pairs = pair_join(id_lookup, pairs, ["group", f"spelling_{side}"], skewed_keys)
    unique_pairs = pairs.filter("spelling_a <> spelling_b OR a < b")
    return unique_pairs.select(
        "group",
        least("a", "b").alias("id_a"),
        greatest("a", "b").alias("id_b"),
        "distance",
    )


def _find_near_spellings(
    distinct_texts: DataFrame, bucket_size: int, scratch: Scratch
) -> DataFrame:
    # An anchor entry represents the shorter text of a pair and is segmented into its own thirds. Other entries
    # represent the longer text and use the segment boundaries of a text that is ``extra`` characters shorter.
    entries = scratch.save(
        distinct_texts.withColumns({"bucket": xxhash64("group"), "anchor": lit(True)})
    )
    is_oversized = col("size") > bucket_size
    is_long = F.length("text") > _LONG_TEXT_LENGTH
    entries, totals = scratch.save_counted(
        _with_bucket_stats(entries),
        crowded=count_if(is_oversized),
        long=count_if(is_long),
    )
    finalized = [entries.filter(~is_oversized)]
    has_long_texts = totals["long"] > 0
    if totals["crowded"]:
        children = _with_bucket_stats(_bucket_by_length(entries.filter(is_oversized)))
        is_oversized &= F.length("rest") - col("extra") >= 3
    while totals["crowded"]:
        entries, totals = scratch.save_counted(children, crowded=count_if(is_oversized))
        finalized.append(entries.filter(~is_oversized))
        if totals["crowded"]:
            unsplit, children = _split_buckets(
                entries.filter(is_oversized), bucket_size / 10, scratch
            )
            finalized.append(unsplit)

    buckets = union_by_name(entries.select(*_ENTRY_COLUMNS) for entries in finalized)
    matches = _compare_with_anchors(
        buckets, ~is_long, levenshtein("anchor_text", "text", MAX_EDITS)
    )
    if has_long_texts:
        distance_udf = arrow_udf(
            lambda left, right: edits.edit_distances(left, right, MAX_EDITS), "int"
        )
        matches = matches.union(
            _compare_with_anchors(
                buckets,
                is_long,
                distance_udf.asNondeterministic()("anchor_text", "text"),
            )
        )
    return matches.distinct()


def _with_bucket_stats(entries: DataFrame) -> DataFrame:
    """Add each bucket's ``size`` and ``anchors`` counts, dropping buckets with a single entry or no anchor."""
    stats = entries.groupBy("bucket").agg(
        count("*").alias("size"), count_if("anchor").alias("anchors")
    )
    return salted_join(
        entries.drop("size", "anchors"),
        stats.filter("size > 1 AND anchors > 0"),
        ["bucket"],
    )


def _split_buckets(
    parents: DataFrame, row_cost: float, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Split buckets where that lowers the estimated cost. Return the unsplit entries and the child bucket entries."""
    segments = _bucket_by_thirds(
        _strip_common_affixes(parents).withColumn("parent", col("bucket"))
    )
    children = scratch.save(
        _with_bucket_stats(
            scratch.save(segments.withColumn("unsplit_cost", expr("size * anchors")))
        )
    )
    costs = children.groupBy("parent", "unsplit_cost").agg(
        F.sum(col("anchors") + row_cost).alias("cost")
    )
    buckets_to_split = costs.filter("cost < unsplit_cost").select("parent")
    return (
        lookup_join(parents, buckets_to_split.toDF("bucket"), ["bucket"], "left_anti"),
        lookup_join(children, buckets_to_split, ["parent"], "left_semi"),
    )


def _bucket_by_length(entries: DataFrame) -> DataFrame:
    length_diff = col("extra")
    return (
        entries.withColumn(
            "extra", explode(sequence(lit(0), least(F.length("text"), lit(MAX_EDITS))))
        )
        .withColumns(
            {
                "bucket": xxhash64("bucket", F.length("text") - length_diff),
                "anchor": length_diff == 0,
            }
        )
        .withColumn("rest", col("text"))
    )


def _strip_common_affixes(entries: DataFrame) -> DataFrame:
    """Strip the prefix and suffix shared by a whole bucket, such as a common first name. Edit distances are unchanged."""

    def common_prefix_length(text: Column) -> Column:
        min_max_chars = (
            regexp_extract_all(agg_func(text), lit("(?s)."), 0)
            for agg_func in (F.min, F.max)
        )
        char_matches = zip_with(
            *min_max_chars, lambda left, right: left.eqNullSafe(right)
        )
        return array_position(array_append(char_matches, False), False).cast("int") - 1

    remainder = col("rest")
    max_affix_length = F.min(F.length(remainder) - col("extra"))
    prefix_len = least(common_prefix_length(remainder), max_affix_length)
    affixes = entries.groupBy("bucket").agg(
        prefix_len,
        least(prefix_len + common_prefix_length(reverse(remainder)), max_affix_length),
    )
    joined = lookup_join(
        entries, affixes.toDF("bucket", "head", "both_ends"), ["bucket"]
    )
    return joined.withColumn(
        "rest", expr("substr(rest, head + 1, length(rest) - both_ends)")
    ).drop("head", "both_ends")


def _bucket_by_thirds(entries: DataFrame) -> DataFrame:
    """Bucket each entry by its first segment, its last segment, and its middle segment at every possible offset.

    The middle segment matters only if the other two contain one edit each, so it shifts by at most one position.
    """
    remainder = col("rest")
    length_diff = col("extra")
    segment = col("part")
    shift = col("shift")
    length = F.length(remainder) - length_diff
    start, end = (
        floor(length * boundary / 3).cast("int") + shift
        for boundary in (segment, segment + 1)
    )
    segment_shifts = expr(
        "stack(5, 0, 0, 1, -1, 1, 0, 1, 1, 2, extra) AS (part, shift)"
    )
    return (
        entries.select("*", segment_shifts)
        .filter((segment != 1) | ((F.abs(length_diff - shift) <= 1) & (start >= 0)))
        .withColumns(
            {
                "bucket": xxhash64(
                    "bucket", segment, substr(remainder, start + 1, end - start)
                ),
                "anchor": col("anchor") & (shift == 0),
                "rest": concat(F.left(remainder, start), substr(remainder, end + 1)),
            }
        )
        .drop("part", "shift")
    )


def _compare_with_anchors(
    entries: DataFrame, anchor_filter: Column, distance: Column
) -> DataFrame:
    anchors = entries.filter(col("anchor") & anchor_filter).drop("anchor")
    anchors = anchors.withColumnsRenamed(
        {"spelling": "anchor_spelling", "text": "anchor_text"}
    )
    return (
        pair_join(entries, anchors, ["bucket", "group"])
        .filter("if(anchor, anchor_spelling < spelling, anchor_spelling <> spelling)")
        .select(
            "group",
            least("anchor_spelling", "spelling").alias("spelling_a"),
            greatest("anchor_spelling", "spelling").alias("spelling_b"),
            distance.alias("distance"),
        )
        .filter(col("distance").between(0, MAX_EDITS))
    )
