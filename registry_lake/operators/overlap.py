"""Find pairs of sets that share at least two items, without a self-join on the most frequent items.

Items are ranked by ascending frequency, and each set's prefix excludes its most frequent item. The rarest item
that two such sets share is in both prefixes, so joining on the prefixes misses no pair. A very frequent item,
such as one in a third of all sets, ranks last in each and generates no candidates. This is the prefix filter of
Chaudhuri, Ganti and Kaushik, "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from registry_lake.operators.skew import pair_join, salted_join
from registry_lake.storage.scratch import Scratch


def find_overlapping_sets(
    members: DataFrame, set_col: str, item_cols: Sequence[str]
) -> DataFrame:
    """Return one row per pair of sets that share at least two items.

    ``members`` must have one row per set and item. The result has the set ids ``holder_a`` < ``holder_b``,
    the set sizes ``size_a`` and ``size_b``, and the ``shared`` item count.
    """
    scratch = Scratch(members.sparkSession)
    members = members.select(col(set_col).alias("holder"), *item_cols)
    shared_items = members.groupBy(*item_cols).count().filter(col("count") > 1)
    ranks = scratch.save(
        shared_items.select(
            *item_cols, struct("count", monotonically_increasing_id()).alias("rank")
        )
    )
    ranked = scratch.save(
        salted_join(members, ranks, item_cols, "left").select("holder", "rank")
    )
    set_stats = ranked.groupBy("holder").agg(
        count("*").alias("size"), F.max("rank").alias("last")
    )
    shared_members = ranked.filter(col("rank").isNotNull())
    prefixes = scratch.save(
        salted_join(shared_members, set_stats, ["holder"]).filter(
            col("rank") < col("last")
        )
    )

    def alias_prefixes(suffix: str) -> DataFrame:
        return prefixes.withColumnsRenamed(
            {name: f"{name}_{suffix}" for name in ("holder", "size", "last")}
        )

    # The prefix join can miss only one shared item: the rarer of the two last items. Look it up in the other set.
    other_set = when(col("last_a") < col("last_b"), col("holder_b")).otherwise(
        col("holder_a")
    )
    pair_cols = ["holder_a", "holder_b", "size_a", "size_b"]
    return (
        pair_join(alias_prefixes("a"), alias_prefixes("b"), ["rank"])
        .filter(col("holder_a") < col("holder_b"))
        .groupBy(
            *pair_cols,
            other_set.alias("holder"),
            least("last_a", "last_b").alias("rank"),
        )
        .count()
        .join(shared_members.withColumn("found", lit(1)), ["holder", "rank"], "left")
        .select(*pair_cols, (col("count") + coalesce("found", lit(0))).alias("shared"))
        .filter(col("shared") >= 2)
    )
