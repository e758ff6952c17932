"""A split-block Bloom filter stored as a table, so it never has to fit in a single process's memory.

Each row is a block of eight 64-bit words. A key hashes to one block and sets one bit in each of its words, so
building the filter is an aggregation and probing it is a join. The filter uses about two bytes per key and has a
false positive rate of about 0.2%.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from registry_lake.functions.columns import all_of

BITS_PER_KEY = 14
_WORDS_PER_BLOCK = 8


def _block(key: Sequence[str], num_blocks: int) -> Column:
    return pmod(xxhash64(*key), lit(num_blocks))


def _bit_masks(key: Sequence[str]) -> dict[str, Column]:
    """Return the key's bit mask for each word. Each bit position comes from six bits of a second hash."""
    bit_hash = xxhash64(lit("bits"), *key)
    one = lit(1).cast("bigint")
    return {
        f"word_{word}": call_function(
            "shiftleft", one, shiftright(bit_hash, 6 * word).bitwiseAND(63).cast("int")
        )
        for word in range(_WORDS_PER_BLOCK)
    }


def build_bloom_filter(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a Bloom filter over the keys, which may contain duplicates. Every row stores the block count in ``blocks``."""
    num_keys = df.agg(approx_count_distinct(xxhash64(*key))).first()[0]
    num_blocks = math.ceil((num_keys + 1) * BITS_PER_KEY / (64 * _WORDS_PER_BLOCK))
    words = (bit_or(mask).alias(name) for name, mask in _bit_masks(key).items())
    return df.groupBy(_block(key, num_blocks).alias("block")).agg(
        *words, lit(num_blocks).alias("blocks")
    )


def probe_bloom_filter(keys: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Add a ``maybe_known`` flag to distinct keys. It is false only for keys that are definitely not in the filter."""
    first_block = bloom_filter.select("blocks").first()
    with_block = keys.withColumn(
        "block", _block(keys.columns, first_block.blocks if first_block else 1)
    )
    all_bits_set = all_of(
        col(name).bitwiseAND(mask) != 0
        for name, mask in _bit_masks(keys.columns).items()
    )
    with_words = with_block.join(bloom_filter, "block", "left")
    return with_words.select(
        *keys.columns, all_bits_set.eqNullSafe(True).alias("maybe_known")
    )
