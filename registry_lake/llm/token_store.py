"""ORC storage for token IDs, supporting parallel corpus scans and single-document lookups in training jobs.

``<path>/tokens`` has one row per document, sorted by ascending ``doc_id`` within and across its files (shards).
ORC run-length encodes the integers and splits each file into stripes that tasks can read in parallel. File, stripe
and row group statistics, along with Bloom filters on ``doc_id``, let filters on that column skip most of the data.

``<path>/shards`` has one row per shard with its global token offset. It is written last, so a store without it is
incomplete. Only this small table goes through a window function; offsets within a shard are computed during the write.
"""

from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, xxhash64

from registry_lake.llm.documents import sanitized_text
from registry_lake.llm.tasks import Batches, map_batches, split_batches
from registry_lake.llm.word_encoder import shared_encoder
from registry_lake.storage.scratch import broadcast_if_small

_TOKENS_SCHEMA = "doc_id long, shard int, offset long, n_tokens long, ids array<int>"
_SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long, documents long, first_doc_id long, last_doc_id long"
_SLICE_BYTES = 6 << 20


def _encode_shard(batches: Batches, tokenizer_json: str, end_id: int) -> Batches:
    encoder = shared_encoder(tokenizer_json)
    tokens_written = 0
    for batch in split_batches(batches, "text", _SLICE_BYTES):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "shard": np.full(len(batch), TaskContext.get().partitionId(), np.int32),
                "offset": tokens_written + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.ListArray.from_arrays(offsets.astype(np.int32), ids),
            }
        )
        tokens_written += len(ids)
        # Arrow's memory pool would otherwise retain twice the memory the encoder uses.
        pa.default_memory_pool().release_unused()


def write_tokens(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | Path,
    end_id: int,
    stripe_bytes: int = 32 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Encode each ``text`` using a ``tokenizers`` JSON file, append ``end_id``, and write a new token store.

    Writes one shard per shuffle partition, with an index entry and Bloom filter per ``row_index_stride`` documents.
    Null and empty texts are stored as just ``end_id``. Null document IDs sort first, and rows with the same ID are
    all kept, ordered by text hash. Other columns are dropped. An existing store is never overwritten.
    """
    spark = docs.sparkSession
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )
    texts = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("digest")
    )
    sorted_texts = texts.repartitionByRange("doc_id", "digest").sortWithinPartitions(
        "doc_id", "digest"
    )
    encoded = map_batches(
        sorted_texts.select("doc_id", sanitized_text()),
        lambda batches: _encode_shard(batches, tokenizer_json.value, end_id),
        _TOKENS_SCHEMA,
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encoded.write.options(**orc_options).orc(f"{path}/tokens")

    by_shard = _read_stored_tokens(spark, path).groupBy("shard")
    shard_stats = by_shard.agg(
        F.sum("n_tokens").alias("shard_tokens"),
        count("*").alias("documents"),
        F.min("doc_id").alias("first_doc_id"),
        F.max("doc_id").alias("last_doc_id"),
    )
    shard_start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col(
        "shard_tokens"
    )
    shard_stats.withColumn("shard_start", shard_start).write.orc(f"{path}/shards")


def _read_stored_tokens(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each shard's global token offset, token count, document count and ``doc_id`` range."""
    return spark.read.schema(_SHARDS_SCHEMA).orc(f"{path}/shards")


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens`` and token ``ids``.

    Filters on ``doc_id`` are pushed down to the ORC reader, which uses its indexes and Bloom filters.
    """
    joined = _read_stored_tokens(spark, path).join(
        broadcast_if_small(read_shards(spark, path)), "shard"
    )
    return joined.select(
        "doc_id", (col("shard_start") + col("offset")).alias("start"), "n_tokens", "ids"
    )
