"""Column expressions and sampling helpers shared by the document operators."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    pmod,
    xxhash64,
)

from registry_lake.storage.scratch import materialize

_SAMPLE_HASH_BUCKETS = 1 << 62


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by an empty string and invalid UTF-8 bytes by U+FFFD."""
    return make_valid_utf8(coalesce("text", lit(""))).alias("text")


def text_bytes() -> Column:
    """Return ``text`` cast to binary, treating null as empty."""
    return coalesce("text", lit("")).cast("binary").alias("text")


def row_key(id_column: str = "doc_id") -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return F.struct(
        col(id_column).cast("long").alias("id"), xxhash64("text").alias("digest")
    )


def with_struct_fields(
    df: DataFrame, struct: Column, fields: Sequence[str]
) -> DataFrame:
    """Add the given struct fields as top-level columns, evaluating the struct only once."""
    temp_col = f"_{uuid.uuid4().hex}"
    return (
        df.withColumn(temp_col, struct)
        .withColumns({name: col(temp_col)[name] for name in fields})
        .drop(temp_col)
    )


def bounded_sample(
    df: DataFrame, key: str, limit: int, row_count: int | None = None
) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of a unique key, so the result is independent of partitioning.

    Rows are pre-filtered to about twice the limit, which bounds the input to the single task that selects the sample.
    """
    row_count = df.count() if row_count is None else row_count
    bucket = pmod(xxhash64(key), lit(_SAMPLE_HASH_BUCKETS))
    fraction = min(1.0, (2 * limit + 100) / max(row_count, 1))
    return (
        df.filter(bucket < int(fraction * _SAMPLE_HASH_BUCKETS))
        .orderBy(bucket, key)
        .limit(limit)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_column: str, limit: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for a sample of at most ``limit`` ids labelled 0 or 1 in ``labels``.

    Null ids, other label values, and ids with conflicting labels are excluded.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col(label_column).isin(0, 1)
    )
    label_ranges = valid_labels.groupBy("doc_id").agg(
        F.min(label_column).alias("label"), F.max(label_column).alias("highest")
    )
    consistent_labels = label_ranges.filter("label = highest").select(
        "doc_id", col("label").cast("int")
    )
    sampled_labels = materialize(bounded_sample(consistent_labels, "doc_id", limit))
    return docs.select("doc_id", sanitized_text()).join(
        broadcast(sampled_labels), "doc_id"
    )
