"""Corpus preprocessing pipeline: language filtering, deduplication, decontamination and tokenization.

Each stage takes the session, the previous stage's output and the dataset directory. Its result is written as Parquet
to shared cluster storage and read back by the next stage. Every stage processes texts of any length without
truncation, returns no rows for empty input, and passes through all other columns regardless of their names.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size

from registry_lake.llm import decontamination, language, repeats, simhash
from registry_lake.llm.byte_bpe import ByteBpe
from registry_lake.llm.documents import text_bytes
from registry_lake.llm.tables import BYTE_RANKS, held_out, read_table, tokenizer_file
from registry_lake.storage.scratch import Scratch

log = logging.getLogger(__name__)

# Approximate size of a span of 50 short words.
MIN_REPEAT_BYTES = 250


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or whose language is unknown or ambiguous (including ties).

    Null and empty texts are dropped, and duplicate rows get the same result. Rows with a null ``lang`` are classified
    but excluded from training. If there is no training data, every document that contains a letter is kept.
    """
    model = language.train(docs.filter(~held_out()))
    if not model.languages:
        log.warning(
            "No document to learn from names its language, so only those without a letter are dropped."
        )
        return docs.filter(col("text").rlike(r"\p{L}"))
    return language.filter_by_language(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ``doc_id`` (nulls last) in each SimHash cluster.

    Duplicate rows are reduced to one. Null, empty and blank texts form a single cluster.
    """
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long spans that occur more than once, and drop documents that become empty as a result.

    Null, empty and short texts are unchanged. Long duplicate rows match each other in full, so all copies are
    dropped. ``doc_id`` is ignored, and ``n_chars`` is recomputed.
    """
    return repeats.remove_repeated_spans(docs, MIN_REPEAT_BYTES).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the dataset's benchmark.

    Null and empty documents are kept, and null and empty benchmark items match nothing. Matching uses only the
    text, not ``doc_id``.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``, the token count and a flag for a byte-exact round trip.

    All rows are kept, and null or empty texts produce no tokens. Existing ``ids``, ``n_tokens`` and ``round_trip``
    columns are overwritten, and an existing ``decoded`` column is dropped.
    """
    tokenizer = ByteBpe(spark, tokenizer_file(BYTE_RANKS))
    tokenized_df = tokenizer.round_trip(docs).withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "round_trip": col("decoded") == text_bytes(),
        }
    )
    return tokenized_df.drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on a dataset's documents.

    The first stage drops null and empty texts, and the second drops duplicate rows. ``doc_id``, ``lang`` and
    ``source`` may be null, and other columns are passed through. Empty input returns no rows.
    """
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir))
        scratch.keep_last(1)
    return docs
