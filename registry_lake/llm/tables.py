"""Corpus table schemas and readers, the holdout split, and tokenizer file paths."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from registry_lake.errors import RegistryError
from registry_lake.sources.datasets import table_path

TABLE_SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
}
WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema: at least the columns in ``TABLE_SCHEMAS``, possibly with wider types."""
    return spark.read.parquet(table_path(data_dir, name))


def held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout split excluded from training. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return a tokenizer file's path in ``directory``, which defaults to the TOKENIZER_DIR environment variable."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RegistryError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return Path(directory, name)
