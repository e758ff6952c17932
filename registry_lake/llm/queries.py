"""Queries that run each corpus operator over its full input table in a dataset."""

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, lower, lpad, sha2, size

from registry_lake.llm import (
    decontamination,
    insults,
    language,
    quality,
    quality_classifier,
    repeats,
    simhash,
    token_store,
    toxicity,
    url_filter,
    vector_dedup,
)
from registry_lake.llm.byte_bpe import ByteBpe
from registry_lake.llm.documents import text_bytes
from registry_lake.llm.tables import (
    BYTE_RANKS,
    WORD_TOKENIZER,
    held_out,
    read_table,
    tokenizer_file,
)
from registry_lake.llm.tasks import apply_arrow_udf
from registry_lake.llm.url_filter import ALLOW, BLOCK, Rule
from registry_lake.storage.results import resolve_output_folder

END_ID = 1
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write token ids to a new ORC store, then read back each document's offset, token count and checksum."""

    def compute_checksums(token_ids: pa.ListArray) -> pa.Array:
        return pa.array(
            [zlib.crc32(row.values.to_numpy().astype("<u4")) for row in token_ids],
            pa.int64(),
        )

    path = resolve_output_folder(spark, output_dir, "token-store")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_tokens(
        docs, path, tokenizer_file(WORD_TOKENIZER, tokenizer_dir), END_ID
    )
    checksum = apply_arrow_udf(spark, compute_checksums, col("ids"), "long").alias(
        "ids_crc32"
    )
    return token_store.read_tokens(spark, path).select(
        "doc_id", "start", "n_tokens", checksum
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings linked by a cosine similarity of at least 0.95, and flag one per cluster to keep."""
    return vector_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using the seed lexicon, adjusted and extended with the training labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    train_labels = labels.filter(~held_out())
    lexicon = toxicity.learn_lexicon(
        docs, train_labels, insults.HARMLESS_PHRASES, known_terms=insults.WEIGHTS
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return toxicity.score(docs, lexicon).select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "terms"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by the SimHash of their 4-word shingles, linking those within a Hamming distance of 4."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to its host's propagated trust and distrust scores."""
    classified_pages = url_filter.classify_pages(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified_pages.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all spans covered by a repeated 400-byte substring, and summarize removed and kept text per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    num_bytes = length(text_bytes()).cast("long")
    return repeats.remove_spans(repeats.find_repeats(docs)).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, using ``source`` as the host and ``lang`` as the site section."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    classifier = quality_classifier.train(docs, labels.filter(~held_out()))
    return quality.score(docs, classifier, col("source"), col("lang")).select(
        "doc_id",
        (col("score") >= QUALITY_THRESHOLD).alias("kept"),
        "score",
        "evidence",
        "host_quality",
        "path_quality",
        held_out().alias("held_out"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_table(spark, data_dir, "documents")
    predictions = language.identify_language(
        docs, language.train(docs.filter(~held_out()))
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score", "fit"
    )


def byte_bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning the token count and SHA-256 digests of the ids and decoded text."""
    codec = ByteBpe(spark, tokenizer_file(BYTE_RANKS, tokenizer_dir))
    return codec.round_trip(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the benchmark items found in each document, verbatim or with substituted numbers, names and units."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.flag_contaminated(
        docs, read_table(spark, data_dir, "benchmark")
    ).drop("text")
