"""Language identification using multinomial naive Bayes over hashed character n-grams.

Features are the character 1- to 4-grams of each lowercased word, with both word boundaries counted as characters.
Per-language counts are computed in each partition and then summed by Spark. The resulting log-probability matrix
(1 MB per language) is broadcast, and scoring multiplies a sparse batch of documents by it without a shuffle.

The posterior only compares known languages, so it is close to 1 even for a long text in an unknown language. The
``fit`` metric therefore compares the predicted language with a uniform baseline over the hash buckets.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from registry_lake.errors import RegistryError
from registry_lake.llm import characters
from registry_lake.llm.arrays import run_starts
from registry_lake.llm.documents import sanitized_text, with_struct_fields
from registry_lake.llm.tasks import (
    Batches,
    apply_arrow_udf,
    map_batches,
    make_struct_array,
    split_batches,
)

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
# Slightly above the uniform baseline, because any text has a few hash collisions with known n-grams.
MIN_FIT = 0.5
_BUCKET_BITS = 18
_BUCKETS = 1 << _BUCKET_BITS
# 2^32 divided by the golden ratio, the standard constant for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters: alphabetically sorted languages, each with a log-prior and a row of n-gram log-probabilities.

    N-grams unseen in every language are stored as 0. Their per-language log-probability is in ``log_unseen``.
    """

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    log_unseen: np.ndarray


@cache
def _word_characters() -> np.ndarray:
    return np.where(
        characters.kinds() <= characters.Kind.MARK,
        characters.lower_case(),
        np.uint32(0),
    )


def _ngram_counts(
    texts: Sequence[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield chunks of the sparse text-by-bucket count matrix as (rows, columns, counts), sorted by row."""
    for code_points, rows in characters.blocks(texts):
        letters = _word_characters().take(code_points)
        in_word = letters != 0
        row_bits = rows << _BUCKET_BITS
        hashes = letters * _HASH_MULTIPLIER
        is_valid = in_word
        packed_keys = [(row_bits | hashes >> (32 - _BUCKET_BITS))[is_valid]]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes = (
                hashes[:-1] + letters[offset:] + np.uint32(offset << 24)
            ) * _HASH_MULTIPLIER
            is_valid = (
                in_word[:-1] | in_word[1:]
                if offset == 1
                else is_valid[:-1] & in_word[offset - 1 : -1]
            )
            packed_keys.append(
                (row_bits[:-offset] | hashes >> (32 - _BUCKET_BITS))[is_valid]
            )
        sorted_keys = np.sort(np.concatenate(packed_keys))
        starts = run_starts(sorted_keys)
        unique_keys = sorted_keys[starts]
        yield unique_keys >> _BUCKET_BITS, unique_keys & (_BUCKETS - 1), np.diff(
            starts, append=len(sorted_keys)
        )


def _count_partition_ngrams(batches: Batches) -> Batches:
    """Count n-grams per language in one partition. An extra final bucket stores the language's document count."""
    counts_by_language = defaultdict(partial(np.zeros, _BUCKETS + 1, np.int64))
    for batch in split_batches(batches, "text"):
        labels = batch["lang"].dictionary_encode()
        histograms = [
            counts_by_language[lang] for lang in labels.dictionary.to_pylist()
        ]
        label_ids = labels.indices.to_numpy()
        for histogram, doc_count in zip(histograms, np.bincount(label_ids)):
            histogram[_BUCKETS] += doc_count
        for rows, buckets, counts in _ngram_counts(batch["text"].to_pylist()):
            row_offsets = [*run_starts(rows), len(rows)]
            for start, end in zip(row_offsets, row_offsets[1:]):
                histograms[label_ids[rows[start]]][buckets[start:end]] += counts[
                    start:end
                ]
    for lang, histogram in counts_by_language.items():
        nonzero = np.flatnonzero(histogram)
        yield pa.record_batch(
            {
                "lang": pa.repeat(lang, len(nonzero)),
                "bucket": nonzero,
                "count": histogram[nonzero],
            }
        )


def _build_count_matrix(chunks: pa.Table, languages: Sequence[str]) -> np.ndarray:
    counts = np.zeros((len(languages), _BUCKETS + 1), np.float32)
    cells = chunks["cells"].combine_chunks()
    rows = np.repeat(
        list(map(languages.index, chunks["lang"].to_pylist())), cells.value_lengths()
    )
    counts[rows, cells.flatten().field("bucket")] = cells.flatten().field("count")
    return counts


def train(
    docs: DataFrame, smoothing: float = 0.1, max_languages: int = 256
) -> LanguageModel:
    """Train a model on the full ``text`` of every row with a non-null ``lang``.

    Returns an empty model if there are no such rows. To bound the model size, raises ``RegistryError`` if there are
    more than ``max_languages`` languages.
    """
    examples = docs.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text()
    )
    languages = tuple(
        sorted(
            row.lang
            for row in examples.select("lang").distinct().take(max_languages + 1)
        )
    )
    if len(languages) > max_languages:
        raise RegistryError(
            f"The examples have {len(languages)} languages or more; raise max_languages."
        )
    if not languages:
        return LanguageModel(
            (), np.empty(0), np.empty((0, _BUCKETS), np.float32), np.empty(0)
        )
    partition_counts = map_batches(
        examples, _count_partition_ngrams, "lang string, bucket long, count long"
    )
    total_counts = partition_counts.groupBy("lang", "bucket").agg(
        F.sum("count").cast("float").alias("count")
    )
    chunks = total_counts.groupBy("lang", expr("bucket DIV 256 AS piece")).agg(
        expr("collect_list(struct(int(bucket) AS bucket, count)) AS cells")
    )
    count_matrix = _build_count_matrix(chunks.toArrow(), languages)
    smoothed_counts = count_matrix[:, :_BUCKETS] + smoothing
    doc_counts = count_matrix[:, _BUCKETS].astype(np.float64)
    log_probs = np.log(smoothed_counts / smoothed_counts.sum(axis=1, keepdims=True))
    # Ignore n-grams unseen in every language; otherwise smoothing would make them favour the rarest language.
    is_seen = (log_probs > log_probs.min(axis=1, keepdims=True)).any(axis=0)
    return LanguageModel(
        languages,
        np.log(doc_counts / doc_counts.sum()),
        log_probs * is_seen,
        log_probs.min(axis=1),
    )


def _predict(model: LanguageModel, batch: pa.Array) -> pa.StructArray:
    texts = batch.to_pylist()
    if not model.languages:
        return make_struct_array(
            lang_pred=[UNDETERMINED] * len(texts),
            score=np.zeros(len(texts)),
            fit=np.zeros(len(texts)),
        )
    log_likelihoods, (num_ngrams, num_unseen) = np.zeros(
        (len(texts), len(model.languages))
    ), np.zeros((2, len(texts)))
    for rows, buckets, counts in _ngram_counts(texts):
        starts = run_starts(rows)
        columns = buckets.astype(np.intp)
        num_ngrams[rows[starts]] += np.add.reduceat(counts, starts)
        num_unseen[rows[starts]] += np.add.reduceat(
            counts * (model.log_probabilities[0][columns] == 0), starts
        )
        for lang_index, log_probs in enumerate(model.log_probabilities):
            log_likelihoods[rows[starts], lang_index] += np.add.reduceat(
                log_probs[columns] * counts, starts
            )
    log_joint = log_likelihoods + model.log_priors
    best_index = log_joint.argmax(axis=1)
    posterior = 1 / np.exp(log_joint - log_joint.max(axis=1, keepdims=True)).sum(axis=1)
    best_log_likelihood = (
        log_likelihoods[np.arange(len(texts)), best_index]
        + num_unseen * model.log_unseen[best_index]
    )
    fit = best_log_likelihood / np.maximum(num_ngrams, 1) + np.log(_BUCKETS)
    has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
    predictions = np.where(
        has_letter, np.array(model.languages, object)[best_index], UNDETERMINED
    )
    return make_struct_array(
        lang_pred=predictions,
        score=posterior * has_letter,
        fit=np.where(has_letter, fit, 0.0),
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` (the most likely language of ``text``), ``score`` (its posterior probability) and ``fit``.

    ``fit`` is the log-likelihood ratio of the predicted language to the uniform baseline, in nats per n-gram. It is
    near or below 0 for a script not seen in training.

    Null texts and texts without letters get ``und`` with a score and fit of 0, as do all texts if the model is empty.
    Ties are broken alphabetically. Duplicate rows get the same prediction.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred string, score double, fit double"
    prediction = apply_arrow_udf(
        docs.sparkSession,
        lambda texts: _predict(broadcast_model.value, texts),
        sanitized_text(),
        schema,
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score", "fit"])


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.65,
    languages: Sequence[str] | None = None,
    min_fit: float = MIN_FIT,
) -> DataFrame:
    """Return the original rows whose prediction meets ``min_score`` and ``min_fit`` and is in ``languages``, if set."""
    predictions = identify_language(
        docs.select(struct("*").alias("doc"), "text"), model
    )
    is_allowed = (
        col("lang_pred") != UNDETERMINED
        if languages is None
        else col("lang_pred").isin(*languages)
    )
    return predictions.filter(
        is_allowed & (col("score") >= min_score) & (col("fit") >= min_fit)
    ).select("doc.*")
