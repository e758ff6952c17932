"""Toxicity scoring with a weighted lexicon and Aho-Corasick matching on normalized text.

A single automaton matches terms and exception phrases on word boundaries in one pass. Matches inside an exception
phrase are ignored. The remaining weights are summed and divided by the square root of the text length, so a long
text needs more matches than a short one to reach the same score, while padding has limited effect. Scoring requires
no shuffle.

A lexicon can be defined manually, learned from labelled documents in any language, or seeded manually and then
refined and extended from labels.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    avg,
    coalesce,
    col,
    concat_ws,
    count_distinct,
    desc,
    exists,
    exp,
    explode,
    expr,
    least,
    lit,
    log,
    sqrt,
    try_divide,
    when,
)

from registry_lake.llm.documents import (
    sample_labelled_texts,
    sanitized_text,
    with_struct_fields,
)
from registry_lake.llm.folding import normalize_words
from registry_lake.llm.tasks import (
    Batches,
    apply_arrow_udf,
    map_batches,
    numbers,
    split_batches,
)
from registry_lake.storage.scratch import Scratch

# Smoothing constant added to every word count so that very short texts do not get an inflated density.
_EXTRA_WORDS = 25
# Minimum log-likelihood ratio, in nats, of a term's observed toxic rate against the base rate. This gives about one
# false positive per million words that are frequent enough to be tested.
_MIN_LOG_LIKELIHOOD_RATIO = 11.0
_MIN_EXCEPTION_DOCUMENTS = 3
_METRICS_TYPE = pa.struct({"density": pa.float64(), "terms": pa.list_(pa.string())})


def _normalize_and_pad(text: str) -> str:
    return " ".join(["", *normalize_words(text), ""])


@dataclass(frozen=True)
class Lexicon:
    """A lexicon of term ``weights`` and ``exceptions``, the phrases in which term matches are ignored.

    A text with no matches scores ``floor``. The score approaches 1 as ``gain`` times the term density increases.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()
    gain: float = 10.0
    floor: float = 0.0

    def __post_init__(self):
        if min([self.gain, *self.weights.values()]) < 0 or not 0 <= self.floor <= 1:
            raise ValueError(
                "Weights and gain may not be negative, and the floor lies between 0 and 1."
            )

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        entries = [(term, term) for term in sorted(self.weights, key=self.weights.get)]
        for phrase, term in [*entries, *((phrase, None) for phrase in self.exceptions)]:
            if (pattern := _normalize_and_pad(phrase)).strip():
                automaton.add_word(pattern, (len(pattern), term))
        automaton.make_automaton()
        return automaton

    def hits(self, padded_text: str) -> Iterator[tuple[str, int, int]]:
        """Yield ``(term, start, end)`` for each match that is not inside an exception phrase.

        The text must be normalized and space-padded. The offsets point to the spaces on either side of the term.
        """
        matches = self._automaton.iter(padded_text) if len(self._automaton) else ()
        sorted_matches = sorted(
            (end - length + 1, term is not None, end, term)
            for end, (length, term) in matches
        )
        exception_end = -1
        for start, is_term, end, term in sorted_matches:
            if not is_term:
                exception_end = max(exception_end, end)
            elif end > exception_end:
                yield term, start, end

    def measure(self, padded_text: str) -> tuple[float, list[str]]:
        """Return the weighted term density and the distinct matched terms of a normalized, space-padded text."""
        term_counts = Counter(term for term, _, _ in self.hits(padded_text))
        total_weight = sum(
            self.weights[term] * count for term, count in term_counts.items()
        )
        return total_weight / math.sqrt(
            padded_text.count(" ") - 1 + _EXTRA_WORDS
        ), sorted(term_counts)


def score(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score the ``text`` column, adding ``score`` (0 to 1), the matched ``terms`` and their ``density``.

    Null or empty text has no matches and scores the lexicon's floor. Duplicate rows get the same score.
    """
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                lexicon_bc.value.measure(_normalize_and_pad(text))
                for text in texts.to_pylist()
            ],
            _METRICS_TYPE,
        )

    metrics = apply_arrow_udf(
        docs.sparkSession,
        compute_metrics,
        sanitized_text(),
        "density double, terms array<string>",
    )
    with_metrics = with_struct_fields(docs, metrics, ["density", "terms"])
    return with_metrics.withColumn(
        "score", 1 - (1 - lexicon.floor) * exp(-lexicon.gain * col("density"))
    )


def _count_words(batches: Batches) -> Batches:
    for batch in split_batches(batches, "spaced", 8 << 20):
        counts_by_label = Counter(), Counter()
        for label, padded_text in zip(
            batch["label"].to_pylist(), batch["spaced"].to_pylist()
        ):
            counts_by_label[label].update(set(padded_text.split()))
        for label, counts in enumerate(counts_by_label):
            doc_counts = np.fromiter(counts.values(), np.int64)
            terms = pa.array(list(counts), pa.string())
            yield pa.record_batch(
                {
                    "term": terms,
                    "toxic": doc_counts * label,
                    "clean": doc_counts * (1 - label),
                }
            )


def _find_term_contexts(examples: DataFrame, terms: Sequence[str]) -> DataFrame:
    """Return the distinct contexts (previous and next word) of each term in each example."""
    lexicon_bc = examples.sparkSession.sparkContext.broadcast(
        Lexicon(dict.fromkeys(terms, 1.0))
    )

    def extract_contexts(batches: Batches) -> Batches:
        for batch in split_batches(batches, "spaced"):
            contexts = set()
            for doc_id, label, text in zip(*batch.to_pydict().values()):
                for term, start, end in lexicon_bc.value.hits(text):
                    prev_word = text[text.rfind(" ", 0, start) + 1 : start]
                    contexts.add(
                        (
                            doc_id,
                            label,
                            term,
                            prev_word,
                            text[end + 1 : text.find(" ", end + 1)],
                        )
                    )
            if contexts:
                yield pa.record_batch(
                    list(zip(*contexts)),
                    names=["doc_id", "label", "term", "before", "after"],
                )

    schema = "doc_id long, label long, term string, before string, after string"
    return map_batches(
        examples.select("doc_id", "label", "spaced"), extract_contexts, schema
    )


def _log_likelihood_ratio(base_rate: float) -> Column:
    """Return the log-likelihood ratio of the ``toxic`` and ``clean`` counts against ``base_rate``.

    The result is 0 unless the observed toxic rate exceeds the base rate.
    """
    toxic, clean = col("toxic"), col("clean")
    rate = try_divide(toxic, toxic + clean)
    ratio = toxic * log(rate / base_rate) + coalesce(
        clean * log((1 - rate) / (1 - base_rate)), lit(0)
    )
    return when(rate > base_rate, ratio).otherwise(0)


def _context_bigrams() -> Column:
    bigrams = (concat_ws(" ", "before", "term"), concat_ws(" ", "term", "after"))
    return array_remove(array(*bigrams), col("term"))


def _find_harmless_phrases(
    contexts: DataFrame, base_rate: float, limit: int
) -> list[str]:
    """Return the most frequent context bigrams whose toxic rate is at most one standard error above ``base_rate``."""
    doc_phrases = contexts.select(
        "doc_id", "label", explode(_context_bigrams()).alias("phrase")
    ).distinct()
    rates = doc_phrases.groupBy("phrase").agg(
        F.count("*").alias("documents"), avg("label").alias("rate")
    )
    max_rate = base_rate + sqrt(base_rate * (1 - base_rate) / col("documents"))
    harmless = rates.filter(
        (col("documents") >= _MIN_EXCEPTION_DOCUMENTS) & (col("rate") <= max_rate)
    )
    return [
        row.phrase for row in harmless.orderBy(desc("documents"), "phrase").take(limit)
    ]


def _estimate_term_weights(
    contexts: DataFrame,
    exceptions: Sequence[str],
    base_rate: float,
    priors: Mapping[str, float],
) -> dict[str, float]:
    """Return the smoothed precision of terms that remain significant after excluding exceptions and duplicates.

    Support is capped at the number of distinct contexts. Otherwise, duplicates of one toxic document would make all
    its rare words look toxic. Terms in ``priors`` skip the significance test: the prior weight counts as one
    observation, and the term is dropped only if the labels contradict it.
    """
    is_exception = exists(
        _context_bigrams(),
        lambda phrase: phrase.isin(
            [_normalize_and_pad(text).strip() for text in exceptions]
        ),
    )
    by_label = contexts.filter(~is_exception).groupBy("term", "label")
    support = by_label.agg(
        least(count_distinct("doc_id"), count_distinct("before", "after")).alias("uses")
    )
    counts = support.groupBy("term").agg(
        expr("sum(uses * label) AS toxic"), expr("sum(uses * (1 - label)) AS clean")
    )
    candidates = counts.filter(
        (_log_likelihood_ratio(base_rate) >= _MIN_LOG_LIKELIHOOD_RATIO)
        | col("term").isin(list(priors))
    )
    weights = dict(priors)
    for term, toxic, clean in candidates.collect():
        weights[term] = (toxic + priors.get(term, 0)) / (toxic + clean + 1)
        if weights[term] < min((1 + base_rate) / 2, priors.get(term, 1)):
            del weights[term]
    return dict(sorted(weights.items()))


def _calibrate_lexicon(lexicon: Lexicon, examples: DataFrame) -> Lexicon:
    """Return a copy of the lexicon with ``floor`` and ``gain`` fitted to the labels by maximum likelihood."""
    lexicon_bc = examples.sparkSession.sparkContext.broadcast(lexicon)

    def compute_densities(texts: pa.Array) -> pa.Array:
        return pa.array(
            [lexicon_bc.value.measure(text)[0] for text in texts.to_pylist()],
            pa.float64(),
        )

    with_density = examples.withColumn(
        "density",
        apply_arrow_udf(
            examples.sparkSession, compute_densities, col("spaced"), "double"
        ),
    )
    doc_densities = with_density.groupBy("doc_id", "label").agg(
        F.max("density").alias("density")
    )
    labels, density = numbers(doc_densities.toArrow(), "label", "density")
    floor = (labels[density == 0].sum() + 0.5) / ((density == 0).sum() + 5)

    def log_likelihood(gain: float) -> float:
        predicted = np.minimum(1 - (1 - floor) * np.exp(-gain * density), 0.99)
        return np.log(np.where(labels == 1, predicted, 1 - predicted)).sum().round(6)

    return replace(
        lexicon,
        floor=float(floor),
        gain=float(max(np.geomspace(0.5, 200, 60), key=log_likelihood)),
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: Sequence[str] = (),
    max_examples: int = 200_000,
    max_terms: int = 10_000,
    known_terms: Mapping[str, float] | None = None,
) -> Lexicon:
    """Learn terms, weights, additional exceptions and score calibration from ``labels`` (``doc_id``, ``toxic``).

    Trains on the full text of up to ``max_examples`` labelled ids, and learns up to ``max_terms`` terms and as many
    exception phrases. ``known_terms`` gives prior weights from 0 to 1. These terms are included even if they appear
    in no example, but the labels can override them. Null and conflicting labels are ignored. If either class is
    missing, the lexicon contains only the known terms and the given exceptions.
    """
    spark = docs.sparkSession
    priors = {
        _normalize_and_pad(term).strip(): weight
        for term, weight in (known_terms or {}).items()
    }

    def normalize_texts(texts: pa.Array) -> pa.Array:
        return pa.array(map(_normalize_and_pad, texts.to_pylist()), pa.string())

    padded_text = apply_arrow_udf(spark, normalize_texts, col("text"), "string").alias(
        "spaced"
    )
    with Scratch(spark) as scratch:
        normalized = sample_labelled_texts(docs, labels, "toxic", max_examples).select(
            "doc_id", "label", padded_text
        )
        examples, totals = scratch.save_counted(normalized, toxic=F.sum("label"))
        if not 0 < totals["toxic"] < totals["rows"]:
            return Lexicon(priors, tuple(exceptions))
        base_rate = totals["toxic"] / totals["rows"]
        by_term = map_batches(
            examples, _count_words, "term string, toxic long, clean long"
        ).groupBy("term")
        counts = (
            by_term.sum()
            .toDF("term", "toxic", "clean")
            .withColumn("evidence", _log_likelihood_ratio(base_rate))
        )
        # Require a minimum effect size. A very frequent word is significant even when barely above the base rate,
        # but no set of exceptions would make it a useful term.
        correlated = counts.filter(
            expr("toxic / (toxic + clean)") >= (1 + 3 * base_rate) / 4
        )
        candidates = correlated.filter(
            col("evidence") >= _MIN_LOG_LIKELIHOOD_RATIO / 2
        ).orderBy(desc("evidence"), "term")
        contexts = scratch.save(
            _find_term_contexts(
                examples, [*priors, *(row.term for row in candidates.take(max_terms))]
            )
        )
        all_exceptions = (
            *exceptions,
            *_find_harmless_phrases(contexts, base_rate, max_terms),
        )
        weights = _estimate_term_weights(contexts, all_exceptions, base_rate, priors)
        base_lexicon = Lexicon(weights)
        relevant_exceptions = tuple(
            phrase
            for phrase in all_exceptions
            if any(base_lexicon.hits(_normalize_and_pad(phrase)))
        )
        return _calibrate_lexicon(Lexicon(weights, relevant_exceptions), examples)
