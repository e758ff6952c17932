"""Batch text encoding using a Hugging Face ``tokenizers`` definition file."""

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from registry_lake.llm.arrays import lengths_to_offsets

_MEMORY_BYTES = 64 << 20
_TEXTS_PER_CALL = 512
# Tokenizer steps that are safe to apply per word: context-independent normalisers and a split that drops whitespace.
_WORDWISE_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def _get_pipeline_steps(definition: dict, component: str, steps_key: str) -> list[dict]:
    step = definition.get(component)
    return step.get(steps_key, [step]) if step else []


def _is_wordwise(definition: dict) -> bool:
    """Return whether encoding each whitespace-separated word is known to give the same IDs as encoding the full text."""
    pre_tokenizers = _get_pipeline_steps(definition, "pre_tokenizer", "pretokenizers")
    return (
        all(
            step in _WORDWISE_NORMALIZERS
            for step in _get_pipeline_steps(definition, "normalizer", "normalizers")
        )
        and pre_tokenizers[:1] == [_WORD_SPLIT]
        and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
        and all(
            token["content"].split() == [token["content"]]
            for token in definition["added_tokens"]
        )
        and not definition["model"].get("dropout")
    )


class WordEncoder:
    """An encoder that produces the same token IDs as ``tokenizers``, without added special tokens, truncation or padding.

    The library spends most of its time normalising and splitting text. When the tokenizer allows it, each
    distinct word is therefore encoded once and stored in a size-bounded cache.
    """

    def __init__(self, definition: str):
        # Spark already runs a task on every core; the library's own threads would only compete with them.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._wordwise = _is_wordwise(json.loads(definition))
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs and their offsets: the start of each text, then the end of the last."""
        if not self._wordwise:
            ids = self._by_library(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids = self._remembered(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[
                lengths_to_offsets(words.value_lengths().to_numpy())
            ],
        )

    def _by_library(self, texts: pa.Array) -> pa.ListArray:
        chunks = [self._ids[:0]]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], self._ids.type)
            )
        return pa.concat_arrays(chunks)

    def _remembered(self, words: pa.Array) -> pa.ListArray:
        """Return token IDs for distinct words, encoding cache misses. If the cache is full, evict all other words."""
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        cached_ids = pa.concat_arrays([self._ids, self._by_library(new_words)])
        cached_words = pa.concat_arrays([self._words, new_words])
        ids = cached_ids.take(cache_indices)
        is_cache_full = cached_words.nbytes + cached_ids.nbytes > _MEMORY_BYTES
        self._words, self._ids = (
            (words, ids) if is_cache_full else (cached_words, cached_ids)
        )
        return ids


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> WordEncoder:
    """Return a cached encoder, reused by successive tasks in the same worker process."""
    return WordEncoder(definition)
