"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The rank file is read on the driver and broadcast, so executors need neither the file nor network access.
Long texts are encoded in chunks, split only at boundaries the pre-tokenization pattern would also produce. Decoding
returns raw bytes because a token sequence may start or end mid-character. Neither operation requires a shuffle.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from registry_lake.llm.arrays import lengths_to_offsets
from registry_lake.llm.documents import sanitized_text, with_struct_fields
from registry_lake.llm.tasks import apply_arrow_udf, make_struct_array

# GPT-2 pre-tokenization pattern: contractions, letters, digits, other symbols, whitespace.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARACTERS = 1 << 15
# A PATTERN match never crosses from non-whitespace to whitespace, or from a letter or digit to punctuation.
_SAFE_SPLIT_PATTERN = re.compile(r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@、。，])")
_MATCH_ALL_PATTERN = r"(?s).+"


@lru_cache(maxsize=2)
def _load_encoding(rank_data: bytes, pattern: str) -> tiktoken.Encoding:
    fields = rank_data.split()
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in zip(fields[::2], fields[1::2])
    }
    return tiktoken.Encoding(
        "local", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )


def split_into_chunks(text: str, chunk_size: int = CHUNK_CHARACTERS) -> Iterator[str]:
    """Split text at the first safe boundary after every ``chunk_size`` characters, preserving its tokenization."""
    start = 0
    while boundary := _SAFE_SPLIT_PATTERN.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode(rank_data: bytes, texts: pa.Array) -> pa.ListArray:
    encoding = _load_encoding(rank_data, PATTERN)

    def encode_chunk(chunk: str) -> np.ndarray:
        if len(chunk) <= 8 * CHUNK_CHARACTERS:
            return encoding.encode_to_numpy(chunk, disallowed_special=())
        # tiktoken's regex engine overflows its stack on about a million consecutive whitespace characters.
        no_split_encoding = _load_encoding(rank_data, _MATCH_ALL_PATTERN)
        matches = regex.findall(PATTERN, chunk)
        return np.concatenate(
            [
                no_split_encoding.encode_to_numpy(match, disallowed_special=())
                for match in matches
            ]
        )

    ids = [
        np.concatenate(list(map(encode_chunk, split_into_chunks(text))))
        for text in texts.to_pylist()
    ]
    offsets = lengths_to_offsets(list(map(len, ids))).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32))


def _decode(rank_data: bytes, ids: pa.ListArray) -> pa.Array:
    encoding = _load_encoding(rank_data, PATTERN)

    def decode_row(row: pa.ListScalar) -> bytes | None:
        if not row.is_valid or row.values.null_count:
            return None
        chunks = np.split(
            row.values.to_numpy(), range(CHUNK_CHARACTERS, len(row), CHUNK_CHARACTERS)
        )
        try:
            return b"".join(encoding.decode_bytes(chunk.tolist()) for chunk in chunks)
        except (KeyError, OverflowError):
            return None

    return pa.array([decode_row(row) for row in ids], pa.binary())


class ByteBpe:
    """BPE tokenizer loaded from a file with one base64 token and its rank per line. It has no special tokens."""

    def __init__(self, spark: SparkSession, rank_file: str | Path):
        self._ranks = spark.sparkContext.broadcast(Path(rank_file).read_bytes())

    def encode(self, docs: DataFrame) -> DataFrame:
        """Add an ``ids`` column with the token ids of the full ``text``. Null or empty text yields an empty array."""
        ranks = self._ranks
        ids = apply_arrow_udf(
            docs.sparkSession,
            lambda texts: _encode(ranks.value, texts),
            sanitized_text(),
            "array<int>",
        )
        return docs.withColumn("ids", ids)

    def decode(self, df: DataFrame) -> DataFrame:
        """Decode ``ids`` into a binary ``decoded`` column, null if the array is null or has a null or unknown id."""
        ranks = self._ranks
        decoded = apply_arrow_udf(
            df.sparkSession, lambda ids: _decode(ranks.value, ids), col("ids"), "binary"
        )
        return df.withColumn("decoded", decoded)

    def round_trip(self, docs: DataFrame) -> DataFrame:
        """Like ``encode`` followed by ``decode``, but with one Python worker per task instead of two."""
        ranks = self._ranks

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = _encode(ranks.value, texts)
            return make_struct_array(ids=ids, decoded=_decode(ranks.value, ids))

        result_struct = apply_arrow_udf(
            docs.sparkSession,
            encode_and_decode,
            sanitized_text(),
            "ids array<int>, decoded binary",
        )
        return with_struct_fields(docs, result_struct, ["ids", "decoded"])
