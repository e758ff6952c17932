"""MinHash signatures of the trigram sets of a batch of texts, computed within a task.

Computing hundreds of hashes per trigram is much cheaper with NumPy than with Spark expressions. This module is
serialized to the executors with the tasks, so it imports nothing from the rest of the library.
"""

import numpy as np
import pyarrow as pa

SCHEMA = "trigrams array<int>, buckets array<bigint>, low_bits bigint, high_bits bigint"
_ALPHABET = np.frombuffer(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ", np.uint8)
_TRIGRAMS = len(_ALPHABET) ** 3


def signatures(texts: pa.Array, bands: int, hashes_per_band: int) -> pa.Array:
    """Return each text's distinct trigrams, MinHash bucket per band, and a 128-bit bitmap where each trigram sets one bit.

    Each text must have at least three characters and contain only uppercase ASCII letters and digits.
    """
    rng = np.random.RandomState(0)
    trigram_hashes = rng.randint(
        1 << 16, size=(_TRIGRAMS, bands * hashes_per_band), dtype=np.uint16
    )
    trigram_bits = np.packbits(np.eye(128, dtype=bool), axis=1).view(np.int64)[
        rng.randint(128, size=_TRIGRAMS)
    ]
    multipliers = rng.randint(1 << 62, size=(bands, hashes_per_band), dtype=np.int64)

    # Sort sets by descending size, so those with a trigram at a given position form a leading slice.
    trigrams, sizes = _trigram_sets(texts.to_pylist())
    sort_order = np.argsort(-sizes)
    offsets = (np.cumsum(sizes) - sizes)[sort_order]
    min_hashes = trigram_hashes[trigrams[offsets]]
    bitmaps = trigram_bits[trigrams[offsets]]
    for position, count in enumerate(len(sizes) - np.cumsum(np.bincount(sizes))):
        current_trigrams = trigrams[offsets[:count] + position]
        np.minimum(
            min_hashes[:count], trigram_hashes[current_trigrams], out=min_hashes[:count]
        )
        bitmaps[:count] |= trigram_bits[current_trigrams]

    input_order = np.argsort(sort_order)
    buckets = (
        min_hashes[input_order].reshape(-1, bands, hashes_per_band) * multipliers
    ).sum(axis=2)
    columns = [
        _to_list_array(trigrams, sizes),
        _to_list_array(buckets.ravel(), np.full(len(sizes), bands)),
        *bitmaps[input_order].T,
    ]
    return pa.StructArray.from_arrays(
        columns, ["trigrams", "buckets", "low_bits", "high_bits"]
    )


def _trigram_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct integer-encoded trigrams, and the trigram count per text."""
    base = len(_ALPHABET)
    char_codes = np.searchsorted(
        _ALPHABET, np.frombuffer("".join(texts).encode("ascii"), np.uint8)
    )
    text_ids = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    packed_keys = (
        (text_ids[:-2] * base + char_codes[:-2]) * base + char_codes[1:-1]
    ) * base + char_codes[2:]
    text_ids, trigrams = np.divmod(
        np.unique(packed_keys[text_ids[:-2] == text_ids[2:]]), _TRIGRAMS
    )
    return trigrams.astype(np.int32), np.bincount(text_ids)


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32), values
    )
