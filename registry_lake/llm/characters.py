"""Conversion of text to code point arrays, and lookup tables for character classification."""

import re
import sys
import unicodedata
from collections.abc import Iterator, Sequence
from enum import IntEnum
from functools import cache

import numpy as np

from registry_lake.llm.arrays import lengths_to_offsets

BLOCK_CHARACTERS = 1 << 16
_WHITE_SPACE = re.compile(r"\s")


class Kind(IntEnum):
    """Character class. Values up to and including ``MARK`` are word characters."""

    LOWER = 0
    UPPER = 1
    IDEOGRAPH = 2
    MARK = 3
    DIGIT = 4
    CURRENCY = 5
    PUNCTUATION = 6
    SYMBOL = 7
    SPACE = 8


# Maps Unicode general categories to kinds. Uncased letters count as lowercase, and unlisted categories as symbols.
_CATEGORIES = {
    "Ll": Kind.LOWER,
    "Lm": Kind.LOWER,
    "Lo": Kind.LOWER,
    "Lt": Kind.UPPER,
    "Lu": Kind.UPPER,
    "Mc": Kind.MARK,
    "Mn": Kind.MARK,
    "Nd": Kind.DIGIT,
    "Sc": Kind.CURRENCY,
    "Zl": Kind.SPACE,
    "Zp": Kind.SPACE,
    "Zs": Kind.SPACE,
}
# Punctuation commonly found in prose.
_PROSE_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿、。，"
# Kana and Han, which are written without spaces between words.
_IDEOGRAPH_RANGES = ((0x3040, 0x3100), (0x3400, 0xA000), (0x20000, 0x32400))


@cache
def kinds() -> np.ndarray:
    """Return a lookup table mapping each code point to its ``Kind``."""
    kind_by_category = {name: int(kind) for name, kind in _CATEGORIES.items()}
    default_kind = int(Kind.SYMBOL)
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    table = np.fromiter(
        (kind_by_category.get(category, default_kind) for category in categories),
        np.uint8,
    )
    table[list(map(ord, _PROSE_PUNCTUATION))] = Kind.PUNCTUATION
    table[list(map(ord, "\t\n\v\f\r"))] = Kind.SPACE
    for start, end in _IDEOGRAPH_RANGES:
        table[start:end][table[start:end] == Kind.LOWER] = Kind.IDEOGRAPH
    return table


@cache
def lower_case() -> np.ndarray:
    """Return a lookup table mapping each code point to its lowercase form."""
    table = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    upper_code_points = np.flatnonzero(kinds() == Kind.UPPER)
    table[upper_code_points] = [
        ord(chr(code_point).lower()[0]) for code_point in upper_code_points
    ]
    return table


def blocks(texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield blocks of code points sized to fit the CPU cache, with the source text index of each code point.

    A newline is prepended to every text. Each block starts and ends with whitespace, so words are never split, and
    consecutive blocks overlap by one character.
    """
    joined = "\n".join(["", *texts, ""])
    offsets = lengths_to_offsets([len(text) + 1 for text in texts])
    offsets[-1] += 1
    text_indices = np.arange(len(texts), dtype=np.uint32)
    start = 0
    while start < len(joined) - 1:
        boundary = _WHITE_SPACE.search(joined, start + BLOCK_CHARACTERS)
        end = boundary.end() if boundary else len(joined)
        code_points = np.frombuffer(joined[start:end].encode("utf-32-le"), np.uint32)
        yield code_points, np.repeat(
            text_indices, np.diff(np.clip(offsets, start, end))
        )
        start = end - 1
