"""Normalize texts into templates by replacing numbers, names and units with typed placeholders.

"Ana walks 12 km" and "Tom Lee walks twenty five miles" both become "<name> walks <number> <unit>". Punctuation, spacing
and case are ignored except to identify names. Entire batches are processed as arrays of hashes.
"""

import unicodedata
from collections.abc import Iterator, Sequence
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np

from registry_lake.llm import characters
from registry_lake.llm.arrays import GOLDEN_RATIO_64, mix_hashes
from registry_lake.llm.characters import Kind


class Slot(IntEnum):
    """A token's type in a template: a literal word or a typed placeholder."""

    WORD = 0
    NUMBER = 1
    NAME = 2
    UNIT = 3


# English numerals.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, speed, currency, etc. Plurals ending in -s and currency symbols also match.
UNIT_WORDS = """
    mm cm m km millimeter centimeter meter kilometer millimetre centimetre metre kilometre inch inches ft foot feet
    yard mile mg g kg gram kilogram ton tonne oz ounce lb pound ml l liter litre cup pint gallon
    second minute hour day week month year mph kph cent dollar euro yen rupee usd eur degree percent %
""".split()
# Common English sentence starters that are not treated as names when capitalized.
OPENING_WORDS = """
    a after all an and are as at before but by calculate can do does each every find for from given he her his how i if
    in is it its of on she so suppose that the their then there these they this to we what when where which while who
    why with you
""".split()


class Tokens(NamedTuple):
    """Flattened tokens from multiple texts, as parallel arrays of text index, lowercase token hash and slot type."""

    rows: np.ndarray
    values: np.ndarray
    slots: np.ndarray


@cache
def _build_lookup_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build code point lookups for character class (1 letter, 2 digit, 3 standalone), initial slot type and hash."""
    kinds = characters.kinds()
    classes = np.zeros(len(kinds), np.uint8)
    slots = np.zeros(len(kinds), np.uint8)
    is_unit = (kinds == Kind.CURRENCY) | (np.arange(len(kinds)) == ord("%"))
    (
        classes[kinds <= Kind.MARK],
        classes[kinds == Kind.DIGIT],
        classes[is_unit | (kinds == Kind.IDEOGRAPH)],
    ) = (1, 2, 3)
    slots[kinds == Kind.DIGIT], slots[kinds == Kind.UPPER], slots[is_unit] = (
        Slot.NUMBER,
        Slot.NAME,
        Slot.UNIT,
    )
    return classes, slots, mix_hashes(characters.lower_case().astype(np.uint64))


def _tokenize_block(code_points: np.ndarray, row_indices: np.ndarray) -> Tokens:
    """Tokenize a block of code points, inferring each token's slot type from its first character."""
    class_table, slot_table, hash_table = _build_lookup_tables()
    classes = class_table.take(code_points)
    boundaries = np.flatnonzero((classes[1:] != classes[:-1]) | (classes[1:] == 3)) + 1
    boundaries = np.concatenate([[0], boundaries])
    char_offsets = np.arange(len(code_points)) - np.repeat(
        boundaries, np.diff(boundaries, append=len(code_points))
    )
    hashes = np.add.reduceat(
        mix_hashes(hash_table.take(code_points) + char_offsets.view(np.uint64)),
        boundaries,
    )
    is_token = classes[boundaries] != 0
    starts = boundaries[is_token]
    return Tokens(
        row_indices[starts], hashes[is_token], slot_table.take(code_points[starts])
    )


@cache
def _build_word_lookup() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted vocabulary hashes, their slot types and a membership mask of their 16-bit prefixes."""
    slot_by_word = {
        **{
            word + suffix: Slot.UNIT
            for word in UNIT_WORDS
            for suffix in ("", "s")
            if word.isalpha()
        },
        **dict.fromkeys(NUMBER_WORDS, Slot.NUMBER),
        **dict.fromkeys(OPENING_WORDS, Slot.WORD),
    }
    hashes = _tokenize_block(*next(characters.blocks(list(slot_by_word)))).values
    order = np.argsort(hashes)
    prefix_mask = np.zeros(1 << 16, bool)
    prefix_mask[hashes >> 48] = True
    return (
        hashes[order],
        np.array(list(slot_by_word.values()), np.uint8)[order],
        prefix_mask,
    )


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split texts into letter runs, digit runs, unit symbols and ideographs. Requires at least one text."""
    vocab_hashes, vocab_slots, prefix_mask = _build_word_lookup()
    token_blocks = []
    for block in characters.blocks(
        [unicodedata.normalize("NFKC", text) for text in texts]
    ):
        tokens = _tokenize_block(*block)
        candidate_idx = np.flatnonzero(
            prefix_mask.take((tokens.values >> 48).view(np.int64))
        )
        vocab_idx = np.searchsorted(vocab_hashes, tokens.values[candidate_idx]) % len(
            vocab_hashes
        )
        is_match = vocab_hashes[vocab_idx] == tokens.values[candidate_idx]
        tokens.slots[candidate_idx[is_match]] = vocab_slots[vocab_idx[is_match]]
        token_blocks.append(tokens)
    return Tokens(*map(np.concatenate, zip(*token_blocks)))


def as_template(tokens: Tokens) -> Tokens:
    """Merge adjacent placeholders of the same type, such as a first and last name or the parts of 1,200.50."""
    is_start = tokens.slots == Slot.WORD
    is_start[1:] |= (tokens.slots[1:] != tokens.slots[:-1]) | (
        tokens.rows[1:] != tokens.rows[:-1]
    )
    is_start[:1] = True
    starts = np.flatnonzero(is_start)
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(tokens.values)])
    return Tokens(
        tokens.rows[starts],
        np.diff(prefix_sums[np.append(starts, len(is_start))]),
        tokens.slots[starts],
    )


def as_wording(tokens: Tokens) -> Tokens:
    """Treat every token as a literal word, to match duplicates whose names go undetected after a change of case."""
    return tokens._replace(slots=np.zeros_like(tokens.slots))


def window_hashes(
    tokens: Tokens, widths: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with its sliding-window token hashes, including windows that cross text boundaries."""
    symbols = np.where(tokens.slots == Slot.WORD, tokens.values, tokens.slots)
    hashes = np.zeros(len(symbols) + 1, np.uint64)
    for width in range(1, max(widths) + 1):
        hashes = hashes[:-1]
        hashes += symbols[width - 1 :]
        hashes *= GOLDEN_RATIO_64
        if width in widths:
            yield width, mix_hashes(hashes)
