"""Normalize obfuscated spellings so that words can be matched against a lexicon."""

import re
import string
import unicodedata

# Maps lowercase Cyrillic, Greek and other letters to the Latin letters that they or their uppercase forms resemble.
_HOMOGLYPHS = {
    **dict(zip("авекмнорстухѕіјһӏԁԛԝ", "abekmhopctyxsijhldqw")),
    **dict(zip("αβεζηικμνορτυχω", "abeznikmvoptuxw")),
    **dict(zip("ıɑɡɩ", "iagi")),
}
# Maps leetspeak digits and symbols to the letters they represent.
_LEETSPEAK_TABLE = str.maketrans("01345789@$", "oieastbgas")
_LEETSPEAK_PATTERN = re.compile(r"[0-9@$]+")


class _CharacterFoldingTable(dict):
    """A ``str.translate`` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, code_point: int) -> int | None:
        character = _HOMOGLYPHS.get(chr(code_point), chr(code_point))
        category = unicodedata.category(character)
        if category == "Cf":
            self[code_point] = None
        elif category[0] in "LMN":
            # "1" and "I" replace "l" as often as "i", so both letters are folded to "i".
            self[code_point] = ord("i" if character == "l" else character)
        else:
            self[code_point] = ord(" ")
        return self[code_point]


_FOLDING_TABLE = _CharacterFoldingTable()


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak before a letter and digits after one, leaving standalone numbers and trailing symbols as is."""
    if run.string[run.end() : run.end() + 1].isalpha():
        return run[0].translate(_LEETSPEAK_TABLE)
    if run.start() and run.string[run.start() - 1].isalpha():
        suffix = run[0].lstrip(string.digits)
        return run[0].removesuffix(suffix).translate(_LEETSPEAK_TABLE) + suffix
    return run[0]


def normalize_words(text: str) -> list[str]:
    """Split text into lowercase words, normalizing homoglyphs and leetspeak and removing invisible characters.

    Accents are preserved because in many languages they distinguish a harmless word from an offensive one.
    """
    lowercased = unicodedata.normalize("NFKC", text).lower()
    return (
        _LEETSPEAK_PATTERN.sub(_decode_leetspeak, lowercased)
        .translate(_FOLDING_TABLE)
        .split()
    )
