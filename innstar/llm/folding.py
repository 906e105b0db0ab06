"""Normalize text to a canonical form so that obfuscated words match their plain spelling."""

import re
import unicodedata

from innstar.llm.workers import CharacterMap

# Cyrillic, Greek and Latin homoglyphs of each Latin letter, in either upper or lower case.
# "l" maps to "i" because "1" and "I" can represent either letter.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβ",
    "c": "с",
    "d": "ԁđ",
    "e": "еε",
    "g": "ɡ",
    "h": "нһ",
    "i": "іӏιılł",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "η",
    "o": "оοø",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}
# Leetspeak digits and symbols, mapped to the letters they represent within a word.
SUBSTITUTES = str.maketrans("01345789@$!", "oieastbgasi")

_LATIN = {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
_SUBSTITUTE_RUN = re.compile("[0-9@$!][0-9@$!]*")
# At a word boundary, treat these as punctuation or decoration rather than leetspeak.
_PUNCTUATION_RUN = re.compile("!|[@$]{3,}")
_DROPPED, _GAP = 0, ord(" ")


class TextNormalizer:
    """Normalizes case, accents, width, homoglyphs and leetspeak, and drops invisible characters."""

    def __init__(self):
        self._plain = CharacterMap(_normalize_character)

    def __call__(self, text: str) -> str:
        """Return the normalized words, separated and surrounded by single spaces."""
        code_points = self._plain(
            _SUBSTITUTE_RUN.sub(_decode_leetspeak, f" {text.casefold()} ")
        )
        code_points = code_points[code_points != _DROPPED]
        keep_mask = code_points != _GAP
        keep_mask[1:] |= code_points[:-1] != _GAP
        return " " + code_points[keep_mask].tobytes().decode("utf-32-le")


def _decode_leetspeak(run: re.Match) -> str:
    """Decode digits and symbols only next to a letter, so numbers and prices never become words."""
    adjacent_letters = (
        run.string[run.start() - 1].isalpha() + run.string[run.end()].isalpha()
    )
    if not adjacent_letters:
        return " "
    return (
        run[0] if adjacent_letters == 2 else _PUNCTUATION_RUN.sub(" ", run[0])
    ).translate(SUBSTITUTES)


def _normalize_character(character: str) -> int:
    category = unicodedata.category(character)
    if category == "Cf" or category.startswith("M"):
        return _DROPPED
    decomposed = unicodedata.normalize("NFKD", character).casefold()
    base_chars = [char for char in decomposed if char.isalnum()]
    if len(base_chars) == 1:
        return ord(_LATIN.get(base_chars[0], base_chars[0]).translate(SUBSTITUTES))
    return ord(character) if character.isalpha() else _GAP
