"""Normalize obfuscated spellings used to evade word filters."""

import re
import unicodedata

# Cyrillic, Greek and phonetic letters that resemble a Latin letter in upper or lower case.
# ``l`` is normalized to ``i`` because ``1`` and ``I`` can substitute for either.
HOMOGLYPHS = {
    "a": "аαɑᴀ",
    "b": "вβʙ",
    "c": "сᴄ",
    "d": "ԁᴅ",
    "e": "еεᴇ",
    "g": "ɡɢ",
    "h": "нһΗʜ",
    "i": "lіιıɪӏʟ",
    "j": "јϳᴊ",
    "k": "кκᴋ",
    "m": "мΜᴍ",
    "n": "пηΝɴ",
    "o": "оοᴏ",
    "p": "рρᴘ",
    "q": "ԛ",
    "r": "гʀ",
    "s": "ѕꜱ",
    "t": "тτᴛ",
    "u": "υμᴜ",
    "v": "νѵᴠ",
    "w": "ԝωᴡ",
    "x": "хχ",
    "y": "уγΥʏ",
    "z": "ζᴢ",
}

# Leetspeak digits and symbols used in place of each letter.
SUBSTITUTIONS = {
    "a": "4@",
    "b": "8",
    "e": "3",
    "g": "9",
    "i": "1!|",
    "o": "0",
    "s": "5$",
    "t": "7",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_SUBSTITUTION_TABLE = {
    ord(char): letter for letter, chars in SUBSTITUTIONS.items() for char in chars
}
_SUBSTITUTION_SYMBOLS = "@$!|"
_SYMBOL_TO_SPACE = dict.fromkeys(map(ord, _SUBSTITUTION_SYMBOLS), " ")
_SUBSTITUTION_PATTERN = re.compile(f"[0-9{_SUBSTITUTION_SYMBOLS}]+")


class _LazyTranslationTable(dict):
    """A ``str.translate`` table that computes and caches each mapping on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category in ("Cf", "Mn", "Me"):
            folded = None
        elif category[0] in "LMN" or character in _SUBSTITUTION_SYMBOLS:
            lower = character.lower()[0]
            folded = _HOMOGLYPH_TO_LATIN.get(character) or _HOMOGLYPH_TO_LATIN.get(
                lower, lower
            )
        else:
            folded = " "
        self[code_point] = folded
        return folded


_TRANSLATION_TABLE = _LazyTranslationTable()


def fold(text: str) -> str:
    """Normalize ``text`` to canonical words separated by single spaces.

    Folds case, compatibility forms, homoglyphs and leetspeak within words, and strips invisible
    characters and stacked combining marks. Standalone numbers and accented letters are preserved.
    All other punctuation is treated as a word separator.
    """
    normalized = unicodedata.normalize("NFKC", text).translate(_TRANSLATION_TABLE)
    return " ".join(
        _SUBSTITUTION_PATTERN.sub(_decode_substitutions, normalized).split()
    )


def _decode_substitutions(run: re.Match) -> str:
    text, chars = run.string, run[0]
    follows_letter = text[run.start() - 1 : run.start()].isalpha()
    precedes_letter = text[run.end() : run.end() + 1].isalpha()
    # Treat ``!`` and ``|`` at the end of a word as punctuation.
    substitutes = chars if precedes_letter else chars.rstrip("!|")
    is_mid_word = follows_letter and precedes_letter
    is_decorative = (
        not is_mid_word
        and len(substitutes) > 2
        and not substitutes.strip(_SUBSTITUTION_SYMBOLS)
    )
    if is_decorative or not (follows_letter or precedes_letter):
        return chars.translate(_SYMBOL_TO_SPACE)
    return substitutes.translate(_SUBSTITUTION_TABLE)
