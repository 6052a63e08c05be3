"""Name normalization, so that case, accent and whitespace variants map to the same category."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII equivalents for letters and punctuation that have no Unicode decomposition.
ASCII_REPLACEMENTS = {
    "ß": "ss",
    "æ": "ae",
    "œ": "oe",
    "ø": "o",
    "ł": "l",
    "đ": "d",
    "þ": "th",
    "‘": "'",
    "’": "'",
    "“": '"',
    "”": '"',
    "–": "-",
    "—": "--",
}

COMBINING_MARKS = "".join(map(chr, range(0x0300, 0x0370)))


def _build_accent_map() -> dict[str, str]:
    """Map each accented lowercase Latin letter to the base letter of its NFD decomposition."""
    accent_map = {}
    for letter in map(chr, range(0x00C0, 0x1F00)):
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter and unicodedata.name(letter).startswith("LATIN SMALL"):
            accent_map[letter] = base
    return accent_map


_SINGLE_CHAR_REPLACEMENTS = {
    old: new for old, new in ASCII_REPLACEMENTS.items() if len(new) == 1
}
_SINGLE_CHAR_REPLACEMENTS |= {
    old: _SINGLE_CHAR_REPLACEMENTS.get(base, base)
    for old, base in _build_accent_map().items()
}
_MULTI_CHAR_REPLACEMENTS = {
    old: new for old, new in ASCII_REPLACEMENTS.items() if len(new) > 1
}


def is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def normalize_whitespace(text: Column) -> Column:
    """Collapse Unicode whitespace to single spaces and trim. Return null if the result is empty."""
    return F.nullif(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")), F.lit(""))


def normalize_name(name: Column) -> Column:
    """Lowercase a name, strip Latin accents, and normalize punctuation and whitespace.

    Blank names become null. Non-Latin scripts are preserved; use ``operators.transliteration`` to
    convert those to ASCII too.
    """
    lowered = F.lower(name)
    # ``translate`` deletes characters that have no replacement, which strips the combining marks.
    ascii_folded = F.translate(
        lowered,
        "".join(_SINGLE_CHAR_REPLACEMENTS) + COMBINING_MARKS,
        "".join(_SINGLE_CHAR_REPLACEMENTS.values()),
    )
    for old, new in _MULTI_CHAR_REPLACEMENTS.items():
        ascii_folded = F.replace(ascii_folded, F.lit(old), F.lit(new))
    return normalize_whitespace(F.when(is_ascii(name), lowered).otherwise(ascii_folded))
