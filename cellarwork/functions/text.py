"""Fingerprinting and tokenization of free text.

The patterns use POSIX classes, which cover ASCII only. Java matches them about four times as fast
as the equivalent character ranges.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

FINGERPRINT_SEPARATOR = "||"
# Matches runs of non-alphanumeric characters, skipping the common case of a single space.
IRREGULAR_SEPARATOR_PATTERN = r"\P{Alnum}(?:\P{Alnum}++|(?<! ))"
_LETTER_OR_SPACE = bytes(
    x if bytes([x]).isalpha() else ord(" ") for x in range(256)
).lower()


def ignoring_punctuation(text: Column) -> Column:
    """Keep ASCII letters (lowercased) and digits; collapse runs of other characters to a space."""
    return F.lower(F.regexp_replace(text, IRREGULAR_SEPARATOR_PATTERN, " "))


def fingerprint(*columns: Column) -> Column:
    """Return the SHA-256 hex digest of the concatenated columns, treating null as empty."""
    empty = F.lit("")
    joined = F.concat_ws(
        FINGERPRINT_SEPARATOR, *[F.coalesce(column, empty) for column in columns]
    )
    return F.sha2(joined, 256)


def letters_only(text: Column) -> Column:
    """Keep ASCII letters (lowercased); collapse runs of other characters to a space."""
    return F.lower(F.regexp_replace(text, r"\P{Alpha}+", " "))


def words(text: Column) -> Column:
    """Tokenize text into lowercase runs of ASCII letters, preserving order and duplicates.

    Null input produces an empty array.
    """
    return F.array_remove(F.split(letters_only(F.coalesce(text, F.lit(""))), " "), "")


def tokenize_batch(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize an Arrow batch on an executor, using the same rules as ``words``.

    Return the row index of each token and the flattened token array.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    letters = pa.py_buffer(data.to_pybytes().translate(_LETTER_OR_SPACE))
    normalized = pa.LargeStringArray.from_buffers(
        len(texts), offsets, letters, offset=texts.offset
    )
    tokens = pc.ascii_split_whitespace(normalized)
    is_word = pc.not_equal(tokens.flatten(), "")
    return tokens.value_parent_indices().filter(
        is_word
    ).to_numpy(), tokens.flatten().filter(is_word)
