"""Counts that tell prose from junk, measured on whole texts with built-in functions only."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellarwork.llm.expressions import bind

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]+"
UPPERCASE_PATTERN = r"\p{Lu}+"
LETTER_PATTERN = r"[\p{L}\p{M}]+"
WINDOW_WORDS = 3


def text_counts(text: Column) -> Column:
    """A struct of the counts of a text that is not null. Characters are code points.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line. ``n_repeat_words``
    counts the words in any 3-word window that the text has more than once, the first included.
    """
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))

    def counts(words: Column, joined: Column) -> Column:
        def characters(pattern: str) -> Column:
            return F.length(joined) - F.length(F.regexp_replace(joined, pattern, ""))

        named = {
            "n_words": F.size(words),
            "word_chars": F.length(joined),
            "n_symbols": characters(SYMBOL_PATTERN),
            "n_dup_lines": bind(
                lines, lambda x: F.size(x) - F.size(F.array_distinct(x))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_capitals": characters(UPPERCASE_PATTERN),
            "n_letters": characters(LETTER_PATTERN),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in named.items())
        )

    return bind(
        F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        lambda words: bind(
            F.concat_ws("", words), lambda joined: counts(words, joined)
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Sorting the windows by their 64-bit hash puts equal ones side by side, in n log n steps."""

    def window(start: Column) -> Column:
        key = F.xxhash64(*(words[start + step] for step in range(WINDOW_WORDS)))
        return F.struct(key.alias("key"), start.alias("start"))

    def covered(windows: Column) -> Column:
        def has_twin(one: Column, at: Column) -> Column:
            before = F.get(windows, at - 1)
            after = F.get(windows, at + 1)
            return (one["key"] == before["key"]) | (one["key"] == after["key"])

        starts = F.filter(windows, has_twin)["start"]
        places = F.transform(
            starts, lambda start: F.sequence(start, start + (WINDOW_WORDS - 1))
        )
        return F.size(F.array_distinct(F.flatten(places)))

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), window)
    return F.when(
        F.size(words) > WINDOW_WORDS, bind(F.sort_array(windows), covered)
    ).otherwise(0)
