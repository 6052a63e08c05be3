"""Transliterate names from any script to ASCII."""

import json
import unicodedata
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.execution import collect_bounded
from cellarwork.functions.names import is_ascii, normalize_name, normalize_whitespace

# One transliteration unit: a kana syllable with its modifiers, or any other non-ASCII character.
GRAPHEME_PATTERN = (
    r"[っッ]?[\p{IsHiragana}\p{IsKatakana}][\x{3099}\x{309A}]?[ぁぃぅぇぉゃゅょァィゥェォャュョ]?"
    r"|\P{ASCII}"
)
# Exceeds the combined number of Unicode code points and kana syllables.
MAX_GRAPHEMES = 1_200_000

# Use passport-style Cyrillic romanization where ICU's letter-for-letter scheme would merge
# different sounds. Drop the kana length mark, which common romanization omits.
ROMANIZATION_OVERRIDES = {
    "ж": "zh",
    "й": "i",
    "х": "kh",
    "ц": "ts",
    "ч": "ch",
    "ш": "sh",
    "щ": "shch",
    "ъ": "",
    "ь": "",
    "ю": "iu",
    "я": "ia",
    "є": "ie",
    "ー": "",
}


def transliterate(df: DataFrame, output_cols: Mapping[str, str]) -> DataFrame:
    """Add normalized ASCII transliterations; ``output_cols`` maps input to output column names.

    A single pass collects the distinct non-ASCII graphemes left after normalization. Each is
    romanized once, and the results are applied as a literal map ordered by descending frequency.
    """
    names_df = df.select(F.explode(F.array(*output_cols)).alias("name")).filter(
        ~is_ascii(F.col("name"))
    )
    matches = F.regexp_extract_all(
        normalize_name(F.col("name")), F.lit(GRAPHEME_PATTERN), 0
    )
    counts_df = (
        names_df.select(F.explode(matches).alias("sign")).groupBy("sign").count()
    )
    graphemes = collect_bounded(counts_df, MAX_GRAPHEMES, "distinct signs").sort_by(
        [("count", "descending")]
    )
    romanizations = _romanize(df.sparkSession, graphemes["sign"].to_pylist())
    lookup_map = F.from_json(F.lit(json.dumps(romanizations)), "map<string, string>")

    def to_ascii(name: Column) -> Column:
        segments = F.regexp_extract_all(
            name, F.lit(rf"\p{{ASCII}}+|{GRAPHEME_PATTERN}"), 0
        )
        romanized = F.transform(
            segments, lambda segment: F.coalesce(lookup_map[segment], segment)
        )
        return F.when(is_ascii(name), name).otherwise(
            normalize_whitespace(F.array_join(romanized, ""))
        )

    normalized_df = df.withColumns(
        {new: normalize_name(F.col(old)) for old, new in output_cols.items()}
    )
    return normalized_df.withColumns(
        {new: to_ascii(F.col(new)) for new in output_cols.values()}
    )


def _romanize(spark: SparkSession, graphemes: Iterable[str]) -> dict[str, str]:
    """Romanize graphemes using the ICU library bundled with Spark.

    Symbols with no romanization are dropped. Letters with none are replaced by their code points
    so that distinct names do not collide.
    """
    icu = spark._jvm.com.ibm.icu.text.Transliterator.getInstance(
        "NFKC; Any-Latin; Latin-ASCII"
    )
    romanizations = {}
    for grapheme in graphemes:
        latin = (
            ROMANIZATION_OVERRIDES[grapheme]
            if grapheme in ROMANIZATION_OVERRIDES
            else icu.transliterate(grapheme)
        )
        romanized = "".join(map(_ascii_or_code_point, latin.lower()))
        is_cjk = unicodedata.name(grapheme[0], "").startswith("CJK")
        romanizations[grapheme] = f" {romanized} " if is_cjk else romanized
    return romanizations


def _ascii_or_code_point(character: str) -> str:
    if character.isascii():
        return character
    is_letter = unicodedata.category(character) in ("Ll", "Lo")
    return f"u{ord(character):04x}" if is_letter else ""
