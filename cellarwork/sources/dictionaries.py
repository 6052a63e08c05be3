"""Curated synonym and stop word lists, with defaults for runs that do not provide them."""

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.execution import collect_bounded

MAX_STOP_WORDS = 100_000

# Maps each canonical grape variety to its common aliases, in normalized spelling.
GRAPE_ALIASES = {
    "cabernet sauvignon": ["cabernet sauv.", "cab sauv", "cabernet"],
    "sauvignon blanc": ["sauv. blanc"],
    "pinot noir": ["spatburgunder"],
    "pinot grigio": ["pinot gris"],
    "syrah": ["shiraz"],
    "grenache": ["garnacha"],
    "chenin blanc": ["steen"],
    "gruner veltliner": ["gruener veltliner"],
}


def default_synonyms(spark: SparkSession) -> DataFrame:
    """Return ``GRAPE_ALIASES`` as a DataFrame with ``canonical`` and ``aliases`` columns."""
    rows = [
        F.struct(F.lit(canonical).alias("canonical"), F.lit(aliases).alias("aliases"))
        for canonical, aliases in GRAPE_ALIASES.items()
    ]
    return spark.tvf.inline(F.array(*rows))


def default_stop_words() -> tuple[str, ...]:
    """Return Spark's built-in English stop words."""
    return tuple(sorted(StopWordsRemover.loadDefaultStopWords("english")))


def collect_stop_words(df: DataFrame) -> tuple[str, ...]:
    """Collect the distinct, non-null values of the ``word`` column in sorted order."""
    words = collect_bounded(df.select("word").dropna(), MAX_STOP_WORDS, "stop words")
    return tuple(sorted(set(words["word"].to_pylist())))
