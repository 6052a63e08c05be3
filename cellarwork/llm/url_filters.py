"""Allow or block pages by URL, applying explicit rules first and then a weighted vocabulary.

Each URL is classified independently, so there is no shuffle and host skew adds no cost.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cellarwork.errors import SettingError
from cellarwork.llm.expressions import text_or_empty

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
WORD_SEPARATORS = str.maketrans("_+ ", "---")

# Terms that identify adult, gambling, piracy or spam sites on their own.
STRICT_TERMS = (
    "camgirl camgirls gangbang hentai keygen link-farm livesex milf online-casino porn porno "
    "pornography sexcam spam-farm warez xxx"
).split()
# Terms associated with those sites and with ad servers that also appear in legitimate URLs.
TOPIC_TERMS = (
    "ads adserver adult bet bets betting blackjack cams casino cialis crack cracked dating erotic "
    "escort escorts fetish gambling hardcore hookup jackpot naked nsfw nude nudes payday pills "
    "poker replica roulette sex sexy slots spam torrent viagra webcam"
).split()
# Common words that are suspicious only in combination with a topic term.
SPAM_TERMS = "bonus buy cheap click free hot track tracker win x".split()
SOFT_WEIGHTS = dict.fromkeys(TOPIC_TERMS, 1.0) | dict.fromkeys(SPAM_TERMS, 0.25)


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for the ``path`` prefix on ``host`` and all of its subdomains."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or self.host != self.host.lower():
            raise SettingError(
                f"A rule says {ALLOW} or {BLOCK}, and its host is in lower case."
            )


@dataclass(frozen=True)
class UrlVocabulary:
    """Blocklist terms for URL classification.

    A URL is blocked by any strict term, or when the total weight of its distinct soft terms
    reaches ``soft_limit``.
    """

    strict: Sequence[str] = tuple(STRICT_TERMS)
    soft: Mapping[str, float] = field(default_factory=SOFT_WEIGHTS.copy)
    soft_limit: float = 1.25


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    vocabulary: UrlVocabulary = UrlVocabulary(),
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Return each row's id, ``host``, ``path``, matched ``rule``, ``verdict`` and matched terms.

    The longest matching rule applies; ties prefer the longer host, then a block rule. If no rule
    matches, the verdict is based on ``strict_hits`` (occurrences) and the ``soft_weight`` of
    ``soft_hits`` distinct terms. A URL without ``://`` has an empty host and path but is still
    searched for terms. Null URLs are allowed, and duplicate rows are preserved.
    """
    url = text_or_empty(url_column)
    host = F.translate(
        F.regexp_extract(url, HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    parsed = pages.select(
        F.col(id_column).alias("id"),
        host.alias("host"),
        F.regexp_extract(url, HOST_AND_PATH, 2).alias("path"),
        _term_hits(url, vocabulary).alias("hits"),
    ).withColumn("fit", _match_longest_rule(rules))
    is_flagged = (F.col("hits.strict_hits") > 0) | (
        F.col("hits.soft_weight") >= vocabulary.soft_limit
    )
    return parsed.select(
        F.col("id").alias(id_column),
        "host",
        "path",
        "fit.rule",
        F.coalesce("fit.verdict", F.when(is_flagged, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        "hits.*",
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    def precedence(rule: UrlRule) -> tuple:
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=precedence, reverse=True)
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _normalize_url(url: str) -> str:
    """Percent-decode and lowercase a URL, and replace word separators with hyphens."""
    return unquote(url).lower().translate(WORD_SEPARATORS)


def _term_hits(url: Column, vocabulary: UrlVocabulary) -> Column:
    """Match all terms in one pass, ignoring matches adjacent to a letter ("sex" in "Essex")."""
    strict_terms = {_normalize_url(term) for term in vocabulary.strict}
    weights = {_normalize_url(term): weight for term, weight in vocabulary.soft.items()}
    automaton = ahocorasick.Automaton()
    for term in strict_terms | weights.keys():
        automaton.add_word(term, term)
    automaton.make_automaton()
    schema = StructType.fromDDL(
        "strict_hits long, soft_hits long, soft_weight double, terms array<string>"
    )
    arrow_type = to_arrow_type(schema)

    def score_url(raw_url: str) -> tuple:
        padded = f"/{_normalize_url(raw_url)}/"
        term_counts = Counter(
            term
            for end_index, term in (automaton.iter(padded) if len(automaton) else ())
            if not padded[end_index - len(term)].isalpha()
            and not padded[end_index + 1].isalpha()
        )
        soft_weights = [
            weights[term] for term in sorted(term_counts.keys() - strict_terms)
        ]
        strict_hits = sum(
            term_counts[term] for term in term_counts.keys() & strict_terms
        )
        return (
            strict_hits,
            len(soft_weights),
            float(sum(soft_weights)),
            sorted(term_counts),
        )

    @F.arrow_udf(schema)
    def score_urls(urls: pa.Array) -> pa.Array:
        return pa.array(
            [score_url(raw_url) for raw_url in urls.to_pylist()], arrow_type
        )

    return score_urls(url)
