"""Detect and redact credentials using known patterns and randomness tests.

Each text is scanned independently, so there is no shuffle and partitioning cannot affect results.
"""

import re
from bisect import bisect_right
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellarwork.llm.batches import map_texts
from cellarwork.llm.randomness import find_random_tokens

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")
FALSE_DISCOVERY_RATE = 0.05
PLACEHOLDER = "[SECRET]"

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
MIN_ASSIGNED_CHARACTERS = 6
KEY_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{16,}"),
    "hex": re.compile("[0-9a-f]{24,}"),
}
# Below 16 characters, the randomness tests produce too many false positives on identifiers.
# Every key pattern match falls within a long token, so only these tokens need to be searched.
LONG_TOKEN = re.compile(
    "(?<![A-Za-z0-9+/_-])([A-Za-z0-9+/_-]{16,})(?:==?(?![A-Za-z0-9\"']))?"
)
LONG_SEGMENT = re.compile("([A-Za-z0-9]{16,})")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def scan_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    id_column: str = "doc_id",
    text_column: str = "text",
    whole_assignments: bool = False,
) -> DataFrame:
    """Return each row's id and ``secrets``, an array of code point spans sorted by start and kind.

    The kinds, in sort order, are ``assign`` (a value assigned to a password, secret, token or API
    key), ``access`` (an access key id), ``hex`` (24 or more hex digits) and ``random`` (any other
    token of 16 or more characters flagged by the randomness tests at the given per-text false
    discovery rate). Spans of different kinds may overlap. Null and empty texts have no spans, and
    duplicate rows are preserved. If ``whole_assignments`` is set, an ``assign`` span starts at the
    name instead of the value.
    """

    def scan_batch(texts: pa.Array) -> list[list]:
        strings = texts.to_pylist()
        return [
            [
                find_secrets(text, false_discovery_rate, whole_assignments)
                for text in strings
            ]
        ]

    output_schema = "secrets array<struct<kind: string, start: long, end: long>>"
    return map_texts(docs, id_column, text_column, scan_batch, output_schema)


def redact_secrets(
    docs: DataFrame,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    text_column: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Replace each span found by ``scan_secrets`` with ``placeholder``, merging overlapping spans.

    All rows and all other columns are preserved, and null texts remain null.
    """

    def redact_text(text: str | None) -> str | None:
        if not text:
            return text
        parts, cursor = [], 0
        for span in find_secrets(text, false_discovery_rate):
            if span.start >= cursor:
                parts += [text[cursor : span.start], placeholder]
            cursor = max(cursor, span.end)
        return "".join([*parts, text[cursor:]])

    @F.arrow_udf("string")
    def redact_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            (redact_text(text.as_py()) for text in texts), pa.string(), size=len(texts)
        )

    return docs.withColumn(text_column, redact_udf(F.make_valid_utf8(text_column)))


def find_secrets(
    text: str,
    false_discovery_rate: float = FALSE_DISCOVERY_RATE,
    whole_assignments: bool = False,
) -> list[Span]:
    """Return the secret spans in a single text, sorted by start offset and then ``KINDS`` order."""
    tokens = list(LONG_TOKEN.finditer(text))
    spans = [
        Span(kind, *match.span())
        for token in tokens
        for kind, pattern in KEY_PATTERNS.items()
        for match in pattern.finditer(text, *token.span())
    ]
    if "=" in text or ":" in text:
        assignments = (
            m for m in ASSIGNMENT.finditer(text) if len(m[2]) >= MIN_ASSIGNED_CHARACTERS
        )
        spans += [
            Span("assign", *match.span(0 if whole_assignments else 2))
            for match in assignments
        ]
    if tokens:
        spans += _drop_covered_spans(
            _find_random_spans(text, tokens, false_discovery_rate), spans
        )
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


def _find_random_spans(
    text: str, tokens: list[re.Match], false_discovery_rate: float
) -> list[Span]:
    """Find random tokens, falling back to their random segments (e.g. after a readable prefix)."""
    segments = [list(LONG_SEGMENT.finditer(text, *token.span())) for token in tokens]
    candidates = [match[1] for matches in (tokens, *segments) for match in matches]
    random_tokens = find_random_tokens(candidates, false_discovery_rate)
    return [
        Span("random", *match.span())
        for token, token_segments in zip(tokens, segments)
        for match in ([token] if token[1] in random_tokens else token_segments)
        if match[1] in random_tokens
    ]


def _drop_covered_spans(spans: list[Span], known_spans: list[Span]) -> list[Span]:
    """Return the spans that are not fully contained in any of ``known_spans``."""
    sorted_spans = sorted(known_spans, key=lambda span: span.start)
    starts = [span.start for span in sorted_spans]
    running_max_end = list(
        accumulate((span.end for span in sorted_spans), max, initial=0)
    )
    return [
        span
        for span in spans
        if running_max_end[bisect_right(starts, span.start)] < span.end
    ]
