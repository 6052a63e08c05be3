"""Finding licences in texts by the Dice coefficient of word bigrams, with built-in functions only.

The templates are constants of the plan, so there is no join and no shuffle. Two bounds spare nearly
all comparisons without losing a match. Sets whose sizes are too far apart cannot reach the
threshold. And a match shares so many of a template's bigrams that it must contain one of a few
anchor words, which rules out most texts after one look at their words.
"""

import json
import math
import re
from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.errors import SettingError
from cellarwork.llm.expressions import bind, text_or_empty
from cellarwork.llm.license_templates import LicenseTemplate, default_templates

MIN_DICE = 0.8
ROUNDING_MARGIN = 1e-9
SPELLING_REPLACEMENTS = {"licenc": "licens", "https": "http"}
WORD_PATTERN = r"[\p{L}\p{N}]+"
WORD_WITH_SEPARATOR_PATTERN = WORD_PATTERN + r"[^\p{L}\p{N}]*"
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}\n]*\n"
SENTENCE_BREAK_PATTERN = r"(?<=[.!?])\s+"
# A template of this many bigrams is usually set in several lines. A line counts as one of them if
# that share of its bigrams is the template's, which leaves room for names and years.
MIN_WRAPPED_BIGRAMS = 16
MIN_LINE_OVERLAP_RATIO = 1 / 3
UNMATCHED_LINE_MARKER = "\uffff"
TEMPLATES_TYPE = (
    "array<struct<license: string, bigrams: array<string>, anchors: array<string>, "
    "min_size: int, max_size: int, length: int>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    min_dice: float = MIN_DICE,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Each row's id, its main ``license`` with that match's ``dice``, and all of its ``matches``.

    The passages compared are the whole text, the run of lines from the first anchor word to the
    last, every run of lines in the wording of one template, and every paragraph, line and sentence.
    So are the windows of as many words as a template has that are similar enough to it, which finds
    a statement inside a longer sentence. Case, punctuation, comment marks and line breaks do not
    count. A passage matches its most similar template, if that reaches ``min_dice``.

    ``matches`` has each licence once, with the ``passage`` that shares the most bigrams, in falling
    order of that number, then of similarity, and then by name. A licence is left out if it matches
    only a part of an earlier one's wording. A text without a match, such as a null or empty one,
    has a null licence and no matches. Repeated rows stay repeated.
    """
    given = default_templates() if templates is None else templates
    if not (given and 0 < min_dice <= 1):
        raise SettingError(
            "A licence scan needs a template, and a threshold above 0 and up to 1."
        )
    prepared = [_prepare_template(template, min_dice) for template in given]
    anchors = sorted({word for template in prepared for word in template["anchors"]})
    wording = sorted(
        {bigram for template in prepared for bigram in template["bigrams"]}
    )
    table = _templates_to_literal(prepared)
    wrapped = _templates_to_literal(
        [x for x in prepared if len(x["bigrams"]) >= MIN_WRAPPED_BIGRAMS]
    )

    def has_anchor(text: Column) -> Column:
        return F.exists(_words(text), lambda word: word.isin(anchors))

    def matches(text: Column) -> Column:
        def from_first_to_last(lines: Column) -> Column:
            numbers = F.transform(
                lines, lambda line, at: F.when(has_anchor(line), at + 1)
            )
            return bind(
                numbers, lambda at: _join_lines(lines, F.array_min(at), F.array_max(at))
            )

        passages = F.concat(
            F.array(text, bind(F.split(text, "\n"), from_first_to_last)),
            _find_matching_line_spans(text, wrapped),
            *(
                F.split(text, gap)
                for gap in (PARAGRAPH_BREAK_PATTERN, "\n", SENTENCE_BREAK_PATTERN)
            ),
        )
        candidates = F.filter(F.array_distinct(passages), has_anchor)
        windows = _find_candidate_windows(text, table, wording, min_dice)
        found = F.concat(
            F.transform(
                candidates,
                lambda x: _find_best_match(x, table, min_dice, is_window=False),
            ),
            F.transform(
                windows, lambda x: _find_best_match(x, table, min_dice, is_window=True)
            ),
        )
        return F.when(has_anchor(text), F.sort_array(F.array_compact(found))).otherwise(
            F.array()
        )

    ranked = bind(
        text_or_empty(text_column),
        lambda text: bind(matches(text), _best_match_per_license),
    )
    rows = docs.select(
        F.col(id_column).alias("id"), F.explode(F.array(ranked)).alias("matches")
    )
    main = F.get("matches", 0)
    return rows.select(
        F.col("id").alias(id_column),
        main["license"].alias("license"),
        main["dice"].alias("dice"),
        "matches",
    )


def _normalize_text(text: Column) -> Column:
    plain = F.lower(text)
    for variant, usual in SPELLING_REPLACEMENTS.items():
        plain = F.replace(plain, F.lit(variant), F.lit(usual))
    return plain


def _words(text: Column) -> Column:
    return F.regexp_extract_all(_normalize_text(text), F.lit(WORD_PATTERN), 0)


def _all_bigrams(words: Column) -> Column:
    pairs = F.transform(
        words, lambda word, at: F.concat(word, F.lit(" "), F.get(words, at + 1))
    )
    return F.array_compact(pairs)


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_all_bigrams(words))


def _join_lines(lines: Column, first: Column, last: Column) -> Column:
    return F.array_join(F.slice(lines, first, last - first + 1), "\n")


def _find_matching_line_spans(text: Column, templates: Column) -> Column:
    """The runs of lines that are worded like one template, which part a file of many notices.

    No passage shares more with a template than the whole text does, so most templates need no look.
    """

    def runs(template: Column) -> Column:
        def is_worded_alike(bigrams: Column) -> Column:
            return F.size(
                _shared_bigrams(bigrams, template)
            ) >= MIN_LINE_OVERLAP_RATIO * F.size(bigrams)

        def marked(line: Column) -> Column:
            belongs = bind(bind(_words(line), _distinct_bigrams), is_worded_alike)
            return F.when(belongs, line).otherwise(UNMATCHED_LINE_MARKER)

        lines = F.transform(F.split(text, "\n"), marked)
        return F.split(F.array_join(lines, "\n"), f"\n?{UNMATCHED_LINE_MARKER}\n?")

    reached = bind(
        bind(_words(text), _distinct_bigrams),
        lambda x: _filter_candidate_templates(x, templates),
    )
    return F.flatten(F.transform(reached, runs))


def _find_candidate_windows(
    text: Column, templates: Column, wording: list[str], min_dice: float
) -> Column:
    """The distinct template-sized stretches that reach the threshold, as they are written.

    Of those that begin at one word, only the one that shares the most is kept: a licence's name
    without its version is no second statement.
    """

    def places(pairs: Column) -> Column:
        def of_hits(hits: Column) -> Column:
            bigrams = F.array_distinct(
                F.transform(hits, lambda at: F.element_at(pairs, at))
            )
            reached = bind(bigrams, lambda x: _filter_candidate_templates(x, templates))
            return F.flatten(
                F.transform(reached, lambda x: _places(pairs, hits, x, min_dice))
            )

        numbers = F.transform(
            pairs, lambda pair, at: F.when(pair.isin(wording), at + 1)
        )
        return F.sort_array(bind(F.array_compact(numbers), of_hits))

    def best_per_start(ranked: Column) -> Column:
        return F.filter(
            ranked, lambda x, at: ~x.start.eqNullSafe(F.get(ranked, at - 1).start)
        )

    def quoted(words: Column, spaced: Column) -> Column:
        def quote(place: Column) -> Column:
            opening = F.array_join(F.slice(spaced, place.start, place.length - 1), "")
            return F.concat(
                opening, F.element_at(words, place.start + place.length - 1)
            )

        # Lowering a letter can part a word, so the words are lowered only after they are found.
        pairs = bind(
            F.split(_normalize_text(F.array_join(words, " ")), " "), _all_bigrams
        )
        return F.array_distinct(
            F.transform(bind(bind(pairs, places), best_per_start), quote)
        )

    written, spaced = (
        F.regexp_extract_all(text, F.lit(x), 0)
        for x in (WORD_PATTERN, WORD_WITH_SEPARATOR_PATTERN)
    )
    return bind(written, lambda words: bind(spaced, lambda x: quoted(words, x)))


def _places(pairs: Column, hits: Column, template: Column, min_dice: float) -> Column:
    """One template's matching windows. ``hits`` are the numbers of the pairs that any template has.

    A window loses no shared bigram by moving on to its first one, or to the end of the text.
    """
    span = template["length"] - 1
    last_start = F.size(pairs) - span + 1

    def starts(own: Column) -> Column:
        dense = F.filter(
            own, lambda at, n: F.get(own, n + template["min_size"] - 1) < at + span
        )
        return F.array_distinct(F.transform(dense, lambda at: F.least(at, last_start)))

    def judged(start: Column, bigrams: Column) -> Column:
        def described(shared: Column) -> Column:
            dice = 2 * shared / (F.size(bigrams) + F.size(template["bigrams"]))
            figures = {
                "start": start,
                "minus_shared": -shared,
                "length": template["length"],
            }
            return F.when(
                dice >= min_dice, F.struct(*(x.alias(n) for n, x in figures.items()))
            )

        return bind(F.size(_shared_bigrams(bigrams, template)), described)

    def window(start: Column) -> Column:
        return bind(
            F.array_distinct(F.slice(pairs, start, span)), lambda x: judged(start, x)
        )

    def has_anchor(place: Column) -> Column:
        words = F.split(F.array_join(F.slice(pairs, place.start, span), " "), " ")
        return F.arrays_overlap(words, template["anchors"])

    own = F.filter(
        hits, lambda at: F.array_contains(template["bigrams"], F.element_at(pairs, at))
    )
    fitting = F.filter(bind(own, starts), lambda start: start > 0)
    return F.filter(F.array_compact(F.transform(fitting, window)), has_anchor)


def _filter_candidate_templates(bigrams: Column, templates: Column) -> Column:
    return F.filter(
        templates, lambda x: F.size(_shared_bigrams(bigrams, x)) >= x["min_size"]
    )


def _shared_bigrams(bigrams: Column, template: Column) -> Column:
    return F.array_intersect(bigrams, template["bigrams"])


def _find_best_match(
    passage: Column, templates: Column, min_dice: float, is_window: bool
) -> Column:
    """Null, or the passage's match, with negated figures so that the best one sorts first.

    A window sorts after a whole line or sentence that matches as well.
    """

    def best(words: Column, bigrams: Column) -> Column:
        def is_candidate(template: Column) -> Column:
            fits = F.size(bigrams).between(template["min_size"], template["max_size"])
            return fits & F.exists(
                template["anchors"], lambda word: F.array_contains(words, word)
            )

        def compare(template: Column) -> Column:
            sizes = F.size(bigrams) + F.size(template["bigrams"])
            return bind(
                _shared_bigrams(bigrams, template),
                lambda shared: F.struct(
                    (-2 * F.size(shared) / sizes).alias("minus_dice"),
                    (-F.size(shared)).alias("minus_shared"),
                    template["license"].alias("license"),
                    shared.alias("shared"),
                ),
            )

        return F.array_min(F.transform(F.filter(templates, is_candidate), compare))

    def described(match: Column) -> Column:
        names = ("minus_shared", "minus_dice", "license", "shared")
        figures = [match[name].alias(name) for name in names]
        figures.append(F.lit(is_window).alias("is_window"))
        is_close = -match["minus_dice"] >= min_dice
        return F.when(is_close, F.struct(*figures, passage.alias("passage")))

    nearest = bind(
        _words(passage),
        lambda words: bind(_distinct_bigrams(words), lambda x: best(words, x)),
    )
    return bind(nearest, described)


def _best_match_per_license(ranked: Column) -> Column:
    def first(name: Column) -> Column:
        return F.filter(ranked, lambda match: match["license"] == name)[0]

    return F.transform(
        bind(
            F.transform(F.array_distinct(ranked["license"]), first),
            _drop_subsumed_matches,
        ),
        lambda match: F.struct(
            match["license"].alias("license"),
            (-match["minus_dice"]).alias("dice"),
            match["passage"].alias("passage"),
        ),
    )


def _drop_subsumed_matches(ranked: Column) -> Column:
    """Licences share clauses: the disclaimer of one BSD licence is no sign of a second one."""

    def stands_alone(match: Column, at: Column) -> Column:
        def explains(earlier: Column) -> Column:
            adds_nothing = (
                F.size(F.array_except(match["shared"], earlier["shared"])) == 0
            )
            return adds_nothing & earlier["passage"].contains(match["passage"])

        return ~F.exists(F.slice(ranked, 1, at), explains)

    return F.filter(ranked, stands_alone)


def _templates_to_literal(prepared: list[dict]) -> Column:
    return F.from_json(F.lit(json.dumps(prepared)), TEMPLATES_TYPE)


def _prepare_template(template: LicenseTemplate, min_dice: float) -> dict:
    """A template's bigrams, its anchors, and the sizes of the sets that can match it."""
    plain = template.text.lower()
    for variant, usual in SPELLING_REPLACEMENTS.items():
        plain = plain.replace(variant, usual)
    words = re.findall(r"[^\W_]+", plain)
    bigrams = set(pairwise(words))
    if not bigrams:
        raise SettingError(
            f"The template of {template.license} needs at least two words."
        )
    ratio = min_dice / (2 - min_dice)
    min_size = math.ceil(len(bigrams) * ratio - ROUNDING_MARGIN)
    # A match shares at least min_size bigrams. Take long words until too few bigrams avoid them.
    anchors, avoiding = [], bigrams
    for word in sorted(set(words), key=lambda word: (-len(word), word)):
        if len(avoiding) < min_size:
            break
        anchors.append(word)
        avoiding = {bigram for bigram in avoiding if word not in bigram}
    return {
        "license": template.license,
        "bigrams": sorted(map(" ".join, bigrams)),
        "anchors": [template.keyword] if template.keyword else anchors,
        "min_size": min_size,
        "max_size": math.floor(len(bigrams) / ratio + ROUNDING_MARGIN),
        "length": len(words),
    }
