"""Document quality rules with cutoffs calibrated to bound the false rejection rate.

All rules share a scale of levels, from strict to lenient. Within each stratum (e.g. a language), an
exact binomial test on the labelled holdout set certifies the levels whose false rejection rate is
low enough. Levels are nested, so they use fixed-sequence testing, with a Bonferroni correction
across strata. The guarantees then hold simultaneously, so any certified level can be selected
("Learn then Test", Angelopoulos et al., 2021). Only built-in Spark functions are used.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.errors import SettingError
from cellarwork.execution import stage
from cellarwork.llm.binomial import binomial_p_value
from cellarwork.llm.expressions import text_or_empty
from cellarwork.llm.joins import filter_by_ids, salted_join
from cellarwork.llm.quality_signals import text_counts

NUM_LEVELS = 21
MAX_BROADCAST_STRATA = 50_000


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose ``signal``, a SQL expression over ``text_counts``, crosses the cutoff.

    Cutoffs are spaced geometrically from ``strict`` to ``lenient``. They are upper bounds if
    ``lenient`` is greater than ``strict``, and lower bounds otherwise.
    """

    name: str
    signal: str
    strict: float
    lenient: float

    @property
    def cutoffs(self) -> list[float]:
        ratio = self.lenient / self.strict
        return [
            round(self.strict * ratio ** (level / (NUM_LEVELS - 1)), 6)
            for level in range(NUM_LEVELS)
        ]

    def levels_failed(self) -> Column:
        sign = 1 if self.lenient > self.strict else -1
        cutoffs = F.lit([sign * cutoff for cutoff in self.cutoffs])
        return F.size(
            F.filter(cutoffs, lambda cutoff: sign * F.expr(self.signal) > cutoff)
        )


RULES = (
    QualityRule("symbols", "try_divide(n_symbols, n_words)", 0.05, 1.0),
    QualityRule("repeated_words", "try_divide(n_repeat_words, n_words)", 0.35, 1.0),
    QualityRule("repeated_lines", "try_divide(n_dup_lines, n_words)", 0.05, 1.0),
    QualityRule("capitals", "try_divide(n_capitals, word_chars)", 0.2, 1.0),
    QualityRule("few_letters", "try_divide(n_letters, word_chars)", 0.7, 0.2),
    QualityRule("long_words", "try_divide(word_chars, n_words)", 10.0, 40.0),
    QualityRule("short_words", "try_divide(word_chars, n_words)", 3.0, 1.0),
)


@dataclass(frozen=True)
class QualitySettings:
    """Settings for calibrating and applying the quality rules.

    With probability ``confidence``, no certified stratum has a false rejection rate above
    ``max_false_rejection``. The rate is measured over good texts that pass the two fixed
    thresholds, ``min_words`` and ``max_repeated_percent``. If ``borrow_pooled`` is set, a stratum
    with too few labels to certify any level falls back to the level certified on the pooled strata.
    Otherwise, only the fixed thresholds apply to it.
    """

    strata: Sequence[str] = ("lang",)
    rules: Sequence[QualityRule] = RULES
    max_false_rejection: float = 0.02
    confidence: float = 0.9
    min_words: int = 50
    max_repeated_percent: int = 50
    borrow_pooled: bool = True

    def __post_init__(self) -> None:
        if not (
            0 < self.max_false_rejection < 1 and 0 < self.confidence < 1 and self.rules
        ):
            raise SettingError(
                "The rates must lie between 0 and 1, and there must be a rule."
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return each row's id, ``text_counts``, ``base_failed`` and ``kept`` flags, and the reasons.

    ``labels`` marks a subset of ids as good (1) or bad (0). ``base_failed`` is true for texts that
    fail the fixed thresholds, including null and empty texts. ``level`` is the level selected for
    the stratum, ``failed_rules`` lists the rules violated at that level, and ``guarantee`` gives
    the scope of the guarantee: ``stratum``, ``pooled`` or ``none``. If no level is certified, e.g.
    when ``labels`` is empty, no rule applies. A signal equal to its cutoff passes, null is treated
    as a regular stratum, and duplicate rows are preserved.
    """
    return _apply_quality_rules(
        docs, labels, settings, id_column, text_column, label_column
    ).select(
        F.col("id").alias(id_column),
        "counts.*",
        "base_failed",
        "kept",
        "failed_rules",
        "level",
        "guarantee",
    )


def drop_low_quality(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all of their original columns.

    Rows that share an id, including a null id, are each evaluated on their own text and stratum.
    """

    def build_join_key(doc_id: Column, stratum: Column, text_hash: Column) -> Column:
        return F.struct(
            doc_id.alias("id"), F.xxhash64(stratum, text_hash).alias("content")
        )

    results = _apply_quality_rules(
        docs, labels, settings, id_column, text_column, label_column
    )
    rejected_keys = results.filter("NOT kept").select(
        build_join_key(F.col("id"), F.col("stratum"), F.col("text_hash"))
    )
    join_key = build_join_key(
        F.col(id_column), _stratum_key(settings), F.xxhash64(text_or_empty(text_column))
    )
    return filter_by_ids(docs, join_key, rejected_keys, keep=False)


def _apply_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings,
    id_column: str,
    text_column: str,
    label_column: str,
) -> DataFrame:
    """Return the output of ``measure_quality`` with each row's pass/fail result and reasons."""
    metrics = stage(
        measure_quality(docs, settings, id_column, text_column), "quality-signals"
    )
    levels = stage(
        calibrate_cutoffs(metrics, labels.select(id_column, label_column), settings),
        "levels",
    )
    pooled_row = (
        levels.filter("stratum IS NULL").first() if settings.borrow_pooled else None
    )
    stratum_levels = levels.filter("stratum IS NOT NULL AND has_enough_labels")
    stratum_levels = stratum_levels.select("stratum", "has_enough_labels", "level")
    if stratum_levels.count() <= MAX_BROADCAST_STRATA:
        joined = metrics.join(F.broadcast(stratum_levels), "stratum", "left")
    else:
        joined = salted_join(metrics, stratum_levels, "stratum", "id", "left")

    use_stratum_level = F.col("has_enough_labels").isNotNull()
    level = F.when(use_stratum_level, F.col("level")).otherwise(
        pooled_row["level"] if pooled_row else None
    )
    failed_rules = F.map_keys(
        F.map_filter("levels_failed", lambda _, num_failed: num_failed > level)
    )
    return joined.withColumns(
        {
            "kept": ~F.col("base_failed") & (F.size(failed_rules) == 0),
            "failed_rules": F.array_join(failed_rules, ","),
            "level": level,
            "guarantee": F.when(level.isNull(), "none")
            .when(use_stratum_level, "stratum")
            .otherwise("pooled"),
        }
    )


def _stratum_key(settings: QualitySettings) -> Column:
    return F.to_json(F.struct(*settings.strata))


def measure_quality(
    docs: DataFrame,
    settings: QualitySettings,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Compute all quality metrics for each row's text in a single pass, without a shuffle."""
    text = text_or_empty(text_column)
    doc_counts = docs.select(
        F.col(id_column).alias("id"),
        _stratum_key(settings).alias("stratum"),
        F.xxhash64(text).alias("text_hash"),
        F.explode(F.array(text_counts(text))).alias("counts"),
    )
    too_short = F.col("n_words") < settings.min_words
    too_repetitive = 100 * F.col(
        "n_repeat_words"
    ) > settings.max_repeated_percent * F.col("n_words")
    levels_failed = F.map_from_arrays(
        F.lit([rule.name for rule in settings.rules]),
        F.array(*(rule.levels_failed() for rule in settings.rules)),
    )
    return doc_counts.select("*", "counts.*").select(
        *doc_counts.columns,
        (too_short | too_repetitive).alias("base_failed"),
        levels_failed.alias("levels_failed"),
    )


def calibrate_cutoffs(
    metrics: DataFrame, labels: DataFrame, settings: QualitySettings
) -> DataFrame:
    """Select ``level`` and ``cutoffs`` per labelled stratum and for pooled data (null stratum).

    ``metrics`` is the output of ``measure_quality``, and ``labels`` has an id and a label column.
    The certified level with the fewest holdout errors is selected, with ties going to the
    strictest. Null labels are ignored. Duplicate texts count as one observation, which is good only
    if all of its labels are good.
    """
    deduped_labels = (
        labels.toDF("id", "label")
        .dropna()
        .groupBy("id")
        .agg(F.min("label").alias("label"))
    )
    severity = F.array_max(F.map_values("levels_failed")).alias("severity")
    holdout = (
        metrics.filter("NOT base_failed")
        .select("id", "stratum", "text_hash", severity)
        .join(deduped_labels, "id")
        .groupBy("stratum", "text_hash", "severity")
        .agg(F.min("label").cast("boolean").alias("is_good"))
    )
    outcomes = [
        F.struct(
            F.lit(level).alias("level"),
            F.expr(f"count_if(is_good AND severity > {level})").alias("good_rejected"),
            F.expr(f"count_if(NOT is_good AND severity <= {level})").alias("bad_kept"),
        )
        for level in range(NUM_LEVELS)
    ]
    holdout_counts = holdout.rollup("stratum").agg(
        F.count_if("is_good").alias("n_good"), F.array(*outcomes).alias("outcomes")
    )
    holdout_counts = stage(holdout_counts, "holdout-tallies")
    alpha = (1 - settings.confidence) / max(holdout_counts.count(), 1)
    max_risk = settings.max_false_rejection
    n_good = F.col("n_good")

    def score_outcome(outcome: Column) -> Column:
        return F.struct(
            (outcome["good_rejected"] + outcome["bad_kept"]).alias("mistakes"),
            *(
                outcome[name].alias(name)
                for name in ("level", "good_rejected", "bad_kept")
            ),
            binomial_p_value(outcome["good_rejected"], n_good, max_risk).alias(
                "p_value"
            ),
        )

    certified = F.filter(
        F.transform("outcomes", score_outcome), lambda x: x["p_value"] <= alpha
    )
    cutoffs = F.map_from_arrays(
        F.lit([rule.name for rule in settings.rules]),
        F.array(*(F.get(F.lit(rule.cutoffs), "best.level") for rule in settings.rules)),
    )
    return holdout_counts.withColumn("best", F.array_min(certified)).select(
        "stratum",
        "n_good",
        (n_good * math.log1p(-max_risk) <= math.log(alpha)).alias("has_enough_labels"),
        "best.*",
        cutoffs.alias("cutoffs"),
    )
