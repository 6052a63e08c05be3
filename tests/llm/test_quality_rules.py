"""Tests for the quality rules. The low-quality texts are intentionally corrupted."""

import math
import re
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from cellarwork.llm import quality_rules, queries
from cellarwork.llm.binomial import binomial_p_value
from cellarwork.llm.quality_rules import (
    QualitySettings,
    drop_low_quality,
    evaluate_quality,
    measure_quality,
)
from cellarwork.llm.queries_sql import QUALITY_COUNTS_SQL
from tests.llm import corpus
from tests.llm.corpus import (
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def reference_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + j for i, x in enumerate(trigrams) if counts[x] > 1 for j in range(3)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def reference_binomial_cdf(events, trials, rate):
    def log_pmf(k):
        log_coefficient = (
            math.lgamma(trials + 1) - math.lgamma(k + 1) - math.lgamma(trials - k + 1)
        )
        return log_coefficient + k * math.log(rate) + (trials - k) * math.log1p(-rate)

    return sum(math.exp(log_pmf(k)) for k in range(events + 1))


def generate_text_with_symbols(seed, count):
    return generate_text(seed, 100) + "#" * count


def test_binomial_p_value_is_exact(spark):
    cases = [(0, 1), (0, 200), (1, 60), (3, 400), (21, 2000), (19_700, 1_000_000)]
    df = spark.createDataFrame([*cases, (4, 200), (0, 0)], "events long, trials long")
    actual = df.select(
        binomial_p_value(F.col("events"), F.col("trials"), 0.02)
    ).collect()
    expected = [*(reference_binomial_cdf(*case, 0.02) for case in cases), 1, 1]
    assert [row[0] for row in actual] == pytest.approx(expected, rel=1e-7)


def test_edge_case_counts_match_and_only_fixed_thresholds_apply_without_labels(spark):
    unique_words = [f"w{n}" for n in range(75)]
    half_repeated = " ".join(unique_words + unique_words[:25])
    texts = [
        half_repeated,
        f"{half_repeated} w25",
        generate_text(1, 49),
        generate_text_with_symbols(2, 500),
    ]
    rows = with_edge_case_rows(texts)
    df = documents(spark, rows, "lang", "n_words", "kept", "stratum", "quality", "id")
    actual = evaluate_quality(df, spark.createDataFrame([], LABELS_SCHEMA)).collect()
    expected = [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    assert all(
        row.kept != row.base_failed and row.guarantee == "none" for row in actual
    )
    assert {row.doc_id for row in actual if row.kept} == {0, 3, 11, None}
    plan = corpus.physical_plan(measure_quality(df, QualitySettings()))
    assert "Exchange" not in plan and not corpus.PYTHON_NODE.search(plan)


def test_thresholds_are_calibrated_per_stratum_from_labels(spark, monkeypatch):
    monkeypatch.setattr(quality_rules, "MAX_BROADCAST_STRATA", 0)
    strata = {"plain": (0, 90), None: (20, 90), "wild": (150, 90), "rare": (0, 5)}
    rows, labels = [], []
    for lang, (num_symbols, num_docs) in strata.items():
        for count, label in (
            [(num_symbols, 1)] * num_docs + [(300, 0)] * 5 + [(12, None)]
        ):
            labels.append((len(rows), label))
            rows.append((len(rows), generate_text_with_symbols(len(rows), count), lang))
    duplicate_ids = range(1000, 1200)
    rows += [
        (doc_id, generate_text_with_symbols("copy", 0), "copied")
        for doc_id in duplicate_ids
    ]
    labels += [(doc_id, 1) for doc_id in duplicate_ids]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    settings = QualitySettings(max_false_rejection=0.05)
    actual = evaluate_quality(
        df, spark.createDataFrame(labels * 2, LABELS_SCHEMA), settings
    ).collect()
    lang_by_id = {doc_id: lang for doc_id, _, lang in rows}
    decisions = {
        (lang_by_id[x.doc_id], x.n_symbols): (x.kept, x.guarantee) for x in actual
    }
    assert len(actual) == len(rows)
    assert [decisions["plain", n] for n in (0, 12)] == [
        (True, "stratum"),
        (False, "stratum"),
    ]
    assert [decisions[None, n][0] for n in (12, 20, 300)] == [True, True, False]
    assert decisions["wild", 150] == decisions["rare", 300] == (True, "none")
    assert decisions["copied", 0] == (True, "none")


def test_drop_low_quality_removes_rejected_rows_and_preserves_columns(spark):
    valid_text = generate_text(0, 80)
    rows = [
        (1, valid_text),
        (1, valid_text),
        (2, None),
        (3, valid_text),
        (3, "short"),
        (None, valid_text),
        (None, ""),
    ]
    labels_df = spark.createDataFrame([(1, 1), (None, 0)], LABELS_SCHEMA)
    filtered_df = drop_low_quality(
        documents(spark, rows, "lang", "listed_id"), labels_df
    )
    expected = [(doc_id, valid_text, "extra", "extra") for doc_id in (1, 1, 3, None)]
    assert sort_rows(filtered_df.collect()) == sort_rows(expected)
    assert "NestedLoop" not in corpus.physical_plan(filtered_df)
    assert drop_low_quality(documents(spark, [], "lang"), labels_df).collect() == []


def test_sample_corpus_matches_sql_and_labels(spark, data_dir):
    actual = queries.quality_verdicts(spark, data_dir).toArrow()
    corpus.assert_matches_sql(actual, data_dir, QUALITY_COUNTS_SQL)
    evaluated = actual.to_pandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    pass_rate = evaluated[~evaluated["base_failed"]].groupby("quality")["kept"].mean()
    assert pass_rate[1] >= 0.98 and pass_rate[0] <= 0.05
    assert "pooled" in set(evaluated["guarantee"])
