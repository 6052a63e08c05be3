"""Tests for DataFrame operators against brute-force results, including large-input code paths."""

import math
import random

import pytest
from pyspark.sql import functions as F

from cellarwork.operators import lookups
from cellarwork.operators.clipping import ClipBounds
from cellarwork.operators.deduplication import filter_new_rows, keep_first
from cellarwork.operators.imputation import GroupMedians
from cellarwork.operators.missing import fill_or_drop, missing_report
from cellarwork.operators.quantiles import exact_quantiles
from cellarwork.operators.synonyms import canonicalize
from cellarwork.sources.dictionaries import default_synonyms


@pytest.fixture(params=["broadcast", "shuffled"])
def join_path(request, monkeypatch):
    if request.param == "shuffled":
        monkeypatch.setattr(lookups, "BROADCAST_ROWS", 1)
    return request.param


def test_quantiles_are_exact_for_narrow_and_wide_value_ranges(spark, join_path):
    rng = random.Random(1)
    groups = {
        "crowded": [20 + rng.random() * 1e-9 for _ in range(3000)],
        "wide": [
            rng.choice([-1, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(500)
        ],
        "repeated": [5.0] * 2000 + [1.0, 9.0],
        None: [0.0, -2.5, 7.0, 7.0],
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    rows += [("none", None), ("wide", None), ("wide", math.nan)]
    percentiles = [1, 50, 99, 100]
    result = exact_quantiles(
        spark.createDataFrame(rows, "key string, number double"),
        "number",
        percentiles,
        ["key"],
    )
    assert result.fits_broadcast == (join_path == "broadcast")
    assert {(row.key, row.percent): row.quantile for row in result.table.collect()} == {
        (key, percentile): sorted(values)[math.ceil(len(values) * percentile / 100) - 1]
        for key, values in groups.items()
        for percentile in percentiles
    }


def test_clipping_changes_only_out_of_bounds_values(spark):
    df = spark.range(1, 202).select(
        F.nullif("id", F.lit(201)).cast("double").alias("value")
    )
    bounds = ClipBounds.fit(df, "value")
    assert bounds == ClipBounds(2.0, 198.0)
    clipped = dict(df.select("value", bounds.clip(F.col("value"))).collect())
    assert {old: new for old, new in clipped.items() if old != new} == {
        1: 2,
        199: 198,
        200: 198,
    }


def test_imputation_uses_lower_median_of_groups_with_non_null_keys(spark, join_path):
    priced_rows = [("a", 10), ("a", 20), ("a", 30), ("a", 40), (None, 5)]
    null_price_rows = [("a", None), ("b", None), (None, None)]
    df = spark.createDataFrame(priced_rows + null_price_rows, "key string, price int")
    imputed_rows = (
        GroupMedians.fit(df, "price", ["key"]).fill(df, "price", "filled").collect()
    )
    assert {(row.key, row.price): row.filled for row in imputed_rows} == {
        **{pair: pair[1] for pair in priced_rows},
        **dict(zip(null_price_rows, [20, None, None])),
    }
    assert len(imputed_rows) == 8


def test_keep_first_does_not_mix_values_across_duplicates(spark):
    df = spark.range(0, 30_000, numPartitions=4).select(
        "id",
        F.when(F.col("id") < 20_000, -1).otherwise(F.col("id")).alias("key"),
        F.nullifzero("id").alias("value"),
    )
    deduplicated_df = keep_first(df, "key", ["id"])
    assert deduplicated_df.count() == 10_001
    assert deduplicated_df.filter("key = -1").select(
        "id", "value", "copies"
    ).collect() == [(0, None, 20_000)]


def test_filter_new_rows_excludes_existing_keys(spark, join_path):
    batch_df = spark.createDataFrame(
        [("a", 1), ("b", 2), ("c", 3)], "key string, value int"
    )
    existing_df = spark.createDataFrame([("b",), ("b",), ("z",)], "key string")
    assert sorted(filter_new_rows(batch_df, existing_df, "key").collect()) == [
        ("a", 1),
        ("c", 3),
    ]


def test_canonicalize_does_not_repeat_lookup_after_stripping_suffix(spark):
    expected = {
        "shiraz": "syrah",
        "red blend": "red",
        "cabernet blend": "cabernet",
        "a blend b blend": "a b",
        "blend": "blend",
        None: None,
    }
    df = spark.createDataFrame([(name,) for name in expected], "name string")
    canonical_df = canonicalize(df, "name", "merged", default_synonyms(spark), " blend")
    assert dict(canonical_df.collect()) == expected


def test_missing_report_treats_only_spaces_as_blank_and_rounds_half_up(spark):
    rows = [(" ", 1.0), ("\t", math.nan)] + [("x", 1.0)] * 30
    df = spark.createDataFrame(rows, "text string, number double")
    report_df = missing_report(df, ["number", "text"])
    assert report_df.collect() == [("text", 1, 0.0313, 1), ("number", 0, 0.0, 2)]


def test_fill_or_drop_rules_are_configurable(spark):
    df = spark.createDataFrame([(1, None), (None, "x")], "number int, text string")
    assert fill_or_drop(df, ["number"], {"text": "?"}).collect() == [(1, "?")]
    assert fill_or_drop(df, [], {}).collect() == df.collect()


@pytest.mark.parametrize(
    ("width", "fits"), [(10, True), (1000, True), (100_000, False)]
)
def test_lookup_measures_wide_rows_without_collecting_them(
    spark, monkeypatch, width, fits
):
    df = spark.range(20).withColumn("note", F.repeat(F.lit("x"), width))
    original_to_arrow = type(df).toArrow
    collected_tables = []

    def spy_to_arrow(self):
        collected_tables.append(original_to_arrow(self))
        return collected_tables[-1]

    monkeypatch.setattr(lookups, "BROADCAST_BYTES", 50_000)
    monkeypatch.setattr(type(df), "toArrow", spy_to_arrow)
    lookup = lookups.Lookup.of(df)
    assert lookup.fits_broadcast == fits
    assert (
        sum(table.nbytes for table in collected_tables)
        <= 20 * lookups.ESTIMATED_ROW_BYTES
    )
    joined_df = lookup.join_to(spark.range(19, 21), ["id"])
    assert sorted(joined_df.collect()) == [(19, "x" * width), (20, None)]
