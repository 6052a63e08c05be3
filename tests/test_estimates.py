"""Tests that approximate aggregates and samples stay within tolerance of the exact values."""

import math
import statistics

import pytest

from cellarwork.columns import NAME_COLUMNS
from cellarwork.plans import cleaning, reports
from cellarwork.plans.cleaning_sql import CLEAN_TABLE, WITH_CLEAN
from tests import sample_tables
from tests.comparison import run_sql, to_pandas


@pytest.fixture(params=["data_dir", "odd_dir", "blank_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def values_near_quantile(sorted_values, quantile):
    min_rank = math.floor((quantile - 0.0001) * len(sorted_values))
    return sorted_values[
        max(min_rank, 1) - 1 : math.ceil((quantile + 0.0001) * len(sorted_values))
    ]


def test_medians_of_small_groups_are_exact(spark, folder):
    prices_by_group = {}
    for row in run_sql(folder, CLEAN_TABLE).to_pylist():
        prices_by_group.setdefault(
            (row["country_norm"], row["variety_norm"]), []
        ).append(row["price"])
    expected = set()
    for key, values in prices_by_group.items():
        non_null = sorted(value for value in values if value is not None)
        median = statistics.median_low(non_null) if non_null else None
        expected.add((*key, len(values), len(non_null), median))
    assert (
        set(map(tuple, reports.approx_group_medians(spark, folder).collect()))
        == expected
    )


def test_median_of_large_group_is_within_rank_error(spark, tmp_path):
    prices = [1 + i * 7919 % 30_011 for i in range(30_000)]
    rows = [
        sample_tables.make_review(
            i, title=str(i), country="c", variety="v", price=str(price)
        )
        for i, price in enumerate(prices)
    ]
    folder = sample_tables.write(tmp_path, {"raw_reviews": rows})
    (group,) = reports.approx_group_medians(spark, folder).collect()
    assert group[-1] in values_near_quantile(sorted(prices), 0.5)


def test_price_quantiles_are_within_rank_error(spark, folder):
    clean_table = run_sql(folder, CLEAN_TABLE)
    estimates = reports.approx_price_quantiles(spark, folder).collect()
    assert len(estimates) == (10 if len(clean_table["price"].drop_null()) else 0)
    for row in estimates:
        sorted_values = sorted(clean_table[row.column_name].drop_null().to_pylist())
        assert row.priced == len(sorted_values)
        assert row.estimate in values_near_quantile(sorted_values, row.percent / 100)


def test_cardinalities_are_within_five_percent(spark, folder):
    pdf = run_sql(folder, f"{WITH_CLEAN} SELECT * FROM standard").to_pandas()
    estimates = reports.approx_category_cardinality(spark, folder).collect()
    assert [row.column_name for row in estimates] == list(NAME_COLUMNS)
    for name, non_null_count, raw_distinct, norm_distinct in estimates:
        assert non_null_count == pdf[f"{name}_norm"].count()
        assert raw_distinct == pytest.approx(pdf[name].nunique(), rel=0.05, abs=2)
        assert norm_distinct == pytest.approx(
            pdf[f"{name}_norm"].nunique(), rel=0.05, abs=2
        )


def test_sample_contains_about_ten_percent_of_each_country(spark, folder):
    clean_pdf = run_sql(folder, CLEAN_TABLE).to_pandas().set_index("review_id")
    sample_pdf = to_pandas(cleaning.sample_reviews(spark, folder), "review_id")
    assert sample_pdf.index.is_unique
    assert (
        sample_pdf["title"].tolist()
        == clean_pdf.loc[sample_pdf.index, "title"].tolist()
    )
    for ids in [clean_pdf.index, *clean_pdf.groupby("country_norm").groups.values()]:
        assert abs(
            ids.isin(sample_pdf.index).sum() - len(ids) / 10
        ) <= 3 + 1.5 * math.sqrt(len(ids))
