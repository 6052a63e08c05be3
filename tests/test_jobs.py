"""Tests for batch job outputs, idempotency and recovery from interrupted runs."""

import logging
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cellarwork.columns import REQUIRED_COLUMNS
from cellarwork.errors import MissingColumnsError, MissingStateError, TooLargeError
from cellarwork.features import categories
from cellarwork.features.space import FeatureSpace
from cellarwork.jobs import merging
from cellarwork.jobs.cleaning import CleaningRules, run_cleaning
from cellarwork.jobs.layout import OutputLayout
from cellarwork.plans.dataset import Dataset
from cellarwork.plans.exports import preprocess_csv_exports
from cellarwork.sources import tables
from cellarwork.sources.state import State, load_state, save_state
from tests.comparison import assert_tables_equal


@pytest.fixture(scope="module")
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(scope="module")
def out(tmp_path_factory):
    return OutputLayout(str(tmp_path_factory.mktemp("outputs")))


@pytest.fixture(scope="module")
def cleaned(data, out):
    return run_cleaning(
        data.reviews(), data.synonyms, out.clean_table, out.cleaning_state
    )


def test_cleaning_is_invariant_to_order_partitioning_and_later_duplicates(
    data, cleaned, tmp_path, caplog
):
    raw_df = data.reviews()
    duplicates_df = raw_df.withColumns(
        {"review_id": F.col("review_id") + (1 << 50), "price": F.lit("999")}
    )
    shuffled_df = duplicates_df.union(raw_df).repartition(7, "country")
    paths = str(tmp_path / "clean"), str(tmp_path / "state")
    raw_df.limit(3).write.parquet(paths[0])
    with caplog.at_level(logging.INFO, "cellarwork"):
        result = run_cleaning(shuffled_df, data.synonyms, *paths)
    assert_tables_equal(result.table.toArrow(), cleaned.table.toArrow())
    assert f"kept {cleaned.distinct_rows} of {2 * cleaned.raw_rows} rows" in caplog.text


@pytest.mark.parametrize("column", REQUIRED_COLUMNS)
def test_cleaning_error_names_missing_column(data, tmp_path, column):
    with pytest.raises(MissingColumnsError, match=column):
        run_cleaning(
            data.reviews().drop(column), data.synonyms, str(tmp_path), str(tmp_path)
        )


def test_write_table_uses_64_mib_row_groups(spark, tmp_path):
    payload_expr = "aggregate(sequence(1, 16), X'', (x, n) -> x || unhex(sha2(id || ' ' || n, 512)))"
    tables.write_table(
        spark.range(0, 80_000, 1, 1).selectExpr(f"{payload_expr} AS x"), str(tmp_path)
    )
    (metadata,) = map(pq.read_metadata, tmp_path.glob("*.parquet"))
    assert metadata.num_row_groups == 2
    assert metadata.row_group(0).total_byte_size == pytest.approx(64 << 20, rel=0.05)


def test_loading_missing_or_partially_saved_state_raises(spark, tmp_path):
    def raise_disk_full():
        raise OSError("disk full")

    path = str(tmp_path)
    with pytest.raises(MissingStateError, match="no complete feature state"):
        FeatureSpace.load(spark, path)
    save_state(spark, path, "toy", State({"old": 1}, {"old": spark.range(1)}))
    with pytest.raises(OSError):
        save_state(spark, path, "toy", State({"new": 2}), raise_disk_full)
    with pytest.raises(MissingStateError):
        load_state(spark, path, "toy")
    save_state(spark, path, "toy", State({"new": 2}))
    assert load_state(spark, path, "toy") == State({"new": 2})


def test_category_index_rejects_high_cardinality_column(cleaned, monkeypatch):
    monkeypatch.setattr(categories, "MAX_LABELS", 3)
    with pytest.raises(TooLargeError, match="labels in title_norm"):
        categories.CategoryIndex.fit(cleaned.table, ["title_norm"])


@pytest.mark.parametrize("keeps_fingerprints", [True, False])
def test_merge_is_resumable_and_idempotent(data, cleaned, tmp_path, keeps_fingerprints):
    batch_df = cleaned.rules.clean_batch(data.reviews("new_reviews"))
    baseline_path = str(tmp_path / "at_once")
    interrupted_path = str(tmp_path / "interrupted")
    for path in (baseline_path, interrupted_path):
        if keeps_fingerprints:
            merging.initialize_store(cleaned.table, "raw", path)
        else:
            cleaned.table.write.parquet(path)
    expected = merging.merge_batch(batch_df, "new", baseline_path).toArrow()
    assert (
        cleaned.distinct_rows
        < expected.num_rows
        < cleaned.distinct_rows + batch_df.count()
    )
    merging.merge_batch(batch_df.filter("review_id < 10"), "new", interrupted_path)
    # Simulate a killed write: a task finished, but the job never committed its output.
    batch_df.write.parquet(f"{interrupted_path}/_temporary/0/task_0_0000_m_000000")
    for _ in range(2):
        assert_tables_equal(
            merging.merge_batch(batch_df, "new", interrupted_path).toArrow(), expected
        )
