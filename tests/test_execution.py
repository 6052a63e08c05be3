"""Tests for staging intermediate tables and for query plan properties that matter at scale."""

import re
from types import SimpleNamespace

import pytest

from cellarwork import execution
from cellarwork.errors import SettingError
from cellarwork.plans import cleaning, reports
from cellarwork.sources import files


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_stage_writes_to_shared_dir(spark, tmp_path, setting):
    setting("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    setting(execution.SHARED_DIR_CONFIG_KEY, str(tmp_path))
    staged_df = execution.stage(spark.range(5), "numbers")
    assert staged_df.count() == 5
    assert all(str(tmp_path) in path for path in staged_df.inputFiles())


def test_scratch_per_pass_retains_last_two_dirs_and_cleans_up_on_exit(spark):
    with execution.scratch_per_pass(spark) as next_scratch:
        folders = [next_scratch().folder for _ in range(4)]
        assert [files.exists(spark, folder) for folder in folders] == [
            False,
            False,
            True,
            True,
        ]
    assert not any(files.exists(spark, folder) for folder in folders)


def test_scratch_scope_deletes_only_files_staged_in_scope(spark):
    def stage_file():
        return execution.stage(spark.range(1), "numbers").inputFiles()[0]

    paths = [stage_file()]
    with execution.scratch_scope(spark):
        paths += [stage_file(), *execution.run_concurrently(spark, stage_file)]
    paths.append(stage_file())
    assert [files.exists(spark, path) for path in paths] == [True, False, False, True]


def test_shared_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(SettingError, match="spark.checkpoint.dir"):
        execution.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, numPartitions=spark.sparkContext.defaultParallelism)
    assert execution.repartition_small_scan(df, "id") is df


def test_report_prunes_columns_and_deduplicates_with_partial_aggregation(
    spark, odd_dir, capsys
):
    plan = get_query_plan(reports.top_countries(spark, odd_dir), capsys)
    scanned_columns = re.findall(
        r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]
    )
    assert set(scanned_columns) == {
        "review_id",
        "country",
        "description",
        "title",
        "winery",
    }
    assert "partial_min_by" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("query", [cleaning.winsorize_prices])
def test_fitted_state_is_applied_in_jvm_without_shuffle(spark, odd_dir, capsys, query):
    plan = get_query_plan(query(spark, odd_dir), capsys)
    assert not re.search(r"\bExchange\b|EvalPython|Cartesian|NestedLoop", plan)
    assert plan.count(r"\P{Alpha}") <= 1
