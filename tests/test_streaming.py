"""Test that streaming matches batch results regardless of arrival order, batching and restarts."""

from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from cellarwork.jobs.layout import OutputLayout
from cellarwork.plans import streams, streams_sql
from cellarwork.sources import files
from cellarwork.streaming import keyed_table
from cellarwork.streaming.reviews import stage_exports
from cellarwork.streaming.running import Schedule, read_csv_file_stream
from tests import sample_tables
from tests.comparison import assert_tables_equal, run_sql


def delete_last_commit(checkpoint_path):
    """Simulate a crash after a micro-batch writes its output but before it is committed."""
    commits_dir = Path(checkpoint_path, "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.mark.parametrize(
    ("query", "name", "sql"),
    [
        (streams.stream_featurize_reviews, "feed_model_ready", streams_sql.FEED_SLOTS),
        (
            streams.stream_deduplicate_reviews,
            "register",
            streams_sql.NEW_REVIEW_REGISTER,
        ),
        (
            streams.stream_missing_by_day,
            "missing_by_day",
            streams_sql.MISSING_VALUES_BY_DAY,
        ),
    ],
    ids=["featurize", "deduplicate", "missing"],
)
def test_late_data_and_replayed_batches_do_not_affect_results(
    spark, odd_dir, tmp_path, monkeypatch, setting, query, name, sql
):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    setting("spark.sql.session.timeZone", "Asia/Tokyo")
    tables = sample_tables.make_edge_case_tables()
    layout = OutputLayout(str(tmp_path / "out"))
    for table in ("raw_reviews", "variety_synonyms", "stop_words"):
        pq.write_table(
            sample_tables.as_table(table, tables[table]), tmp_path / f"{table}.parquet"
        )
    source_dir = tmp_path / "new_reviews.parquet"
    source_dir.mkdir()
    reversed_reviews = sample_tables.as_table(
        "new_reviews", tables["new_reviews"][::-1]
    )
    for start in range(0, len(reversed_reviews), 13):
        pq.write_table(
            reversed_reviews.slice(start, 13), source_dir / f"{start}.parquet"
        )
        result_df = query(spark, str(tmp_path), layout.root)
        delete_last_commit(layout.checkpoint(name))
    result_df = query(spark, str(tmp_path), layout.root)
    assert_tables_equal(result_df.toArrow(), run_sql(odd_dir, sql))


def test_read_skips_superseded_and_incomplete_batches(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed_table, "SNAPSHOT_EVERY", 2)
    batches = [spark.sql(f"SELECT {i % 3} AS key, {i} AS value") for i in range(5)]
    table = keyed_table.KeyedTable(str(tmp_path), ["key"], batches[0].schema)
    assert table.read(spark).collect() == []
    for batch_id, batch_df in enumerate(batches):
        table.update(batch_df, batch_id)
    for subdir in ("changes", "snapshots"):
        (tmp_path / subdir / "5").mkdir()

    monkeypatch.setattr(files, "exists", exists_spy := Mock(wraps=files.exists))
    assert sorted(table.read(spark).collect()) == [(0, 3), (1, 4), (2, 2)]
    checked_dirs = {
        Path(call.args[1]).parent.relative_to(tmp_path)
        for call in exists_spy.call_args_list
    }
    assert checked_dirs == set(
        map(Path, ("snapshots/3", "snapshots/5", "changes/4", "changes/5"))
    )


def test_file_stream_ingests_each_file_exactly_once(spark, tmp_path):
    source_dir = tmp_path / "inbox"
    staging_path = str(tmp_path / "staging")
    config = Schedule(str(tmp_path / "checkpoint"))
    source_dir.mkdir()
    for name, content in (
        ("a", 'title,price\nOne,"1,200"\n'),
        ("b", "price,title\r\n0,Twö\r\n"),
    ):
        (source_dir / f"{name}.csv").write_bytes(content.encode())
        stage_exports(
            read_csv_file_stream(spark, str(source_dir)), staging_path, config
        ).awaitTermination()
        delete_last_commit(config.checkpoint_path)
    staged_rows = (
        spark.read.parquet(staging_path).select("title_norm", "price").collect()
    )
    assert sorted(staged_rows) == [("one", 1200.0), ("two", None)]
