"""End-to-end CLI tests, from CSV ingestion to predictions."""

import pandas as pd
import pytest

from cellarwork.cli import main
from cellarwork.columns import CLEAN_COLUMNS
from tests import sample_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@name`` to a path under ``tmp_path``."""
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


def test_pipeline_handles_initial_and_incremental_loads(run, tmp_path, caplog):
    initial_export, incremental_export, *_ = sample_tables.make_edge_case_tables()[
        "review_exports"
    ]
    (tmp_path / "first.csv").write_bytes(initial_export["content"].encode())
    (tmp_path / "later.csv").write_bytes(incremental_export["content"].encode())

    def read_table(name):
        return pd.read_parquet(tmp_path / name)

    command = "preprocess --input @first.csv --clean @clean --model-ready @ready --state @state"
    assert run(f"{command} --report @summary") == run(f"{command} --report @again") == 0
    assert read_table("summary").equals(read_table("again"))
    assert caplog.text.count("Missing in") == 10
    initial_count = read_table("summary")["final_rows"][0]
    assert read_table("clean").columns.tolist() == list(CLEAN_COLUMNS)
    assert len(read_table("clean")) == len(read_table("ready")) == initial_count

    assert run("validate --input @later.csv --report @checked") == 0
    assert run("apply --input @later.csv --state @state --output @later_ready") == 0
    assert run("merge --input @later.csv --state @state --clean @clean") == 0
    assert (
        initial_count
        < len(read_table("clean"))
        < initial_count + len(read_table("later_ready"))
    )

    assert (
        run(
            "train --clean @clean --predict high_score --learner logistic --model @model"
        )
        == 0
    )
    assert run("score --clean @later_ready --model @model --output @scored") == 0
    assert set(read_table("scored")["prediction"]) <= {"true", "false"}

    assert run("export --clean @clean --output @shared") == 0
    assert run("clean --input @shared --clean @recleaned --state @new_state") == 0
    assert (
        run("featurize --clean @recleaned --model-ready @ready --state @new_state") == 0
    )
    assert run("watch --input @shared --output @staging --checkpoint @progress") == 0
    assert (
        len(read_table("ready"))
        == len(read_table("staging"))
        == len(read_table("clean"))
    )


def test_rejects_invalid_header_and_transliterates_non_latin_scripts(
    run, tmp_path, caplog
):
    header = "description,points,price,variety,winery\n"
    records = "Oaky,88,9,Syrah,Массандра\nDry,89,8,Syrah,Massandra\n"
    (tmp_path / "good.csv").write_bytes((header + records).encode())
    (tmp_path / "wrong.csv").write_bytes((header.title() + records).encode())
    output_args = "--clean @clean --state @state"
    assert run(f"clean --input @good.csv {output_args} --all-scripts") == 0
    assert run(f"clean --input @wrong.csv {output_args}") == 1
    assert run(f"preprocess --input @wrong.csv {output_args} --model-ready @ready") == 1
    assert "lacks required columns: description, points" in caplog.text
    (tmp_path / "later.csv").write_bytes(f"{header}Sweet,90,7,Syrah,МАССАНДРА".encode())
    assert run(f"merge --input @later.csv {output_args}") == 0
    assert (
        pd.read_parquet(tmp_path / "clean")["winery_norm"].tolist() == ["massandra"] * 3
    )


def test_queries_run_by_name(run, odd_dir, capsys):
    assert run(f"query top_varieties --data {odd_dir}") == 0
    assert "syrah" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("line", "message"),
    [
        (
            "preprocess --input @none --clean @a --model-ready @b --state @c",
            "no input at",
        ),
        ("apply --input @a --state @none --output @b", "no complete feature state"),
        ("export --clean @out/clean --output @out", "must not be, or lie inside"),
        (
            "train --clean @a --predict points --learner logistic --model @b",
            "cannot predict",
        ),
    ],
)
def test_failures_log_message_and_return_nonzero_exit_code(run, caplog, line, message):
    assert run(line) == 1
    assert message in caplog.text
