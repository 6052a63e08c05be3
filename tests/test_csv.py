"""Test CSV parity with Python's parser and lossless round trips. Malformed files are synthetic."""

import csv
import hashlib
import io
import math
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from cellarwork.columns import CORE_COLUMNS, INDEX_COLUMNS, REVIEW_COLUMNS
from cellarwork.errors import MissingInputError
from cellarwork.jobs.cleaning import first_copies, standardize
from cellarwork.plans import exports, streams
from cellarwork.plans.cleaning_sql import WITH_CLEAN
from cellarwork.plans.features_sql import FEATURE_WIDTH, TEXT_WIDTH, WITH_FEATURE_SPACE
from cellarwork.sources import csv_files, csv_parts
from cellarwork.sources.csv_syntax import MAX_FIELD_NEWLINES
from cellarwork.sources.exports import (
    get_source_order_columns,
    read_exports,
    validate_exports,
)
from cellarwork.sources.own_columns import read_csv_with_inferred_schema
from cellarwork.streaming import running
from tests import sample_tables
from tests.comparison import assert_tables_equal, run_sql


@pytest.fixture(params=["data_dir", "odd_dir", "blank_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def parse(content):
    header, *records = [
        row for row in csv.reader(io.StringIO(content, newline="")) if row
    ] or [[]]
    return header, records


def parse_reviews(content):
    header, records = parse(content)
    for record in records:
        values = dict(reversed(list(zip(header, record))))
        yield {name: values.get(name) or None for name in REVIEW_COLUMNS}


def read_export_files(input_dir):
    return (
        pq.read_table(f"{input_dir}/review_exports.parquet")
        .sort_by("file_id")
        .to_pylist()
    )


def read_all_records(input_dir):
    return [
        (file["file_id"], review)
        for file in read_export_files(input_dir)
        for review in parse_reviews(file["content"])
    ]


def write_exports_as_raw_table(input_dir, output_dir):
    """Write input tables with the export records as ``raw_reviews``, numbered in source order."""
    tables = {
        name: pq.read_table(f"{input_dir}/{name}.parquet").to_pylist()
        for name in ("variety_synonyms", "stop_words")
    }
    raw_reviews = [
        {"review_id": i, **review}
        for i, (_, review) in enumerate(read_all_records(input_dir))
    ]
    return sample_tables.write(output_dir, tables | {"raw_reviews": raw_reviews})


def test_records_match_python_csv_parser(spark, folder):
    expected = Counter(
        (file_id, *review.values()) for file_id, review in read_all_records(folder)
    )
    assert (
        Counter(map(tuple, exports.read_review_csv(spark, folder).collect()))
        == expected
    )


def test_validation_matches_python_csv_parser(spark, folder):
    expected = []
    for file in read_export_files(folder):
        header, records = parse(file["content"])
        expected.append(
            (
                file["file_id"],
                file["file_name"],
                len(records),
                sum(len(record) < len(header) for record in records),
                sum(len(record) > len(header) for record in records),
                sum(name in INDEX_COLUMNS for name in header),
                ",".join(name for name in REVIEW_COLUMNS if name not in header),
                ",".join(
                    name
                    for name in header
                    if name not in INDEX_COLUMNS + REVIEW_COLUMNS
                ),
                set(CORE_COLUMNS) <= set(header),
            )
        )
    assert sorted(exports.validate_csv_exports(spark, folder).collect()) == expected


def test_stream_stages_each_record_exactly_once(spark, folder, tmp_path):
    columns = "fingerprint, country_norm, variety_norm, points, price"
    sql = f"{WITH_CLEAN} SELECT {columns} FROM standard ORDER BY review_id"
    rows = run_sql(write_exports_as_raw_table(folder, tmp_path), sql).to_pylist()
    expected = [
        (file_id, *row.values())
        for (file_id, _), row in zip(read_all_records(folder), rows)
    ]
    staged_rows = streams.stream_csv_exports(spark, folder).collect()
    assert Counter(map(tuple, staged_rows)) == Counter(expected)


def test_batch_job_summary_matches_sql(spark, folder, tmp_path):
    sql = f"""{WITH_FEATURE_SPACE}
        SELECT (SELECT count(*) FROM raw_reviews) AS raw_rows, count(*) AS dedup_rows,
            count(*) AS final_rows, (SELECT count(*) FROM vocabulary)::INTEGER AS vocabulary_size,
            {TEXT_WIDTH} AS text_width, {FEATURE_WIDTH} AS feature_width,
            sum(points)::BIGINT AS points_sum, sum(price_winsor) AS price_winsor_sum
        FROM clean"""
    summary = exports.preprocess_csv_exports(spark, folder).toArrow()
    assert_tables_equal(
        summary, run_sql(write_exports_as_raw_table(folder, tmp_path), sql)
    )


def test_large_file_is_split_and_preserves_record_order(
    spark, odd_dir, tmp_path, monkeypatch, setting
):
    multiline_record = sample_tables.to_csv([["-", "-", 'one "long"\r\n\nnote\n' * 40]])
    content = (
        "\n" * 20 + read_export_files(odd_dir)[0]["content"] + multiline_record * 2
    )
    (tmp_path / "a_large.csv").write_bytes(content.encode())
    (tmp_path / "b_small.csv").write_text("title\nlast")
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_parts, "PART_LINES", 8)
    setting("spark.sql.files.maxPartitionBytes", "2000")

    records_df = read_exports(spark, str(tmp_path))
    ordered_df = records_df.orderBy(*get_source_order_columns(records_df)).select(
        *REVIEW_COLUMNS
    )
    expected = [*parse_reviews(content), *parse_reviews("title\nlast")]
    assert [row.asDict() for row in ordered_df.collect()] == expected
    assert records_df.select("part").distinct().count() > 10
    validation_df = validate_exports(csv_files.read_files(spark, str(tmp_path)))
    assert sorted(row.records for row in validation_df.collect()) == [
        1,
        len(expected) - 1,
    ]


def test_split_and_whole_file_reads_agree_on_malformed_quotes(
    spark, tmp_path, monkeypatch, setting
):
    rng = random.Random(0)
    fragments = [
        '"',
        '""',
        ",",
        ",",
        "\n",
        "\n",
        "\r\n",
        "text",
        '5" tall',
        ',"a\nb",',
        "é",
    ]
    bodies = ["".join(rng.choices(fragments, k=4000)) for _ in range(3)]
    bodies.append('5" tall,1\n' + "plain,2\n" * 1500)
    bodies.append('5" tall,1\n' + '"two\nlines",2\n"ends in a break\n",3\n' * 300)
    for num_newlines in (MAX_FIELD_NEWLINES, MAX_FIELD_NEWLINES + 1):
        newlines = "\n" * num_newlines
        bodies.append(f'"far{newlines}apart",1\n"never closed,2{newlines[:9000]}end,3')
    for i, body in enumerate(bodies):
        (tmp_path / f"{i}.csv").write_bytes(f"title,price\n{body}".encode())

    def read_records():
        records_df = read_exports(spark, str(tmp_path))
        rows = sorted(
            records_df.select(
                *get_source_order_columns(records_df), "title", "price"
            ).collect()
        )
        return [(row.file_path, row.title, row.price) for row in rows], max(
            x.place for x in rows
        )

    whole_file_rows, _ = read_records()
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 100)
    monkeypatch.setattr(csv_parts, "PART_LINES", 50)
    setting("spark.sql.files.maxPartitionBytes", "4000")
    split_rows, max_position_in_part = read_records()
    assert split_rows == whole_file_rows
    assert max_position_in_part < 50
    validation_df = validate_exports(csv_files.read_files(spark, str(tmp_path)))
    assert sum(row.records for row in validation_df.collect()) == len(whole_file_rows)


def test_large_file_without_multiline_records_avoids_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    (tmp_path / "large.csv").write_text('title\n5" tall\n' + "plain\n" * 100)
    monkeypatch.setattr(csv_files, "WHOLE_FILE_BYTES", 100)
    read_exports(spark, str(tmp_path)).explain()
    assert not re.search(r"\bExchange\b", capsys.readouterr().out)


def test_stream_rejects_oversized_file(spark, tmp_path, monkeypatch):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "huge.csv").write_text("title\n" * 10)
    monkeypatch.setattr(running, "MAX_WATCHED_FILE_BYTES", 10)
    files_df = running.read_csv_file_stream(spark, str(tmp_path / "in"))
    query = running.Schedule(str(tmp_path / "progress")).append(
        files_df, str(tmp_path / "out")
    )
    with pytest.raises(StreamingQueryException, match="huge.csv is too large"):
        query.awaitTermination()


def infer_type_and_sum(values):
    decimal_pattern = re.compile(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII
    )
    finite = [
        float(x)
        for x in values
        if decimal_pattern.fullmatch(x) and math.isfinite(float(x))
    ]
    non_finite = [
        x for x in values if x in ("NaN", "Inf", "-Inf", "Infinity", "-Infinity")
    ]
    if not values or len(finite) + len(non_finite) < len(values):
        return "string", None
    for dtype, bits in (("int", 31), ("bigint", 63)):
        if all(
            re.fullmatch("[+-]?[0-9]+", x) and -(2**bits) <= int(x) < 2**bits
            for x in values
        ):
            return dtype, sum(finite)
    return "double", sum(finite) if finite else None


def test_inferred_columns_match_python_csv_parser(spark, folder):
    expected, expected_totals = [], []
    for file in read_export_files(folder):
        header, records = parse(file["content"])
        name_counts = Counter(name.lower() for name in header)
        for i, name in enumerate(header):
            values = [record[i] for record in records if record[i:] and record[i]]
            unique_name = (
                f"{name or '_c'}{i}"
                if not name or name_counts[name.lower()] > 1
                else name
            )
            dtype, total = infer_type_and_sum(values)
            counts = len(records), len(values), sum(map(len, values))
            expected.append((file["file_id"], i, unique_name, dtype, *counts))
            expected_totals.append(total and pytest.approx(total))
    actual = sorted(exports.read_csv_own_columns(spark, folder).collect())
    assert [row[:-1] for row in actual] == expected
    assert [row.total for row in actual] == expected_totals


def test_single_file_with_inferred_schema_can_be_cleaned(spark, tmp_path):
    header = ["", "description", "points", "price", "variety", "winery", "x", "X"]
    rows = [
        [1 << 31, "Oaky", "+88", " 1e2", "Syrah", "7", "-Inf"],
        [0, "Dry", "", "5", "", "B"],
    ]
    (tmp_path / "old.csv").write_text(sample_tables.to_csv([header, *rows]))
    df = read_csv_with_inferred_schema(spark, str(tmp_path / "old.csv"))
    assert df.columns == ["_c0", *header[1:6], "x6", "X7"]
    assert [dtype for _, dtype in df.dtypes[:4]] == [
        "bigint",
        "string",
        "int",
        "double",
    ]
    assert df.first() == (1 << 31, "Oaky", 88, 100.0, "Syrah", "7", -math.inf, None)
    cleaned_df = standardize(first_copies(df))
    assert cleaned_df.count() == 2 and not {"title", "taster_name_norm"} & set(
        cleaned_df.columns
    )


def test_manifest_accounts_for_every_record(spark, folder, tmp_path):
    files = read_export_files(folder)
    files += [
        file | {"file_id": (1 << 60) + i}
        for i, file in enumerate(files[:1] + files[-1:])
    ]
    expected = []
    seen_keys = set()
    first_id_by_checksum = {}
    for file_id, name, content in map(dict.values, files):
        keys = [
            "||".join(
                [review["title"] or "", review["winery"] or "", description.lower()]
            )
            for review in parse_reviews(content)
            for description in [
                re.sub("[^A-Za-z0-9]+", " ", review["description"] or "")
            ]
        ]
        checksum = hashlib.sha256(content.encode()).hexdigest()
        seen_count = sum(key in seen_keys for key in keys)
        new_count = len(set(keys) - seen_keys)
        file_metadata = (
            file_id,
            name,
            len(content.encode()),
            checksum,
            first_id_by_checksum.get(checksum),
        )
        expected.append(
            (
                *file_metadata,
                len(keys),
                seen_count,
                len(keys) - seen_count - new_count,
                new_count,
            )
        )
        seen_keys.update(keys)
        first_id_by_checksum.setdefault(checksum, file_id)
    input_dir = sample_tables.write(tmp_path, {"review_exports": files})
    assert sorted(exports.export_manifest(spark, input_dir).collect()) == expected


def test_records_are_serialized_before_single_task_merge(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(
        DataFrameWriter, "text", lambda writer, path: writer._df.explain()
    )
    csv_files.write_csv(
        spark.range(9).selectExpr("id", "id + 1"), str(tmp_path), num_files=1
    )
    _, serialize_plan, merge_plan = capsys.readouterr().out.split("== Physical Plan ==")
    assert "concat_ws" in serialize_plan and "concat_ws" not in merge_plan
    assert (
        "Exchange" not in serialize_plan + merge_plan and "Sort" not in serialize_plan
    )


def test_malformed_quotes_do_not_corrupt_other_records(spark, tmp_path):
    content = '\ufefftitle,price\n5" tall,1\n"a"b,2\nfine,3\n"never closed,4\nlast,5\n'
    (tmp_path / "broken.csv").write_bytes(content.encode() + b"\xff\xfe,6")
    rows = (
        read_exports(spark, str(tmp_path))
        .orderBy("place")
        .select("title", "price")
        .collect()
    )
    assert [row.price for row in rows] == list("123456")
    assert [row.title for row in rows[:3]] == ['5" tall', '"a"b', "fine"]


def test_missing_input_raises_descriptive_error(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no input at .*nowhere"):
        read_exports(spark, str(tmp_path / "nowhere"))
    with pytest.raises(MissingInputError, match="no files"):
        read_exports(spark, str(tmp_path))


@pytest.mark.parametrize("num_files", [1, 3])
def test_export_round_trips_through_python_csv_parser(spark, tmp_path, num_files):
    texts = [
        " padded ",
        "a,b",
        '"',
        "x\ny",
        "x\r\ny",
        "x\ry",
        "\r",
        "\t",
        "\\",
        '\\"',
        "#é🍷",
        "\0",
    ]
    rows = [(text, 0.1 + i / 3, text) for i, text in enumerate(texts)]
    df = spark.createDataFrame(rows, "first string, number double, last string")
    csv_files.write_csv(df, str(tmp_path / "out"), num_files)
    parts = [parse(path.read_bytes().decode()) for path in tmp_path.glob("out/*.csv")]
    assert [header for header, _ in parts] == [df.columns] * num_files
    actual = [
        (first, float(number), last)
        for _, records in parts
        for first, number, last in records
    ]
    assert sorted(actual) == sorted(rows)


def test_merged_export_avoids_single_task_bottleneck(spark, tmp_path):
    sc = spark.sparkContext
    output_dir = tmp_path / "50% of all"
    sc.setLocalProperty("spark.jobGroup.id", "merging")
    try:
        csv_files.write_csv(spark.range(0, 6000, 1, 6), str(output_dir))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    job_stages = [
        tracker.getJobInfo(job_id).stageIds
        for job_id in tracker.getJobIdsForGroup("merging")
    ]
    assert {len(stage_ids) for stage_ids in job_stages} == {1}
    assert [
        tracker.getStageInfo(stage_id).numTasks for (stage_id,) in job_stages
    ].count(6) == 2
    (file,) = output_dir.glob("*.csv")
    assert file.read_text() == "".join(f"{line}\n" for line in ["id", *range(6000)])
    assert list(tmp_path.iterdir()) == [output_dir]


@pytest.mark.parametrize(("size", "num_files"), [(0, 1), (1, 3), (50, 1), (50, 2)])
def test_merged_export_overwrites_previous_output(
    spark, tmp_path, monkeypatch, size, num_files
):
    monkeypatch.setattr("cellarwork.sources.merged_files.PIECE_LINES", 4)
    csv_files.write_csv(spark.range(5), str(tmp_path / "out"), 4)
    df = spark.range(size).selectExpr("repeat('é\n', id % 7) AS `ü,1`")
    csv_files.write_csv(df, f"file://{tmp_path}/out/", num_files)
    parts = [parse(path.read_bytes().decode()) for path in tmp_path.glob("out/[!._]*")]
    assert [header for header, _ in parts] == [["ü,1"]] * num_files
    actual = sorted(record for _, records in parts for record in records)
    assert actual == sorted(["é\n" * (i % 7)] for i in range(size))


def test_failed_export_preserves_previous_output(spark, tmp_path):
    csv_files.write_csv(spark.range(1), str(tmp_path / "out"))
    with pytest.raises(Exception, match="unreadable"):
        failing_df = spark.range(9).selectExpr(
            "if(id = 5, raise_error('unreadable'), id)"
        )
        csv_files.write_csv(failing_df, str(tmp_path / "out"))
    assert [path.read_text() for path in tmp_path.glob("*/*.csv")] == ["id\n0\n"]


def test_exports_single_file_to_hadoop_only_filesystem(
    spark, tmp_path, monkeypatch, capsys
):
    mount_key = "fs.viewfs.mounttable.exports.link./shared"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    df = spark.range(9).selectExpr("id", "id + 1 AS next")
    path = "viewfs://exports/shared/out"
    csv_files.write_csv(df, path)
    ((header, records),) = [
        parse(file.read_text()) for file in tmp_path.glob("out/*.csv")
    ]
    assert [header, *sorted(records)] == [
        df.columns,
        *([f"{x}", f"{x + 1}"] for x in range(9)),
    ]

    monkeypatch.setattr(
        DataFrameWriter, "text", lambda writer, path: writer._df.explain()
    )
    csv_files.write_csv(df, path)
    post_shuffle_plan, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "concat_ws" in pre_shuffle_plan and "concat_ws" not in post_shuffle_plan
