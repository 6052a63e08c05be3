"""End-to-end corpus pipeline tests. The password and low-quality text are synthetic."""

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from tests.llm.test_packing import pack_and_validate, expected_pieces

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)
LABELS_SCHEMA = pa.schema({"doc_id": "int64", "quality": "int32"})


def write_tables(directory, docs, labels):
    for name, rows, schema in (
        ("documents", docs, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        with_extra_column = table.append_column(
            "id", pa.array([0] * len(table), pa.int64())
        )
        pq.write_table(with_extra_column, directory / f"{name}.parquet")
    return str(directory)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean = {doc_id: generate_text(doc_id, 70) for doc_id in range(200)}
    with_secret = {200: f"{generate_text(200, 70)} password = hunter2hunter2"}
    duplicates = {201: clean[0], 202: clean[1].replace(" ", "  ").capitalize()}
    low_quality = {203: generate_text(203, 70).replace(" ", " ### ")}
    edge_cases = dict(enumerate(EDGE_CASE_TEXTS, start=300))
    texts = clean | with_secret | duplicates | low_quality | edge_cases
    docs = [
        (doc_id, text, None, None, text and len(text) or None)
        for doc_id, text in texts.items()
    ]
    input_dir = write_tables(
        tmp_path, [*docs, docs[5]], [(doc_id, 1) for doc_id in clean]
    )

    packed = corpus_pipeline.run(spark, input_dir, f"{input_dir}/out").collect()
    filtered, deduplicated, masked = (
        pd.read_parquet(f"{input_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES[:3]
    )
    longest = {max(edge_cases): EDGE_CASE_TEXTS[-1]}
    assert sorted(filtered["doc_id"]) == sorted(
        [5, *clean, *with_secret, *duplicates, *longest]
    )
    assert sorted(deduplicated["doc_id"]) == [*clean, *with_secret, *longest]
    expected_texts = (
        clean | longest | {200: f"{generate_text(200, 70)} password = [SECRET]"}
    )
    assert dict(zip(masked["doc_id"], masked["text"])) == expected_texts
    assert masked["n_chars"].equals(masked["text"].str.len())
    assert all(
        list(df) == [*DOCUMENTS_SCHEMA.names, "id"]
        for df in (filtered, deduplicated, masked)
    )
    actual = sorted((*row[:4], row.ids) for row in packed)
    assert actual == sorted(expected_pieces(expected_texts.items(), 2048))
    pack_and_validate(packed, 2048)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(tmp_path, [], [])).collect() == []
