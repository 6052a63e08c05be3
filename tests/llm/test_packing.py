import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cellarwork.errors import SettingError
from cellarwork.llm import queries, word_cache
from cellarwork.llm.packing import assemble_sequences, tokenize_and_chunk, pack_chunks
from cellarwork.llm.packing_plan import (
    best_fit_decreasing,
    count_sequences,
    plan_sequences,
)
from tests.llm.corpus import documents, sort_rows, generate_text, with_edge_case_rows

FRAGMENTS = [*"  \n\taé🙂\xa0\u2003.7", "  ", "the", "日本", "'s"]


def tokenizer_path():
    return word_cache.resolve_tokenizer_path(queries.BYTE_LEVEL_TOKENIZER)


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    tokenizer.encode_special_tokens = True
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            yield doc_id, chunk_index, start, end - start, np.array(
                ids[start:end], "<u4"
            ).tobytes()


def pack_and_validate(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence_chunks in sequences.values():
        *offsets, total = accumulate(
            (chunk.length for chunk in sequence_chunks), initial=0
        )
        assert [
            chunk.offset for chunk in sequence_chunks
        ] == offsets and total <= capacity
    return sequences


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.dictionaries(
        st.integers(1, 40), st.one_of(st.integers(1, 4), st.integers(1, 10**12))
    )
)
def test_plan_uses_each_chunk_once_and_is_no_worse_than_best_fit(counts):
    plan, used = plan_sequences(counts, 40), Counter()
    for lengths, repeats in plan:
        assert repeats > 0 and sum(lengths) <= 40
        for length in lengths:
            used[length] += repeats
    assert used == counts
    assert count_sequences(plan) <= count_sequences(best_fit_decreasing(counts, 40))


def test_exact_fit_packing_uses_fewer_sequences_than_best_fit():
    counts = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert count_sequences(best_fit_decreasing(counts, 100)) == 1100
    assert sorted(plan_sequences(counts, 100)) == [
        ((27, 27, 23, 23), 300),
        ((51, 26, 23), 600),
    ]


def test_exact_fit_packing_uses_only_available_chunks():
    assert plan_sequences({60: 1, 20: 1}, 100) == [((60, 20), 1)]


@pytest.mark.parametrize("cache_bytes", [word_cache.MAX_CACHE_BYTES, 0])
def test_word_cache_matches_full_text_tokenization(spark, monkeypatch, cache_bytes):
    monkeypatch.setattr(word_cache, "MAX_CACHE_BYTES", cache_bytes)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    rng = Random(0)
    cache = word_cache.WordCache(spark, tokenizer)
    for _ in range(3):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(30))) for _ in range(500)
        ]
        assert cache.encode(pa.array(texts)).to_pylist() == [
            tokenizer.encode(x).ids for x in texts
        ]


def test_edge_case_documents_are_chunked_packed_and_assembled_losslessly(spark):
    boundary_texts = ["a" + " a" * (num_tokens - 2) for num_tokens in (64, 65, 128)]
    texts = [
        *(generate_text(n, n) for n in range(60)),
        *boundary_texts,
        "a <|endoftext|> b",
    ]
    rows = with_edge_case_rows(texts)
    chunks_df = tokenize_and_chunk(
        documents(spark, rows, "length", "ids", "id"), tokenizer_path(), 64
    )
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "1 AS rank", "2 AS salt", "3 AS offset"), 64
    )
    actual = packed_df.collect()
    assert sort_rows(chunk[:5] for chunk in actual) == sort_rows(
        expected_pieces(rows, 64)
    )
    assert {(chunk.rank, chunk.salt) for chunk in actual} == {(1, 2)}
    sequences = pack_and_validate(actual, 64)
    for row in assemble_sequences(packed_df).collect():
        sequence_chunks = sequences.pop(row.sequence_id)
        assert row.ids == b"".join(chunk.ids for chunk in sequence_chunks)
        assert row.documents == [chunk.doc_id for chunk in sequence_chunks]
    assert not sequences


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    def pack_with_partitions(num_partitions):
        df = spark.range(0, 6000, numPartitions=num_partitions)
        return pack_chunks(
            df.selectExpr("id", "IF(id % 2 = 0, 7, 1 + id % 49) AS length"), 50
        )

    first = pack_with_partitions(1).collect()
    second = pack_with_partitions(5).collect()
    assert sorted(first) == sorted(second)
    assert (
        len(pack_and_validate(first, 50))
        <= 1.01 * sum(chunk.length for chunk in first) / 50
    )


def test_accepts_empty_input_and_rejects_invalid_lengths(spark):
    assert (
        pack_chunks(
            tokenize_and_chunk(documents(spark, []), tokenizer_path())
        ).collect()
        == []
    )
    with pytest.raises(SettingError, match="length of 1 to 10"):
        pack_chunks(spark.sql("SELECT explode(array(3, 11, NULL)) AS length"), 10)


def test_sample_corpus_packing_is_near_optimal(spark, data_dir):
    actual = queries.packed_pieces(spark, data_dir).collect()
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = expected_pieces(zip(*table.to_pydict().values()), 2048)
    assert sorted(row[:5] for row in actual) == sorted(
        (*x[:4], zlib.crc32(x[4])) for x in expected
    )
    assert (
        len(pack_and_validate(actual, 2048))
        <= 2 + sum(row.length for row in actual) / 2048
    )
