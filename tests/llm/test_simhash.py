from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cellarwork.llm import queries, simhash
from cellarwork.llm.bit_slices import find_hamming_pairs
from cellarwork.llm.simhash import SimHashSettings, drop_near_duplicates, simhash_groups
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)
from tests.llm.test_components import reference_components


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_groups(rows):
    hashed_rows = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    fingerprints = {fingerprint for _, fingerprint in hashed_rows}
    edges = [
        (a, b) for a, b in combinations(fingerprints, 2) if (a ^ b).bit_count() <= 2
    ]
    roots = reference_components(fingerprints, edges)
    group_ids = {}
    for doc_id, fingerprint in sorted(row for row in hashed_rows if row[0] is not None):
        group_ids.setdefault(roots[fingerprint], doc_id)
    return [
        (doc_id, fingerprint, group_ids.get(roots[fingerprint]))
        for doc_id, fingerprint in hashed_rows
    ]


def generate_clustered_fingerprints(size, num_flips, seed):
    """Generate fingerprints by flipping random bits in one of three cluster centers."""
    rng = np.random.default_rng(seed)
    noise = np.uint64(1) << rng.integers(0, 64, (size, num_flips), dtype=np.uint64)
    centers = rng.integers(0, 2**64, 3, dtype=np.uint64)
    return rng.choice(centers, size) ^ np.bitwise_xor.reduce(noise, axis=1)


def generate_near_duplicates():
    base_texts = [generate_text(seed, 900) for seed in range(4)]
    variants = [
        f"{base} {generate_text(n, n % 9)}" for base in base_texts for n in range(18)
    ]
    return [
        *variants,
        base_texts[0].upper(),
        *(generate_text(seed, 40) for seed in range(10, 30)),
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_hamming_pairs_match_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(700, 2, radius)
    stops = np.repeat([1, 65, 128, 700], [1, 64, 63, 572])
    actual = [
        pair
        for batch in find_hamming_pairs(fingerprints, stops, radius)
        for pair in zip(*batch)
    ]
    within_radius = np.triu(
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= radius, k=1
    )
    assert sorted(actual) == list(
        zip(*np.nonzero(within_radius & (np.arange(700) < stops[:, None])))
    )


def test_splits_oversized_buckets_without_losing_pairs(spark):
    fingerprints = np.unique(generate_clustered_fingerprints(900, 2, 0))
    nodes_df = spark.createDataFrame(
        [(value,) for value in fingerprints.view(np.int64).tolist()], ["node"]
    )
    buckets_df = simhash._assign_buckets(nodes_df, SimHashSettings(bucket_rows=40))
    bucket_members = [
        row[1]
        for row in buckets_df.groupBy("bucket").agg(F.collect_list("node")).collect()
    ]
    assert max(map(len, bucket_members)) <= 40
    candidate_pairs = {
        frozenset(pair) for bucket in bucket_members for pair in combinations(bucket, 2)
    }
    neighbor_indices = np.argwhere(
        np.triu(np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= 2, k=1)
    )
    assert len(neighbor_indices) > 1000
    assert (
        set(map(frozenset, fingerprints.view(np.int64)[neighbor_indices].tolist()))
        <= candidate_pairs
    )


def test_groups_match_brute_force(spark):
    rows = with_edge_case_rows(generate_near_duplicates())
    actual = simhash_groups(
        documents(spark, rows, "fingerprint", "node", "id")
    ).collect()
    expected = reference_groups(rows)
    assert sort_rows(
        (doc_id, fingerprint % 2**64, group_id)
        for doc_id, fingerprint, group_id in actual
    ) == sort_rows(expected)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) - 10


def test_deduplication_keeps_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 80) for seed in range(3))
    rows = [
        (5, first),
        (5, first),
        (6, first),
        (None, first),
        (None, second),
        (None, second),
    ]
    rows += [(6, third), (7, third), (8, None), (9, ""), (10, "alone")]
    actual = drop_near_duplicates(
        documents(spark, rows, "key", "row", "listed_id")
    ).collect()
    expected = [(5, first), (None, second), (6, third), (8, None), (10, "alone")]
    assert sort_rows(actual) == sort_rows(
        (*row, "extra", "extra", "extra") for row in expected
    )


def test_deduplication_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_sample_corpus_matches_brute_force(spark, data_dir):
    table = pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
    expected = [
        (doc_id, f"{fingerprint:016x}", group_id)
        for doc_id, fingerprint, group_id in reference_groups(
            zip(*table.to_pydict().values())
        )
    ]
    assert sorted(queries.simhash_near_duplicates(spark, data_dir).collect()) == sorted(
        expected
    )
