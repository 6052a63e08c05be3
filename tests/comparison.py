"""Helpers for comparing Spark results with DuckDB reference queries on the same tables."""

import math

import duckdb
import numpy as np
import pyarrow as pa

from cellarwork.plans.text_sql import VOCABULARY, WITH_WEIGHTS, token_counts, weights
from tests.sample_tables import SCHEMAS


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_type(data_type):
    if pa.types.is_list(data_type):
        return f"list<{_normalize_type(data_type.value_type)}>"
    return "timestamp" if pa.types.is_timestamp(data_type) else str(data_type)


def _sorted_rows(table):
    def sort_key(row):
        non_float_values = [
            repr(value) for value in row if not isinstance(value, float)
        ]
        return non_float_values, [
            f"{value:.6g}" for value in row if isinstance(value, float)
        ]

    return sorted(zip(*table.to_pydict().values()), key=sort_key)


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_tables_equal(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and float rounding."""
    assert [(field.name, _normalize_type(field.type)) for field in actual.schema] == [
        (field.name, _normalize_type(field.type)) for field in expected.schema
    ], f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row}\n!=\n{expected_row}"


def to_pandas(df, index=None):
    pandas_df = df.toArrow().to_pandas()
    return pandas_df.set_index(index).sort_index() if index else pandas_df


def build_tfidf_matrix(data_dir, table="clean"):
    """Compute reference TF-IDF weights in SQL, as a dense matrix of review ids by term index."""
    counts_sql = f"({token_counts(table)})"
    weights_df = run_sql(data_dir, f"{WITH_WEIGHTS} {weights(counts_sql)}").to_pandas()
    review_ids = run_sql(
        data_dir, f"{WITH_WEIGHTS} SELECT review_id FROM {table} ORDER BY 1"
    )[0]
    vocab_size = run_sql(data_dir, VOCABULARY).num_rows
    matrix = weights_df.pivot(index="review_id", columns="term_index", values="weight")
    return matrix.reindex(
        index=review_ids.to_numpy(), columns=range(vocab_size)
    ).fillna(0.0)


def normalize_rows(matrix):
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
