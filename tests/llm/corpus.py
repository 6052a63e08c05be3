"""Test data and assertion helpers for the corpus operators. All texts are synthetic."""

import re
import zlib
from random import Random

import duckdb

from tests.comparison import assert_tables_equal

PYTHON_NODE = re.compile("Python|Pandas|Arrow")
SYLLABLES = "an ber co da el fi gor hu in ja ke lo mi nu or pa ri so ti ve".split()


def generate_text(seed, num_words):
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two  WORDS ",
    "ÉCOLE école 🙂 日本語\u00a0no-break\x1cseparator \0 nul",
    "same same same same\nsame same same same\n\n \n \nsame",
    generate_text("long", 70_000),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def with_edge_case_rows(texts):
    """Return (ID, text) rows for ``texts``, the edge cases, a duplicate row and a null-ID row."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[0], (None, generate_text("nameless", 60))]


def documents(spark, rows, *extra_columns):
    """Build a ``doc_id``/``text`` DataFrame, adding ``extra_columns`` to test name collisions."""
    df = spark.createDataFrame(rows, "doc_id long, text string")
    return df.selectExpr("*", *(f"'extra' AS {name}" for name in extra_columns))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` matches the DuckDB query on the columns the query selects."""
    with duckdb.connect() as conn:
        conn.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), [str], int
        )
        for name in ("documents", "pages"):
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = conn.sql(sql).to_arrow_table()
    assert_tables_equal(result.select(expected.column_names), expected)
