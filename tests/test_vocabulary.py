"""Compare batched token counts and TF-IDF weights with the JVM results on synthetic notes."""

from collections import Counter

import pytest

from cellarwork.features.vocabulary import (
    TextSettings,
    Vocabulary,
    count_tokens,
    tokenize,
)
from cellarwork.models.encoding import InputEncoder, Task

SETTINGS = TextSettings(("the", "isn't", ""), min_documents=2)
NOTES = [
    None,
    "",
    " \t",
    "42",
    "The OAK, the oak.",
    "rosé\r\nİce Kiwi🍷oak_plum",
    "isn't",
]


@pytest.fixture
def notes(spark, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = list(enumerate([*NOTES, *NOTES, "plum " * 300 + "once"]))
    return spark.createDataFrame(rows, "id long, description string")


def test_token_counts_match_tokenizer_output(notes):
    documents = [row.tokens for row in tokenize(notes, SETTINGS).collect()]
    term_counts = Counter(token for doc in documents for token in doc)
    expected = [
        (term, sum(term in doc for doc in documents), total)
        for term, total in term_counts.items()
    ]
    actual = sorted(count_tokens(notes, SETTINGS).collect())
    assert actual == [("", len(documents), 0), *sorted(expected)]


def test_batched_tfidf_matches_jvm(notes):
    vocabulary = Vocabulary.fit(notes, SETTINGS)
    expected = vocabulary.weigh(notes).drop("tf").collect()
    assert vocabulary.weigh_in_batches(notes).collect() == expected


def test_input_encoding_avoids_per_row_regex(notes, capsys):
    count_tokens(notes, SETTINGS).explain()
    InputEncoder.fit(notes, Task("id", text=SETTINGS)).encode(notes, "inputs").explain()
    assert "regexp_replace" not in capsys.readouterr().out
