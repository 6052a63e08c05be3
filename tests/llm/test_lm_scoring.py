import math
from collections import Counter, defaultdict

import pandas as pd
import pytest

from cellarwork.errors import MissingStateError, SettingError
from cellarwork.execution import scratch_scope
from cellarwork.llm import queries
from cellarwork.llm.lm_scoring import CorpusModel
from cellarwork.llm.queries_sql import WORD_MODEL_SCORES_SQL
from tests.llm import corpus
from tests.llm.corpus import (
    ascii_lower,
    documents,
    sort_rows,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def contexts_and_bytes(text, order):
    padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]


class ReferencePpm:
    """Reference PPM model that backs off to shorter contexts using escapes and exclusion."""

    def __init__(self, texts, order):
        self.order = order
        self.trie = defaultdict(Counter)
        for text in texts:
            for context, byte in contexts_and_bytes(text, order):
                for start in range(order + 1):
                    self.trie[context[start:]][byte] += 1

    def probability(self, context, byte):
        escape_prob, excluded = 1.0, set()
        for start in range(self.order + 1):
            if counts := self.trie.get(context[start:]):
                total = sum(
                    n for symbol, n in counts.items() if symbol not in excluded
                ) + len(counts)
                if byte in counts:
                    return escape_prob * counts[byte] / total
                escape_prob *= len(counts) / total
                excluded |= counts.keys()
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        ngram_counts = Counter(contexts_and_bytes(text, self.order))
        return sum(
            n * math.log10(self.probability(*ngram))
            for ngram, n in ngram_counts.items()
        )


def tokenize(text):
    return [*split_words(ascii_lower(text)), ""]


@pytest.mark.parametrize(("order", "broadcast"), [(4, 100_000), (6, 40), (0, 0)])
def test_scores_match_reference_ppm_across_broadcast_limits(spark, order, broadcast):
    train_texts = [
        *(generate_text(seed, 40) for seed in range(30)),
        None,
        "",
        "École 🙂",
        "x" * 200,
        "a",
        "a",
    ]
    rows = with_edge_case_rows(
        [*train_texts[:3], "x" * 200, generate_text("unseen", 50)]
    )
    model = CorpusModel.fit(
        documents(spark, list(enumerate(train_texts)), "key", "n"),
        order,
        "text",
        broadcast,
        broadcast,
    )
    actual = model.score(documents(spark, rows, "score", "row_number", "id")).collect()

    reference = ReferencePpm(train_texts, order)
    counts = Counter(x for t in train_texts for x in tokenize(t))
    for context in (b" an be"[6 - order :], b"zzzzzz"[:order]):
        assert sum(
            reference.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)
    expected = []
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        total = counts.total()
        unigram_score = sum(
            math.log10((n + 1) / (total + len(counts) + 1)) for n in freqs
        )
        expected.append(
            (
                doc_id,
                len(freqs),
                sum(map(bool, freqs)),
                total,
                unigram_score,
                reference.score(text),
            )
        )
    assert len(actual) == len(expected)
    for row, expected_row in zip(sort_rows(actual), sort_rows(expected)):
        assert row[:4] == expected_row[:4]
        assert row[4:6] == pytest.approx(expected_row[4:], rel=1e-9)


def test_empty_model_is_uniform_and_empty_input_returns_no_scores(spark):
    model = CorpusModel.fit(documents(spark, []))
    (row,) = model.score(documents(spark, [(1, "ab c")])).collect()
    assert row == pytest.approx((1, 3, 0, 0, 0.0, -5 * math.log10(256), 8.0))
    assert model.score(documents(spark, [])).collect() == []


def test_saved_model_survives_scratch_cleanup_and_rejects_overwrite(spark, tmp_path):
    train_df = documents(spark, [(seed, generate_text(seed, 40)) for seed in range(20)])
    test_df = documents(spark, [(1, generate_text("unseen", 50))])
    path = str(tmp_path / "model")
    with scratch_scope(spark):
        model = CorpusModel.fit(train_df, order=2)
        (expected,) = model.score(test_df).collect()
        model.save(spark, path)
    loaded = CorpusModel.load(spark, path)
    with pytest.raises(SettingError, match="exists already"):
        loaded.save(spark, path)
    assert loaded.score(test_df).collect() == [pytest.approx(tuple(expected))]
    with pytest.raises(MissingStateError):
        CorpusModel.load(spark, str(tmp_path))


def test_sample_corpus_matches_sql_and_held_out_text_has_low_bits_per_byte(
    spark, data_dir
):
    actual = queries.language_model_scores(spark, data_dir).toArrow()
    corpus.assert_matches_sql(actual, data_dir, WORD_MODEL_SCORES_SQL)
    scored = actual.to_pandas().merge(pd.read_parquet(f"{data_dir}/labels.parquet"))
    median_bpb = (
        scored[scored["quality"] == 1].groupby("held_out")["bits_per_byte"].median()
    )
    assert median_bpb[False] < median_bpb[True] < 3
