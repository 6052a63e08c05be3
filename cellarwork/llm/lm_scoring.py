"""Text scoring by likelihood under a corpus language model, with a unigram baseline."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.execution import stage
from cellarwork.llm.ppm import (
    MAX_BROADCAST_NODES,
    UNIFORM_WEIGHT,
    build_context_trie,
    train_ppm,
)
from cellarwork.llm.saved_models import save_model
from cellarwork.llm.weight_tables import WeightTable, count_items, sum_weights
from cellarwork.sources.state import State, load_state

ORDER = 4
MAX_BROADCAST_WORDS = 1 << 18
STATE_KIND = "language model"


@dataclass(frozen=True)
class CorpusModel:
    """A byte-level PPM model and a unigram model with add-one smoothing. Both lowercase A-Z.

    The unigram tokens are a text's words plus one end-of-text token. ``train_tokens`` and
    ``distinct_tokens`` are the total and distinct token counts of the training data.
    """

    order: int
    trie: WeightTable
    words: WeightTable
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        order: int = ORDER,
        text_column: str = "text",
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> "CorpusModel":
        """Train on all texts in full, including duplicates. Broadcast limits don't alter scores."""
        counts = count_items(docs, text_column, _tokenize, "string")
        counts = stage(
            counts.withColumn("weight", F.log10(F.col("n") + 1)), "word-counts"
        )
        totals = counts.agg(F.zeroifnull(F.sum("n")), F.count("*")).first()
        trie = train_ppm(docs, order, text_column, max_broadcast_nodes)
        return cls(order, trie, _build_word_table(counts, max_broadcast_words), *totals)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory. Its tables are written by the tasks that read them."""
        totals = [self.train_tokens, self.distinct_tokens]
        tables = {"trie": self.trie.weights, "words": self.words.weights}
        save_model(
            spark,
            path,
            STATE_KIND,
            State({"order": self.order, "totals": totals}, tables),
        )

    @classmethod
    def load(
        cls,
        spark: SparkSession,
        path: str,
        max_broadcast_nodes: int = MAX_BROADCAST_NODES,
        max_broadcast_words: int = MAX_BROADCAST_WORDS,
    ) -> "CorpusModel":
        """Load a saved model, such as one trained on trusted texts to score new crawls."""
        state = load_state(spark, path, STATE_KIND)
        order = state.parameters["order"]
        trie = build_context_trie(state.tables["trie"], order, max_broadcast_nodes)
        words = _build_word_table(state.tables["words"], max_broadcast_words)
        return cls(order, trie, words, *state.parameters["totals"])

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return each row's id and log10 probabilities: unigram ``base_score`` and PPM ``score``.

        ``n_known`` of the ``n_tokens`` were seen in training. ``bits_per_byte`` is the PPM code
        length per encoded symbol, which is comparable across text lengths. A null or empty text is
        scored as just the end-of-text token, and duplicate rows are preserved. A model trained on
        an empty corpus assigns uniform byte probabilities and a base score of zero.
        """
        sums = sum_weights(
            docs, {"word": self.words, "byte": self.trie}, id_column, text_column
        )
        oov_log_prob = -math.log10(self.train_tokens + self.distinct_tokens + 1)
        score = F.col("byte_weight") + F.col("byte_items") * UNIFORM_WEIGHT
        return sums.select(
            id_column,
            F.col("word_items").alias("n_tokens"),
            F.col("word_found").alias("n_known"),
            F.lit(self.train_tokens).cast("long").alias("train_tokens"),
            (F.col("word_weight") + F.col("word_items") * oov_log_prob).alias(
                "base_score"
            ),
            score.alias("score"),
            (-score * math.log2(10) / F.col("byte_items")).alias("bits_per_byte"),
        )


def _build_word_table(counts: DataFrame, max_broadcast_words: int) -> WeightTable:
    return WeightTable(
        counts, _tokenize, lambda tokens: tokens[:, None], max_broadcast_words
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return tokens and per-text offsets. An appended space yields an empty end-of-text token."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    padded = pc.binary_join_element_wise(pc.ascii_lower(texts), space, empty)
    tokens = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))
    return tokens.values, tokens.offsets.to_numpy()
