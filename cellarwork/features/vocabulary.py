"""Tokenization, vocabulary fitting and TF-IDF weighting."""

from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import (
    CountVectorizerModel,
    ElementwiseProduct,
    StopWordsRemover,
)
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellarwork.features.sparse import SparseRows, VectorSource
from cellarwork.functions.text import words, tokenize_batch
from cellarwork.functions.vectors import (
    array_constant,
    alias_with_width,
    vector_indices,
    vector_values,
    zero_vector,
)
from cellarwork.sources.state import State, load_state, save_state


@dataclass(frozen=True)
class TextSettings:
    """Vocabulary settings. Terms are non-stop words found in at least ``min_documents`` rows."""

    stop_words: tuple[str, ...] = ()
    column: str = "description"
    min_documents: int = 10
    max_terms: int = 1 << 18


def tokenize(df: DataFrame, settings: TextSettings) -> DataFrame:
    """Add ``words`` and ``tokens`` (stop words removed), preserving order and duplicates."""
    remover = StopWordsRemover(inputCol="words", outputCol="tokens", caseSensitive=True)
    remover.setStopWords(list(settings.stop_words))
    return remover.transform(df.withColumn("words", words(F.col(settings.column))))


def count_tokens(df: DataFrame, settings: TextSettings) -> DataFrame:
    """Compute document frequency (``doc_count``) and occurrences (``total_count``) per ``term``.

    The empty term is a sentinel counted once per row, so the same pass also gives the row count.
    """
    stop_words = list(filter(str.isalpha, settings.stop_words))

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            row_indices, tokens = tokenize_batch(batch.column(0))
            encoded = tokens.dictionary_encode()
            terms = encoded.dictionary.cast(pa.string())
            term_ids = encoded.indices.to_numpy()
            _, doc_term_ids, _ = _count_per_row(row_indices, term_ids, len(terms))
            counts = {
                "term": pa.concat_arrays([terms, pa.array([""])]),
                "doc_count": np.append(np.bincount(doc_term_ids), len(batch)),
                "total_count": np.append(np.bincount(term_ids), 0),
            }
            yield pa.record_batch(counts)

    texts = df.select(F.col(settings.column).cast("string"))
    counts_df = texts.mapInArrow(
        count_batch_tokens, "term string, doc_count long, total_count long"
    )
    sums = [F.sum(name).alias(name) for name in ("doc_count", "total_count")]
    return counts_df.filter(~F.col("term").isin(stop_words)).groupBy("term").agg(*sums)


def _count_per_row(
    row_indices: np.ndarray, term_ids: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return the row indices, term IDs and counts of the sorted, distinct (row, term) pairs."""
    pairs, counts = np.unique(
        row_indices.astype(np.int64) * width + term_ids, return_counts=True
    )
    return *np.divmod(pairs, width), counts


@dataclass(frozen=True, eq=False)
class Vocabulary:
    """A fitted vocabulary: ``term``, ``term_index``, ``doc_count``, ``total_count`` and ``idf``.

    Terms are sorted by descending count, then alphabetically. MLlib's ``CountVectorizer`` breaks
    ties depending on partitioning, which would make term indices nondeterministic across runs.
    """

    settings: TextSettings
    documents: int
    table: pa.Table

    @classmethod
    def fit(cls, df: DataFrame, settings: TextSettings) -> "Vocabulary":
        """Fit the vocabulary and IDF weights in a single pass."""
        return cls.from_counts(count_tokens(df, settings), settings)

    @classmethod
    def from_counts(
        cls, token_counts: DataFrame, settings: TextSettings
    ) -> "Vocabulary":
        """Build a vocabulary from ``count_tokens``, collecting at most ``max_terms`` terms."""
        is_total = F.col("term") == ""
        counts = (
            token_counts.filter(
                is_total | (F.col("doc_count") >= settings.min_documents)
            )
            .orderBy(is_total.desc(), F.desc("total_count"), "term")
            .limit(settings.max_terms + 1)
            .toArrow()
        )
        num_docs = counts["doc_count"][0].as_py() if counts.num_rows else 0
        terms = counts.slice(1)
        idf = np.log((num_docs + 1) / (terms["doc_count"].to_numpy() + 1))
        return cls(
            settings,
            num_docs,
            _add_term_index(terms.append_column("idf", pa.array(idf))),
        )

    def __len__(self) -> int:
        return self.table.num_rows

    @cached_property
    def terms(self) -> list[str]:
        return self.table["term"].to_pylist()

    def shares(self, max_terms: int) -> list["Vocabulary"]:
        """Split the vocabulary round-robin into the fewest shards of at most ``max_terms``."""
        num_shards = max(-(-len(self) // max_terms), 1)
        terms = self.table.drop_columns("term_index")
        shards = (
            terms.take(np.arange(i, len(self), num_shards)) for i in range(num_shards)
        )
        return [replace(self, table=_add_term_index(shard)) for shard in shards]

    def weigh(self, df: DataFrame) -> DataFrame:
        """Add the sparse vectors ``tf`` (term counts) and ``tfidf``. Supports streaming input."""
        if not self.terms:
            return df.select(
                "*",
                *[
                    alias_with_width(zero_vector(0), name, 0)
                    for name in ("tf", "tfidf")
                ],
            )
        # No need to remove stop words, since the vocabulary already excludes them.
        features_df = df.withColumn("_words", words(F.col(self.settings.column)))
        for transformer in self.transformers:
            features_df = transformer.transform(features_df)
        vectors = [
            alias_with_width(F.col(name), name, len(self)) for name in ("tf", "tfidf")
        ]
        return features_df.select(*df.columns, *vectors)

    def weigh_in_batches(self, df: DataFrame) -> DataFrame:
        """Add the same ``tfidf`` as ``weigh``. Faster, but requires Python on the executors."""
        if not self.terms:
            return self.weigh(df).drop("tf")
        compute_tfidf = self.batch_weigher()
        width = len(self)

        @F.arrow_udf(VectorUDT())
        def tfidf_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return (compute_tfidf(texts).as_vectors(width) for texts in batches)

        texts = F.col(self.settings.column).cast("string")
        return df.select("*", alias_with_width(tfidf_udf(texts), "tfidf", width))

    def batch_weigher(self) -> Callable[[pa.Array], SparseRows]:
        """Return an executor-side function that computes TF-IDF weights for a batch of texts."""
        return self._batch_counter(self.table["idf"].to_numpy())

    def _batch_counter(self, scales: np.ndarray) -> Callable[[pa.Array], SparseRows]:
        """Return an executor-side function that computes per-text term counts times ``scales``."""
        terms = self.table["term"].combine_chunks().cast(pa.large_string())

        def count_terms(texts: pa.Array) -> SparseRows:
            row_indices, tokens = tokenize_batch(texts)
            term_ids = pc.index_in(tokens, terms).fill_null(-1).to_numpy()
            in_vocab = term_ids >= 0
            row_indices, term_ids, counts = _count_per_row(
                row_indices[in_vocab], term_ids[in_vocab], len(terms)
            )
            sizes = np.bincount(row_indices, minlength=len(texts))
            return SparseRows(sizes, term_ids, counts * scales[term_ids])

        return count_terms

    def training_vectors(self, df: DataFrame) -> VectorSource:
        """Return the TF-IDF vectors of the training data.

        ``df`` must be the data used for fitting, since the mean is derived from the fitted counts.
        """
        count_terms = self._batch_counter(np.ones(len(self)))
        idf = self.table["idf"].to_numpy()
        texts = df.select(F.col(self.settings.column).cast("string"))
        mean = self.table["total_count"].to_numpy() * idf / max(self.documents, 1)
        return VectorSource(
            texts, lambda batch: count_terms(batch.column(0)), self.documents, mean, idf
        )

    def term_at(self, index: Column) -> Column:
        return F.get(array_constant(self.terms, "string"), index)

    def weights_by_term(self, features_df: DataFrame, *keep_columns: str) -> DataFrame:
        """Explode the vectors from ``weigh`` into one row per term, retaining ``keep_columns``."""
        terms = F.arrays_zip(
            vector_indices("tf").alias("term_index"),
            vector_values("tf").cast("array<int>").alias("term_count"),
            vector_values("tfidf").alias("weight"),
        )
        exploded_df = features_df.select(*keep_columns, F.inline(terms))
        term = self.term_at(F.col("term_index")).alias("term")
        return exploded_df.select(
            *keep_columns, term, "term_index", "term_count", "weight"
        )

    def state(self) -> State:
        parameters = {"text": asdict(self.settings), "documents": self.documents}
        return State(parameters, {"vocabulary": self.table})

    @classmethod
    def from_state(cls, state: State) -> "Vocabulary":
        text_params = state.parameters["text"]
        settings = TextSettings(
            **text_params | {"stop_words": tuple(text_params["stop_words"])}
        )
        table = state.tables["vocabulary"].toArrow().sort_by("term_index")
        return cls(settings, state.parameters["documents"], table)

    def save(self, spark: SparkSession, path: str) -> None:
        save_state(spark, path, "vocabulary", self.state())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        return cls.from_state(load_state(spark, path, "vocabulary"))

    @cached_property
    def transformers(self) -> tuple[CountVectorizerModel, ElementwiseProduct]:
        """The built-in MLlib stages used by ``weigh``. They expect tokenized text in ``_words``."""
        idf = Vectors.dense(self.table["idf"].to_numpy())
        return (
            CountVectorizerModel.from_vocabulary(self.terms, "_words", "tf"),
            ElementwiseProduct(scalingVec=idf, inputCol="tf", outputCol="tfidf"),
        )


def _add_term_index(terms: pa.Table) -> pa.Table:
    return terms.add_column(
        1, "term_index", pa.array(np.arange(terms.num_rows, dtype=np.int32))
    )
