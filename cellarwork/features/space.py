"""The fitted feature space: numeric features, category indicators and PCA-reduced text."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cellarwork.columns import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from cellarwork.execution import run_concurrently
from cellarwork.features.assembly import assemble_features
from cellarwork.features.categories import CategoryIndex
from cellarwork.features.projection import Projection
from cellarwork.features.vocabulary import TextSettings, Vocabulary
from cellarwork.sources.state import State, load_state, save_state
from cellarwork.sources.tables import require_columns

LAYOUT_SCHEMA = pa.schema(
    {
        "slot": pa.int32(),
        "block": pa.string(),
        "name": pa.string(),
        "block_width": pa.int32(),
        "feature_width": pa.int32(),
    }
)


@dataclass(frozen=True)
class FeatureSettings:
    """Feature input columns and the number of PCA components for the text."""

    text: TextSettings
    numbers: tuple[str, ...] = NUMERIC_FEATURES
    categories: tuple[str, ...] = CATEGORICAL_FEATURES
    components: int = 500

    @classmethod
    def text_only(cls, text_settings: TextSettings) -> "FeatureSettings":
        return cls(text_settings, numbers=(), categories=())

    def present_in(self, df: DataFrame) -> "FeatureSettings":
        """Return a copy without the numeric and categorical columns missing from ``df``."""
        return replace(
            self,
            numbers=tuple(name for name in self.numbers if name in df.columns),
            categories=tuple(name for name in self.categories if name in df.columns),
        )

    @property
    def columns(self) -> tuple[str, ...]:
        return (*self.numbers, *self.categories, self.text.column)


class FeatureBlock(NamedTuple):
    """A contiguous range of feature vector slots derived from one source."""

    name: str
    start: int
    slot_names: Sequence[str]


@dataclass(frozen=True)
class Layout:
    """Mapping from feature vector slots to their blocks and feature names."""

    blocks: list[FeatureBlock]

    @classmethod
    def of(cls, names_by_block: Mapping[str, Sequence[str]]) -> "Layout":
        offsets = accumulate(map(len, names_by_block.values()), initial=0)
        return cls(
            list(
                map(
                    FeatureBlock,
                    names_by_block.keys(),
                    offsets,
                    names_by_block.values(),
                )
            )
        )

    @property
    def width(self) -> int:
        return sum(len(block.slot_names) for block in self.blocks)

    def table(self) -> pa.Table:
        """Return the layout as an Arrow table with one row per slot."""
        width = self.width
        records = [
            dict(
                zip(
                    LAYOUT_SCHEMA.names,
                    (slot, block.name, name, len(block.slot_names), width),
                )
            )
            for block in self.blocks
            for slot, name in enumerate(block.slot_names, block.start)
        ]
        return pa.Table.from_pylist(records, LAYOUT_SCHEMA)


def build_feature_layout(
    numeric_cols: Sequence[str], categories: CategoryIndex, num_components: int
) -> Layout:
    """Build the layout of the ``features`` column in the model-ready table."""
    component_names = [f"pc_{i + 1}" for i in range(num_components)]
    return Layout.of(
        {"number": numeric_cols, **categories.labels, "tfidf_pca": component_names}
    )


@dataclass(frozen=True, eq=False)
class FeatureSpace:
    """A fitted pipeline that vectorizes reviews and can be saved for use in later sessions."""

    numbers: tuple[str, ...]
    categories: CategoryIndex
    vocabulary: Vocabulary
    projection: Projection
    max_components: int

    @classmethod
    def fit(
        cls, df: DataFrame, settings: FeatureSettings, fetch_axes: bool = True
    ) -> "FeatureSpace":
        """Fit on ``df``, which is scanned several times and should therefore be materialized.

        Reports and portable exports can disable ``fetch_axes``; see ``Projection.fit``.
        """
        require_columns(df, [*settings.categories, settings.text.column])

        def fit_text() -> tuple[Vocabulary, Projection]:
            vocab = Vocabulary.fit(df, settings.text)
            tfidf_df = vocab.weigh_in_batches(df.select(settings.text.column))
            source = vocab.training_vectors(df)
            return vocab, Projection.fit(
                tfidf_df, "tfidf", settings.components, source, fetch_axes
            )

        categories, (vocabulary, projection) = run_concurrently(
            df.sparkSession,
            lambda: CategoryIndex.fit(df, settings.categories),
            fit_text,
        )
        return cls(
            settings.numbers, categories, vocabulary, projection, settings.components
        )

    @property
    def input_columns(self) -> tuple[str, ...]:
        return (
            *self.numbers,
            *self.categories.columns,
            self.vocabulary.settings.column,
        )

    @property
    def layout(self) -> Layout:
        return build_feature_layout(
            self.numbers, self.categories, self.projection.components
        )

    @property
    def width(self) -> int:
        return self.layout.width

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``tfidf``, ``tfidf_pca`` and ``features`` without a shuffle. Supports streaming."""
        return self.join_features(self.reduce_text(df))

    def reduce_text(self, df: DataFrame) -> DataFrame:
        """Add ``tfidf`` and ``tfidf_pca``. This step dominates the cost of ``transform``."""
        require_columns(df, self.input_columns)
        tfidf_df = self.vocabulary.weigh_in_batches(
            df.drop("tfidf", "tfidf_pca", "features")
        )
        return tfidf_df.select("*", self.projection.project("tfidf", "tfidf_pca"))

    def join_features(self, pca_df: DataFrame) -> DataFrame:
        """Assemble the ``features`` column for a DataFrame that already has ``tfidf_pca``."""
        input_cols = [*self.numbers, *self.categories.vector_columns, "tfidf_pca"]
        assembled_df = assemble_features(
            self.categories.encode(pca_df), input_cols, "features"
        )
        return assembled_df.select(*pca_df.columns, "features")

    def state(self) -> State:
        base_state = State(
            {"numbers": self.numbers, "max_components": self.max_components}
        )
        return (
            base_state
            | self.categories.state()
            | self.vocabulary.state()
            | self.projection.state()
        )

    @classmethod
    def from_state(cls, spark: SparkSession, state: State) -> "FeatureSpace":
        transformers = run_concurrently(
            spark,
            lambda: CategoryIndex.from_state(state),
            lambda: Vocabulary.from_state(state),
            lambda: Projection.from_state(state),
        )
        return cls(
            tuple(state.parameters["numbers"]),
            *transformers,
            state.parameters["max_components"],
        )

    def save(self, spark: SparkSession, path: str) -> None:
        save_state(spark, path, "feature", self.state())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureSpace":
        return cls.from_state(spark, load_state(spark, path, "feature"))
