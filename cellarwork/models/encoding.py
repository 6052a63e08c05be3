"""Feature vector encoding for supervised models."""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.errors import MissingStateError
from cellarwork.execution import run_concurrently
from cellarwork.features.assembly import assemble_features, assemble_in_batches
from cellarwork.features.categories import CategoryIndex
from cellarwork.features.space import Layout
from cellarwork.features.vocabulary import TextSettings, Vocabulary
from cellarwork.functions.vectors import alias_with_width, zero_vector
from cellarwork.operators.scaling import ScalingStats, fit_scaling_stats
from cellarwork.sources.state import State


@dataclass(frozen=True)
class Task:
    """The label column and feature columns of a prediction task.

    Each task defines its own features because the model-ready table's vector would leak the labels.
    """

    label: str
    numbers: tuple[str, ...] = ()
    categories: tuple[str, ...] = ()
    text: TextSettings | None = None

    @property
    def inputs(self) -> tuple[str, ...]:
        return (
            *self.numbers,
            *self.categories,
            *([self.text.column] if self.text else []),
        )


@dataclass(frozen=True, eq=False)
class InputEncoder:
    """Encodes standardized numerics, category indicators and unreduced TF-IDF as a sparse vector.

    Every training pass reads about 30 entries per row instead of 500 dense components. Each term
    has its own feature index, regardless of vocabulary size.
    """

    scales: dict[str, ScalingStats]
    categories: CategoryIndex
    vocabulary: Vocabulary | None

    @classmethod
    def fit(cls, train_df: DataFrame, task: Task) -> "InputEncoder":
        return cls(
            *run_concurrently(
                train_df.sparkSession,
                lambda: fit_scaling_stats(train_df, task.numbers),
                lambda: CategoryIndex.fit(train_df, task.categories),
                lambda: Vocabulary.fit(train_df, task.text) if task.text else None,
            )
        )

    @property
    def layout(self) -> Layout:
        terms = self.vocabulary.terms if self.vocabulary else []
        return Layout.of(
            {"number": list(self.scales), **self.categories.labels, "term": terms}
        )

    @property
    def numbers(self) -> dict[str, Column]:
        """The standardized numeric features, which come first in the vector."""
        return {
            f"_{name}_z": F.zeroifnull(scale.standardized(F.col(name)))
            for name, scale in self.scales.items()
        }

    def encode(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the feature vector column. Vectors are always finite and have a size of at least 1.

        Missing numeric values are imputed with the training mean.
        """
        if not self.layout.width:
            return df.select("*", alias_with_width(zero_vector(1), output_col, 1))
        numeric_cols = self.numbers
        if self.vocabulary:
            vector = assemble_in_batches(
                list(numeric_cols.values()),
                self.categories,
                self.vocabulary,
                output_col,
            )
            return df.select("*", vector)
        input_cols = [*numeric_cols, *self.categories.vector_columns]
        encoded_df = self.categories.encode(df.withColumns(numeric_cols))
        return assemble_features(
            encoded_df, input_cols, output_col, name_slots=False
        ).select(*df.columns, output_col)

    def state(self) -> State:
        scales = {name: asdict(scale) for name, scale in self.scales.items()}
        scaling_state = State({"scales": scales})
        vocabulary_state = self.vocabulary.state() if self.vocabulary else State()
        return scaling_state | self.categories.state() | vocabulary_state

    @classmethod
    def from_state(cls, state: State) -> "InputEncoder":
        scales = {
            name: ScalingStats(**stats)
            for name, stats in state.parameters["scales"].items()
        }
        vocabulary = (
            Vocabulary.from_state(state) if "vocabulary" in state.tables else None
        )
        text_slots = state.parameters.get("text_slots")
        if text_slots and vocabulary and len(vocabulary) > text_slots:
            raise MissingStateError(
                "This model was saved with terms sharing slots. Fit it again."
            )
        return cls(scales, CategoryIndex.from_state(state), vocabulary)
