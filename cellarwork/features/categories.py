"""String indexing and one-hot encoding for categorical columns."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import OneHotEncoder, StringIndexerModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cellarwork.execution import collect_bounded
from cellarwork.functions.vectors import alias_with_width, zero_vector
from cellarwork.sources.state import State

# Each label adds a dimension to the feature vector, so fitting caps the total cardinality.
MAX_LABELS = 1 << 20

LABEL_SCHEMA = pa.schema(
    {
        "column_name": pa.string(),
        "label": pa.string(),
        "label_index": pa.int32(),
        "rows": pa.int64(),
    }
)


def count_labels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``column_name`` and non-null ``label``, for all columns in one pass."""
    labels_df = rows.unpivot([], list(columns), "column_name", "label").filter(
        F.isnotnull("label")
    )
    return labels_df.groupBy("column_name", "label").agg(F.count("*").alias("rows"))


def index_labels(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``count_labels`` with a zero-based ``label_index``, by descending count then label."""
    frequency_window = Window.partitionBy("column_name").orderBy(
        F.desc("rows"), "label"
    )
    counts_df = count_labels(rows, columns)
    indexed_df = counts_df.withColumn(
        "label_index", F.row_number().over(frequency_window) - 1
    )
    return indexed_df.select(*LABEL_SCHEMA.names)


@dataclass(frozen=True, eq=False)
class CategoryIndex:
    """Fitted label indices for categorical columns, stored as the output of ``index_labels``."""

    columns: tuple[str, ...]
    table: pa.Table

    @classmethod
    def empty(cls) -> "CategoryIndex":
        return cls((), LABEL_SCHEMA.empty_table())

    @classmethod
    def fit(cls, rows: DataFrame, columns: Sequence[str]) -> "CategoryIndex":
        if not columns:
            return cls.empty()
        description = f"labels in {', '.join(columns)}"
        return cls(
            tuple(columns),
            collect_bounded(index_labels(rows, columns), MAX_LABELS, description),
        )

    @cached_property
    def labels(self) -> dict[str, list[str]]:
        """Each column's labels in index order."""
        sorted_table = self.table.sort_by("label_index")
        return {
            name: sorted_table.filter(pc.field("column_name") == name)[
                "label"
            ].to_pylist()
            for name in self.columns
        }

    @property
    def vector_columns(self) -> list[str]:
        return [f"{name}_hot" for name in self.columns]

    def encode(self, rows: DataFrame) -> DataFrame:
        """Add ``<column>_index`` and the sparse one-hot vector ``<column>_hot``.

        Null and unseen labels get the index after the last known label and a zero vector. ``rows``
        may be a streaming DataFrame.
        """
        for indexer in self.indexers:
            rows = indexer.transform(rows)
        indexed_cols = [name for name in self.columns if self.labels[name]]
        if indexed_cols:
            # Vector widths come from the indexers' metadata, so this fit doesn't scan the data.
            encoder = OneHotEncoder(
                inputCols=[f"{name}_index" for name in indexed_cols],
                outputCols=[f"{name}_hot" for name in indexed_cols],
            )
            rows = encoder.fit(rows).transform(rows)
        for name in self.columns:
            if name not in indexed_cols:
                index_col = F.lit(0.0).alias(f"{name}_index")
                rows = rows.select(
                    "*", index_col, alias_with_width(zero_vector(0), f"{name}_hot", 0)
                )
        return rows

    def state(self) -> State:
        return State(
            {"categories": self.columns}, {"labels": self.table} if self.columns else {}
        )

    @classmethod
    def from_state(cls, state: State) -> "CategoryIndex":
        columns = tuple(state.parameters["categories"])
        return (
            cls(columns, state.tables["labels"].toArrow()) if columns else cls.empty()
        )

    @cached_property
    def indexers(self) -> list[StringIndexerModel]:
        """A ``StringIndexerModel`` for each column that has labels."""
        return [
            StringIndexerModel.from_labels(
                labels, name, f"{name}_index", handleInvalid="keep"
            )
            for name, labels in self.labels.items()
            if labels
        ]
