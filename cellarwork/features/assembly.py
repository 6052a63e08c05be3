"""Assemble numeric and vector columns into one feature vector per row."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellarwork.features.categories import CategoryIndex
from cellarwork.features.sparse import SparseRows
from cellarwork.features.vocabulary import Vocabulary
from cellarwork.functions.vectors import (
    vector_entries,
    alias_with_width,
    get_vector_width,
    zero_vector,
)


def assemble_features(
    df: DataFrame, input_cols: Sequence[str], output_col: str, name_slots: bool = True
) -> DataFrame:
    """Add or replace ``output_col`` with the concatenated inputs. Numeric nulls become NaN.

    If ``name_slots`` is false, the column metadata holds only the vector width. Use this for
    unreduced text vectors, whose feature names would be serialized into every plan and file.
    """
    widths = {
        name: (
            get_vector_width(df, name)
            if isinstance(df.schema[name].dataType, VectorUDT)
            else 1
        )
        for name in input_cols
    }
    if output_col in df.columns:
        df = df.drop(output_col)
    if not any(widths.values()):
        return df.select("*", alias_with_width(zero_vector(0), output_col, 0))
    nonempty_cols = [name for name in input_cols if widths[name]]
    assembler = VectorAssembler(
        inputCols=nonempty_cols, outputCol=output_col, handleInvalid="keep"
    )
    assembled_df = assembler.transform(df)
    if name_slots:
        return assembled_df
    return assembled_df.select(
        *df.columns,
        alias_with_width(F.col(output_col), output_col, sum(widths.values()))
    )


def assemble_in_batches(
    numeric_cols: Sequence[Column],
    categories: CategoryIndex,
    vocabulary: Vocabulary,
    output_col: str,
    rescale: Callable[[SparseRows], SparseRows] | None = None,
) -> Column:
    """Build a sparse vector of numeric features, one-hot categories and term weights in one UDF.

    This avoids the intermediate vector that each MLlib stage would build and convert per row.
    ``rescale`` is applied to each batch's term weights before concatenation.
    """
    label_arrays = [
        pa.array(labels, pa.large_string()) for labels in categories.labels.values()
    ]
    num_numeric = len(numeric_cols)
    compute_weights = vocabulary.batch_weigher()
    *category_offsets, text_offset = np.cumsum(
        [num_numeric, *map(len, label_arrays)]
    ).tolist()
    width = text_offset + len(vocabulary)

    @F.arrow_udf(VectorUDT())
    def assemble_batch(*columns: pa.Array) -> pa.Array:
        *structured_cols, texts = columns
        indices = np.tile(np.arange(len(structured_cols)), (len(texts), 1))
        values = np.empty(indices.shape)
        for i, numeric_col in enumerate(structured_cols[:num_numeric]):
            values[:, i] = numeric_col.to_numpy(zero_copy_only=False)
        for i, (labels, offset) in enumerate(
            zip(label_arrays, category_offsets), num_numeric
        ):
            label_indices = (
                pc.index_in(structured_cols[i].cast(labels.type), labels)
                .fill_null(-1)
                .to_numpy()
            )
            indices[:, i], values[:, i] = offset + label_indices, label_indices >= 0
        weights = rescale(compute_weights(texts)) if rescale else compute_weights(texts)
        return weights.preceded_by(indices, values, text_offset).as_vectors(width)

    string_cols = [
        F.col(name).cast("string")
        for name in (*categories.columns, vocabulary.settings.column)
    ]
    return alias_with_width(
        assemble_batch(*[col.cast("double") for col in numeric_cols], *string_cols),
        output_col,
        width,
    )


def split_missing_rows(
    df: DataFrame, numeric_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows with all ``numeric_cols`` set and rejected rows with ``missing_columns``."""
    missing_cols = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in numeric_cols])
    )
    rejected_df = df.withColumn("missing_columns", missing_cols).filter(
        F.size("missing_columns") > 0
    )
    return df.dropna(subset=list(numeric_cols)), rejected_df


def explode_nonzero_entries(df: DataFrame, key_col: str, vector_col: str) -> DataFrame:
    """Explode a vector column into one ``slot``, ``value``, ``width`` row per non-zero entry."""
    return (
        df.select(key_col, F.inline(vector_entries(vector_col)))
        .filter(F.col("value") != 0)
        .withColumn("width", F.lit(get_vector_width(df, vector_col)))
    )
