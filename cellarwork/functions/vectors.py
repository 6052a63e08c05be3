"""Helpers for accessing MLlib vectors without converting them to dense."""

import json
from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def vector_values(vector: Column | str) -> Column:
    """Return all values of a dense vector, or the active values of a sparse vector."""
    return F.unwrap_udt(vector)["values"]


def vector_indices(vector: Column | str) -> Column:
    """Return the indices corresponding to ``vector_values``, in ascending order."""
    fields = F.unwrap_udt(vector)
    size = F.size(fields["values"])
    return F.coalesce(fields["indices"], F.slice(F.sequence(F.lit(0), size), 1, size))


def vector_entries(vector: Column | str) -> Column:
    """Return the vector's active entries as an array of ``(slot, value)`` structs."""
    return F.arrays_zip(
        vector_indices(vector).alias("slot"), vector_values(vector).alias("value")
    )


def l2_norm(values: Column) -> Column:
    """Return the L2 norm of a numeric array."""
    return F.sqrt(F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x * x))


def zero_vector(width: int) -> Column:
    return array_to_vector(F.array_repeat(F.lit(0.0), width))


def alias_with_width(vector: Column, name: str, width: int) -> Column:
    """Alias a vector column and store its width in metadata, so MLlib need not scan to infer it."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": width}})


def get_vector_width(df: DataFrame, name: str) -> int:
    """Read a vector column's width from its metadata. Works on empty DataFrames too."""
    return df.schema[name].metadata["ml_attr"]["num_attrs"]


def array_constant(values: Sequence, element_type: str) -> Column:
    """Build an array literal sent to the JVM in one call; ``lit`` makes one call per element."""
    return F.from_json(F.lit(json.dumps(list(values))), f"array<{element_type}>")
