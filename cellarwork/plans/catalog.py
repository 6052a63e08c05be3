"""Look up predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from cellarwork.plans import (
    classification,
    cleaning,
    clusters,
    exports,
    features,
    regression,
    reports,
    similarity,
    streams,
    text,
)

MODULES = (
    exports,
    cleaning,
    reports,
    text,
    features,
    similarity,
    regression,
    classification,
    clusters,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``MODULES`` that take ``(spark, data_dir)`` first, by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
