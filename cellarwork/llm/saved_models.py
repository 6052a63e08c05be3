"""Persist trained models so that later applications can use them without the training data."""

from pyspark.sql import SparkSession

from cellarwork.errors import SettingError
from cellarwork.sources import files
from cellarwork.sources.state import State, save_state


def save_model(spark: SparkSession, path: str, kind: str, state: State) -> None:
    """Save a model to a new directory. Raise if it exists, since other jobs may be reading it."""
    if files.exists(spark, path):
        raise SettingError(f"{path} exists already. Save the {kind} to a new folder.")
    save_state(spark, path, kind, state)
