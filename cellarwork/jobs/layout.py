"""Directory layout for job outputs under a single root path."""

from dataclasses import dataclass


def cleaning_state(models_path: str) -> str:
    return f"{models_path}/cleaning"


def feature_state(models_path: str) -> str:
    return f"{models_path}/features"


@dataclass(frozen=True)
class OutputLayout:
    root: str

    def table(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def model(self, name: str) -> str:
        return f"{self.models}/{name}"

    def predictions(self, name: str) -> str:
        return f"{self.root}/predictions/{name}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/checkpoints/{name}"

    @property
    def models(self) -> str:
        return f"{self.root}/models"

    @property
    def clean_table(self) -> str:
        return self.table("clean")

    @property
    def feature_table(self) -> str:
        return self.table("model_ready")

    @property
    def cleaning_state(self) -> str:
        return cleaning_state(self.models)

    @property
    def feature_state(self) -> str:
        return feature_state(self.models)
