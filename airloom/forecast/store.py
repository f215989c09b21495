"""Model registry: numbered versions of the ozone forecast model, one of which is in production."""

from dataclasses import asdict, dataclass
from typing import Any

from airloom.forecast.additive import AdditiveModel
from airloom.forecast.linear import LinearModel
from airloom.forecast.model import FitResult, Model
from airloom.forecast.recurrent import RecurrentModel
from airloom.forecast.trees import TreeModel
from airloom.sources.files import Directory, CommitLog, unique_path
from airloom.sources.warehouse import FORECAST, Warehouse

PRODUCTION = "Production"
ARCHIVED = "Archived"
STAGED = "Staged"

_MODEL_CLASSES = {
    model_class.kind: model_class
    for model_class in (AdditiveModel, LinearModel, RecurrentModel, TreeModel)
}


@dataclass(frozen=True)
class ModelVersion:
    """Metadata for one training run. `metrics` holds the error metrics on the test split."""

    number: int
    kind: str
    folder: str
    features: list[str]
    parameters: dict[str, Any]
    counts: dict[str, int]
    metrics: dict[str, float | None]


class ModelStore:
    """Versioned model storage with atomic promotion.

    A version is committed only after its artifacts are fully written, and promotion is a single
    write, so an interrupted run leaves the previous production version usable.
    """

    def __init__(self, warehouse: Warehouse, name: str = "ozone_models"):
        self._spark = warehouse.spark
        self._path = warehouse.path(FORECAST, name)
        self._versions = CommitLog(self._spark, f"{self._path}/versions")
        self._promotions = CommitLog(self._spark, f"{self._path}/promotions")

    def save(
        self,
        fit_result: FitResult,
        counts: dict[str, int],
        metrics: dict[str, float | None],
    ) -> ModelVersion:
        """Save a model, with its scaler, feature list and metadata, as the next version."""
        model = fit_result.model
        folder = unique_path("models")
        model.save(self._folder(folder))
        number = self._versions.last_number() + 1
        version = ModelVersion(
            number,
            model.kind,
            folder,
            model.scaler.features,
            fit_result.parameters,
            counts,
            metrics,
        )
        self._versions.add(number, asdict(version))
        return version

    def promote(self, version: ModelVersion) -> None:
        """Promote a version to production and archive all others. Also used to roll back."""
        entry = {
            "version": version.number,
            "newest_version": self._versions.last_number(),
        }
        self._promotions.add(self._promotions.last_number() + 1, entry)

    def versions(self) -> list[ModelVersion]:
        """Return all versions, oldest first."""
        return [
            self._version(index + 1) for index in range(self._versions.last_number())
        ]

    def newest(self) -> ModelVersion | None:
        """Return the most recently saved version, if any."""
        number = self._versions.last_number()
        return self._version(number) if number else None

    def production(self) -> ModelVersion | None:
        """Return the production version, if any."""
        number = self._last_promotion()["version"]
        return self._version(number) if number else None

    def stage(self, version: ModelVersion) -> str:
        """Return the stage: production, archived, or staged (saved since the last promotion)."""
        promotion = self._last_promotion()
        if version.number == promotion["version"]:
            return PRODUCTION
        return ARCHIVED if version.number <= promotion["newest_version"] else STAGED

    def load(self, version: ModelVersion) -> Model:
        """Load a version's model and its scaler from the store."""
        return _MODEL_CLASSES[version.kind].load(self._folder(version.folder))

    def _version(self, number: int) -> ModelVersion:
        return ModelVersion(**self._versions.read(number))

    def _last_promotion(self) -> dict[str, int]:
        number = self._promotions.last_number()
        return (
            self._promotions.read(number)
            if number
            else {"version": 0, "newest_version": 0}
        )

    def _folder(self, relative_path: str) -> Directory:
        return Directory(self._spark, f"{self._path}/{relative_path}")
