"""Registry of exported models, stored under ``<name>/<version>`` for serving and rollback."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tripyard.storage import Storage, write_output
from tripyard.tips.model import LinearModel, ModelVersions


@dataclass(frozen=True)
class ModelRegistry:
    """Versioned model exports under a root directory. Completed exports are immutable."""

    spark: SparkSession
    folder: str

    def export(self, name: str, version: int, model: LinearModel) -> None:
        """Write a new model version, raising ``FileExistsError`` if it is already exported."""
        path = self._path(name, version)
        if Storage(self.spark).is_finished(path):
            raise FileExistsError(f"version {version} of {name} is already exported")
        write_output(model.terms, path)

    def versions(self, name: str) -> list[int]:
        """List the fully exported versions of a model in ascending order."""
        storage = Storage(self.spark)
        return sorted(
            int(entry.name)
            for entry in storage.entries(f"{self.folder}/{name}")
            if entry.name.isdecimal() and storage.is_finished(entry.path)
        )

    def load(self, name: str, version: int | None = None) -> LinearModel:
        """Load a model version, by default the highest, using only its exported files."""
        path = self._path(
            name, self._exported(name)[-1] if version is None else version
        )
        if not Storage(self.spark).is_finished(path):
            raise LookupError(f"{name} has no version {version}")
        return LinearModel.stored(self.spark.read.parquet(path))

    def load_all(self, name: str) -> ModelVersions:
        """Load every version of a model, to serve requests that specify a version."""
        versions = self._exported(name)
        return ModelVersions.of(
            {version: self.load(name, version) for version in versions}
        )

    def _exported(self, name: str) -> list[int]:
        if not (versions := self.versions(name)):
            raise LookupError(f"no version of {name} is exported in {self.folder}")
        return versions

    def _path(self, name: str, version: int) -> str:
        if isinstance(version, bool) or not isinstance(version, int) or version < 0:
            raise ValueError(
                f"a model version is an integer from 0 on, not {version!r}"
            )
        return f"{self.folder}/{name}/{version}"
