"""Model registry that versions each encoder with its index and tracks which version is in production."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from shelfscout.sources import files
from shelfscout.sources.index import VectorIndex
from shelfscout.sources.ledger import CommitLog

# The stages of a model version: serving, replaced, and never promoted.
PRODUCTION = "Production"
ARCHIVED = "Archived"
UNRELEASED = "None"


@dataclass(frozen=True)
class ModelVersion:
    """A registered version. ``folder`` contains its encoder and index; ``run_id`` references the metrics table."""

    version: int
    stage: str
    folder: str
    variant: str
    run_id: str
    judged_only: bool


class ModelRegistry:
    """Tracks the versions of one named model.

    Each commit lists all versions with their stages, so a promotion is a single write.
    """

    def __init__(self, spark: SparkSession, path: str, name: str):
        self.name = name
        self._spark = spark
        self._ledger = CommitLog(spark, f"{path}/{name}")

    def register(
        self, folder: str, variant: str, run_id: str, judged_only: bool = False
    ) -> int:
        """Register the model in ``folder`` without promoting it, and return the new version number."""
        commit_number, entries = self._state()
        folder = files.qualify_path(self._spark, folder)
        entry = {
            "folder": folder,
            "variant": variant,
            "run_id": run_id,
            "judged_only": judged_only,
        }
        self._ledger.append(
            {"versions": [*entries, entry | {"stage": UNRELEASED}]}, after=commit_number
        )
        return len(entries) + 1

    def promote(self, version: int) -> None:
        """Promote a version to production and archive the previous one. This is idempotent.

        Raises LookupError if the version is unknown, and ValueError if its index has no committed snapshot.
        """
        (commit_number, entries), target = self._state(), self.get(version)
        if (
            not VectorIndex(self._spark, f"{target.folder}/index", target.variant)
            .snapshot()
            .number
        ):
            raise ValueError(
                f"The index of version {version} is empty or not complete, and cannot go to production."
            )
        if target.stage != PRODUCTION:
            entries = [
                entry | {"stage": ARCHIVED} if entry["stage"] == PRODUCTION else entry
                for entry in entries
            ]
            entries[version - 1]["stage"] = PRODUCTION
            self._ledger.append({"versions": entries}, after=commit_number)

    def versions(self) -> list[ModelVersion]:
        return [
            ModelVersion(version, **entry)
            for version, entry in enumerate(self._state()[1], start=1)
        ]

    def get(self, version: int | None = None) -> ModelVersion:
        """Return the given version, or the production version by default."""
        for candidate in self.versions():
            if candidate.version == version or (
                version is None and candidate.stage == PRODUCTION
            ):
                return candidate
        version_label = (
            "version in production" if version is None else f"version {version}"
        )
        raise LookupError(f"The model '{self.name}' has no {version_label}.")

    def _state(self) -> tuple[int, list[dict]]:
        commit_number = self._ledger.last_number()
        return commit_number, (
            self._ledger.read(commit_number)["versions"] if commit_number else []
        )
