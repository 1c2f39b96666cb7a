"""Versioned folders with atomic commits.

Each write goes to a new folder and is committed by adding a marker file. Readers therefore see the
latest committed version, a job can read the table it is about to overwrite, and data from previous
runs is never modified or deleted. Concurrent writers to the same path are not supported.
"""

import json
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import SparkSession

from matinee.storage.files import OwnedFolder, SharedPath

COMMIT_MARKER = "_COMPLETE"
READABLE_VERSIONS = 3

# A version holds a full snapshot, one update's changes, or all changes since the last snapshot.
FULL = "full"
CHANGES = "changes"
MERGED = "merged"


class Version(NamedTuple):
    """A single committed write."""

    number: int
    kind: str
    path: str


def get_required_versions(versions: list[Version]) -> list[Version]:
    """Return the versions needed to reconstruct the latest one, oldest first."""
    layers: list[Version] = []
    for version in versions:
        base_layers = {FULL: [], MERGED: layers[:1], CHANGES: layers}[version.kind]
        layers = [*base_layers, version]
    return layers


class VersionStore:
    """Manages the versions of a single table or model."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._written: dict[int, OwnedFolder] = {}

    def complete(self, before: int | None = None) -> list[Version]:
        """List committed versions, oldest first, optionally only those earlier than `before`."""
        versions = []
        for marker in SharedPath(self.spark, self.path).glob(
            f"v[0-9]*-*-*/{COMMIT_MARKER}"
        ):
            folder = marker.removesuffix(f"/{COMMIT_MARKER}")
            number, kind, _ = folder.rpartition("/v")[2].split("-")
            versions.append(Version(int(number), kind, folder))
        return sorted(
            version for version in versions if before is None or version.number < before
        )

    def latest(self) -> Version:
        """Return the latest committed version."""
        versions = self.complete()
        if not versions:
            raise FileNotFoundError(f"Nothing complete has been written to {self.path}")
        return versions[-1]

    def next_number(self) -> int:
        """Return the next available version number."""
        return max((version.number + 1 for version in self.complete()), default=0)

    def description(self, version: Version) -> dict:
        """Read the metadata stored in the version's commit marker."""
        return json.loads(
            SharedPath(self.spark, f"{version.path}/{COMMIT_MARKER}").read_text()
        )

    @contextmanager
    def publish(
        self, metadata: Mapping, number: int | None = None, kind: str = FULL
    ) -> Iterator[str]:
        """Yield a new version folder to write to, and commit it if the context exits cleanly."""
        number = self.next_number() if number is None else number
        folder = OwnedFolder(
            self.spark, f"{self.path}/v{number:08d}-{kind}-{uuid.uuid4().hex[:12]}"
        )
        yield folder.path
        folder.add_file(COMMIT_MARKER, json.dumps(metadata))
        self._written[number] = folder
        if len(self._written) > READABLE_VERSIONS:
            self._drop_own_outdated()

    def _drop_own_outdated(self) -> None:
        """Delete this run's versions that no recent version needs, to limit a stream's storage."""
        versions = self.complete()
        retained = (
            get_required_versions(versions[: 1 - READABLE_VERSIONS])
            + versions[-READABLE_VERSIONS:]
        )
        for number in self._written.keys() - {version.number for version in retained}:
            self._written.pop(number).delete()
