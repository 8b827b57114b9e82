"""Atomic commits for job outputs.

Data is written to a new folder and committed by creating a numbered JSON manifest that references
it. Nothing is overwritten, so a job that fails midway leaves the previous version intact, and a
job can safely read the output it is about to replace. Assumes a single writer at a time.
"""

import json
from collections import defaultdict
from collections.abc import Callable, Iterable
from heapq import nlargest
from uuid import uuid4

from pyspark.sql import SparkSession

from barcast.sources.locations import Location

_MANIFEST_FOLDER = "_versions"
# Manifests and folders created by this process, keyed by path. Only these are ever deleted.
_CREATED_IN_THIS_RUN: dict[str, set[str]] = defaultdict(set)


class VersionLog:
    """The commit log of one output path, stored as manifests numbered from 1."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def fresh_folder(self) -> str:
        """Return a unique data folder name, relative to the output path."""
        folder = f"data-{uuid4().hex}"
        _CREATED_IN_THIS_RUN[self._path].add(folder)
        return folder

    def current(self) -> dict | None:
        """Return the latest manifest, or ``None`` if nothing has been committed."""
        latest_versions = self._newest(1)
        return self._read(latest_versions[0]) if latest_versions else None

    def publish(self, manifest: dict) -> None:
        name = _manifest_name(max(self._newest(1), default=0) + 1)
        self._at(name).create_text(json.dumps(manifest))
        _CREATED_IN_THIS_RUN[self._path].add(name)

    def remove_superseded(
        self, get_folders: Callable[[dict], Iterable[str]], keep_versions: int
    ) -> None:
        """Delete files this process created that the last ``keep_versions`` versions do not use."""
        retained_versions = self._newest(keep_versions)
        created = _CREATED_IN_THIS_RUN[self._path]
        referenced = {
            folder
            for version in retained_versions
            for folder in get_folders(self._read(version))
        }
        referenced |= set(map(_manifest_name, retained_versions))
        # Manifests sort first, so they are deleted before the folders they reference.
        for name in sorted(created - referenced):
            if any(folder.startswith(f"{name}/") for folder in referenced):
                for child in {
                    f"{name}/{entry}" for entry in self._at(name).names()
                } - referenced:
                    self._at(child).remove()
            else:
                self._at(name).remove()
                created.remove(name)

    def _at(self, name: str) -> Location:
        return Location(self._spark, f"{self._path}/{name}")

    def _read(self, number: int) -> dict:
        return json.loads(self._at(_manifest_name(number)).read_text())

    def _newest(self, count: int) -> list[int]:
        folder = self._at(_MANIFEST_FOLDER)
        names = folder.names() if folder.exists() else []
        return nlargest(
            count, (int(n.removesuffix(".json")) for n in names if n.endswith(".json"))
        )


def _manifest_name(number: int) -> str:
    return f"{_MANIFEST_FOLDER}/{number:010d}.json"
