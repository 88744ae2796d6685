"""Versioned snapshots, stored in folders ``v0``, ``v1`` and so on. The highest version is the current one."""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from botsieve.folders import Folder

RETIRED_DIR = "_retired"


def retire_folder(folder: Folder, name: str) -> None:
    """Archive a superseded subfolder under ``_retired``, hiding it from readers and listings without deleting it."""
    retired_dir = folder.child(RETIRED_DIR)
    retired_dir.make()
    folder.child(name).move_to(retired_dir.child(name))


class VersionedFolder:
    """Manages the version folders under a path. Supports only one writer at a time."""

    # A retried step reads the previous version, and other readers may lag slightly further behind.
    KEPT_WHILE_WRITING = 10
    KEPT_AT_REST = 2

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self._own: list[Folder] = []

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        return sorted(
            int(name[1:])
            for name in self.folder.find("v*")
            if re.fullmatch("v[0-9]+", name)
        )

    def newest(self, before: int | None = None) -> Folder | None:
        """Return the folder of the latest version (below ``before``, if given), or None if there is none."""
        versions = [
            version for version in self.numbers() if before is None or version < before
        ]
        return self.folder.child(f"v{versions[-1]}") if versions else None

    @contextmanager
    def adding(self, version: int | None = None) -> Iterator[Folder]:
        """Yield a staging folder for a new version, by default the next one.

        After the commit, versions written by this instance are deleted once they exceed the retention limit.
        """
        name = f"v{max(self.numbers(), default=-1) + 1 if version is None else version}"
        with self.folder.publishing(name) as staging_dir:
            yield staging_dir
        self._own.append(self.folder.child(name))
        if len(self._own) > self.KEPT_WHILE_WRITING:
            self._own.pop(0).remove()

    def retire_superseded(self) -> None:
        """Archive the versions that are no longer needed for recovery."""
        for version in self.numbers()[: -self.KEPT_AT_REST]:
            retire_folder(self.folder, f"v{version}")


class JsonStateStore:
    """Persists a small amount of state across restarts as JSON. Reads and writes do not trigger a Spark job."""

    FILE = "note.json"

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._versions = VersionedFolder(spark, path)

    def read(self) -> dict:
        """Return the latest state, or an empty dict before the first write."""
        latest_dir = self._versions.newest()
        return json.loads(latest_dir.read_file(self.FILE)) if latest_dir else {}

    def write(self, state: dict) -> None:
        """Atomically replace the stored state."""
        with self._versions.adding() as staging_dir:
            staging_dir.write_file(self.FILE, json.dumps(state).encode())
