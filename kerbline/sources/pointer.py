"""Versioned outputs with atomic commits.

Each write goes to a new subfolder of the output path. It is committed by adding a small pointer
file to `_versions` that lists the folders making up the new version. Readers therefore never see
partial output, and an interrupted write leaves the previous version intact. Each output path
supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from kerbline.sources.folders import (
    OwnFolder,
    is_file,
    list_names,
    read_file,
    write_file,
)

_POINTERS, _CONTENT = "_versions", "content"


class Version(NamedTuple):
    """Pointer file contents: the writer's label, relative data folders, and the table schema."""

    label: str | int
    folders: Sequence[str | None]
    schema: dict | None = None

    def top_folders(self) -> set[str]:
        return {folder.partition("/")[0] for folder in self.folders if folder}


class Output:
    """An output path and its `current` version, which is None until the first commit."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._written: list[OwnFolder] = []
        self._n_versions = self._count_versions()
        self.current: Version | None = None
        if self._n_versions:
            pointer_json = read_file(spark, self._pointer(self._n_versions - 1))
            self.current = Version(**json.loads(pointer_json))

    def exists(self) -> bool:
        return self.current is not None

    @property
    def label(self) -> str | int | None:
        """The label of the latest commit, such as a batch ID or a digest of the input."""
        return self.current and self.current.label

    def paths(self) -> list[str | None]:
        """Return the folder paths of the current version."""
        if not self.current:
            raise FileNotFoundError(f"Nothing has been stored under {self.root}.")
        return [folder and f"{self.root}/{folder}" for folder in self.current.folders]

    def unused_paths(self) -> list[str]:
        """Return the folders of superseded or uncommitted writes, which their owner may delete."""
        names = {
            name
            for name in list_names(self.spark, self.root)
            if name.startswith(_CONTENT)
        }
        in_use = self.current.top_folders() if self.current else set()
        return [f"{self.root}/{name}" for name in sorted(names - in_use)]

    def new_folder(self) -> OwnFolder:
        """Allocate a data folder, which becomes visible once a committed version references it."""
        self._written.append(
            OwnFolder(self.spark, self.root, f"{_CONTENT}{self._n_versions}")
        )
        return self._written[-1]

    def point_to(self, version: Version) -> None:
        """Commit `version` as the current version.

        Folders written by this instance are retained for one version after they were last
        referenced, so that readers of the previous version can finish, and are then deleted.
        """
        staged_pointer = OwnFolder(self.spark, f"{self.root}/{_POINTERS}", "staged")
        write_file(
            self.spark, staged_pointer.path, json.dumps(version._asdict()).encode()
        )
        staged_pointer.publish_as(self._pointer(self._n_versions))
        in_use = version.top_folders() | (self.current or version).top_folders()
        self._n_versions, self.current = self._n_versions + 1, version
        for folder in [folder for folder in self._written if folder.name not in in_use]:
            folder.remove()
            self._written.remove(folder)

    def _pointer(self, version_no: int) -> str:
        return f"{self.root}/{_POINTERS}/{version_no:09d}.json"

    def _count_versions(self) -> int:
        """Count versions by exponential search, relying on pointers being numbered without gaps."""

        def is_missing(version_no: int) -> bool:
            return not is_file(self.spark, self._pointer(version_no))

        upper_bound = 0
        while not is_missing(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_missing)
