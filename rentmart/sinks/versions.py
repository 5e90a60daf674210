"""Versioned Parquet directories that stay readable while they are overwritten.

Each write goes to a new version directory and is committed by creating an empty marker file::

    _versions/<number>-<random>/    data files of one write, complete or not
    _published/<number>-<random>    commit marker; the last in sort order is the current version

A directory with no commit markers is read as unversioned data. Superseded versions are never
deleted here, so jobs that are still reading them are unaffected.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from rentmart.runtime.files import HadoopFileSystem

_VERSIONS = "_versions"
_PUBLISHED = "_published"
_RETIRED = "retired"


class VersionedFolder:
    """Versioned storage for one table or partition. Assumes a single writer at a time."""

    def __init__(self, fs: HadoopFileSystem, path: str) -> None:
        self._files = fs
        self.path = path

    def is_published(self) -> bool:
        return bool(self._history())

    def current(self) -> str | None:
        """Return the current data path, or ``None`` if the folder is empty or retired."""
        if history := self._history():
            return _resolve_version_path(self.path, history[-1])
        return self.path if self._files.names(self.path) else None

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield the path for a new version and commit it if the block exits without an error."""
        version = self._next_name(uuid.uuid4().hex[:12])
        yield _resolve_version_path(self.path, version)
        self._files.create_marker(f"{self.path}/{_PUBLISHED}/{version}")

    def retire(self) -> None:
        """Soft-delete the data by committing a tombstone marker."""
        self._files.create_marker(
            f"{self.path}/{_PUBLISHED}/{self._next_name(_RETIRED)}"
        )

    def _history(self) -> list[str]:
        return self._files.names(f"{self.path}/{_PUBLISHED}")

    def _next_name(self, suffix: str) -> str:
        latest_number = max(
            (int(name.partition("-")[0]) for name in self._history()), default=0
        )
        return f"{latest_number + 1:09}-{suffix}"


def get_current_partitions(
    fs: HadoopFileSystem, table_path: str, column: str = "*"
) -> dict[str, str]:
    """Map each ``<column>=<value>`` partition name of a table to its current data path."""
    pattern = f"{column}=*"
    partition_paths: dict[str, str | None] = {
        name: f"{table_path}/{name}" for name in fs.names(table_path, pattern)
    }
    for marker in (
        fs.matching(f"{table_path}/{pattern}/{_PUBLISHED}/*") if partition_paths else ()
    ):
        partition, _, version = marker.split("/")[-3:]
        partition_paths[partition] = _resolve_version_path(
            f"{table_path}/{partition}", version
        )
    return {name: path for name, path in partition_paths.items() if path}


def _resolve_version_path(base_path: str, version: str) -> str | None:
    return None if version.endswith(_RETIRED) else f"{base_path}/{_VERSIONS}/{version}"
