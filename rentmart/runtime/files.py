"""Directory listings, headers and marker files, using the Hadoop API for file system portability.

Table data is never handled here; Spark reads and writes it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

_READ_SIZE = 1024
_MAX_LINE_BYTES = 1024 * 1024


class HadoopFileSystem:
    """File operations on any path accessible with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._path = self._hadoop("fs.Path")

    def _hadoop(self, class_name: str) -> JavaClass:
        return getattr(self._jvm, f"org.apache.hadoop.{class_name}")

    def locate(self, path: str) -> tuple[JavaObject, JavaObject]:
        """Resolve a path string to its Hadoop ``FileSystem`` and ``Path``."""
        hadoop_path = self._path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path

    def exists(self, path: str) -> bool:
        fs, hadoop_path = self.locate(path)
        return fs.exists(hadoop_path)

    def names(self, folder: str, pattern: str = "*") -> list[str]:
        """List a folder's non-hidden names matching a glob, sorted; empty if it does not exist."""
        fs, hadoop_path = self.locate(folder)
        if not fs.exists(hadoop_path):
            return []
        statuses = fs.listStatus(hadoop_path, self._hadoop("fs.GlobFilter")(pattern))
        return [path.rsplit("/", 1)[-1] for path in self._visible_paths(statuses)]

    def matching(self, pattern: str) -> list[str]:
        """List the non-hidden paths matching a glob, sorted. The glob must contain a wildcard."""
        fs, hadoop_path = self.locate(pattern)
        return self._visible_paths(fs.globStatus(hadoop_path))

    def _visible_paths(self, statuses: JavaObject) -> list[str]:
        # Concatenate the paths in the JVM to avoid two Py4J calls per path.
        paths = self._hadoop("fs.FileUtil").stat2Paths(statuses)
        joined_paths = (
            getattr(self._jvm, "scala.Predef").genericWrapArray(paths).mkString("\n")
        )
        return sorted(filter(_is_visible, joined_paths.splitlines()))

    def data_files(self, location: str) -> dict[str, int]:
        """Return the byte size of the file at ``location``, or of each non-hidden file under it."""
        return dict(
            sorted((path, status.getLen()) for path, status in self._walk(location))
        )

    def signature(self, location: str) -> list[tuple[str, int, int]]:
        """Return each data file's name, size and modification time, for detecting rewrites."""
        return sorted(
            (path.rsplit("/", 1)[-1], status.getLen(), status.getModificationTime())
            for path, status in self._walk(location)
        )

    def _walk(self, location: str) -> Iterator[tuple[str, JavaObject]]:
        fs, hadoop_path = self.locate(location)
        statuses = fs.listStatus(hadoop_path)
        for status in map(statuses.__getitem__, range(len(statuses))):
            path = status.getPath().toString()
            if _is_visible(path):
                yield from (
                    self._walk(path) if status.isDirectory() else [(path, status)]
                )

    def first_line(self, path: str) -> bytes:
        """Read the first line of a plain or compressed file, including its line terminator."""
        fs, hadoop_path = self.locate(path)
        stream = fs.open(hadoop_path)
        if not path.lower().endswith(".csv"):
            codec_factory = self._hadoop("io.compress.CompressionCodecFactory")(
                self._settings
            )
            codec = codec_factory.getCodec(hadoop_path)
            stream = codec.createInputStream(stream) if codec else stream
        buffer = b""
        with closing(stream):
            while b"\n" not in buffer and len(buffer) < _MAX_LINE_BYTES:
                chunk = stream.readNBytes(_READ_SIZE)
                if not chunk:
                    break
                buffer += chunk
        return buffer.splitlines(keepends=True)[0] if buffer else b""

    def byte_at(self, path: str, offset: int) -> bytes:
        fs, hadoop_path = self.locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            stream.seek(offset)
            return bytes(stream.readNBytes(1))

    def read_text(self, path: str) -> str:
        fs, hadoop_path = self.locate(path)
        with closing(fs.open(hadoop_path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_marker(self, path: str) -> None:
        """Create an empty file, failing if the path already exists."""
        fs, hadoop_path = self.locate(path)
        fs.create(hadoop_path, False).close()

    def create_text(self, path: str, text: str) -> None:
        self.create_bytes(path, text.encode())

    def create_bytes(self, path: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
        fs, hadoop_path = self.locate(temp_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(bytearray(content))
        self.rename(temp_path, path)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or folder, failing if the target already exists."""
        fs, hadoop_path = self.locate(target)
        if fs.exists(hadoop_path):
            raise FileExistsError(target)
        fs.mkdirs(hadoop_path.getParent())
        if not fs.rename(self._path(source), hadoop_path):
            raise OSError(f"could not rename {source} to {target}")


class TemporaryFolder:
    """A randomly named folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.path = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._files = HadoopFileSystem(spark)
        self._system, self._made = self._files.locate(self.path)
        self._system.mkdirs(self._made)
        self._system.deleteOnExit(self._made)

    def remove_file(self, path: str) -> None:
        """Delete a single file, which must be inside this folder."""
        folder_path, file_path = (
            self._system.makeQualified(self._files.locate(p)[1])
            for p in (self.path, path)
        )
        if not file_path.toString().startswith(f"{folder_path.toString()}/"):
            raise ValueError(f"{path} does not lie in {self.path}")
        self._system.delete(file_path, False)

    def remove(self) -> None:
        self._system.delete(self._made, True)
        self._system.cancelDeleteOnExit(self._made)


def _is_visible(path: str) -> bool:
    return not path.rsplit("/", 1)[-1].startswith(("_", "."))
