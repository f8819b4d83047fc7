"""Small-file I/O and folder listings on any file system that Spark supports."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import SparkSession


def escape_glob_paths(paths: Iterable[str]) -> list[str]:
    """Escape glob metacharacters so that Spark readers treat the paths literally."""
    return [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path) for path in paths]


class Entry(NamedTuple):
    """A listing entry: a folder, or a file with its size and modification time in milliseconds."""

    path: str
    size: int | None = None
    modified_ms: int | None = None

    @property
    def is_folder(self) -> bool:
        return self.size is None


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        sc = spark.sparkContext
        self._path_class = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._resolve("").getFileSystem(sc._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, including scheme and host."""
        return (
            self._files.makeQualified(self._resolve("")).toUri().toString().rstrip("/")
        )

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of the entries in a subfolder."""
        statuses = self._files.listStatus(self._resolve(name))
        return sorted(status.getPath().getName() for status in statuses)

    def entries(self, name: str = "") -> Iterator[Entry]:
        """Lazily yield a subfolder's entries with full paths. Safe for very large folders."""
        statuses = self._files.listStatusIterator(self._resolve(name))
        while statuses.hasNext():
            status = statuses.next()
            metadata = (
                ()
                if status.isDirectory()
                else (status.getLen(), status.getModificationTime())
            )
            yield Entry(status.getPath().toString(), *metadata)

    def count_files(self, name: str = "") -> int:
        """Count the files in a subfolder recursively."""
        return self._files.getContentSummary(self._resolve(name)).getFileCount()

    def modified_at(self, name: str) -> datetime:
        modified_ms = self._files.getFileStatus(
            self._resolve(name)
        ).getModificationTime()
        return datetime.fromtimestamp(modified_ms / 1000, UTC)

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_once(
        self, name: str, text: str, sidecar_files: Mapping[str, str] | None = None
    ) -> bool:
        """Create a file in its own folder if absent, and return whether this write succeeded.

        The file and any `sidecar_files` are written to a staging folder that is then renamed into
        place, so readers never see a partial write. Unlike a file rename, a folder rename never
        overwrites an existing target.
        """
        folder, file_name = posixpath.split(name)
        if self.exists(name):
            return False
        staging_folder = f"_drafts/{uuid.uuid4().hex}"
        for staged_name, content in {file_name: text, **(sidecar_files or {})}.items():
            stream = self._files.create(
                self._resolve(f"{staging_folder}/{staged_name}"), False
            )
            try:
                stream.write(content.encode())
            finally:
                stream.close()
        self._files.mkdirs(self._resolve(posixpath.dirname(folder)))
        self._files.rename(self._resolve(staging_folder), self._resolve(folder))
        return self.read_text(name) == text

    def _resolve(self, name: str):
        return self._path_class(f"{self.path}/{name}")
