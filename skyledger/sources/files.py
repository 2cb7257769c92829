"""Hadoop FileSystem helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

_FILE_UTIL = "org.apache.hadoop.fs.FileUtil"


class Folder:
    """A folder that may not exist yet. Intended for listings, renames and small-file I/O."""

    def __init__(self, spark: SparkSession, path: str):
        if set(path) & set("*?[]{}"):
            raise ValueError(f"Spark would read {path} as a glob; choose a plain name.")
        self.path = path
        self._java_class = partial(getattr, spark._jvm)
        self._hadoop_path = self._java_class("org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(path)
        self._fs = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._entry(name))

    def make(self) -> None:
        self._fs.mkdirs(self._root)

    def names(self, pattern: str) -> list[str]:
        """Return the paths that match a glob, relative to this folder."""
        matches = self._matches(pattern)
        if not len(matches):
            return []
        # Each JVM call is a round trip, so fetch all paths as a single string: {uri,uri,...}.
        array_to_string = self._java_class(
            "org.apache.commons.lang3.ArrayUtils"
        ).toString
        listing = array_to_string(self._java_class(_FILE_UTIL).stat2Paths(matches))[
            1:-1
        ]
        paths = listing.split(f",{listing.partition(':')[0]}:/")
        return ["/".join(path.split("/")[-1 - pattern.count("/") :]) for path in paths]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob, keyed by file name."""
        return {
            status.getPath().getName(): status.getLen()
            for status in self._matches(pattern)
        }

    def has_match(self, pattern: str) -> bool:
        return len(self._matches(pattern)) > 0

    def read_note(self, name: str) -> str:
        """Read a metadata file, returning an empty string if it is missing or partially written."""
        if not self.exists(name):
            return ""
        stream = self._fs.open(self._entry(name))
        try:
            text = bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()
        return text[:-1] if text.endswith("\n") else ""

    def write_note(self, name: str, text: str) -> None:
        """Write a single-line metadata file, creating the folder if needed."""
        stream = self._fs.create(self._entry(name), True)
        try:
            stream.write(f"{text}\n".encode())
        finally:
            stream.close()

    def move(self, name: str, target: "Folder", new_name: str | None = None) -> None:
        """Move a file or folder. ``target`` must exist and must not contain the destination name."""
        if not self._fs.rename(self._entry(name), target._entry(new_name or name)):
            raise OSError(f"Could not move {name} from {self.path} to {target.path}")

    def copy(self, name: str, target: "Folder", new_name: str) -> None:
        """Copy a file atomically, preserving its modification time."""
        source_path = self._entry(name)
        temp_path = target._entry("_copying")
        copy_file = self._java_class(_FILE_UTIL).copy
        copy_file(
            self._fs, source_path, target._fs, temp_path, False, self._fs.getConf()
        )
        target._fs.setTimes(
            temp_path, self._fs.getFileStatus(source_path).getModificationTime(), -1
        )
        target.move("_copying", target, new_name)

    def _entry(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._entry(pattern)) or []


class ManagedFolder(Folder):
    """A new folder with a random name. These are the only folders the library removes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")
        self.make()

    def remove(self) -> None:
        self._fs.delete(self._root, True)
        self._fs.cancelDeleteOnExit(self._root)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._root)
