"""Folder operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from datetime import datetime

from pyspark.sql import SparkSession

# Names that Spark's file sources ignore.
_HIDDEN_FILE_PATTERN = re.compile(
    r"(?!_metadata|_common_metadata)(_[^=]*|\..*|.*\._COPYING_)"
)


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_of = self._jvm.org.apache.hadoop.fs.Path
        location = self._path_of(str(path))
        self._files = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(location)
        self.path: str = self._location.toString()

    def exists(self) -> bool:
        """Return whether a folder or file exists at the path."""
        return self._files.exists(self._location)

    def has(self, name: str) -> bool:
        """Return whether the folder contains an entry called `name`."""
        return self._files.exists(self._path_of(self._location, name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to the folder."""
        statuses = self._matches(pattern)
        return sorted(
            status.getPath().toString()[len(self.path) + 1 :] for status in statuses
        )

    def files(self) -> list[str]:
        """List full file paths recursively. Fetches one at a time, so avoid on large folders."""
        iterator = self._files.listFiles(self._location, True)
        paths = []
        while iterator.hasNext():
            paths.append(iterator.next().getPath().toString())
        return paths

    def hidden_entries(self) -> list[str]:
        """Return the full paths of the topmost files and folders that Spark ignores."""
        if _HIDDEN_FILE_PATTERN.fullmatch(
            self._location.getName()
        ) and self._files.isFile(self._location):
            return [self.path]
        candidates, glob_prefix = [], ""
        while self._matches(f"{glob_prefix}*"):
            candidates += self.find(glob_prefix + "{_*,.*,*._COPYING_}")
            glob_prefix += "*/"
        matches = {
            path: list(map(_HIDDEN_FILE_PATTERN.fullmatch, path.split("/")))
            for path in candidates
        }
        return [
            f"{self.path}/{path}"
            for path, (*parents, leaf) in matches.items()
            if leaf and not any(parents)
        ]

    def date_files(self, modified_at: datetime) -> None:
        """Set the modification time of every file under the folder."""
        for path in self.files():
            self._files.setTimes(
                self._path_of(path), round(modified_at.timestamp() * 1000), -1
            )

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        stream = self._files.create(self._path_of(self._location, name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read a small text file into a string."""
        stream = self._files.open(self._path_of(self._location, name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def _matches(self, pattern: str):
        return self._files.globStatus(self._path_of(self._location, pattern)) or []


class TemporaryFolder(Folder):
    """A folder created and owned by this object, deleted by `remove` or on JVM exit."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._files.mkdirs(self._location)
        self._files.deleteOnExit(self._location)

    def rename(self, name: str) -> bool:
        """Make the folder permanent under `name`, unless that exists. Return True on success."""
        target = self._path_of(self._location.getParent(), name)
        if self._files.exists(target) or not self._files.rename(self._location, target):
            return False
        # If the target was created concurrently, Hadoop moved this folder inside it instead.
        return not self._files.exists(self._path_of(target, self._location.getName()))

    def remove(self) -> None:
        """Delete the folder immediately, unless it has been renamed."""
        self._files.delete(self._location, True)
        self._files.cancelDeleteOnExit(self._location)
