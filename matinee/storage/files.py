"""Path utilities for any Hadoop-compatible file system: local, HDFS or an object store."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(text: str) -> str:
    """Escape glob metacharacters so that a path is matched literally."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", text)


class SharedPath:
    """Hadoop path wrapper for file operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._files.getContentSummary(self._path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under this folder that match the pattern."""
        glob_path = self._to_path(f"{escape_glob(self._path.toString())}/{pattern}")
        return [
            status.getPath().toString()
            for status in self._files.globStatus(glob_path) or []
        ]

    def stamp(self) -> str:
        """Return a fingerprint of the file's size and modification time, for change detection."""
        status = self._files.getFileStatus(self._path)
        return f"{status.getLen()}@{status.getModificationTime()}"

    def move_to(self, path: str) -> None:
        """Move the file or folder to `path`, which must not already exist."""
        target = self._to_path(path)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(self._path, target):
            raise OSError(f"Could not move {self._path.toString()} to {path}")

    def read_text(self) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()


class OwnedFolder(SharedPath):
    """A folder created by this instance. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)
        self.path = path

    def add_file(self, name: str, text: str) -> None:
        """Write a small file atomically."""
        temp_path = self._to_path(self._path, f"{name}.draft")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(text.encode())
        if not self._files.rename(temp_path, self._to_path(self._path, name)):
            raise OSError(f"Could not write {name} in {self.path}")

    def delete(self) -> None:
        self._files.delete(self._path, True)

    def delete_on_exit(self) -> None:
        """Delete the folder when the Spark application ends."""
        self._files.deleteOnExit(self._path)
