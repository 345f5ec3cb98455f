"""Lightweight metadata operations on any Hadoop-compatible file system."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\{}\[\]*?,])", r"\\\1", path)


class Folder:
    """A directory on HDFS, an object store or a local disk. Method paths and patterns are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        hadoop_fs = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._hadoop_path = hadoop_fs.Path
        self._file_util = hadoop_fs.FileUtil
        root = self._hadoop_path(path)
        self._files = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._files.makeQualified(root).toString()

    def is_file(self, name: str = "") -> bool:
        """Return whether `name`, or the root path if omitted, is a regular file."""
        return self._files.isFile(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern such as `*/dt=*`."""
        return [
            _relative_path(path.toString(), pattern) for path in self._matches(pattern)
        ]

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last relative path matching a glob pattern, or None if there is no match."""
        paths = self._matches(pattern)
        return _relative_path(paths[-1].toString(), pattern) if paths else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.is_file(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(f"{self.path}/{name}")

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._child(""))

    def set_modified(self, pattern: str, epoch_millis: int) -> None:
        """Set the modification time of files that match a glob pattern."""
        for path in self._matches(pattern):
            self._files.setTimes(path, epoch_millis, -1)

    def move(self, name: str, new_name: str) -> None:
        """Move a file or directory to `new_name`, which must not already exist."""
        target = self._child(new_name)
        if not (
            self._files.mkdirs(target.getParent())
            and self._files.rename(self._child(name), target)
        ):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def remove(self, name: str) -> None:
        """Recursively delete a file or subdirectory. Use only on paths that the caller created."""
        self._files.delete(self._child(name), True)

    def _child(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _matches(self, pattern: str):
        statuses = self._files.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return self._file_util.stat2Paths(statuses) if statuses else []


def _relative_path(path: str, pattern: str) -> str:
    return "/".join(path.split("/")[-len(pattern.split("/")) :])
