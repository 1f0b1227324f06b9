"""Folder operations and small metadata files on any file system that Spark is configured for."""

import bisect
import json
import os
import uuid

from pyspark.sql import SparkSession

_CREATED_PATHS: set[str] = set()


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits a change first, leaving this job's state stale."""


class Folder:
    """A folder on a Hadoop file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._to_path(os.fspath(path))
        self._system = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._location = self._system.makeQualified(hadoop_path)
        self.path = self._location.toString()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def has_subfolder(self, name: str) -> bool:
        return (
            self.has(name)
            and self._system.getFileStatus(self._child(name)).isDirectory()
        )

    def names(self) -> list[str]:
        """List file and subfolder names in sorted order, without recursing."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._location)
        )

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files in a subfolder."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def fingerprint(self, name: str) -> str:
        """Return a short fingerprint for detecting changes to a file or subfolder.

        A subfolder's modification time is excluded because object stores report a synthetic value.
        """
        status = self._system.getFileStatus(self._child(name))
        if status.isFile():
            return f"{status.getLen()} bytes, changed at {status.getModificationTime()}"
        summary = self._system.getContentSummary(self._child(name))
        return f"{summary.getLength()} bytes in {summary.getFileCount()} files"

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically; fail if it already exists."""
        temp_path = self._child(f"_draft-{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            raise ConcurrentWriteError(f"Another job has written {self.path}/{name}")

    def move(self, name: str, new_name: str) -> None:
        """Move a file or subfolder within this folder; fail if the destination exists."""
        self._system.mkdirs(self._child(new_name).getParent())
        if self.has(new_name) or not self._system.rename(
            self._child(name), self._child(new_name)
        ):
            raise OSError(f"Can't move {name} to {new_name} in {self.path}")

    def reserve(self) -> None:
        """Mark the folder as owned by this application before creating it, to allow cleanup."""
        if self.exists():
            raise FileExistsError(f"{self.path} exists already")
        _CREATED_PATHS.add(self.path)

    def discard_if_own(self, subfolder: str = "") -> None:
        """Delete the folder or a subfolder, but only if this application created the folder."""
        if self.path in _CREATED_PATHS:
            self._system.delete(
                self._child(subfolder) if subfolder else self._location, True
            )

    def discard_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._location)

    def _child(self, name: str):
        return self._to_path(self._location, name)


class Journal:
    """An append-only log of versioned JSON files; the latest record is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._number = self._newest_number()
        self.latest: dict | None = None
        if self._number:
            self.latest = json.loads(
                self._folder.read_text(self._file_name(self._number))
            )

    def add(self, record: dict) -> None:
        """Append a record; fail if another job has appended one since this journal was opened."""
        self._folder.publish_text(
            self._file_name(self._number + 1), json.dumps(record, indent=1)
        )
        self._number += 1
        self.latest = record

    def _newest_number(self) -> int:
        """Find the latest version by exponential search.

        Versions are contiguous, so there is no need to list the folder.
        """

        def is_missing(version: int) -> bool:
            return not self._folder.has(self._file_name(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect.bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    @staticmethod
    def _file_name(version: int) -> str:
        return f"{version:010d}.json"
