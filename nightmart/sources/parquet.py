"""Source backed by a folder of Parquet tables."""

import os
from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from nightmart.files import Folder
from nightmart.sources.base import Database


class ParquetFolder(Database):
    """A folder with one file or subfolder per table, named ``users`` or ``users.parquet``.

    A table's files are listed once, when it is first opened. All DataFrames built from one instance
    therefore see a consistent snapshot of that table, even if more files arrive later.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str | os.PathLike,
        include: Collection[str] | None = None,
    ):
        super().__init__(include)
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no source folder at {self.path}")

    def stream_path(self, name: str) -> str:
        """Return a table's file stream path: its folder, or a glob matching its single file."""
        self._require(name)
        entry = self._entries[name]
        return f"{self.path}/" + (
            entry if self._folder.has_subfolder(entry) else f"{{{entry}}}"
        )

    def fingerprints(self) -> dict[str, str]:
        """Return a fingerprint for each table opened so far, which changes when its files do."""
        return {
            name: self._folder.fingerprint(self._entries[name]) for name in self._opened
        }

    @cached_property
    def _entries(self) -> dict[str, str]:
        visible_entries = (
            entry for entry in self._folder.names() if not entry.startswith(("_", "."))
        )
        entries = {entry.removesuffix(".parquet"): entry for entry in visible_entries}
        return {name: entry for name, entry in entries.items() if "." not in name}

    def _discover(self) -> Collection[str]:
        return self._entries

    def _open(self, name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self.path}/{self._entries[name]}")
