"""Protocols and helpers shared by all sinks."""

import re
from collections.abc import Collection, Mapping
from datetime import date
from typing import Protocol, runtime_checkable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Metadata, such as the last applied batch id, committed atomically with the rows of a load.
CommitMetadata = Mapping[str, str | int]

RUN_DATE = "run_date"


class Table(Protocol):
    """A target table. Each load creates it if absent and returns only after committing."""

    @property
    def marks(self) -> CommitMetadata: ...

    def create_if_absent(self, schema: StructType) -> None: ...

    def replace(
        self, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None: ...

    def append(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        run_day: date | None = None,
    ) -> None: ...

    def replace_days(
        self,
        df: DataFrame,
        days: Collection[date],
        metadata: CommitMetadata | None = None,
    ) -> None: ...

    def read(self) -> DataFrame: ...


@runtime_checkable
class Warehouse(Protocol):
    """A collection of target tables, accessed by name."""

    spark: SparkSession

    def table(self, name: str, day_column: str | None = None) -> Table: ...


def validate_table_name(name: str) -> None:
    """Reject names that could allow path traversal, since they may come from source discovery."""
    if not re.fullmatch(r"\w[\w$ -]*", name):
        raise ValueError(f"Not a usable table name: {name!r}")
