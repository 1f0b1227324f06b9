"""A warehouse of Parquet tables with atomic loads.

Spark's built-in overwrite deletes a table before the new rows exist, and a retried append
duplicates them. Here each load is a plain Parquet write to a new folder, followed by one small
journal record that lists the table's current folders::

    <warehouse>/<table>/data/_load=<id>/[<day column>=<day>/]part-*.parquet
    <warehouse>/<table>/journal/0000000001.json

Rows are visible only once that record exists. It also holds commit metadata (``marks``), such as
the last applied batch id, committed atomically with the rows. A load never moves or deletes files.
"""

import os
import uuid
from collections import defaultdict
from collections.abc import Collection, Iterator, Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightmart.files import Folder, Journal
from nightmart.operators.rows import create_empty_df
from nightmart.sinks.base import CommitMetadata, validate_table_name
from nightmart.workspace import new_temp_path

Days = Collection[date | None]

# Spark's placeholder for null values in partition folder names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FolderTable:
    """A snapshot of a table taken when it was opened, plus the loads made through this instance.

    With ``day_column``, a new table is partitioned by day, so single days can be read and replaced.
    A load raises `ConcurrentWriteError` if another job has committed to the table in the meantime.
    """

    def __init__(self, spark: SparkSession, path: str, day_column: str | None = None):
        self._spark = spark
        self.path = path
        self._journal = Journal(spark, f"{path}/journal")
        self.day_column = self._state.get("day_column", day_column)
        if day_column is not None and day_column != self.day_column:
            raise ValueError(f"The table at {path} is not stored by {day_column}")

    @property
    def exists(self) -> bool:
        return self._journal.latest is not None

    @property
    def marks(self) -> CommitMetadata:
        """The merged commit metadata of all loads, with the latest value for each key."""
        return self._state.get("marks", {})

    @property
    def folders(self) -> list[str]:
        """The folders that hold the committed rows: one per load, or per load and partition."""
        return self._state.get("folders", [])

    def read(self, days: Days | None = None) -> DataFrame:
        """Read committed rows, optionally only for ``days``. Later loads don't change the result."""
        return self.read_folders(
            self.folders if days is None else self.folders_on(days)
        )

    def read_folders(self, folders: Collection[str]) -> DataFrame:
        """Read the rows in the given data folders."""
        if not self.exists:
            raise FileNotFoundError(f"No table has been loaded at {self.path}")
        schema = self._schema
        if not folders:
            return create_empty_df(self._spark, schema)
        reader = self._spark.read.schema(schema).option("basePath", f"{self.path}/data")
        df = reader.parquet(*(f"{self.path}/data/{folder}" for folder in folders))
        return df.drop("_load").to(schema)

    def days(self) -> set[date | None]:
        """Return the dates of non-empty partitions, with None for the null partition."""
        self._require_day_column()
        return set(self.folders_by_day())

    def folders_on(self, days: Days) -> list[str]:
        """Return the partition folders for ``days``. The table must be partitioned by day."""
        return self._on_days(self.folders, days)

    def folders_by_day(self) -> dict[date | None, list[str]]:
        """Group folders by partition date, or by their load's run day if unpartitioned."""
        day_folders = defaultdict(list)
        for folder in self.folders:
            if self.day_column is not None:
                day_folders[_parse_partition_day(folder)].append(folder)
            else:
                run_day = self._loads.get(folder, {}).get("run_day")
                day_folders[run_day and date.fromisoformat(run_day)].append(folder)
        return dict(day_folders)

    def folders_by_load(self) -> list[tuple[int, list[str]]]:
        """Return the bytes written and the folders still in use for each load."""
        load_folders = defaultdict(list)
        for folder in self.folders:
            load_folders[_parse_load_id(folder)].append(folder)
        return [
            (self._loads.get(load_id, {}).get("bytes", 0), folders)
            for load_id, folders in load_folders.items()
        ]

    def create_if_absent(self, schema: StructType) -> None:
        if not self.exists:
            self._commit(schema, [], None, {})

    def replace(self, df: DataFrame, metadata: CommitMetadata | None = None) -> None:
        """Overwrite all rows and the schema. ``df`` may be derived from this table."""
        self._load(df.schema, [], self._by_day(df), metadata)

    def store_by_day(
        self, day_column: str, df: DataFrame, metadata: CommitMetadata | None = None
    ) -> None:
        """Like `replace`, but partition the table by ``day_column`` from now on."""
        self.day_column = day_column
        self.replace(df, metadata)

    def append(
        self,
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        run_day: date | None = None,
    ) -> None:
        """Append rows without checking keys. ``run_day`` tags the load for later lookup."""
        self.swap([], df, metadata, run_day)

    def replace_days(
        self, df: DataFrame, days: Days, metadata: CommitMetadata | None = None
    ) -> None:
        """Overwrite only the partitions for ``days``, emptying any that have no rows in ``df``."""
        retained_folders = self._without(self.folders_on(days))
        output_df = df if len(days) == 1 else self._by_day(df)
        self._load(
            self._schema_to_extend(df),
            retained_folders,
            output_df,
            metadata,
            only_days=days,
        )

    def swap(
        self,
        folders: Collection[str],
        df: DataFrame,
        metadata: CommitMetadata | None = None,
        run_day: date | None = None,
        arranged: bool = False,
    ) -> None:
        """Replace ``folders`` with ``df``. Set ``arranged`` to write it without rebalancing."""
        schema = self._schema_to_extend(df)
        retained_folders = self._without(folders)
        self._load(
            schema,
            retained_folders,
            df if arranged else self._by_day(df),
            metadata,
            run_day,
        )

    def drop(self, folders: Collection[str]) -> None:
        """Remove folders from the table in a metadata-only commit."""
        if folders:
            self._commit(self._schema, self._without(folders), None, {})

    def unused_folders(self) -> list[str]:
        """List the folders of replaced, failed or unfinished loads, for retention cleanup."""
        return [f"{self.path}/data/{folder}" for folder in self._unused()]

    def discard_own_unused(self) -> None:
        """Delete only the `unused_folders` that this application wrote.

        Reads that were opened before those folders were replaced fail afterwards.
        """
        for folder in self._unused():
            load_id, _, partition_folder = folder.partition("/")
            Folder(self._spark, f"{self.path}/data/{load_id}").discard_if_own(
                partition_folder
            )

    @property
    def _state(self) -> dict:
        return self._journal.latest or {}

    @property
    def _loads(self) -> dict[str, dict]:
        return self._state.get("loads", {})

    @property
    def _schema(self) -> StructType:
        return StructType.fromJson(self._state["schema"])

    def _require_day_column(self) -> None:
        if self.day_column is None:
            raise ValueError(f"The table at {self.path} is not stored by day")

    def _on_days(self, folders: list[str], days: Days) -> list[str]:
        self._require_day_column()
        requested_days = set(days)
        return [
            folder
            for folder in folders
            if _parse_partition_day(folder) in requested_days
        ]

    def _schema_to_extend(self, df: DataFrame) -> StructType:
        if not self.exists:
            return df.schema
        expected_dtypes = {
            column.name: column.dataType.simpleString() for column in self._schema
        }
        if expected_dtypes != dict(df.dtypes):
            raise ValueError(
                f"The table at {self.path} holds {self._schema.simpleString()}"
                f" and cannot take rows of {df.schema.simpleString()}"
            )
        return self._schema

    def _without(self, folders: Collection[str]) -> list[str]:
        excluded_folders = set(folders)
        return [folder for folder in self.folders if folder not in excluded_folders]

    def _unused(self) -> list[str]:
        active_load_ids = set(map(_parse_load_id, self.folders))
        existing_folders = {
            folder
            for load_id in Folder(self._spark, f"{self.path}/data").names()
            for folder in (
                self._folders_of(load_id) if load_id in active_load_ids else [load_id]
            )
        }
        return sorted(existing_folders - set(self.folders))

    def _by_day(self, df: DataFrame) -> DataFrame:
        """Rebalance by day, so a small partition gets one file and a large one spans many tasks."""
        return df if self.day_column is None else df.hint("rebalance", self.day_column)

    def _load(
        self,
        schema: StructType,
        retained_folders: list[str],
        df: DataFrame,
        metadata: CommitMetadata | None,
        run_day: date | None = None,
        only_days: Days | None = None,
    ) -> None:
        load_id = f"_load={uuid.uuid4()}"
        Folder(self._spark, f"{self.path}/data/{load_id}").reserve()
        df.write.parquet(f"{self.path}/data/{load_id}", partitionBy=self.day_column)
        new_folders = self._folders_of(load_id)
        if (
            only_days is not None
            and self._on_days(new_folders, only_days) != new_folders
        ):
            raise ValueError(
                f"Some rows for {self.path} lie outside the days being replaced"
            )
        size_bytes = Folder(self._spark, f"{self.path}/data").size(load_id)
        load_info = {"bytes": size_bytes, "run_day": run_day and run_day.isoformat()}
        self._commit(
            schema, retained_folders + new_folders, metadata, {load_id: load_info}
        )

    def _folders_of(self, load_id: str) -> list[str]:
        if self.day_column is None:
            return [load_id]
        names = Folder(self._spark, f"{self.path}/data/{load_id}").names()
        return [
            f"{load_id}/{name}"
            for name in names
            if name.startswith(f"{self.day_column}=")
        ]

    def _commit(
        self,
        schema: StructType,
        folders: list[str],
        metadata: CommitMetadata | None,
        new_loads: dict,
    ) -> None:
        active_load_ids = set(map(_parse_load_id, folders))
        loads = {
            load_id: info
            for load_id, info in (self._loads | new_loads).items()
            if load_id in active_load_ids
        }
        self._journal.add(
            {
                "schema": schema.toNullable().jsonValue(),
                "day_column": self.day_column,
                "folders": folders,
                "loads": loads,
                "marks": {**self.marks, **(metadata or {})},
            }
        )


class FolderWarehouse(Mapping[str, DataFrame]):
    """A folder of tables. It maps table names to DataFrames, so it can also be a job's source."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    def table(self, name: str, day_column: str | None = None) -> FolderTable:
        validate_table_name(name)
        return FolderTable(self.spark, f"{self.path}/{name}", day_column)

    def __getitem__(self, name: str) -> DataFrame:
        table = self.table(name)
        if not table.exists:
            raise KeyError(f"The warehouse at {self.path} has no table named {name}")
        return table.read()

    def __contains__(self, name: object) -> bool:
        return self._folder.has(f"{name}/journal") and self.table(str(name)).exists

    def __iter__(self) -> Iterator[str]:
        return (name for name in self._folder.names() if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)


Target = FolderWarehouse | str | os.PathLike | None


def open_warehouse(spark: SparkSession, target: Target) -> FolderWarehouse:
    """Open the warehouse at ``target``, or a new one in the cluster's shared folder if None."""
    if isinstance(target, FolderWarehouse):
        return target
    return FolderWarehouse(
        spark, new_temp_path(spark, "warehouse") if target is None else target
    )


def _parse_load_id(folder: str) -> str:
    return folder.partition("/")[0]


def _parse_partition_day(folder: str) -> date | None:
    partition_value = folder.rpartition("=")[2]
    return (
        None
        if partition_value == _NULL_PARTITION
        else date.fromisoformat(partition_value)
    )
