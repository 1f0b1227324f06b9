"""Read a source table as a stream and load each micro-batch exactly once."""

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from nightmart.files import Folder
from nightmart.operators.rows import create_empty_df
from nightmart.sinks.base import CommitMetadata
from nightmart.sinks.folder import FolderTable
from nightmart.sources.parquet import ParquetFolder
from nightmart.sources.schemas import SCHEMAS

SourceFolder = str | os.PathLike

_CHECKPOINT = "checkpoint"
_LAST_BATCH = "last_micro_batch"


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a file stream. By default it processes all available files and stops.

    With an ``interval`` such as ``"5 minutes"``, the stream polls for new files until stopped.
    """

    files_per_batch: int | None = None
    interval: str | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A batch of new rows. After a failure, Spark replays the same rows with the same batch ID."""

    rows: DataFrame
    number: int

    @property
    def marks(self) -> CommitMetadata:
        """Commit metadata that every write of this batch must include so replays are detected."""
        return {_LAST_BATCH: self.number}

    def is_in(self, table: FolderTable) -> bool:
        return _LAST_BATCH in table.marks and table.marks[_LAST_BATCH] >= self.number


def read_stream(
    spark: SparkSession,
    source: SourceFolder,
    table_name: str,
    trigger_config: TriggerConfig,
) -> DataFrame:
    """Read a table from a Parquet folder as a stream, using its declared schema."""
    # By default Spark skips files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(SCHEMAS[table_name]).option("maxFileAge", "36500d")
    if trigger_config.files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    stream_df = reader.parquet(ParquetFolder(spark, source).stream_path(table_name))
    return stream_df.select(*SCHEMAS[table_name].names)


def run_stream(
    stream_df: DataFrame,
    table: FolderTable,
    load_batch: Callable[[MicroBatch], None],
    trigger_config: TriggerConfig,
) -> None:
    """Call ``load_batch`` on each micro-batch not yet in ``table``, until the stream stops.

    The checkpoint is stored in the table's folder, and later calls resume from it. If
    ``load_batch`` writes to several tables, it must commit ``table`` last and skip any others
    that already contain the batch.
    """
    spark = stream_df.sparkSession
    if table.marks.get(_LAST_BATCH, -1) >= 0 and not Folder(spark, table.path).has(
        _CHECKPOINT
    ):
        raise RuntimeError(
            f"{table.path} has lost its checkpoint; its rows would be loaded again"
        )

    def load_if_uncommitted(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id)
        if not batch.is_in(table):
            load_batch(batch)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(load_if_uncommitted)
        .option("checkpointLocation", f"{table.path}/{_CHECKPOINT}")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not table.exists:
        # No files have arrived yet, so load an empty batch to create the tables.
        load_batch(MicroBatch(create_empty_df(spark, stream_df.schema), -1))
