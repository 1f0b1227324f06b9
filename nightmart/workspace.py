"""Working storage in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from nightmart.files import Folder


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path accessible to all executors."""
    return (
        f"{_get_shared_folder(spark).rstrip('/')}/nightmart/{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the shared folder and read it back, so it is computed only once.

    The copy truncates lineage and survives executor loss. Parquet also gives Spark accurate size
    statistics for choosing join strategies. The copy is deleted when the application exits.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "step")
    rows.write.parquet(path)
    Folder(spark, path).discard_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _get_shared_folder(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        return _get_local_temp_folder()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that all executors can reach"
    )


@functools.cache
def _get_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="nightmart-")
