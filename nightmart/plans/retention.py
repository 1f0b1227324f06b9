"""Warehouse maintenance: compact small files, expire old loads and erase closed accounts.

These jobs determine which folders a table no longer needs. The library deletes only those written
by the same application. `unused_folders` lists the rest for the storage owner to delete once no
reader can still be using them.
"""

import logging
import math
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_distinct,
    input_file_name,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from nightmart.files import Folder
from nightmart.functions.dates import to_calendar_date
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import stack
from nightmart.parallel import for_each_table
from nightmart.plans.refresh import measure_total
from nightmart.sinks.folder import FolderTable, Target, open_warehouse
from nightmart.sources import Source, open_tables
from nightmart.workspace import materialize

logger = logging.getLogger(__name__)

# Fact tables that get a full snapshot appended on every run.
ALL_TIME_FACTS = ("fact_transaction_fix", "fact_rating_fix")
# Facts at user grain, and facts at doctor grain that reference a user.
USER_FACTS = ("fact_consultation_user_fix", "fact_transaction_fix")
DOCTOR_FACTS = ("fact_consultation_doctor_fix", "fact_rating_fix")


def compact_table(
    spark: SparkSession, name: str, target: Target, rows_per_file: int = 1_000_000
) -> DataFrame:
    """Compact a table's small files into fewer large ones, and return the table.

    Date partitions are preserved, and only those with more files than needed are rewritten.
    Progress markers are kept, so a stream or an incremental extract resumes where it left off.
    """
    table = open_warehouse(spark, target).table(name)
    if table.day_column is None:
        for run_day, folders in table.folders_by_day().items():
            df = table.read_folders(folders)
            if len(df.inputFiles()) > (
                target_files := math.ceil(df.count() / rows_per_file) or 1
            ):
                table.swap(folders, df.repartition(target_files), run_day=run_day)
        return table.read()

    date_col = table.day_column
    target_files = ceil(col("rows") / rows_per_file).alias("_files")
    fragmented_df = materialize(
        count_files_per_partition(table)
        .filter(col("files") > target_files)
        .select(date_col, target_files)
    )
    if file_counts := dict(
        fragmented_df.select(to_calendar_date(date_col), "_files").collect()
    ):
        df = table.read(file_counts)
        salted_df = df.withColumn("_place", xxhash64(monotonically_increasing_id()))
        repartitioned_df = (
            lookup_join(salted_df, fragmented_df, [date_col], match_nulls=True)
            .repartition(sum(file_counts.values()), date_col, pmod("_place", "_files"))
            .select(*df.columns)
        )
        table.swap(table.folders_on(file_counts), repartitioned_df, arranged=True)
    return table.read()


def count_files_per_partition(table: FolderTable) -> DataFrame:
    """Count the ``rows`` and ``files`` in each partition of a date-partitioned table."""
    return (
        table.read()
        .select(table.day_column, input_file_name().alias("file"))
        .groupBy(table.day_column)
        .agg(count("*").alias("rows"), count_distinct("file").alias("files"))
    )


def expire_old_loads(spark: SparkSession, target: Target, cutoff: date) -> DataFrame:
    """Drop all-time fact snapshots loaded before ``cutoff`` and return metrics for each table.

    Expiry neither reads nor rewrites rows, so an interrupted run loses none. ``rows_on_disk``
    exceeds ``row_count`` until the folders listed by `unused_folders` are deleted.
    """
    warehouse = open_warehouse(spark, target)

    def apply_retention(name: str) -> DataFrame:
        table = warehouse.table(name)
        rows_before = table.read().count()
        if name in ALL_TIME_FACTS:
            loads = table.folders_by_day().items()
            table.drop(
                [
                    folder
                    for day, folders in loads
                    if day and day < cutoff
                    for folder in folders
                ]
            )
        table.discard_own_unused()
        df = table.read()
        return df.select(
            lit(name).alias("table_name"),
            lit(rows_before).cast("bigint").alias("rows_before"),
            count("*").alias("row_count"),
            measure_total(df),
            lit(_count_rows_on_disk(spark, table)).cast("bigint").alias("rows_on_disk"),
        )

    return stack(for_each_table(spark, warehouse, apply_retention).values())


def erase_closed_accounts(
    spark: SparkSession, source: Source, target: Target
) -> DataFrame:
    """Erase soft-deleted users from all fact table loads and return the folders left to delete.

    User-grain rows are deleted. Doctor-grain rows keep their measures and get a null ``user_id``.
    Only folders that reference a deleted user are rewritten, one run day per commit, so an
    interrupted run is safe to retry. Erasure is complete only once the returned folders, which
    still hold the original rows, have been deleted.
    """
    users_df = open_tables(spark, source)["users"]
    warehouse = open_warehouse(spark, target)
    closed_df = materialize(
        users_df.filter(isnotnull("deleted_at"))
        .select(col("id").alias("user_id"))
        .distinct()
    )

    def drop_user_rows(df: DataFrame) -> DataFrame:
        return lookup_join(df, closed_df, ["user_id"], "anti")

    def nullify_user_ids(df: DataFrame) -> DataFrame:
        flagged_df = lookup_join(
            df, closed_df.withColumn("is_closed", lit(True)), ["user_id"]
        )
        masked_id = when(isnull("is_closed"), col("user_id"))
        return flagged_df.withColumn("user_id", masked_id).drop("is_closed")

    def erase_from_table(name: str) -> None:
        table = warehouse.table(name)
        _rewrite_matching_partitions(
            table, closed_df, drop_user_rows if name in USER_FACTS else nullify_user_ids
        )
        table.discard_own_unused()

    table_names = [name for name in (*USER_FACTS, *DOCTOR_FACTS) if name in warehouse]
    for_each_table(spark, table_names, erase_from_table)
    unused_df = unused_folders(spark, warehouse).filter(
        col("table_name").isin(table_names)
    )
    if not unused_df.isEmpty():
        logger.warning(
            "Erased ids stay in storage until the listed folders are removed"
        )
    return unused_df


def unused_folders(spark: SparkSession, target: Target) -> DataFrame:
    """List the unreferenced folders left by replaced, expired and abandoned loads."""
    warehouse = open_warehouse(spark, target)
    rows = [
        (name, path)
        for name in warehouse
        for path in warehouse.table(name).unused_folders()
    ]
    return spark.createDataFrame(rows, "table_name string, folder string")


def _rewrite_matching_partitions(
    table: FolderTable, keys_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> None:
    """Rewrite the folders that contain any key in ``keys_df``, applying ``transform``."""
    key_files_df = table.read().select(
        *keys_df.columns, input_file_name().alias("file")
    )
    files_df = (
        lookup_join(key_files_df, keys_df, keys_df.columns, "semi")
        .select("file")
        .distinct()
    )
    matching = {
        file.rpartition("/data/")[2].rpartition("/")[0]
        for (file,) in files_df.collect()
    }
    for day, folders in table.folders_by_day().items():
        if affected := [folder for folder in folders if folder in matching]:
            table.swap(affected, transform(table.read_folders(affected)), run_day=day)


def _count_rows_on_disk(spark: SparkSession, table: FolderTable) -> int:
    if not Folder(spark, table.path).has("data"):
        return 0
    reader = spark.read.schema("unread int").option("recursiveFileLookup", True)
    return reader.parquet(f"{table.path}/data").count()
