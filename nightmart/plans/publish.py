"""Publish a warehouse folder as plain Parquet tables, which any tool can read without a journal.

Each table has a catalog entry and a stable location that holds exactly its current rows. Data is
staged under ``_drafts`` and renamed into place once complete, so a failed write changes nothing.
If a table has only been appended to, just its new loads are copied. Superseded files are kept
under ``_retired`` as a fallback for readers until a retention policy removes them.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, count, count_if, inline, isnull, lit, struct

from nightmart.files import Folder, Journal
from nightmart.operators.rows import stack
from nightmart.parallel import for_each_table
from nightmart.sinks.folder import FolderTable, Target, open_warehouse


def publish_warehouse(
    spark: SparkSession, target: Target, location: str, namespace: str
) -> DataFrame:
    """Publish all tables to a folder and an existing catalog namespace, and profile their columns.

    The profile is computed by reading the published files directly. Publishing is idempotent.
    """
    warehouse = open_warehouse(spark, target)
    output_dir = Folder(spark, location)

    def publish_table(name: str) -> DataFrame:
        _copy_current_rows(spark, warehouse.table(name), output_dir, name)
        df = spark.read.parquet(f"{output_dir.path}/{name}")
        _register_external_table(
            df, f"{namespace}.`{name}`", f"{output_dir.path}/{name}"
        )
        return _profile_columns(name, df)

    return stack(for_each_table(spark, warehouse, publish_table).values())


def _copy_current_rows(
    spark: SparkSession, table: FolderTable, output_dir: Folder, name: str
) -> None:
    """Sync a table's published files with its current rows.

    The journal lists the published loads. It is blank while files are moved, so a crash triggers
    a full copy on the next run.
    """
    journal = Journal(spark, f"{output_dir.path}/_journals/{name}")
    published = (journal.latest or {}).get("folders")
    if published == table.folders:
        return
    is_append_only = bool(published) and set(published) <= set(table.folders)
    pending = (
        sorted(set(table.folders) - set(published)) if is_append_only else table.folders
    )
    version = f"{name}-{uuid.uuid4().hex}"
    table.read_folders(pending).write.parquet(f"{output_dir.path}/_drafts/{version}")

    journal.add({})
    if is_append_only:
        for file in Folder(spark, f"{output_dir.path}/_drafts/{version}").names():
            if file.endswith(".parquet"):
                output_dir.move(f"_drafts/{version}/{file}", f"{name}/{file}")
    else:
        if output_dir.has(name):
            output_dir.move(name, f"_retired/{version}")
        output_dir.move(f"_drafts/{version}", name)
    journal.add({"folders": table.folders})


def _register_external_table(df: DataFrame, name: str, path: str) -> None:
    """Register ``path`` as an external table, raising if a different table already has the name."""
    spark = df.sparkSession
    if spark.catalog.tableExists(name):
        details = {
            row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
        }
        is_external = details.get("Type") == "EXTERNAL"
        if not is_external or Folder(spark, details["Location"]).path != path:
            raise FileExistsError(f"The catalog has another table named {name}")
        if spark.table(name).dtypes == df.dtypes:
            spark.catalog.refreshTable(name)
            return
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(name, path, "parquet", df.schema)


def _profile_columns(name: str, df: DataFrame) -> DataFrame:
    column_stats = (
        struct(
            lit(name).alias("table_name"),
            lit(column).alias("column_name"),
            lit(data_type).alias("data_type"),
            count("*").alias("row_count"),
            count_if(isnull(column)).alias("null_count"),
        )
        for column, data_type in df.dtypes
    )
    return df.agg(array(*column_stats).alias("columns")).select(inline("columns"))
