"""Update warehouse tables incrementally, without reprocessing the source's full history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from nightmart.functions.dates import timestamp_literal
from nightmart.model.payments import (
    compute_batch_payment_totals,
    combine_payment_totals,
)
from nightmart.sinks.folder import FolderTable, Target, open_warehouse
from nightmart.sinks.merge import merge_totals, upsert
from nightmart.sources import Source, open_tables


def merge_payment_batch(
    table: FolderTable,
    payments_df: DataFrame,
    consultations_df: DataFrame,
    batch_id: int,
) -> bool:
    """Merge a batch of new payments into each user's stored all-time total.

    Batches may arrive in any order. Replaying an applied batch is a no-op and returns False.
    """
    batch_marker = f"batch {batch_id}"
    if batch_marker in table.marks:
        return False

    def combine_totals(df: DataFrame) -> DataFrame:
        return combine_payment_totals(df, last_batch=F.max("last_batch"))

    totals_df = compute_batch_payment_totals(payments_df, consultations_df).withColumn(
        "last_batch", lit(batch_id)
    )
    merge_totals(table, totals_df, combine_totals, {batch_marker: "applied"})
    return True


def filter_changed_since(df: DataFrame, cutoff: datetime) -> DataFrame:
    """Return rows created, updated or soft-deleted at or after ``cutoff``.

    Rows with a null ``created_at`` or ``updated_at`` are included, since they may have changed.
    """
    start = timestamp_literal(cutoff)
    created_at = col("created_at")
    updated_at = col("updated_at")
    is_changed = (
        (created_at >= start) | (updated_at >= start) | (col("deleted_at") >= start)
    )
    return df.filter(is_changed | created_at.isNull() | updated_at.isNull())


def upsert_users(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    since: datetime = datetime.min,
) -> DataFrame:
    """Upsert users changed at or after ``since`` into the staging table."""
    staging_table = open_warehouse(spark, target).table("users")
    upsert(
        staging_table, filter_changed_since(open_tables(spark, source)["users"], since)
    )
    return staging_table.read()
