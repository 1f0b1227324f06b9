"""Repair fact table history and track SCD Type 2 history for dimensions that are overwritten."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from nightmart.clock import current_run_time
from nightmart.functions.dates import date_literal, to_calendar_date, timestamp_literal
from nightmart.model.star import build_table, validate_inputs
from nightmart.sinks.base import RUN_DATE
from nightmart.sinks.folder import FolderTable, Target, open_warehouse
from nightmart.sinks.repair import append_to_repaired_fact, is_repaired, repair_history
from nightmart.sources import Source, open_tables

SNAPSHOT_DAY = "upload_at"
CONSULTATION_HISTORY_TABLE = "consultation_history"

# Versions are partitioned by end date, so all current versions are in the null partition.
CLOSED_ON = "closed_on"


def rebuild_snapshot(
    spark: SparkSession, name: str, source: Source, target: Target, run_time: datetime
) -> DataFrame:
    """Rebuild one run's engagement snapshot, e.g. after late events, and return the history."""
    tables = open_tables(spark, source)
    validate_inputs(tables, [name])
    history = open_warehouse(spark, target).table(name)
    overwrite_snapshot_partition(
        history, build_table(name, tables, run_time), run_time.date()
    )
    return history.read()


def repair_fact(
    spark: SparkSession,
    name: str,
    key: str,
    target: Target,
    timestamp_col: str | None = None,
) -> DataFrame:
    """Deduplicate same-day reruns in a fact table, flag each key's current row, and return it.

    Later runs of the daily job keep the table deduplicated and its flags up to date.
    """
    history = open_warehouse(spark, target).table(name)
    repair_history(history, key, timestamp_col)
    return history.read()


def update_consultation_history(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Record consultation status changes as SCD Type 2 history and return all versions."""
    statuses_df = open_tables(spark, source)["consultations"].select(
        col("id").alias("consultation_id"),
        "user_id",
        "doctor_id",
        "status",
        "payment_status",
    )
    history = open_warehouse(spark, target).table(CONSULTATION_HISTORY_TABLE, CLOSED_ON)
    tracked_cols = ["status", "payment_status"]
    as_of = run_time or current_run_time()
    merge_scd2(history, statuses_df.distinct(), "consultation_id", tracked_cols, as_of)
    return history.read().drop(CLOSED_ON).withColumn("is_current", isnull("valid_to"))


def overwrite_snapshot_partition(
    history: FolderTable, df: DataFrame, run_day: date
) -> None:
    """Overwrite one run day's partition with a new snapshot, which may be empty.

    In a table loaded by the daily job, other partitions are neither read nor rewritten, except to
    update the flags of a repaired table. Loads that were appended without a run day are rewritten.
    """
    if SNAPSHOT_DAY not in df.columns:
        raise ValueError(f"Rows without the column {SNAPSHOT_DAY} are no snapshot")
    partitions = history.folders_by_day()
    if is_repaired(history):
        append_to_repaired_fact(history, df, [run_day])
    elif history.day_column == RUN_DATE:
        history.replace_days(df.withColumn(RUN_DATE, date_literal(run_day)), [run_day])
    elif history.day_column == SNAPSHOT_DAY:
        history.replace_days(df, [run_day])
    elif undated_folders := partitions.get(None):
        other_days_df = history.read_folders(undated_folders).filter(
            ~col(SNAPSHOT_DAY).eqNullSafe(str(run_day))
        )
        history.swap(
            undated_folders + partitions.get(run_day, []), other_days_df.unionByName(df)
        )
    else:
        history.swap(partitions.get(run_day, []), df, run_day=run_day)


def merge_scd2(
    history: FolderTable,
    df: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    as_of: datetime,
) -> None:
    """Merge a full extract with one row per ``key`` into an SCD Type 2 table, in one commit.

    A version is closed when a tracked column changes or its key is missing from the extract. Only
    current versions are read and rewritten. An extract no newer than the last one is a no-op.
    """
    if as_of <= datetime.fromisoformat(history.marks.get("taken_at", "0001-01-01")):
        return
    effective_ts = timestamp_literal(as_of)
    null_ts = lit(None).cast("timestamp_ntz")
    versions_df = df.withColumns({"valid_from": effective_ts, "valid_to": null_ts})
    if history.exists:
        current_df, incoming_df = (
            side_df.select(key, struct(*versions_df.columns).alias(side))
            for side, side_df in (("old", history.read([None])), ("new", versions_df))
        )
        old, new = col("old"), col("new")

        def tracked_struct(version: Column) -> Column:
            return struct(*(version[name] for name in (key, *tracked_cols)))

        changed = array_compact(array(old.withField("valid_to", effective_ts), new))
        merged = when(tracked_struct(old) == tracked_struct(new), array(old)).otherwise(
            changed
        )
        versions_df = current_df.join(incoming_df, key, "full").select(inline(merged))
    history.swap(
        history.folders_by_day().get(None, []),
        versions_df.withColumn(CLOSED_ON, to_calendar_date("valid_to")),
        {"taken_at": as_of.isoformat()},
        arranged=True,
    )
