"""Deduplicate fact tables to one row per key and run date, and flag each key's current row.

A cumulative fact holds a full snapshot per load, so reports must filter on ``is_current`` to avoid
double-counting. A repair is recorded in the commit metadata, and later loads preserve this form.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, inline, lit, struct, when

from nightmart.functions.dates import to_calendar_date
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import stack
from nightmart.sinks.base import RUN_DATE, CommitMetadata, Table
from nightmart.sinks.folder import Days, FolderTable
from nightmart.sinks.merge import collect_distinct_days
from nightmart.workspace import materialize

IS_CURRENT = "is_current"

_KEY_MARK = "repair_key"
_STAMP_MARK = "repair_stamp"


def repair_history(
    table: FolderTable, key: str, time_column: str | None = None
) -> None:
    """Keep only the latest load per ``key`` and ``run_date``, and flag each key's current row.

    ``time_column`` holds each row's load time and defaults to the first of ``uploaded_at``,
    ``upload_at`` and ``run_date`` present in the table. The table is overwritten in one commit,
    and the repair is idempotent.
    """
    df = table.read()
    candidate_columns = (
        [time_column] if time_column else ["uploaded_at", "upload_at", RUN_DATE]
    )
    time_column = next((name for name in candidate_columns if name in df.columns), None)
    if time_column is None:
        raise ValueError(
            f"The table at {table.path} has no column {' or '.join(candidate_columns)}"
        )
    is_latest = col(RUN_DATE).eqNullSafe(F.max(RUN_DATE).over(Window.partitionBy(key)))
    repaired_df = _deduplicate_loads(df, key, time_column).withColumn(
        IS_CURRENT, is_latest
    )
    table.store_by_day(
        RUN_DATE, repaired_df, {_KEY_MARK: key, _STAMP_MARK: time_column}
    )


def is_repaired(table: Table) -> bool:
    return isinstance(table, FolderTable) and _KEY_MARK in table.marks


def append_to_repaired_fact(
    table: FolderTable,
    df: DataFrame,
    replaced_days: Days = (),
    metadata: CommitMetadata | None = None,
) -> None:
    """Append a load to a repaired fact table, overwriting ``replaced_days`` in the same commit.

    Besides the loaded run dates, only partitions where ``is_current`` changes are rewritten.
    """
    key = table.marks[_KEY_MARK]
    time_column = table.marks[_STAMP_MARK]
    if time_column not in df.columns:
        (run_date,) = replaced_days
        df = df.withColumn(time_column, lit(run_date))
    df = materialize(_deduplicate_loads(df, key, time_column))
    loaded_days = collect_distinct_days(df, RUN_DATE) | set(replaced_days)
    merged_df = _deduplicate_loads(
        stack([table.read(loaded_days - set(replaced_days)), df]), key, time_column
    )
    other_days_df = table.read(table.days() - loaded_days)

    run_date = col(RUN_DATE)
    latest_date = col("latest")
    flagged_date = F.max(when(col(IS_CURRENT), struct(run_date)))
    key_dates = materialize(
        stack([other_days_df, merged_df])
        .groupBy(key)
        .agg(F.max(struct(run_date)).alias("latest"), flagged_date.alias("flagged"))
    )
    changed_keys = key_dates.filter(~latest_date.eqNullSafe(col("flagged")))
    exploded_dates = inline(array_compact(array(latest_date, "flagged")))
    changed_days = collect_distinct_days(changed_keys.select(exploded_dates), RUN_DATE)
    output_df = (
        lookup_join(
            stack([table.read(changed_days - loaded_days), merged_df]),
            key_dates,
            [key],
            match_nulls=True,
        )
        .withColumn(IS_CURRENT, latest_date[RUN_DATE].eqNullSafe(run_date))
        .drop("latest", "flagged")
    )
    table.replace_days(output_df, changed_days | loaded_days, metadata)


def _deduplicate_loads(df: DataFrame, key: str, time_column: str) -> DataFrame:
    value_columns = [
        name for name in df.columns if name not in (key, RUN_DATE, IS_CURRENT)
    ]
    last_load = F.max(
        struct(time_column, *(name for name in value_columns if name != time_column))
    )
    daily_df = df.groupBy(key, to_calendar_date(time_column).alias(RUN_DATE)).agg(
        last_load.alias("last_load")
    )
    return daily_df.select(
        key, RUN_DATE, *(col("last_load")[name].alias(name) for name in value_columns)
    )
