"""Pre- and post-load checks that validate the jobs' input assumptions and their output."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    count_if,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    struct,
    to_json,
    when,
    xxhash64,
)

from nightmart.clock import current_run_time, days_between, report_day
from nightmart.functions.dates import date_literal, to_calendar_date, is_in_date_range
from nightmart.functions.numbers import fill_zero
from nightmart.model.consultations import SETTLED, VALID_STATUSES
from nightmart.model.star import TABLE_NAMES
from nightmart.operators.aggregates import aggregate_per_entity
from nightmart.operators.rows import create_literal_df, stack
from nightmart.parallel import for_each_table
from nightmart.sinks import AnyTarget, open_target
from nightmart.sources import Source, open_tables
from nightmart.sources.schemas import SCHEMAS

# Primary key columns of each table. Engagements have no key.
RECORD_KEYS = {name: ["id"] for name in SCHEMAS if name != "engagements"}
RECORD_KEYS["publications"] = ["kind", "id"]

# Tables that receive new rows every day.
ACTIVITY_TABLES = (
    "engagements",
    "consultations",
    "payments",
    "ratings",
    "moods",
    "posts",
)

# Values that the fact tables filter on in each consultation status column.
COUNTED_STATUSES = {"status": VALID_STATUSES, "payment_status": (SETTLED,)}


def audit_duplicates(spark: SparkSession, source: Source) -> DataFrame:
    """Count each table's duplicated keys and those whose rows have conflicting values.

    The jobs assume rows with the same id are identical and keep an arbitrary one, so
    ``conflicting_records`` must be 0 for their results to be deterministic. Rows are compared by a
    hash of all their columns, which keeps long strings out of the shuffle.
    """
    tables = open_tables(spark, source)

    def audit_table(name: str) -> DataFrame:
        # Cast to string first, because JSON would truncate timestamps to milliseconds.
        values = (col(column).cast("string") for column in SCHEMAS[name].names)
        row_hash = xxhash64(to_json(array(*values)))
        rows_per_key = col("copies")
        return (
            tables[name]
            .select(*RECORD_KEYS[name], row_hash.alias("digest"))
            .groupBy(*RECORD_KEYS[name])
            .agg(
                count("*").alias("copies"),
                (F.min("digest") < F.max("digest")).alias("differ"),
            )
            .select(
                lit(name).alias("table_name"),
                fill_zero(F.sum(rows_per_key)).alias("row_count"),
                count("*").alias("record_count"),
                count_if(rows_per_key > 1).alias("repeated_records"),
                fill_zero(F.max(rows_per_key)).alias("most_copies"),
                count_if("differ").alias("conflicting_records"),
            )
        )

    return stack(for_each_table(spark, RECORD_KEYS, audit_table).values())


def audit_status_spellings(spark: SparkSession, source: Source) -> DataFrame:
    """Count rows per status value that the facts exclude only because of case or whitespace."""

    def detect_status_variant(column: str) -> Column:
        normalized = lower(regexp_replace(column, r"\A\s+|\s+\z", ""))
        variant = struct(
            lit(column).alias("column_name"),
            col(column).alias("written"),
            normalized.alias("intended"),
        )
        return when(
            normalized.isin(*COUNTED_STATUSES[column]) & (normalized != col(column)),
            variant,
        )

    return (
        open_tables(spark, source)["consultations"]
        .select(
            inline(array_compact(array(*map(detect_status_variant, COUNTED_STATUSES))))
        )
        .groupBy("column_name", "written", "intended")
        .agg(count("*").alias("row_count"))
    )


def audit_daily_volumes(
    spark: SparkSession,
    source: Source,
    run_time: datetime | None = None,
    days: int = 28,
    factor: float = 2,
) -> DataFrame:
    """Compare each activity table's recent daily row counts with the mean of the prior seven days.

    A day is flagged ``is_unusual`` if it deviates by more than ``factor`` in either direction. This
    catches an extract that missed a day, for which the snapshots would just report zeros.
    """
    run_time = run_time or current_run_time()
    tables = open_tables(spark, source)
    last_day = report_day(run_time)
    first_day = last_day - timedelta(days=days - 1)
    date_spine = days_between(first_day - timedelta(weeks=1), last_day)
    expected = [
        {"table_name": name, "day": day}
        for name in ACTIVITY_TABLES
        for day in date_spine
    ]
    activity_df = stack(
        tables[name]
        .filter(is_in_date_range(col("updated_at"), date_spine[0], last_day))
        .select(
            lit(name).alias("table_name"),
            to_calendar_date("updated_at").alias("day"),
            "updated_at",
        )
        for name in ACTIVITY_TABLES
    )
    agg_exprs = {"row_count": count("updated_at")}
    prior_week_window = (
        Window.partitionBy("table_name").orderBy("day").rowsBetween(-7, -1)
    )
    row_count = col("row_count")
    baseline = col("usual_count")
    return (
        aggregate_per_entity(
            create_literal_df(spark, expected),
            activity_df,
            ["table_name", "day"],
            agg_exprs,
        )
        .withColumn("usual_count", avg(row_count).over(prior_week_window))
        .withColumn(
            "is_unusual",
            (row_count > baseline * factor) | (row_count * factor < baseline),
        )
        .filter(col("day") >= date_literal(first_day))
    )


def compare_warehouses(
    spark: SparkSession, target: AnyTarget, other: AnyTarget
) -> DataFrame:
    """For each star schema table, count the rows present in both warehouses and in only one.

    Duplicates are counted, so a fact load appended twice on one side shows as a difference. Use
    this to validate a migration, or to reconcile a resumed run with an uninterrupted one.
    """
    warehouses = {
        "here": open_target(spark, target),
        "there": open_target(spark, other),
    }

    def compare_table(name: str) -> DataFrame:
        combined_df = stack(
            warehouse.table(name).read().withColumn(f"_{side}", lit(1))
            for side, warehouse in warehouses.items()
        )
        shared_count = least(*warehouses)
        return (
            combined_df.groupBy(*combined_df.drop("_here", "_there").columns)
            .agg(*(count(f"_{side}").alias(side) for side in warehouses))
            .select(
                lit(name).alias("table_name"),
                fill_zero(F.sum(shared_count)).alias("shared_rows"),
                fill_zero(F.sum(col("here") - shared_count)).alias("only_in_target"),
                fill_zero(F.sum(col("there") - shared_count)).alias("only_in_other"),
            )
        )

    return stack(for_each_table(spark, TABLE_NAMES, compare_table).values())
