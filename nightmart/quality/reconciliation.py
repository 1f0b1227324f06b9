"""Reconciliation checks for source rows that the fact tables exclude or double-count."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from nightmart.clock import ONE_DAY, current_run_time
from nightmart.functions.dates import to_calendar_date
from nightmart.functions.numbers import fill_zero
from nightmart.model.consultations import is_settled, is_valid
from nightmart.model.content import (
    EVENT_DAY,
    CONTENT_KEY,
    get_content_keys,
    aggregate_known_content_by_day,
    is_like,
    is_view,
)
from nightmart.model.payments import sum_prices
from nightmart.operators.joins import lookup_join
from nightmart.sinks.folder import Target, open_warehouse
from nightmart.sources import Source, open_tables
from nightmart.sources.schemas import SCHEMAS
from nightmart.workspace import materialize

COUNTED = "counted"
QUARANTINED_PAYMENTS_TABLE = "quarantined_payments"


def late_engagement_corrections(
    spark: SparkSession, source: Source, run_time: datetime | None = None
) -> DataFrame:
    """Count likes and views that arrived after the daily snapshot, per content item and day.

    Each snapshot is taken the next day, at the time of day of ``run_time``. Only items and days
    with late-arriving rows are returned, alongside the counts their snapshot reported.
    """
    run_time = run_time or current_run_time()
    snapshot_delay = ONE_DAY + (
        run_time - datetime.combine(run_time, datetime.min.time())
    )
    snapshot_time = to_calendar_date("updated_at").cast("timestamp_ntz") + lit(
        snapshot_delay
    )
    is_late = _null_as_false(col("created_at") >= snapshot_time)
    measures = {
        "reported_likes": count_if(is_like() & ~is_late),
        "reported_views": count_if(is_view() & ~is_late),
        "late_likes": count_if(is_like() & is_late),
        "late_views": count_if(is_view() & is_late),
    }
    tables = open_tables(spark, source)
    counts = aggregate_known_content_by_day(
        tables["engagements"], get_content_keys(tables), measures
    )
    return counts.filter(col("late_likes") + col("late_views") > 0)


def reconcile_engagement(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows included in and excluded from the snapshots, per kind, activity and day.

    An excluded row is attributed to the first matching reason: null content id, unknown content or
    null date. ``repeated_rows`` counts exact duplicates beyond the first occurrence.
    """
    tables = open_tables(spark, source)
    content_counts = (
        tables["engagements"]
        .groupBy(*SCHEMAS["engagements"].names)
        .agg(count("*").alias("copies"))
        .groupBy(
            *CONTENT_KEY, "activity", to_calendar_date("updated_at").alias(EVENT_DAY)
        )
        .agg(F.sum("copies").alias("rows"), count("*").alias("different_rows"))
    )
    known_content = (
        get_content_keys(tables).distinct().withColumn("is_known", lit(True))
    )
    category = (
        when(col("content_id").isNull(), "null_id_rows")
        .when(col("is_known").isNull(), "orphan_rows")
        .when(col(EVENT_DAY).isNull(), "undated_rows")
        .otherwise("counted_rows")
    )
    category_counts = (
        fill_zero(F.sum(when(category == name, col("rows")))).alias(name)
        for name in ("null_id_rows", "orphan_rows", "undated_rows", "counted_rows")
    )
    return (
        content_counts.join(known_content, CONTENT_KEY, "left")
        .groupBy("kind", "activity", EVENT_DAY)
        .agg(
            F.sum("rows").alias("row_count"),
            *category_counts,
            F.sum(col("rows") - col("different_rows")).alias("repeated_rows"),
        )
    )


def reconcile_payments(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Reconcile the payment fact's totals against each payment's own status.

    ``amount`` sums deduplicated payments, while ``fact_amount`` reproduces the fact's join fan-out
    on duplicates. Overwrites ``quarantined_payments`` with the payments that the fact excludes.
    """
    tables = open_tables(spark, source)
    columns = SCHEMAS["payments"].names
    outcome = (
        when(~_null_as_false(is_valid()), "status_excluded")
        .when(~_null_as_false(is_settled()), "not_settled")
        .when(col("user_id").isNull(), "no_user")
        .otherwise(COUNTED)
    )
    consultations = (
        tables["consultations"]
        .groupBy(col("id").alias("consultation_id"), outcome.alias("outcome"))
        .agg(count("*").alias("consultation_copies"))
    )
    payments = tables["payments"].groupBy(*columns).agg(count("*").alias("copies"))
    classified_payments = materialize(
        lookup_join(payments, consultations, ["consultation_id"]).fillna(
            {"outcome": "no_consultation"}
        )
    )

    is_counted = col("outcome") == COUNTED
    quarantine = open_warehouse(spark, target).table(QUARANTINED_PAYMENTS_TABLE)
    quarantine.replace(
        classified_payments.filter(~is_counted).select(*columns, "outcome")
    )

    fact_amount = when(
        is_counted, col("price") * (col("copies") * col("consultation_copies"))
    )
    return classified_payments.groupBy(
        "outcome", col("status").alias("own_status")
    ).agg(
        count("*").alias("payment_count"),
        sum_prices(tables, "price").alias("amount"),
        sum_prices(tables, fact_amount).alias("fact_amount"),
    )


def _null_as_false(condition: Column) -> Column:
    """Coalesce a null condition to false, so that its negation matches all remaining rows."""
    return coalesce(condition, lit(False))
