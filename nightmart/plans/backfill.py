"""Backfill facts for multiple past days in one pass over the source.

The source holds only each row's current state, so a row that was updated later is attributed to
the day of that update, and a backfill can differ from the run that was missed.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    inline,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from nightmart.clock import current_run_time, days_between, report_day
from nightmart.functions.dates import date_literal, to_calendar_date
from nightmart.functions.numbers import fill_zero
from nightmart.model.consultations import (
    merge_consultation_aggregates,
    build_consultation_aggregates,
)
from nightmart.model.content import (
    CONTENT_KEY,
    POST,
    get_content_keys,
    aggregate_engagements_by_day,
    filter_engagements_between,
)
from nightmart.model.ratings import (
    combine_rating_tallies,
    mean_rating,
    build_rating_aggregates,
)
from nightmart.operators.aggregates import aggregate_per_entity
from nightmart.sinks.folder import Target, open_warehouse
from nightmart.sources import Source, open_tables


def backfill_engagement_snapshots(
    spark: SparkSession,
    source: Source,
    target: Target = None,
    first_day: date | None = None,
    last_day: date | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Write like and view counts of all content for a range of report days, including zeros.

    By default the range ends on the run's report day and starts on the first of that month. Only
    partitions in the range are overwritten and returned. Posts have a null view count.
    """
    run_time = run_time or current_run_time()
    last_day = last_day or report_day(run_time)
    first_day = first_day or last_day.replace(day=1)
    days = days_between(first_day, last_day)
    tables = open_tables(spark, source)
    daily_df = aggregate_engagements_by_day(
        filter_engagements_between(tables["engagements"], first_day, last_day)
    )
    map_entry = struct("report_day", struct("total_like", "view_count"))
    content_df = aggregate_per_entity(
        get_content_keys(tables),
        daily_df.select(*CONTENT_KEY, map_entry.alias("entry")),
        CONTENT_KEY,
        {"by_day": map_from_entries(collect_list("entry"))},
    )
    # Fill in inactive days last to keep those rows out of the aggregations.
    date_spine = explode(sequence(date_literal(first_day), date_literal(last_day)))
    counts = try_element_at("by_day", "report_day")
    snapshots_df = content_df.withColumn("report_day", date_spine).select(
        *CONTENT_KEY,
        "report_day",
        fill_zero(counts["total_like"]).alias("total_like"),
        when(col("kind") != POST, fill_zero(counts["view_count"])).alias("view_count"),
    )

    target_table = open_warehouse(spark, target).table(
        "engagement_snapshots", "report_day"
    )
    target_table.replace_days(snapshots_df, days)
    return target_table.read(days)


def backfill_consultation_facts(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Write daily aggregates of valid consultations per doctor and user, omitting empty days."""
    per_party_df = build_consultation_aggregates(
        open_tables(spark, source)["consultations"]
    ).select(inline(array(_party_struct("doctor"), _party_struct("user"))), "*")
    target_table = open_warehouse(spark, target).table(
        "consultation_days", "report_day"
    )
    target_table.replace(
        merge_consultation_aggregates(per_party_df, ["party", "party_id", "report_day"])
    )
    return target_table.read()


def backfill_rating_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each doctor's cumulative mean rating as of the end of each day they were rated.

    Running sums use daily aggregates, so even a heavily rated doctor has at most one row per day.
    """
    aggregates_df = build_rating_aggregates(open_tables(spark, source)["ratings"])
    daily_df = combine_rating_tallies(
        aggregates_df.withColumn("report_day", to_calendar_date("updated_at")),
        ["doctor_id", "report_day"],
    )
    window = Window.partitionBy("doctor_id").orderBy("report_day")
    running_totals = {
        name: F.sum(name).over(window) for name in ("rating_count", "rating_sum")
    }
    return daily_df.withColumns(running_totals).select(
        "doctor_id",
        "report_day",
        "rating_count",
        mean_rating(),
        col("id").alias("latest_rating_id"),
    )


def _party_struct(party: str) -> Column:
    return struct(lit(party).alias("party"), col(f"{party}_id").alias("party_id"))
