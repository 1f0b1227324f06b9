"""Reports on doctors, consultations and revenue."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    grouping_id,
    lit,
    when,
)

from nightmart.functions.dates import truncate_to_month, truncate_to_week
from nightmart.functions.numbers import fill_zero
from nightmart.model.consultations import (
    SETTLED,
    is_finished,
    is_settled,
    is_valid,
    plausible_age,
    with_doctor_columns,
)
from nightmart.model.payments import compute_consultation_revenue, sum_prices
from nightmart.operators.aggregates import alias_columns, share_of_group_total
from nightmart.operators.joins import lookup_join
from nightmart.operators.ordering import rank_descending
from nightmart.operators.rows import deduplicate_by_id
from nightmart.sources import Source, open_tables

AGE_BAND_YEARS = 10


def doctor_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each doctor's all-time valid consultations, patients, revenue and ratings.

    ``revenue_rank`` ranks doctors within a specialty, with ties sharing a rank.
    """
    tables = open_tables(spark, source)
    doctors = (
        tables["doctors"].select(col("id").alias("doctor_id"), "specialist").distinct()
    )
    consultation_stats = (
        compute_consultation_revenue(tables)
        .groupBy("doctor_id")
        .agg(
            count("*").alias("consultation_count"),
            count_distinct("user_id").alias("patient_count"),
            sum_prices(tables, "revenue").alias("revenue"),
        )
    )
    rating_stats = (
        deduplicate_by_id(tables["ratings"])
        .groupBy("doctor_id")
        .agg(count("rate").alias("rating_count"), avg("rate").alias("avg_rating"))
    )
    scorecard = (
        doctors.join(consultation_stats, "doctor_id", "left")
        .join(rating_stats, "doctor_id", "left")
        .fillna(0, ["consultation_count", "patient_count", "rating_count"])
        .withColumn(
            "revenue",
            fill_zero("revenue").cast(consultation_stats.schema["revenue"].dataType),
        )
    )
    return rank_descending(scorecard, ["specialist"], "revenue", "revenue_rank")


def consultation_funnel(spark: SparkSession, source: Source) -> DataFrame:
    """Count requested, accepted, paid and completed consultations per booking week and specialty.

    Each stage counts only consultations that passed the stages before it.
    """
    tables = open_tables(spark, source)
    is_accepted = col("is_accepted")
    stages = {
        "requested": lit(True),
        "accepted": is_accepted,
        "paid": is_accepted & is_settled(),
        "completed": is_accepted & is_settled() & is_finished(),
    }
    bookings = tables["consultations"].select(
        "id",
        "doctor_id",
        truncate_to_week("created_at").alias("week_start"),
        *alias_columns(stages)
    )
    per_doctor = (
        deduplicate_by_id(bookings)
        .groupBy("doctor_id", "week_start")
        .agg(*(count_if(stage).alias(stage) for stage in stages))
    )
    return (
        with_doctor_columns(per_doctor, tables["doctors"], "specialist")
        .groupBy("week_start", "specialist")
        .agg(*(F.sum(stage).alias(stage) for stage in stages))
        .withColumn("completion_rate", col("completed") / col("requested"))
    )


def revenue_rollup(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up settled consultation revenue by month, specialty and city.

    Includes subtotals and a grand total. ``depth`` is the number of dimensions a row is grouped
    by, which distinguishes a subtotal from a group with a null key.
    """
    tables = open_tables(spark, source)
    dimensions = ["month_start", "specialist", "practice_city"]
    payments = deduplicate_by_id(
        tables["payments"].filter(col("consultation_id").isNotNull())
    ).select(
        "consultation_id", "price", truncate_to_month("updated_at").alias("month_start")
    )
    settled_consultations = deduplicate_by_id(
        tables["consultations"].filter(is_valid() & is_settled())
    ).select(col("id").alias("consultation_id"), "user_id", "doctor_id")
    matched_payments = lookup_join(
        payments, settled_consultations, ["consultation_id"], "inner"
    )
    return (
        with_doctor_columns(
            matched_payments, tables["doctors"], "specialist", "practice_city"
        )
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - bit_count(grouping_id())).alias("depth"),
            count("*").alias("payment_count"),
            count_distinct("user_id").alias("payer_count"),
            sum_prices(tables, "price").alias("revenue"),
        )
        .select("depth", *dimensions, "payment_count", "payer_count", "revenue")
    )


def payment_method_mix(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize attempts and settlements per week, method and bank, using the payment's own status."""
    tables = open_tables(spark, source)
    group_keys = ["week_start", "payment_type", "bank"]
    attempts = (
        tables["payments"]
        .withColumns(
            {
                "week_start": truncate_to_week("updated_at"),
                "settled": col("status") == SETTLED,
            }
        )
        .select("id", *group_keys, "settled", "price")
        .distinct()
    )
    return (
        attempts.groupBy(*group_keys)
        .agg(
            count("*").alias("attempt_count"),
            count_if("settled").alias("settled_count"),
            sum_prices(tables, when(col("settled"), col("price"))).alias(
                "settled_amount"
            ),
        )
        .withColumn("settlement_rate", col("settled_count") / col("attempt_count"))
        .withColumn(
            "attempt_share", share_of_group_total("attempt_count", "week_start")
        )
    )


def complaint_demographics(spark: SparkSession, source: Source) -> DataFrame:
    """Count valid consultations by specialty and the age band and gender on the complaint form."""
    tables = open_tables(spark, source)
    age_band = floor(plausible_age() / AGE_BAND_YEARS) * AGE_BAND_YEARS
    demographics = (
        tables["complaints"]
        .select(col("id").alias("complaint_id"), age_band.alias("age_band"), "gender")
        .distinct()
    )
    consultations = deduplicate_by_id(
        tables["consultations"].filter(is_valid() & col("complaint_id").isNotNull())
    ).select("complaint_id", "doctor_id")
    enriched_consultations = lookup_join(
        consultations, demographics, ["complaint_id"], "inner"
    )
    return (
        with_doctor_columns(enriched_consultations, tables["doctors"], "specialist")
        .groupBy("specialist", "age_band", "gender")
        .agg(
            count("*").alias("consultation_count"),
            count_distinct("complaint_id").alias("complaint_count"),
        )
        .withColumn(
            "specialist_share", share_of_group_total("consultation_count", "specialist")
        )
    )
