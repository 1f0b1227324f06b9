"""Reports on users and their accounts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    count,
    datediff,
    explode,
    lit,
)

from nightmart.functions.dates import truncate_to_week
from nightmart.functions.text import comparable_email, comparable_phone_number
from nightmart.model.activity import activity_per_user
from nightmart.model.payments import compute_consultation_revenue, sum_prices
from nightmart.operators.graphs import connected_components
from nightmart.operators.joins import lookup_join
from nightmart.operators.rows import deduplicate_by_id, filter_not_null
from nightmart.sources import Source, open_tables


def user_activity_profile(spark: SparkSession, source: Source) -> DataFrame:
    """Return each user's all-time likes, views, posts, diary entries, consultations and spend."""
    tables = open_tables(spark, source)
    return activity_per_user(
        tables,
        compute_consultation_revenue(tables),
        total_amount=sum_prices(tables, "revenue"),
        last_active_at=F.max("updated_at"),
    )


def weekly_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute weekly retention per sign-up cohort, counting users with a like or view as active."""
    tables = open_tables(spark, source)
    user_cohorts = deduplicate_by_id(
        filter_not_null(tables["users"], ["created_at"])
    ).select(
        col("id").alias("user_id"), truncate_to_week("created_at").alias("cohort_week")
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        count("*").alias("cohort_size")
    )
    active_weeks = (
        filter_not_null(tables["engagements"], ["user_id", "updated_at"])
        .select("user_id", truncate_to_week("updated_at").alias("week"))
        .distinct()
    )
    week_no = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        active_weeks.join(user_cohorts, "user_id")
        .filter(col("week") >= col("cohort_week"))
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(count("*").alias("active_users"))
        .join(cohort_sizes, "cohort_week")
        .select("cohort_week", "week_no", "cohort_size", "active_users")
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def find_linked_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve accounts transitively linked by a shared email or phone number to one person.

    ``person_id`` is the lowest account id in the connected component. Each account is linked only
    to the lowest id with the same contact, so a widely shared contact adds one edge per account.
    """
    users = open_tables(spark, source)["users"]
    contact_keys = array(
        concat(lit("@"), comparable_email("email")),
        comparable_phone_number("phone_number"),
    )
    contacts = users.select("id", explode(array_compact(contact_keys)).alias("contact"))
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.min("id").alias("lowest_id"), F.max("id").alias("highest_id"))
        .filter(col("lowest_id") < col("highest_id"))
    )
    edges = lookup_join(contacts, shared_contacts, ["contact"], "inner").select(
        "id", "lowest_id"
    )
    components = connected_components(edges).toDF("user_id", "person_id")
    component_sizes = components.groupBy("person_id").agg(
        count("*").alias("account_count")
    )
    return (
        users.select(col("id").alias("user_id"))
        .distinct()
        .join(
            lookup_join(components, component_sizes, ["person_id"]), "user_id", "left"
        )
        .withColumn("person_id", coalesce("person_id", "user_id"))
        .fillna(1, ["account_count"])
    )
