"""Validity rules and aggregations for consultations."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from nightmart.functions.dates import to_calendar_date, parse_timestamp
from nightmart.operators.aggregates import aggregate_with_latest
from nightmart.operators.joins import lookup_join

# Statuses of valid consultations, and the payment status of paid ones.
# Matching is exact: "Done" and "done " do not match.
VALID_STATUSES = ("done", "active", "incoming")
FINISHED = "done"
SETTLED = "settlement"

PLAUSIBLE_AGE_RANGE = (1, 120)


def is_valid() -> Column:
    return col("status").isin(*VALID_STATUSES)


def is_finished() -> Column:
    return col("status") == FINISHED


def is_settled() -> Column:
    return col("payment_status") == SETTLED


def plausible_age() -> Column:
    """Return the ``age`` of a patient or user, or null for placeholders such as 0, -1 or 999."""
    return when(col("age").between(*PLAUSIBLE_AGE_RANGE), col("age"))


def build_consultation_aggregates(consultations: DataFrame) -> DataFrame:
    """Convert each valid consultation row to a partial aggregate with a count of 1.

    ``report_day`` is the date of the row's last update.
    """
    updated_at = parse_timestamp(col("updated_at"))
    return consultations.filter(is_valid()).select(
        to_calendar_date(updated_at).alias("report_day"),
        lit(1).cast("bigint").alias("total_consultation"),
        "id",
        "doctor_id",
        "user_id",
        updated_at.alias("updated_at"),
    )


def merge_consultation_aggregates(
    aggregates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Sum the counts per key, keeping the latest consultation. The result can be merged again."""
    return aggregate_with_latest(
        aggregates, keys, {"total_consultation": F.sum("total_consultation")}
    )


def with_doctor_columns(df: DataFrame, doctors: DataFrame, *columns: str) -> DataFrame:
    """Join the given doctor ``columns``, which are null if ``doctor_id`` is null or unmatched."""
    doctor_lookup = doctors.select(col("id").alias("doctor_id"), *columns).distinct()
    return lookup_join(df, doctor_lookup, ["doctor_id"])
