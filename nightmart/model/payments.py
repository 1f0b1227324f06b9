"""User payment totals and consultation revenue.

A payment is included only if its consultation is valid and settled. The payment's own status is
ignored; the `reconcile_payments` job reports the resulting discrepancies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, first, lit, sequence, when
from pyspark.sql.types import DecimalType

from nightmart.functions.numbers import MAX_DECIMAL_PRECISION, money_total, get_sum_type
from nightmart.model.consultations import is_settled, is_valid
from nightmart.operators.aggregates import aggregate_with_latest
from nightmart.operators.joins import lookup_join, prefilter_by_keys
from nightmart.operators.rows import deduplicate_by_id
from nightmart.sources import Tables

_DUPLICATE_COUNT_PRECISION = 13


def compute_payment_totals(payments: DataFrame, consultations: DataFrame) -> DataFrame:
    """Return each user's total and latest payment over the join of payments and consultations.

    Duplicates on either side multiply the amount. To avoid join fan-out, consultations are
    deduplicated and each price is multiplied by its consultation's original row count.
    """
    settled_consultations = (
        consultations.filter(is_valid() & is_settled() & col("user_id").isNotNull())
        .groupBy(col("id").alias("consultation_id"))
        .agg(
            first("user_id").alias("user_id"),
            first("doctor_id").alias("doctor_id"),
            count("*").alias("copies"),
        )
    )
    payment_prices = payments.select(
        col("id").alias("payment_id"), "consultation_id", "price", "updated_at"
    )
    eligible_payments = lookup_join(
        payment_prices, settled_consultations, ["consultation_id"], "inner"
    )
    amount = col("price") * col("copies").cast(DecimalType(_DUPLICATE_COUNT_PRECISION))
    price_precision = getattr(payment_prices.schema["price"].dataType, "precision", 0)
    if price_precision + _DUPLICATE_COUNT_PRECISION >= MAX_DECIMAL_PRECISION:
        # Spark would round the product at this precision, so explode the duplicates and sum them.
        eligible_payments = eligible_payments.withColumn(
            "copies", explode(sequence(lit(1), "copies"))
        )
        amount = col("price")
    return combine_payment_totals(
        eligible_payments.select(
            "user_id",
            amount.cast(get_sum_type(payments, "price")).alias("total_amount"),
            "payment_id",
            "consultation_id",
            "doctor_id",
            "updated_at",
        )
    )


def compute_batch_payment_totals(
    payments: DataFrame, consultations: DataFrame
) -> DataFrame:
    """Apply `compute_payment_totals` to a batch of new payments.

    For a small batch, consultations are prefiltered so that only the relevant ones are shuffled.
    """
    batch_consultations = prefilter_by_keys(
        consultations, ["id"], payments.select("consultation_id")
    )
    return compute_payment_totals(payments, batch_consultations)


def combine_payment_totals(totals: DataFrame, **further_measures: Column) -> DataFrame:
    """Merge partial totals per user, keeping the latest payment. The result can be merged again."""
    total = money_total("total_amount", get_sum_type(totals, "total_amount"))
    measures = {"total_amount": total, **further_measures}
    return aggregate_with_latest(totals, ["user_id"], measures, tiebreak="payment_id")


def sum_prices(tables: Tables, amount: Column | str) -> Column:
    """Return the `money_total` of ``amount``, using the sum type of the source price column."""
    return money_total(amount, get_sum_type(tables["payments"], "price"))


def compute_consultation_revenue(tables: Tables) -> DataFrame:
    """Return one row per valid consultation, with its ``revenue``.

    Revenue is the sum of its deduplicated payments if it is settled, and null otherwise.
    """
    payment_totals = (
        deduplicate_by_id(tables["payments"])
        .groupBy(col("consultation_id").alias("id"))
        .agg(F.sum("price").alias("paid"))
    )
    valid_consultations = (
        tables["consultations"].filter(is_valid()).withColumn("settled", is_settled())
    )
    revenue = when(col("settled"), col("paid"))
    return (
        deduplicate_by_id(valid_consultations)
        .join(payment_totals, "id", "left")
        .select("id", "user_id", "doctor_id", "updated_at", revenue.alias("revenue"))
    )
