"""Tests for the daily refresh job's output and failure handling."""

import uuid
from datetime import date

import pytest
from pyspark.sql.functions import dayofmonth, lit

from nightmart.clock import ONE_DAY
from nightmart.jobs import JOBS
from nightmart.model.star import TABLE_NAMES
from nightmart.plans.tables import (
    dim_user_moods,
    dim_users,
    fact_rating_fix,
    fact_transaction_fix,
)
from nightmart.sinks.folder import FolderWarehouse
from nightmart.sources import open_tables
from nightmart.statements import read_statement
from tests.comparison import assert_tables_equal, sorted_rows, run_sql
from tests.tables import SAMPLE_RUN_TIME, at, write_tables

RATING_TABLES = ["dim_ratings", "fact_rating_fix"]


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderWarehouse(spark, tmp_path / "warehouse")


def assert_matches_single_run(warehouse, source):
    for name in TABLE_NAMES:
        assert_tables_equal(
            warehouse.table(name).read(), run_sql(read_statement(JOBS[name]), source)
        )


def test_single_table_jobs_overwrite_dimensions_and_append_facts(
    spark, awkward, warehouse
):
    users_df = dim_users(spark, awkward, warehouse)
    ratings_df = fact_rating_fix(spark, awkward, warehouse)
    assert_tables_equal(dim_users(spark, awkward, warehouse), users_df)
    history_df = fact_rating_fix(spark, awkward, warehouse, SAMPLE_RUN_TIME + ONE_DAY)
    assert history_df.count() == 2 * ratings_df.count()
    assert_tables_equal(history_df.filter(dayofmonth("uploaded_at") == 16), ratings_df)


def test_invalid_mood_date_leaves_dimension_unchanged(spark, warehouse, tmp_path):
    source = write_tables(
        tmp_path / "s", moods=[{"id": 1, "date": "2024-01-15"}], mood_types=[]
    )
    dim_user_moods(spark, source, warehouse)
    write_tables(source, moods=[{"id": 2, "date": "soon"}])
    with pytest.raises(Exception, match="Not a date: soon"):
        dim_user_moods(spark, source, warehouse)
    assert sorted_rows(warehouse["dim_user_moods"]) == [
        (1, None, None, at("2024-01-15"))
    ]


@pytest.mark.parametrize("price_type", ["decimal(19,3)", "decimal(38,18)", "double"])
def test_values_exceeding_declared_scale_are_not_rounded(spark, tmp_path, price_type):
    paid_consultation = {
        "id": 1,
        "user_id": 1,
        "status": "done",
        "payment_status": "settlement",
    }
    rows = {
        "payments": [{"id": 1, "consultation_id": 1}],
        "ratings": [{"id": 1, "doctor_id": 1}],
    }
    tables = dict(
        open_tables(
            spark, write_tables(tmp_path, consultations=[paid_consultation] * 2, **rows)
        )
    )
    tables["payments"] = tables["payments"].withColumn(
        "price", lit("1.004000000001").cast(price_type)
    )
    tables["ratings"] = tables["ratings"].withColumn(
        "rate", lit("4.5").cast(price_type)
    )
    price = tables["payments"].first().price
    assert fact_transaction_fix(spark, tables).first().total_amount == 2 * price
    assert fact_rating_fix(spark, tables).first().avg_rating == 4.5
