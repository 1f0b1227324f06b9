"""Example-based tests for the dimension and fact tables."""

from decimal import Decimal

import pytest

from nightmart.model.star import (
    INPUT_TABLES,
    TABLE_NAMES,
    build_table,
    validate_inputs,
    get_required_schemas,
)
from nightmart.operators.rows import create_empty_df
from nightmart.sources import open_tables
from tests.comparison import assert_tables_equal, sorted_rows
from tests.tables import at, create_df

RUN_TIME = at("2024-01-16 06:00:00")
FIRST_MOMENT = at("2024-01-15 00:00:00")
LAST_MOMENT = at("2024-01-15 23:59:59.999999")
MORNING = at("2024-01-15 08:00:00")
NOON = at("2024-01-15 12:00:00")


@pytest.fixture
def consultations(spark):
    return create_df(
        spark,
        "id bigint, user_id bigint, doctor_id bigint, status string, payment_status string,"
        " updated_at timestamp_ntz",
        [
            (1, 10, 100, "done", "settlement", FIRST_MOMENT),
            (2, 11, 100, "active", "settlement", LAST_MOMENT),
            (3, 10, 101, "incoming", "pending", NOON),
            (4, 12, 101, "done", "settlement", NOON),
            (5, 10, 100, "rejected", "settlement", NOON),
            (6, 10, 102, "done", "settlement", at("2024-01-16")),
            (7, 13, None, "done", "pending", MORNING),
            (8, None, 100, "done", "settlement", MORNING),
            (9, 11, 100, "Done", "settlement", MORNING),
        ],
    )


def payments(spark, rows):
    ddl = "id bigint, consultation_id bigint, price decimal(18,2), updated_at timestamp_ntz"
    return create_df(spark, ddl, rows)


def test_snapshot_counts_report_date_events_for_every_known_article(spark):
    likes = [(1, FIRST_MOMENT), (1, LAST_MOMENT), (1, at("2024-01-16")), (2, None)]
    likes += [(2, at("2024-01-14 23:59:59.999999")), (99, NOON), (None, NOON)]
    events = [("article", "like", *like) for like in likes]
    events += [("article", "view", 2, NOON)] * 2 + [("story", "like", 3, NOON)]
    publications = [
        ("article", 1),
        ("article", 2),
        ("article", 2),
        ("article", 3),
        ("story", 99),
    ]
    tables = {
        "publications": create_df(spark, "kind string, id bigint", publications),
        "engagements": create_df(
            spark,
            "kind string, activity string, content_id int, updated_at timestamp_ntz",
            events,
        ),
    }
    assert sorted_rows(build_table("fact_article_fix", tables, RUN_TIME)) == [
        (1, 2, 0, "2024-01-16", "2024-01-15"),
        (2, 0, 2, "2024-01-16", "2024-01-15"),
        (3, 0, 0, "2024-01-16", "2024-01-15"),
    ]


def test_consultation_facts_combine_count_with_latest_record(consultations):
    tables = {"consultations": consultations}
    assert sorted_rows(
        build_table("fact_consultation_doctor_fix", tables, RUN_TIME)
    ) == [
        (2, 100, 11, 3, LAST_MOMENT, RUN_TIME),
        (4, 101, 12, 2, NOON, RUN_TIME),
    ]
    assert sorted_rows(build_table("fact_consultation_user_fix", tables, RUN_TIME)) == [
        (2, 100, 11, 1, LAST_MOMENT, RUN_TIME),
        (3, 101, 10, 2, NOON, RUN_TIME),
        (4, 101, 12, 1, NOON, RUN_TIME),
        (7, None, 13, 1, MORNING, RUN_TIME),
    ]


def test_transaction_fact_filters_payments_by_consultation_status(spark, consultations):
    rows = [
        (1, 1, Decimal("100.00"), FIRST_MOMENT),
        (2, 1, Decimal("50.25"), NOON),
        (3, 6, Decimal("25.00"), MORNING),
        (4, 3, Decimal("999.00"), LAST_MOMENT),
        (5, 5, Decimal("999.00"), LAST_MOMENT),
        (6, 2, Decimal("10.00"), None),
        (7, 2, Decimal("20.00"), NOON),
        (8, 4, None, NOON),
        (9, 8, Decimal("70.00"), NOON),
        (10, 99, Decimal("70.00"), NOON),
    ]
    tables = {"consultations": consultations, "payments": payments(spark, rows)}
    assert sorted_rows(build_table("fact_transaction_fix", tables, RUN_TIME)) == [
        (1, 100, 10, Decimal("175.25"), NOON),
        (2, 100, 11, Decimal("30.00"), None),
        (4, 101, 12, Decimal("0.00"), NOON),
    ]


def test_duplicate_keys_multiply_totals_without_join_explosion(spark, consultations):
    def replicate_rows(df):
        return df.selectExpr("*", "explode(sequence(1, 200000)) AS copy").drop("copy")

    tables = {
        "consultations": replicate_rows(consultations.filter("id = 1")),
        "payments": replicate_rows(payments(spark, [(1, 1, Decimal("0.01"), NOON)])),
    }
    fact_df = build_table("fact_transaction_fix", tables, RUN_TIME)
    assert sorted_rows(fact_df) == [(1, 100, 10, Decimal("400000000.00"), NOON)]


@pytest.mark.parametrize("time_type", ["timestamp_ntz", "string"])
def test_rating_fact_combines_average_with_latest_record(spark, time_type):
    ratings_df = create_df(
        spark,
        "id bigint, user_id bigint, doctor_id bigint, rate bigint, updated_at timestamp_ntz",
        [
            (1, 10, 100, 5, MORNING),
            (2, 11, 100, 4, NOON),
            (3, 12, 100, None, NOON),
            (4, 10, 101, None, NOON),
            (5, 10, None, 3, NOON),
            (6, 13, 102, 1, None),
            (7, 10, 102, 2, NOON),
        ],
    )
    tables = {
        "ratings": ratings_df.withColumn(
            "updated_at", ratings_df.updated_at.cast(time_type)
        )
    }
    assert sorted_rows(build_table("fact_rating_fix", tables, RUN_TIME)) == [
        (3, 12, 100, 4.5, NOON, RUN_TIME),
        (4, 10, 101, None, NOON, RUN_TIME),
        (6, 13, 102, 1.5, None, RUN_TIME),
    ]


def test_moods_join_to_every_matching_mood_type(spark):
    moods = [(7, 1, 1, "2024-01-15"), (8, 1, 9, ""), (9, 1, None, None)]
    mood_types = [(1, "calm"), (1, "calm"), (2, "tired"), (None, "untyped")]
    tables = {
        "moods": create_df(
            spark, "id int, user_id int, mood_type_id bigint, date string", moods
        ),
        "mood_types": create_df(spark, "id bigint, name string", mood_types),
    }
    assert sorted_rows(build_table("dim_user_moods", tables, RUN_TIME)) == [
        *[(7, 1, "calm", FIRST_MOMENT)] * 2,
        (8, 1, None, None),
        (9, 1, "untyped", None),
    ]


@pytest.mark.parametrize("source_type", ["double", "string", "decimal(20,0)"])
def test_complaint_ids_are_stored_as_integers(spark, small_sample, source_type):
    consultations_df = open_tables(spark, small_sample)["consultations"]
    cast_ids = consultations_df.complaint_id.cast(source_type)
    cast_tables = {
        "consultations": consultations_df.withColumn("complaint_id", cast_ids)
    }
    validate_inputs(cast_tables, ["dim_consultations"])
    assert_tables_equal(
        build_table("dim_consultations", cast_tables, RUN_TIME),
        build_table("dim_consultations", {"consultations": consultations_df}, RUN_TIME),
    )


@pytest.mark.parametrize("name", TABLE_NAMES)
def test_table_builds_with_only_required_columns(spark, name):
    tables = {
        table: create_empty_df(spark, schema)
        for table, schema in get_required_schemas([name]).items()
    }
    assert sorted(tables) == sorted(INPUT_TABLES[name])
    assert build_table(name, tables, RUN_TIME).isEmpty()
