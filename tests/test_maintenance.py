"""Tests for incremental loads, merges, backfills and repairs of warehouse tables."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from nightmart.clock import ONE_DAY
from nightmart.plans.backfill import (
    backfill_consultation_facts,
    backfill_engagement_snapshots,
)
from nightmart.plans.history import (
    rebuild_snapshot,
    repair_fact,
    overwrite_snapshot_partition,
    update_consultation_history,
)
from nightmart.plans.merge import upsert_users
from nightmart.plans.publish import publish_warehouse
from nightmart.plans.retention import compact_table
from nightmart.plans.tables import fact_article_fix, fact_post_fix, fact_transaction_fix
from nightmart.quality.comparison import compare_warehouses
from nightmart.quality.reconciliation import reconcile_payments
from nightmart.sinks.folder import FolderWarehouse
from nightmart.sinks.merge import upsert
from tests.comparison import assert_tables_equal, sorted_rows
from tests.tables import SAMPLE_RUN_TIME, at, create_df, write_tables


@pytest.fixture
def warehouse(spark, tmp_path):
    return FolderWarehouse(spark, tmp_path / "warehouse")


def make_event(content_id, event_time, arrival_time):
    timestamps = {
        "updated_at": event_time and at(event_time),
        "created_at": arrival_time and at(arrival_time),
    }
    return {"kind": "post", "activity": "like", "content_id": content_id, **timestamps}


def test_upsert_overwrites_all_columns_of_changed_users(spark, warehouse, tmp_path):
    before_cutoff = at("2024-01-14 23:59:59.999999")
    cutoff = at("2024-01-15")
    old_timestamps = {"created_at": before_cutoff, "updated_at": before_cutoff}
    initial_source = write_tables(
        tmp_path / "a", users=[{"id": n, "points": 1} for n in range(1, 5)]
    )
    changes = [
        {"id": 1, "points": 99, **old_timestamps},
        {"id": 2, "points": None, **old_timestamps, "updated_at": cutoff},
        {"id": 3, "points": 3, **old_timestamps, "deleted_at": cutoff},
        *[{"id": 5, "points": 5, "created_at": before_cutoff}] * 2,
    ]
    upsert_users(spark, initial_source, warehouse)
    result_df = upsert_users(
        spark, write_tables(tmp_path / "b", users=changes), warehouse, cutoff
    )
    assert sorted_rows(result_df.select("id", "points", "outcome")) == [
        (1, 1, "kept"),
        (2, None, "updated"),
        (3, 3, "updated"),
        (4, 1, "kept"),
        (5, 5, "inserted"),
    ]


def test_failed_upsert_leaves_table_unchanged(spark, warehouse):
    upsert(warehouse.table("t"), spark.range(1))
    with pytest.raises(Exception, match="NUM_COLUMNS_MISMATCH"):
        upsert(warehouse.table("t"), spark.range(3).withColumn("unknown", lit(1)))
    assert sorted_rows(warehouse["t"]) == [(0, "inserted")]


@pytest.mark.parametrize("day_column", ["upload_at", None])
def test_snapshot_overwrite_replaces_only_target_date(spark, warehouse, day_column):
    def overwrite_and_read(day, ids):
        snapshot_df = create_df(
            spark, "upload_at string, id int", [(f"2024-01-{day}", n) for n in ids]
        )
        overwrite_snapshot_partition(
            warehouse.table("t", day_column), snapshot_df, date(2024, 1, day)
        )
        return sorted_rows(warehouse["t"])

    assert overwrite_and_read(14, [1]) == [("2024-01-14", 1)]
    assert overwrite_and_read(15, [1, 2]) == [
        ("2024-01-14", 1),
        ("2024-01-15", 1),
        ("2024-01-15", 2),
    ]
    for _ in range(2):
        assert overwrite_and_read(15, [3]) == [("2024-01-14", 1), ("2024-01-15", 3)]
    assert overwrite_and_read(14, []) == [("2024-01-15", 3)]


def test_rebuild_snapshot_includes_late_events(spark, warehouse, tmp_path):
    like = {
        "kind": "post",
        "activity": "like",
        "content_id": 1,
        "updated_at": at("2024-01-14"),
    }
    source = write_tables(tmp_path / "source", posts=[{"id": 1}], engagements=[like])
    for run_time in (SAMPLE_RUN_TIME - ONE_DAY, SAMPLE_RUN_TIME):
        fact_post_fix(spark, source, warehouse, run_time)
    write_tables(source, engagements=[like])
    history_df = rebuild_snapshot(
        spark, "fact_post_fix", source, warehouse, SAMPLE_RUN_TIME - ONE_DAY
    )
    assert sorted_rows(history_df.drop("updated_at")) == [
        (1, 0, "2024-01-16"),
        (1, 2, "2024-01-15"),
    ]


def test_repair_fact_keeps_latest_load_per_day(spark, warehouse):
    sunday, morning, evening = map(
        at, ["2024-01-14 06:00", "2024-01-15 06:00", "2024-01-15 18:00"]
    )
    rows = [
        (1, 3.0, sunday),
        (1, 4.0, morning),
        *[(1, None, evening)] * 2,
        (2, 5.0, sunday),
    ]
    ddl = "doctor_id bigint, avg_rating double, uploaded_at timestamp_ntz"
    warehouse.table("fact").append(create_df(spark, ddl, rows))
    for _ in range(2):
        assert sorted_rows(repair_fact(spark, "fact", "doctor_id", warehouse)) == [
            (1, sunday.date(), 3.0, sunday, False),
            (1, evening.date(), None, evening, True),
            (2, sunday.date(), 5.0, sunday, True),
        ]


def test_consultation_history_tracks_delete_and_reinsert_with_earlier_status(
    spark, warehouse, tmp_path
):
    for run_index, (day, statuses) in enumerate(
        [
            (11, [None]),
            (12, [None, None]),
            (13, ["done"]),
            (12, ["stale"]),
            (14, []),
            (15, [None]),
        ]
    ):
        rows = [{"id": 1, "status": status} for status in statuses]
        source = write_tables(tmp_path / str(run_index), consultations=rows)
        history_df = update_consultation_history(
            spark, source, warehouse, at(f"2024-01-{day}")
        )
    versions_df = history_df.select(
        F.day("valid_from"), F.day("valid_to"), "status", "is_current"
    )
    assert sorted_rows(versions_df) == [
        (11, 13, None, False),
        (13, 14, "done", False),
        (15, None, None, True),
    ]


def test_published_tables_match_current_warehouse_rows(spark, warehouse, tmp_path):
    def publish_and_verify():
        publish_warehouse(spark, warehouse, f"{tmp_path}/open data", "published")
        published_dfs = [
            spark.read.parquet(f"{tmp_path}/open data/{name}") for name in warehouse
        ]
        for name, df in zip(warehouse, published_dfs):
            assert_tables_equal(df, warehouse[name])
            assert_tables_equal(spark.table(f"published.{name}"), df)
        return [set(df.inputFiles()) for df in published_dfs]

    spark.sql("CREATE DATABASE published")
    warehouse.table("dim").replace(spark.range(3))
    warehouse.table("fact").append(spark.range(2))
    initial_files = publish_and_verify()
    assert publish_and_verify() == initial_files
    warehouse.table("dim").replace(spark.range(0).toDF("renamed"))
    warehouse.table("fact").append(spark.range(2))
    assert initial_files[1] < publish_and_verify()[1]

    spark.range(1).write.saveAsTable("published.foreign")
    warehouse.table("foreign").replace(spark.range(0).toDF("other"))
    with pytest.raises(FileExistsError, match="another table"):
        publish_and_verify()
    assert spark.table("published.foreign").count() == 1


def test_warehouse_comparison_matches_full_rows_and_counts_duplicates(spark):
    left_df = create_df(
        spark, "a int, b string", [(1, None), (1, None), (1, None), (2, "x"), (3, "y")]
    )
    right_df = create_df(
        spark, "b string, a int", [(None, 1), (None, 1), ("X", 2), ("y", 3), ("y", 3)]
    )
    left = {
        "changed": left_df,
        "empty": left_df.limit(0),
        "gone": left_df,
        "renamed": left_df,
    }
    right = {
        "changed": right_df,
        "empty": right_df.limit(0),
        "renamed": left_df.toDF("a", "c"),
    }
    assert sorted_rows(compare_warehouses(spark, left, right)) == [
        ("changed", 5, 5, 3, 2, 2, "different"),
        ("empty", 0, 0, 0, 0, 0, "equal"),
        ("gone", 5, 0, 0, 5, 0, "missing"),
        ("renamed", 5, 5, 0, 5, 5, "different"),
    ]


@pytest.mark.parametrize(("day_column", "folders"), [("day", 2), (None, 1)])
def test_compaction_preserves_rows_and_commit_metadata(
    spark, warehouse, day_column, folders
):
    table = warehouse.table("t", day_column)
    for load_id, day in enumerate((14, 15, 15, 15)):
        table.append(
            create_df(spark, "day date, n int", [(date(2024, 1, day), 1)]),
            {"load": load_id},
        )
    compacted_df = compact_table(spark, "t", warehouse)
    assert_tables_equal(compacted_df, table.read())
    assert (
        len({file.rpartition("/")[0] for file in compacted_df.inputFiles()}) == folders
    )
    assert warehouse.table("t").marks == {"load": 3}


def test_backfill_overwrites_only_partitions_in_date_range(
    spark, awkward, empty, warehouse
):
    days = [date(2024, 1, day) for day in (13, 14, 15)]
    initial_df = backfill_engagement_snapshots(
        spark, awkward, warehouse, days[0], days[2]
    )
    backfill_engagement_snapshots(spark, awkward, warehouse, days[1], days[2])
    assert_tables_equal(warehouse["engagement_snapshots"], initial_df)
    backfill_engagement_snapshots(spark, empty, warehouse, days[1], days[1])
    assert warehouse.table("engagement_snapshots").days() == {days[0], days[2]}


def test_consultation_backfill_is_idempotent(spark, awkward, warehouse):
    initial_df = backfill_consultation_facts(spark, awkward, warehouse)
    assert_tables_equal(
        backfill_consultation_facts(spark, awkward, warehouse), initial_df
    )


def test_payments_excluded_from_fact_are_quarantined(spark, warehouse, tmp_path):
    consultations = [
        {"id": 1, "user_id": 1, "status": "done", "payment_status": "settlement"},
        {"id": 2, "user_id": 1, "payment_status": "settlement"},
        {"id": 3, "user_id": 1, "status": "done"},
        {"id": 4, "status": "done", "payment_status": "settlement"},
    ]
    payments = [
        {"id": n, "consultation_id": n, "price": Decimal(n)} for n in (1, 2, 3, 4, 5, 5)
    ]
    source = write_tables(
        tmp_path / "source", consultations=consultations, payments=payments
    )
    reconcile_payments(spark, source, warehouse)
    assert sorted_rows(
        warehouse["quarantined_payments"].select("id", "price", "outcome")
    ) == [
        (2, 2, "status_excluded"),
        (3, 3, "not_settled"),
        (4, 4, "no_user"),
        (5, 5, "no_consultation"),
    ]
