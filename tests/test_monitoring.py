from datetime import date, timedelta

from nightmart.model.star import TABLE_NAMES
from nightmart.quality.monitoring import (
    audit_daily_volumes,
    audit_duplicates,
    compare_warehouses,
)
from nightmart.sinks.folder import FolderWarehouse
from nightmart.sinks.routing import load_tables
from tests.comparison import sorted_rows
from tests.tables import at, create_df, create_source


def test_duplicate_audit_detects_conflicting_rows(spark, tmp_path):
    users = [
        *[{"id": 1, "name": "same"}] * 3,
        {"id": 2, "name": "moved"},
        {"id": 2, "address": "moved"},
        {"id": 3, "name": ""},
        {"id": 3},
        {"id": 4, "updated_at": at("2024-01-15 00:00:00.000001")},
        {"id": 4, "updated_at": at("2024-01-15 00:00:00.000002")},
        {"id": 5},
    ]
    audit_df = audit_duplicates(spark, create_source(tmp_path, users=users))
    assert sorted_rows(audit_df.filter("row_count > 0")) == [("users", 10, 5, 4, 3, 3)]


def test_volume_audit_flags_missing_day(spark, tmp_path):
    days = [at("2024-01-15") - timedelta(offset) for offset in range(40) if offset != 2]
    source = create_source(
        tmp_path, posts=[{"id": n, "updated_at": d} for n, d in enumerate(days)]
    )
    anomalies_df = audit_daily_volumes(spark, source).filter("is_unusual")
    assert sorted_rows(anomalies_df) == [("posts", date(2024, 1, 13), 0, 1.0, True)]


def test_warehouses_are_compared_row_by_row(spark, tmp_path):
    left = FolderWarehouse(spark, tmp_path / "a")
    right = FolderWarehouse(spark, tmp_path / "b")
    for warehouse, values in ((left, [1, 1, 1, None, 2]), (right, [1, None, 3])):
        df = create_df(spark, "value int", [(value,) for value in values])
        load_tables(warehouse, {"dim_users": df})
        for name in TABLE_NAMES:
            warehouse.table(name).create_if_absent(df.schema)
    comparison = sorted_rows(compare_warehouses(spark, left, right))
    assert len(comparison) == len(TABLE_NAMES)
    assert [row for row in comparison if any(row[1:])] == [("dim_users", 2, 3, 1)]
