import uuid
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from nightmart.model.star import TABLE_NAMES, build_table, validate_inputs
from nightmart.quality.audits import validate_sources
from nightmart.sources import open_tables
from nightmart.sources.layout import ENGAGEMENT_TABLES, PUBLICATION_TABLES
from nightmart.sources.parquet import ParquetFolder
from nightmart.sources.schemas import SchemaError
from tests.comparison import assert_tables_equal
from tests.tables import at, write_tables


def to_operational_layout(tables):
    """Split the 12 consolidated source tables into the app's 20 operational tables."""
    split = {
        n: tables[n]
        for n in tables
        if n not in ("publications", "engagements", "payments")
    }
    split["transactions"] = tables["payments"]
    for name, (kind, extra_columns) in PUBLICATION_TABLES.items():
        publications_df = tables["publications"].filter(col("kind") == kind)
        split[name] = publications_df.select("id", "doctor_id", "title", *extra_columns)
    for name, (kind, activity) in ENGAGEMENT_TABLES.items():
        events_df = tables["engagements"].filter(
            f"kind = '{kind}' AND activity = '{activity}'"
        )
        split[name] = events_df.select(
            col("content_id").alias(f"{kind}_id"), "updated_at"
        )
    return split


def get_partition_sizes(df):
    return [size for _, size in df.groupBy(spark_partition_id()).count().collect()]


def test_source_folder_lists_only_tables(spark, tmp_path):
    write_tables(tmp_path, users=[{"id": 1}])
    spark.range(1).write.parquet(str(tmp_path / "extras"))
    (tmp_path / "README.md").touch()
    (tmp_path / "_SUCCESS").touch()
    assert list(ParquetFolder(spark, str(tmp_path))) == ["extras", "users"]
    assert list(open_tables(spark, tmp_path)) == ["users"]
    with pytest.raises(KeyError, match="no table named doctors"):
        open_tables(spark, tmp_path)["doctors"]


def test_missing_source_folder_error_includes_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        open_tables(spark, tmp_path / "nowhere")


def test_schema_error_reports_all_violations(spark, small_sample):
    tables = dict(open_tables(spark, small_sample))
    del tables["forums"]
    tables["users"] = tables["users"].drop("email").withColumn("age", lit("old"))
    tables["posts"] = tables["posts"].withColumns(
        {"id": lit(1), "extra": lit("allowed")}
    )
    with pytest.raises(SchemaError) as exc_info:
        validate_sources(spark, tables)
    assert exc_info.value.problems == [
        "column users.email is missing",
        "column users.age is string, not bigint",
        "table forums is missing",
    ]


def test_operational_layout_builds_same_star_schema(spark, awkward):
    original = open_tables(spark, awkward)
    rebuilt = open_tables(spark, to_operational_layout(original))
    run_time = at("2024-01-16 06:00")
    validate_inputs(rebuilt)
    for name in TABLE_NAMES:
        expected = build_table(name, original, run_time)
        assert_tables_equal(build_table(name, rebuilt, run_time), expected)


def test_operational_layout_rejects_missing_tables_and_columns(spark, awkward):
    tables = to_operational_layout(open_tables(spark, awkward))
    del tables["post_likes"]
    tables["story_views"] = tables["story_views"].drop("story_id")
    with pytest.raises(
        SchemaError, match=r"(?s)post_likes is missing.*story_views.story_id"
    ):
        open_tables(spark, tables)


@pytest.fixture(params=["UTC", "Asia/Tokyo", "America/New_York"])
def any_jvm_zone(request, spark):
    timezone_cls = spark._jvm.java.util.TimeZone
    original_timezone = timezone_cls.getDefault()
    timezone_cls.setDefault(timezone_cls.getTimeZone(request.param))
    yield
    timezone_cls.setDefault(original_timezone)
