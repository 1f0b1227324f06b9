import uuid
from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from nightmart.files import ConcurrentWriteError, Journal
from nightmart.sinks.folder import FolderWarehouse
from nightmart.workspace import new_temp_path, materialize
from tests.comparison import sorted_rows
from tests.tables import create_df

MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def folder(spark, tmp_path):
    return FolderWarehouse(spark, tmp_path / "a warehouse")


def create_daily_df(spark, *rows):
    return create_df(spark, "day date, value int", list(rows))


@pytest.mark.parametrize("load", ["replace", "append"])
def test_failed_load_leaves_rows_and_commit_metadata_unchanged(spark, folder, load):
    folder.table("t").replace(spark.range(2), {"load": 1})
    fail_on_last_row = when(col("id") < 99, col("id")).otherwise(
        raise_error("broken row")
    )
    failing_df = spark.range(100).select(fail_on_last_row.alias("id"))
    with pytest.raises(Exception, match="broken row"):
        getattr(folder.table("t"), load)(failing_df, {"load": 2})
    assert sorted_rows(folder["t"]) == [(0,), (1,)]
    assert folder.table("t").marks == {"load": 1}


def test_replace_can_read_from_target_table(spark, folder):
    folder.table("t").replace(spark.range(2))
    original_df = folder["t"]
    folder.table("t").replace(original_df.select((col("id") + 10).alias("shifted")))
    assert sorted_rows(folder["t"]) == [(10,), (11,)]
    assert sorted_rows(original_df) == [(0,), (1,)]


def test_stale_writer_raises_concurrent_write_error(spark, folder):
    first_writer = folder.table("t")
    second_writer = folder.table("t")
    first_writer.append(spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.append(spark.range(5))
    assert sorted_rows(folder["t"]) == [(0,)]


def test_append_enforces_table_schema(spark, folder):
    table = folder.table("t")
    table.append(create_daily_df(spark, (MONDAY, 1)))
    table.append(create_daily_df(spark, (TUESDAY, 2)).select("value", "day"))
    with pytest.raises(ValueError, match="cannot take rows"):
        table.append(create_df(spark, "day date, value string", []))
    assert sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 2)]


def test_date_partitions_are_read_and_overwritten_independently(spark, folder):
    table = folder.table("t", "day")
    table.append(create_daily_df(spark, (MONDAY, 1), (TUESDAY, 2), (None, 3)))
    table.append(create_daily_df(spark, (TUESDAY, 4)))
    monday_files = table.read([MONDAY]).inputFiles()
    assert len(monday_files) == 1

    table.replace_days(create_daily_df(spark, (TUESDAY, 5)), [TUESDAY])
    assert sorted_rows(folder["t"]) == [(MONDAY, 1), (TUESDAY, 5), (None, 3)]
    table.replace_days(create_daily_df(spark), [TUESDAY, None])
    assert folder["t"].inputFiles() == monday_files
    assert table.days() == {MONDAY}

    def list_parquet_files(*paths):
        return {
            file
            for path in paths
            for file in Path(urlparse(path).path).rglob("*.parquet")
        }

    (active_file,) = list_parquet_files(table.path) - list_parquet_files(
        *table.unused_folders()
    )
    assert active_file.parent.name == f"day={MONDAY}"


def test_replace_days_rejects_rows_outside_target_partitions(spark, folder):
    with pytest.raises(ValueError, match="outside the days"):
        folder.table("t", "day").replace_days(
            create_daily_df(spark, (MONDAY, 1)), [TUESDAY]
        )
    assert "t" not in folder


def test_table_partitioning_cannot_change(spark, folder):
    folder.table("t").replace(create_daily_df(spark))
    with pytest.raises(ValueError, match="not stored by day"):
        folder.table("t", "day")


@pytest.mark.parametrize("name", ["../outside", "a/b", "", "a*"])
def test_unsafe_table_names_are_rejected(folder, name):
    with pytest.raises(ValueError, match="Not a usable table name"):
        folder.table(name)


def test_materialize_writes_to_checkpoint_dir(spark):
    (file_uri,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert file_uri.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_checkpoint_dir_is_required_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_temp_path(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_journal_loads_latest_record(spark, tmp_path):
    for version in range(10):
        journal = Journal(spark, str(tmp_path))
        assert journal.latest == ({"number": version} if version else None)
        journal.add({"number": version + 1})


def test_cleanup_removes_only_unused_folders_from_current_application(spark, folder):
    table = folder.table("t", "day")
    table.append(create_daily_df(spark, (MONDAY, 1), (TUESDAY, 2)))
    table.replace_days(create_daily_df(spark, (TUESDAY, 3)), [TUESDAY])
    (Path(urlparse(table.path).path) / "data" / "_load=of-an-earlier-run").mkdir()
    assert len(table.unused_folders()) == 2
    table.discard_own_unused()
    assert table.unused_folders() == [f"{table.path}/data/_load=of-an-earlier-run"]
    assert sorted_rows(table.read()) == [(MONDAY, 1), (TUESDAY, 3)]
