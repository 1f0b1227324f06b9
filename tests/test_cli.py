import json
import uuid
from datetime import date, datetime

import pytest

from nightmart.cli import build_parser, main
from nightmart.clock import RUN_TIME_VARIABLE
from nightmart.jobs import JOBS
from nightmart.sinks.folder import FolderWarehouse
from nightmart.statements import read_statement
from tests.comparison import assert_tables_equal, run_sql


def test_help_lists_all_jobs_with_descriptions():
    help_text = build_parser().format_help()
    assert all(name in help_text for name in JOBS)
    assert "Run the daily job from end to end" in help_text


def test_run_time_defaults_to_now(spark, small_sample, tmp_path, monkeypatch):
    monkeypatch.delenv(RUN_TIME_VARIABLE)
    before = datetime.now()
    main(["fact_rating_fix", f"--source={small_sample}", f"--target={tmp_path}"])
    timestamps_df = FolderWarehouse(spark, tmp_path)["fact_rating_fix"].select(
        "uploaded_at"
    )
    ((uploaded_at,),) = timestamps_df.distinct().collect()
    assert before <= uploaded_at <= datetime.now()


def test_job_that_writes_tables_requires_target(capsys):
    with pytest.raises(SystemExit):
        main(["dim_users", "--source=in"])
    assert "--target" in capsys.readouterr().err


def test_save_as_writes_report_to_parquet(spark, small_sample, tmp_path):
    job = "mood_diary_streaks"
    output_path = tmp_path / "streaks"
    main(
        [
            job,
            f"--source={small_sample}",
            "--run-time=2024-01-16T06:00",
            f"--save-as={output_path}",
        ]
    )
    expected = run_sql(read_statement(JOBS[job]), small_sample)
    assert_tables_equal(spark.read.parquet(str(output_path)), expected)
