"""Check that streaming output is unaffected by arrival order, batching, restarts and crashes."""

import threading
import time

import pytest
from nightmart.sinks.folder import FolderWarehouse
from nightmart.streaming import behaviour, facts, ingest
from nightmart.streaming.runner import TriggerConfig
from tests.comparison import assert_tables_equal, sorted_rows
from tests.tables import at, generate_edge_case_rows, write_tables

STREAMS = [
    (facts.stream_engagement_daily, "engagements"),
    (facts.stream_consultation_daily, "consultations"),
    (facts.stream_payment_totals, "payments"),
    (facts.stream_doctor_ratings, "ratings"),
    (ingest.stream_mood_ingest, "moods"),
    (ingest.stream_engagement_dedupe, "engagements"),
    (ingest.stream_engagement_log, "engagements"),
    (behaviour.stream_view_to_like, "engagements"),
    (behaviour.stream_user_sessions, "engagements"),
]


def make_event(activity, event_time):
    return dict(
        kind="story",
        content_id=1,
        user_id=1,
        activity=activity,
        updated_at=at(event_time),
    )


@pytest.mark.parametrize(("job", "streamed"), STREAMS)
def test_late_arriving_row_does_not_rewrite_existing_data(
    spark, tmp_path, job, streamed
):
    tables = generate_edge_case_rows()
    target = FolderWarehouse(spark, tmp_path / "target")
    source = write_tables(tmp_path / "source", **tables)
    job(spark, source, target)
    initial_folders = {name: set(target.table(name).folders) for name in target}
    write_tables(
        source, **{streamed: [{**tables[streamed][0], "updated_at": at("2023-11-05")}]}
    )
    job(spark, source, target)
    for name, folders in initial_folders.items():
        table = target.table(name)
        assert folders <= set(table.folders)
        assert table.read_folders(set(table.folders) - folders).count() <= 1


def test_late_event_merges_sessions_across_midnight(spark, tmp_path):
    def process_events(*events):
        source = write_tables(tmp_path / "source", engagements=list(events))
        return sorted_rows(
            behaviour.stream_user_sessions(spark, source, tmp_path / "target")
        )

    start = "2024-01-14 23:45"
    end = "2024-01-15 00:45"
    assert len(process_events(make_event("view", start), make_event("view", end))) == 2
    assert process_events(make_event("like", "2024-01-15 00:15")) == [
        (1, at(start), at(end), 1, 2)
    ]


def test_view_to_like_handles_out_of_order_and_duplicate_events(spark, tmp_path):
    def process_events(*events):
        source = write_tables(tmp_path / "source", engagements=list(events))
        return sorted_rows(
            behaviour.stream_view_to_like(spark, source, tmp_path / "target")
        )

    view = make_event("view", "2024-01-14 23:45")
    like = make_event("like", "2024-01-15 00:15")
    expected_row = (1, "story", 1, view["updated_at"], like["updated_at"])
    assert process_events(like) == []
    assert process_events(view) == [expected_row]
    assert process_events(view, like) == [expected_row]


def test_invalid_mood_entries_are_quarantined_with_raw_values(spark, tmp_path):
    valid_row = {"user_id": 1, "mood_type_id": 1, "date": "2024-01-15"}
    overrides = [
        {},
        {"date": "soon", "user_id": None},
        {"user_id": None},
        {"mood_type_id": 9},
    ]
    moods = [{"id": n, **valid_row, **override} for n, override in enumerate(overrides)]
    source = write_tables(tmp_path / "source", moods=moods, mood_types=[{"id": 1}])
    target = FolderWarehouse(spark, tmp_path / "target")
    ingest.stream_mood_ingest(spark, source, target)
    assert sorted_rows(target["mood_entries"]) == [
        (0, 1, None, at("2024-01-15").date())
    ]
    assert sorted_rows(
        target["quarantined_moods"].select("outcome", "mood_type_id", "date")
    ) == [
        ("bad_date", 1, "soon"),
        ("no_user", 1, "2024-01-15"),
        ("unknown_type", 9, "2024-01-15"),
    ]


def test_stream_starts_with_empty_source_folder(spark, tmp_path):
    source = tmp_path / "source"
    target = tmp_path / "target"
    (source / "ratings.parquet").mkdir(parents=True)
    assert facts.stream_doctor_ratings(spark, source, target).isEmpty()
    write_tables(source, ratings=[{"id": 1, "doctor_id": 1, "rate": 4}])
    assert facts.stream_doctor_ratings(spark, source, target).first().avg_rating == 4


def test_stream_reads_partition_column_values(spark, awkward, tmp_path):
    events_df = spark.read.parquet(str(awkward / "engagements.parquet"))
    events_df.write.partitionBy("kind").parquet(str(tmp_path / "engagements"))
    assert_tables_equal(
        ingest.stream_engagement_dedupe(spark, tmp_path), events_df.distinct()
    )


def test_stream_with_trigger_interval_runs_until_stopped(spark, tmp_path):
    source = write_tables(tmp_path / "source", ratings=[])
    target = FolderWarehouse(spark, tmp_path / "target")
    job_args = (spark, source, target, TriggerConfig(interval="100 milliseconds"))
    worker = threading.Thread(target=facts.stream_doctor_ratings, args=job_args)
    worker.start()
    try:
        for doctor_count in (1, 2):
            write_tables(
                source, ratings=[{"id": doctor_count, "doctor_id": doctor_count}]
            )
            deadline = time.monotonic() + 60
            while not target or target["live_doctor_ratings"].count() < doctor_count:
                assert time.monotonic() < deadline
                time.sleep(0.2)
    finally:
        for query in spark.streams.active:
            query.stop()
        worker.join()


def test_stream_rejects_existing_table_with_missing_checkpoint(
    spark, awkward, tmp_path
):
    target = FolderWarehouse(spark, tmp_path)
    target.table("live_doctor_ratings").replace(spark.range(1), {"last_micro_batch": 0})
    with pytest.raises(RuntimeError, match="lost its checkpoint"):
        facts.stream_doctor_ratings(spark, awkward, target)
