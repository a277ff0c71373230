"""Test that streams produce the same result as a batch query across multiple micro-batches and restarts."""

import math

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import CSV_LINES, generate_edge_case_tables
from tests.compare import assert_same_rows, run_sql
from tests.rows import CSV_HEADER, append_input_file, reading, collect_sorted
from tilth.catalog import QUERIES
from tilth.sources.files import HadoopFolder
from tilth.sources.table import SEGMENTS_PER_MERGE, Table, read_table
from tilth.specs import load_sql_spec
from tilth.streaming.launch import launch_stream
from tilth.streaming.layers import build_ingest_report
from tilth.streaming.runner import StreamHome

STREAM_QUERIES = [name for name in QUERIES if name.startswith("stream_")]


def crash_after_one_commit(monkeypatch, run_stream):
    """Run a stream and fail it right after its next table commit, before Spark checkpoints the batch as complete."""
    create_text = HadoopFolder.create_text

    def commit_then_fail(*args):
        create_text(*args)
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(HadoopFolder, "create_text", commit_then_fail)
        run_stream()


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_rows_are_processed_exactly_once_across_restarts_and_crash(
    spark, tmp_path, monkeypatch, name
):
    tables = generate_edge_case_tables()
    data_dir = str(tmp_path / "data")
    home = StreamHome(str(tmp_path / "home"))
    original_conf = spark.conf.getAll
    if name == "stream_ph_alerts":
        tables["farm_readings"].sort(key=lambda row: (row[-1], row[0]))
    append_input_file(data_dir, "crop_ranges", tables["crop_ranges"])
    for batch_idx in range(3):
        for table in ("farm_readings", "weather_replies"):
            rows = tables[table]
            append_input_file(
                data_dir,
                table,
                rows[batch_idx * len(rows) // 3 : (batch_idx + 1) * len(rows) // 3],
            )
        if batch_idx == 1:
            crash_after_one_commit(
                monkeypatch, lambda: QUERIES[name](spark, data_dir, home)
            )
        else:
            result = QUERIES[name](spark, data_dir, home)
    assert_same_rows(result, run_sql(load_sql_spec(QUERIES[name]), data_dir))
    assert spark.conf.getAll == original_conf


def test_new_sample_files_are_ingested_exactly_once(spark, tmp_path, monkeypatch):
    landing_dir = tmp_path / "landing"
    home = StreamHome(str(tmp_path / "home"))
    landing_dir.mkdir()

    def ingest():
        launch_stream(
            spark, "samples", str(landing_dir), home, files_per_batch=1
        ).awaitTermination()

    (landing_dir / "a.csv").write_text(
        "\n".join([CSV_HEADER, *CSV_LINES]) + "\n", encoding="utf-8"
    )
    crash_after_one_commit(monkeypatch, ingest)
    (landing_dir / "b.csv").write_text(f"{CSV_HEADER}\n{CSV_LINES[0]}")
    (landing_dir / "c.csv").write_text(CSV_HEADER)
    ingest()
    report = build_ingest_report(
        *(read_table(spark, home.path(name)) for name in ("samples", "quarantine"))
    )
    assert [
        (name.rpartition("/")[2], *metrics) for name, *metrics in collect_sorted(report)
    ] == [
        ("a.csv", 8, 9, 6, pytest.approx(59.6 / 8)),
        ("b.csv", 1, 0, 1, 6.5),
    ]


def test_stream_with_trigger_interval_stays_active(spark, tmp_path):
    home = StreamHome(str(tmp_path / "home"), interval="100 milliseconds")
    append_input_file(tmp_path, "farm_readings", [reading(2)])
    query = launch_stream(spark, "status", str(tmp_path), home)
    try:
        query.processAllAvailable()
        append_input_file(
            tmp_path, "farm_readings", [reading(1), reading(3, label="okra")]
        )
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted(
        read_table(spark, home.path("status")), "label", "reading_id"
    ) == [("okra", 3), ("rice", 2)]


def test_long_running_stream_bounds_folder_count_and_deduplicates_rejects(
    spark, tmp_path
):
    home = StreamHome(str(tmp_path / "home"))
    for i in range(50):
        append_input_file(
            tmp_path,
            "farm_readings",
            [reading(i), reading(0), reading(100 + i % 2, ph=15.0)],
        )
    query = launch_stream(spark, "silver", str(tmp_path), home, files_per_batch=1)
    query.awaitTermination()
    assert query.lastProgress.stateOperators == []
    silver = Table(spark, home.path("silver"))
    folder_counts = [len(version.folders) for version in silver.history()]
    assert len(folder_counts) == 50 and max(
        folder_counts
    ) <= SEGMENTS_PER_MERGE + math.log2(50 / SEGMENTS_PER_MERGE)
    assert collect_sorted(silver.read(), "reading_id") == [(i,) for i in range(50)]
    rejected = collect_sorted(
        read_table(spark, home.path("quarantine")), "reading_id", "reason"
    )
    assert rejected == [(100, "ph_out_of_range"), (101, "ph_out_of_range")]
