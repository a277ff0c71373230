from pathlib import Path

import pytest

from tests.compare import assert_same_rows
from tests.rows import CSV_HEADER
from tilth.catalog import QUERIES
from tilth.cli import main
from tilth.plans.layers.refresh import Lake
from tilth.sources.inputs import input_path, load
from tilth.sources.table import read_table


@pytest.fixture
def tilth(spark, capsys, monkeypatch):
    monkeypatch.setattr("tilth.cli.start_session", lambda: spark)

    def run_cli(*arguments):
        main([str(argument) for argument in arguments])
        return capsys.readouterr().out

    return run_cli


def test_end_to_end_from_csv_to_dashboard_and_advice(tilth, tmp_path):
    csv_path = tmp_path / "samples.csv"
    csv_path.write_text(
        f"{CSV_HEADER}\n90,42,43,20.5,80,4.5,200,Rice\n1,2,3,4,5,99,7,okra\nbroken\n"
    )
    bronze = tmp_path / "bronze"
    silver = tmp_path / "silver"
    gold = tmp_path / "gold"
    output = tilth(
        "bronze",
        csv_path,
        bronze,
        tmp_path / "quarantine",
        "--farms",
        2,
        "--run-time",
        "2025-07-15T06:00",
    )
    assert output == "bronze: 4 rows, 1 lines set aside\n"
    output = tilth("silver", bronze, silver, "--quarantine", tmp_path / "rejects")
    assert output == "silver: 2 rows\nquarantine: 2 rows\n"
    assert (
        tilth("gold", silver, gold)
        == "farm_daily_stats: 2 rows\nfarm_current_status: 2 rows\n"
    )
    assert tilth("reload", bronze, bronze, "okra") == "bronze: 2 rows reloaded\n"
    assert tilth("rebuild", tmp_path, "--layers", "silver") == "silver: 2 rows\n"
    assert len(tilth("history", silver).splitlines()) == 2
    assert "missing" in tilth("check", f"SILVER={silver}", f"OTHER={tmp_path / 'none'}")
    assert "|India |2 " in tilth("examine", gold / "farm_current_status", "regions")
    page = tilth(
        "view",
        gold / "farm_daily_stats",
        "--date",
        "2025-07-15",
        "--today",
        "2025-07-16",
    )
    assert "Historical Record" in page
    advice = tilth("ask", silver, "FARM_1")
    assert "Key Missing" in advice and "Spread lime" in advice
    assert "Spread lime" in tilth("consult", gold / "farm_current_status", "FARM_1")
    assert (
        tilth("load", csv_path, tmp_path / "typed", tmp_path / "untyped")
        == "bad_shape: 1 lines\nok: 2 lines\n"
    )


def test_jobs_on_input_tables(spark, tilth, small_dir, tmp_path):
    readings = input_path(small_dir, "farm_readings")
    samples = input_path(small_dir, "crop_samples")
    tilth(
        "run",
        "farm_freshness",
        small_dir,
        "--today",
        "1999-01-01",
        "--output",
        tmp_path / "fresh",
    )
    assert {
        row.state for row in read_table(spark, str(tmp_path / "fresh")).collect()
    } == {"never"}
    merge_outputs = [
        tilth("merge", readings, tmp_path / "daily", tmp_path / "status")
        for _ in range(2)
    ]
    assert merge_outputs == ["daily table: version 0, status table: version 0\n"] * 2
    tilth("stream", "status", small_dir, tmp_path / "stream")
    assert (
        read_table(spark, f"{tmp_path}/stream/status").count()
        == read_table(spark, f"{tmp_path}/status").count()
    )
    assert "accuracy: 0." in tilth("train", samples, tmp_path / "model")
    assert "predicted_label" in tilth("score", samples, tmp_path / "model")
    assert "Key Missing" in tilth("weather", input_path(small_dir, "farms"))
    requests = input_path(small_dir, "advice_requests")
    replies = input_path(small_dir, "weather_replies")
    assert "SOIL PH" in tilth(
        "advise", requests, readings, replies, "--model", "builtins:str.upper"
    )


def test_table_maintenance_commands(spark, tilth, small_dir, tmp_path):
    farms = input_path(small_dir, "farms")
    forms = input_path(small_dir, "farm_forms")
    registry = tmp_path / "registry"
    assert tilth("publish", farms, registry).startswith("version 0: ")
    assert "updated" in tilth("register", forms, registry, tmp_path / "refused")
    assert "changed" in tilth(
        "diff", registry, 0, 1, "--keys", "farm_id", "--columns", "updated_on"
    )
    assert tilth("compact", registry).startswith("version 2: ")
    assert tilth("examine", registry, "files").count(".parquet") == 1
    assert len(tilth("unused", registry, "--keep", 1).splitlines()) == 2

    readings = input_path(small_dir, "farm_readings")
    fixes = input_path(small_dir, "reading_fixes")
    assert (
        tilth("correct", fixes, readings, tmp_path / "silver") == "silver: version 1\n"
    )
    tilth("merge", readings, tmp_path / "daily", tmp_path / "status")
    assert "updated" in tilth("restate", fixes, readings, tmp_path / "daily")


def test_incremental_updates_to_layer_tables_match_full_rebuild(
    spark, tilth, small_dir, tmp_path
):
    readings = load(spark, small_dir, "farm_readings")
    lake = Lake(f"{tmp_path}/early")
    deletes = load(spark, small_dir, "reading_fixes").filter("fix_kind = 'delete'")
    inputs = {
        "early": readings.filter("reading_id % 3 > 0"),
        "all": readings,
        "remaining": readings.join(deletes, "reading_id", "left_anti"),
    }
    for name, df in inputs.items():
        rebuilt_lake = Lake(f"{tmp_path}/{name}")
        df.write.parquet(rebuilt_lake.bronze)
        tilth("silver", rebuilt_lake.bronze, rebuilt_lake.silver, "--reported-places")
        tilth("gold", rebuilt_lake.silver, rebuilt_lake.gold)
    late_path = f"{tmp_path}/late"
    fixes_path = f"{tmp_path}/fixes"
    bronze_path = input_path(small_dir, "farm_readings")
    readings.filter("reading_id % 3 = 0").write.parquet(late_path)
    deletes.write.parquet(fixes_path)

    def assert_matches_rebuild(name, *paths):
        for path in paths:
            assert_same_rows(
                read_table(spark, path),
                read_table(spark, path.replace(lake.root, f"{tmp_path}/{name}")),
            )

    tilth("merge", late_path, lake.daily, lake.status, "--silver", lake.silver)
    assert_matches_rebuild("all", lake.silver, lake.daily, lake.status)
    tilth("correct", fixes_path, bronze_path, lake.silver)
    tilth("restate", fixes_path, bronze_path, lake.daily)
    assert_matches_rebuild("remaining", lake.silver, lake.daily)
    assert ".parquet" in tilth("examine", lake.daily, "files")
    tilth("export", lake.daily, tmp_path / "export")
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/export"), read_table(spark, lake.daily)
    )


def test_nightly_run_updates_all_layers(tilth, small_dir, tmp_path):
    lake = Lake(str(tmp_path))
    readings = input_path(small_dir, "farm_readings")
    tilth("publish", readings, lake.bronze)
    tilth("rebuild", lake.root, "--layers", "silver", "gold")
    output = tilth(
        "nightly",
        lake.root,
        readings,
        input_path(small_dir, "reading_fixes"),
        "--assigned-places",
    )
    assert (
        output
        == "silver: version 1\nfarm_daily_stats: version 1\nfarm_current_status: version 1\n"
    )


def test_publish_infers_csv_schema(spark, tilth, tmp_path):
    (tmp_path / "samples.csv").write_text('N,ph,label\n90,6.5,"okra ""tall"", wet"\n')
    tilth("publish", tmp_path / "samples.csv", tmp_path / "table")
    df = read_table(spark, str(tmp_path / "table"))
    assert df.dtypes == [("N", "int"), ("ph", "double"), ("label", "string")]
    assert df.collect() == [(90, 6.5, 'okra "tall", wet')]


def test_help_lists_every_job(tilth, capsys):
    with pytest.raises(SystemExit):
        tilth("run", "--help")
    assert set(QUERIES) <= set(capsys.readouterr().out.split())


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in readme] == []
