"""Tests for the pipeline from sample files to gold, using synthetic CSV lines, some deliberately malformed."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import lit, to_date

from tests.awkward import CSV_LINES
from tests.compare import assert_same_rows
from tests.conftest import configured
from tests.rows import (
    CSV_HEADER,
    NOON,
    create_df,
    reading,
    collect_sorted,
    write_inputs,
)
from tests.work import measured_work
from tilth.plans.layers.bronze import reload_crops
from tilth.plans.layers.gold import (
    DAILY_TABLE,
    STATUS_TABLE,
    current_status,
    publish_gold,
    run_gold,
)
from tilth.plans.layers.refresh import Lake, refresh
from tilth.plans.layers.repaired import silver_repaired
from tilth.plans.layers.silver import run_silver, silver_enrich, silver_table, to_silver
from tilth.sources.inputs import load
from tilth.sources.table import (
    SchemaMismatchError,
    Table,
    TableNotFoundError,
    read_table,
)

RUN_TIME = datetime(2025, 7, 15, 0, 1)
RICE = "90,42,43,20.5,80.0,6.5,200.0,Rice"


def write_files(directory, *files):
    directory.mkdir()
    for i, lines in enumerate(files):
        (directory / f"samples {i}.csv").write_text(
            "\n".join([CSV_HEADER, *lines]) + "\n", encoding="utf-8"
        )
    return str(directory)


def build_lake(spark, root, files, layers=("bronze",), farms=3):
    root.mkdir(exist_ok=True)
    lake = Lake(str(root / "lake"))
    source_dir = write_files(root / "files", *files)
    return lake, refresh(
        spark, lake, layers, sample_files=source_dir, run_time=RUN_TIME, farms=farms
    )


def test_malformed_lines_are_quarantined_and_counted(spark, tmp_path):
    lake, row_counts = build_lake(spark, tmp_path, [CSV_LINES])
    assert row_counts == {"bronze": 8 * 3, "quarantine": 9}
    reasons = ["bad_number"] * 5 + ["bad_shape"] * 4
    expected = list(zip(range(10, 19), CSV_LINES[8:], reasons, strict=True))
    assert (
        collect_sorted(
            read_table(spark, lake.quarantine), "line_no", "line_text", "reason"
        )
        == expected
    )


def test_bronze_maps_reordered_columns_by_header(spark, tmp_path):
    (tmp_path / "in").mkdir()
    reordered_header = 'Label,K,P,N,humidity,"temperature", ph,rainfall'
    (tmp_path / "in/a.csv").write_text(reordered_header + "\nrice,3,2,1,80,20,6,9" * 40)
    (tmp_path / "in/b.csv").write_text("some,other,words\n1,2,3,20,80,6,9,rice")
    lake = Lake(str(tmp_path / "lake"))
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        refresh(
            spark,
            lake,
            ["bronze"],
            sample_files=str(tmp_path / "in"),
            run_time=RUN_TIME,
            farms=1,
        )
    bronze_df = read_table(spark, lake.bronze).where(
        "temperature < 22 AND humidity > 77"
    )
    assert (
        collect_sorted(bronze_df, "n", "p", "k", "ph", "rainfall", "label")
        == [(1, 2, 3, 6.0, 9.0, "rice")] * 41
    )


def test_repair_quarantines_dropped_rows_with_reason(spark, tmp_path):
    rows = [
        reading(1),
        reading(1),
        reading(2, ts=reading(1)["ts"]),
        reading(3, p=999),
        *[reading(4, ph=None)] * 2,
    ]
    repaired_df = silver_repaired(
        spark, write_inputs(tmp_path, farm_readings=rows), str(tmp_path)
    )
    assert collect_sorted(repaired_df, "reading_id") == [(1,)]
    quarantined = collect_sorted(
        read_table(spark, f"{tmp_path}/quarantine"), "reading_id", "reason", "rows"
    )
    assert quarantined == [
        (1, "resent", 1),
        (2, "resent", 1),
        (3, "implausible_p", 1),
        (4, "missing_ph", 2),
    ]


def test_bronze_replicates_samples_per_farm_with_independent_noise(spark, tmp_path):
    lake, _ = build_lake(spark, tmp_path, [[RICE, RICE, "1,,3,,,,,"]], farms=500)
    bronze_df = read_table(spark, lake.bronze)
    expected = [
        (farm, f"FARM_{farm}", RUN_TIME - timedelta(minutes=farm))
        for farm in range(500)
        for _ in range(3)
    ]
    assert collect_sorted(bronze_df, "multiplier_id", "farm_id", "ts") == expected
    assert collect_sorted(
        bronze_df.where("n = 1")
        .select("p", "temperature", "humidity", "label")
        .distinct()
    ) == [(None,) * 4]

    rice_pdf = bronze_df.where("label = 'Rice'").toPandas()
    for column, base_value, amplitude in [
        ("temperature", 20.5, 1),
        ("humidity", 80.0, 2.5),
    ]:
        noise = rice_pdf[column] - base_value
        assert rice_pdf[column].equals(rice_pdf[column].round(2))
        assert 0.95 * amplitude < noise.abs().max() <= amplitude
        assert noise.std() == pytest.approx(amplitude / 3**0.5, rel=0.1)
    assert abs(rice_pdf.temperature.corr(rice_pdf.humidity)) < 0.1
    assert rice_pdf.groupby("farm_id").temperature.nunique().mean() > 1.95


def test_bronze_is_independent_of_input_file_layout(spark, tmp_path):
    single_file_lake, _ = build_lake(spark, tmp_path / "a", [CSV_LINES])
    multi_file_lake, _ = build_lake(
        spark, tmp_path / "b", [CSV_LINES[:0:-1], CSV_LINES[:1]]
    )
    assert_same_rows(
        read_table(spark, single_file_lake.bronze),
        read_table(spark, multi_file_lake.bronze),
    )


def test_refresh_builds_all_layers_and_is_idempotent(spark, tmp_path):
    lines = [
        RICE,
        "10,42,43,20.5,80.0,7.5,200.0, rice ",
        "1,2,3,4,5,14.1,7,rice",
        "1,2,3,,,6,7,",
    ]
    lake, row_counts = build_lake(
        spark, tmp_path, [lines], ["bronze", "silver", "gold"]
    )
    assert row_counts == {
        "bronze": 12,
        "quarantine": 0,
        "silver": 9,
        DAILY_TABLE: 6,
        STATUS_TABLE: 6,
    }
    daily_df = read_table(spark, lake.daily)
    status_df = read_table(spark, lake.status)
    assert collect_sorted(
        daily_df.where("label = 'rice'"), "farm_id", "region", "date", "avg_n", "avg_ph"
    ) == [
        ("FARM_0", "India", date(2025, 7, 15), 50.0, 7.0),
        ("FARM_1", "India", date(2025, 7, 15), 50.0, 7.0),
        ("FARM_2", "India", date(2025, 7, 14), 50.0, 7.0),
    ]
    assert (
        refresh(
            spark,
            lake,
            sample_files=str(tmp_path / "files"),
            run_time=RUN_TIME,
            farms=3,
        )
        == row_counts
    )
    assert_same_rows(read_table(spark, lake.daily), daily_df)
    assert_same_rows(read_table(spark, lake.status), status_df)


def test_bronze_and_silver_raise_on_schema_mismatch(spark, tmp_path):
    lake = Lake(str(tmp_path / "lake"))
    Table(spark, lake.bronze).overwrite(create_df(spark, "farm_readings", [reading(1)]))
    Table(spark, lake.silver).overwrite(spark.range(1))
    with pytest.raises(SchemaMismatchError):
        build_lake(spark, tmp_path, [[RICE]])
    with pytest.raises(SchemaMismatchError):
        refresh(spark, lake, ["silver"])


def test_reload_crops_reads_and_replaces_only_selected_crops(spark, tmp_path):
    target_lake, _ = build_lake(
        spark, tmp_path / "old", [[RICE, "1,2,3,4,5,6,7,okra"]], farms=1
    )
    source_lake, _ = build_lake(
        spark, tmp_path / "new", [[RICE, RICE, "9,2,3,4,5,6,7,okra"]], farms=1
    )
    # Corrupt the other crop's partition to verify that the reload never reads it.
    for file in tmp_path.glob("new/**/label_part=okra/*.parquet"):
        file.write_text("broken")
    reload_crops(spark, source_lake.bronze, target_lake.bronze, ["Rice"])
    assert collect_sorted(read_table(spark, target_lake.bronze), "label", "n") == [
        ("Rice", 90),
        ("Rice", 90),
        ("okra", 1),
    ]


def test_silver_accepts_legacy_column_names(spark, tmp_path):
    bronze_df = create_df(spark, "farm_readings", [reading(1)])
    bronze_df.withColumnsRenamed(
        {"n": "N", "p": "P", "k": "K", "ts": "timestamp"}
    ).write.parquet(str(tmp_path / "bronze"))
    assert (
        run_silver(
            spark, str(tmp_path / "bronze"), str(tmp_path / "silver")
        ).rows_written
        == 1
    )
    assert (
        read_table(spark, str(tmp_path / "silver")).columns
        == to_silver(bronze_df).columns
    )


def test_gold_accepts_legacy_timestamp_column_name(spark, tmp_path):
    lake = Lake(str(tmp_path))
    silver_df = to_silver(create_df(spark, "farm_readings", [reading(2), reading(1)]))
    silver_df.withColumnRenamed("ts", "timestamp").write.parquet(lake.silver)
    run_gold(spark, lake.silver, lake.gold)
    assert_same_rows(read_table(spark, lake.status), silver_df.where("reading_id = 2"))


def test_silver_assigns_one_location_per_farm_and_preserves_other_columns(
    spark, awkward_dir
):
    silver_df = silver_enrich(spark, awkward_dir)
    geo_cols = ["region", "lat", "lon"]
    assert_same_rows(
        silver_df.drop(*geo_cols),
        to_silver(load(spark, awkward_dir, "farm_readings")).drop(*geo_cols),
    )
    farms, regions, lats, lons = zip(
        *collect_sorted(silver_df.select("farm_id", *geo_cols).distinct()), strict=True
    )
    assert None in farms and len(set(farms)) == len(set(lats)) == len(set(lons)) == len(
        farms
    )
    assert set(regions) == {"India"}
    assert all(abs(lat - 20.59) <= 2 for lat in lats) and all(
        abs(lon - 78.96) <= 2 for lon in lons
    )


def test_gold_reads_one_silver_snapshot_and_resumes_after_interruption(spark, tmp_path):
    lake = Lake(str(tmp_path))
    table = silver_table(spark, lake.silver)
    silver_df = to_silver(create_df(spark, "farm_readings", [reading(1)]))
    table.overwrite(silver_df)
    next(publish_gold(spark, lake.silver, lake.gold))
    with pytest.raises(TableNotFoundError):
        read_table(spark, lake.status)
    assert [
        version.number for version in run_gold(spark, lake.silver, lake.gold).values()
    ] == [0, 0]

    job = publish_gold(spark, lake.silver, lake.gold, force=True)
    next(job)
    table.overwrite(silver_df.withColumn("ph", lit(1.0)))
    next(job)
    assert read_table(spark, lake.status).first().ph == 6.5
    run_gold(spark, lake.silver, lake.gold)
    assert (
        read_table(spark, lake.status).first().ph
        == read_table(spark, lake.daily).first().avg_ph
        == 1.0
    )


@pytest.mark.parametrize("layer", ["silver", "gold"])
def test_silver_and_gold_avoid_full_sort(spark, tmp_path, layer):
    lines = [f"{n},42,43,20.5,80.0,6.5,200.0,rice" for n in range(2000)]
    lake, _ = build_lake(spark, tmp_path, [lines], ["bronze", "silver"], farms=20)
    single_task_conf = {
        "spark.sql.maxConcurrentOutputFileWriters": "0",
        "spark.sql.files.minPartitionNum": "1",
    }
    with configured(spark, single_task_conf), measured_work(
        spark, sort_rows=1000
    ) as metrics:
        row_counts = refresh(spark, lake, [layer])
    assert set(row_counts.values()) == {40_000 if layer == "silver" else 20}
    assert metrics["spilled_bytes"] == 0


@pytest.mark.parametrize("without", [[], ["reading_id"]])
def test_published_status_matches_full_sort_on_ties_and_nulls(
    spark, like_a_cluster, tmp_path, without
):
    rows = [
        *[
            reading(1, ts=NOON, n=9),
            reading(2, ts=NOON, n=9, p=1),
            reading(3, ts=NOON, n=None),
            reading(4, ts=None),
        ],
        *[
            reading(5, label=None, ts=None, n=None),
            reading(6, label=None, ts=None, n=None, k=1),
        ]
        * 2,
        *[reading(7, farm_id=None, n=99), reading(8, farm_id=None, n=-1)],
    ]
    lake = Lake(str(tmp_path))
    silver_df = create_df(spark, "farm_readings", rows).drop(*without)
    silver_df = silver_df.withColumn("date", to_date("ts"))
    silver_table(spark, lake.silver).overwrite(silver_df)
    run_gold(spark, lake.silver, lake.gold)
    assert_same_rows(read_table(spark, lake.status), current_status(silver_df))
