from collections import Counter

import pytest
from pyspark.sql.functions import greatest, lit, sin, xxhash64

from tests.rows import NAN, NOON, create_df, reading, collect_sorted
from tests.work import measured_work
from tilth.columns import CLIMATE_COLUMNS
from tilth.operators.cleaning import clean_readings, get_rejected_readings
from tilth.plans.layers.gold import current_status, daily_stats
from tilth.plans.quality.layers import (
    ReconciliationError,
    bronze_inspect,
    check_layers,
    reconcile,
)
from tilth.plans.quality.readings import deduplicate_readings
from tilth.sources.inputs import load
from tilth.sources.table import Table


def test_check_layers_continues_past_missing_or_corrupt_layers(spark, tmp_path):
    paths = {
        name: str(tmp_path / name)
        for name in ("damaged", "empty", "gone", "good", "unlabelled")
    }
    labels_df = create_df(
        spark, "label string", [("b",), ("b",), (None,), ("",), ("a",)]
    )
    tables = {
        "damaged": labels_df,
        "empty": labels_df.limit(0),
        "good": labels_df,
        "unlabelled": spark.range(1),
    }
    for name, df in tables.items():
        Table(spark, paths[name]).overwrite(df)
    for file in (tmp_path / "damaged").rglob("*.parquet"):
        file.write_text("made-up damage")
    assert collect_sorted(check_layers(spark, paths, crops=3)) == [
        ("damaged", 0, "error", None, None, None),
        ("empty", 0, "ok", 0, None, None),
        ("gone", 0, "missing", None, None, None),
        ("good", 1, "ok", 5, "b", 2),
        ("good", 2, "ok", 5, "", 1),
        ("good", 3, "ok", 5, "a", 1),
        ("unlabelled", 0, "error", None, None, None),
    ]


@pytest.mark.parametrize("short", ["bronze", "rejected", "silver", "daily", "status"])
def test_reconciliation_fails_when_any_table_is_missing_rows(spark, short):
    bronze_df = create_df(
        spark,
        "farm_readings",
        [reading(1), reading(2, label=None), reading(3, label=None, ph=None)],
    )
    silver_df = clean_readings(bronze_df)
    tables = {
        "bronze": bronze_df,
        "rejected": get_rejected_readings(bronze_df),
        "silver": silver_df,
        "daily": daily_stats(silver_df),
        "status": current_status(silver_df),
    }
    with pytest.raises(ReconciliationError, match="1 crops"):
        reconcile(**tables | {short: tables[short].filter("label IS NOT NULL")})


def test_bronze_inspect_returns_ten_source_rows(spark, awkward_dir):
    preview_df = bronze_inspect(spark, awkward_dir)
    source_counts = Counter(
        collect_sorted(
            load(spark, awkward_dir, "farm_readings").fillna(0), *preview_df.columns[1:]
        )
    )
    rows = collect_sorted(preview_df.fillna(0))
    assert [row[0] for row in rows] == [source_counts.total()] * 10
    assert Counter(row[1:] for row in rows) <= source_counts


def test_deduplication_compares_values_including_null_nan_and_negative_zero(spark):
    null_row = {"reading_id": 1, "received_at": NOON}
    nan_row = reading(3, ph=NAN, lat=-0.0)
    rows = [
        null_row,
        null_row,
        null_row | {"reading_id": 2},
        nan_row,
        nan_row | {"reading_id": 4, "lat": 0.0, "received_at": NOON},
    ]
    # Hash functions skip nulls, so these two distinct readings cause a hash collision.
    rows += [reading(5, ts=NOON, n=None, p=1), reading(6, ts=NOON, n=1, p=None)]
    rows += [
        reading(7, ts=NOON, label="", lat=-0.0),
        reading(8, ts=NOON, label=None, lat=-0.0),
    ]
    deduplicated_df = deduplicate_readings(create_df(spark, "farm_readings", rows))
    actual = collect_sorted(deduplicated_df, "reading_id", "copies", "ids", "lat")
    assert [row[:3] for row in actual] == [
        (1, 3, 2),
        (4, 2, 2),
        *((reading_id, 1, 1) for reading_id in range(5, 9)),
    ]
    assert str(actual[1][3]) == str(actual[-1][3]) == "0.0"
    empty_df = create_df(spark, "farm_readings", [])
    assert deduplicated_df.dtypes == [
        *empty_df.dtypes,
        ("copies", "bigint"),
        ("ids", "bigint"),
    ]
    assert deduplicate_readings(empty_df).isEmpty()


@pytest.mark.usefixtures("like_a_cluster")
def test_deduplication_avoids_full_shuffle_of_unique_rows_and_hot_key_duplicates(spark):
    ids_df = spark.range(20_000, numPartitions=4).select(
        greatest("id", lit(3999)).alias("reading_id")
    )
    columns = {
        name: lit(value) for name, value in reading(0).items() if name != "reading_id"
    }
    columns |= {
        name: sin(xxhash64("reading_id", lit(name)))
        for name in (*CLIMATE_COLUMNS, "ph", "lat", "lon")
    }
    readings_df = ids_df.withColumns(columns)
    with measured_work(spark) as baseline_metrics:
        readings_df.repartition(8).toArrow()
    with measured_work(spark) as metrics:
        deduplicated_rows = deduplicate_readings(readings_df).collect()
    assert Counter((row.copies, row.ids) for row in deduplicated_rows) == {
        (4000, 1): 1,
        (1, 1): 16_000,
    }
    assert metrics["shuffled_bytes"] < baseline_metrics["shuffled_bytes"] / 2
