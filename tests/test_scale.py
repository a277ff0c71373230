"""Tests for query plan properties that determine whether jobs scale to large, skewed data."""

import io
import re
from contextlib import redirect_stdout

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, spark_partition_id, when

from tests.conftest import configured
from tilth.operators.cleaning import clean_readings
from tilth.operators.joins import broadcast_if_small, lookup_join, selective_semi_join
from tilth.operators.ordered import add_running_aggregates
from tilth.plans.agronomy.guide import nutrient_shortfall_ranking
from tilth.plans.dashboard.maps import map_points
from tilth.plans.layers.gold import current_status, daily_stats
from tilth.plans.upkeep.corrections import build_corrected_readings
from tilth.plans.weather.live import with_live_weather
from tilth.plans.weather.replies import filter_temperature_replies
from tilth.sources.inputs import load


def get_query_plan(df) -> str:
    untruncated_metadata = configured(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    with untruncated_metadata, redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def skewed_df(spark):
    """Return a DataFrame in which a third of the rows share the same (null) key."""
    return spark.range(60_000, numPartitions=12).withColumn(
        "key", when(col("id") % 3 > 0, col("id") % 1000)
    )


def test_cleaning_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, small_dir
):
    plan = get_query_plan(
        daily_stats(clean_readings(load(spark, small_dir, "farm_readings"), "ts"))
    )
    pushed_filters, read_schema = re.search(
        r"PushedFilters: \[(.*)\], ReadSchema: (.*)", plan
    ).groups()
    assert {"IsNotNull(n)", "IsNotNull(ts)", "LessThanOrEqual(ph,14.0)"} <= set(
        pushed_filters.split(", ")
    )
    assert "rainfall" not in read_schema and "received_at" not in read_schema


@pytest.mark.parametrize("summarise", [daily_stats, current_status])
def test_gold_reduces_rows_before_its_only_shuffle(spark, small_dir, summarise):
    _, map_side_plan = get_query_plan(
        summarise(clean_readings(load(spark, small_dir, "farm_readings")))
    ).split("Exchange")
    assert "partial" in map_side_plan.lower()


def test_ranking_applies_window_group_limit_before_shuffle(spark, small_dir):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        get_query_plan(nutrient_shortfall_ranking(spark, small_dir)),
    )


def test_map_points_uses_no_python_udfs(spark, small_dir):
    assert not re.search(
        "Python|Arrow|Pandas", get_query_plan(map_points(spark, small_dir))
    )


def test_response_body_is_validated_once(spark, small_dir):
    assert (
        get_query_plan(
            filter_temperature_replies(load(spark, small_dir, "weather_replies"))
        ).count("from_json")
        == 1
    )


def test_lookup_join_against_own_aggregate_uses_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with configured(spark, skew_join_conf):
        df = skewed_df(spark)
        joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
        result_df = joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
        assert len(result_df.collect()) == 1001
        assert "skew=true" in get_query_plan(result_df)


@pytest.mark.usefixtures("like_a_cluster")
def test_running_aggregates_split_hot_key_across_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "48"}):
        result_df = add_running_aggregates(
            skewed_df(spark), ["key"], ["id"], sums=["id"]
        )
        partition_stats = (
            result_df.groupBy(spark_partition_id())
            .agg(count("*"), F.max("id_before"))
            .collect()
        )
    assert max(row[1] for row in partition_stats) < 2 * 60_000 / 48


@pytest.mark.parametrize(
    ("threshold", "is_broadcast"), [("1MB", True), ("1k", False), ("-1", False)]
)
def test_derived_table_is_broadcast_only_below_threshold(
    spark, threshold, is_broadcast
):
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        df = skewed_df(spark)
        joined_df = lookup_join(
            df, broadcast_if_small(df.groupBy("key").count()), ["key"]
        )
        assert ("BroadcastHashJoin" in get_query_plan(joined_df)) == is_broadcast
        assert joined_df.where("count = 20000").count() == 20_000


@pytest.mark.usefixtures("like_a_cluster")
def test_corrections_preaggregate_duplicates_before_shuffle(spark, awkward_dir):
    readings_df = load(spark, awkward_dir, "farm_readings")
    fixes_df = load(spark, awkward_dir, "reading_fixes")
    stages = get_query_plan(build_corrected_readings(readings_df, fixes_df)).split(
        "Exchange"
    )
    assert "partial_count" in next(
        stage for stage in stages if "farm_readings" in stage
    )


@pytest.mark.usefixtures("like_a_cluster")
def test_selective_semi_join_filters_before_shuffle_when_keys_exceed_broadcast_threshold(
    spark,
):
    keys_df = spark.range(0, 1000, 100).select(
        nullif("id", lit(0)).cast("int").alias("key")
    )
    matched_df = selective_semi_join(skewed_df(spark), keys_df, ["key"])
    assert "BroadcastHashJoin" in get_query_plan(matched_df).split("Exchange")[1]
    assert dict(matched_df.groupBy("key").count().collect()) == {
        None: 20_000
    } | dict.fromkeys(range(100, 1000, 100), 40)


def test_service_calls_are_distributed_across_tasks_for_small_input(spark):
    def echo_partition_id(lat, lon):
        body = f'{{"main": {{"temp": {TaskContext.get().partitionId()}}}}}'
        return {"has_key": True, "http_status": 200, "body": body}

    locations_df = spark.range(1, 61).selectExpr(
        "DOUBLE(id) AS lat", "DOUBLE(id) AS lon"
    )
    assert {
        row.temp
        for row in with_live_weather(
            locations_df, echo_partition_id, tasks=3, threads=1
        ).collect()
    } == {0, 1, 2}
