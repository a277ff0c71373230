from collections import Counter
from datetime import timedelta

import pytest
from pyspark import StorageLevel

from tests.compare import assert_same_rows
from tests.rows import NOON, create_df, reading, collect_sorted
from tilth.operators.cleaning import clean_readings
from tilth.plans.dashboard.maps import sample_points
from tilth.plans.dashboard.pages import Dashboard, answer_page_loads, load_daily
from tilth.plans.layers.gold import daily_stats
from tilth.plans.upkeep.incremental import daily_table
from tilth.sources.services import WeatherService
from tilth.sources.table import Table

TODAY = NOON.date()
DAY = timedelta(days=1)


@pytest.fixture(scope="module")
def daily_path(spark, tmp_path_factory):
    rows = [
        reading(1, ts=NOON - DAY, temperature=20.0),
        reading(2, ts=NOON - DAY, temperature=20.0),
        reading(3, ts=NOON - DAY, temperature=20.7, label="Okra", lat=20.3),
        reading(4, ts=NOON),
        reading(5, ts=NOON + DAY),
    ]
    table = Table(spark, str(tmp_path_factory.mktemp("daily")))
    table.overwrite(
        daily_stats(clean_readings(create_df(spark, "farm_readings", rows)))
    )
    return table.path


@pytest.fixture
def dashboard(spark, daily_path):
    def echo_latitude(lat, lon):
        return {
            "has_key": True,
            "http_status": 200,
            "body": f'{{"main": {{"temp": {lat}}}}}',
        }

    with Dashboard(spark, daily_path, echo_latitude) as instance:
        yield instance
    assert instance.daily.storageLevel == StorageLevel.NONE


@pytest.mark.parametrize(
    ("day", "crop", "headline", "rows"),
    [
        (
            TODAY - DAY,
            "All",
            (
                "historical",
                pytest.approx(20.2),
                78.1,
                20.4,
                70.0,
                "Historical Record",
                None,
            ),
            2,
        ),
        (
            TODAY - DAY,
            "okra",
            ("historical", 20.3, 78.1, 20.7, 70.0, "Historical Record", None),
            1,
        ),
        (TODAY, "rice", ("live", 20.1, 78.1, 20.1, 0.0, "N/A", "ok"), 1),
        (TODAY, "okra", ("no_data", *[None] * 6), 0),
        (TODAY + DAY, "rice", ("forecast", *[None] * 6), 0),
    ],
)
def test_pages(dashboard, day, crop, headline, rows):
    page = dashboard.page(day, crop, TODAY)
    assert collect_sorted(page.headline) == [headline]
    assert page.chart_rows.count() == page.map_points.count() == rows


def test_page_reads_and_caches_only_its_date_partition(spark, daily_path, tmp_path):
    daily_table(spark, str(tmp_path)).overwrite(load_daily(spark, daily_path))
    (input_file,) = load_daily(spark, str(tmp_path), TODAY - DAY).inputFiles()
    assert f"date_part={TODAY - DAY}" in input_file
    with Dashboard(spark, str(tmp_path), WeatherService()) as dashboard:
        assert dashboard.page(TODAY - DAY, "All", TODAY).chart_rows.count() == 2
        # Corrupt the files so that a second read from disk would fail.
        for parquet_file in tmp_path.rglob("*.parquet"):
            parquet_file.write_text("broken")
        assert collect_sorted(
            dashboard.page(TODAY - DAY, "okra", TODAY).as_table(), "label", "temp"
        ) == [("okra", 20.7)]


def test_selectors(dashboard):
    assert dashboard.daily.storageLevel != StorageLevel.NONE
    assert [row.crop for row in dashboard.crop_choices().collect()] == [
        "All",
        "okra",
        "rice",
    ]
    mode_counts = Counter(
        row.mode for row in dashboard.timeline(TODAY).filter("crop = 'rice'").collect()
    )
    assert mode_counts == {"no_data": 9, "historical": 1, "live": 1, "forecast": 10}


def test_outlook_covers_future_timeline_dates(dashboard):
    okra_outlook = dashboard.outlook(TODAY).filter("crop = 'okra'")
    assert collect_sorted(okra_outlook) == [
        (TODAY + days_ahead * DAY, "okra", 1, 20.7, 70.0) for days_ahead in range(1, 11)
    ]


def test_live_view_works_without_weather_api_key(spark, daily_path):
    page = Dashboard(spark, daily_path, WeatherService("https://weather.invalid")).page(
        TODAY, "All", TODAY
    )
    assert collect_sorted(page.headline, "mode", "temp", "conditions") == [
        ("live", 0.0, "N/A")
    ]
    assert page.headline.first().weather_status == "Key Missing"


def test_missing_daily_table_is_logged_and_treated_as_empty(spark, tmp_path, caplog):
    requests = create_df(
        spark,
        "view_requests",
        [(1, NOON, TODAY, "All", None), (2, NOON, TODAY + DAY, "All", None)],
    )
    daily = load_daily(spark, str(tmp_path / "none"))
    responses = answer_page_loads(
        requests, daily, create_df(spark, "weather_replies", [])
    )
    assert collect_sorted(responses, "request_id", "mode") == [
        (1, "no_data"),
        (2, "forecast"),
    ]
    assert "no daily table" in caplog.text


def test_corrupt_daily_table_raises(spark, tmp_path):
    (tmp_path / "part-0.parquet").write_text("made-up damage")
    with pytest.raises(Exception, match="FOOTER"):
        load_daily(spark, str(tmp_path)).collect()


def test_map_sample_is_deterministic_uniform_and_weighted(spark):
    days = range(300)
    rows = [
        reading(farm, farm_id=f"FARM_{farm}", ts=NOON + day * DAY)
        for farm in range(25)
        for day in days
    ]
    rows += rows[: len(days)] * 5 + [
        reading(farm, farm_id=f"FARM_{farm}", label="okra") for farm in range(4)
    ]
    readings = create_df(spark, "farm_readings", rows)
    sample = sample_points(readings)
    assert_same_rows(sample, sample_points(readings.repartition(7)))
    assert collect_sorted(sample) != collect_sorted(sample_points(readings, seed=1))
    group_sizes = (
        sample.groupBy("date", "label", "weight").count().drop("date").distinct()
    )
    assert collect_sorted(group_sizes) == [("okra", 1.0, 4), ("rice", 2.5, 10)]
    samples_per_farm = Counter(
        row.farm_id for row in sample.filter("label = 'rice'").collect()
    )
    assert list(samples_per_farm.values()) == pytest.approx(
        [len(days) * 10 / 25] * 25, rel=0.3
    )
