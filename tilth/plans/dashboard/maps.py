"""Map datasets: one point per daily row, or a sample or grid aggregate when there are too many points to render."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    explode,
    least,
    lit,
    lower,
    struct,
    try_element_at,
    xxhash64,
)

from tilth.columns import CELL_KEY, DAILY_KEY, PLOT_KEY
from tilth.functions.geo import grid_cell_columns, is_valid_coordinate
from tilth.functions.text import render
from tilth.operators.cleaning import clean_readings
from tilth.operators.ranking import READING_ORDER, get_top_n_per_key
from tilth.plans.layers.gold import current_status, daily_stats, map_position
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint

# RGB fill colours for map points.
CROP_COLORS = {"rice": [255, 99, 71], "maize": [255, 215, 0], "chickpea": [50, 205, 50]}
DEFAULT_COLOR = [200, 200, 200]
TOOLTIP_TEMPLATE = "Crop: {label}\nFarm: {farm_id}"

GRID_RESOLUTIONS = (1, 4, 16)
SAMPLE_SIZE = 10


def crop_color(label_col: str) -> Column:
    color_map = create_map(
        *(lit(item) for entry in CROP_COLORS.items() for item in entry)
    )
    return coalesce(try_element_at(color_map, lower(label_col)), lit(DEFAULT_COLOR))


def build_map_points(daily_df: DataFrame) -> DataFrame:
    """Build ``position`` ([lon, lat]), ``color`` and ``tooltip`` for each daily row with a date and coordinates."""
    return daily_df.dropna(subset=["date", "lat", "lon"]).select(
        *DAILY_KEY,
        array("lon", "lat").alias("position"),
        crop_color("label").alias("color"),
        render(TOOLTIP_TEMPLATE).alias("tooltip"),
    )


def sample_points(
    readings_df: DataFrame, size: int = SAMPLE_SIZE, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``size`` farms per date and crop. ``weight`` is the number of farms each row represents."""
    group_keys = ["date", "label"]
    farms_df = checkpoint(
        clean_readings(readings_df, *PLOT_KEY, "ts", "lat", "lon")
        .groupBy(*group_keys, "farm_id")
        .agg(*map_position())
    )
    sampled_df = get_top_n_per_key(
        farms_df,
        group_keys,
        [xxhash64(lit(seed), *group_keys, "farm_id"), "farm_id"],
        size,
    )
    weights_df = farms_df.groupBy(*group_keys).agg(
        (count("*") / least(count("*"), lit(size))).alias("weight")
    )
    return sampled_df.join(weights_df, group_keys).drop("place")


def aggregate_grid_cells(
    status_df: DataFrame, resolutions: Sequence[int] = GRID_RESOLUTIONS
) -> DataFrame:
    """Compute plot and farm counts, mean pH and the most common crop per grid resolution and cell."""
    cell_keys = ["cells_per_degree", *CELL_KEY]
    plot_cells_df = (
        checkpoint(
            status_df.filter(is_valid_coordinate()).select(
                *PLOT_KEY, "ph", "lat", "lon"
            )
        )
        .withColumn("cells_per_degree", explode(lit(list(resolutions))))
        .withColumns(grid_cell_columns(col("cells_per_degree")))
    )
    cell_metrics_df = plot_cells_df.groupBy(*cell_keys).agg(
        count("*").alias("points"),
        count_distinct("farm_id").alias("farms"),
        avg("ph").alias("avg_ph"),
    )
    crop_counts_df = plot_cells_df.groupBy(*cell_keys, "label").agg(
        count("*").alias("plots")
    )
    top_crop_df = crop_counts_df.groupBy(*cell_keys).agg(
        F.min(struct(-col("plots"), "label"))["label"].alias("top_label")
    )
    return cell_metrics_df.join(top_crop_df, cell_keys)


def map_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the daily rows to map points."""
    return build_map_points(
        daily_stats(clean_readings(load(spark, data_dir, "farm_readings"), "ts"))
    )


def map_point_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Return a uniform, deterministic sample of up to ten farms per date and crop to keep the map readable."""
    return sample_points(load(spark, data_dir, "farm_readings"), seed=seed)


def map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the current status of all plots into map grids at three resolutions."""
    readings_df = clean_readings(load(spark, data_dir, "farm_readings"), *PLOT_KEY)
    return aggregate_grid_cells(
        current_status(
            readings_df.select(*PLOT_KEY, *READING_ORDER, "ph", "lat", "lon")
        )
    )
