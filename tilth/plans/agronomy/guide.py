"""Check plots against the agronomist's guide, a lookup table of bounds per crop. A null bound means no limit."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    unix_date,
    when,
)

from tilth.columns import NUTRIENT_COLUMNS, PLOT_KEY, PLOT_DAY_KEY
from tilth.functions.numbers import finite_or_null, round_for_comparison
from tilth.operators.cleaning import VALID_PH_RANGE, clean_readings
from tilth.operators.joins import lookup_join
from tilth.operators.ranking import READING_ORDER, get_top_n_per_key
from tilth.plans.layers.gold import current_status
from tilth.sources.inputs import load

# The guide's (min, max) column names for each growing condition.
BOUND_COLUMNS = {
    "temperature": ("temp_min", "temp_max"),
    "humidity": ("humidity_min", "humidity_max"),
    "ph": ("ph_min", "ph_max"),
    "rainfall": ("rainfall_min", "rainfall_max"),
}
MIN_SPELL_DAYS = 3
TOP_N_FARMS = 10


def _nullify_non_finite_bounds(guide_df: DataFrame) -> DataFrame:
    return guide_df.withColumns(
        {
            name: finite_or_null(name)
            for bound_cols in BOUND_COLUMNS.values()
            for name in bound_cols
        }
    )


def with_ph_category(df: DataFrame, guide_df: DataFrame) -> DataFrame:
    """Add a ``side`` column classifying ``ph`` as ``low``, ``high`` or ``ok`` for the row's crop."""
    with_bounds_df = lookup_join(
        df,
        _nullify_non_finite_bounds(guide_df).select("label", *BOUND_COLUMNS["ph"]),
        ["label"],
    )
    ph_category = (
        when(col("ph") < col("ph_min"), "low")
        .when(col("ph") > col("ph_max"), "high")
        .otherwise("ok")
    )
    return with_bounds_df.select(*df.columns, ph_category.alias("side"))


def find_stress_spells(
    readings_df: DataFrame, guide_df: DataFrame, min_days: int = MIN_SPELL_DAYS
) -> DataFrame:
    """Find runs of consecutive days on which a plot's mean pH stayed below, or stayed above, its crop's range."""
    daily_df = (
        clean_readings(readings_df, *PLOT_KEY, "ts")
        .groupBy(*PLOT_DAY_KEY)
        .agg(round_for_comparison(avg("ph")).alias("ph"))
    )
    out_of_range_df = with_ph_category(daily_df, guide_df).filter(col("side") != "ok")
    # Gaps and islands: date minus row number is constant within a run of consecutive days.
    spell_id = unix_date("date") - row_number().over(
        Window.partitionBy(*PLOT_KEY, "side").orderBy("date")
    )
    spells_df = (
        out_of_range_df.withColumn("spell", spell_id)
        .groupBy(*PLOT_KEY, "side", "spell")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").cast("int").alias("days"),
            when(col("side") == "low", F.min("ph"))
            .otherwise(F.max("ph"))
            .alias("worst_ph"),
        )
    )
    return spells_df.filter(col("days") >= min_days).select(
        *PLOT_KEY, "first_date", "last_date", "days", "side", "worst_ph"
    )


def rank_nutrient_shortfalls(
    status_df: DataFrame, guide_df: DataFrame, top_n: int = TOP_N_FARMS
) -> DataFrame:
    """Return the ``top_n`` farms by shortfall against the guide's minimum, per region, crop and nutrient."""
    with_minimums_df = lookup_join(
        status_df,
        guide_df.select("label", *(f"{name}_min" for name in NUTRIENT_COLUMNS)),
        ["label"],
        "inner",
    )
    nutrient_structs = [
        struct(
            lit(name).alias("nutrient"),
            col(name).alias("level"),
            (col(f"{name}_min").cast("bigint") - col(name)).alias("shortfall"),
        )
        for name in NUTRIENT_COLUMNS
    ]
    shortfalls_df = with_minimums_df.select(
        "region", *PLOT_KEY, inline(array(*nutrient_structs))
    ).filter(col("shortfall") > 0)
    group_keys = ["region", "label", "nutrient"]
    ranked_df = get_top_n_per_key(
        shortfalls_df, group_keys, [desc("shortfall"), "farm_id"], top_n
    )
    return ranked_df.select(*group_keys, "place", "farm_id", "level", "shortfall")


def find_suitable_crops(status_df: DataFrame, guide_df: DataFrame) -> DataFrame:
    """List the crops whose bounds each plot satisfies, and flag whether its current crop is among them."""

    def to_ph_bin(ph: Column) -> Column:
        return floor(
            greatest(least(ph, lit(VALID_PH_RANGE[1])), lit(VALID_PH_RANGE[0]))
        )

    # Binned range join: compare each plot only with crops whose pH range overlaps its integer pH bin.
    min_bin, max_bin = (
        to_ph_bin(coalesce(name, lit(default)))
        for name, default in zip(BOUND_COLUMNS["ph"], VALID_PH_RANGE, strict=True)
    )
    crops_df = _nullify_non_finite_bounds(guide_df).withColumnRenamed("label", "crop")
    crops_df = crops_df.withColumn("unit", explode(sequence(min_bin, max_bin)))
    violations = [
        ~col(measure).between(col(min_col), col(max_col))
        for measure, (min_col, max_col) in BOUND_COLUMNS.items()
    ]
    is_suitable = ~greatest(*violations, lit(False))

    plots_df = lookup_join(
        status_df, guide_df.select("label", lit(True).alias("listed")), ["label"]
    )
    matches_df = lookup_join(
        plots_df.withColumn("unit", to_ph_bin(col("ph"))),
        crops_df,
        ["unit"],
        provided=is_suitable,
    )
    suitable_crops_df = matches_df.groupBy(*PLOT_KEY, "listed").agg(
        sort_array(collect_list("crop")).alias("suitable")
    )
    is_current_crop_suitable = when(
        col("listed"), array_contains("suitable", col("label"))
    )
    return suitable_crops_df.select(
        *PLOT_KEY, "suitable", is_current_crop_suitable.alias("current_suits")
    )


def _load_current_status(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    readings_df = clean_readings(load(spark, data_dir, "farm_readings"), *PLOT_KEY)
    return current_status(readings_df.select(*PLOT_KEY, *READING_ORDER, *columns))


def ph_stress_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of three or more days on which a plot's soil was too acidic or too alkaline for its crop."""
    return find_stress_spells(
        load(spark, data_dir, "farm_readings"), load(spark, data_dir, "crop_ranges")
    )


def nutrient_shortfall_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten farms with the largest shortfall per region, crop and nutrient."""
    return rank_nutrient_shortfalls(
        _load_current_status(spark, data_dir, "region", *NUTRIENT_COLUMNS),
        load(spark, data_dir, "crop_ranges"),
    )


def crop_suitability(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the crops suited to each plot's current conditions."""
    return find_suitable_crops(
        _load_current_status(spark, data_dir, *BOUND_COLUMNS),
        load(spark, data_dir, "crop_ranges"),
    )
