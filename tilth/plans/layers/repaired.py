"""A stricter silver table that repairs the issues found by the data quality checks.

Standard silver keeps duplicate deliveries, misspelled crop labels and probe error values, all of which affect
the gold means. The gold job can run on either table.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat_ws, greatest, lit, when

from tilth.columns import MEASURES, NUTRIENT_COLUMNS, PLOT_KEY
from tilth.functions.text import null_if_empty
from tilth.operators.cleaning import (
    PLAUSIBLE_RANGES,
    clean_readings,
    is_valid_reading,
    null_if_implausible,
    rejection_reason,
)
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.reshape import count_duplicates
from tilth.plans.layers.silver import (
    ADDED_COLUMNS,
    fill_missing_locations,
    silver_table,
)
from tilth.plans.quality.labels import suggest_crops
from tilth.plans.quality.readings import keep_first_deliveries
from tilth.sources.inputs import load
from tilth.sources.scratch import scratch_path
from tilth.sources.table import Table


def to_repaired_silver(
    bronze: DataFrame, farms: DataFrame, crop_ranges: DataFrame
) -> DataFrame:
    """Return valid, deduplicated readings with a ``repairs`` column listing the corrections applied.

    ``label``: a misspelled crop was corrected from ``crop_ranges``. ``measure``: an out-of-range value was set to null;
    the reading is dropped if that value was a nutrient. ``region`` and ``position``: filled from the farm registry.
    """
    label_corrections = broadcast_if_small(
        suggest_crops(bronze, crop_ranges).select("label", "crop").dropna()
    )
    readings = lookup_join(
        clean_readings(keep_first_deliveries(bronze, bronze.columns)),
        label_corrections,
        ["label"],
    )
    enriched = fill_missing_locations(
        readings.withColumn("reported_region", null_if_empty("region")), farms
    )
    repair_conditions = {
        "label": col("crop").isNotNull(),
        "measure": greatest(
            *(
                col(name).isNotNull() & null_if_implausible(name).isNull()
                for name in PLAUSIBLE_RANGES
            )
        ),
        "region": col("reported_region").isNull() & col("region").isNotNull(),
        "position": col("source") == "registry",
    }
    repaired = enriched.withColumns(
        {
            "label": coalesce("crop", "label"),
            **{name: null_if_implausible(name) for name in PLAUSIBLE_RANGES},
            "repairs": concat_ws(
                ",",
                *(
                    when(condition, name)
                    for name, condition in repair_conditions.items()
                ),
            ),
        }
    )
    return repaired.filter(is_valid_reading()).select(
        "reading_id", *PLOT_KEY, "ts", *MEASURES, *ADDED_COLUMNS, "repairs"
    )


def get_dropped_rows(bronze: DataFrame) -> DataFrame:
    """Return each distinct bronze row dropped by ``to_repaired_silver``, unchanged, with a ``reason`` and ``rows`` count.

    Extends the standard rejection reasons with ``implausible_<nutrient>`` and with ``resent`` for duplicate deliveries
    of a retained reading. The sum of ``rows`` plus the retained row count equals the bronze row count.
    """
    counted = count_duplicates(bronze, "rows")
    first_deliveries = keep_first_deliveries(counted, bronze.columns).select(
        "reading_id", lit(1).alias("kept")
    )
    nutrient_reasons = (
        when(null_if_implausible(name).isNull(), f"implausible_{name}")
        for name in NUTRIENT_COLUMNS
    )
    reason = coalesce(rejection_reason(), *nutrient_reasons)
    retained_count = coalesce(when(reason.isNull(), col("kept")), lit(0))
    annotated = counted.join(first_deliveries, "reading_id", "left")
    annotated = annotated.withColumns(
        {
            "rows": col("rows") - retained_count,
            "reason": coalesce(reason, lit("resent")),
        }
    )
    return annotated.filter(col("rows") > 0).drop("kept")


def silver_repaired(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish and return a silver table without duplicate deliveries, misspelled crop labels or probe error values.

    The table is written to ``<root>/silver`` and the dropped rows to ``<root>/quarantine``.
    """
    root = root or scratch_path(spark, "repaired")
    bronze, farms, crop_ranges = (
        load(spark, data_dir, name)
        for name in ("farm_readings", "farms", "crop_ranges")
    )
    Table(spark, f"{root}/quarantine").overwrite(get_dropped_rows(bronze))
    table = silver_table(spark, f"{root}/silver")
    table.overwrite(to_repaired_silver(bronze, farms, crop_ranges))
    return table.read()
