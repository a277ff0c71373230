"""The farm registry and the manually completed forms that update it."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, concat_ws, last, lead, struct, when

from tilth.functions.geo import is_valid_coordinate
from tilth.functions.text import is_not_blank, parse_date, parse_number
from tilth.operators.ranking import get_latest_per_key
from tilth.operators.reshape import with_column_evaluated_once
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint, scratch_path
from tilth.sources.table import Table

PARSERS = {"form_date": parse_date, "lat": parse_number, "lon": parse_number}


class InvalidFormError(ValueError):
    """Raised when a form contains a value that cannot be parsed."""


def _with_typed_values(forms: DataFrame) -> DataFrame:
    """Add a ``typed`` struct column containing the parsed values."""
    return with_column_evaluated_once(
        forms,
        "typed",
        struct(*(parse(name).alias(name) for name, parse in PARSERS.items())),
    )


def coerce_forms(forms: DataFrame, strict: bool = False) -> DataFrame:
    """Parse the date and coordinates, listing non-blank columns that fail to parse in ``bad_columns``.

    If ``strict`` is set, any parse failure raises ``InvalidFormError``.
    """
    parsed_columns = {name: col("typed")[name] for name in PARSERS}
    parse_errors = [
        when(is_not_blank(name) & value.isNull(), name)
        for name, value in parsed_columns.items()
    ]
    coerced = (
        _with_typed_values(forms)
        .withColumns({**parsed_columns, "bad_columns": concat_ws(",", *parse_errors)})
        .drop("typed")
    )
    if strict and (invalid_form := coerced.filter(col("bad_columns") != "").first()):
        raise InvalidFormError(
            f"form {invalid_form.form_id} has a faulty {invalid_form.bad_columns}"
        )
    return coerced


def _split_valid_forms(forms: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split forms into valid rows with parsed values and rejected rows with raw values and a ``reason``."""
    rejection_reason = (
        when(col("farm_id").isNull(), "no_farm")
        .when(col("typed.form_date").isNull(), "no_date")
        .when(
            ~is_valid_coordinate("typed.lat", "typed.lon").eqNullSafe(True),
            "no_position",
        )
    )
    validated = _with_typed_values(forms).withColumn("reason", rejection_reason)
    valid_forms = validated.filter(col("reason").isNull()).select(
        "farm_id", "form_id", "region", "typed.*"
    )
    return valid_forms, validated.filter(col("reason").isNotNull()).drop("typed")


def _filter_newer_forms(valid_forms: DataFrame, farms: DataFrame) -> DataFrame:
    """Keep forms newer than their farm's registry ``entry``, which is null for unregistered farms."""
    entries = farms.select("farm_id", struct("region", "updated_on").alias("entry"))
    is_newer = col("entry.updated_on").isNull() | (
        col("entry.updated_on") < col("form_date")
    )
    return valid_forms.join(entries, "farm_id", "left").filter(is_newer)


def apply_forms(registry: Table, forms: DataFrame, quarantine: Table) -> DataFrame:
    """Upsert each farm's latest valid form if it is newer than the registry entry, and return the changes.

    Rejected forms are written to ``quarantine`` with their raw values.
    """
    valid_forms, rejected_forms = _split_valid_forms(forms)
    quarantine.overwrite(rejected_forms)
    latest_forms = get_latest_per_key(
        valid_forms, ["farm_id"], ["form_date", "form_id"]
    )
    changes = checkpoint(
        _filter_newer_forms(latest_forms, registry.read()).select(
            "farm_id",
            coalesce("region", "entry.region").alias("region"),
            "lat",
            "lon",
            col("form_date").alias("updated_on"),
            when(col("entry").isNull(), "inserted")
            .otherwise("updated")
            .alias("change"),
        )
    )
    registry.upsert(changes.drop("change"), ["farm_id"])
    return changes


def build_entry_history(farms: DataFrame, forms: DataFrame) -> DataFrame:
    """Build each farm's SCD Type 2 history, as if its forms had been applied daily.

    An entry is valid from ``valid_from`` (inclusive) to ``valid_until`` (exclusive); null means unbounded.
    Forms are first deduplicated to the latest per day, so a farm's window grows with days rather than forms.
    """
    daily_forms = get_latest_per_key(
        _split_valid_forms(forms)[0], ["farm_id", "form_date"], ["form_id"]
    )
    changes = (
        _filter_newer_forms(daily_forms, farms)
        .drop("entry")
        .withColumnRenamed("form_date", "updated_on")
    )
    farm_window = Window.partitionBy("farm_id").orderBy("updated_on")
    return farms.unionByName(changes, allowMissingColumns=True).select(
        "farm_id",
        col("updated_on").alias("valid_from"),
        lead("updated_on").over(farm_window).alias("valid_until"),
        last("region", ignorenulls=True).over(farm_window).alias("region"),
        "lat",
        "lon",
        "form_id",
    )


def farm_forms_coerce(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each form's parsed date and coordinates, and the names of any columns that failed to parse."""
    forms = coerce_forms(load(spark, data_dir, "farm_forms"), strict)
    return forms.select("form_id", "farm_id", *PARSERS, "bad_columns")


def farm_registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the registry, upsert the forms, and return every farm with its change type."""
    root = scratch_path(spark, "registry")
    registry = Table(spark, f"{root}/farms")
    registry.overwrite(load(spark, data_dir, "farms"))
    changes = apply_forms(
        registry,
        load(spark, data_dir, "farm_forms"),
        Table(spark, f"{root}/quarantine"),
    )
    return (
        registry.read()
        .join(changes.select("farm_id", "change"), "farm_id", "left")
        .fillna({"change": "kept"})
    )


def farm_registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each farm's registered location history, for point-in-time lookups on past readings."""
    return build_entry_history(
        load(spark, data_dir, "farms"), load(spark, data_dir, "farm_forms")
    )
