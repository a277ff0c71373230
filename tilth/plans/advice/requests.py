"""Generate advice on request for one farm's plots, or in batch for all plots."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, sha2, struct, unhex, when

from tilth.columns import PLOT_KEY
from tilth.operators.cleaning import clean_readings
from tilth.operators.joins import broadcast_if_small, lookup_join
from tilth.operators.ordered import aggregate_as_of
from tilth.operators.ranking import READING_ORDER
from tilth.plans.advice.history import summarise_recent_history
from tilth.plans.advice.texts import (
    build_history_context,
    build_prompt,
    rule_of_thumb,
    build_status_context,
)
from tilth.plans.layers.gold import STATUS_TABLE, current_status
from tilth.plans.layers.silver import to_silver
from tilth.plans.weather.live import with_live_weather
from tilth.plans.weather.replies import (
    WEATHER_COLUMNS_WITH_TEXT,
    with_logged_weather,
    with_replies,
)
from tilth.sources.inputs import load
from tilth.sources.scratch import checkpoint, scratch_path
from tilth.sources.services import (
    ADVICE_SCHEMA,
    TextModel,
    WeatherSource,
    ask,
    call_per_row,
    get_model_name,
)
from tilth.sources.table import Table, read_table

ADVICE_COLUMNS = ("avg_temp", "avg_ph", "live_temp", "conditions", "prompt", "advice")
PROVENANCE_COLUMNS = ("model", "advice_status")
LIVE_WEATHER_ALIASES = {
    "temp": "live_temp",
    "humidity": "live_humidity",
    "description": "conditions",
}


def enrich_requests(
    requests_df: DataFrame, history_df: DataFrame, replies_df: DataFrame
) -> DataFrame:
    """Join each request to its farm's plot history and its weather reply, returning one row per request and plot.

    A request for a farm with no readings yields a single row with only ``request_id`` and ``farm_id`` populated.
    """
    request_plots_df = lookup_join(
        requests_df.select("request_id", "farm_id", "reply_id").distinct(),
        history_df,
        ["farm_id"],
    )
    request_plots_df = request_plots_df.withColumn(
        "reply_id", when(col("label").isNotNull(), col("reply_id"))
    )
    return with_replies(
        request_plots_df, requests_df, replies_df, *WEATHER_COLUMNS_WITH_TEXT
    )


def generate_advice(
    df: DataFrame,
    context: Column,
    model: TextModel,
    *,
    tasks: int | None = None,
    threads: int = 1
) -> DataFrame:
    """Call the model and add the ``prompt``, ``advice``, ``model`` and ``advice_status`` columns.

    Up to ``tasks * threads`` calls run concurrently. Calls cost money and are non-deterministic, so prompts are
    deduplicated and responses are checkpointed. Only the context strings are shuffled before the model call:
    they share most of their text, so they compress far better than full rows or digests.
    """
    df = checkpoint(df.withColumn("digest", _digest(context)))
    distinct_contexts_df = df.select(context.alias("context")).distinct()
    context_col = col("context")
    responses_df = call_per_row(
        distinct_contexts_df,
        partial(ask, model),
        [build_prompt(context_col)],
        "answer",
        ADVICE_SCHEMA,
        tasks=tasks,
        threads=threads,
    )
    joined_df = lookup_join(
        df,
        broadcast_if_small(
            responses_df.select(_digest(context_col).alias("digest"), "answer.*")
        ),
        ["digest"],
    )
    metadata_cols = {
        "prompt": build_prompt(context),
        "model": when(col("digest").isNotNull(), get_model_name(model)),
    }
    return (
        joined_df.withColumns(metadata_cols)
        .drop("digest")
        .withColumnsRenamed(LIVE_WEATHER_ALIASES)
    )


def _digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def answer_requests(
    requests_df: DataFrame,
    readings_df: DataFrame,
    replies_df: DataFrame,
    model: TextModel,
    threads: int = 1,
) -> DataFrame:
    """Generate advice for every request. Failed weather calls and unknown farms do not fail the job."""
    enriched_df = enrich_requests(
        requests_df, summarise_recent_history(readings_df, place=["region"]), replies_df
    ).drop("reply_id", "humidity")
    advice_df = generate_advice(
        enriched_df, build_history_context(), model, threads=threads
    )
    return advice_df.select(
        "request_id", *PLOT_KEY, *ADVICE_COLUMNS, *PROVENANCE_COLUMNS
    )


def advise_farm(
    readings_df: DataFrame,
    farm_id: str,
    weather_source: WeatherSource,
    model: TextModel,
) -> DataFrame:
    """Generate advice for one farm's plots using live weather at their locations."""
    history_df = checkpoint(
        summarise_recent_history(readings_df.filter(col("farm_id") == farm_id))
    )
    advice_df = generate_advice(
        with_live_weather(history_df, weather_source), build_history_context(), model
    )
    return advice_df.select(*PLOT_KEY, "status", *ADVICE_COLUMNS, *PROVENANCE_COLUMNS)


def advise_from_status(
    spark: SparkSession,
    status_path: str,
    farm_id: str,
    weather_source: WeatherSource | DataFrame,
    model: TextModel,
) -> DataFrame:
    """Generate advice for one farm from the stored status table. An unknown farm yields no rows.

    ``weather_source`` is either a live weather service or a DataFrame of logged replies.
    """
    status_df = read_table(spark, status_path, only={"farm_id": [farm_id]})
    plots_df = status_df.select(*PLOT_KEY, "region", "temperature", "ph", "lat", "lon")
    add_weather = (
        with_logged_weather
        if isinstance(weather_source, DataFrame)
        else with_live_weather
    )
    advice_df = generate_advice(
        add_weather(plots_df, weather_source), build_status_context(), model
    )
    return advice_df.select(
        *PLOT_KEY,
        "region",
        "temperature",
        "ph",
        *LIVE_WEATHER_ALIASES.values(),
        "prompt",
        "advice",
        *PROVENANCE_COLUMNS
    )


def get_status_as_of_request(
    requests_df: DataFrame, readings_df: DataFrame
) -> DataFrame:
    """Return each plot's latest reading as of each request, among those both taken and received by that time."""
    events_df = (
        clean_readings(readings_df, *PLOT_KEY, "ts")
        .select(
            *PLOT_KEY,
            *READING_ORDER,
            "temperature",
            "ph",
            greatest("ts", "received_at").alias("time")
        )
        .distinct()
        .withColumns(
            {
                "known_readings": lit(1),
                "reading": struct(*READING_ORDER, "temperature", "ph"),
            }
        )
    )
    first_available_at = F.min(greatest("ts", "received_at")).alias("since")
    plots_df = (
        clean_readings(readings_df, *PLOT_KEY, "ts")
        .groupBy(*PLOT_KEY)
        .agg(first_available_at)
    )
    request_times_df = requests_df.select(
        "request_id", "farm_id", col("requested_at").alias("time")
    ).distinct()
    request_plots_df = lookup_join(
        request_times_df, plots_df, ["farm_id"], provided=col("since") <= col("time")
    ).drop("since")
    return aggregate_as_of(
        request_plots_df,
        events_df,
        PLOT_KEY,
        "time",
        sums=["known_readings"],
        maxima=["reading"],
    ).select(
        "request_id",
        "label",
        "known_readings",
        "reading.reading_id",
        "reading.ts",
        "reading.temperature",
        "reading.ph",
    )


def advice_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the prompt context for each plot of every requesting farm."""
    history_df = summarise_recent_history(load(spark, data_dir, "farm_readings"))
    enriched_df = enrich_requests(
        load(spark, data_dir, "advice_requests"),
        history_df,
        load(spark, data_dir, "weather_replies"),
    )
    return enriched_df.filter(col("label").isNotNull()).select(
        "request_id", "label", build_history_context().alias("context")
    )


def farm_advice(
    spark: SparkSession, data_dir: str, model: TextModel = rule_of_thumb
) -> DataFrame:
    """Generate advice for every logged request."""
    input_dfs = (
        load(spark, data_dir, name)
        for name in ("advice_requests", "farm_readings", "weather_replies")
    )
    return answer_requests(*input_dfs, model).drop(*PROVENANCE_COLUMNS)


def single_farm_advice(
    spark: SparkSession,
    data_dir: str,
    farm: str = "FARM_42",
    model: TextModel = rule_of_thumb,
) -> DataFrame:
    """Write the status table, then generate advice for one farm from it and the logged weather at the farm's location."""
    status_table = Table(spark, scratch_path(spark, STATUS_TABLE))
    status_table.overwrite(
        current_status(to_silver(load(spark, data_dir, "farm_readings")))
    )
    replies_df = load(spark, data_dir, "weather_replies")
    return advise_from_status(spark, status_table.path, farm, replies_df, model).drop(
        *PROVENANCE_COLUMNS
    )


def hosted_model_advice(
    spark: SparkSession, data_dir: str, model: TextModel = rule_of_thumb
) -> DataFrame:
    """Generate three bullet points of advice for every plot, along with the model name and call status."""
    history_df = summarise_recent_history(load(spark, data_dir, "farm_readings"))
    enriched_df = with_logged_weather(
        history_df, load(spark, data_dir, "weather_replies")
    )
    return generate_advice(enriched_df, build_history_context(), model).select(
        *PLOT_KEY, "region", *ADVICE_COLUMNS, *PROVENANCE_COLUMNS
    )


def status_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the point-in-time farm status for each request, for auditing the advice given."""
    return get_status_as_of_request(
        load(spark, data_dir, "advice_requests"), load(spark, data_dir, "farm_readings")
    )
