"""Monitoring streams for individual farms and plots: pH alerts and farm activity sessions.

Per-key stateful functions and session windows send all of a key's rows to one task. These streams instead
keep their state in tables and process each micro-batch with operators that split hot keys across tasks.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, struct
from pyspark.sql.streaming import StreamingQuery

from tilth.columns import PLOT_KEY
from tilth.functions.clock import truncate_to_week
from tilth.operators.cleaning import clean_readings
from tilth.operators.joins import lookup_join, selective_semi_join
from tilth.operators.ordered import add_running_aggregates
from tilth.operators.sessions import merge_spans, aggregate_to_spans
from tilth.plans.agronomy.guide import with_ph_category
from tilth.sources.inputs import load, load_stream
from tilth.sources.scratch import checkpoint, checkpoint_with_metrics
from tilth.sources.table import Partitioning, IdempotencyKey, Table, read_table
from tilth.streaming.runner import StreamHome, start

ARRIVAL_ORDER = ("received_at", "reading_id")
SESSION_GAP = timedelta(hours=12)


def start_ph_alerts(
    readings: DataFrame, guide: DataFrame, home: StreamHome
) -> StreamingQuery:
    """Append to the ``alerts`` table whenever a plot's current pH leaves or re-enters its crop's range.

    Batches must be in arrival order. A reading becomes current unless one with a later event time arrived first.
    The ``states`` table holds each plot's current reading.
    """
    spark = readings.sparkSession
    alerts = Table(spark, home.path("alerts"))
    states = Table(spark, home.path("states"))

    def get_latest_states(df: DataFrame) -> DataFrame:
        return df.groupBy(*PLOT_KEY).agg(F.max("state").alias("state"))

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        classified_df = checkpoint(
            with_ph_category(batch_df.distinct(), guide)
        ).withColumn("state", struct("ts", *ARRIVAL_ORDER, "side"))
        stored_states_df = (
            selective_semi_join(states.read(), classified_df, PLOT_KEY)
            if states.current()
            else get_latest_states(classified_df.limit(0))
        )
        # Write alerts first: if the stream stops between the writes, the replayed batch still sees the previous states.
        alerts.append(
            _detect_state_changes(classified_df, stored_states_df), once=idempotency_key
        )
        states.fold(
            get_latest_states(classified_df),
            PLOT_KEY,
            get_latest_states,
            once=idempotency_key,
        )

    return start(
        clean_readings(readings, *PLOT_KEY, "ts").select(
            *PLOT_KEY, "ts", *ARRIVAL_ORDER, "ph"
        ),
        home,
        write_batch,
    )


def _detect_state_changes(
    classified_df: DataFrame, stored_states_df: DataFrame
) -> DataFrame:
    # State structs sort by event time and then by arrival order, so the running maximum is the current state.
    running_max_df = add_running_aggregates(
        classified_df, PLOT_KEY, ARRIVAL_ORDER, maxima=["state"]
    )
    previous_state = greatest("state_before", "stored")
    old_category = coalesce(previous_state["side"], lit("ok"))
    new_category = col("side")
    return (
        lookup_join(
            running_max_df,
            stored_states_df.withColumnRenamed("state", "stored"),
            PLOT_KEY,
        )
        .filter(
            (previous_state.isNull() | (col("state") > previous_state))
            & (old_category != new_category)
        )
        .select(
            "reading_id",
            *PLOT_KEY,
            "ts",
            "ph",
            old_category.alias("old_state"),
            new_category.alias("new_state")
        )
    )


def start_farm_sessions(
    readings: DataFrame, home: StreamHome, gap: timedelta = SESSION_GAP
) -> StreamingQuery:
    """Sessionize each farm's readings into the ``sessions`` table, including open sessions. Batches may be out of order.

    The table is partitioned by the week in which a session ends, so old, closed sessions are never rewritten.
    """
    sessions = Table(readings.sparkSession, home.path("sessions"), Partitioning("week"))

    def merge_sessions(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        return merge_spans(
            existing_df.drop("week").unionByName(new_df), ["farm_id"], gap
        ).withColumn("week", truncate_to_week("last"))

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        spans_df, lower_bound = checkpoint_with_metrics(
            aggregate_to_spans(batch_df, ["farm_id"], "received_at", gap),
            week=truncate_to_week(F.min("first") - lit(gap)).cast("string"),
        )
        sessions.rewrite(
            lambda week: lower_bound["week"] is not None
            and week >= lower_bound["week"],
            spans_df,
            merge_sessions,
            once=idempotency_key,
        )

    return start(
        readings.select("farm_id", "received_at").filter(col("farm_id").isNotNull()),
        home,
        write_batch,
    )


def stream_ph_alerts(
    spark: SparkSession, data_dir: str, home: StreamHome | None = None
) -> DataFrame:
    """Stream the readings and return every pH alert raised or cleared for each plot."""
    home = home or StreamHome.new(spark)
    readings = load_stream(spark, data_dir, "farm_readings")
    crop_ranges = load(spark, data_dir, "crop_ranges")
    start_ph_alerts(readings, crop_ranges, home).awaitTermination()
    return read_table(spark, home.path("alerts"))


def stream_farm_sessions(
    spark: SparkSession, data_dir: str, home: StreamHome | None = None
) -> DataFrame:
    """Stream the readings and return each farm's sessions, using a 12-hour inactivity gap."""
    home = home or StreamHome.new(spark)
    start_farm_sessions(
        load_stream(spark, data_dir, "farm_readings"), home
    ).awaitTermination()
    column_mapping = {
        "first": "first_received",
        "last": "last_received",
        "events": "readings",
    }
    return (
        read_table(spark, home.path("sessions"))
        .drop("week")
        .withColumnsRenamed(column_mapping)
    )
