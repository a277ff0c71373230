"""Write streams to versioned tables with exactly-once semantics."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tilth.operators.joins import selective_semi_join
from tilth.operators.reshape import union_by_name
from tilth.sources.files import HadoopFolder
from tilth.sources.scratch import checkpoint, checkpoint_with_metrics, scratch_path
from tilth.sources.table import IdempotencyKey, Table


@dataclass(frozen=True)
class StreamHome:
    """The root directory for a stream's checkpoint and tables, and its trigger interval, such as "1 minute".

    Without an interval, the stream processes all available data and then stops.
    """

    root: str
    interval: str | None = None

    @classmethod
    def new(cls, spark: SparkSession) -> "StreamHome":
        """Use a new root in the shared scratch directory, so that the stream starts from the beginning."""
        return cls(scratch_path(spark, "stream"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"


def start(
    stream_df: DataFrame,
    home: StreamHome,
    write_batch: Callable[[DataFrame, IdempotencyKey], object],
    *,
    mode: str = "append",
    stateful: bool = False,
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` with each micro-batch and its idempotency key.

    On restart, Spark replays the batch that was in progress. Pass the key to every table write
    so that tables that already committed the batch skip it.
    """
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = json.loads(
            HadoopFolder(spark, home.path("progress")).read_text("metadata")
        )["id"]
        # Spark's state store only advances if the batch is evaluated, which ``write_batch`` may do twice or not at all.
        write_batch(
            checkpoint(batch_df) if stateful else batch_df,
            IdempotencyKey(stream_id, batch_id),
        )

    trigger = (
        {"processingTime": home.interval} if home.interval else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode(mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    return writer.start(checkpointLocation=home.path("progress"))


def start_upserts(
    aggregates_df: DataFrame, home: StreamHome, table: Table, keys: Sequence[str]
) -> StreamingQuery:
    """Keep ``table`` in sync with a streaming aggregation by upserting the groups updated in each micro-batch."""

    def write_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        table.upsert(batch_df, keys, once=idempotency_key)

    return start(aggregates_df, home, write_batch, mode="update", stateful=True)


def deduplicate_new_records(
    batch_df: DataFrame, keys: Sequence[str], *tables: Table
) -> DataFrame:
    """Deduplicate a micro-batch on ``keys`` and drop the records whose keys already exist in any of ``tables``.

    Each task deduplicates locally before the shuffle. The last key must be an id: existing files whose ids all fall
    outside the batch's range are skipped, and existing ids that are not in the batch are not shuffled.
    """
    deduplicated_df, id_range = checkpoint_with_metrics(
        batch_df.dropDuplicates(list(keys)),
        least=F.min(keys[-1]),
        greatest=F.max(keys[-1]),
    )
    in_range = col(keys[-1]).between(id_range["least"], id_range["greatest"])
    existing_key_dfs = [
        table.read().filter(in_range).select(*keys)
        for table in tables
        if table.current()
    ]
    return (
        deduplicated_df.join(
            selective_semi_join(union_by_name(existing_key_dfs), deduplicated_df, keys),
            list(keys),
            "left_anti",
        ).select(*batch_df.columns)
        if existing_key_dfs
        else deduplicated_df
    )
