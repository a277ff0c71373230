"""Intermediate data. It lives in the shared folder named by ``spark.checkpoint.dir`` and outlasts any executor."""

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions may fall back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tilth-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the checkpoint directory, for the tables of runs with no output location."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame in the checkpoint directory, truncating its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint the DataFrame and compute aggregate metrics in the same pass."""
    observation = Observation()
    checkpointed = checkpoint(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return checkpointed, observation.get


def drop_size_estimate(checkpointed: DataFrame) -> DataFrame:
    """Rebuild a checkpointed DataFrame without the size estimate inherited from its original plan.

    A join's size estimate is the product of its inputs' estimates. In a loop, its digit count multiplies with
    each iteration until planning takes longer than execution.
    """
    spark = checkpointed.sparkSession
    jdf = checkpointed._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )
