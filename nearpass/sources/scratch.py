"""Store intermediate results in the cluster's shared checkpoint directory, where they survive executor loss."""

import tempfile
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from nearpass.errors import NearpassError

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise NearpassError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="nearpass-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/nearpass/{prefix}-{uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame to a reliable checkpoint and truncate its lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_partitioned_by(
    rows: DataFrame, num_partitions: int, *keys: str
) -> DataFrame:
    """Checkpoint the DataFrame partitioned and sorted by ``keys``, so joins on them need not shuffle or sort it again.

    A checkpoint preserves its partitioning only when planned without adaptive query execution, so this uses a
    separate session. The result belongs to that session; use it as the right-hand side of joins.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    session = rows.sparkSession.newSession()
    rows.write.parquet(path)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    partitioned_df = (
        session.read.schema(rows.schema)
        .parquet(path)
        .repartition(num_partitions, *keys)
    )
    return partitioned_df.sortWithinPartitions(*keys).checkpoint()


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action on the DataFrame."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def checkpoint_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint the DataFrame and collect aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(rows, **metrics)
    return checkpoint(observed_df), observation.get


def materialize_to_parquet(rows: DataFrame) -> tuple[DataFrame, int]:
    """Write the DataFrame as Parquet under the checkpoint directory. Return the reloaded DataFrame and its row count.

    This has more startup overhead than a checkpoint, but allows column pruning and gives the planner
    the actual size instead of an estimate that compounds with every loop iteration.
    """
    path = new_scratch_path(rows.sparkSession, "table")
    observed_df, observation = observe_metrics(rows, rows=count("*"))
    observed_df.write.parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path),
        observation.get["rows"],
    )
